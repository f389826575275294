"""Stages stored by run and recording, so that earlier results stay readable until a run is complete.

A run folder holds one folder per stage, and in it one folder per run: ``samples/run_id=<run>/``.
Runs only add folders. The summary is written last and names, for each recording, the runs that
completed it; readers take the latest. A run that stops early is never named, so it changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run_id"
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_run() -> str:
    """A run's id: its UTC start, so that later runs have greater ids, and a random end."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def run_path(out_dir: str, stage: str, run: str) -> str:
    return f"{out_dir.rstrip('/')}/{stage}/{RUN}={run}"


def write_by_recording(df: DataFrame, path: str, order: list[str] | None = None, above: dict[str, list[str]] | None = None, small: bool = False) -> None:
    """Store ``df`` in one folder per recording below ``path``, which should be new.

    A recording's rows are gathered first, so its number of files follows its size; adaptive
    execution splits large recordings. With ``small``, for stages of few rows a recording, the
    recordings are dealt to all shuffle partitions: there the number of files, not their size, takes
    the time, and adaptive execution would let one task write them all. ``above`` names an outer partition column and its
    values. Every value, or the table, also gets a typed file without rows, so an empty result
    reads back as an empty table.
    """
    outer = next(iter(above)) if above else None
    keys = [*([outer] if outer else []), "recording_id"]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(parts, *keys) if small else df.hint("rebalance", *keys)
    if order:
        rows = rows.sortWithinPartitions(*keys, *order)
    rows.write.mode("append").partitionBy(*keys).parquet(path)
    typed = T.StructType([f for f in df.schema.fields if f.name not in keys])
    for part in [f"/{outer}={value}" for value in above[outer]] if outer else [""]:
        empty = df.sparkSession.createDataFrame([], typed)
        empty.write.mode("ignore").parquet(f"{path}{part}/recording_id={NO_PARTITION}")


def read_by_recording(spark: SparkSession, path: str, runs: DataFrame | None = None, part: str | None = None) -> DataFrame:
    """A stored stage; with ``runs`` (recording_id, run_id) only rows of those runs.

    ``part`` limits it to one value of the outer partition column, as ``column=value``.
    """
    below = "/".join([*([f"{RUN}=*"] if runs is not None else []), *([part] if part else [])])
    df = spark.read.option("basePath", path).parquet(f"{path}/{below}".rstrip("/"))
    df = df.withColumn("recording_id", F.col("recording_id").cast("long"))
    if runs is not None:
        df = df.join(runs.select("recording_id", RUN), ["recording_id", RUN], "left_semi")
    return df


def latest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary row of the latest completed run of every recording."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/summary")
    return rows.join(rows.groupBy("recording_id").agg(F.max(RUN).alias(RUN)), ["recording_id", RUN], "left_semi")


def superseded_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Runs (run_id) older than the last completed one that no recording is read from any more.

    Their folders, left by replaced or stopped runs, can be deleted by a retention job.
    """
    used = latest_summary(spark, out_dir).select(RUN).distinct()
    stored = spark.read.parquet(f"{out_dir.rstrip('/')}/clean").select(RUN).distinct()
    return stored.join(used.agg(F.max(RUN).alias("_last")), F.col(RUN) < F.col("_last")).join(used, RUN, "left_anti").select(RUN)
