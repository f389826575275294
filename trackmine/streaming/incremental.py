"""Run the batch job for each newly announced recording.

Announcements are read with Structured Streaming's file source, so the checkpoint records
which announcement files were processed and a restart resumes with only new ones. Each
micro-batch selects the announced recordings' rows with a semi-join (no id list goes
through the driver) and runs :func:`trackmine.plans.batch.run_batch` on them. Every stage is
written per recording and run, so a replayed announcement replaces its recording's rows
instead of adding to them. An announced recording without rows stores nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trackmine.config import PipelineConfig
from trackmine.plans import batch

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("recording_id", T.LongType()),
        T.StructField("uri", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)


def file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``, for stream sources that need a pattern.

    A file stream source lists a folder or a pattern; bracketing the last character turns a
    single file into a pattern that matches only itself.
    """
    return f"{path[:-1]}[{path[-1]}]"


def process_arrivals(
    spark: SparkSession,
    arrivals_path: str,
    points: DataFrame | None,
    lines: DataFrame | None,
    out_dir: str,
    checkpoint: str,
    windower: str = "gap_aware",
    cfg: PipelineConfig = PipelineConfig(),
    files_per_batch: int | None = None,
) -> None:
    """Process every announcement not yet recorded in ``checkpoint``, then stop.

    ``arrivals_path`` is a folder of announcement files or a glob pattern of them.
    """
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    announced = reader.parquet(arrivals_path)

    def run(batch_df: DataFrame, epoch_id: int) -> None:
        recs = batch_df.select("recording_id").distinct()
        pts = points.join(recs, "recording_id", "left_semi") if points is not None else None
        lns = lines.join(recs, "recording_id", "left_semi") if lines is not None else None
        batch.run_batch(spark, pts, lns, out_dir, windower=windower, cfg=cfg)

    query = (
        announced.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def processed_samples(spark: SparkSession, arrivals: DataFrame, out_dir: str) -> DataFrame:
    """Stored samples of every recording with at least one announcement."""
    recs = arrivals.select("recording_id").distinct()
    return batch.read_stored_samples(spark, out_dir, recs)
