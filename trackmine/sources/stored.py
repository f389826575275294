"""Read tables that earlier runs stored: samples with JSON payloads and per-type events."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmine.plans.store import read_by_recording
from trackmine.schemas import EGO_TRAJECTORY, EVENT_SCHEMA, SCENARIO_TYPES, SURROUNDING

log = logging.getLogger(__name__)

# Ids and frames that stored tables may hold as doubles.
WHOLE_NUMBER_COLUMNS = [
    "leader_id", "cutter_id", "old_leader_id", "cutin_frame", "duration_frames", "from_lane", "to_lane",
]

DECODED_COLUMNS = [
    "sample_id", "recording_id", "scenario_type", "ego_id", "window_start_frame",
    "window_end_frame", "ego_frame_count", "ego_trajectory", "surrounding_vehicles",
    "num_surrounding", "leader_id", "duration_frames", "avg_gap_m", "avg_thw_s", "from_lane",
    "to_lane", "lateral_disp_m", "cutter_id", "old_leader_id", "speed_drop_ms", "gap_after_m",
    "cutin_frame", "ingested_at",
]


def decode_payload(text: F.Column, schema) -> F.Column:
    """JSON list into typed arrays in stored element order; null or bad text gives [].

    The parser itself takes a bare object for a list and ignores what follows one.
    """
    a_list = F.json_array_length(text).isNotNull() & text.rlike(r"(?s)^\s*\[.*\]\s*$")
    return F.coalesce(F.when(a_list, F.from_json(text, schema, {"mode": "PERMISSIVE"})), F.array().cast(schema))


def decode_samples(stored: DataFrame) -> DataFrame:
    """Stored samples in typed form; every stored row is kept, repeats included."""
    out = stored.withColumns(
        {
            "ego_trajectory": decode_payload(F.col("ego_trajectory"), EGO_TRAJECTORY),
            "surrounding_vehicles": decode_payload(F.col("surrounding_vehicles"), SURROUNDING),
            **{c: F.col(c).try_cast("long") for c in WHOLE_NUMBER_COLUMNS},
        }
    )
    return out.select(*DECODED_COLUMNS)


def unique_samples(decoded: DataFrame) -> DataFrame:
    """One row per sample_id; repeated stored rows are copies of each other."""
    return decoded.dropDuplicates(["sample_id"])


def _absent_or_damaged(error: Exception) -> bool:
    """Whether a read failed because a table is missing or a file of it is no Parquet file."""
    if isinstance(error, AnalysisException):
        return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
    return "is not a Parquet file" in str(error)


def read_event_tables(spark: SparkSession, path: str, runs: DataFrame | None = None) -> DataFrame:
    """Events stored per scenario type and recording, as one typed table.

    A type whose table is missing or has a damaged file is left out with a warning that names it;
    any other error, such as a lost node, is raised. Ids are cast back to integers wherever a
    writer stored them as doubles. ``runs`` limits every recording to one run, see
    :func:`trackmine.plans.store.read_by_recording`.
    """
    out = spark.createDataFrame([], EVENT_SCHEMA)
    for kind in SCENARIO_TYPES:
        try:
            df = read_by_recording(spark, path, runs, f"scenario_type={kind}")
            df.count()  # reads every file's footer
        except (AnalysisException, Py4JJavaError, PySparkException) as error:
            if not _absent_or_damaged(error):
                raise
            log.warning("left out the unreadable event table %s/%s: %s", path, kind, str(error).splitlines()[0])
            continue
        present = set(df.columns)
        out = out.unionByName(df.select(*[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in EVENT_SCHEMA.fields
        ]))
    return out
