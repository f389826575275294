"""The batch job: from raw recordings to stored samples and a per-recording summary.

Stages, each stored under the output folder by run and recording:

* ``clean/``    clean tracks
* ``events/``   events by scenario type and recording
* ``samples/``  samples in their stored form (JSON payloads and an ingestion stamp)
* ``summary/``  one row per recording: status, clean rows, vehicles, events, samples

The summary comes last and makes the run the one that its recordings are read from. Until then,
and if the run stops early, readers see what earlier runs stored; see :mod:`trackmine.plans.store`.

Each recording is one source file, delivered either as typed observations or as raw text
lines; every key includes ``recording_id``, so recordings never mix.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmine.config import PipelineConfig
from trackmine.operators import clean as clean_ops
from trackmine.operators import detect, samples
from trackmine.plans.stage import materialize
from trackmine.plans.store import latest_summary, new_run, read_by_recording, run_path, write_by_recording
from trackmine.schemas import SAMPLE_COLUMNS, SCENARIO_TYPES, STORED_SAMPLE_COLUMNS
from trackmine.sources.stored import read_event_tables
from trackmine.sources.text import text_scan

TRACK = ["recording_id", "Vehicle_ID"]
SUMMARY_COLUMNS = [
    "recording_id", "status", "clean_rows", "vehicles", "events", "car_following_events",
    "onramp_merge_events", "lane_cutin_events", "samples", "skipped_events",
]


def utc_stamp(now: datetime | None = None) -> str:
    """ISO-8601 UTC time of a write, the same for every row of it."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).isoformat()


def raw_observations(points: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """Typed observations of all recordings: typed tables as they are, text files parsed."""
    parts = []
    if points is not None:
        parts.append(points.select(*clean_ops.RAW_COLUMNS))
    if lines is not None:
        parts.append(text_scan(lines))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recordings_of(points: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """Every recording present in either input, even if none of its rows survives."""
    parts = [df.select("recording_id") for df in (points, lines) if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def sink_form(sample_df: DataFrame, ingested_at: str) -> DataFrame:
    """Samples as stored: payload arrays become JSON text, plus the write's UTC stamp."""
    return sample_df.select(
        *[
            F.to_json(c).alias(c) if c in ("ego_trajectory", "surrounding_vehicles") else F.col(c)
            for c in SAMPLE_COLUMNS
        ],
        F.lit(ingested_at).alias("ingested_at"),
    )


def summarize(recordings: DataFrame, clean: DataFrame, events: DataFrame, sample_df: DataFrame) -> DataFrame:
    """One row per recording: status, clean rows, vehicles, events by type, samples, skipped."""
    prof = clean_ops.clean_profile(clean).select("recording_id", "clean_rows", "vehicles")
    ev = events.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("scenario_type") == t).alias(f"{t}_events") for t in SCENARIO_TYPES],
    )
    sm = sample_df.groupBy("recording_id").agg(F.count(F.lit(1)).alias("samples"))
    out = recordings.join(prof, "recording_id", "left").join(ev, "recording_id", "left")
    out = out.join(sm, "recording_id", "left")
    counts = ["clean_rows", "vehicles", "events", *[f"{t}_events" for t in SCENARIO_TYPES], "samples"]
    out = out.fillna(0, counts)
    status = (
        F.when(F.col("clean_rows") == 0, "no_clean_rows")
        .when(F.col("events") == 0, "no_events")
        .otherwise("ok")
    )
    out = out.withColumns({"status": status, "skipped_events": F.col("events") - F.col("samples")})
    return out.select(*SUMMARY_COLUMNS)


def cut_samples(clean: DataFrame, events: DataFrame, cfg: PipelineConfig, windower: str) -> DataFrame:
    if windower == "gap_aware":
        return samples.samples_gap_aware(clean, events, cfg.sample)
    if windower == "fixed":
        return samples.samples_fixed(clean, events, cfg.sample)
    raise ValueError(f"unknown windower {windower!r}; use 'gap_aware' or 'fixed'")


def run_batch(
    spark: SparkSession,
    points: DataFrame | None,
    lines: DataFrame | None,
    out_dir: str,
    windower: str = "gap_aware",
    cfg: PipelineConfig = PipelineConfig(),
    ingested_at: str | None = None,
) -> DataFrame:
    """Clean, detect, cut samples and store every stage; returns the stored summary.

    Stages are written and read back, which cuts the lineage: a lost executor costs a
    re-read of stored rows, not a re-run of the cleaning.
    """
    out = out_dir.rstrip("/")
    run = new_run()
    raw = raw_observations(points, lines)
    # stored once, bucketed by track so the detectors and windowers read it without an
    # exchange; the run folder gets a copy partitioned by recording
    clean = materialize(clean_ops.clean_tracks(raw, cfg.clean), "clean", TRACK)
    clean_ops.write_clean(clean, run_path(out, "clean", run))
    recs = materialize(recordings_of(points, lines))
    events = materialize(detect.all_events(clean, cfg.detect))
    detect.write_events(events, run_path(out, "events", run))
    sample_df = materialize(cut_samples(clean, events, cfg, windower))
    stored = sink_form(sample_df, ingested_at or utc_stamp())
    write_by_recording(stored, run_path(out, "samples", run), small=True)
    # last, as it makes this run the one that readers see
    summarize(recs, clean, events, sample_df).write.parquet(run_path(out, "summary", run))
    return read_summary(spark, out).join(recs, "recording_id", "left_semi").select(*SUMMARY_COLUMNS)


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per recording of a run folder, with the id of the run that stored it last."""
    return latest_summary(spark, out_dir)


def read_stored_samples(spark: SparkSession, out_dir: str, recordings: DataFrame | None = None) -> DataFrame:
    """Stored samples of a run folder, optionally only those of the given recordings."""
    out = out_dir.rstrip("/")
    df = read_by_recording(spark, f"{out}/samples", read_summary(spark, out))
    if recordings is not None:
        df = df.join(recordings, "recording_id", "left_semi")
    return df.select(*STORED_SAMPLE_COLUMNS)


def read_stored_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored events of a run folder."""
    out = out_dir.rstrip("/")
    return read_event_tables(spark, f"{out}/events", read_summary(spark, out))
