"""Percentiles per site that stay up to date as recordings arrive, from one stored sketch per recording."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmine.operators.detect import leader_matches
from trackmine.plans.store import RUN, new_run, run_path

#: Sketch size: at 1,000 a percentile is off by less than half a point of rank, merged or not.
SKETCH_K = 1000
PERCENTILES = (5, 50, 95, 99)


def recording_profiles(clean: DataFrame, recordings: DataFrame) -> DataFrame:
    """One row per recording and measure: n_values and a sketch of the values, null without any.

    ``recordings`` names all recordings that were processed, so one that now has no values is
    summarised too.
    """
    moves = clean.groupBy("recording_id").agg(*[
        f.alias(f"{name}_{c}") for c in ("speed_ms", "accel_ms2") for name, f in (("n", F.count(c)), ("sketch", F.kll_sketch_agg_double(c, SKETCH_K)))])
    gaps = leader_matches(clean).groupBy("recording_id").agg(F.count("gap_m").alias("n_gap_m"), F.kll_sketch_agg_double("gap_m", SKETCH_K).alias("sketch_gap_m"))
    rows = recordings.select("recording_id").distinct().join(moves, "recording_id", "left").join(gaps, "recording_id", "left")
    measures = [F.struct(F.lit(c).alias("measure"), F.coalesce(f"n_{c}", F.lit(0)).alias("n_values"), F.col(f"sketch_{c}").alias("sketch"))
                for c in ("speed_ms", "accel_ms2", "gap_m")]
    return rows.select("recording_id", F.inline(F.array(*measures)))


def store_profiles(clean: DataFrame, recordings: DataFrame, out_dir: str) -> None:
    """Add the summaries of newly processed recordings; they replace earlier ones of the same recordings."""
    recording_profiles(clean, recordings).write.parquet(run_path(out_dir, "profiles", new_run()))


def site_percentiles(spark: SparkSession, out_dir: str, recordings: DataFrame) -> DataFrame:
    """Approximate percentiles per site and measure, from stored summaries alone.

    ``recordings`` (recording_id, site_id) assigns sites; other recordings share a null site. For a
    choice of recordings, pass their :func:`stored_profiles` to :func:`merged_percentiles`.
    """
    return merged_percentiles(stored_profiles(spark, out_dir), recordings)


def stored_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest summary of every recording."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/profiles")
    latest = rows.groupBy("recording_id").agg(F.max(RUN).alias(RUN))
    return rows.join(latest, ["recording_id", RUN], "left_semi").drop(RUN)


def merged_percentiles(profiles: DataFrame, recordings: DataFrame) -> DataFrame:
    """Merge the summaries of each site; a summary weighs as many values as it has seen."""
    rows = profiles.where("n_values > 0").join(recordings.select("recording_id", "site_id"), "recording_id", "left")
    merged = rows.groupBy("site_id", "measure").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("_all"))
    return merged.select("site_id", "measure", "n_values", *[
        F.kll_sketch_get_quantile_double("_all", F.lit(p / 100)).alias(f"p{p:02d}") for p in PERCENTILES])
