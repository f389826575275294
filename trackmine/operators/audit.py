"""Audit stored samples: window lengths, frame order, frame-id gaps and durations.

All measures are array expressions per row followed by one global aggregate, so the audit
never explodes trajectories into points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXPECTED_POINTS = 50
MAX_GAPS = 10


def _frames(decoded: DataFrame) -> Column:
    return F.transform("ego_trajectory", lambda p: p["frame"])


def frame_diffs(frames: Column) -> Column:
    """Differences of adjacent elements in stored order; empty below two elements."""
    n = F.size(frames)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(frames, 2, n - 1), F.slice(frames, 1, n - 1), lambda a, b: a - b),
    ).otherwise(F.array().cast("array<bigint>"))


def with_frame_measures(decoded: DataFrame) -> DataFrame:
    """Point count, diffs, sortedness and gap count of each stored trajectory."""
    df = decoded.withColumn("_frames", _frames(decoded))
    df = df.withColumns({"_n": F.size("_frames").cast("long"), "_diffs": frame_diffs(F.col("_frames"))})
    return df.withColumns(
        {
            "_unsorted": F.exists("_diffs", lambda d: d < 0),
            "_gaps": F.size(F.filter("_diffs", lambda d: d > 1)).cast("long"),
            "_max_diff": F.array_max("_diffs"),
        }
    )


def frame_issues(decoded: DataFrame) -> DataFrame:
    """One row per issue: wrong point count, unsorted frames, or more than ten frame gaps."""
    df = with_frame_measures(decoded)
    head = F.format_string("Window %d (ego=%d", "sample_id", "ego_id")
    issues = F.array(
        F.when(F.col("_n") != EXPECTED_POINTS, F.struct(
            F.lit(1).cast("long").alias("issue_order"), F.lit("frame_count").alias("issue"),
            F.concat(head, F.format_string(", %s): has %d frames, expected %d", "scenario_type", "_n",
                                           F.lit(EXPECTED_POINTS))).alias("message"))),
        F.when(F.col("_unsorted"), F.struct(
            F.lit(2).cast("long").alias("issue_order"), F.lit("not_sorted").alias("issue"),
            F.concat(head, F.lit("): frames not sorted")).alias("message"))),
        F.when((F.col("_n") >= 2) & (F.col("_gaps") > MAX_GAPS), F.struct(
            F.lit(3).cast("long").alias("issue_order"), F.lit("many_gaps").alias("issue"),
            F.concat(head, F.format_string("): %d frame-ID gaps (max gap=%d)", "_gaps", "_max_diff")).alias("message"))),
    )
    df = df.select("sample_id", "ego_id", "scenario_type", F.explode(F.array_compact(issues)).alias("_i"))
    return df.select("sample_id", "ego_id", "scenario_type", "_i.issue_order", "_i.issue", "_i.message")


def first_frame_issues(decoded: DataFrame, k: int = 20) -> DataFrame:
    """The first k issues by (sample_id, issue_order) and how many others remain.

    The top k is a distributed take-ordered; the total is a separate count.
    """
    issues = frame_issues(decoded)
    total = issues.agg(F.count(F.lit(1))).scalar()
    first = issues.orderBy("sample_id", "issue_order").limit(k)
    # at most k rows from here on
    w = Window.orderBy("sample_id", "issue_order")
    first = first.withColumn("rank", F.row_number().over(w).cast("long"))
    shown = F.count(F.lit(1)).over(Window.partitionBy())
    return first.select("rank", "sample_id", "issue", "message", (total - shown).alias("remaining"))


def trajectory_lengths(decoded: DataFrame) -> DataFrame:
    """Stored rows per trajectory point count, with their share of all rows."""
    counts = decoded.groupBy(F.size("ego_trajectory").cast("long").alias("n_frames")).agg(
        F.count(F.lit(1)).alias("windows")
    )
    total = decoded.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("pct", 100.0 * F.col("windows") / total)


def frame_count_stats(stored: DataFrame) -> DataFrame:
    """Range and mean of the stored ego_frame_count, whether all are 50, and nulls."""
    c = F.col("ego_frame_count")
    return stored.agg(
        F.count(c).alias("rows"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.avg(c).alias("mean"),
        F.coalesce(F.bool_and(c == EXPECTED_POINTS), F.lit(True)).alias("all_50"),
        F.count_if(c.isNull()).alias("missing"),
    )


def frame_steps(decoded: DataFrame) -> DataFrame:
    """Frame-id steps between consecutive points over all stored rows."""
    df = with_frame_measures(decoded)
    gapped = F.filter("_diffs", lambda d: d > 1)
    per_row = df.select(
        F.size("_diffs").alias("_t"),
        F.size(F.filter("_diffs", lambda d: d == 1)).alias("_c"),
        F.size(gapped).alias("_g"),
        F.aggregate(gapped, F.lit(0).cast("long"), lambda acc, d: acc + d).alias("_gsum"),
        F.array_min(gapped).alias("_gmin"),
        F.array_max(gapped).alias("_gmax"),
    )
    agg = per_row.agg(
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("transitions"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("consecutive"),
        F.coalesce(F.sum("_g"), F.lit(0)).cast("long").alias("gapped"),
        F.sum("_gsum").alias("_gsum"),
        F.min("_gmin").alias("min_gap"),
        F.max("_gmax").alias("max_gap"),
    )
    t = F.col("transitions")
    return agg.select(
        "transitions", "consecutive", "gapped",
        F.when(t > 0, 100.0 * F.col("consecutive") / t).alias("consecutive_pct"),
        F.when(t > 0, 100.0 * F.col("gapped") / t).alias("gapped_pct"),
        F.col("min_gap").cast("long"), F.col("max_gap").cast("long"),
        F.when(F.col("gapped") > 0, F.col("_gsum") / F.col("gapped")).alias("mean_gap"),
    )


def window_durations(stored: DataFrame) -> DataFrame:
    """Min, max and mean window duration in seconds, and how many span exactly 4.9 s."""
    span = F.col("window_end_frame") - F.col("window_start_frame")
    d = span / 10.0
    return stored.agg(
        F.min(d).alias("min_s"), F.max(d).alias("max_s"), F.avg(d).alias("mean_s"),
        F.count_if(span == EXPECTED_POINTS - 1).alias("exactly_4_9"),
    )


def frames_by_type(decoded: DataFrame) -> DataFrame:
    """Per stored scenario type: windows and whether every one has exactly 50 points."""
    return decoded.groupBy("scenario_type").agg(
        F.count(F.lit(1)).alias("windows"),
        F.bool_and(F.size("ego_trajectory") == EXPECTED_POINTS).alias("all_50"),
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over a ``stored_samples`` view; trajectories decode with json_transform.

_FRAMES_CTE = """
WITH d0 AS (
  SELECT *, coalesce(list_transform(json_transform(ego_trajectory, '[{"frame": "BIGINT"}]'),
                                    lambda p: p.frame), []) AS fr
  FROM stored_samples),
d AS (SELECT *, len(fr) AS n, list_transform(range(1, len(fr)), lambda i: fr[i + 1] - fr[i]) AS diffs FROM d0)"""

FRAME_ISSUES_SQL = f"""{_FRAMES_CTE},
m AS (SELECT *, len(list_filter(diffs, lambda x: x < 0)) > 0 AS unsorted,
             len(list_filter(diffs, lambda x: x > 1)) AS gaps, list_max(diffs) AS mx FROM d)
SELECT sample_id, ego_id, scenario_type, CAST(1 AS BIGINT) AS issue_order, 'frame_count' AS issue,
       format('Window {{}} (ego={{}}, {{}}): has {{}} frames, expected 50', sample_id, ego_id, scenario_type, n) AS message
FROM m WHERE n <> 50
UNION ALL
SELECT sample_id, ego_id, scenario_type, 2, 'not_sorted', format('Window {{}} (ego={{}}): frames not sorted', sample_id, ego_id)
FROM m WHERE unsorted
UNION ALL
SELECT sample_id, ego_id, scenario_type, 3, 'many_gaps',
       format('Window {{}} (ego={{}}): {{}} frame-ID gaps (max gap={{}})', sample_id, ego_id, gaps, mx)
FROM m WHERE n >= 2 AND gaps > 10
"""

TRAJECTORY_LENGTHS_SQL = f"""{_FRAMES_CTE}
SELECT CAST(n AS BIGINT) AS n_frames, count(*) AS windows,
       100.0 * count(*) / (SELECT count(*) FROM stored_samples) AS pct
FROM d GROUP BY n
"""

FRAME_COUNT_STATS_SQL = """
SELECT count(ego_frame_count) AS rows, min(ego_frame_count) AS min, max(ego_frame_count) AS max,
       avg(ego_frame_count) AS mean, coalesce(bool_and(ego_frame_count = 50), true) AS all_50,
       count(*) - count(ego_frame_count) AS missing
FROM stored_samples
"""

FRAME_STEPS_SQL = f"""{_FRAMES_CTE},
s AS (SELECT unnest(diffs) AS step FROM d)
SELECT count(step) AS transitions, CAST(count_if(step = 1) AS BIGINT) AS consecutive,
       CAST(count_if(step > 1) AS BIGINT) AS gapped,
       CASE WHEN count(step) > 0 THEN 100.0 * count_if(step = 1) / count(step) END AS consecutive_pct,
       CASE WHEN count(step) > 0 THEN 100.0 * count_if(step > 1) / count(step) END AS gapped_pct,
       min(step) FILTER (WHERE step > 1) AS min_gap, max(step) FILTER (WHERE step > 1) AS max_gap,
       avg(step) FILTER (WHERE step > 1) AS mean_gap
FROM (SELECT step FROM s UNION ALL SELECT NULL WHERE false)
"""

WINDOW_DURATIONS_SQL = """
SELECT min((window_end_frame - window_start_frame) / 10.0) AS min_s,
       max((window_end_frame - window_start_frame) / 10.0) AS max_s,
       avg((window_end_frame - window_start_frame) / 10.0) AS mean_s,
       CAST(count_if(window_end_frame - window_start_frame = 49) AS BIGINT) AS exactly_4_9
FROM stored_samples
"""

FRAMES_BY_TYPE_SQL = f"""{_FRAMES_CTE}
SELECT scenario_type, count(*) AS windows, bool_and(n = 50) AS all_50 FROM d GROUP BY scenario_type
"""
