"""Complete vehicle tracks for replay in a simulator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.operators.clean import CLEAN_TRACKS_SQL

#: Longest dropout, in frames, that is filled; a longer one starts a new segment.
MAX_MISSING = 10


def gap_filled_tracks(clean: DataFrame, max_missing: int = MAX_MISSING) -> DataFrame:
    """Clean rows plus one row for each frame of a short dropout, in segments without gaps.

    Position, speed and acceleration of an added row lie on the line between the rows around
    it; its lane is that of the row before. One window per track finds all dropouts.
    """
    track = Window.partitionBy("recording_id", "Vehicle_ID").orderBy("Frame_ID")
    values = ["x_m", "y_m", "speed_ms", "accel_ms2"]
    rows = clean.select("recording_id", "Vehicle_ID", "Frame_ID", *values, "Lane_ID",
                        *[F.lag(c).over(track).alias(f"_{c}") for c in ["Frame_ID", *values, "Lane_ID"]])
    step = F.col("Frame_ID") - F.col("_Frame_ID")
    breaks = F.sum((F.coalesce(step, F.lit(1)) > max_missing + 1).cast("long"))
    rows = rows.withColumn("segment", 1 + breaks.over(track.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.when(step <= max_missing + 1, F.col("_Frame_ID") + 1).otherwise(F.col("Frame_ID"))
    rows = rows.withColumn("_frame", F.explode(F.sequence(first, "Frame_ID")))
    added = F.col("_frame") < F.col("Frame_ID")
    share = (F.col("_frame") - F.col("_Frame_ID")) / step
    return rows.select(
        "recording_id", "Vehicle_ID", F.col("_frame").alias("Frame_ID"), "segment",
        *[F.when(added, F.col(f"_{c}") + (F.col(c) - F.col(f"_{c}")) * share).otherwise(F.col(c)).alias(c) for c in values],
        F.when(added, F.col("_Lane_ID")).otherwise(F.col("Lane_ID")).alias("Lane_ID"), added.alias("filled"),
    )


# DuckDB statement over ``track_points``.
GAP_FILLED_TRACKS_SQL = f"""
WITH c AS ({CLEAN_TRACKS_SQL}),
n AS (SELECT *, lead(Frame_ID) OVER w AS f2, lead(x_m) OVER w AS x2, lead(y_m) OVER w AS y2,
             lead(speed_ms) OVER w AS v2, lead(accel_ms2) OVER w AS a2, lag(Frame_ID) OVER w AS f0
      FROM c WINDOW w AS (PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID)),
s AS (SELECT *, 1 + count(*) FILTER (WHERE Frame_ID - f0 > 11) OVER (
        PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID) AS segment FROM n)
SELECT recording_id, Vehicle_ID, Frame_ID, segment, x_m, y_m, speed_ms, accel_ms2, Lane_ID, false AS filled FROM s
UNION ALL
SELECT recording_id, Vehicle_ID, Frame_ID + i, segment, x_m + (x2 - x_m) * i / (f2 - Frame_ID),
       y_m + (y2 - y_m) * i / (f2 - Frame_ID), speed_ms + (v2 - speed_ms) * i / (f2 - Frame_ID),
       accel_ms2 + (a2 - accel_ms2) * i / (f2 - Frame_ID), Lane_ID, true
FROM s JOIN range(1, 11) t(i) ON i < f2 - Frame_ID AND f2 - Frame_ID <= 11
"""
