"""Clean raw observations into unique, converted vehicle tracks.

Rules, in order: null out non-finite values and drop rows missing a mandatory field; keep the
first row in file order per (recording, vehicle, frame); keep the road segment and known lanes;
convert to SI units; take the previous row's lane, speed and position; drop implausible rows.

All per-track work runs over one hash partitioning on (recording_id, Vehicle_ID): the duplicate
test and the lags share a single exchange and a single sort. A track is one vehicle's pass over a
1,650 ft segment, so it stays small, unless a stuck logger repeats its lines. Such tracks are found
by a count first, and an aggregate that combines lines before its shuffle reduces them to one row
per frame, so no task gathers the repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmine.config import FT_TO_M, CleanConfig
from trackmine.functions.numeric import finite_or_null
from trackmine.plans.stage import materialize
from trackmine.plans.store import write_by_recording
from trackmine.schemas import (
    CLEAN_COLUMNS,
    DOUBLE_SOURCE,
    FILL_VALUES,
    MANDATORY,
    RAW_COLUMNS,
)

TRACK = ["recording_id", "Vehicle_ID"]
RULES = ["missing", "duplicate", "segment", "lane", "monotonic", "plausibility"]


def _coerce(raw: DataFrame) -> DataFrame:
    """Non-finite doubles become null; ``_missing`` marks rows lacking a mandatory field."""
    df = raw.withColumns({c: finite_or_null(c) for c in DOUBLE_SOURCE})
    missing = F.lit(False)
    for c in MANDATORY:
        missing = missing | F.col(c).isNull()
    return df.withColumn("_missing", missing)


def _fill(df: DataFrame) -> DataFrame:
    return df.fillna(FILL_VALUES)


def coerce_and_fill(raw: DataFrame) -> DataFrame:
    """Drop rows missing a mandatory field, fill pointers with 0 and headways with -1.0."""
    return _fill(_coerce(raw).filter(~F.col("_missing"))).select(*RAW_COLUMNS)


def _flag_first(df: DataFrame) -> DataFrame:
    """``_first``: the row is the first complete one in file order for its vehicle and frame.

    Rows are ordered by frame, then complete rows before incomplete ones, then line number, so
    a row is a duplicate exactly when the row before it has the same frame and is complete.
    """
    w = Window.partitionBy(*TRACK).orderBy("Frame_ID", "_missing", "line_no")
    prev_frame = F.lag("Frame_ID").over(w)
    prev_missing = F.lag("_missing").over(w)
    dup = prev_frame.isNotNull() & (prev_frame == F.col("Frame_ID")) & ~prev_missing
    return df.withColumn("_first", ~F.col("_missing") & ~F.coalesce(dup, F.lit(False)))


def on_segment(cfg: CleanConfig) -> Column:
    return F.col("Local_Y").between(0.0, cfg.segment_length_ft) & (F.col("Local_X") > 0)


def in_lane(cfg: CleanConfig) -> Column:
    return F.col("Lane_ID").between(cfg.min_lane, cfg.max_lane)


def plausible(cfg: CleanConfig) -> Column:
    """Speed, acceleration, length and width within bounds, after conversion to metres."""
    checks = [
        ("v_Vel", cfg.speed_ms),
        ("v_Acc", cfg.accel_ms2),
        ("v_Length", cfg.length_m),
        ("v_Width", cfg.width_m),
    ]
    cond = F.lit(True)
    for name, (lo, hi) in checks:
        cond = cond & (F.col(name) * FT_TO_M).between(lo, hi)
    return cond


def _convert(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "x_m": F.col("Local_X") * FT_TO_M,
            "y_m": F.col("Local_Y") * FT_TO_M,
            "speed_ms": F.col("v_Vel") * FT_TO_M,
            "accel_ms2": F.col("v_Acc") * FT_TO_M,
            "length_m": F.col("v_Length") * FT_TO_M,
            "width_m": F.col("v_Width") * FT_TO_M,
            "time_s": F.col("Global_Time") / 1000.0,
        }
    )


def _add_lags(df: DataFrame) -> DataFrame:
    """Previous surviving row's lane, speed and position (own values on the first row)."""
    w = Window.partitionBy(*TRACK).orderBy("Frame_ID")
    return df.withColumns(
        {
            "prev_lane": F.coalesce(F.lag("Lane_ID").over(w), F.col("Lane_ID")),
            "prev_speed": F.coalesce(F.lag("speed_ms").over(w), F.col("speed_ms")),
            "prev_x": F.coalesce(F.lag("x_m").over(w), F.col("x_m")),
            "prev_y": F.coalesce(F.lag("y_m").over(w), F.col("y_m")),
            "lateral_disp": F.abs(F.col("x_m") - F.lag("x_m").over(w)),
        }
    )


def _combine_repeats(df: DataFrame, cfg: CleanConfig) -> DataFrame:
    """Reduce tracks with far more lines than frames to the first complete line of each frame.

    Other tracks pass unchanged, and without crowded tracks the plan is that of ``df``. Lines
    without a vehicle count as one track per recording.
    """
    frames = F.coalesce(F.max("Frame_ID") - F.min("Frame_ID") + 1, F.lit(0))
    tracks = df.groupBy(*TRACK).agg(F.count(F.lit(1)).alias("_lines"), frames.alias("_frames"))
    crowded = tracks.where(F.col("_lines") > F.least(2 * F.col("_frames") + cfg.spare_lines, F.lit(cfg.most_lines)))
    crowded = crowded.select(*[F.col(c).alias(f"_{c}") for c in TRACK])
    if crowded.isEmpty():
        return df
    crowded = materialize(crowded, "crowded-tracks")
    same = F.col(TRACK[0]).eqNullSafe(F.col(f"_{TRACK[0]}")) & F.col(TRACK[1]).eqNullSafe(F.col(f"_{TRACK[1]}"))
    keys = [*TRACK, "Frame_ID"]
    line = F.struct("line_no", *[c for c in df.columns if c not in (*keys, "line_no")])
    first = df.join(crowded, same, "left_semi").groupBy(*keys).agg(F.min(F.when(~F.col("_missing"), line)).alias("_line"))
    first = first.where("_line is not null").select(*keys, "_line.*")
    return df.join(crowded, same, "left_anti").unionByName(first)


def _firsts(raw: DataFrame, cfg: CleanConfig) -> DataFrame:
    """Lines with the ``_first`` flag; incomplete lines are dropped only after the window.

    Keeping them through the window means no filter on the coerced values sits right above
    the source, so parsed text columns are computed once per row instead of being
    substituted into a pushed-down filter.
    """
    return _flag_first(_combine_repeats(_coerce(raw.select(*RAW_COLUMNS)), cfg))


def _first_lines(raw: DataFrame, rule: Column) -> DataFrame:
    """Per vehicle and frame: the first complete line, its rule's number from 0 to 7, and line counts.

    Everything is a whole number, so the aggregate combines lines before its shuffle in place.
    """
    complete = ~F.col("_missing")
    return _coerce(raw.select(*RAW_COLUMNS)).groupBy(*TRACK, "Frame_ID").agg(
        F.count_if(complete).alias("complete"), F.count_if("_missing").alias("missing"),
        F.min(F.when(complete, F.col("line_no") * 8 + rule)).alias("_line"),
    ).withColumns({"line_no": F.floor(F.col("_line") / 8), "rule": F.pmod("_line", F.lit(8))})


def dedup_first(raw: DataFrame, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """One row per (recording, vehicle, frame): the first complete one in file order."""
    df = _firsts(raw, cfg)
    return _fill(df.filter("_first")).select(*RAW_COLUMNS)


def road_filters(raw: DataFrame, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Deduplicated rows on the segment, in known lanes, with plausible motion and size."""
    df = _firsts(raw, cfg)
    df = df.filter(F.col("_first") & on_segment(cfg) & in_lane(cfg) & plausible(cfg))
    return _fill(df).select(*RAW_COLUMNS)


def monotonic_frames(raw: DataFrame, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Optional file-order rule: drop rows whose frame is below an earlier line's frame.

    The default cleaning skips this step; it keeps every row this query would drop only when
    a vehicle's lines are out of file order.
    """
    on_road = F.when(on_segment(cfg) & in_lane(cfg), 1).otherwise(0)
    df = _first_lines(raw, on_road).filter("rule = 1")
    w = Window.partitionBy(*TRACK).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_earlier_max", F.max("Frame_ID").over(w))
    df = df.filter(F.col("_earlier_max").isNull() | (F.col("Frame_ID") >= F.col("_earlier_max")))
    return df.select("recording_id", "Vehicle_ID", "Frame_ID", "line_no")


def clean_tracks(raw: DataFrame, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Clean tracks with SI columns and lagged fields, ready for scenario detection.

    Lags are taken before the plausibility test, so ``prev_*`` and ``lateral_disp`` may refer
    to a row that the test later drops.
    """
    df = _firsts(raw, cfg)
    df = df.filter(F.col("_first") & on_segment(cfg) & in_lane(cfg))
    df = _add_lags(_convert(_fill(df)))
    return df.filter(plausible(cfg)).select(*CLEAN_COLUMNS)


def cleaning_funnel(raw: DataFrame, cfg: CleanConfig = CleanConfig()) -> DataFrame:
    """Rows removed by each rule per recording, each row charged to the first rule it fails."""
    checks = {"segment": on_segment(cfg), "lane": in_lane(cfg), "plausibility": plausible(cfg)}
    rule = F.coalesce(*[F.when(~check, F.lit(k + 1)) for k, check in enumerate(checks.values())], F.lit(0))
    removed = {"missing": F.sum("missing"), "duplicate": F.sum(F.greatest(F.col("complete") - 1, F.lit(0))), "monotonic": F.lit(0).cast("long")}
    removed |= {name: F.count_if(F.col("rule") == k + 1) for k, name in enumerate(checks)}
    per_rec = _first_lines(raw, rule).groupBy("recording_id").agg(
        F.sum(F.col("complete") + F.col("missing")).alias("raw_rows"), *[removed[r].alias(f"n_{r}") for r in RULES])
    # one row per rule, rows_before reduced by every earlier rule's removals
    parts = []
    for i, r in enumerate(RULES):
        earlier = sum((F.col(f"n_{p}") for p in RULES[:i]), F.lit(0))
        parts.append(
            F.struct(
                F.lit(r).alias("rule"),
                F.lit(i + 1).cast("long").alias("rule_order"),
                (F.col("raw_rows") - earlier).alias("rows_before"),
                F.col(f"n_{r}").alias("rows_removed"),
            )
        )
    out = per_rec.select("recording_id", F.inline(F.array(*parts)))
    return out.withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))


def clean_profile(clean: DataFrame) -> DataFrame:
    """Rows, distinct vehicles and frame range per recording with clean rows.

    Aggregates per track first, on the partitioning the clean table already has, then per
    recording; no distinct-count expansion is needed.
    """
    per_track = clean.groupBy(*TRACK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("Frame_ID").alias("first"),
        F.max("Frame_ID").alias("last"),
    )
    return per_track.groupBy("recording_id").agg(
        F.sum("rows").alias("clean_rows"),
        F.count(F.lit(1)).alias("vehicles"),
        F.min("first").alias("first_frame"),
        F.max("last").alias("last_frame"),
    )


def write_clean(clean: DataFrame, path: str) -> None:
    """Store clean tracks partitioned by recording; rerunning a recording replaces it."""
    write_by_recording(clean, path, ["Vehicle_ID", "Frame_ID"])


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over a ``track_points`` view that state what the cleaning returns. The
# tests run them next to the Spark operators; dedup is written with row_number here, not
# with the lag test used above.

_FINITE = ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in DOUBLE_SOURCE
)
_MANDATORY_OK = " AND ".join(f"{c} IS NOT NULL" for c in MANDATORY)

COERCED_SQL = f"""
SELECT recording_id, line_no, Vehicle_ID, Frame_ID, Total_Frames, Global_Time, v_Class, Lane_ID,
       Preceding, Following, {_FINITE}
FROM track_points
"""

COERCE_AND_FILL_SQL = f"""
SELECT recording_id, line_no, Vehicle_ID, Frame_ID, Total_Frames, Global_Time, Local_X, Local_Y,
       Global_X, Global_Y, v_Length, v_Width, v_Class, v_Vel, v_Acc, Lane_ID,
       coalesce(Preceding, 0) AS Preceding, coalesce(Following, 0) AS Following,
       coalesce(Space_Headway, -1.0) AS Space_Headway, coalesce(Time_Headway, -1.0) AS Time_Headway
FROM ({COERCED_SQL}) WHERE {_MANDATORY_OK}
"""

DEDUP_FIRST_SQL = f"""
SELECT * FROM ({COERCE_AND_FILL_SQL})
QUALIFY row_number() OVER (PARTITION BY recording_id, Vehicle_ID, Frame_ID ORDER BY line_no) = 1
"""

_ON_ROAD = "Local_Y BETWEEN 0 AND 1650 AND Local_X > 0 AND Lane_ID BETWEEN 1 AND 6"
_PLAUSIBLE = (
    "v_Vel * 0.3048 BETWEEN 0 AND 50 AND v_Acc * 0.3048 BETWEEN -10 AND 10 "
    "AND v_Length * 0.3048 BETWEEN 1 AND 30 AND v_Width * 0.3048 BETWEEN 0.5 AND 5"
)

ROAD_FILTERS_SQL = f"SELECT * FROM ({DEDUP_FIRST_SQL}) WHERE {_ON_ROAD} AND {_PLAUSIBLE}"

MONOTONIC_FRAMES_SQL = f"""
SELECT recording_id, Vehicle_ID, Frame_ID, line_no FROM (
  SELECT *, max(Frame_ID) OVER (PARTITION BY recording_id, Vehicle_ID ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM ({DEDUP_FIRST_SQL}) WHERE {_ON_ROAD})
WHERE earlier_max IS NULL OR Frame_ID >= earlier_max
"""

CLEAN_TRACKS_SQL = f"""
SELECT recording_id, Vehicle_ID, Frame_ID, Total_Frames, Global_Time, Local_X, Local_Y, Global_X,
       Global_Y, v_Length, v_Width, v_Class, v_Vel, v_Acc, Lane_ID, Preceding, Following,
       Space_Headway, Time_Headway, x_m, y_m, speed_ms, accel_ms2, length_m, width_m, time_s,
       prev_lane, prev_speed, prev_x, prev_y, lateral_disp
FROM (
  SELECT *,
    coalesce(lag(Lane_ID) OVER w, Lane_ID) AS prev_lane,
    coalesce(lag(speed_ms) OVER w, speed_ms) AS prev_speed,
    coalesce(lag(x_m) OVER w, x_m) AS prev_x,
    coalesce(lag(y_m) OVER w, y_m) AS prev_y,
    abs(x_m - lag(x_m) OVER w) AS lateral_disp
  FROM (
    SELECT *, Local_X * 0.3048 AS x_m, Local_Y * 0.3048 AS y_m, v_Vel * 0.3048 AS speed_ms,
           v_Acc * 0.3048 AS accel_ms2, v_Length * 0.3048 AS length_m,
           v_Width * 0.3048 AS width_m, Global_Time / 1000.0 AS time_s
    FROM ({DEDUP_FIRST_SQL}) WHERE {_ON_ROAD})
  WINDOW w AS (PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID))
WHERE speed_ms BETWEEN 0 AND 50 AND accel_ms2 BETWEEN -10 AND 10
  AND length_m BETWEEN 1 AND 30 AND width_m BETWEEN 0.5 AND 5
"""

CLEANING_FUNNEL_SQL = f"""
WITH c AS (SELECT *, NOT ({_MANDATORY_OK}) AS is_missing FROM ({COERCED_SQL})),
ranked AS (
  SELECT *, CASE WHEN is_missing THEN NULL ELSE row_number() OVER (
      PARTITION BY recording_id, Vehicle_ID, Frame_ID, is_missing ORDER BY line_no) END AS rn
  FROM c),
tagged AS (
  SELECT recording_id, CASE
    WHEN is_missing THEN 'missing'
    WHEN rn > 1 THEN 'duplicate'
    WHEN NOT (Local_Y BETWEEN 0 AND 1650 AND Local_X > 0) THEN 'segment'
    WHEN NOT (Lane_ID BETWEEN 1 AND 6) THEN 'lane'
    WHEN NOT ({_PLAUSIBLE}) THEN 'plausibility' END AS rule
  FROM ranked),
rules AS (SELECT * FROM (VALUES ('missing', 1), ('duplicate', 2), ('segment', 3), ('lane', 4),
                                ('monotonic', 5), ('plausibility', 6)) r(rule, rule_order)),
counts AS (
  SELECT r.recording_id, rules.rule, rules.rule_order,
         (SELECT count(*) FROM tagged t WHERE t.recording_id = r.recording_id AND t.rule = rules.rule) AS removed,
         (SELECT count(*) FROM tagged t WHERE t.recording_id = r.recording_id) AS raw_rows
  FROM (SELECT DISTINCT recording_id FROM tagged) r, rules)
SELECT recording_id, rule, CAST(rule_order AS BIGINT) AS rule_order,
       raw_rows - coalesce(sum(removed) OVER (PARTITION BY recording_id ORDER BY rule_order
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before,
       removed AS rows_removed,
       raw_rows - sum(removed) OVER (PARTITION BY recording_id ORDER BY rule_order
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_after
FROM counts
"""

CLEAN_PROFILE_SQL = f"""
SELECT recording_id, count(*) AS clean_rows, count(DISTINCT Vehicle_ID) AS vehicles,
       min(Frame_ID) AS first_frame, max(Frame_ID) AS last_frame
FROM ({CLEAN_TRACKS_SQL}) GROUP BY recording_id
"""
