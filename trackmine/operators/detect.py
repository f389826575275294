"""Detect car following, on-ramp merges and lane cut-ins in clean tracks.

Every detector works per track with window functions over the (recording_id, Vehicle_ID)
partitioning of the clean table, so the only extra exchanges are the leader self-join of car
following and the cutter lookup of cut-ins. Both are equi-joins on a vehicle key (the cutter
lookup adds a frame bucket so a +-10 frame range becomes an equi-join with bounded fan-out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.config import FT_TO_M, DetectConfig
from trackmine.functions.numeric import round_half_even, safe_div
from trackmine.operators.clean import CLEAN_TRACKS_SQL
from trackmine.plans.stage import materialize
from trackmine.plans.store import write_by_recording
from trackmine.schemas import EVENT_COLUMNS, SCENARIO_TYPES

TRACK = ["recording_id", "Vehicle_ID"]
# Vehicle ids per block when events are ranked within a recording.
EGO_BLOCK = 4096
# Width of the frame buckets that turn short frame ranges into equi-join keys. A range no
# wider than the bucket touches at most two buckets.
FRAME_BUCKET = 64


def _track_window():
    return Window.partitionBy(*TRACK).orderBy("Frame_ID")


def frame_bucket(frame) -> F.Column:
    """Bucket number of a frame (floor division, also for negative frames)."""
    col = F.col(frame) if isinstance(frame, str) else frame
    return F.floor(col / FRAME_BUCKET)


def bucket_range(lo: F.Column, hi: F.Column) -> F.Column:
    """Array of the buckets a frame range [lo, hi] touches."""
    return F.sequence(frame_bucket(lo), frame_bucket(hi))


# --------------------------------------------------------------------------- car following


def leader_matches(clean: DataFrame) -> DataFrame:
    """Each clean row naming a leader, paired with the leader's clean row at the same frame."""
    ego = clean.filter(F.col("Preceding") != 0).select(
        "recording_id",
        F.col("Vehicle_ID").alias("ego_id"),
        F.col("Frame_ID").alias("frame"),
        F.col("Preceding").alias("leader_id"),
        F.col("Lane_ID").alias("ego_lane"),
        F.col("y_m").alias("ego_y_m"),
        F.col("speed_ms").alias("ego_speed_ms"),
    )
    leader = clean.select(
        "recording_id",
        F.col("Vehicle_ID").alias("leader_id"),
        F.col("Frame_ID").alias("frame"),
        F.col("Lane_ID").alias("leader_lane"),
        F.col("y_m").alias("leader_y_m"),
        F.col("speed_ms").alias("leader_speed_ms"),
    )
    out = ego.join(leader, ["recording_id", "leader_id", "frame"], "inner")
    return out.select(
        "recording_id", "ego_id", "frame", "leader_id", "ego_lane", "leader_lane",
        "ego_y_m", "leader_y_m", "ego_speed_ms", "leader_speed_ms",
        F.abs(F.col("leader_y_m") - F.col("ego_y_m")).alias("gap_m"),
    )


def leader_runs(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """Runs of a constant non-zero leader per track, measured against the leader's rows.

    Zero-leader rows are dropped before numbering, so ``A, A, 0, 0, A`` is one run and missing
    frames never end a run. A left join keeps unmatched rows so one aggregate sees both the
    run length and the matched rows.
    """
    w = _track_window()
    led = clean.filter(F.col("Preceding") != 0).select(
        "recording_id", "Vehicle_ID", "Frame_ID", "Preceding", "Lane_ID", "y_m", "speed_ms"
    )
    changed = F.coalesce(F.lag("Preceding").over(w) != F.col("Preceding"), F.lit(True))
    led = led.withColumn("_new", changed.cast("long"))
    led = led.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    leader = clean.select(
        "recording_id",
        F.col("Vehicle_ID").alias("Preceding"),
        "Frame_ID",
        F.col("Lane_ID").alias("_l_lane"),
        F.col("y_m").alias("_l_y"),
    )
    j = led.join(leader, ["recording_id", "Preceding", "Frame_ID"], "left")
    matched = F.col("_l_y").isNotNull()
    gap = F.abs(F.col("_l_y") - F.col("y_m"))
    moving = matched & (F.col("speed_ms") > cfg.moving_speed_ms)
    runs = j.groupBy("recording_id", "Vehicle_ID", "_run").agg(
        F.min("Preceding").alias("leader_id"),
        F.min("Frame_ID").alias("start_frame"),
        F.max("Frame_ID").alias("end_frame"),
        F.count(F.lit(1)).alias("run_rows"),
        F.count("_l_y").alias("matched_rows"),
        F.avg(F.when(matched, (F.col("Lane_ID") == F.col("_l_lane")).cast("double"))).alias(
            "same_lane_ratio"
        ),
        F.avg(F.when(matched, gap)).alias("mean_gap_m"),
        F.avg(F.when(moving, safe_div(gap, F.col("speed_ms")))).alias("mean_thw_s"),
        F.count_if(moving).alias("moving_rows"),
    )
    return runs.select(
        "recording_id", F.col("Vehicle_ID").alias("ego_id"), "leader_id", "start_frame",
        "end_frame", "run_rows", "matched_rows", "same_lane_ratio", "mean_gap_m",
        "mean_thw_s", "moving_rows",
    )


def car_following(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """Runs long enough, in the leader's lane, at a short and steady gap.

    A run whose ego never moves faster than ``moving_speed_ms`` passes the headway test and
    reports a headway of 0.
    """
    runs = leader_runs(clean, cfg)
    thw_ok = (F.col("moving_rows") == 0) | F.col("mean_thw_s").between(cfg.min_thw_s, cfg.max_thw_s)
    ok = (
        (F.col("run_rows") >= cfg.min_run_rows)
        & (F.col("matched_rows") >= cfg.min_run_rows)
        & (F.col("same_lane_ratio") >= cfg.min_same_lane_ratio)
        & (F.col("mean_gap_m") <= cfg.max_gap_m)
        & thw_ok
    )
    return runs.filter(ok).select(
        "recording_id",
        F.lit("car_following").alias("scenario_type"),
        "ego_id",
        "start_frame",
        "end_frame",
        "leader_id",
        F.col("run_rows").alias("duration_frames"),
        round_half_even("mean_gap_m", 2).alias("avg_gap_m"),
        F.when(F.col("moving_rows") == 0, F.lit(0.0))
        .otherwise(round_half_even("mean_thw_s", 2))
        .alias("avg_thw_s"),
    )


# --------------------------------------------------------------------------- on-ramp merge


def _transitions(clean: DataFrame, cfg: DetectConfig, scale: float) -> DataFrame:
    w = _track_window()
    back = F.sum("lateral_disp").over(w.rangeBetween(-cfg.merge_lookback_frames, 0))
    df = clean.select("recording_id", "Vehicle_ID", "Frame_ID", "Lane_ID", "lateral_disp")
    df = df.withColumns(
        {
            "_next_lane": F.lead("Lane_ID").over(w),
            "_next_frame": F.lead("Frame_ID").over(w),
            "_sum": F.coalesce(back, F.lit(0.0)) + F.coalesce(F.lead("lateral_disp").over(w), F.lit(0.0)),
        }
    )
    df = df.filter(
        (F.col("Lane_ID") == cfg.ramp_lane) & F.col("_next_lane").isin(*cfg.mainline_lanes)
    )
    return df.select(
        "recording_id",
        F.col("Vehicle_ID").alias("ego_id"),
        F.col("Frame_ID").alias("start_frame"),
        F.col("_next_frame").alias("end_frame"),
        F.col("Lane_ID").alias("from_lane"),
        F.col("_next_lane").alias("to_lane"),
        (F.lit(scale) * F.col("_sum")).alias("lateral_sum_m"),
    )


def ramp_transitions(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """Every ramp-to-mainline step with 0.3048 x the summed lateral movement around it."""
    return _transitions(clean, cfg, FT_TO_M)


def onramp_merge(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """The first ramp-to-mainline step per vehicle whose scaled lateral sum is large enough.

    An earlier failing step does not block a later passing one.
    """
    t = _transitions(clean, cfg, cfg.lateral_scale)
    t = t.filter(F.col("lateral_sum_m") >= cfg.merge_min_lateral_m)
    first = Window.partitionBy("recording_id", "ego_id").orderBy("start_frame")
    t = t.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1)
    return t.select(
        "recording_id",
        F.lit("onramp_merge").alias("scenario_type"),
        "ego_id",
        "start_frame",
        "end_frame",
        "from_lane",
        "to_lane",
        round_half_even("lateral_sum_m", 2).alias("lateral_disp_m"),
    )


# --------------------------------------------------------------------------- lane cut-in


def _changes(clean: DataFrame, cfg: DetectConfig) -> DataFrame:
    w = _track_window()
    prev = F.lag("Preceding").over(w)
    before = F.avg("speed_ms").over(w.rangeBetween(-cfg.cutin_before_frames, 0))
    after = F.avg("speed_ms").over(w.rangeBetween(0, cfg.cutin_after_frames))
    df = clean.select(
        "recording_id", "Vehicle_ID", "Frame_ID", "Preceding", "speed_ms", "Space_Headway"
    ).withColumns({"_prev": prev, "_before": before, "_after": after})
    df = df.filter(
        F.col("_prev").isNotNull() & (F.col("Preceding") != 0) & (F.col("Preceding") != F.col("_prev"))
    )
    return df.select(
        "recording_id",
        F.col("Vehicle_ID").alias("ego_id"),
        F.col("Frame_ID").alias("cutin_frame"),
        F.col("_prev").alias("old_leader_id"),
        F.col("Preceding").alias("new_leader_id"),
        F.col("_before").alias("speed_before_ms"),
        F.col("_after").alias("speed_after_ms"),
        (F.col("_before") - F.col("_after")).alias("speed_drop_ms"),
        F.col("Space_Headway").alias("_headway_ft"),
    )


def leader_changes(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """Every change to a new non-zero leader, with the ego's mean speed before and after."""
    return _changes(clean, cfg).drop("_headway_ft")


def _with_lane_use(changes: DataFrame, clean: DataFrame, cfg: DetectConfig) -> DataFrame:
    """Count the new leader's rows and distinct lanes within +-cutin_lane_window frames.

    The range lookup is an equi-join on (recording, cutter, frame bucket); each change fans
    out to at most two buckets, so no change meets more than two buckets of the cutter's rows.
    """
    k = cfg.cutin_lane_window
    f = F.col("cutin_frame")
    left = changes.withColumn("_b", F.explode(bucket_range(f - k, f + k)))
    right = clean.select(
        "recording_id",
        F.col("Vehicle_ID").alias("new_leader_id"),
        F.col("Frame_ID").alias("_c_frame"),
        F.col("Lane_ID").alias("_c_lane"),
        frame_bucket("Frame_ID").alias("_b"),
    )
    cond = [
        left["recording_id"] == right["recording_id"],
        left["new_leader_id"] == right["new_leader_id"],
        left["_b"] == right["_b"],
        right["_c_frame"].between(f - k, f + k),
    ]
    j = left.join(right, cond, "left").select(left["*"], right["_c_frame"], right["_c_lane"])
    keys = [c for c in changes.columns]
    out = j.groupBy(*keys).agg(
        F.count("_c_frame").alias("cutter_rows"),
        F.size(F.collect_set("_c_lane")).cast("long").alias("lanes_used"),
    )
    return out.withColumn("changed_lane", F.col("lanes_used") > 1)


def cutter_lane_use(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """Whether each new leader used more than one lane around the change."""
    out = _with_lane_use(leader_changes(clean, cfg), clean, cfg)
    return out.select(
        "recording_id", "ego_id", "cutin_frame", F.col("new_leader_id").alias("cutter_id"),
        "cutter_rows", "lanes_used", "changed_lane",
    )


def lane_cutin(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """Leader changes where the new leader changed lane nearby and the ego slowed down.

    The speed test is cheap and runs before the cutter lookup.
    """
    ch = _changes(clean, cfg).filter(F.col("speed_drop_ms") >= cfg.cutin_min_speed_drop_ms)
    ch = _with_lane_use(ch, clean, cfg).filter("changed_lane")
    headway_m = F.col("_headway_ft") * FT_TO_M
    return ch.select(
        "recording_id",
        F.lit("lane_cutin").alias("scenario_type"),
        "ego_id",
        (F.col("cutin_frame") - cfg.cutin_before_frames).alias("start_frame"),
        (F.col("cutin_frame") + cfg.cutin_after_frames).alias("end_frame"),
        F.col("new_leader_id").alias("cutter_id"),
        "old_leader_id",
        "cutin_frame",
        round_half_even("speed_drop_ms", 3).alias("speed_drop_ms"),
        F.when(headway_m > 0, round_half_even(headway_m, 2)).alias("gap_after_m"),
    )


# --------------------------------------------------------------------------- all events


def _type_order() -> F.Column:
    order = F.lit(len(SCENARIO_TYPES) + 1)
    for i, name in reversed(list(enumerate(SCENARIO_TYPES))):
        order = F.when(F.col("scenario_type") == name, F.lit(i + 1)).otherwise(order)
    return order


def union_events(*frames: DataFrame) -> DataFrame:
    """Union event tables by name into the unified typed layout; missing columns are null."""
    base = ["recording_id", "scenario_type", "ego_id", "start_frame", "end_frame"]
    cols = []
    for frame in frames:
        present = set(frame.columns)
        cols.append(
            frame.select(
                *base,
                *[
                    (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
                    for n, t in EVENT_COLUMNS
                ],
            )
        )
    out = cols[0]
    for other in cols[1:]:
        out = out.unionByName(other)
    return out


def rank_events(events: DataFrame) -> DataFrame:
    """Number events within each recording by ego, start frame, type order and cut-in frame.

    The rank is built in three levels so no task orders a whole recording's events or egos:
    each ego's events are numbered locally; each ego's offset within its block of
    ``EGO_BLOCK`` consecutive vehicle ids comes from a running sum over one row per ego of
    the block; and each block's offset from a running sum over one row per block of the
    recording. A recording with most of the traffic is thus spread over its id blocks.
    """
    rec = "recording_id"
    per_ego = events.groupBy(rec, "ego_id").agg(F.count(F.lit(1)).alias("_n"))
    per_ego = per_ego.withColumn("_block", F.floor(F.col("ego_id") / EGO_BLOCK))
    in_block = Window.partitionBy(rec, "_block").orderBy("ego_id").rowsBetween(Window.unboundedPreceding, -1)
    per_ego = per_ego.withColumn("_in_block", F.coalesce(F.sum("_n").over(in_block), F.lit(0)))
    blocks = per_ego.groupBy(rec, "_block").agg(F.sum("_n").alias("_block_n"))
    earlier = Window.partitionBy(rec).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(rec, "_block", F.coalesce(F.sum("_block_n").over(earlier), F.lit(0)).alias("_before"))
    offsets = per_ego.join(blocks, [rec, "_block"]).select(
        rec, "ego_id", (F.col("_before") + F.col("_in_block")).alias("_off")
    )
    ev = events.join(offsets, [rec, "ego_id"])
    local = Window.partitionBy(rec, "ego_id").orderBy(
        "start_frame", _type_order(), F.col("cutin_frame").asc_nulls_first()
    )
    ev = ev.withColumn("event_rank", (F.col("_off") + F.row_number().over(local)).cast("long"))
    return ev.drop("_off")


def all_events(clean: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """All three scenario kinds in one table with a stable per-recording ``event_rank``.

    The detected events are stored once before ranking, because the ranking reads them twice
    (per-ego counts and the events themselves) and the detectors should run only once.
    """
    ev = union_events(car_following(clean, cfg), onramp_merge(clean, cfg), lane_cutin(clean, cfg))
    ranked = rank_events(materialize(ev, "detected"))
    return ranked.select(
        "recording_id", "scenario_type", "ego_id", "start_frame", "end_frame",
        *[n for n, _ in EVENT_COLUMNS], "event_rank",
    )


def write_events(events: DataFrame, path: str) -> None:
    """Store events by scenario type and recording, a type without events as an empty table."""
    write_by_recording(events, path, above={"scenario_type": SCENARIO_TYPES}, small=True)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over a ``track_points`` view, written with correlated subqueries over
# frame ranges instead of window frames and bucketed joins, as an independent statement of
# what the detectors return.


_W = "WINDOW w AS (PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID)"

LEADER_MATCHES_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL})
SELECT e.recording_id, e.Vehicle_ID AS ego_id, e.Frame_ID AS frame, e.Preceding AS leader_id,
       e.Lane_ID AS ego_lane, l.Lane_ID AS leader_lane, e.y_m AS ego_y_m, l.y_m AS leader_y_m,
       e.speed_ms AS ego_speed_ms, l.speed_ms AS leader_speed_ms, abs(l.y_m - e.y_m) AS gap_m
FROM clean e JOIN clean l
  ON l.recording_id = e.recording_id AND l.Vehicle_ID = e.Preceding AND l.Frame_ID = e.Frame_ID
WHERE e.Preceding <> 0
"""

LEADER_RUNS_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}),
led AS (
  SELECT recording_id, Vehicle_ID, Frame_ID, Preceding, Lane_ID, y_m, speed_ms,
         CASE WHEN lag(Preceding) OVER w = Preceding THEN 0 ELSE 1 END AS new_run
  FROM clean WHERE Preceding <> 0 {_W}),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID
                               ROWS UNBOUNDED PRECEDING) AS run
  FROM led),
m AS (
  SELECT r.*, l.Lane_ID AS l_lane, l.y_m AS l_y FROM runs r LEFT JOIN clean l
    ON l.recording_id = r.recording_id AND l.Vehicle_ID = r.Preceding AND l.Frame_ID = r.Frame_ID)
SELECT recording_id, Vehicle_ID AS ego_id, min(Preceding) AS leader_id, min(Frame_ID) AS start_frame,
       max(Frame_ID) AS end_frame, count(*) AS run_rows, count(l_y) AS matched_rows,
       avg(CASE WHEN l_y IS NOT NULL THEN CAST(Lane_ID = l_lane AS DOUBLE) END) AS same_lane_ratio,
       avg(CASE WHEN l_y IS NOT NULL THEN abs(l_y - y_m) END) AS mean_gap_m,
       avg(CASE WHEN l_y IS NOT NULL AND speed_ms > 1.0 THEN abs(l_y - y_m) / speed_ms END) AS mean_thw_s,
       count(CASE WHEN l_y IS NOT NULL AND speed_ms > 1.0 THEN 1 END) AS moving_rows
FROM m GROUP BY recording_id, Vehicle_ID, run
"""

CAR_FOLLOWING_SQL = f"""
SELECT recording_id, 'car_following' AS scenario_type, ego_id, start_frame, end_frame, leader_id,
       run_rows AS duration_frames, round_even(mean_gap_m * 100, 0) / 100 AS avg_gap_m,
       CASE WHEN moving_rows = 0 THEN 0.0 ELSE round_even(mean_thw_s * 100, 0) / 100 END AS avg_thw_s
FROM ({LEADER_RUNS_SQL})
WHERE run_rows >= 30 AND matched_rows >= 30 AND same_lane_ratio >= 0.8 AND mean_gap_m <= 80
  AND (moving_rows = 0 OR mean_thw_s BETWEEN 0.5 AND 4.0)
"""

RAMP_TRANSITIONS_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}),
t AS (SELECT recording_id, Vehicle_ID, Frame_ID, Lane_ID, lead(Lane_ID) OVER w AS next_lane,
             lead(Frame_ID) OVER w AS next_frame FROM clean {_W})
SELECT t.recording_id, t.Vehicle_ID AS ego_id, t.Frame_ID AS start_frame, t.next_frame AS end_frame,
       t.Lane_ID AS from_lane, t.next_lane AS to_lane,
       0.3048 * coalesce((SELECT sum(c.lateral_disp) FROM clean c
                          WHERE c.recording_id = t.recording_id AND c.Vehicle_ID = t.Vehicle_ID
                            AND c.Frame_ID BETWEEN t.Frame_ID - 50 AND t.next_frame), 0) AS lateral_sum_m
FROM t WHERE t.Lane_ID = 6 AND t.next_lane BETWEEN 1 AND 5
"""

ONRAMP_MERGE_SQL = f"""
SELECT recording_id, 'onramp_merge' AS scenario_type, ego_id, start_frame, end_frame, from_lane,
       to_lane, round_even(lateral_sum_m * 100, 0) / 100 AS lateral_disp_m
FROM ({RAMP_TRANSITIONS_SQL}) WHERE lateral_sum_m >= 1.5
QUALIFY row_number() OVER (PARTITION BY recording_id, ego_id ORDER BY start_frame) = 1
"""

LEADER_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}),
c AS (SELECT recording_id, Vehicle_ID, Frame_ID, Preceding, lag(Preceding) OVER w AS prev FROM clean {_W}),
s AS (
  SELECT c.recording_id, c.Vehicle_ID AS ego_id, c.Frame_ID AS cutin_frame, c.prev AS old_leader_id,
         c.Preceding AS new_leader_id,
         (SELECT avg(e.speed_ms) FROM clean e WHERE e.recording_id = c.recording_id
            AND e.Vehicle_ID = c.Vehicle_ID AND e.Frame_ID BETWEEN c.Frame_ID - 20 AND c.Frame_ID) AS speed_before_ms,
         (SELECT avg(e.speed_ms) FROM clean e WHERE e.recording_id = c.recording_id
            AND e.Vehicle_ID = c.Vehicle_ID AND e.Frame_ID BETWEEN c.Frame_ID AND c.Frame_ID + 30) AS speed_after_ms
  FROM c WHERE c.prev IS NOT NULL AND c.Preceding <> 0 AND c.Preceding <> c.prev)
SELECT *, speed_before_ms - speed_after_ms AS speed_drop_ms FROM s
"""

CUTTER_LANE_USE_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}),
ch AS ({LEADER_CHANGES_SQL}),
u AS (
  SELECT ch.*,
    (SELECT count(*) FROM clean k WHERE k.recording_id = ch.recording_id AND k.Vehicle_ID = ch.new_leader_id
       AND k.Frame_ID BETWEEN ch.cutin_frame - 10 AND ch.cutin_frame + 10) AS cutter_rows,
    (SELECT count(DISTINCT k.Lane_ID) FROM clean k WHERE k.recording_id = ch.recording_id
       AND k.Vehicle_ID = ch.new_leader_id
       AND k.Frame_ID BETWEEN ch.cutin_frame - 10 AND ch.cutin_frame + 10) AS lanes_used
  FROM ch)
SELECT recording_id, ego_id, cutin_frame, new_leader_id AS cutter_id, cutter_rows, lanes_used,
       lanes_used > 1 AS changed_lane
FROM u
"""

LANE_CUTIN_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}),
ch AS ({LEADER_CHANGES_SQL}),
lu AS ({CUTTER_LANE_USE_SQL})
SELECT ch.recording_id, 'lane_cutin' AS scenario_type, ch.ego_id, ch.cutin_frame - 20 AS start_frame,
       ch.cutin_frame + 30 AS end_frame, ch.new_leader_id AS cutter_id, ch.old_leader_id, ch.cutin_frame,
       round_even(ch.speed_drop_ms * 1000, 0) / 1000 AS speed_drop_ms,
       CASE WHEN e.Space_Headway * 0.3048 > 0 THEN round_even(e.Space_Headway * 0.3048 * 100, 0) / 100 END
         AS gap_after_m
FROM ch
JOIN lu ON lu.recording_id = ch.recording_id AND lu.ego_id = ch.ego_id AND lu.cutin_frame = ch.cutin_frame
JOIN clean e ON e.recording_id = ch.recording_id AND e.Vehicle_ID = ch.ego_id AND e.Frame_ID = ch.cutin_frame
WHERE lu.changed_lane AND ch.speed_drop_ms >= 1.0
"""

ALL_EVENTS_SQL = f"""
WITH u AS (
  SELECT recording_id, scenario_type, ego_id, start_frame, end_frame, leader_id, duration_frames,
         avg_gap_m, avg_thw_s, NULL::BIGINT AS from_lane, NULL::BIGINT AS to_lane,
         NULL::DOUBLE AS lateral_disp_m, NULL::BIGINT AS cutter_id, NULL::BIGINT AS old_leader_id,
         NULL::BIGINT AS cutin_frame, NULL::DOUBLE AS speed_drop_ms, NULL::DOUBLE AS gap_after_m, 1 AS o
  FROM ({CAR_FOLLOWING_SQL})
  UNION ALL
  SELECT recording_id, scenario_type, ego_id, start_frame, end_frame, NULL, NULL, NULL, NULL, from_lane,
         to_lane, lateral_disp_m, NULL, NULL, NULL, NULL, NULL, 2 FROM ({ONRAMP_MERGE_SQL})
  UNION ALL
  SELECT recording_id, scenario_type, ego_id, start_frame, end_frame, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, cutter_id, old_leader_id, cutin_frame, speed_drop_ms, gap_after_m, 3
  FROM ({LANE_CUTIN_SQL}))
SELECT recording_id, scenario_type, ego_id, start_frame, end_frame, leader_id, duration_frames,
       avg_gap_m, avg_thw_s, from_lane, to_lane, lateral_disp_m, cutter_id, old_leader_id, cutin_frame,
       speed_drop_ms, gap_after_m,
       row_number() OVER (PARTITION BY recording_id ORDER BY ego_id, start_frame, o, cutin_frame NULLS FIRST)
         AS event_rank
FROM u
"""
