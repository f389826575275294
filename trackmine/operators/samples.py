"""Cut detected events into labelled five-second samples with their surrounding traffic.

Two windowers exist:

* gap-aware (default): exactly 50 present ego rows around the event midpoint, counted in
  rows, so frame ids may skip; neighbours must cover 70% of those 50 frames;
* fixed range: 50 frames centred on the midpoint and clamped to the recording; the ego has
  1 to 50 rows there and neighbours count at any frame of the range.

Both pick neighbours by the distance between centroids, not frame by frame.

Plan notes. Inside this module an event is keyed by (recording_id, event_rank), two non-null
longs, which keeps join keys narrow. The gap-aware windower joins the events to their ego
tracks on the key the clean table is bucketed on, and the join emits only the rows of each
event's window: the clean table is never reshuffled or multiplied for it. The
neighbour search is an equi-join on (recording_id, frame): its output is bounded by 50 x
vehicles on the road per event. Its rows are gathered once, by event; counts and centroids decide
there which vehicles are near, and only these get point lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmine.config import SampleConfig
from trackmine.functions.numeric import round_half_even
from trackmine.operators.clean import CLEAN_TRACKS_SQL
from trackmine.operators.detect import ALL_EVENTS_SQL
from trackmine.plans.stage import materialize
from trackmine.schemas import SAMPLE_COLUMNS, SAMPLE_EVENT_NAMES

TRACK = ["recording_id", "Vehicle_ID"]
EV = ["recording_id", "event_rank"]


def _mid(events: DataFrame) -> Column:
    return F.floor((F.col("start_frame") + F.col("end_frame")) / 2).cast("long")


def event_key_columns(events: DataFrame) -> DataFrame:
    """Events with the public sample key: ``event_start_frame`` is the event's start frame."""
    return events.withColumnRenamed("start_frame", "event_start_frame")


def track_index(clean: DataFrame) -> DataFrame:
    """0-based position of each clean row within its track, and the track's row count."""
    w = Window.partitionBy(*TRACK).orderBy("Frame_ID")
    return clean.select(
        "recording_id",
        "Vehicle_ID",
        "Frame_ID",
        (F.row_number().over(w) - 1).cast("long").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(*TRACK)).alias("track_rows"),
    )


# --------------------------------------------------------------------------- gap-aware


def _window_rows(clean: DataFrame, events: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Each event's window rows, at most ``window_rows``, with ``position`` (0-based in the
    track), ``track_rows`` and ``first_row``, the position where the window starts.

    The window starts ``half_window`` rows before the first row at or after the midpoint
    and is shifted to stay inside the track. A row can tell from the frames a fixed number of
    rows before and after it whether a midpoint's window holds it, so each track is numbered
    once and the join with its events emits window rows only. The join key is the track key
    the clean table is bucketed on: only the small event table moves.
    """
    track = Window.partitionBy(*TRACK).orderBy("Frame_ID")
    rows = clean.select(
        "recording_id", "Vehicle_ID", "Frame_ID", "x_m", "y_m", "speed_ms", "accel_ms2", "Lane_ID",
        (F.row_number().over(track) - 1).cast("long").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(*TRACK)).alias("track_rows"),
        F.lag("Frame_ID", cfg.window_rows - cfg.half_window).over(track).alias("_before"),
        F.lead("Frame_ID", cfg.half_window).over(track).alias("_after"),
    ).alias("r")
    ev = events.select(
        "recording_id", F.col("ego_id").alias("Vehicle_ID"), "event_rank", _mid(events).alias("_mid")
    ).alias("e")
    not_past = (F.col("position") < cfg.window_rows) | (F.col("_before") < F.col("_mid"))
    started = (F.col("position") >= F.col("track_rows") - cfg.window_rows) | (F.col("_after") >= F.col("_mid"))
    same_track = (F.col("r.recording_id") == F.col("e.recording_id")) & (F.col("r.Vehicle_ID") == F.col("e.Vehicle_ID"))
    inside = rows.join(ev, same_track & not_past & started).select("r.*", "event_rank")
    per_event = Window.partitionBy(*TRACK, "event_rank")
    return inside.withColumn("first_row", F.min("position").over(per_event))


def gap_aware_points(clean: DataFrame, events: DataFrame, cfg: SampleConfig):
    """(marks, points): one mark per event with first_row and track_rows, and the 50 ego
    rows of each event whose track has at least 50 rows."""
    rows = _window_rows(clean, events, cfg)
    marks = rows.filter(F.col("position") == F.col("first_row")).select(
        "recording_id", "event_rank", "Vehicle_ID", "track_rows", "first_row"
    )
    pts = rows.filter(F.col("track_rows") >= cfg.window_rows).select(
        "recording_id", "event_rank", F.col("Vehicle_ID").alias("ego_id"),
        (F.col("position") - F.col("first_row")).alias("pos"),
        F.col("Frame_ID").alias("frame"), "x_m", "y_m", "speed_ms", "accel_ms2", "Lane_ID",
    )
    return marks, pts


def _payload_point(decimals: int) -> Column:
    return F.struct(
        F.col("frame"),
        round_half_even("x_m", decimals).alias("x_m"),
        round_half_even("y_m", decimals).alias("y_m"),
        round_half_even("speed_ms", decimals).alias("speed_ms"),
        round_half_even("accel_ms2", decimals).alias("accel_ms2"),
        F.col("Lane_ID"),
    )


def _ego_summary(pts: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Per event: window bounds, row count, unrounded centroid and the sorted trajectory."""
    return pts.groupBy(*EV).agg(
        F.min("frame").alias("window_start_frame"),
        F.max("frame").alias("window_end_frame"),
        F.count(F.lit(1)).alias("ego_frame_count"),
        F.avg("x_m").alias("_cx"),
        F.avg("y_m").alias("_cy"),
        F.array_sort(F.collect_list(_payload_point(cfg.payload_decimals))).alias("ego_trajectory"),
    )


def _candidates(frames: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of other vehicles at the given (event, frame) pairs; equi-join on recording and frame."""
    others = clean.select(
        "recording_id", F.col("Frame_ID").alias("frame"), F.col("Vehicle_ID").alias("vehicle_id"),
        "x_m", "y_m", "speed_ms", "Lane_ID",
    )
    return frames.join(others, ["recording_id", "frame"]).filter(F.col("vehicle_id") != F.col("ego_id"))


def _neighbour_stats(cand: DataFrame, ego: DataFrame) -> DataFrame:
    """Per (event, vehicle): counted rows and the distance between the vehicle's and the ego's centroid."""
    stats = cand.groupBy(*EV, "vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("x_m").alias("_vx"), F.avg("y_m").alias("_vy"))
    return stats.join(ego.select(*EV, "_cx", "_cy"), EV).withColumn("distance_m", _distance())


def _distance() -> Column:
    return F.sqrt((F.col("_vx") - F.col("_cx")) ** 2 + (F.col("_vy") - F.col("_cy")) ** 2)


def _near_tracks(cand: DataFrame, cfg: SampleConfig, least_rows: float = 0.0) -> DataFrame:
    """Per (event, near vehicle) the frame-sorted point list; ``cand`` carries the ego's centroid."""
    d = cfg.payload_decimals
    vehicle = Window.partitionBy(*EV, "vehicle_id")
    rows = cand.repartition(*EV).withColumns(
        {"_rows": F.count(F.lit(1)).over(vehicle), "_vx": F.avg("x_m").over(vehicle), "_vy": F.avg("y_m").over(vehicle)})
    rows = rows.filter((_distance() <= cfg.neighbour_radius_m) & (F.col("_rows") >= least_rows))
    point = F.struct(
        F.col("frame"),
        round_half_even("x_m", d).alias("x_m"),
        round_half_even("y_m", d).alias("y_m"),
        round_half_even("speed_ms", d).alias("speed_ms"),
        F.col("Lane_ID"),
    )
    return rows.groupBy(*EV, "vehicle_id").agg(F.array_sort(F.collect_list(point)).alias("_pts"))


def _surrounding(kept: DataFrame) -> DataFrame:
    """Nest kept neighbours per event into the sorted ``surrounding_vehicles`` array."""
    p = F.col("_pts")
    veh = F.struct(
        F.col("vehicle_id"),
        F.transform(p, lambda e: e["frame"]).alias("frames"),
        F.transform(p, lambda e: e["x_m"]).alias("x_m"),
        F.transform(p, lambda e: e["y_m"]).alias("y_m"),
        F.transform(p, lambda e: e["speed_ms"]).alias("speed_ms"),
        F.transform(p, lambda e: e["Lane_ID"]).alias("lane_ids"),
    )
    return kept.groupBy(*EV).agg(F.array_sort(F.collect_list(veh)).alias("surrounding_vehicles"))


def _assemble(events: DataFrame, ego: DataFrame, neigh: DataFrame) -> DataFrame:
    out = events.join(ego, EV).join(neigh, EV, "left")
    empty = F.array().cast("array<struct<vehicle_id:bigint,frames:array<bigint>,x_m:array<double>,"
                           "y_m:array<double>,speed_ms:array<double>,lane_ids:array<bigint>>>")
    out = out.withColumn("surrounding_vehicles", F.coalesce("surrounding_vehicles", empty))
    out = out.withColumn("num_surrounding", F.size("surrounding_vehicles").cast("long"))
    out = event_key_columns(out)
    return out.select(*SAMPLE_COLUMNS, "event_rank")


def gap_aware_marks(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """Per event: first window row and track length (events of short tracks included)."""
    marks, _ = gap_aware_points(clean, events, cfg)
    return marks


def ego_points_gap_aware(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """The 50 ego rows of each kept event's window, unrounded, with ``pos`` 0 to 49."""
    _, pts = gap_aware_points(clean, events, cfg)
    return pts


def neighbours_gap_aware(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """Vehicles near each gap-aware window: 70% frame coverage and centroids within 60 m."""
    _, pts = gap_aware_points(clean, events, cfg)
    ego = _ego_summary(pts, cfg)
    cand = _candidates(pts.select(*EV, "ego_id", "frame"), clean)
    stats = _neighbour_stats(cand, ego)
    coverage = F.col("rows") / F.lit(float(cfg.window_rows))
    return stats.withColumn("coverage", coverage).filter(
        (F.col("coverage") >= cfg.min_coverage) & (F.col("distance_m") <= cfg.neighbour_radius_m)
    )


def samples_gap_aware(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """One sample of exactly 50 present ego rows per event whose ego track has 50 rows."""
    _, pts = gap_aware_points(clean, events, cfg)
    ego = _ego_summary(pts, cfg)
    event = Window.partitionBy(*EV)
    frames = pts.select(*EV, "ego_id", "frame", F.avg("x_m").over(event).alias("_cx"), F.avg("y_m").over(event).alias("_cy"))
    kept = _near_tracks(_candidates(frames, clean), cfg, cfg.min_coverage * cfg.window_rows)
    return _assemble(events, ego, _surrounding(kept))


# --------------------------------------------------------------------------- fixed range


def recording_frame_range(clean: DataFrame) -> DataFrame:
    """First and last clean frame per recording, aggregated per track first."""
    per_track = clean.groupBy(*TRACK).agg(F.min("Frame_ID").alias("_lo"), F.max("Frame_ID").alias("_hi"))
    return per_track.groupBy("recording_id").agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi"))


def fixed_bounds(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """Per event: the 50-frame window centred on its midpoint, clamped to the recording.

    The per-recording range table has one row of three longs per recording, so adaptive execution
    broadcasts it, and events of a recording holding most of the traffic stay spread over tasks.
    """
    span = cfg.window_rows - 1
    ev = events.select(*EV, "ego_id", _mid(events).alias("_mid"))
    # one row per recording, so the range table is bounded by the number of input files
    ev = ev.join(recording_frame_range(clean), "recording_id")
    s0 = F.greatest(F.col("lo"), F.col("_mid") - cfg.half_window)
    ev = ev.withColumn("window_end_frame", F.least(F.col("hi"), s0 + span))
    ev = ev.withColumn("window_start_frame", F.greatest(F.col("lo"), F.col("window_end_frame") - span))
    return ev.select(*EV, "ego_id", "window_start_frame", "window_end_frame")


def _fixed_candidates(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """Other vehicles' clean rows at each frame of each event's range."""
    frames = bounds.select(
        *EV, "ego_id", "_cx", "_cy", F.explode(F.sequence("window_start_frame", "window_end_frame")).alias("frame")
    )
    return _candidates(frames, clean)


def _fixed_ego_rows(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """The ego's rows inside each event's range, fetched on the clean table's track key."""
    rows = clean.select(
        "recording_id", "Vehicle_ID", F.col("Frame_ID").alias("frame"),
        "x_m", "y_m", "speed_ms", "accel_ms2", "Lane_ID",
    )
    b = bounds.select(*EV, F.col("ego_id").alias("Vehicle_ID"), "window_start_frame", "window_end_frame")
    j = rows.join(b, TRACK)
    return j.filter(F.col("frame").between(F.col("window_start_frame"), F.col("window_end_frame")))


def _fixed_parts(clean: DataFrame, events: DataFrame, cfg: SampleConfig):
    # stored once: both the ego and the neighbour branches read the bounds
    bounds = materialize(fixed_bounds(clean, events, cfg), "fixed-bounds")
    # bounds are a function of the event, so they ride along as grouping columns
    ego = _fixed_ego_rows(clean, bounds).groupBy(*EV, "window_start_frame", "window_end_frame").agg(
        F.count(F.lit(1)).alias("ego_frame_count"),
        F.avg("x_m").alias("_cx"),
        F.avg("y_m").alias("_cy"),
        F.array_sort(F.collect_list(_payload_point(cfg.payload_decimals))).alias("ego_trajectory"),
    )
    return ego, _fixed_candidates(clean, bounds.join(ego.select(*EV, "_cx", "_cy"), EV))


def fixed_windows(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """Per event with ego rows in range: window bounds and the ego's row count there."""
    ego, _ = _fixed_parts(clean, events, cfg)
    return ego.select(*EV, "window_start_frame", "window_end_frame", F.col("ego_frame_count").alias("ego_rows"))


def neighbours_fixed(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """Vehicles whose centroid over the range lies within 60 m of the ego's; no coverage rule."""
    ego, others = _fixed_parts(clean, events, cfg)
    return _neighbour_stats(others, ego).filter(F.col("distance_m") <= cfg.neighbour_radius_m)


def samples_fixed(clean: DataFrame, events: DataFrame, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """One sample over the fixed 50-frame range per event whose ego has a row in it."""
    ego, others = _fixed_parts(clean, events, cfg)
    return _assemble(events, ego, _surrounding(_near_tracks(others, cfg)))


__all__ = [
    "track_index", "gap_aware_marks", "ego_points_gap_aware", "neighbours_gap_aware",
    "samples_gap_aware", "fixed_bounds", "fixed_windows", "neighbours_fixed", "samples_fixed",
    "SAMPLE_EVENT_NAMES",
]


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over a ``track_points`` view. Windows are found with correlated counts
# and positions from row_number, neighbours by a plain join on frame; events are keyed by
# (recording_id, event_rank) inside the statements.

_EV_SQL = f"""
ev AS (SELECT *, CAST(floor((start_frame + end_frame) / 2) AS BIGINT) AS mid FROM ({ALL_EVENTS_SQL})),
ti AS (SELECT recording_id, Vehicle_ID, Frame_ID, x_m, y_m, speed_ms, accel_ms2, Lane_ID,
              row_number() OVER w - 1 AS position, count(*) OVER (PARTITION BY recording_id, Vehicle_ID) AS n
       FROM clean WINDOW w AS (PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID))"""

_KEY_OUT = "b.recording_id, b.scenario_type, b.ego_id, b.start_frame AS event_start_frame, b.cutin_frame"

TRACK_INDEX_SQL = f"""
SELECT recording_id, Vehicle_ID, Frame_ID,
       row_number() OVER (PARTITION BY recording_id, Vehicle_ID ORDER BY Frame_ID) - 1 AS position,
       count(*) OVER (PARTITION BY recording_id, Vehicle_ID) AS track_rows
FROM ({CLEAN_TRACKS_SQL})
"""

_GAP_BOUNDS_CTE = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}), {_EV_SQL},
m AS (SELECT ev.*,
        (SELECT count(*) FROM clean c WHERE c.recording_id = ev.recording_id AND c.Vehicle_ID = ev.ego_id
           AND c.Frame_ID < ev.mid) AS c,
        (SELECT count(*) FROM clean c WHERE c.recording_id = ev.recording_id AND c.Vehicle_ID = ev.ego_id) AS n
      FROM ev),
b AS (SELECT *, greatest(0, least(c - 25, n - 50)) AS first_row FROM m WHERE n >= 50),
pts AS (SELECT b.*, t.position - b.first_row AS pos, t.Frame_ID AS frame, t.x_m, t.y_m, t.speed_ms,
               t.accel_ms2, t.Lane_ID
        FROM b JOIN ti t ON t.recording_id = b.recording_id AND t.Vehicle_ID = b.ego_id
         AND t.position BETWEEN b.first_row AND b.first_row + 49)"""

WINDOW_BOUNDS_GAP_AWARE_SQL = f"""{_GAP_BOUNDS_CTE}
SELECT {_KEY_OUT}, b.first_row, b.n AS track_rows, s.Frame_ID AS window_start_frame,
       e.Frame_ID AS window_end_frame
FROM b
JOIN ti s ON s.recording_id = b.recording_id AND s.Vehicle_ID = b.ego_id AND s.position = b.first_row
JOIN ti e ON e.recording_id = b.recording_id AND e.Vehicle_ID = b.ego_id AND e.position = b.first_row + 49
"""

EGO_POINTS_SQL = f"""{_GAP_BOUNDS_CTE}
SELECT recording_id, scenario_type, ego_id, start_frame AS event_start_frame, cutin_frame, pos, frame,
       round_even(x_m * 1000, 0) / 1000 AS x_m, round_even(y_m * 1000, 0) / 1000 AS y_m,
       round_even(speed_ms * 1000, 0) / 1000 AS speed_ms,
       round_even(accel_ms2 * 1000, 0) / 1000 AS accel_ms2, Lane_ID
FROM pts
"""

NEIGHBOURS_GAP_AWARE_SQL = f"""{_GAP_BOUNDS_CTE},
ego_c AS (SELECT recording_id, event_rank, avg(x_m) AS cx, avg(y_m) AS cy FROM pts GROUP BY ALL),
cand AS (SELECT p.recording_id, p.event_rank, c.Vehicle_ID AS vehicle_id, c.x_m, c.y_m
         FROM pts p JOIN clean c ON c.recording_id = p.recording_id AND c.Frame_ID = p.frame
          AND c.Vehicle_ID <> p.ego_id),
agg AS (SELECT recording_id, event_rank, vehicle_id, count(*) AS rows, avg(x_m) AS vx, avg(y_m) AS vy
        FROM cand GROUP BY ALL),
d AS (SELECT a.*, a.rows / 50.0 AS coverage, sqrt((a.vx - g.cx) ** 2 + (a.vy - g.cy) ** 2) AS distance_m
      FROM agg a JOIN ego_c g USING (recording_id, event_rank))
SELECT {_KEY_OUT}, d.vehicle_id, d.rows, d.coverage, d.distance_m
FROM d JOIN ev b USING (recording_id, event_rank)
WHERE d.coverage >= 0.7 AND d.distance_m <= 60
"""

SKIPPED_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}), {_EV_SQL},
m AS (SELECT ev.*, (SELECT count(*) FROM clean c WHERE c.recording_id = ev.recording_id
                     AND c.Vehicle_ID = ev.ego_id) AS n FROM ev)
SELECT b.recording_id, b.scenario_type, b.ego_id, b.start_frame AS event_start_frame, b.cutin_frame,
       'short_track' AS reason, b.n AS track_rows
FROM m b WHERE b.n < 50
"""

_FIXED_CTE = f"""
WITH clean AS ({CLEAN_TRACKS_SQL}), {_EV_SQL},
r AS (SELECT recording_id, min(Frame_ID) AS lo, max(Frame_ID) AS hi FROM clean GROUP BY recording_id),
w AS (SELECT ev.*, r.lo, least(r.hi, greatest(r.lo, ev.mid - 25) + 49) AS we FROM ev JOIN r USING (recording_id)),
b AS (SELECT *, greatest(lo, we - 49) AS ws,
        (SELECT count(*) FROM clean c WHERE c.recording_id = w.recording_id AND c.Vehicle_ID = w.ego_id
           AND c.Frame_ID BETWEEN greatest(w.lo, w.we - 49) AND w.we) AS ego_rows
      FROM w)"""

WINDOW_BOUNDS_FIXED_SQL = f"""{_FIXED_CTE}
SELECT {_KEY_OUT}, b.ws AS window_start_frame, b.we AS window_end_frame, b.ego_rows
FROM b WHERE b.ego_rows > 0
"""

NEIGHBOURS_FIXED_SQL = f"""{_FIXED_CTE},
rows_in AS (SELECT b.recording_id, b.event_rank, b.ego_id, c.Vehicle_ID, c.x_m, c.y_m
            FROM b JOIN clean c ON c.recording_id = b.recording_id AND c.Frame_ID BETWEEN b.ws AND b.we
            WHERE b.ego_rows > 0),
ego_c AS (SELECT recording_id, event_rank, avg(x_m) AS cx, avg(y_m) AS cy FROM rows_in
          WHERE Vehicle_ID = ego_id GROUP BY ALL),
agg AS (SELECT recording_id, event_rank, Vehicle_ID AS vehicle_id, count(*) AS rows, avg(x_m) AS vx,
               avg(y_m) AS vy FROM rows_in WHERE Vehicle_ID <> ego_id GROUP BY ALL),
d AS (SELECT a.*, sqrt((a.vx - g.cx) ** 2 + (a.vy - g.cy) ** 2) AS distance_m
      FROM agg a JOIN ego_c g USING (recording_id, event_rank))
SELECT {_KEY_OUT}, d.vehicle_id, d.rows, d.distance_m
FROM d JOIN ev b USING (recording_id, event_rank)
WHERE d.distance_m <= 60
"""
