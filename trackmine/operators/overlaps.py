"""Match spans of frames that overlap: events with each other, stored samples with events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmine.operators.detect import ALL_EVENTS_SQL, bucket_range, frame_bucket
from trackmine.plans.stage import materialize
from trackmine.schemas import SCENARIO_TYPES

EV = ["recording_id", "event_rank"]


def _overlapping(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs with equal keys whose spans [a_start, a_end] and [b_start, b_end] share a frame, each once.

    Spans meet per bucket of frames, so a key with many spans pairs only those close in time;
    a pair that meets in several buckets is kept in the one where its overlap starts.
    """
    a = a.where("a_start <= a_end").withColumn("_bucket", F.explode(bucket_range(F.col("a_start"), F.col("a_end"))))
    b = b.where("b_start <= b_end").withColumn("_bucket", F.explode(bucket_range(F.col("b_start"), F.col("b_end"))))
    both = a.join(b, [*keys, "_bucket"]).where("a_start <= b_end and b_start <= a_end")
    return both.where(F.col("_bucket") == frame_bucket(F.greatest("a_start", "b_start"))).drop("_bucket")


def _spans(events: DataFrame, side: str, *names: str | Column) -> DataFrame:
    return events.select(*names, F.col("start_frame").alias(f"{side}_start"), F.col("end_frame").alias(f"{side}_end"))


def compound_scenarios(events: DataFrame) -> DataFrame:
    """Pairs of events of different types that overlap in time and share a vehicle.

    An event's vehicles are its ego, leader and cutter. The first event of a pair is the one
    with the lower rank.
    """
    vehicles = F.explode(F.array_distinct(F.array_compact(F.array("ego_id", "leader_id", "cutter_id")))).alias("vehicle_id")
    first = _spans(events, "a", "recording_id", F.col("event_rank").alias("first_rank"), F.col("scenario_type").alias("first_type"), vehicles)
    second = _spans(events, "b", "recording_id", F.col("event_rank").alias("second_rank"), F.col("scenario_type").alias("second_type"), vehicles)
    pairs = _overlapping(first, second, ["recording_id", "vehicle_id"])
    pairs = pairs.where("first_rank < second_rank and first_type <> second_type")
    out = pairs.groupBy("recording_id", "first_rank", "second_rank", "first_type", "second_type")
    return out.agg(
        F.max(F.greatest("a_start", "b_start")).alias("overlap_start"), F.min(F.least("a_end", "b_end")).alias("overlap_end"),
        F.count(F.lit(1)).alias("shared_vehicles"),
    )


def reconcile_samples(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Events as covered or missed by stored samples, and the samples that cover no event.

    A sample covers the events of its recording, type and ego that share a frame with its
    window. Samples of unknown types are left out and repeated rows of a sample count once.
    """
    stored = stored.where(F.col("scenario_type").isin(SCENARIO_TYPES)).select(
        "recording_id", "scenario_type", "ego_id", "sample_id",
        F.col("window_start_frame").alias("start_frame"), F.col("window_end_frame").alias("end_frame"))
    stored = stored.dropDuplicates(["sample_id"])
    keys = ["recording_id", "scenario_type", "ego_id"]
    # stored once: both the counts of the events and the search for stale samples read them
    covers = materialize(_overlapping(
        _spans(events, "a", *keys, "event_rank"), _spans(stored, "b", *keys, "sample_id"), keys,
    ).select(*EV, "sample_id"), "covers")
    known = events.join(covers.groupBy(*EV).agg(F.count(F.lit(1)).alias("samples")), EV, "left").select(
        *keys, "start_frame", "end_frame", "cutin_frame", F.lit(None).cast("long").alias("sample_id"),
        F.when(F.col("samples") > 0, "covered").otherwise("missed").alias("status"),
        F.coalesce("samples", F.lit(0)).alias("samples"))
    stale = stored.join(covers, "sample_id", "left_anti").select(
        *keys, "start_frame", "end_frame", F.lit(None).cast("long").alias("cutin_frame"), "sample_id",
        F.lit("stale").alias("status"), F.lit(0).cast("long").alias("samples"))
    return known.unionByName(stale)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements; compound scenarios over ``peak_points``, samples over ``track_points``
# and ``stored_samples``.

COMPOUND_SCENARIOS_SQL = f"""
WITH e AS ({ALL_EVENTS_SQL}),
v AS (SELECT DISTINCT recording_id, event_rank, unnest([ego_id, leader_id, cutter_id]) AS vehicle FROM e)
SELECT a.recording_id, a.event_rank AS first_rank, b.event_rank AS second_rank, a.scenario_type AS first_type,
       b.scenario_type AS second_type, greatest(a.start_frame, b.start_frame) AS overlap_start,
       least(a.end_frame, b.end_frame) AS overlap_end, count(*) AS shared_vehicles
FROM e a JOIN e b ON a.recording_id = b.recording_id AND a.event_rank < b.event_rank
                 AND a.scenario_type <> b.scenario_type
                 AND a.start_frame <= b.end_frame AND b.start_frame <= a.end_frame
JOIN v va ON va.recording_id = a.recording_id AND va.event_rank = a.event_rank
JOIN v vb ON vb.recording_id = b.recording_id AND vb.event_rank = b.event_rank AND vb.vehicle = va.vehicle
GROUP BY ALL
""".replace("FROM track_points", "FROM peak_points")

RECONCILE_SAMPLES_SQL = f"""
WITH e AS ({ALL_EVENTS_SQL}),
s AS (SELECT DISTINCT sample_id, recording_id, scenario_type, ego_id, window_start_frame AS lo, window_end_frame AS hi
      FROM stored_samples WHERE scenario_type IN ('car_following', 'onramp_merge', 'lane_cutin')),
c AS (SELECT e.recording_id, e.event_rank, s.sample_id FROM e JOIN s USING (recording_id, scenario_type, ego_id)
      WHERE s.lo <= s.hi AND s.lo <= e.end_frame AND e.start_frame <= s.hi),
n AS (SELECT recording_id, event_rank, count(*) AS samples FROM c GROUP BY ALL)
SELECT recording_id, scenario_type, ego_id, start_frame, end_frame, cutin_frame, NULL::BIGINT AS sample_id,
       CASE WHEN samples > 0 THEN 'covered' ELSE 'missed' END AS status, coalesce(samples, 0) AS samples
FROM e LEFT JOIN n USING (recording_id, event_rank)
UNION ALL
SELECT recording_id, scenario_type, ego_id, lo, hi, NULL, sample_id, 'stale', 0
FROM s WHERE sample_id NOT IN (SELECT sample_id FROM c)
"""
