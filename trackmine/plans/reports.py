"""Reports over a batch run's tables: counts per type, per site and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.operators import clean as clean_ops
from trackmine.schemas import SCENARIO_TYPES


def per_type(counts: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """Spread one row per key into one row per key and scenario type, 0 where absent.

    ``counts`` holds ``<type>_<col>`` columns; the result has ``scenario_type`` and ``col``.
    """
    parts = [
        F.struct(F.lit(t).alias("scenario_type"), *[F.coalesce(F.col(f"{t}_{c}"), F.lit(0)).cast("long").alias(c)
                                                    for c in value_cols])
        for t in SCENARIO_TYPES
    ]
    return counts.select(*key, F.inline(F.array(*parts)))


def scenario_counts(events: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Events and samples per scenario type; always the three known types."""
    ev = events.agg(*[F.count_if(F.col("scenario_type") == t).alias(f"{t}_events") for t in SCENARIO_TYPES])
    sm = sample_df.agg(*[F.count_if(F.col("scenario_type") == t).alias(f"{t}_samples") for t in SCENARIO_TYPES])
    # two one-row aggregates combined by a union and a max, not a join
    both = ev.unionByName(sm, allowMissingColumns=True).agg(
        *[F.max(f"{t}_{c}").alias(f"{t}_{c}") for t in SCENARIO_TYPES for c in ("events", "samples")]
    )
    return per_type(both, [], ["events", "samples"])


def site_scenario_rates(events: DataFrame, points: DataFrame, recordings: DataFrame, sites: DataFrame) -> DataFrame:
    """Events per recorded hour by road site and scenario type.

    Only recordings with observations count. Recorded hours are the recordings' frame counts
    over their frame rates.
    """
    recs = recordings.join(points.select("recording_id").distinct(), "recording_id", "left_semi")
    recs = recs.withColumn("_hours", F.col("n_frames") / F.col("frame_rate_hz") / 3600.0)
    per_site = recs.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("recordings"), F.sum("_hours").alias("recorded_hours")
    )
    # events are counted per recording first (combined before the shuffle), so only one row
    # per recording meets the recording metadata
    per_rec = events.groupBy("recording_id").agg(
        *[F.count_if(F.col("scenario_type") == t).alias(f"{t}_events") for t in SCENARIO_TYPES]
    )
    ev = per_rec.join(recs.select("recording_id", "site_id"), "recording_id").groupBy("site_id").agg(
        *[F.sum(f"{t}_events").alias(f"{t}_events") for t in SCENARIO_TYPES]
    )
    site = per_site.join(sites.select("site_id", "site_code"), "site_id").join(ev, "site_id", "left")
    out = per_type(site, ["site_id", "site_code", "recordings", "recorded_hours"], ["events"])
    rate = F.when(F.col("recorded_hours") > 0, F.col("events") / F.col("recorded_hours"))
    return out.select(
        "site_id", "site_code", "scenario_type", "recordings", "recorded_hours", "events",
        rate.alias("events_per_hour"),
    )


def recording_quality(points: DataFrame, recordings: DataFrame) -> DataFrame:
    """Share of raw observations lost to each cleaning rule, and the share kept, per recording."""
    funnel = clean_ops.cleaning_funnel(points)
    rules = ["missing", "duplicate", "segment", "lane", "plausibility"]
    wide = funnel.groupBy("recording_id").agg(
        F.max(F.when(F.col("rule_order") == 1, F.col("rows_before"))).alias("raw_rows"),
        F.max(F.when(F.col("rule_order") == 6, F.col("rows_after"))).alias("clean_rows"),
        *[F.max(F.when(F.col("rule") == r, F.col("rows_removed"))).alias(f"_{r}") for r in rules],
    )
    shares = {f"{r}_share": F.col(f"_{r}") / F.col("raw_rows") for r in rules}
    out = wide.withColumns({**shares, "kept_share": F.col("clean_rows") / F.col("raw_rows")})
    out = out.join(recordings.select("recording_id", "site_id"), "recording_id", "left")
    return out.select(
        "recording_id", "site_id", "raw_rows", "clean_rows", *shares.keys(), "kept_share"
    )


ID_BLOCK = 1 << 16


def arrival_backlog(arrivals: DataFrame) -> DataFrame:
    """Per announced recording: first and last announcement, replays, and late arrival.

    An announcement is late when some announcement with a smaller id was received after it.
    The running maximum of ``received_at`` in id order is built in two levels: within blocks
    of 65,536 consecutive ids, and across blocks from one summary row per block, so no task
    has to order all announcements.
    """
    a = arrivals.withColumn("_block", F.floor(F.col("arrival_id") / ID_BLOCK))
    within = Window.partitionBy("_block").orderBy("arrival_id").rowsBetween(Window.unboundedPreceding, -1)
    a = a.withColumn("_max_in_block", F.max("received_at").over(within))
    blocks = a.groupBy("_block").agg(F.max("received_at").alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.max("_block_max").over(before).alias("_max_before"))
    a = a.join(blocks, "_block")
    earlier = F.greatest(F.col("_max_in_block"), F.col("_max_before"))
    late = F.coalesce(F.col("received_at") < earlier, F.lit(False))
    return a.groupBy("recording_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("announcements"),
        (F.count(F.lit(1)) - 1).alias("replays"),
        F.max(late).alias("late"),
    )


ARRIVAL_BACKLOG_SQL = """
SELECT recording_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS announcements, count(*) - 1 AS replays,
       bool_or(coalesce(received_at < earlier_max, false)) AS late
FROM (SELECT *, max(received_at) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) AS earlier_max FROM arrivals)
GROUP BY recording_id
"""


# --------------------------------------------------------------------------- reference SQL

def _over(sql: str, source: str) -> str:
    return sql.replace("FROM track_points", f"FROM {source}")


def _reference_sql():
    from trackmine.operators.clean import CLEANING_FUNNEL_SQL
    from trackmine.operators.detect import ALL_EVENTS_SQL
    from trackmine.operators.samples import WINDOW_BOUNDS_GAP_AWARE_SQL

    counts = f"""
WITH t AS (SELECT * FROM (VALUES ('car_following'), ('onramp_merge'), ('lane_cutin')) v(scenario_type)),
e AS (SELECT scenario_type, count(*) AS n FROM ({ALL_EVENTS_SQL}) GROUP BY ALL),
s AS (SELECT scenario_type, count(*) AS n FROM ({WINDOW_BOUNDS_GAP_AWARE_SQL}) GROUP BY ALL)
SELECT t.scenario_type, coalesce(e.n, 0) AS events, coalesce(s.n, 0) AS samples
FROM t LEFT JOIN e USING (scenario_type) LEFT JOIN s USING (scenario_type)
"""
    rates = f"""
WITH r AS (SELECT * FROM recordings WHERE recording_id IN (SELECT recording_id FROM track_points)),
site AS (SELECT site_id, count(*) AS recordings, sum(n_frames / frame_rate_hz / 3600.0) AS recorded_hours
         FROM r GROUP BY site_id),
t AS (SELECT * FROM (VALUES ('car_following'), ('onramp_merge'), ('lane_cutin')) v(scenario_type)),
e AS (SELECT r.site_id, ev.scenario_type, count(*) AS n FROM ({ALL_EVENTS_SQL}) ev
      JOIN r USING (recording_id) GROUP BY ALL)
SELECT site.site_id, s.site_code, t.scenario_type, site.recordings, site.recorded_hours,
       coalesce(e.n, 0) AS events, coalesce(e.n, 0) / site.recorded_hours AS events_per_hour
FROM site JOIN road_sites s USING (site_id) CROSS JOIN t
LEFT JOIN e ON e.site_id = site.site_id AND e.scenario_type = t.scenario_type
"""
    quality = f"""
WITH f AS ({CLEANING_FUNNEL_SQL}),
w AS (SELECT recording_id, max(rows_before) FILTER (WHERE rule_order = 1) AS raw_rows,
             max(rows_after) FILTER (WHERE rule_order = 6) AS clean_rows,
             max(rows_removed) FILTER (WHERE rule = 'missing') AS m,
             max(rows_removed) FILTER (WHERE rule = 'duplicate') AS d,
             max(rows_removed) FILTER (WHERE rule = 'segment') AS s,
             max(rows_removed) FILTER (WHERE rule = 'lane') AS l,
             max(rows_removed) FILTER (WHERE rule = 'plausibility') AS p
      FROM f GROUP BY recording_id)
SELECT w.recording_id, r.site_id, raw_rows, clean_rows, m / raw_rows AS missing_share,
       d / raw_rows AS duplicate_share, s / raw_rows AS segment_share, l / raw_rows AS lane_share,
       p / raw_rows AS plausibility_share, clean_rows / raw_rows AS kept_share
FROM w LEFT JOIN recordings r USING (recording_id)
"""
    return counts, rates, quality


SCENARIO_COUNTS_SQL, SITE_SCENARIO_RATES_SQL, RECORDING_QUALITY_SQL = _reference_sql()
