"""Who is really ahead: an audit of stated leaders, and the gaps that merging vehicles chose from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.config import DetectConfig
from trackmine.operators.clean import CLEAN_TRACKS_SQL
from trackmine.operators.detect import ONRAMP_MERGE_SQL


def leader_audit(clean: DataFrame) -> DataFrame:
    """Observations whose stated leader is not the nearest vehicle ahead in their lane.

    One sort per frame and lane finds the vehicle ahead; only mismatches look for the stated one.
    """
    place = ["recording_id", "Frame_ID", "Lane_ID"]
    following = F.lead(F.struct("y_m", "Vehicle_ID")).over(Window.partitionBy(*place).orderBy("y_m", "Vehicle_ID"))
    # vehicles side by side share the one ahead of the last of them
    abreast = Window.partitionBy(*place, "y_m").orderBy("Vehicle_ID").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = clean.select(*place, "Vehicle_ID", "y_m", "Preceding").withColumn("_next", following)
    rows = rows.withColumn("_ahead", F.last("_next").over(abreast)).select(
        "recording_id", F.col("Vehicle_ID").alias("ego_id"), F.col("Frame_ID").alias("frame"), F.col("Lane_ID").alias("lane"),
        F.col("Preceding").alias("stated_leader_id"), F.coalesce("_ahead.Vehicle_ID", F.lit(0)).alias("leader_id"),
        (F.col("_ahead.y_m") - F.col("y_m")).alias("gap_m"),
    )
    rows = rows.where("stated_leader_id <> leader_id")
    present = clean.select("recording_id", F.col("Frame_ID").alias("frame"), F.col("Vehicle_ID").alias("stated_leader_id"), F.lit(True).alias("_seen"))
    problem = F.when(F.col("stated_leader_id") == 0, "missing").when(F.col("_seen").isNull(), "no_row").otherwise("wrong")
    return rows.join(present, ["recording_id", "frame", "stated_leader_id"], "left").select(
        "recording_id", "ego_id", "frame", "lane", "stated_leader_id", "leader_id", "gap_m", problem.alias("problem"))


def merge_gap_choices(clean: DataFrame, merges: DataFrame, cfg: DetectConfig = DetectConfig()) -> DataFrame:
    """The gaps beside each merging vehicle while it was on the ramp, and the one it entered.

    A gap is a pair of lead and lag vehicle in the lane that the vehicle merges into, either of which
    may be missing.
    """
    track = clean.select("recording_id", F.col("Vehicle_ID").alias("ego_id"), F.col("Frame_ID").alias("frame"), "Lane_ID", F.col("y_m").alias("ego_y"))
    ego = track.join(merges.select("recording_id", "ego_id", "start_frame", "end_frame", "to_lane"), ["recording_id", "ego_id"])
    on_ramp = (F.col("Lane_ID") == cfg.ramp_lane) & (F.col("frame") <= F.col("start_frame"))
    ego = ego.where(on_ramp | (F.col("frame") == F.col("end_frame"))).drop("Lane_ID")
    others = clean.select("recording_id", F.col("Frame_ID").alias("frame"), F.col("Lane_ID").alias("to_lane"), "Vehicle_ID", "y_m", "length_m").alias("o")
    same = (F.col("e.recording_id") == F.col("o.recording_id")) & (F.col("e.frame") == F.col("o.frame")) & (F.col("e.to_lane") == F.col("o.to_lane"))
    met = ego.alias("e").join(others, same & (F.col("Vehicle_ID") != F.col("ego_id")), "left").select("e.*", "Vehicle_ID", "y_m", "length_m")
    ahead = F.col("y_m") > F.col("ego_y")
    sides = met.groupBy("recording_id", "ego_id", "frame", "end_frame").agg(
        F.min(F.when(ahead, F.struct("y_m", "Vehicle_ID", "length_m"))).alias("lead"),
        F.max(F.when(~ahead, F.struct("y_m", (-F.col("Vehicle_ID")).alias("_id")))).alias("lag"),
    )
    return sides.groupBy("recording_id", "ego_id", F.col("lead.Vehicle_ID").alias("lead_id"), (-F.col("lag._id")).alias("lag_id")).agg(
        F.min("frame").alias("first_frame"), F.max("frame").alias("last_frame"), F.count(F.lit(1)).alias("ego_rows"),
        F.avg(F.col("lead.y_m") - F.col("lead.length_m") - F.col("lag.y_m")).alias("mean_gap_m"),
        F.bool_or(F.col("frame") == F.col("end_frame")).alias("accepted"),
    )


# --------------------------------------------------------------------------- reference SQL

LEADER_AUDIT_SQL = f"""
WITH c AS MATERIALIZED ({CLEAN_TRACKS_SQL}),
ahead AS (
  SELECT a.recording_id, a.Vehicle_ID, a.Frame_ID, min({{'y': b.y_m, 'id': b.Vehicle_ID}}) AS l
  FROM c a JOIN c b ON a.recording_id = b.recording_id AND a.Frame_ID = b.Frame_ID AND a.Lane_ID = b.Lane_ID AND b.y_m > a.y_m
  GROUP BY ALL)
SELECT c.recording_id, c.Vehicle_ID AS ego_id, c.Frame_ID AS frame, c.Lane_ID AS lane, c.Preceding AS stated_leader_id,
       coalesce(l.id, 0) AS leader_id, l.y - c.y_m AS gap_m,
       CASE WHEN c.Preceding = 0 THEN 'missing'
            WHEN NOT EXISTS (SELECT 1 FROM c s WHERE s.recording_id = c.recording_id AND s.Frame_ID = c.Frame_ID AND s.Vehicle_ID = c.Preceding)
            THEN 'no_row' ELSE 'wrong' END AS problem
FROM c LEFT JOIN ahead USING (recording_id, Vehicle_ID, Frame_ID)
WHERE c.Preceding <> coalesce(l.id, 0)
"""

MERGE_GAP_CHOICES_SQL = f"""
WITH c AS MATERIALIZED ({CLEAN_TRACKS_SQL}), m AS MATERIALIZED ({ONRAMP_MERGE_SQL}),
e AS (
  SELECT c.recording_id, c.Vehicle_ID AS ego_id, c.Frame_ID AS frame, c.y_m, m.end_frame, m.to_lane
  FROM c JOIN m ON c.recording_id = m.recording_id AND c.Vehicle_ID = m.ego_id
  WHERE (c.Lane_ID = 6 AND c.Frame_ID <= m.start_frame) OR c.Frame_ID = m.end_frame),
s AS (
  SELECT e.*,
    (SELECT {{'id': o.Vehicle_ID, 'rear': o.y_m - o.length_m}} FROM c o WHERE o.recording_id = e.recording_id AND o.Frame_ID = e.frame
       AND o.Lane_ID = e.to_lane AND o.Vehicle_ID <> e.ego_id AND o.y_m > e.y_m ORDER BY o.y_m, o.Vehicle_ID LIMIT 1) AS lead,
    (SELECT {{'id': o.Vehicle_ID, 'front': o.y_m}} FROM c o WHERE o.recording_id = e.recording_id AND o.Frame_ID = e.frame
       AND o.Lane_ID = e.to_lane AND o.Vehicle_ID <> e.ego_id AND o.y_m <= e.y_m ORDER BY o.y_m DESC, o.Vehicle_ID LIMIT 1) AS lag
  FROM e)
SELECT recording_id, ego_id, lead.id AS lead_id, lag.id AS lag_id, min(frame) AS first_frame, max(frame) AS last_frame,
       count(*) AS ego_rows, avg(lead.rear - lag.front) AS mean_gap_m, bool_or(frame = end_frame) AS accepted
FROM s GROUP BY 1, 2, 3, 4
""".replace("FROM track_points", "FROM peak_points")
