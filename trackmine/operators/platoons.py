"""Platoons: strings of vehicles that follow one another, found by pointer doubling over spans of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

#: A frame number after every recording's end.
NEVER = 1 << 40
VEHICLE = ["recording_id", "vehicle"]
HEAD = ["recording_id", "head_id"]


def _pointers(following: DataFrame) -> DataFrame:
    """Whom every vehicle follows at every time, itself (``done``) while it follows nobody."""
    links = following.select(
        "recording_id", F.col("ego_id").alias("vehicle"), F.col("start_frame").alias("first"), F.col("end_frame").alias("last"),
        F.col("leader_id").alias("ahead"), F.lit(False).alias("done"),
    )
    earlier = F.lag("last").over(Window.partitionBy(*VEHICLE).orderBy("first"))
    before = links.select(*VEHICLE, (F.coalesce(earlier, F.lit(-NEVER - 1)) + 1).alias("first"), (F.col("first") - 1).alias("last"))
    after = links.groupBy(*VEHICLE).agg((F.max("last") + 1).alias("first"), F.lit(NEVER).alias("last"))
    heads = links.select("recording_id", F.col("ahead").alias("vehicle")).distinct().join(after, VEHICLE, "left_anti")
    free = before.where("first <= last").unionByName(after).unionByName(heads.select(*VEHICLE, F.lit(-NEVER).alias("first"), F.lit(NEVER).alias("last")))
    return links.unionByName(free.select("*", F.col("vehicle").alias("ahead"), F.lit(True).alias("done")))


def platoon_members(following: DataFrame) -> DataFrame:
    """The head that each vehicle's leaders end at: recording_id, head_id, vehicle, first, last.

    Every round replaces whom a vehicle points at by whom that one points at, so distances double.
    What is left when a round settles nothing runs in a loop, or behind one, and has no head.
    """
    pointers = materialize(_pointers(following), "pointers")
    open_frames = None
    while True:
        still = pointers.where("not done")
        now = still.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0]
        if now is None or now == open_frames:
            break
        open_frames = now
        next_one = pointers.select("recording_id", F.col("vehicle").alias("ahead"), F.col("first").alias("_first"),
                                   F.col("last").alias("_last"), F.col("ahead").alias("_ahead"), F.col("done").alias("_done"))
        moved = still.join(next_one, ["recording_id", "ahead"]).select(
            *VEHICLE, F.greatest("first", "_first").alias("first"), F.least("last", "_last").alias("last"),
            F.col("_ahead").alias("ahead"), F.col("_done").alias("done"))
        pointers = materialize(pointers.where("done").unionByName(moved.where("first <= last")), "pointers")
    return pointers.where("done and ahead <> vehicle").select("recording_id", F.col("ahead").alias("head_id"), "vehicle", "first", "last")


def platoons(clean: DataFrame, following: DataFrame, least_size: int = 3) -> DataFrame:
    """Heads with all vehicles that lead to them, one row per longest span in which the set stays the same.

    ``following`` are car-following events; a link holds in every frame from start to end.
    """
    members = materialize(platoon_members(following), "members")
    marks = members.select(*HEAD, F.explode(F.array("first", F.col("last") + 1)).alias("start_frame")).distinct()
    order = Window.partitionBy(*HEAD).orderBy("start_frame")
    spans = marks.withColumn("end_frame", F.lead("start_frame").over(order) - 1).where("end_frame is not null")
    inside = spans.join(members, HEAD).where("first <= start_frame and last >= end_frame")
    sets = inside.groupBy(*HEAD, "start_frame", "end_frame").agg(F.collect_set("vehicle").alias("_behind"))
    sets = sets.withColumn("vehicles", F.array_sort(F.array_union("_behind", F.array("head_id")))).where(F.size("vehicles") >= least_size)
    same = (F.lag("end_frame").over(order) + 1 == F.col("start_frame")) & (F.lag("vehicles").over(order) == F.col("vehicles"))
    sets = sets.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_span", F.sum("_new").over(order))
    found = sets.groupBy(*HEAD, "_span").agg(
        F.min("start_frame").alias("start_frame"), F.max("end_frame").alias("end_frame"), F.first("vehicles").alias("vehicles"))
    found = materialize(found.drop("_span"), "platoons")
    key = [*HEAD, "start_frame"]
    each = found.select(*key, "end_frame", F.explode("vehicles").alias("Vehicle_ID"))
    rows = clean.select("recording_id", "Vehicle_ID", "Frame_ID", "speed_ms").join(each, ["recording_id", "Vehicle_ID"])
    speed = rows.where("Frame_ID between start_frame and end_frame").groupBy(*key).agg(F.avg("speed_ms").alias("mean_speed_ms"))
    return found.join(speed, key, "left").select(
        *key, "end_frame", "vehicles", F.size("vehicles").cast("long").alias("size"), "mean_speed_ms")
