"""Foresee lane changes from how a vehicle has moved so far."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

#: Frames ahead that a forecast covers.
AHEAD = 30
#: Frames back over which sideways movement and speed are compared.
BACK = (3, 8, 15, 30)
LANE_M = 12 * 0.3048
KEY = ["recording_id", "Vehicle_ID", "Frame_ID"]


def lane_changes_ahead(clean: DataFrame, ahead: int = AHEAD) -> F.Column:
    """Whether a row of the vehicle within the next ``ahead`` frames has another lane."""
    coming = Window.partitionBy("recording_id", "Vehicle_ID").orderBy("Frame_ID").rangeBetween(1, ahead)
    lane = clean["Lane_ID"]
    return F.coalesce((F.min(lane).over(coming) != lane) | (F.max(lane).over(coming) != lane), F.lit(False))


def movement(clean: DataFrame) -> tuple[DataFrame, list[str]]:
    """Clean rows with what is known about the vehicle's movement up to the frame, and those columns' names.

    Sideways movement and change of speed are measured from the earliest row of the last few
    frames; a vehicle's first row has none.
    """
    track = Window.partitionBy("recording_id", "Vehicle_ID").orderBy("Frame_ID")
    known = {
        "lane": F.col("Lane_ID").cast("double"), "x": F.col("x_m"), "y": F.col("y_m"), "speed": F.col("speed_ms"), "accel": F.col("accel_ms2"),
        "in_lane": F.pmod("x_m", F.lit(LANE_M)), "headway": F.when(F.col("Preceding") > 0, F.col("Space_Headway")).otherwise(-1.0),
        "since_change": F.least(F.col("Frame_ID") - F.last(F.when(F.col("Lane_ID") != F.col("prev_lane"), F.col("Frame_ID")), True).over(track), F.lit(200)),
    }
    for back in BACK:
        lately = track.rangeBetween(-back, 0)
        known |= {f"aside_{back}": F.col("x_m") - F.first("x_m").over(lately), f"faster_{back}": F.col("speed_ms") - F.first("speed_ms").over(lately)}
    known = {f"_{name}": F.coalesce(value.cast("double"), F.lit(-1.0)) for name, value in known.items()}
    return clean.select(*KEY, lane_changes_ahead(clean).alias("changes"), *[v.alias(n) for n, v in known.items()]), list(known)


def forecast_lane_changes(clean: DataFrame, trees: int = 20, depth: int = 8) -> DataFrame:
    """One row per clean row: whether the vehicle changes lane in the next three seconds, and the forecast.

    Recordings are dealt into two halves, and a random forest learned from one half forecasts the
    other, so no forecast rests on its own recording's future: rows that arrive later leave it
    unchanged. With a single recording, or where
    the other half never shows both outcomes, there is nothing to learn from and
    ``probability`` is null or the other half's only outcome.
    """
    rows, names = movement(clean)
    # one row per recording
    half = clean.select("recording_id").distinct().withColumn("half", F.pmod(F.row_number().over(Window.orderBy("recording_id")), F.lit(2)))
    rows = VectorAssembler(inputCols=names, outputCol="known").transform(rows.join(half, "recording_id"))
    rows = materialize(rows.select(*KEY, "changes", "half", "known", F.col("changes").cast("double").alias("label")), "movement")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = dict(rows.groupBy("half").agg(F.avg("label")).collect())
    out = []
    for half, other in ((0, 1), (1, 0)):
        own, share = rows.where(F.col("half") == half), shares.get(other)
        if share in (None, 0.0, 1.0):
            out.append(own.withColumn("probability", F.lit(share).cast("double")))
            continue
        forest = RandomForestClassifier(featuresCol="known", numTrees=trees, maxDepth=depth, minInstancesPerNode=20, maxBins=64, bootstrap=False, seed=7)
        # split points come from a sample, which is the same only if tasks hold the same rows in the same order
        past = rows.where(F.col("half") == other).repartition(tasks, "recording_id", "Vehicle_ID").sortWithinPartitions(*KEY)
        scored = forest.fit(past).transform(own)
        out.append(scored.withColumn("probability", vector_to_array("probability")[1]))
    return reduce(DataFrame.unionByName, [part.select(*KEY, "changes", "probability") for part in out])
