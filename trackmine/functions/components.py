"""Connected components of a link table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize


def _tally(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from every id that has a link: (id, component_id).

    Each round points the larger neighbours of every id at its smallest neighbour, then the
    smaller ones, which halves the distance to the component's smallest id; edges never grow in
    number. Rounds are stored, so a lost executor rereads one round. A hub's minimum is
    combined before the shuffle, and its rows meet it in a join that adaptive execution can
    split. Ids may be of any type that can be ordered. Links with a null end and links of an id to
    itself connect nothing; repeated links count once; without links the result is empty.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    edges = edges.where("_a is not null and _b is not null and _a <> _b").select("u", "v").distinct()
    edges = materialize(edges, "links")
    seen = _tally(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(small.select("e.u", "e.v").where("u <> v").distinct(), "links")
        now = _tally(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    hubs = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return stars.unionByName(hubs)
