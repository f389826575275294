"""Mix sources to target weights by thresholds on a document hash, found from histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

WORD = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 10, 4


def source_targets(sizes: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    ``sizes`` has (source, size). Sources in code-point order, null last, take the weights in
    turn and split ``share`` of all words by them; no source gives more than ``most`` times its
    own words, and what it cannot give goes to the others by weight. The level at which the
    budget is used up follows from one running sum over sources sorted by how soon they are
    full, so one row per source is all that meets in one task.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    per = per.withColumn("turn", F.row_number().over(order) - 1).withColumn("weight", weight)
    per = per.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    by = Window.orderBy("full_at", "turn")
    before = by.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    used = F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("level", (share * F.sum("source_size").over(all_rows) - used) / left)
    # the first source that the level does not fill sets it for all that come after
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "turn", "level"))).over(all_rows)["level"]
    level = F.coalesce(level, F.max("full_at").over(all_rows))
    target = F.least(most * F.col("source_size"), F.col("weight") * level)
    return per.select("source", "source_size", target.alias("target"))


def _cuts(rows: DataFrame, per: DataFrame) -> DataFrame:
    """Per source the hash up to which its documents come near ``rest`` words: (source, cut).

    Each level sums words by the next ten bits of the hash, finds the bucket in which the
    running sum passes the budget, and looks only into that bucket at the next level.
    """
    found = per.select("source", "rest", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("below"))
    for level in range(LEVELS):
        width = 1 << (BITS * (LEVELS - 1 - level))
        inside = rows.join(found.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        inside = inside.where((F.col("h") >= F.col("low")) & (F.col("h") < F.col("low") + (width << BITS)))
        bucket = F.floor((F.col("h") - F.col("low")) / width)
        hist = inside.groupBy("source", "rest", "low", "below", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) + F.col("below")
        hist = hist.withColumn("upto", upto).where(F.col("upto") >= F.col("rest"))
        hit = hist.groupBy("source", "rest").agg(F.min_by(F.struct("bucket", "low", "upto", "words"), "bucket").alias("x"))
        found = materialize(hit.select(
            "source", "rest", (F.col("x.low") + F.col("x.bucket") * width).alias("low"),
            (F.col("x.upto") - F.col("x.words")).alias("below"), F.col("x.upto").alias("upto"),
        ), "cuts")
    # the last bucket is one hash: take it when that comes nearer
    nearer = F.col("upto") - F.col("rest") <= F.col("rest") - F.col("below")
    return found.select("source", F.when(nearer, F.col("low") + 1).otherwise(F.col("low")).alias("cut"))


def _sized() -> tuple[F.Column, F.Column]:
    """Words of a document, and the hash that its source's threshold is held against."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return size, F.xxhash64(F.lit(7), "doc_id", "text").bitwiseAND((1 << (BITS * LEVELS)) - 1)


def _thresholds(rows: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source how often all documents are taken, and the hash under which once more."""
    per = source_targets(rows, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(1))
    per = per.withColumn("whole", whole.cast("long"))
    per = materialize(per.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    cuts = _cuts(rows.select("source", "size", "h"), per.where("rest > 0.5"))
    per = per.join(cuts.withColumnRenamed("source", "_c"), F.col("source").eqNullSafe(F.col("_c")), "left")
    return per.select(F.col("source").alias("_s"), "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often a mix takes each document: all columns of ``docs`` but the text, and more.

    Adds ``size`` (words), ``source_size``, ``target`` (words its source should give) and
    ``copies`` (0, 1 or 2 under the default limits). Every document is taken as often as the
    target holds its whole source, and once more when its hash lies under the source's
    threshold, so no sort is needed and reruns agree. A source misses its target by half of one
    document at most, or of one group of equal documents, which share a hash. Null texts have
    size 0 and a null source is a source of its own. An empty table gives an empty mix.
    """
    own = [c for c in docs.columns if c not in ("text", "size", "source_size", "target", "copies")]
    size, h = _sized()
    rows = materialize(docs.select(F.struct(*own).alias("doc"), "source", size.alias("size"), h.alias("h")), "sizes")
    per = _thresholds(rows, weights, share, most)
    out = rows.join(per, F.col("source").eqNullSafe(F.col("_s")))
    copies = F.col("whole") + (F.col("h") < F.col("cut")).cast("long")
    return out.select("doc.*", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents themselves, each row as often as ``mix_sources`` takes it.

    Every row is judged on its own, so null and repeated doc_ids neither vanish nor multiply.
    """
    size, h = _sized()
    rows = materialize(docs.select("source", size.alias("size"), h.alias("h")), "sizes")
    # stored, so that its small size is known and the texts stay where they are
    per = materialize(_thresholds(rows, weights, share, most).select("_s", F.col("whole").alias("_whole"), F.col("cut").alias("_cut")), "thresholds")
    out = docs.withColumn("_h", h).join(per, F.col("source").eqNullSafe(F.col("_s")))
    out = out.withColumn("_copies", F.col("_whole") + (F.col("_h") < F.col("_cut")).cast("long")).where("_copies > 0")
    return out.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")).drop("_copy")


def source_mix(spark, folder: str) -> DataFrame:
    """Words that a 3:1:2 mix at 150% of the corpus takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    mix = mix_sources(docs, [3, 1, 2])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
