"""Score texts for toxicity with boosted trees over a learned lexicon and writing habits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_words", "hits", "kinds", "density", "weight", "strongest", "near_you", "capitals", "exclaims", "masked",
]
#: Second-person words of English, French, German and Spanish.
YOU = frozenset("you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch usted ustedes tus ti".split())
WORD = re.compile(r"[^\W_]+")
#: A letter, then signs or digits that stand for letters, then a letter: id1ot, s*upid, m.o.r.o.n.
MASKED = re.compile(r"(?<![^\W\d_])[^\W\d_]+(?:[0-9@$*.!|_-][^\W\d_]+)+")
PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "*": None, ".": None, "_": None, "-": None})
NEAR = 4


@dataclass
class ToxicityModel:
    """A lexicon of word weights, boosted trees, and the calibration of their score."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The numbers of FEATURES for one text; zeros for an empty one."""
    words = WORD.findall(text.lower())
    at = [i for i, w in enumerate(words) if w in lexicon]
    hit = [words[i] for i in at]
    masked = 0
    for found in MASKED.findall(text):
        word = found.lower().translate(PLAIN)
        if word in lexicon and found.lower() not in lexicon:
            masked += 1
            hit.append(word)
    n = max(len(words), 1)
    weights = [lexicon[w] for w in hit]
    near = sum(1 for i in at if not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]))
    capitals = sum(map(str.isupper, text)) / max(len(text), 1)
    return [
        float(np.log1p(len(words))), float(len(hit)), float(len(set(hit))), 100 * len(hit) / n, 100 * sum(weights) / n,
        max(weights, default=0.0), 100 * near / n, capitals, 100 * text.count("!") / n, 100 * masked / n,
    ]


def _features(lexicons: list[dict[str, float]]):
    """Features of a text under the lexicon whose number the second column holds."""

    @F.pandas_udf("array<double>")
    def numbers(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, which in batches:
            yield pd.Series([text_features(t or "", lexicons[k]) for t, k in zip(texts, which)], dtype=object)

    return numbers


def training_sample(docs: DataFrame, labels: DataFrame, at_most: int) -> DataFrame:
    """Up to ``at_most`` labelled texts of each label, those of the lowest id hash, with weights.

    The weight of a row is how many labelled documents of its label it stands for.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = []
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).withColumn("_h", F.xxhash64("doc_id")).orderBy("_h").limit(at_most)
        n = counts.get(label, 0)
        parts.append(part.select("doc_id", F.col("toxic").cast("double").alias("label"), F.lit(max(1.0, n / at_most)).alias("row_weight")))
    # 2 x at_most rows of three numbers: a proven bound for the broadcast
    return docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")


def learn_lexicons(sample: DataFrame, at_most: int = 5_000) -> list[dict[str, float]]:
    """Word weights learned from both halves of the sample, from the second, and from the first.

    A word's weight is the log of how much more often toxic texts hold it than clean ones. It
    must be in three toxic texts, and in one of 200 of them, so that a text with a few copies
    makes no lexicon. The ``at_most`` words in most toxic texts are kept. Equal texts count once.
    """
    texts = sample.groupBy("label", "fold", F.lower("text").alias("text")).count()
    totals = {(r["label"], r["fold"]): r["n"] for r in texts.groupBy("label", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    words = texts.select("label", "fold", F.explode(F.array_distinct(F.split("text", r"[\s\p{Punct}]+"))).alias("word"))
    counted = words.groupBy("word").agg(*[
        F.count_if((F.col("label") == label) & (F.col("fold") == fold)).alias(f"n{label}{fold}") for label in (0, 1) for fold in (0, 1)
    ])
    toxic, clean = F.col("n10") + F.col("n11"), F.col("n00") + F.col("n01")
    all_toxic = totals.get((1.0, 0), 0) + totals.get((1.0, 1), 0)
    all_clean = totals.get((0.0, 0), 0) + totals.get((0.0, 1), 0)
    often = (toxic >= max(3, all_toxic // 200)) & (toxic * (all_clean + 1) > 6 * clean * (all_toxic + 1)) & (F.col("word") != "")
    rows = counted.where(often).orderBy(toxic.desc(), "word").limit(at_most).collect()
    out = []
    for folds in ((0, 1), (1,), (0,)):
        t_all, c_all = (sum(totals.get((x, f), 0) for f in folds) + 1 for x in (1.0, 0.0))
        lexicon = {}
        for r in rows:
            t, c = (sum(r[f"n{x}{f}"] for f in folds) for x in (1, 0))
            weight = float(np.log((t + 0.5) / t_all) - np.log((c + 0.5) / c_all))
            if t >= 2 and weight > 1:
                lexicon[r["word"]] = weight
        out.append(lexicon)
    return out


def train_toxicity(docs: DataFrame, labels: DataFrame, at_most: int = 15_000, rounds: int = 20, depth: int = 4, seed: int = 7) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) on at most ``at_most`` texts of each label.

    Every text's features use the lexicon of the other half of the sample, so that no text
    vouches for its own words. Trees learn from three quarters; the last quarter turns their
    score into a share of toxic texts. With labels of one kind only, the model is that constant.
    """
    fold = F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(2)).cast("int")
    sample = training_sample(docs, labels, at_most).withColumn("fold", fold).where("text is not null")
    sample = sample.persist()
    try:
        lexicons = learn_lexicons(sample)
        rows = sample.select(
            "label", "row_weight", (F.pmod(F.xxhash64(F.lit(2), "text"), F.lit(4)) == 0).alias("held"),
            array_to_vector(_features(lexicons)("text", F.col("fold") + 1)).alias("features"),
        ).persist()
        found = {(r["label"], r["held"]) for r in rows.select("label", "held").distinct().collect()}
        share = rows.agg(F.sum(F.col("label") * F.col("row_weight")) / F.sum("row_weight")).first()[0]
        if len({label for label, _ in found}) < 2:
            return ToxicityModel({}, None, None, float(share or 0.0))
        apart = len(found) == 4  # too few rows to hold any back: calibrate on all
        trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="row_weight", maxIter=rounds, maxDepth=depth, seed=seed, subsamplingRate=1.0)
        model = trees.fit(rows.where("not held") if apart else rows)
        scored = _raw_score(model, rows.where("held") if apart else rows)
        shares = IsotonicRegression(featuresCol="raw_score", labelCol="label", weightCol="row_weight").fit(scored)
        rows.unpersist()
        return ToxicityModel(lexicons[0], model, shares, float(share))
    finally:
        sample.unpersist()


def _raw_score(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    out = model.setProbabilityCol("_probability").setRawPredictionCol("_raw").setPredictionCol("_predicted").transform(rows)
    return out.withColumn("raw_score", vector_to_array("_probability")[1]).drop("_probability", "_raw", "_predicted")


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Adds the chance that a text is toxic, 0 to 1; whole texts are read.

    Null and empty texts are scored like a text without words. Only the text counts. All other
    columns and repeated rows stay; a column called ``name`` is replaced.
    """
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.base_rate))
    out = docs.select(F.struct(*docs.columns).alias("_doc"), array_to_vector(_features([model.lexicon])("text", F.lit(0))).alias("features"))
    out = model.calibration.setPredictionCol("_share").transform(_raw_score(model.trees, out))
    # the calibrated score has steps; a little of the raw one keeps the order within a step
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * F.col("_share") + 0.02 * F.col("raw_score")))
    return out.select(*[F.col(f"_doc.{c}") for c in docs.columns if c != name], score.alias(name))


def held_out(doc_id) -> F.Column:
    """A fixed quarter of all documents that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model, "score")
    hold = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", hold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
