"""Tell the language of texts by string kernels: ridge regression on which letter sequences occur."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longest sequence of bytes that the kernel compares; it blends all lengths from 1 on.
LONGEST = 4
#: Sequences are hashed into this many features.
FEATURES = 1 << 15
#: Texts that one matrix product scores.
ROWS = 64
UNKNOWN = "und"

_LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b > 127 else 32 for b in range(256))
_SPREAD = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


@dataclass
class LanguageModel:
    """The learned languages and, for each, a weight per feature."""

    languages: list[str]
    weights: np.ndarray


def sequences(text: str | None) -> np.ndarray:
    """Features of a text: hashes of its runs of 1 to LONGEST bytes, with repeats.

    Upper case counts as lower case, and all between two words as one blank.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.zeros(0, np.uint32)
    code = raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    out = []
    for n in range(LONGEST):
        if n:
            code = (code[:-1] << np.uint32(8)) | raw[n:]
        out.append((code * _SPREAD[n] + np.uint32(n)) >> np.uint32(32 - FEATURES.bit_length() + 1))
    return np.concatenate(out)


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text that is 1 where the text has a feature, scaled to length 1.

    The product of two rows is the presence kernel: shared features over the geometric mean of
    both texts' features.
    """
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        row[sequences(text)] = 1
    out /= np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))
    return out


def training_sample(docs: DataFrame, at_most: int) -> DataFrame:
    """Up to ``at_most`` labelled texts of each language, those of the lowest id hash, with ``place``."""
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))  # one row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    near = known.join(F.broadcast(counts), "lang").withColumn("place", place).where(F.col("place") * F.col("n") < 2 * at_most)
    order = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= at_most).select("lang", "text", "place")


def train_languages(docs: DataFrame, at_most: int = 2_000, landmarks: int = 64, ridge: float = 1e-3) -> LanguageModel:
    """Learn from docs (doc_id, lang, text) on at most ``at_most`` texts of each language.

    Every text is described by its kernel with ``landmarks`` texts of each language (the Nyström
    method). Tasks add up the normal equations of their texts, so the driver gets sums whose size
    depends on the number of landmarks alone, and solves one ridge regression per language.
    """
    sample = training_sample(docs, at_most).persist()
    try:
        chosen = sample.where(F.col("place") <= landmarks).orderBy("lang", "place").collect()
        languages = sorted({r["lang"] for r in chosen})
        if not languages:
            return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
        marks = presence([r["text"] for r in chosen])

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            square, labelled, n = np.zeros((len(marks), len(marks))), np.zeros((len(marks), len(languages))), 0
            for batch in batches:
                for k in range(0, len(batch), ROWS):
                    part = batch.iloc[k : k + ROWS]
                    kernel = (presence(list(part["text"])) @ marks.T).astype(np.float64)
                    square += kernel.T @ kernel
                    labelled += kernel.T @ (part["lang"].to_numpy()[:, None] == np.array(languages, object)[None, :]).astype(np.float64)
                    n += len(part)
            yield pd.DataFrame({"square": [square.tobytes()], "labelled": [labelled.tobytes()], "n": [n]})

        # a bounded sample, so a few tasks and a few sums
        parts = sample.repartition(8, "place").mapInPandas(sums, "square binary, labelled binary, n long").collect()
        square, labelled = (sum(np.frombuffer(p[name]) for p in parts).reshape(len(marks), -1) for name in ("square", "labelled"))
        own = (marks @ marks.T).astype(np.float64)
        size = sum(p["n"] for p in parts)
        solved = np.linalg.solve(square + ridge * size * own + 1e-6 * size * np.eye(len(own)), labelled)
        return LanguageModel(languages, (marks.T @ solved).astype(np.float32))
    finally:
        sample.unpersist()


def predict_languages(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Adds a struct ``name`` of lang_pred and score, 0 to 1, from the whole text.

    The kernels with all landmarks and their regression weights are one linear map, so a batch of
    texts is scored by one matrix product. Null texts and texts without a letter are ``und`` with
    score 0, as are all texts if no language was learned. All columns and repeated rows stay; a
    column called ``name`` is replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
        for k in range(0, len(lettered), ROWS):
            rows = lettered[k : k + ROWS]
            close = presence([texts.iat[i] for i in rows]) @ model.weights
            best = close.argmax(1)
            found[rows] = np.array(model.languages, object)[best]
            score[rows] = np.clip(close[np.arange(len(rows)), best], 0, 1)
        return pd.DataFrame({"lang_pred": found, "score": score})

    return docs.withColumn(name, predict("text"))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = train_languages(docs.where(~held))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held.alias("held_out"), "language.*")
