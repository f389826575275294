"""Draw documents that resemble a target corpus: importance resampling on hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

#: Bytes that the position table covers; longer stretches are folded in blocks of this length.
REACH = 64
#: Pieces of at most REACH bytes that are hashed in one go.
PIECES = 1 << 15
#: Bytes of text whose words are found in one go; a longer text is one group.
GROUP = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC by its distance from the end, and the CRC register after n zero bytes.

    A CRC is linear: it is the exclusive or of one entry per byte and of a constant of the length.
    """
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (step & np.uint32(1)))
    table = np.empty((REACH, 256), np.uint32)
    table[0] = step
    for d in range(1, REACH):
        table[d] = (table[d - 1] >> np.uint32(8)) ^ step[table[d - 1] & np.uint32(255)]
    lengths = np.array([zlib.crc32(bytes(n)) ^ 0xFFFFFFFF for n in range(REACH + 1)], np.uint32)
    return table, lengths


def _fold(first: int, rest: list[int]) -> int:
    """The register after further blocks of REACH bytes, given what each block adds by itself."""
    table = _tables()[0]
    a, b, c, d = (table[REACH - 1 - k] for k in range(4))
    for block in rest:
        first = int(a[first & 255] ^ b[first >> 8 & 255] ^ c[first >> 16 & 255] ^ d[first >> 24]) ^ block
    return first


def span_crcs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``raw[start:end]`` for every span; spans may overlap, none may be empty.

    Spans are cut into pieces of REACH bytes counted from their end. Each byte of a piece looks up
    its contribution, and one reduction per piece combines them.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    table, lengths = _tables()
    pieces = (ends - starts + REACH - 1) // REACH
    head = np.cumsum(pieces) - pieces
    if len(starts) == pieces.sum():
        begin, stop = starts, ends
    else:
        span = np.repeat(np.arange(len(starts)), pieces)
        stop = ends[span] - (pieces[span] - 1 - (np.arange(len(span)) - head[span])) * REACH
        begin = np.maximum(starts[span], stop - REACH)
    size = stop - begin
    parts = np.empty(len(size), np.uint32)
    for k in range(0, len(size), PIECES):
        n, last = size[k : k + PIECES], stop[k : k + PIECES] - 1
        at = np.cumsum(n) - n
        distance = np.repeat(at + n - 1, n) - np.arange(n.sum())
        byte = raw[np.repeat(last, n) - distance]
        parts[k : k + PIECES] = np.bitwise_xor.reduceat(table[distance, byte], at)
    out = parts[head] ^ lengths[size[head]]
    for k in np.flatnonzero(pieces > 1):
        out[k] = _fold(int(out[k]), parts[head[k] + 1 : head[k] + pieces[k]].tolist())
    return out ^ np.uint32(0xFFFFFFFF)


def _hashed(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket) of every feature of some texts, and the words of each text."""
    raw = _LOWER[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    edges = np.flatnonzero(np.diff(_WORD[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(limits, starts, side="right")
    words = np.bincount(owner, minlength=len(texts))
    if longest > 1:  # join the words by single blanks, so that runs of words are spans too
        keep = _WORD[raw]
        keep[ends], raw[ends] = True, 32
        raw = raw[keep]
        size = ends - starts
        ends = np.cumsum(size + 1) - 1
        starts = ends - size
    features, owners = [], []
    for n in range(1, longest + 1):
        same = owner[: len(owner) - n + 1] == owner[n - 1 :]
        features.append(span_crcs(raw, starts[: len(same)][same], ends[n - 1 :][same]) % np.uint32(buckets))
        owners.append(owner[: len(same)][same])
    return np.concatenate(owners), np.concatenate(features).astype(np.int64), words


def _groups(texts: pd.Series, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size > GROUP:
            yield _hashed(group, longest, buckets)
            group, size = [], 0
    if group:
        yield _hashed(group, longest, buckets)


def _counted(batches: Iterator[pd.DataFrame], longest: int, buckets: int) -> Iterator[pd.DataFrame]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, features, _ in _groups(batch["text"], longest, buckets):
            counts += np.bincount(features, minlength=buckets)
    yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> list[int]:
    """How many features of all texts fall into each bucket; every task sends one row per bucket."""
    rows = texts.select("text").mapInPandas(partial(_counted, longest=longest, buckets=buckets), "bucket long, n long")
    out = [0] * buckets
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target, one added to every count."""
    total, wanted, n = float(sum(corpus)), float(sum(target)), len(corpus)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (total + n) / ((s + 1.0) * (wanted + n)))) for s, t in zip(corpus, target)
    ], np.int64)


def _weights(gains: np.ndarray, longest: int):
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = []
        for owners, features, words in _groups(texts, longest, len(gains)):
            n = np.bincount(owners, minlength=len(words))
            # whole numbers below 2^53, so the float sums are exact
            sums = np.bincount(owners, gains[features], minlength=len(words)).astype(np.int64)
            out.append(np.stack([words, n, sums // np.maximum(n, 1)], 1))
        return pd.DataFrame(np.concatenate(out) if out else np.zeros((0, 3), np.int64), columns=["n_words", "n_features", "weight"])

    return weigh


def top_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """Adds ``rank``, 1 for the highest score, to the best ``percent`` of the rows marked ``eligible``.

    Ties go to the smaller doc_id. Scores are whole thousandths of a log, so a table of rows per
    score stays small and tells how many rows stand before each score. Only rows at or above the
    last drawn score are sorted, each score by itself.
    """
    levels = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    falling = Window.orderBy(F.col("score").desc())
    levels = levels.select("score", (F.sum("n").over(falling) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    levels = levels.withColumn("drawn", F.floor(F.lit(percent) * F.col("all") / 100)).where("before < drawn")
    rows = scored.join(F.broadcast(levels), "score", "left")
    inside = F.col("eligible") & F.col("drawn").isNotNull()
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("before")
    best = rows.where(inside).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = rows.where(~inside).withColumn("rank", F.lit(None).cast("long"))
    return best.unionByName(rest).select(*scored.columns, "rank")


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble the target's texts.

    Returns doc_id, n_features, weight, score and rank, which is null for documents not drawn. A
    feature is a run of 1 to ``longest`` words. A document's weight is the mean gain of its
    features; adding Gumbel noise, fixed by ``seed`` and doc_id, and taking the highest scores
    draws without replacement. Documents under ``least_words`` words are scored but not drawn.

    Null and empty texts have no features and weight 0. Rows without doc_id have no score and are
    not drawn. Repeated rows count, and are drawn, each for itself. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    rows = docs.select("doc_id", _weights(gains, longest)("text").alias("w")).select("doc_id", "w.*")
    rows = rows.withColumn("score", F.col("weight") + noise)
    rows = rows.withColumn("eligible", (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    return top_ranks(materialize(rows, "scores"), percent).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return importance_draw(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
