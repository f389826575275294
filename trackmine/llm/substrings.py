"""Remove passages that an earlier document holds word for word, found by recompression."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.llm.words import Sequence, mix, word_hashes
from trackmine.plans.stage import materialize

ROUNDS = 3
#: A name covers up to 2^ROUNDS words, and that many less one at either end of a passage may be
#: named differently where other words surround it.
LONGEST, MARGIN = 1 << ROUNDS, (1 << ROUNDS) - 1
#: Bits of the map that marks shared names. When it fills up, more passages are compared.
MAP_BITS = 26
SPAN = 64


def compress(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(names, starts) of the symbols left of a word sequence after a few rounds of renaming.

    A round splits all names into left and right ones by a hash bit and gives every left name
    followed by a right one a common name, the hash of both, so all tasks name alike without a
    shared dictionary. Equal names never pair: a run keeps its name once per repetition, and
    passages that see different parts of a run agree on it.
    """
    names, starts = hashes.copy(), np.arange(len(hashes))
    for step in range(ROUNDS):
        right = mix(names + np.uint64(step + 1)) >> np.uint64(63) == 1
        first = np.flatnonzero(~right[:-1] & right[1:])
        names[first] = mix(names[first] * np.uint64(0x9E3779B97F4A7C15) + names[first + 1])
        keep = np.ones(len(names), bool)
        keep[first + 1] = False
        names, starts = names[keep], starts[keep]
    return names, starts


def window_names(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window a name inside it that does not depend on what is around it.

    It is the name that covers most words, so that chance rarely shares it; ties go by hash.
    """
    names, starts = compress(hashes)
    short = (LONGEST - np.diff(starts, append=len(hashes))).astype(np.uint64)
    names = short << np.uint64(64 - ROUNDS) | names >> np.uint64(ROUNDS)
    least = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    least[starts] = names
    span, width = window - 2 * MARGIN - LONGEST + 1, 1
    least = least[MARGIN : len(hashes) - window + MARGIN + span]
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(hashes) - window + 1], least[span - width :][: len(hashes) - window + 1])


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass"))[0]


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Words that repeat an earlier document: (doc_id, ranges), ranges being packed word numbers.

    A range (start, end) joins windows of ``window`` words whose words also stand, in the same
    order, in a document with a smaller doc_id. Names that only one document has rule out most
    windows. The rest goes in stretches with one name: a stretch found in an earlier document is
    settled as a whole, so of a passage in many documents only the first one's windows and those
    at the edges are compared singly, by 64-bit hashes of their words.
    """
    if window < 2 * MARGIN + 2 * LONGEST:
        raise ValueError(f"window must be at least {2 * MARGIN + 2 * LONGEST} words")
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, ids = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = _hashes(text)
                if len(hashes) >= window:
                    names.append(np.unique(window_names(hashes, window)))
                    ids.append(np.full(len(names[-1]), doc_id))
            if names:
                yield pd.DataFrame({"name": np.concatenate(names).view(np.int64), "doc_id": np.concatenate(ids)})

    shared = docs.mapInPandas(name, "name long, doc_id long").groupBy("name")
    shared = shared.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    slot = F.col("name").bitwiseAND((1 << MAP_BITS) - 1)
    bits = shared.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(name & 63 as int))")).alias("bits"))
    marks = np.zeros(1 << (MAP_BITS - 6), np.uint64)  # 8 MB, whatever the corpus
    found = bits.toPandas()
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    marked = docs.sparkSession.sparkContext.broadcast(marks)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = marked.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = _hashes(text)
                if len(hashes) < window:
                    continue
                names = window_names(hashes, window)
                at = names & np.uint64((1 << MAP_BITS) - 1)
                on = marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1
                if not on.any():
                    continue
                change = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
                since = np.arange(len(names)) - np.repeat(change, np.diff(np.r_[change, len(names)]))
                starts = np.flatnonzero(since % SPAN == 0)
                ends = np.r_[starts[1:], len(names)]
                starts, ends = starts[on[starts]], ends[on[starts]]
                words = Sequence(hashes)
                single = words.between(np.arange(len(names)), np.arange(window, len(hashes) + 1))
                whole = words.between(starts, ends + window - 1).view(np.int64)
                own = names[starts].view(np.int64).tolist()
                rows += [(n, w, doc_id, a, b, single[a:b].tobytes()) for n, w, a, b in zip(own, whole.tolist(), starts.tolist(), ends.tolist())]
            if rows:
                yield pd.DataFrame(rows, columns=["name", "stretch", "doc_id", "start", "end", "windows"])

    schema = "name long, stretch long, doc_id long, start int, end int, windows binary"
    spans = materialize(docs.mapInPandas(stretches, schema), "stretches")
    first = spans.groupBy("name", "stretch").agg(F.min("doc_id").alias("first"))
    # equal windows have one name: where it stands for one stretch only, there is no more to find
    several = first.groupBy("name").agg((F.min("stretch") < F.max("stretch")).alias("several"))
    spans = spans.join(first.join(several, "name"), ["name", "stretch"])
    whole = spans.where("first < doc_id").select("doc_id", "start", "end")

    def singly(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = (batch["end"] - batch["start"]).to_numpy()
            if len(size):
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield pd.DataFrame({
                    "window": np.frombuffer(b"".join(batch["windows"]), np.int64),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), size), "start": np.repeat(batch["start"].to_numpy(), size) + step,
                })

    rest = spans.where("first = doc_id and several").select("doc_id", "start", "end", "windows")
    rest = rest.mapInPandas(singly, "window long, doc_id long, start int")
    first = rest.groupBy("window").agg(F.min("doc_id").alias("first"))
    single = rest.join(first, "window").where("first < doc_id").select("doc_id", "start", (F.col("start") + 1).alias("end"))
    ranges = whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return ranges.select("doc_id", F.transform("ranges", lambda r: F.array(r["start"], r["end"] + (window - 1))).alias("ranges"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document holds.

    Adds ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by single spaces,
    to all columns but the text. A word goes when a window of ``window`` words that covers it
    also stands in a document with a smaller doc_id; windows are judged on the texts as given.
    Null, empty and shorter texts lose nothing. Rows that repeat a doc_id are copies of one
    document and stay copies; a document without doc_id stays whole.
    """

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress((t or "").encode("utf-8", "surrogatepass"), 1) for t in texts], dtype=object)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for packed, some in zip(texts, ranges):
            raw = zlib.decompress(packed)
            _, starts, ends = word_hashes(raw)
            keep = np.ones(len(starts), bool)
            if some is not None:
                for a, b in some:
                    keep[a:b] = False
            words = [raw[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())]
            rows.append((len(starts), len(starts) - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    own = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "kept")]
    ranges = repeated_passages(docs, window).select(F.col("doc_id").alias("_id"), F.col("ranges").alias("_ranges"))
    # texts are most of what is shuffled, so they travel packed
    out = docs.select(*own, pack("text").alias("_text")).join(ranges, F.col("doc_id") == F.col("_id"), "left")
    return out.select(*own, cut("_text", "_ranges").alias("_cut")).select(*own, "_cut.*")


def repeat_digests(spark, folder: str) -> DataFrame:
    """What 50-word passages of earlier documents leave of every document, as a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
