"""Ranked word search of all documents for a set of queries, by MaxScore with bounds of term pairs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

#: Words over the bytes of a text in UTF-8; only A-Z are lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Characters of text after which a block of the index ends.
BLOCK_CHARS = 1 << 24
#: Characters of query text that are searched in one pass, so that tasks hold a bounded set of queries.
PASS_CHARS = 1 << 24
#: The commonest query terms, whose pairs get intersection lists.
PAIRED = 48

INDEX = "docs binary, sizes binary, n_docs long, n_terms long, terms array<int>, counts array<int>, at binary, times binary"


def terms_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _index(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int], block_docs: int) -> Iterator[pd.DataFrame]:
    """Blocks of documents: ids, sizes, and for each term its documents (``at``) and ``times`` in them."""

    def block() -> pd.DataFrame:
        order = np.argsort(np.array(terms, np.int32), kind="stable")
        found, counts = np.unique(np.array(terms, np.int32), return_counts=True)
        return pd.DataFrame({
            "docs": [np.array(ids, np.int64).tobytes()], "sizes": [np.array(sizes, np.int64).tobytes()],
            "n_docs": [sum(n > 0 for n in sizes)], "n_terms": [sum(sizes)], "terms": [found], "counts": [counts.astype(np.int32)],
            "at": [np.array(at, np.uint16)[order].tobytes()], "times": [np.array(times, np.int32)[order].tobytes()],
        })

    ids, sizes, terms, at, times, read = [], [], [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
            words = terms_of(text)
            for word, n in Counter(words).items():
                term = vocabulary.get(word)
                if term is not None:
                    terms.append(term)
                    at.append(len(ids))
                    times.append(n)
            ids.append(doc_id)
            sizes.append(len(words))
            read += len(text or "")
            if len(ids) == block_docs or read > BLOCK_CHARS:
                yield block()
                ids, sizes, terms, at, times, read = [], [], [], [], [], 0
    if ids:
        yield block()


class Block:
    """The postings of one block with their impacts, and the joint maxima of common term pairs."""

    def __init__(self, row, weights: np.ndarray, n_docs: int, n_terms: int, pairs: list[tuple[int, int]]):
        self.docs = np.frombuffer(row.docs, np.int64)
        length = 100 - 25 + 25 * np.frombuffer(row.sizes, np.int64) * n_docs // max(n_terms, 1)
        at, times = np.frombuffer(row.at, np.uint16), np.frombuffer(row.times, np.int32).astype(np.int64)
        terms, counts = np.asarray(row.terms), np.asarray(row.counts, np.int64)
        impacts = np.repeat(weights[terms], counts) * (1_000_000_000 * times // (1000 * times + 12 * length[at]))
        ends = np.cumsum(counts)
        self.lists = {t: (at[a:b], impacts[a:b]) for t, a, b in zip(terms.tolist(), (ends - counts).tolist(), ends.tolist())}
        self.most = dict(zip(terms.tolist(), np.maximum.reduceat(impacts, ends - counts).tolist())) if len(terms) else {}
        self.joint = {}
        both = np.zeros(len(self.docs), np.int64)
        for a, b in pairs:
            if a in self.lists and b in self.lists:
                (docs_a, impact_a), (docs_b, impact_b) = self.lists[a], self.lists[b]
                both[docs_a] = impact_a
                met = both[docs_b] > 0
                together = int((both[docs_b[met]] + impact_b[met]).max(initial=0))
                both[docs_a] = 0
                # a document may also hold only one of the two
                self.joint[a, b] = max(together, self.most[a], self.most[b])
        self.common = {t for pair in self.joint for t in pair}

    def bounds(self, query: dict[int, int]) -> list[tuple[int, list[int]]]:
        """Groups of one or two terms with the most they can add to a score, smallest first.

        Pairs that never peak together are taken first, as they lower the sum of bounds most.
        """
        left = {t: n for t, n in query.items() if t in self.lists}
        saved = []
        for a, b in combinations(sorted(self.common & left.keys()), 2):
            if (a, b) in self.joint:
                least = min(left[a], left[b])
                saved.append((least * (self.most[a] + self.most[b] - self.joint[a, b]), a, b))
        out = []
        for gain, a, b in sorted(saved, reverse=True):
            if gain > 0 and a in left and b in left:
                out.append((left[a] * self.most[a] + left[b] * self.most[b] - gain, [a, b]))
                del left[a], left[b]
        return sorted([*out, *((n * self.most[t], [t]) for t, n in left.items())])

    def search(self, query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the block's documents that score ``least`` or more, above 0.

        Terms whose bounds together stay below ``least`` only add to documents that others found,
        and a document is given up once the bounds of the terms still to come can't lift it there.
        """
        least = max(least, 1)
        groups = self.bounds(query)
        reach = np.cumsum([0, *(bound for bound, _ in groups)])  # what the groups before each one can add
        if reach[-1] < least:
            return self.docs[:0], reach[:0]
        optional = int(np.searchsorted(reach, least, side="left")) - 1
        score = np.zeros(len(self.docs), np.int64)
        for _, terms in groups[optional:]:
            for t in terms:
                docs, impacts = self.lists[t]
                score[docs] += query[t] * impacts
        for k in range(optional - 1, -1, -1):
            alive = score + reach[k + 1] >= least
            alive &= score > 0
            if not alive.any():
                return self.docs[:0], reach[:0]
            for t in groups[k][1]:
                docs, impacts = self.lists[t]
                on = alive[docs]
                score[docs[on]] += query[t] * impacts[on]
        found = np.flatnonzero(score >= least)
        return self.docs[found], score[found]


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _searched(batches: Iterator[pd.DataFrame], queries: list[dict[int, int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int, pairs: list[tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The best ``k`` documents of each query among the task's blocks; later blocks must beat earlier ones."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        for row in batch.itertuples():
            block = Block(row, weights, n_docs, n_terms, pairs)
            for q, query in enumerate(queries):
                docs, scores = best[q]
                new_docs, new_scores = block.search(query, int(scores[-1]) if len(scores) == k else 1)
                if len(new_docs):
                    best[q] = _best(np.concatenate([docs, new_docs]), np.concatenate([scores, new_scores]), k)
    yield pd.DataFrame({
        "query": np.repeat(np.arange(len(queries)), [len(d) for d, _ in best]),
        "doc_id": np.concatenate([d for d, _ in best]), "score": np.concatenate([s for _, s in best]),
    })


def _search_pass(docs: DataFrame, items: list[tuple[int, list[str]]], k: int, block_docs: int) -> DataFrame:
    """Best documents for the items of one pass: item_id, doc_id, score, at most ``k`` per task and item."""
    counted = [Counter(w for text in texts for w in terms_of(text)) for _, texts in items]
    vocabulary = {word: n for n, word in enumerate(sorted(set().union(*counted)))}
    queries = [{vocabulary[w]: n for w, n in c.items()} for c in counted]
    index = docs.where("doc_id is not null").mapInPandas(partial(_index, vocabulary=vocabulary, block_docs=block_docs), INDEX)
    index = materialize(index, "word-index")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = index.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms").agg(F.sum("counts").alias("n"))
    holding = {r["terms"]: r["n"] for r in holders.collect()}  # no more rows than the queries have words
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    common = set(sorted(holding, key=lambda t: (-holding[t], t))[:PAIRED])
    met = Counter(p for q in queries for p in combinations(sorted(common & q.keys()), 2))
    pairs = sorted(p for p, n in met.items() if n > 1)
    work = partial(_searched, queries=queries, weights=weights, n_docs=n_docs, n_terms=n_terms, k=k, pairs=pairs)
    found = index.mapInPandas(work, "query int, doc_id long, score long")
    names = docs.sparkSession.createDataFrame([(q, item_id) for q, (item_id, _) in enumerate(items)], "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, block_docs: int = 4096) -> DataFrame:
    """The ``k`` best documents for the text of every item: item_id, rank, doc_id, score.

    Rare terms weigh more, repeats in a document add less and less, and long documents count
    less; repeated terms of an item add up. Scores are whole numbers, so ties are exact; they go to
    the smaller doc_id. Documents that share no term with an item are left out.

    The documents are read once into an index of the items' terms, in blocks of ``block_docs``, at
    most 65,536. Each task searches its blocks for all items. It skips terms and documents whose
    bounds stay below the best ``k`` so far, and bounds of common pairs of terms are their joint
    maximum, not the sum of two.

    Items without an id, and documents without one, are left out. An item_id with several texts
    is one item with all their terms; equal rows count once. Null and empty texts have no terms.
    Rows that repeat a doc_id rank each for itself. Other columns are ignored.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text").where("item_id is not null and text is not null")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        part = part.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")).orderBy("item_id").collect()
        if part:
            found = found.unionByName(_search_pass(docs, [tuple(r) for r in part], k, block_docs))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, among all documents."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
