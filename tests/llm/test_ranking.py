"""Importance resampling, ranked search and language identification, against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from trackmine.llm import importance, language, search

COLUMNS = "doc_id long, text string, score string, rank string, w string, n_docs string"
VOCABULARY = [f"{a}{b}" for a in ("na", "Te", "ér", "o", "7x") for b in ("", "s", "mi", "LO", "ß", "9", "que")]


def made_up(n: int = 400) -> list[tuple]:
    """Random texts, a hot copy, ties, very long words and texts, and odd rows."""
    rng = random.Random(5)
    weights = [1 / (k + 1) for k in range(len(VOCABULARY))]
    texts = [" ".join(rng.choices(VOCABULARY, weights, k=rng.choice([1, 5, 19, 20, 60, 300]))) for _ in range(n)]
    texts[50:120] = [texts[7]] * 70
    texts += ["é" * 4000 + " na", "na Tes " * 30_000, "", " .,! ", None, "İ K ß"]
    return [(i, t, "clash", "clash", "clash", "clash") for i, t in enumerate(texts)]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_checksums_of_spans():
    rng = np.random.default_rng(2)
    raw = rng.integers(0, 256, 200_000, dtype=np.uint8)
    starts = rng.integers(0, 50_000, 900)
    size = np.r_[1, 63, 64, 65, 128, 129, 100_000, rng.integers(1, 300, 893)]
    want = [zlib.crc32(raw[a : a + n].tobytes()) for a, n in zip(starts, size)]
    assert importance.span_crcs(raw, starts, starts + size).tolist() == want
    assert importance.span_crcs(raw, starts[:0], starts[:0]).tolist() == []


def drawn(rows, target, longest, buckets, least, percent) -> Counter:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t, *_ in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    total, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in range(buckets)}
    out = []
    for i, n, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((i, len(f), weight, score, n))
    able = sorted((r for r in out if r[0] is not None and r[4] >= least), key=lambda r: (-r[3], r[0]))
    able = [(*r[:4], k + 1 if k < percent * len(able) // 100 else None) for k, r in enumerate(able)]
    return Counter([*able, *((*r[:4], None) for r in out if r[0] is None or r[4] < least)])


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 60)])
def test_draw_matches_plain_version(spark, longest, percent):
    rows = [*made_up(), *[made_up()[3]] * 3, (None, "na na " * 30, *["clash"] * 4)]
    target = ["Tes érmi na", "o o o 7x9", None, ""]
    goal = spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string")
    got = importance.importance_draw(spark.createDataFrame(rows, COLUMNS), goal, percent, longest, buckets=50)
    assert Counter(map(tuple, got.collect())) == drawn(rows, target, longest, 50, 20, percent)


def test_draw_from_empty_tables(spark):
    docs, none = spark.createDataFrame(made_up()[:30], COLUMNS), spark.createDataFrame([], COLUMNS)
    assert importance.importance_draw(none, docs).isEmpty()
    assert importance.importance_draw(docs, none).count() == 30


def best_documents(rows, items, k) -> set:
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(i, Counter(word.findall(lowered(t)))) for i, t, *_ in rows if i is not None]
    n, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(w for _, c in docs for w in c)
    out = set()
    for item, texts in items.items():
        terms = Counter(w for t in texts for w in word.findall(lowered(t)))
        found = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, q in terms.items() if w in c)
            if score > 0:
                found.append((-score, i))
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("block", [30, 4096])
def test_search_matches_plain_version(spark, block):
    rng = random.Random(6)
    rows = [*made_up(), (None, "na Tes", *["clash"] * 4)]
    items = {k: [" ".join(rng.choices(VOCABULARY, k=rng.choice([1, 2, 9, 40])))] for k in range(40)}
    items |= {90: ["unheard of"], 91: ["", "na! NA"], 92: ["Tes o", "7x9 7x9"]}
    asked = [(k, t, "clash") for k, texts in items.items() for t in texts] + [(0, items[0][0], "clash"), (93, None, "clash"), (None, "na", "clash")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = search.ranked_search(docs, spark.createDataFrame(asked, "item_id long, text string, score string"), k=7, block_docs=block)
    assert {tuple(r) for r in got.collect()} == best_documents(rows, items, 7)


def test_pair_bounds_are_tighter_and_hold():
    """Two common words that no text repeats together have a joint maximum below the sum of both."""
    import pandas as pd

    texts = ["a a a a b", "b b b b a", "a b", "c a", "c c c"] * 3
    vocabulary = {b"a": 0, b"b": 1, b"c": 2}
    rows = next(search._index(iter([pd.DataFrame({"doc_id": range(15), "text": texts})]), vocabulary, 4096))
    block = search.Block(next(rows.itertuples()), np.array([500, 500, 900]), 15, 51, [(0, 1)])
    assert max(block.most[0], block.most[1]) < block.joint[0, 1] < block.most[0] + block.most[1]
    query = {0: 2, 1: 1, 2: 1}
    docs, scores = block.search(query, 1)
    assert len(docs) == 15 and scores.max() <= sum(bound for bound, _ in block.bounds(query))
    for least in sorted(set(scores.tolist())):
        kept = block.search(query, least)
        assert dict(zip(*map(np.ndarray.tolist, kept))) == {d: s for d, s in zip(docs.tolist(), scores.tolist()) if s >= least}


def test_search_in_empty_tables(spark):
    docs, none = spark.createDataFrame(made_up()[:30], COLUMNS), spark.createDataFrame([], COLUMNS)
    items = spark.createDataFrame([(1, "na")], "item_id long, text string")
    assert search.ranked_search(none, items).isEmpty()
    assert search.ranked_search(docs, items.limit(0)).isEmpty()


def spoken(rng: random.Random, kind: str) -> str:
    """A text in one of three made-up languages that share most letters."""
    parts = {"xa": ["the", "ing", "ond", "ere"], "xb": ["der", "ung", "sch", "ön"], "xc": ["que", "ado", "ión", "ere"]}[kind]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.choice([2, 8, 90])))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["xa", "xa", "xa", "xb", "xc"])) for i in range(900)]
    rows = [(i, kind, spoken(rng, kind), "clash") for i, kind in rows]
    odd = [(2000, "xa", None, ""), (2001, "xb", " 12 !", ""), (2002, None, "the ing " * 40_000, ""), (None, "xc", rows[0][2], "")]
    schema = "doc_id long, lang string, text string, language string"
    model = language.train_languages(spark.createDataFrame([*rows[:600], *odd], schema), at_most=100, landmarks=20)
    assert model.languages == ["xa", "xb", "xc"]
    got = language.predict_languages(spark.createDataFrame([*rows[600:], *rows[600:610], *odd], schema), model).collect()
    assert len(got) == 314 and got[0].asDict().keys() == {"doc_id", "lang", "text", "language"}
    named = {r["doc_id"]: (r["language"]["lang_pred"], r["language"]["score"]) for r in got}
    right = [named[i][0] == kind for i, kind, *_ in rows[600:]]
    assert sum(right) / len(right) > 0.97
    assert named[2000] == named[2001] == ("und", 0.0) and named[2002][0] == "xa"
    assert all(0 <= score <= 1 for _, score in named.values())


def test_kernel_counts_shared_sequences():
    def runs(text):
        raw = f" {text} ".encode()
        return {raw[k : k + n] for n in range(1, 5) for k in range(len(raw) - n + 1)}

    a, b = runs("under der"), runs("der und")
    close = language.presence(["Under, der", "DER  und!"])
    assert close[0] @ close[1] == pytest.approx(len(a & b) / math.sqrt(len(a) * len(b)), abs=1e-6)


def test_no_labels_and_no_rows(spark):
    schema = "doc_id long, lang string, text string"
    none = spark.createDataFrame([], schema)
    model = language.train_languages(spark.createDataFrame([(1, None, "text")], schema))
    assert language.predict_languages(none, model).isEmpty()
    row = language.predict_languages(spark.createDataFrame([(1, None, "text")], schema), model).first()
    assert tuple(row["language"]) == ("und", 0.0)
