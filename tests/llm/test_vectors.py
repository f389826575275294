"""Near-duplicate vectors against all pairs, on made-up rows."""

from __future__ import annotations

import numpy as np

from trackmine.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, kept int"


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 64)  # several cells and blocks on a small table
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 16))
    points[100:180] = points[5] + rng.normal(size=(80, 16)) * 0.25
    points[200:220] = points[7]
    points[250] = points[9] * 3
    rows = [(i, [float(np.float32(x)) for x in p], 0) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None, *[1.0] * 15], 0)]
    got = {r[0]: tuple(r)[1:] for r in vectors.near_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([root[x].min() for x in linked])
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(rows))}
    assert got == want | {i: (0, i, True) for i, *_ in odd}


def test_pairs_of_blocks_copy_no_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 32)
    points = np.random.default_rng(5).normal(size=(100, 8)).tolist()
    rows = spark.createDataFrame([(i, p, 1) for i, p in enumerate([*points, *([x * 1.01 for x in p] for p in points)])], "id long, v array<double>, weight long")
    found = vectors._block_links(rows, 0.95)
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()
    assert {r.id for r in found.collect()} == set(range(200))


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_every_length_is_compared(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.001], 0), (3, [1.0, 2.0, 3.0], 0), (4, [1.0, 2.0, 3.001], 0), (5, [9.0, 0.0, 0.0], 0), (6, [2.0, 4.0], 0)]
    got = sorted(tuple(r) for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [r[:2] for r in got] == [(1, 2), (2, 2), (3, 1), (4, 1), (5, 0), (6, 2)]
