"""Smoothed tracks, similar samples and covering sets, against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from trackmine.operators import paths, smoothing
from trackmine.plans import jobs

SAMPLES = "sample_id long, scenario_type string, ego_trajectory array<struct<frame:long,x_m:double,y_m:double>>"


def plain_smooth(values, observed, stiffness):
    n = len(values)
    bends = np.zeros((max(n - 2, 0), n))
    for i in range(n - 2):
        bends[i, i:i + 3] = 1, -2, 1
    return np.linalg.solve(np.diag(observed.astype(float)) + stiffness * bends.T @ bends, np.where(observed[:, None], values, 0.0))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 60, 700])
def test_smooth_solves_least_squares(n):
    rng = np.random.default_rng(n)
    observed = rng.random(n) < 0.7
    observed[[0, -1]] = True
    values = rng.normal(0, 5, (n, 2)).cumsum(axis=0)
    assert np.allclose(smoothing.smooth(values, observed, 100.0), plain_smooth(values, observed, 100.0), atol=1e-7)


def test_noise_shrinks_and_steady_motion_stays(spark):
    """Made-up tracks: a noisy one, one at constant speed with dropouts, and single rows."""
    rng = random.Random(1)
    true = [30 * math.sin(f / 40) + 2 * f for f in range(1, 301)]
    rows = [(1, 1, f + 1, 3.0, y + rng.gauss(0, 0.5)) for f, y in enumerate(true)]
    rows += [(1, 2, f, 3.0, 1.5 * f) for f in range(1, 100) if f not in (7, 8, 9, *range(40, 60), 62, 63)] + [(2, 1, 5, 1.0, 2.0), (2, 2, 1, 1.0, 2.0), (2, 2, 2, 1.0, 3.0)]
    clean = spark.createDataFrame(rows, "recording_id long, Vehicle_ID long, Frame_ID long, x_m double, y_m double").selectExpr(
        "*", "0D as speed_ms", "0D as accel_ms2", "1L as Lane_ID")
    got = {(r.recording_id, r.Vehicle_ID, r.Frame_ID): r for r in smoothing.smoothed_tracks(clean).collect()}
    noise = sum((r[4] - y) ** 2 for r, y in zip(rows, true))
    assert sum((got[1, 1, f + 1].y_m - y) ** 2 for f, y in enumerate(true)) < noise / 4
    steady = [r for (rec, v, _), r in got.items() if (rec, v) == (1, 2)]
    assert len(steady) == 79 and {r.segment for r in steady} == {1, 2} and sum(not r.observed for r in steady) == 5
    assert all(r.y_m == pytest.approx(1.5 * r.Frame_ID) and r.speed_ms == pytest.approx(15) and r.accel_ms2 in (None, 0.0) for r in steady)
    assert got[2, 1, 5][4:] == (1.0, 2.0, None, None, True)
    assert [got[2, 2, f].speed_ms for f in (1, 2)] == [10.0, 10.0] and got[2, 2, 1].accel_ms2 is None


def test_smoothed_recordings(spark, data_root):
    tracks = defaultdict(list)
    for r in jobs.gap_filled_tracks(spark, f"{data_root}/sf0.01").collect():
        tracks[r.recording_id, r.Vehicle_ID, r.segment].append((r.Frame_ID, r.x_m, r.y_m, not r.filled))
    want = {}
    for key, rows in tracks.items():
        rows.sort()
        p = plain_smooth(np.array([r[1:3] for r in rows]), np.array([r[3] for r in rows]), 100.0)
        want |= {(*key, r[0]): tuple(v) for r, v in zip(rows, p)}
    got = {(r.recording_id, r.Vehicle_ID, r.segment, r.Frame_ID): (r.x_m, r.y_m) for r in jobs.smoothed_tracks(spark, f"{data_root}/sf0.01").collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    assert max(abs(a - b) for k in got for a, b in zip(got[k], want[k])) < 0.00051


def plain_path(points):
    points = [p for p in points or [] if all(v is not None and math.isfinite(v) for v in (p[0], p[1], p[2]))]
    points.sort(key=lambda p: p[0])
    return [(p[1] - points[0][1], p[2] - points[0][2]) for p in points]


def plain_alignment(a, b):
    table = {(-1, -1): 0.0}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        table[i, j] = math.dist(a[i], b[j]) + min(table.get(k, math.inf) for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return table[len(a) - 1, len(b) - 1]


def made_up_samples(n: int = 130):
    """Made-up drives of several lengths, some repeated, unsorted, incomplete or empty."""
    rng = random.Random(6)
    out = []
    for k in range(n):
        speed, bend, size = rng.choice([0, 1, 2, 3]) + rng.random() / 3, rng.choice([0, 0, 0.05]), rng.choice([50, 50, 50, 50, 20, 1])
        points = [(f, 5 + bend * f + rng.gauss(0, 0.05), 100 + speed * f) for f in range(size)]
        if k % 9 == 0 and out:
            points = out[rng.randrange(len(out))][2]
        if k % 11 == 0:
            points = rng.sample(points, len(points))
        if k % 13 == 0:
            points = [*points[:-1], (None, 1.0, 1.0)]
        out.append((k, f"kind{k % 4}", points))
    return [*out, (n, "kind0", []), (n + 1, None, [(3, 1.0, None)])]


def test_similar_samples_equal_all_pairs(spark):
    rows = made_up_samples()
    routes = {k: p for k, _, points in rows if (p := plain_path(points))}
    wanted = [0, 9, 14, 27, len(rows) - 1]
    got = defaultdict(list)
    found = paths.similar_samples(spark.createDataFrame(rows, SAMPLES).repartition(3), spark.createDataFrame([(w,) for w in wanted], "sample_id long"), 7)
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.example_id].append((r.distance_m, r.sample_id))
    assert set(got) == set(wanted) & set(routes)
    for example, near in got.items():
        want = sorted((plain_alignment(routes[example], path), k) for k, path in routes.items() if k != example)[:7]
        assert [k for _, k in near] == [k for _, k in want] and np.allclose([d for d, _ in near], [d for d, _ in want])


def apart(a, b):
    return sum(math.dist(p, q) for p, q in zip(a, b)) / len(a)


def covered(routes: dict, rows) -> float:
    """Checks members and reach of every chosen sample; returns the radius."""
    chosen, members = sorted(r.sample_id for r in rows), defaultdict(list)
    for path in routes.values():
        distance, nearest = min((apart(path, routes[c]), c) for c in chosen)
        members[nearest].append(distance)
    for r in rows:
        assert r.members == len(members[r.sample_id])
        assert r.reach_m == (pytest.approx(max(members[r.sample_id])) if members[r.sample_id] else None)
    return max(itertools.chain(*members.values()))


@pytest.mark.parametrize("k", [1, 3])
def test_cover_is_near_the_best(spark, k):
    rows = made_up_samples(45)
    routes = {i: plain_path(points) for i, _, points in rows if len(points) == 50 and len(plain_path(points)) == 50}
    got = paths.covering_samples(spark.createDataFrame(rows, SAMPLES).repartition(3), k).collect()
    table = {(a, b): apart(routes[a], routes[b]) for a in routes for b in routes}
    least = min(max(min(table[a, c] for c in some) for a in routes) for some in itertools.combinations(routes, k))
    assert len(got) == k and covered(routes, got) <= 2 * least + 1e-9


def test_cover_of_few_repeated_and_no_samples(spark):
    points = [(f, 0.0, float(f)) for f in range(50)]
    few = spark.createDataFrame([(3, "a", points), (1, None, points), (2, "a", points[:9])], SAMPLES)
    assert sorted(tuple(r) for r in paths.covering_samples(few).collect()) == [(1, None, 2, 0.0), (3, "a", 0, None)]
    assert paths.covering_samples(few.where("false")).isEmpty() and paths.similar_samples(few.where("false"), few).isEmpty()
