"""Scene tables and stored-sample decoding against brute-force Python over the raw JSON."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from tests.oracle import duck
from trackmine.plans import jobs


def _stored(folder):
    rows, cols = duck(folder, "SELECT * FROM stored_samples")
    out = {}
    for row in rows:
        s = dict(zip(cols, row))
        s["traj"] = json.loads(s["ego_trajectory"]) if s["ego_trajectory"] else []
        s["nbs"] = json.loads(s["surrounding_vehicles"]) if s["surrounding_vehicles"] else []
        out[s["sample_id"]] = s  # repeated rows are copies
    return list(out.values()), len(rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_decode_keeps_every_row(spark, folder):
    unique, total = _stored(folder)
    got = jobs.stored_sample_decode(spark, folder).collect()
    assert len(got) == total
    by_id = {s["sample_id"]: s for s in unique}
    for r in got:
        s = by_id[r.sample_id]
        assert [p.frame for p in r.ego_trajectory] == [p["frame"] for p in s["traj"]]
        assert [v.vehicle_id for v in r.surrounding_vehicles] == [v["vehicle_id"] for v in s["nbs"]]
        if s["leader_id"] is not None:
            assert r.leader_id == int(s["leader_id"])


def test_actors(spark, folder):
    unique, _ = _stored(folder)
    want = set()
    for s in unique:
        if s["traj"]:
            want.add((s["sample_id"], s["ego_id"], "Ego", s["traj"][-1]["x_m"], s["traj"][-1]["y_m"]))
        n = 0
        for v in s["nbs"]:
            if not v["y_m"]:
                continue
            if s["leader_id"] is not None and v["vehicle_id"] == s["leader_id"]:
                label = "Leader"
            elif s["cutter_id"] is not None and v["vehicle_id"] == s["cutter_id"]:
                label = "Cutter"
            else:
                n += 1
                label = f"Car {n}"
            want.add((s["sample_id"], v["vehicle_id"], label, v["x_m"][-1], v["y_m"][-1]))
    got = {tuple(r) for r in jobs.scene_actors(spark, folder).collect()}
    assert got == want


def _paths(s):
    yield s["ego_id"], [(p["x_m"], p["y_m"]) for p in s["traj"]]
    for v in s["nbs"]:
        yield v["vehicle_id"], list(zip(v["x_m"], v["y_m"]))


def test_trails_headings_extent(spark, folder):
    unique, _ = _stored(folder)
    trails, heads, extent = set(), {}, {}
    for s in unique:
        ys = []
        for vid, pts in _paths(s):
            m = len(pts)
            idx = list(range(m)) if m <= 15 else [int(np.floor(i * (m - 1) / 14)) for i in range(15)]
            for i, j in enumerate(idx):
                trails.add((s["sample_id"], vid, i, pts[j][0], pts[j][1]))
            if m >= 2:
                dx, dy = pts[-1][0] - pts[-2][0], pts[-1][1] - pts[-2][1]
                L = math.hypot(dx, dy)
                if L >= 0.01:
                    heads[(s["sample_id"], vid)] = (pts[-1][0] + 3 * dx / L, pts[-1][1] + 3 * dy / L,
                                                    math.degrees(math.atan2(dx, dy)))
        ys = [p["y_m"] for p in s["traj"]] + [y for v in s["nbs"] for y in v["y_m"]]
        if ys:
            extent[s["sample_id"]] = (min(ys) - 15, max(ys) + 15)
    assert {tuple(r) for r in jobs.scene_trails(spark, folder).collect()} == trails
    got = {(r.sample_id, r.vehicle_id): (r.tip_x_m, r.tip_y_m, r.heading_deg)
           for r in jobs.scene_headings(spark, folder).collect()}
    assert set(got) == set(heads)
    for k, v in heads.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[k], v))
    got_ext = {r.sample_id: (r.y_from_m, r.y_to_m) for r in jobs.scene_extent(spark, folder).collect()}
    assert got_ext == extent


def test_series(spark, folder):
    unique, _ = _stored(folder)
    fol, mer, cut = set(), set(), set()
    for s in unique:
        f0 = s["traj"][0]["frame"] if s["traj"] else None
        t = (lambda f: (f - f0) / 10)
        if s["scenario_type"] == "car_following":
            for p in s["traj"]:
                fol.add((s["sample_id"], "ego", p["frame"], t(p["frame"]), p["speed_ms"]))
            for v in s["nbs"]:
                if s["leader_id"] is not None and v["vehicle_id"] == s["leader_id"]:
                    for fr, sp in zip(v["frames"], v["speed_ms"]):
                        fol.add((s["sample_id"], "leader", fr, None if f0 is None else t(fr), sp))
        if s["scenario_type"] == "onramp_merge":
            for p in s["traj"]:
                mer.add((s["sample_id"], p["frame"], t(p["frame"]), p["Lane_ID"]))
        if s["scenario_type"] == "lane_cutin":
            c = s["cutin_frame"]
            for p in s["traj"]:
                cut.add((s["sample_id"], p["frame"], t(p["frame"]), p["speed_ms"],
                         None if c is None else (c - f0) / 10, None if c is None else p["frame"] >= c))
    assert {tuple(r) for r in jobs.following_series(spark, folder).collect()} == fol
    assert {tuple(r) for r in jobs.merge_series(spark, folder).collect()} == mer
    assert {tuple(r) for r in jobs.cutin_series(spark, folder).collect()} == cut


def test_histograms_and_exemplars(spark, folder):
    unique, _ = _stored(folder)
    d = np.array([(s["window_end_frame"] - s["window_start_frame"]) / 10 for s in unique])
    lo, hi = d.min(), d.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, edges = np.histogram(d, bins=20, range=(lo, hi))
    got = sorted(jobs.duration_histogram(spark, folder).collect())
    assert [r.windows for r in got] == list(counts)
    assert all(abs(r.from_s - edges[i]) < 1e-9 and abs(r.to_s - edges[i + 1]) < 1e-9 for i, r in enumerate(got))
    n = [s["num_surrounding"] for s in unique]
    hist, _ = np.histogram(n, bins=list(range(20)))
    got = sorted(jobs.neighbour_histogram(spark, folder).collect())
    assert [r.windows for r in got] == list(hist)
    known = [s for s in unique if s["scenario_type"] in ("car_following", "onramp_merge", "lane_cutin")]
    want = set()
    for t in ("car_following", "onramp_merge", "lane_cutin"):
        ordered = sorted((s for s in known if s["scenario_type"] == t),
                         key=lambda s: (s["recording_id"], s["ego_id"], s["window_start_frame"], s["sample_id"]))
        want |= {(t, i + 1, s["sample_id"]) for i, s in enumerate(ordered[:3])}
    assert {tuple(r) for r in jobs.exemplars(spark, folder).collect()} == want
