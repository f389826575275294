"""Waves, platoons, leaders and gaps on the road, against plain versions and SQL."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.oracle import assert_matches, rows_of
from trackmine.operators import detect, gaps, platoons, profiles, waves
from trackmine.plans import jobs

CLEAN = "recording_id long, Vehicle_ID long, Frame_ID long, Lane_ID long, y_m double, speed_ms double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.leader_audit, gaps.LEADER_AUDIT_SQL), (jobs.merge_gap_choices, gaps.MERGE_GAP_CHOICES_SQL),
], ids=["leader_audit", "merge_gaps"])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql, allow_empty=scale == "odd")


def flood(rows, slow: float) -> list[tuple]:
    cells = defaultdict(list)
    for rec, vehicle, frame, lane, y, speed in rows:
        cells[rec, lane, (frame - 1) // 50, int(y // 30)].append((vehicle, speed))
    left = {c for c, seen in cells.items() if sum(s for _, s in seen) / len(seen) < slow}
    out = []
    while left:
        region = [left.pop()]
        for rec, lane, i, j in region:
            near = {(rec, lane, i + a, j + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            region += near
        t, y = [5 * c[2] + 2.55 for c in region], [30 * c[3] + 15 for c in region]
        mt, my = sum(t) / len(t), sum(y) / len(y)
        spread = sum((a - mt) ** 2 for a in t)
        slope = sum((a - mt) * (b - my) for a, b in zip(t, y)) / spread if len({c[2] for c in region}) > 1 else None
        first = min((c[2], c[3]) for c in region)
        out.append((*region[0][:2], first[0] * 50 + 1, first[1] * 30.0, max(c[2] for c in region) * 50 + 50, min(c[3] for c in region) * 30.0,
                    max(c[3] for c in region) * 30.0 + 30, len(region), len({v for c in region for v, _ in cells[c]}), slope))
    return out


@pytest.mark.parametrize("block", [3, 1024])
def test_waves_equal_a_flood_fill(spark, block):
    # made-up traffic: slow patches that wind through two lanes, across the borders of blocks
    rng = random.Random(4)
    rows = [(rec, rng.randrange(40), 50 * i + rng.randint(1, 50), lane, 30 * j + rng.random() * 29, 2.0 if rng.random() < 0.45 else 12.0)
            for rec in (1, 2) for lane in (1, 2) for i in range(25) for j in range(12) if rng.random() < 0.9]
    got = rows_of(waves.stop_and_go_waves(spark.createDataFrame(rows, CLEAN), block=block), 6)
    want = sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in flood(rows, 5.0)), key=repr)
    assert got == want and max(r[7] for r in want) > 15


def test_waves_of_a_recording(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in jobs.clean_points(spark, folder).select("recording_id", "Vehicle_ID", "Frame_ID", "Lane_ID", "y_m", "speed_ms").collect()]
    want = sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in flood(rows, 5.0)), key=repr)
    assert rows_of(jobs.stop_and_go_waves(spark, folder), 6) == want and want


def walked(clean, events, least: int) -> dict:
    """Platoons frame by frame: (recording, head, start) -> (end, vehicles, mean speed)."""
    ahead, speed = defaultdict(dict), {(r, v, f): s for r, v, f, *_, s in clean}
    for rec, ego, leader, start, end in events:
        for frame in range(start, end + 1):
            ahead[rec, frame][ego] = leader
    sets = {}
    for (rec, frame), links in ahead.items():
        behind = defaultdict(set)
        for ego in links:
            at, seen = ego, set()
            while at in links and at not in seen:
                seen.add(at)
                at = links[at]
            if at not in links:
                behind[at] |= {ego, at}
        for head, group in behind.items():
            if len(group) >= least:
                sets[rec, head, frame] = sorted(group)
    out = {}
    for (rec, head, frame), group in sets.items():
        if sets.get((rec, head, frame - 1)) != group:
            end = frame
            while sets.get((rec, head, end + 1)) == group:
                end += 1
            speeds = [speed[rec, v, f] for v in group for f in range(frame, end + 1) if (rec, v, f) in speed]
            out[rec, head, frame] = (end, group, len(group), round(sum(speeds) / len(speeds), 6) if speeds else None)
    return out


EVENTS = "recording_id long, ego_id long, leader_id long, start_frame long, end_frame long"


def collected(df) -> dict:
    return {tuple(r)[:3]: (r.end_frame, r.vehicles, r.size, None if r.mean_speed_ms is None else round(r.mean_speed_ms, 6)) for r in df.collect()}


def test_platoons_equal_a_walk(spark):
    # made-up links: chains, forks, a loop with a tail, and sets that stay while links change
    events = [(1, k, k - 1, 10 + k, 90 - k) for k in range(2, 14)] + [(1, 20, 5, 30, 60), (1, 1, 50, 95, 99)]
    events += [(2, 1, 2, 1, 50), (2, 2, 3, 1, 50), (2, 3, 1, 20, 50), (2, 4, 1, 1, 50), (2, 7, 8, 1, 40), (2, 9, 7, 1, 20), (2, 9, 8, 21, 40)]
    rng = random.Random(3)
    for ego in range(100, 130):
        start = 1
        while start < 200:
            end = start + rng.randint(5, 60)
            events.append((3, ego, rng.randrange(98, 130), start, end))
            start = end + rng.randint(1, 30)
    events = [e for e in events if e[1] != e[2]]
    clean = [(rec, v, f, 1, 0.0, rng.random() * 30) for rec in (1, 2, 3) for v in range(1, 130) for f in range(1, 120, 7)]
    got = platoons.platoons(spark.createDataFrame(clean, CLEAN), spark.createDataFrame(events, EVENTS))
    assert collected(got) == walked(clean, events, 3)


def test_platoons_of_peak_hours(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = jobs.peak_clean(spark, folder)
    events = [tuple(r) for r in detect.car_following(clean).select("recording_id", "ego_id", "leader_id", "start_frame", "end_frame").collect()]
    rows = [tuple(r) for r in clean.select("recording_id", "Vehicle_ID", "Frame_ID", "Lane_ID", "y_m", "speed_ms").collect()]
    want = walked(rows, events, 3)
    assert collected(jobs.platoons(spark, folder)) == want and want


def test_percentiles_stay_within_their_error(spark, out_dir):
    """Sites of several recordings, one of them processed again and one with no value any more."""
    rng = random.Random(8)
    sites = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 8)], "recording_id long, site_id long")
    schema = "recording_id long, Vehicle_ID long, Frame_ID long, Preceding long, Lane_ID long, y_m double, speed_ms double, accel_ms2 double"

    def drive(rec: int, n: int, top: float) -> list[tuple]:
        return [(rec, v, f, v - 1, 1, 500.0 - 20 * v, round(rng.random() ** 2 * top, 1), rng.gauss(0, 2)) for v in range(1, 5) for f in range(n)]

    latest = {}
    for rec, n, top in ((1, 900, 30), (2, 9000, 12), (3, 40, 20), (5, 300, 9), (1, 2500, 25), (3, 0, 1)):
        latest[rec] = drive(rec, n, top)
        recording = spark.createDataFrame([(rec,)], "recording_id long")
        profiles.store_profiles(spark.createDataFrame(latest[rec], schema), recording, out_dir)
    values = defaultdict(list)
    for rec, rows in latest.items():
        site = {1: 7, 2: 7, 3: 8}.get(rec)
        for r in rows:
            values[site, "speed_ms"].append(r[6])
            values[site, "accel_ms2"].append(r[7])
            if r[1] > 1:
                values[site, "gap_m"].append(20.0)
    got = {(r.site_id, r.measure): r for r in profiles.site_percentiles(spark, out_dir, sites).collect()}
    assert set(got) == set(values)
    for key, found in got.items():
        seen = values[key]
        assert found.n_values == len(seen)
        for p in profiles.PERCENTILES:
            value = found[f"p{p:02d}"]
            assert sum(v < value for v in seen) <= (p + 1) / 100 * len(seen) and sum(v <= value for v in seen) >= (p - 1) / 100 * len(seen)
