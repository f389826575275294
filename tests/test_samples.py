"""Sample windowing against reference SQL, and nested samples against the flat queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import build_platoons
from tests.oracle import assert_matches, duck
from trackmine.operators import samples as S
from trackmine.plans import batch, jobs
from trackmine.schemas import EGO_TRAJECTORY, SURROUNDING

FLAT = [
    ("track_index", jobs.track_index, S.TRACK_INDEX_SQL),
    ("window_bounds_gap_aware", jobs.window_bounds_gap_aware, S.WINDOW_BOUNDS_GAP_AWARE_SQL),
    ("ego_points", jobs.ego_points, S.EGO_POINTS_SQL),
    ("neighbours_gap_aware", jobs.neighbours_gap_aware, S.NEIGHBOURS_GAP_AWARE_SQL),
    ("skipped_events", jobs.skipped_events, S.SKIPPED_EVENTS_SQL),
    ("window_bounds_fixed", jobs.window_bounds_fixed, S.WINDOW_BOUNDS_FIXED_SQL),
    ("neighbours_fixed", jobs.neighbours_fixed, S.NEIGHBOURS_FIXED_SQL),
]


@pytest.fixture(scope="module")
def platoons(data_root):
    return build_platoons(data_root)


@pytest.mark.parametrize("name,job,sql", FLAT, ids=[c[0] for c in FLAT])
def test_flat_sampling_matches_sql(spark, platoons, name, job, sql):
    assert_matches(job(spark, platoons), platoons, sql)


def _key(r):
    return (r.recording_id, r.scenario_type, r.ego_id, r.event_start_frame, r.cutin_frame)


def test_gap_aware_samples_nest_the_flat_results(spark, platoons):
    out = jobs.samples_gap_aware(spark, platoons).collect()
    assert len(out) == 106
    pts, cols = duck(platoons, S.EGO_POINTS_SQL)
    want_pts = {}
    for row in pts:
        rec = dict(zip(cols, row))
        want_pts.setdefault(tuple(rec[c] for c in cols[:5]), []).append(rec["frame"])
    nb, cols = duck(platoons, S.NEIGHBOURS_GAP_AWARE_SQL)
    want_nb = {}
    for row in nb:
        rec = dict(zip(cols, row))
        want_nb.setdefault(tuple(rec[c] for c in cols[:5]), {})[rec["vehicle_id"]] = rec["rows"]
    total = 0
    for r in out:
        frames = [p.frame for p in r.ego_trajectory]
        assert len(frames) == 50 and frames == sorted(frames) and r.ego_frame_count == 50
        assert frames == sorted(want_pts[_key(r)])
        assert (r.window_start_frame, r.window_end_frame) == (frames[0], frames[-1])
        got = {v.vehicle_id: len(v.frames) for v in r.surrounding_vehicles}
        assert got == want_nb.get(_key(r), {})
        ids = [v.vehicle_id for v in r.surrounding_vehicles]
        assert ids == sorted(ids) and r.num_surrounding == len(ids)
        for v in r.surrounding_vehicles:
            assert v.frames == sorted(v.frames)
            assert len(v.x_m) == len(v.y_m) == len(v.speed_ms) == len(v.lane_ids) == len(v.frames)
        total += r.num_surrounding
    assert total == 774


def test_fixed_samples_match_fixed_windows(spark, platoons):
    out = jobs.samples_fixed(spark, platoons).collect()
    bounds, cols = duck(platoons, S.WINDOW_BOUNDS_FIXED_SQL)
    want = {tuple(b[:5]): (b[5], b[6], b[7]) for b in bounds}
    assert len(out) == len(want)
    nb, cols = duck(platoons, S.NEIGHBOURS_FIXED_SQL)
    want_nb = {}
    for row in nb:
        want_nb.setdefault(tuple(row[:5]), set()).add(row[5])
    for r in out:
        ws, we, n = want[_key(r)]
        assert (r.window_start_frame, r.window_end_frame, r.ego_frame_count) == (ws, we, n)
        assert all(ws <= p.frame <= we for p in r.ego_trajectory)
        assert {v.vehicle_id for v in r.surrounding_vehicles} == want_nb.get(_key(r), set())


def test_samples_do_not_depend_on_partition_count(spark, platoons):
    def digest():
        df = jobs.samples_gap_aware(spark, platoons)
        return sorted((_key(r), r.num_surrounding, tuple(p.frame for p in r.ego_trajectory)) for r in df.collect())

    before = digest()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert digest() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sink_payloads_round_trip(spark, platoons):
    sm = jobs.samples_gap_aware(spark, platoons)
    stored = batch.sink_form(sm, "2027-01-01T00:00:00+00:00")
    back = stored.select(
        *[c for c in ("recording_id", "scenario_type", "ego_id", "event_start_frame", "cutin_frame")],
        F.from_json("ego_trajectory", EGO_TRAJECTORY).alias("ego_trajectory"),
        F.from_json("surrounding_vehicles", SURROUNDING).alias("surrounding_vehicles"),
    )
    a = sorted((_key(r), r.ego_trajectory, r.surrounding_vehicles) for r in sm.collect())
    b = sorted((_key(r), r.ego_trajectory, r.surrounding_vehicles) for r in back.collect())
    assert a == b
    assert {r.ingested_at for r in stored.select("ingested_at").distinct().collect()} == {"2027-01-01T00:00:00+00:00"}
    empty = stored.filter(F.col("surrounding_vehicles") == "[]").count()
    assert empty == sm.filter(F.size("surrounding_vehicles") == 0).count()


@pytest.mark.parametrize("windower", ["gap_aware", "fixed"])
def test_recordings_never_mix(spark, platoons, windower):
    """Recording 1 alone gives the same samples as recording 1 next to recording 2, whose
    vehicles reuse its ids and whose frames overlap it."""
    from trackmine.config import PipelineConfig
    from trackmine.operators import clean as C
    from trackmine.operators import detect as D
    from trackmine.sources.tables import track_points

    def samples_of(raw):
        clean = C.clean_tracks(raw)
        out = batch.cut_samples(clean, D.all_events(clean), PipelineConfig(), windower)
        out = out.filter(F.col("recording_id") == 1)
        return sorted((tuple(r) for r in out.select(*SAMPLE_KEY_AND_PAYLOAD).collect()), key=repr)

    raw = track_points(spark, platoons)
    alone = samples_of(raw.filter(F.col("recording_id") == 1))
    assert alone
    assert samples_of(raw) == alone


SAMPLE_KEY_AND_PAYLOAD = [
    "recording_id", "scenario_type", "ego_id", "event_start_frame", "cutin_frame", "window_start_frame",
    "window_end_frame", "ego_frame_count", "ego_trajectory", "surrounding_vehicles", "num_surrounding",
]
