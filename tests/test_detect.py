"""Detectors against their reference SQL on the platoon fixture and on the dirty tables."""

from __future__ import annotations

import pytest

from tests.fixtures import build_platoons
from tests.oracle import assert_matches, duck
from trackmine.operators import clean as C
from trackmine.operators import detect as D
from trackmine.sources.tables import track_points

CASES = [
    ("leader_matches", D.leader_matches, D.LEADER_MATCHES_SQL),
    ("leader_runs", D.leader_runs, D.LEADER_RUNS_SQL),
    ("car_following", D.car_following, D.CAR_FOLLOWING_SQL),
    ("ramp_transitions", D.ramp_transitions, D.RAMP_TRANSITIONS_SQL),
    ("onramp_merge", D.onramp_merge, D.ONRAMP_MERGE_SQL),
    ("leader_changes", D.leader_changes, D.LEADER_CHANGES_SQL),
    ("cutter_lane_use", D.cutter_lane_use, D.CUTTER_LANE_USE_SQL),
    ("lane_cutin", D.lane_cutin, D.LANE_CUTIN_SQL),
    ("all_events", D.all_events, D.ALL_EVENTS_SQL),
]


@pytest.fixture(scope="module")
def platoons(data_root):
    return build_platoons(data_root)


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_detector_matches_sql_on_platoons(spark, platoons, name, op, sql):
    clean = C.clean_tracks(track_points(spark, platoons))
    assert_matches(op(clean), platoons, sql)


@pytest.mark.parametrize("name,op,sql", CASES[:3] + CASES[5:6], ids=[c[0] for c in CASES[:3] + CASES[5:6]])
def test_detector_matches_sql_on_dirty_tables(spark, data_root, name, op, sql):
    folder = f"{data_root}/odd"
    clean = C.clean_tracks(track_points(spark, folder))
    assert_matches(op(clean), folder, sql, allow_empty=True)


def test_planted_event_counts(spark, platoons):
    # each recording of the fixture holds 52 following, 7 merge and 4 cut-in events
    clean = C.clean_tracks(track_points(spark, platoons))
    counts = {(r.recording_id, r.scenario_type): r["count"]
              for r in D.all_events(clean).groupBy("recording_id", "scenario_type").count().collect()}
    for rec in (1, 2):
        assert counts[(rec, "car_following")] == 52
        assert counts[(rec, "onramp_merge")] == 7
        assert counts[(rec, "lane_cutin")] == 4


def test_lateral_scale_of_one_counts_true_metres(spark, platoons):
    from trackmine.config import DetectConfig

    clean = C.clean_tracks(track_points(spark, platoons))
    scaled = D.onramp_merge(clean).count()
    metres = D.onramp_merge(clean, DetectConfig(lateral_scale=1.0)).count()
    assert metres >= scaled


def test_no_events_gives_typed_empty_table(spark, data_root):
    clean = C.clean_tracks(track_points(spark, f"{data_root}/sf0.001"))
    out = D.all_events(clean)
    assert out.count() == 0
    assert out.columns[-1] == "event_rank"
    rows, _ = duck(f"{data_root}/sf0.001", f"SELECT count(*) FROM ({D.ALL_EVENTS_SQL})")
    assert rows[0][0] == 0


def test_rank_spans_id_blocks_like_a_plain_sort(spark):
    # made-up events: ego ids on both sides of several id-block edges, ties on start frame
    egos = [1, 7, D.EGO_BLOCK - 1, D.EGO_BLOCK, D.EGO_BLOCK + 3, 5 * D.EGO_BLOCK + 11, 10**12, -5]
    types = ["lane_cutin", "car_following", "onramp_merge"]
    rows = []
    for rec in (1, 2):
        for i, ego in enumerate(egos):
            for j in range(1 + (i + rec) % 3):
                kind = types[(i + j) % 3]
                cut = 100 + j if kind == "lane_cutin" else None
                rows.append((rec, kind, ego, 10 * (j // 2), 10 * (j // 2) + 5, cut))
    schema = "recording_id long, scenario_type string, ego_id long, start_frame long, end_frame long, cutin_frame long"
    ranked = D.rank_events(spark.createDataFrame(rows, schema)).collect()
    order = {t: k for k, t in enumerate(["car_following", "onramp_merge", "lane_cutin"])}
    for rec in (1, 2):
        mine = [r for r in rows if r[0] == rec]
        want = sorted(mine, key=lambda r: (r[2], r[3], order[r[1]], -1 if r[5] is None else r[5]))
        got = sorted((r for r in ranked if r.recording_id == rec), key=lambda r: r.event_rank)
        assert [r.event_rank for r in got] == list(range(1, len(mine) + 1))
        assert [(r.ego_id, r.start_frame, r.scenario_type, r.cutin_frame) for r in got] == [
            (w[2], w[3], w[1], w[5]) for w in want
        ]
