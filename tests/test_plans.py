"""Plan shape: no Python row evaluation, no Cartesian products, no single-task trajectory work."""

from __future__ import annotations

import pytest

from trackmine.operators import samples
from trackmine.plans import jobs

TRACK_LEVEL = [
    "clean_tracks", "cleaning_funnel", "text_scan", "leader_runs", "car_following", "onramp_merge",
    "lane_cutin", "cutter_lane_use", "all_events", "samples_gap_aware", "samples_fixed",
    "neighbours_gap_aware", "validate_samples", "frame_issues", "scene_trails",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TRACK_LEVEL)
def test_plan_stays_in_the_jvm_and_distributed(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "SinglePartition" not in plan


def test_columns_are_pruned_at_the_scan(spark, data_root):
    """Leader changes need no follower pointer or headways; mandatory columns stay read,
    because a row missing any of them is dropped before deduplication."""
    plan = _plan(jobs.leader_changes(spark, f"{data_root}/sf0.01"))
    scan = [line.split("]")[0] for line in plan.split("\n") if "FileScan parquet" in line]
    assert scan
    for line in scan:
        for unused in ("Following", "Space_Headway", "Time_Headway"):
            assert unused not in line, unused
        assert "Global_X" in line


def test_cleaning_and_leader_changes_shuffle_once(spark, data_root):
    """Deduplication, lags and the detector share one exchange by track."""
    plan = _plan(jobs.leader_changes(spark, f"{data_root}/sf0.01"))
    assert sum("Exchange" in line for line in plan.split("\n")) == 1


@pytest.mark.parametrize("name", ["leader_matches", "leader_runs", "car_following", "cutter_lane_use", "lane_cutin"])
def test_detectors_read_stored_tracks(spark, data_root, name):
    """The raw table is scanned and cleaned once, before the plan that joins tracks to tracks."""
    assert "track_points.parquet" not in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))


def test_detectors_reuse_the_track_partitioning(spark, data_root):
    clean = jobs.clean_points(spark, f"{data_root}/sf0.01")
    from trackmine.operators import detect

    assert _plan(detect.onramp_merge(clean)).count("Exchange") == 0
    assert _plan(detect.leader_changes(clean)).count("Exchange") == 0


def test_gap_aware_windows_leave_the_clean_table_in_place(spark, data_root):
    from trackmine.operators import samples

    clean = jobs.clean_points(spark, f"{data_root}/sf0.01")
    events = jobs.events_of(clean)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(samples.ego_points_gap_aware(clean, events))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # only the event table is shuffled onto the clean table's buckets
    assert plan.count("Exchange") == 1
    lines = plan.split("\n")
    at = next(i for i, line in enumerate(lines) if "Exchange" in line)
    depth = lines[at].index("Exchange")
    below = []
    for line in lines[at + 1:]:
        stripped = line.lstrip(" :|+-")
        if len(line) - len(stripped) <= depth:
            break
        below.append(line)
    assert any("FileScan" in line for line in below)
    assert not any("trackmine_clean" in line for line in below)


def _exchanges_over_clean(plan: str) -> int:
    """Shuffles that read the stored clean table directly, with no join in between."""
    lines = plan.split("\n")
    found = 0
    for at, line in enumerate(lines):
        if "Exchange" not in line or "BroadcastExchange" in line:
            continue
        depth = line.index("Exchange")
        for child in lines[at + 1:]:
            if len(child) - len(child.lstrip(" :|+-")) <= depth or "Join" in child:
                break
            if "trackmine_clean" in child:
                found += 1
                break
    return found


def test_validation_reads_clean_tracks_in_place(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.validate_following(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "trackmine_clean" in plan
    assert _exchanges_over_clean(plan) == 0


def test_only_near_vehicles_get_point_lists(spark, data_root):
    """The distance test lies below the aggregate that lists a vehicle's points."""
    for job in (jobs.samples_gap_aware, jobs.samples_fixed):
        clean = jobs.clean_points(spark, f"{data_root}/sf0.01")
        cut = samples.samples_gap_aware if job is jobs.samples_gap_aware else samples.samples_fixed
        lines = cut(clean, jobs.events_of(clean))._jdf.queryExecution().optimizedPlan().toString().split("\n")
        lists = [i for i, line in enumerate(lines) if "collect_list(struct(frame" in line and "vehicle_id" in line]
        tests = [i for i, line in enumerate(lines) if "Filter" in line and "SQRT" in line]
        assert lists and tests and min(lists) < min(tests)
