"""Frame audit against its reference SQL, and first-issue paging."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches, duck
from trackmine.operators import audit as A
from trackmine.plans import jobs

CASES = [
    ("frame_issues", jobs.frame_issues, A.FRAME_ISSUES_SQL),
    ("trajectory_lengths", jobs.trajectory_lengths, A.TRAJECTORY_LENGTHS_SQL),
    ("frame_count_stats", jobs.frame_count_stats, A.FRAME_COUNT_STATS_SQL),
    ("frame_steps", jobs.frame_steps, A.FRAME_STEPS_SQL),
    ("window_durations", jobs.window_durations, A.WINDOW_DURATIONS_SQL),
    ("frames_by_type", jobs.frames_by_type, A.FRAMES_BY_TYPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql)


def test_first_issues_page(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.first_frame_issues(spark, folder).orderBy("rank").collect()
    all_rows, _ = duck(folder, f"SELECT sample_id, issue_order FROM ({A.FRAME_ISSUES_SQL}) ORDER BY 1, 2")
    assert [r.rank for r in rows] == list(range(1, min(20, len(all_rows)) + 1))
    assert [r.sample_id for r in rows] == [s for s, _ in all_rows[: len(rows)]]
    assert {r.remaining for r in rows} == {len(all_rows) - len(rows)}
