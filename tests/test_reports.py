"""Per-type, per-site and per-recording reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from trackmine.plans import jobs, reports

CASES = [
    ("scenario_counts", jobs.scenario_counts, reports.SCENARIO_COUNTS_SQL),
    ("site_scenario_rates", jobs.site_scenario_rates, reports.SITE_SCENARIO_RATES_SQL),
    ("recording_quality", jobs.recording_quality, reports.RECORDING_QUALITY_SQL),
    ("arrival_backlog", jobs.arrival_backlog, reports.ARRIVAL_BACKLOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), folder, sql)


def test_late_arrivals_are_flagged(spark):
    from datetime import datetime

    # made-up announcements: id 3 arrives before ids 1 and 2, and recording 10 is replayed
    rows = [(1, 10, "u1", datetime(2026, 1, 1, 10), 5), (2, 11, "u2", datetime(2026, 1, 1, 11), 5),
            (3, 12, "u3", datetime(2026, 1, 1, 9), 5), (4, 10, "u1", datetime(2026, 1, 1, 12), 5)]
    df = spark.createDataFrame(rows, "arrival_id bigint, recording_id bigint, uri string, "
                                     "received_at timestamp, size_bytes bigint")
    out = {r.recording_id: r for r in reports.arrival_backlog(df).collect()}
    assert (out[10].announcements, out[10].replays, out[10].late) == (2, 1, False)
    assert out[12].late is True and out[11].late is False
