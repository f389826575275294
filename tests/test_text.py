"""Raw text parsing against its reference SQL, and on made-up files with every kind of dirt."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.oracle import assert_matches, duck
from trackmine.operators import clean as C
from trackmine.plans import jobs
from trackmine.sources import text as X
from trackmine.sources.tables import trajectory_lines

HEADER = ("Vehicle_ID Frame_ID Total_Frames Global_Time Local_X Local_Y Global_X Global_Y v_Length "
          "v_Width v_Class v_Vel v_Acc Lane_ID Preceding Following Space_Headway Time_Headway")


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_scan_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = trajectory_lines(spark, folder)
    assert_matches(X.text_scan(lines), folder, X.TEXT_SCAN_SQL)
    assert_matches(X.rejected_lines(lines), folder, X.REJECTED_LINES_SQL)


@pytest.fixture(scope="module")
def dirty_files(spark):
    # made-up recording files: each line exercises one parsing rule
    comma = HEADER.replace(" ", ",")
    lower = "local_x\tVEHICLE_ID\tframe_id\ttotal_frames\tglobal_time\tlocal_y\tglobal_x\tglobal_y\tv_length\t" \
            "v_width\tv_class\tv_vel\tv_acc\tlane_id\tpreceding\tfollowing\tspace_headway\ttime_headway\tLocation"
    rows = [
        (1, 0, HEADER),
        (1, 1, "1 5 9 1000 10.5 100.25 0 0 15 6 2 30 0.5 2 0 0 0 0"),
        (1, 2, "  1 6 9 1100 10.5 101 0 0 15 6 2 30 0.5 2 0 0 0 0\r"),
        (1, 3, ""),
        (1, 4, "   \t "),
        (1, 5, "1 7 9 1200 CORRUPT 102 0 0 15 6 2 30 0.5 2 0 0 0 0"),
        (1, 6, "1 8 9 1300 10.5 103 0 0 15 6 2 NaN 1d 3.7 0 0 0 0"),
        (1, 7, "1 9 9 1400 10.5 104 0 0 15 6 2 inf -- 2 0 0"),
        (1, 8, "1 10 9 1500 10.5 105 0 0 15 6 2 30 0.5 2 0 0 0 0 99"),
        (1, 9, "1 11 9 1600 10.5 105 0 0 15 6 2 30 0.5 2 0 0 0 0,"),
        (1, 10, "-1.9 12 9 1700 1e400 106 0 0 15 6 2 30 0.5 2 0 0 0 0"),
        (2, 0, comma),
        (2, 1, "4,1,9,1000,10,100,0,0,15,6,2,30,0.5,2,0,0,0,0"),
        (2, 2, "4, 2,9,1000,10,100,0,0,15,6,2,30,0.5,2,0,0,0,0"),
        (2, 3, "4,3,9,1000,10,100,0,0,15,6,2,30,0.5,2,,,,"),
        (3, 0, lower),
        (3, 1, "12.5\t7\t1\t9\t1000\t100\t0\t0\t15\t6\t2\t30\t0.5\t2\t0\t0\t0\t0\tseg-1"),
        (4, 0, "Vehicle_ID Frame_ID Local_X"),
        (4, 1, "1 2 3"),
        (4, 2, ""),
    ]
    folder = tempfile.mkdtemp(prefix="trackmine-text-", dir="/tmp")
    df = spark.createDataFrame(rows, "recording_id bigint, line_no bigint, text string")
    df.coalesce(1).write.parquet(os.path.join(folder, "trajectory_lines.parquet"))
    return folder


def test_dirty_lines(spark, dirty_files):
    lines = trajectory_lines(spark, dirty_files)
    kept = {(r.recording_id, r.line_no): r for r in X.text_scan(lines).collect()}
    assert set(kept) == {(1, 1), (1, 2), (1, 5), (1, 6), (1, 7), (1, 10), (2, 1), (2, 3), (3, 1)}
    assert kept[(1, 2)].Frame_ID == 6 and kept[(1, 1)].Local_Y == 100.25
    assert kept[(1, 5)].Local_X is None
    assert kept[(1, 6)].v_Vel is None and kept[(1, 6)].v_Acc is None and kept[(1, 6)].Lane_ID == 3
    assert kept[(1, 7)].v_Vel is None and kept[(1, 7)].v_Acc is None and kept[(1, 7)].Space_Headway is None
    assert kept[(1, 10)].Vehicle_ID == -1 and kept[(1, 10)].Local_X is None
    assert kept[(2, 3)].Preceding is None and kept[(2, 3)].Time_Headway is None
    assert kept[(3, 1)].Vehicle_ID == 7 and kept[(3, 1)].Local_X == 12.5
    reasons = {(r.recording_id, r.line_no): r.reason for r in X.rejected_lines(lines).collect()}
    assert reasons == {(1, 3): "blank", (1, 4): "blank", (1, 8): "too_long", (1, 9): "too_long",
                       (2, 2): "too_long", (4, 1): "no_header_match", (4, 2): "no_header_match"}
    report = {r.recording_id: r for r in X.scan_report(lines).collect()}
    assert report[4].missing_columns[:2] == ["Total_Frames", "Global_Time"]
    assert report[1].dropped_lines == 4 and report[3].dropped_lines == 0
    got, _ = duck(dirty_files, f"SELECT count(*) FROM ({X.TEXT_SCAN_SQL})")
    assert got[0][0] == len(kept)


def test_scan_job_reports_dropped_lines(spark, dirty_files, out_dir, caplog):
    spark.conf.set(jobs.OUTPUT_KEY, out_dir)
    try:
        assert jobs.text_scan(spark, dirty_files).count() == 9
    finally:
        spark.conf.unset(jobs.OUTPUT_KEY)
    (report,) = os.listdir(out_dir)
    stored = {r.recording_id: r for r in spark.read.parquet(f"{out_dir}/{report}").collect()}
    assert stored == {r.recording_id: r for r in jobs.text_scan_report(spark, dirty_files).collect()}
    assert "1 files failed" in caplog.text and "7 lines dropped" in caplog.text


def test_text_recordings_clean_like_typed_ones(spark, data_root):
    folder = f"{data_root}/odd"
    lines = trajectory_lines(spark, folder)
    clean = C.clean_tracks(X.text_scan(lines))
    sql = C.CLEAN_TRACKS_SQL.replace("FROM track_points", f"FROM ({X.TEXT_SCAN_SQL})")
    assert_matches(clean, folder, sql)
