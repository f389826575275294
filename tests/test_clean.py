"""Cleaning against its reference SQL, on the regular tables and on the dirty copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trackmine.config import CleanConfig
from trackmine.operators import clean as C
from trackmine.sources.tables import read_table, track_points

CASES = [
    ("coerce_and_fill", C.coerce_and_fill, C.COERCE_AND_FILL_SQL),
    ("dedup_first", C.dedup_first, C.DEDUP_FIRST_SQL),
    ("road_filters", C.road_filters, C.ROAD_FILTERS_SQL),
    ("monotonic_frames", C.monotonic_frames, C.MONOTONIC_FRAMES_SQL),
    ("clean_tracks", C.clean_tracks, C.CLEAN_TRACKS_SQL),
    ("cleaning_funnel", C.cleaning_funnel, C.CLEANING_FUNNEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_cleaning_matches_sql(spark, data_root, scale, name, op, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(op(track_points(spark, folder)), folder, sql)


@pytest.mark.parametrize("name,op,sql", [c for c in CASES if c[0] in ("dedup_first", "clean_tracks")], ids=["dedup_first", "clean_tracks"])
def test_combining_lines_first_changes_nothing(spark, data_root, name, op, sql):
    """Every track treated as crowded."""
    folder = f"{data_root}/odd"
    assert_matches(op(track_points(spark, folder), CleanConfig(most_lines=0)), folder, sql)


def test_stuck_logger_gives_one_line_per_frame(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.1", "peak_points")
    track = ["recording_id", "Vehicle_ID"]
    before = raw.groupBy(*track).count().agg(F.max("count")).first()[0]
    after = C._combine_repeats(C._coerce(raw), CleanConfig()).groupBy(*track).count().agg(F.max("count")).first()[0]
    assert before > 10 * after


def test_clean_profile(spark, data_root):
    folder = f"{data_root}/sf0.01"
    clean = C.clean_tracks(track_points(spark, folder))
    assert_matches(C.clean_profile(clean), folder, C.CLEAN_PROFILE_SQL)


def test_funnel_adds_up(spark, data_root):
    folder = f"{data_root}/odd"
    raw = track_points(spark, folder)
    funnel = {(r.recording_id, r.rule): r for r in C.cleaning_funnel(raw).collect()}
    clean = {r.recording_id: r["count"] for r in C.clean_tracks(raw).groupBy("recording_id").count().collect()}
    raw_n = {r.recording_id: r["count"] for r in raw.groupBy("recording_id").count().collect()}
    for rec, n in raw_n.items():
        assert funnel[(rec, "missing")].rows_before == n
        assert funnel[(rec, "plausibility")].rows_after == clean.get(rec, 0)
        assert funnel[(rec, "monotonic")].rows_removed == 0


def test_first_in_file_order_wins(spark):
    # made-up rows: frame 5 appears three times; the first complete line wins, even off-road
    from pyspark.sql import Row

    base = dict(Total_Frames=9, Global_Time=1000, Local_X=10.0, Local_Y=100.0, Global_X=0.0,
                Global_Y=0.0, v_Length=15.0, v_Width=6.0, v_Class=2, v_Vel=30.0, v_Acc=0.0,
                Lane_ID=2, Preceding=None, Following=None, Space_Headway=None, Time_Headway=None)
    rows = [
        Row(recording_id=1, line_no=1, Vehicle_ID=7, Frame_ID=5, **{**base, "v_Vel": None}),
        Row(recording_id=1, line_no=2, Vehicle_ID=7, Frame_ID=5, **{**base, "Local_Y": -3.0}),
        Row(recording_id=1, line_no=3, Vehicle_ID=7, Frame_ID=5, **base),
        Row(recording_id=1, line_no=4, Vehicle_ID=7, Frame_ID=6, **{**base, "v_Acc": float("nan")}),
        Row(recording_id=1, line_no=5, Vehicle_ID=7, Frame_ID=6, **base),
    ]
    from trackmine.schemas import RAW_COLUMNS, SOURCE_COLUMNS
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("recording_id", T.LongType()), T.StructField("line_no", T.LongType())]
                          + [T.StructField(n, t) for n, t in SOURCE_COLUMNS])
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], schema)
    dedup = {r.Frame_ID: r.line_no for r in C.dedup_first(raw).collect()}
    assert dedup == {5: 2, 6: 5}
    clean = C.clean_tracks(raw).collect()
    assert [(r.Frame_ID, r.Preceding, r.Space_Headway) for r in clean] == [(6, 0, -1.0)]
    assert clean[0].lateral_disp is None


def test_copied_lines_count_as_duplicates(spark):
    # made-up rows: line 1 is copied 40 times, line 2 repeats its frame, line 3 lacks a field
    from trackmine.schemas import RAW_COLUMNS, SOURCE_COLUMNS
    from pyspark.sql import types as T

    base = dict(Vehicle_ID=4, Frame_ID=1, Total_Frames=9, Global_Time=1000, Local_X=10.0, Local_Y=100.0,
                Global_X=0.0, Global_Y=0.0, v_Length=15.0, v_Width=6.0, v_Class=2, v_Vel=30.0, v_Acc=0.0,
                Lane_ID=2, Preceding=0, Following=0, Space_Headway=-1.0, Time_Headway=-1.0)
    rows = [dict(base, recording_id=3, line_no=1)] * 40
    rows += [dict(base, recording_id=3, line_no=2), dict(base, recording_id=3, line_no=3, v_Vel=None)]
    schema = T.StructType([T.StructField("recording_id", T.LongType()), T.StructField("line_no", T.LongType())]
                          + [T.StructField(n, t) for n, t in SOURCE_COLUMNS])
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], schema).repartition(4)
    funnel = {r.rule: r for r in C.cleaning_funnel(raw).collect()}
    assert funnel["missing"].rows_before == 42 and funnel["missing"].rows_removed == 1
    assert funnel["duplicate"].rows_removed == 40
    assert funnel["plausibility"].rows_after == 1
    assert [(r.Frame_ID, r.Vehicle_ID) for r in C.clean_tracks(raw).collect()] == [(1, 4)]
    assert C.coerce_and_fill(raw).count() == 41
    assert [r.line_no for r in C.dedup_first(raw).collect()] == [1]
