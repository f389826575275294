"""Cleaning on generated raw rows against a plain-Python statement of the rules.

The rows are made up for the test: two recordings that reuse vehicle ids, repeated frames,
exact copies of lines, lines out of frame order, missing and non-finite values, and values
just inside and outside the road and plausibility bounds. The result must not depend on how
the input is partitioned.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, note, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from trackmine.config import FT_TO_M, CleanConfig
from trackmine.operators import clean as C
from trackmine.schemas import FILL_VALUES, MANDATORY, RAW_COLUMNS, SOURCE_COLUMNS

CFG = CleanConfig()
SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in SOURCE_COLUMNS]
)

nan, inf = float("nan"), float("inf")


def mostly(good: list, bad: list):
    """Good values about nine times in ten, so most generated lines survive cleaning."""
    return st.sampled_from(good * (9 * max(1, len(bad)) // len(good)) + bad)


line = st.fixed_dictionaries(
    {
        "recording_id": st.sampled_from([1, 2]),
        "Vehicle_ID": st.sampled_from([1, 2, 3]),
        "Frame_ID": st.integers(0, 7),
        "Total_Frames": st.just(8),
        "Global_Time": st.integers(0, 10_000),
        "Local_X": mostly([12.0, 24.5, 0.01], [0.0, -1.0, None]),
        "Local_Y": mostly([0.0, 100.5, 800.0, 1650.0], [1650.5, -2.0, nan]),
        "Global_X": mostly([1.0], [None]),
        "Global_Y": st.just(2.0),
        "v_Length": mostly([15.0, 3.29], [3.28, 120.0]),
        "v_Width": mostly([6.0, 1.65], [1.6, 20.0]),
        "v_Class": st.just(2),
        "v_Vel": mostly([0.0, 30.0, 164.0], [165.0, -0.5, inf, None]),
        "v_Acc": mostly([0.0, -5.0, 32.8], [32.9, -33.0, nan]),
        "Lane_ID": mostly([1, 2, 5, 6], [7, 0]),
        "Preceding": st.sampled_from([0, 2, None]),
        "Following": st.sampled_from([0, 3, None]),
        "Space_Headway": st.sampled_from([30.0, None, nan]),
        "Time_Headway": st.sampled_from([1.5, None]),
    }
)
tables = st.tuples(
    st.lists(line, min_size=10, max_size=40),
    st.lists(st.integers(0, 39), max_size=10),  # lines repeated as exact copies
    st.randoms(use_true_random=False),
    st.integers(1, 5),
)


def _finite(v):
    return None if isinstance(v, float) and not math.isfinite(v) else v


def expected_clean(rows: list[dict]) -> set[tuple]:
    complete = []
    for r in rows:
        r = {k: _finite(v) for k, v in r.items()}
        if all(r[c] is not None for c in MANDATORY):
            complete.append({**{k: (FILL_VALUES[k] if v is None and k in FILL_VALUES else v)
                                for k, v in r.items()}})
    first = {}
    for r in sorted(complete, key=lambda r: r["line_no"]):
        first.setdefault((r["recording_id"], r["Vehicle_ID"], r["Frame_ID"]), r)
    kept = [r for r in first.values()
            if 0 <= r["Local_Y"] <= CFG.segment_length_ft and r["Local_X"] > 0
            and CFG.min_lane <= r["Lane_ID"] <= CFG.max_lane]
    tracks: dict[tuple, list[dict]] = {}
    for r in kept:
        tracks.setdefault((r["recording_id"], r["Vehicle_ID"]), []).append(r)
    out = set()
    for track in tracks.values():
        track.sort(key=lambda r: r["Frame_ID"])
        prev = None
        for r in track:
            p = prev or r
            ok = all(lo <= r[c] * FT_TO_M <= hi for c, (lo, hi) in [
                ("v_Vel", CFG.speed_ms), ("v_Acc", CFG.accel_ms2),
                ("v_Length", CFG.length_m), ("v_Width", CFG.width_m)])
            if ok:
                lateral = None if prev is None else abs(r["Local_X"] * FT_TO_M - prev["Local_X"] * FT_TO_M)
                out.add((r["recording_id"], r["Vehicle_ID"], r["Frame_ID"], r["Preceding"],
                         r["Space_Headway"], p["Lane_ID"], round(p["v_Vel"] * FT_TO_M, 9),
                         None if lateral is None else round(lateral, 9)))
            prev = r
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(tables)
def test_clean_tracks_follow_the_rules(spark, generated):
    lines, copies, rnd, parts = generated
    rows = [{**r, "line_no": i} for i, r in enumerate(lines)]
    rows += [rows[i % len(rows)] for i in copies]
    rnd.shuffle(rows)
    raw = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], SCHEMA)
    got = [
        (r.recording_id, r.Vehicle_ID, r.Frame_ID, r.Preceding, r.Space_Headway, r.prev_lane,
         round(r.prev_speed, 9), None if r.lateral_disp is None else round(r.lateral_disp, 9))
        for r in C.clean_tracks(raw.repartition(parts)).collect()
    ]
    want = expected_clean(rows)
    note(f"{len(rows)} lines, {len(want)} clean rows")
    assert len(got) == len(want)
    assert set(got) == want
