"""The recheck of samples on small made-up tracks, with the result each case must have."""

from __future__ import annotations

import os

import pytest
from trackmine.plans import jobs

FRAMES = range(1, 61)


def _track(vehicle, y, lane=lambda f: 2, speed=lambda f: 10.0, frames=FRAMES, step=0.0):
    return [(1, vehicle, f, lane(f), float(y(f)), float(speed(f)), step) for f in frames]


TRACKS = [
    *_track(1, lambda f: f),
    *_track(2, lambda f: f + 20),
    *_track(3, lambda f: f + 90, lane=lambda f: 3),
    *_track(4, lambda f: f - 20),
    *_track(5, lambda f: f, frames=range(1, 26)),
    *_track(6, lambda f: f, frames=range(26, 51)),
    *_track(7, lambda f: f + 1.25),
    *_track(20, lambda f: f, lane=lambda f: 6 if f < 25 else 5, step=0.2),
    *_track(21, lambda f: f),
    *_track(22, lambda f: f, lane=lambda f: 5 if f < 25 else 6, step=0.2),
    *_track(30, lambda f: f, speed=lambda f: 10 if f < 25 else 5),
    *_track(31, lambda f: f + 10, lane=lambda f: 1 if f < 25 else 2),
    *_track(32, lambda f: f - 10),
]
NO_CHANGE = "Cutter did not change lane near the cut-in frame"

# type, ego, leader, cutter, cut-in frame, window start, expected issues
CASES = [
    ("car_following", 1, 2, None, None, 1, "None"),
    ("car_following", 1, 3, None, None, 1,
     "Lane match 0.00 < 0.8 threshold; Avg gap 90.0m > 80.0m threshold; Time headway 9.00s outside valid range 0.5–5.0s"),
    ("car_following", 1, 4, None, None, 1, "Leader ahead only 0% of frames (should be leading)"),
    ("car_following", 1, 7, None, None, 1, "Time headway 0.12s outside valid range 0.5–5.0s"),
    ("car_following", 1, None, None, None, 1, "No leader_id recorded"),
    ("car_following", 99, 2, None, None, 1, "Ego vehicle not found in clean data"),
    ("car_following", 1, 99, None, None, 1, "Leader vehicle not found in clean data"),
    ("car_following", 1, 2, None, None, 200, "No data in window for ego or leader"),
    ("car_following", 5, 6, None, None, 1, "No overlapping frames between ego and leader"),
    ("onramp_merge", 20, None, None, None, 1, "None"),
    ("onramp_merge", 21, None, None, None, 1,
     "Vehicle starts in lane 2, not ramp lane 6; No ramp→mainline transition found. Lanes seen: [2]; "
     "Lateral displacement 0.00m < 1.5m threshold"),
    ("onramp_merge", 22, None, None, None, 1, "Vehicle starts in lane 5, not ramp lane 6; Vehicle ends in lane 6, not a mainline lane"),
    ("onramp_merge", 99, None, None, None, 1, "Ego vehicle not found in clean data"),
    ("onramp_merge", 20, None, None, None, 200, "No ego data in window"),
    ("lane_cutin", 30, None, 31, 25, 1, "None"),
    ("lane_cutin", 1, None, 32, 25, 1,
     f"{NO_CHANGE}; Ego speed drop 0.00 m/s < 1.0 m/s threshold; Cutter is not ahead of ego after cut-in"),
    ("lane_cutin", 30, None, 31, 500, 1, f"{NO_CHANGE}; Not enough ego data before/after cutin frame"),
    ("lane_cutin", 30, None, None, 25, 1, "No cutter_id recorded"),
    ("lane_cutin", 99, None, 31, 25, 1, "Ego vehicle not found in clean data"),
    ("lane_cutin", 30, None, 99, 25, 1, "Cutter vehicle not found in clean data"),
    ("lane_cutin", 30, None, 31, None, 1, "No cutin_frame recorded"),
    ("unknown", 1, 2, None, None, 1, None),
]


def test_results_and_report_are_stored(spark, data_root, out_dir):
    spark.conf.set(jobs.OUTPUT_KEY, out_dir)
    try:
        got = jobs.validate_samples(spark, f"{data_root}/sf0.01")
    finally:
        spark.conf.unset(jobs.OUTPUT_KEY)
    (folder,) = os.listdir(out_dir)
    table = spark.read.option("header", True).csv(f"{out_dir}/{folder}/results")
    assert table.columns == got.columns and table.count() == got.count() > 0
    assert spark.read.text(f"{out_dir}/{folder}/report").first()[0].startswith("TOTAL:")


def test_fresh_samples_are_rechecked(spark, data_root):
    from tests.fixtures import build_platoons

    folder = build_platoons(data_root)
    got = jobs.validate_run(spark, folder)
    assert got.count() == jobs.samples_gap_aware(spark, folder).count() == 106
    assert got.filter("passed").count() > 0
