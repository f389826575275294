"""Forecasts of lane changes: true outcomes, causality and quality on peak-hour recordings."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from trackmine.operators.forecast import forecast_lane_changes
from trackmine.plans import jobs


def test_forecasts_beat_the_overall_share_and_ignore_the_future(spark, data_root):
    clean = jobs.peak_clean(spark, f"{data_root}/sf0.01")
    lanes = defaultdict(dict)
    for rec, vehicle, frame, lane in clean.select("recording_id", "Vehicle_ID", "Frame_ID", "Lane_ID").collect():
        lanes[rec, vehicle][frame] = lane
    got = {tuple(r)[:3]: (r.changes, r.probability) for r in forecast_lane_changes(clean).collect()}
    assert {k: c for k, (c, _) in got.items()} == {
        (*track, frame): any(seen.get(frame + k, lane) != lane for k in range(1, 31)) for track, seen in lanes.items() for frame, lane in seen.items()}
    share = sum(c for c, _ in got.values()) / len(got)
    loss = -sum(math.log(min(max(p if c else 1 - p, 1e-6), 1)) for c, p in got.values()) / len(got)
    assert loss < -0.9 * (share * math.log(share) + (1 - share) * math.log(1 - share))

    cut = min(rec for rec, _ in lanes)
    half = sorted(frame for (rec, _), seen in lanes.items() if rec == cut for frame in seen)[sum(len(s) for (r, _), s in lanes.items() if r == cut) // 2]
    earlier = forecast_lane_changes(clean.where((F.col("recording_id") != cut) | (F.col("Frame_ID") <= half))).where(F.col("recording_id") == cut).collect()
    assert len(earlier) > 100 and all(r.probability == got[tuple(r)[:3]][1] for r in earlier)

    alone = forecast_lane_changes(clean.where(F.col("recording_id") == cut))
    assert alone.where("probability is null").count() == alone.count() > 0
    assert forecast_lane_changes(clean.where("false")).isEmpty()
