"""Vehicle tracks without measurement noise, whose position, speed and acceleration agree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from trackmine.functions.numeric import round_half_even
from trackmine.operators.replay import gap_filled_tracks

FRAME_S = 0.1
#: Weight of the squared second differences against the squared distances from the observations.
STIFFNESS = 100.0
SEGMENT = ["recording_id", "Vehicle_ID", "segment"]
MOTION = ["x_m", "y_m", "speed_ms", "accel_ms2"]
SMOOTHED = "recording_id long, Vehicle_ID long, Frame_ID long, segment long, " + ", ".join(f"{c} double" for c in MOTION) + ", observed boolean"


def smooth(values: np.ndarray, observed: np.ndarray, stiffness: float = STIFFNESS) -> np.ndarray:
    """The curve nearest to the observed values whose second differences are small, by least squares.

    ``values`` has a row per frame and a column per coordinate; rows that are not ``observed``
    don't count. The normal equations have two bands beside the diagonal, so one sweep forward
    and one back solve them in time proportional to the frames.
    """
    n = len(values)
    if n < 3:
        return values.astype(float)
    inner = np.zeros(n + 2)
    inner[2:n] = stiffness  # frame i has a second difference where inner[i + 1] is set
    diagonal = (observed + inner[:-2] + 4 * inner[1:-1] + inner[2:]).tolist()
    beside = (-2 * (inner[:-2] + inner[1:-1])).tolist()
    right = np.where(observed[:, None], values, 0.0).tolist()
    pivots, near, far = [], [], []
    for i in range(n):
        a = stiffness / pivots[i - 2] if i > 1 else 0.0
        b = (beside[i] - (stiffness * near[i - 1] if i > 1 else 0.0)) / pivots[i - 1] if i else 0.0
        pivots.append(diagonal[i] - (b * b * pivots[i - 1] if i else 0.0) - a * stiffness)
        near.append(b)
        far.append(a)
    columns = []
    for z in map(list, zip(*right)):
        for i in range(1, n):
            z[i] -= near[i] * z[i - 1] + (far[i] * z[i - 2] if i > 1 else 0.0)
        z = [v / p for v, p in zip(z, pivots)]
        for i in range(n - 2, -1, -1):
            z[i] -= near[i + 1] * z[i + 1] + (far[i + 2] * z[i + 2] if i < n - 2 else 0.0)
        columns.append(z)
    return np.array(columns).T


def smoothed_tracks(clean: DataFrame, stiffness: float = STIFFNESS) -> DataFrame:
    """One row per segment and frame, short dropouts included, with noise removed.

    Segments end at dropouts too long to fill. Speed and acceleration along the road are
    differences of the smoothed positions; a segment of one frame has neither, and a segment's
    first and last frame have no acceleration. A task holds one segment at a time.
    """

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Frame_ID", ignore_index=True)
        p = smooth(rows[["x_m", "y_m"]].to_numpy(), rows["observed"].to_numpy(), stiffness)
        y, n = p[:, 1], len(p)
        speed, accel = np.full(n, np.nan), np.full(n, np.nan)
        if n > 1:
            speed[0], speed[-1] = (y[1] - y[0]) / FRAME_S, (y[-1] - y[-2]) / FRAME_S
            speed[1:-1] = (y[2:] - y[:-2]) / (2 * FRAME_S)
            accel[1:-1] = (y[:-2] - 2 * y[1:-1] + y[2:]) / FRAME_S**2
        return rows.assign(x_m=p[:, 0], y_m=y, speed_ms=speed, accel_ms2=accel)

    rows = gap_filled_tracks(clean).selectExpr(*SEGMENT, "Frame_ID", "x_m", "y_m", "not filled as observed")
    out = rows.groupBy(*SEGMENT).applyInPandas(solved, SMOOTHED)
    return out.withColumns({c: round_half_even(c, 3) for c in MOTION})
