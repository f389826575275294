"""Stop-and-go waves: connected regions of slow traffic on a grid of time and position."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.functions.components import connected_components
from trackmine.plans.stage import materialize

CELL_FRAMES, CELL_M = 50, 30.0
FRAMES_PER_SECOND = 10
#: Cells along time that one task connects; regions that cross into the next block are joined later.
BLOCK = 1024
#: Cells are numbered by time first; a road has fewer cells along it.
ROAD = 1 << 20
LANE = ["recording_id", "lane"]


def _regions(cells: pd.DataFrame) -> pd.DataFrame:
    """Adds ``part``: the number of the first cell that touching cells lead to."""
    left = set((cells["i"] * ROAD + cells["j"]).tolist())
    part = {}
    for first in sorted(left):
        if first not in left:
            continue
        left.discard(first)
        reached = [first]
        for cell in reached:
            part[cell] = first
            near = [cell + di * ROAD + dj for di in (-1, 0, 1) for dj in (-1, 0, 1)]
            found = [n for n in near if n in left]
            left.difference_update(found)
            reached += found
    return cells[[*LANE, "i", "j"]].assign(part=[part[c] for c in (cells["i"] * ROAD + cells["j"]).tolist()])


def _joined(parts: DataFrame, block: int) -> DataFrame:
    """Cells with the region they belong to, after joining regions across the borders of blocks."""
    name = lambda part: F.struct(*LANE, F.col(part).alias("part"))
    before = parts.where(F.pmod("i", F.lit(block)) == block - 1).select(*LANE, (F.col("i") + 1).alias("i"), F.col("j").alias("_j"), name("part").alias("a"))
    after = parts.where(F.pmod("i", F.lit(block)) == 0).select(*LANE, "i", "j", name("part").alias("b"))
    links = before.join(after, [*LANE, "i"]).where(F.abs(F.col("j") - F.col("_j")) <= 1).select("a", "b")
    whole = connected_components(links).select(F.col("id.*"), F.col("component_id.part").alias("_first"))
    return parts.join(whole, [*LANE, "part"], "left").withColumn("wave", F.coalesce("_first", "part")).select(*LANE, "i", "j", "wave")


def stop_and_go_waves(clean: DataFrame, slow_ms: float = 5.0, block: int = BLOCK) -> DataFrame:
    """One row per connected region of cells whose mean speed is below ``slow_ms``.

    A cell is five seconds by 30 m of one lane; cells touch at sides and corners. The wave's speed is
    the slope of its cells' centres over time, negative against the traffic.
    """
    seen = clean.groupBy(
        "recording_id", F.col("Lane_ID").alias("lane"), F.floor((F.col("Frame_ID") - 1) / CELL_FRAMES).alias("i"),
        F.floor(F.col("y_m") / CELL_M).alias("j"), "Vehicle_ID",
    ).agg(F.sum("speed_ms").alias("speed"), F.count(F.lit(1)).alias("rows"))
    seen = materialize(seen, "wave-cells")  # a row per vehicle and cell, read twice
    slow = seen.groupBy(*LANE, "i", "j").agg((F.sum("speed") / F.sum("rows")).alias("mean")).where(F.col("mean") < slow_ms)
    grouped = slow.groupBy(*LANE, F.floor(F.col("i") / block).alias("block"))
    parts = materialize(grouped.applyInPandas(_regions, "recording_id long, lane long, i long, j long, part long"), "wave-parts")
    cells = _joined(parts, block)
    key = [*LANE, "wave"]
    vehicles = seen.join(cells, [*LANE, "i", "j"]).select(*key, "Vehicle_ID").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("vehicles"))
    seconds = (F.col("i") * CELL_FRAMES + (CELL_FRAMES + 1) / 2) / FRAMES_PER_SECOND
    waves = cells.groupBy(*key).agg(
        (F.max("i") * CELL_FRAMES + CELL_FRAMES).alias("end_frame"), (F.min("j") * CELL_M).alias("min_y_m"),
        ((F.max("j") + 1) * CELL_M).alias("max_y_m"), F.count(F.lit(1)).alias("cells"),
        F.regr_slope((F.col("j") + 0.5) * CELL_M, seconds).alias("wave_speed_ms"),
    )
    return waves.join(vehicles, key).select(
        *LANE, (F.floor(F.col("wave") / ROAD) * CELL_FRAMES + 1).alias("start_frame"), (F.pmod("wave", F.lit(ROAD)) * CELL_M).alias("start_y_m"),
        "end_frame", "min_y_m", "max_y_m", "cells", "vehicles", "wave_speed_ms",
    )
