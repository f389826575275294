"""Compare sample scenes by the path of their ego: search for similar ones, choose a covering set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackmine.functions.numeric import finite_or_null
from trackmine.plans.stage import materialize

#: Paths aligned with an example at a time.
ALIGNED = 64
WINDOW_POINTS = 50


def sample_paths(samples: DataFrame) -> DataFrame:
    """sample_id, scenario_type, n_points and the ego's path as ``xs`` and ``ys``, from (0, 0) on.

    Points run by frame, those of one frame in stored order. Points without a frame or a finite
    position are dropped but count in ``n_points``; samples without any other are left out.
    """
    whole = lambda p: p["frame"].isNotNull() & finite_or_null(p["x_m"]).isNotNull() & finite_or_null(p["y_m"]).isNotNull()
    numbered = F.transform("ego_trajectory", lambda p, i: F.struct(p["frame"].alias("frame"), i.alias("i"), p["x_m"].alias("x_m"), p["y_m"].alias("y_m")))
    rows = samples.select("sample_id", "scenario_type", F.size("ego_trajectory").alias("n_points"), F.array_sort(F.filter(numbered, whole)).alias("_path"))
    first = F.col("_path")[0]
    return rows.where(F.size("_path") > 0).select(
        "sample_id", "scenario_type", "n_points",
        F.transform("_path", lambda p: p["x_m"] - first["x_m"]).alias("xs"), F.transform("_path", lambda p: p["y_m"] - first["y_m"]).alias("ys"))


def _outside(values, low, high):
    """How far values lie outside a range."""
    return np.maximum(np.maximum(low - values, values - high), 0.0)


def least_alignments(xs: list[np.ndarray], ys: list[np.ndarray], to_x: np.ndarray, to_y: np.ndarray) -> np.ndarray:
    """For each path, the least sum of distances between its points and those paired with them in another.

    Works along the diagonals of the table of point pairs, for all paths at once.
    """
    sizes, m = np.array([len(x) for x in xs]), len(to_x)
    px, py = np.zeros((len(xs), sizes.max())), np.zeros((len(xs), sizes.max()))
    for k, (x, y) in enumerate(zip(xs, ys)):
        px[k, :len(x)], py[k, :len(y)] = x, y
    out = np.empty(len(xs))
    # column j + 1 belongs to point j of the other path; the first column lies outside the table
    last, before = np.full((len(xs), m + 1), np.inf), np.full((len(xs), m + 1), np.inf)
    before[:, 0] = 0.0
    for diagonal in range(sizes.max() + m - 1):
        j = np.arange(max(0, diagonal - sizes.max() + 1), min(diagonal, m - 1) + 1)
        now = np.full((len(xs), m + 1), np.inf)
        steps = np.minimum(np.minimum(last[:, j + 1], last[:, j]), before[:, j])
        now[:, j + 1] = steps + np.hypot(px[:, diagonal - j] - to_x[j], py[:, diagonal - j] - to_y[j])
        ended = sizes + m - 2 == diagonal
        out[ended] = now[ended, m]
        last, before = now, last
    return out


def similar_samples(samples: DataFrame, examples: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` samples whose path is most like that of each example: example_id, rank, sample_id, distance_m.

    The distance is the least sum of distances between paired points over all alignments of two
    paths that keep their order, so the same manoeuvre driven slower stays near. ``examples``
    names a few samples by sample_id; every task holds their paths. All other samples compete.
    A task aligns a path only if a lower bound, the distance of each path's points from the box
    around the other, leaves it a chance to enter the task's ``k`` best.
    """
    paths = materialize(sample_paths(samples), "paths")
    wanted = [(r.sample_id, np.array(r.xs), np.array(r.ys)) for r in paths.join(examples.select("sample_id").distinct(), "sample_id").collect()]

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {example: [] for example, *_ in wanted}
        for rows in batches:
            if rows.empty:
                continue
            ids, xs, ys = rows["sample_id"].to_numpy(), rows["xs"].to_numpy(), rows["ys"].to_numpy()
            starts = np.cumsum([0, *map(len, xs)])[:-1]
            all_x, all_y = np.concatenate(xs), np.concatenate(ys)
            box = [f.reduceat(v, starts)[:, None] for v in (all_x, all_y) for f in (np.minimum, np.maximum)]
            for example, to_x, to_y in wanted:
                there = np.hypot(_outside(all_x, to_x.min(), to_x.max()), _outside(all_y, to_y.min(), to_y.max()))
                back = np.hypot(_outside(to_x, *box[:2]), _outside(to_y, *box[2:])).sum(axis=1)
                bound = np.maximum(np.add.reduceat(there, starts), back)
                order = np.argsort(bound, kind="stable")
                order = order[ids[order] != example]
                for at in range(0, len(order), ALIGNED):
                    found, some = best[example], order[at:at + ALIGNED]
                    if len(found) == k:
                        # a little slack, since bounds and distances are rounded
                        some = some[bound[some] <= found[-1][0] * (1 + 1e-9)]
                    if not len(some):
                        break
                    distances = least_alignments(xs[some], ys[some], to_x, to_y)
                    best[example] = sorted([*found, *zip(distances.tolist(), ids[some].tolist())])[:k]
        found = [(example, sample, distance) for example, near in best.items() for distance, sample in near]
        yield pd.DataFrame(found, columns=["example_id", "sample_id", "distance_m"])

    near = paths.select("sample_id", "xs", "ys").mapInPandas(nearest, "example_id long, sample_id long, distance_m double")
    order = Window.partitionBy("example_id").orderBy("distance_m", "sample_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("example_id", F.col("rank").cast("long").alias("rank"), "sample_id", "distance_m")


def _nearest_chosen(rows: pd.DataFrame, chosen: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Place in ``chosen`` of each path's nearest one, the first of equals, and its mean distance in metres."""
    xs, ys = np.stack(rows["xs"].to_numpy()), np.stack(rows["ys"].to_numpy())
    place, least = np.zeros(len(rows), dtype=int), np.full(len(rows), np.inf)
    for k, (_, _, to_x, to_y) in enumerate(chosen):
        distance = np.hypot(xs - to_x, ys - to_y).mean(axis=1)
        nearer = distance < least
        place[nearer], least[nearer] = k, distance[nearer]
    return place, least


def covering_samples(samples: DataFrame, k: int = 20) -> DataFrame:
    """``k`` samples such that every sample is near one of them: sample_id, scenario_type, members, reach_m.

    Only samples of 50 whole points count; their distance is the mean over the points. Starting
    with the lowest id, each pass over the stored paths adds the sample farthest from those
    chosen, which keeps the greatest distance within twice the least possible. Every sample is a
    member of its nearest chosen one, the lower id of equals. Only the farthest sample of each
    pass reaches Spark's driver.
    """
    paths = sample_paths(samples).where((F.col("n_points") == WINDOW_POINTS) & (F.size("xs") == WINDOW_POINTS))
    paths = materialize(paths.drop("n_points"), "paths")
    chosen = []

    def farthest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = [c[0] for c in chosen]
        for rows in batches:
            rows = rows[~rows["sample_id"].isin(taken)].sort_values("sample_id", ignore_index=True)
            if len(rows):
                distance = _nearest_chosen(rows, chosen)[1]
                yield rows.assign(distance=distance).iloc[[int(distance.argmax())]]

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = np.array([c[0] for c in chosen])
        for rows in batches:
            if len(rows):
                place, distance = _nearest_chosen(rows, chosen)
                yield pd.DataFrame({"sample_id": ids[place], "distance": distance})

    while len(chosen) < k:
        far = paths.mapInPandas(farthest, "sample_id long, scenario_type string, xs array<double>, ys array<double>, distance double")
        found = far.orderBy(F.desc("distance"), "sample_id").first()
        if found is None:
            break
        chosen.append((found.sample_id, found.scenario_type, np.array(found.xs), np.array(found.ys)))
    chosen.sort(key=lambda c: c[0])
    reached = paths.mapInPandas(members, "sample_id long, distance double").groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("members"), F.max("distance").alias("reach_m"))
    names = paths.sparkSession.createDataFrame([c[:2] for c in chosen], "sample_id long, scenario_type string")
    return names.join(reached, "sample_id", "left").select("sample_id", "scenario_type", F.coalesce("members", F.lit(0)).alias("members"), "reach_m")
