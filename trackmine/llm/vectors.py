"""Exact near-duplicate vectors by cosine, with cover trees traversed in pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.functions.components import connected_components
from trackmine.plans.stage import materialize

#: Covering radii of the nested levels; on unit vectors, cosine c is distance sqrt(2 - 2c).
RADII = (0.5, 0.25, 0.125)
#: Vectors of one block; a task holds two blocks.
BLOCK = 4096
MOST_PIVOTS = 256
#: Bounds are taken in single precision and may be off by less than this.
SLACK = 1e-4


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nested_nodes(points: np.ndarray) -> np.ndarray:
    """Node of every point on every level: points of a node lie within the level's radius of one.

    A level splits the nodes of the level above, each time by taking the first point that no
    centre covers as the next centre.
    """
    levels = np.zeros((len(points), len(RADII)), np.int64)
    groups = [np.arange(len(points))]
    for level, radius in enumerate(RADII):
        least, below = 1 - radius * radius / 2, []
        for group in groups:
            free = np.ones(len(group), bool)
            own = points[group].astype(np.float32)
            for start in range(0, len(group), 512):
                near = own[start : start + 512] @ own.T >= least
                for k in range(len(near)):
                    if free[start + k]:
                        members = near[k] & free
                        members[start + k] = True
                        free &= ~members
                        levels[group[members], level] = group[start + k]
                        if members.sum() > 1:
                            below.append(group[members])
        # a point alone in its node stays alone below
        if level + 1 < len(RADII):
            levels[:, level + 1] = np.arange(len(points))
        groups = below
    return levels


class PairOfBlocks:
    """All links between two blocks of vectors, or within one, found by dual traversal."""

    def __init__(self, ids, weights, points, levels, side, cosine: float):
        self.ids, self.weights, self.points, self.levels = ids, weights, points, levels
        self.single = points.astype(np.float32)
        self.cosine, self.reach = cosine, math.sqrt(2 - 2 * cosine)
        self.links = np.zeros(len(ids), np.int64)
        self.root = np.arange(len(ids))
        self.same = side is None
        a = np.arange(len(ids)) if self.same else np.flatnonzero(side == 0)
        b = a if self.same else np.flatnonzero(side == 1)
        if len(a) and len(b):
            self.visit(a, b, 0)

    def nodes(self, members: np.ndarray, level: int):
        """Nodes of the members on a level: first member, true radius around it, all members."""
        order = members[np.argsort(self.levels[members, level], kind="stable")]
        label = self.levels[order, level]
        starts = np.flatnonzero(np.r_[True, label[1:] != label[:-1]])
        centre = np.repeat(order[starts], np.diff(np.r_[starts, len(order)]))
        far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", self.points[order], self.points[centre])))
        return order[starts], np.maximum.reduceat(far, starts), np.split(order, starts[1:])

    def visit(self, a: np.ndarray, b: np.ndarray, level: int) -> None:
        if level == len(RADII) or (level and len(a) * len(b) <= 4096):
            self.compare(a, b)
            return
        (ca, ra, ma), (cb, rb, mb) = self.nodes(a, level), self.nodes(b, level)
        least = 1 - (ra.max() + rb.max() + self.reach + SLACK) ** 2 / 2
        alone = [], []
        for start in range(0, len(ca), 1024):
            near = self.single[ca[start : start + 1024]] @ self.single[cb].T
            for i, j in zip(*(x.tolist() for x in np.nonzero(near >= least))):
                apart, i, spread = math.sqrt(max(0.0, 2 - 2 * float(near[i, j]))), i + start, 0.0
                spread = ra[i] + rb[j]
                if apart > spread + self.reach + SLACK:
                    continue
                if len(ma[i]) == len(mb[j]) == 1:
                    alone[0].append(ca[i])
                    alone[1].append(cb[j])
                else:
                    self.visit(ma[i], mb[j], level + 1)
        if alone[0]:
            x, y = np.array(alone[0]), np.array(alone[1])
            hit = (np.einsum("ij,ij->i", self.points[x], self.points[y]) >= self.cosine) & (x != y)
            for i, j in zip(x[hit].tolist(), y[hit].tolist()):
                self.links[i] += self.weights[j]
                if not self.same:
                    self.links[j] += self.weights[i]
                self.join(i, np.array([j]))

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        for start in range(0, len(a), 1024):
            rows = a[start : start + 1024]
            linked = (self.points[rows] @ self.points[b].T >= self.cosine) & (rows[:, None] != b)
            self.links[rows] += linked @ self.weights[b]
            if not self.same:
                self.links[b] += self.weights[rows] @ linked
            for i, row in zip(rows.tolist(), linked):
                if row.any():
                    self.join(i, b[row])

    def join(self, i: int, others: np.ndarray) -> None:
        roots = self.root[others]
        if (roots != self.root[i]).any():
            self.root[np.isin(self.root, roots)] = self.root[i]

    def result(self) -> pd.DataFrame:
        found = np.flatnonzero(self.links)
        root, first = np.unique(self.root[found], return_inverse=True)
        least = np.full(len(root), np.iinfo(np.int64).max)
        np.minimum.at(least, first, self.ids[found])
        return pd.DataFrame({"id": self.ids[found], "links": self.links[found], "root": least[first]})


def near_vectors(table: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Near copies among all vectors: vec_id, n_links, component_id, kept.

    ``table`` has (vec_id, embedding). Two vectors link when their cosine in double precision is
    at least ``cosine``. n_links counts the vectors linked directly, component_id is the
    smallest vec_id reachable by links, and kept marks one vector per component.

    Equal vectors are joined first and count with their number. The rest falls into cells around
    up to 256 sampled pivots, large cells into blocks. Blocks are stored once and read in pairs, so
    no vector is copied to disk for its partners. Of a pair, the vectors that distance to the other
    pivot, its cell's covering radius and the threshold allow are traversed by their cover trees. Without structure in the data nearly all pairs of
    blocks remain: the work then grows with the square of the distinct vectors.

    Only vectors of one length can link, so every length is searched by itself. A null or zero
    vector, or one with null, infinite or NaN components, links with nothing and has n_links 0.
    Repeated vec_ids are separate vectors under one id. An empty table gives an empty result.
    """
    table = table.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    fine = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    table = table.withColumn("v", F.when(fine & F.col("vec_id").isNotNull(), F.col("v")))
    equal = table.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    equal = materialize(equal.withColumn("size", F.size("v")), "vectors")
    sizes = sorted(r[0] for r in equal.select("size").distinct().collect())
    if not sizes:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.unionByName, [_block_links(equal.where(F.col("size") == n), cosine) for n in sizes])
    found = materialize(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "id", "root")
    equal = equal.join(counts, "id", "left").join(classes, "id", "left")
    equal = equal.select(F.col("v").alias("_v"), "id", "weight", "links", "component_id")
    out = table.join(equal, F.col("v") == F.col("_v"), "left")
    component = F.coalesce("component_id", "id", "vec_id")
    links = F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long")
    return out.select("vec_id", links.alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _block_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """(id, links, root) per vector and pair of blocks in which it has links."""
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    pivots = min(MOST_PIVOTS, -(-vectors.count() // BLOCK))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").collect()
    centres = unit(np.array([r["v"] for r in sample]))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = unit(np.stack(batch["v"].to_numpy()))
            near = points @ centres.T
            cell = near.argmax(1)
            far = np.sqrt(np.maximum(0, 2 - 2 * near[np.arange(len(cell)), cell]))
            yield pd.DataFrame({"id": batch["id"], "weight": batch["weight"], "unit": [p.tobytes() for p in points], "cell": cell, "far": far})

    cells = materialize(vectors.mapInPandas(settle, "id long, weight long, unit binary, cell long, far double"), "cells")
    radius, blocks = np.full(len(centres), -9.0), np.zeros(len(centres), np.int64)
    for r in cells.groupBy("cell").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect():
        radius[r["cell"]], blocks[r["cell"]] = r["far"], -(-r["n"] // BLOCK)
    first = np.r_[0, np.cumsum(blocks)]  # blocks are numbered through all cells

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        """A block as one row: its vectors with their tree nodes."""
        points = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        ids = rows["id"].to_numpy()
        parts = {"ids": ids, "weights": rows["weight"].to_numpy(), "points": points, "nodes": ids[nested_nodes(points)]}
        return pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy(), "cell": rows["cell"].iloc[:1].to_numpy()} | {k: [v.tobytes()] for k, v in parts.items()})

    def block(row: dict, side: str, other: int) -> tuple[np.ndarray, ...]:
        """Ids, weights, points and nodes of the vectors that may have a partner in another cell."""
        ids, weights, nodes = (np.frombuffer(row[f"{k}_{side}"], np.int64) for k in ("ids", "weights", "nodes"))
        points = np.frombuffer(row[f"points_{side}"], np.float64).reshape(len(ids), -1)
        near = np.sqrt(np.maximum(0, 2 - 2 * points @ centres[other])) <= radius[other] + reach
        near |= row[f"cell_{side}"] == other
        return ids[near], weights[near], points[near], nodes.reshape(len(ids), -1)[near]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                low = block(row, "a", row["cell_b"])
                if row["block_a"] == row["block_b"]:
                    found = PairOfBlocks(*low, None, cosine)
                else:
                    high = block(row, "b", row["cell_a"])
                    side = np.repeat([0, 1], [len(low[0]), len(high[0])])
                    found = PairOfBlocks(*(np.concatenate(x) for x in zip(low, high)), side, cosine)
                yield pa.RecordBatch.from_pandas(found.result(), preserve_index=False)

    start = F.element_at(F.array(*[F.lit(int(x)) for x in first[:-1]]), (F.col("cell") + 1).cast("int"))
    count = F.element_at(F.array(*[F.lit(int(max(x, 1))) for x in blocks]), (F.col("cell") + 1).cast("int"))
    placed = cells.withColumn("block", (start + F.pmod(F.xxhash64("id"), count)).cast("long")).drop("far")
    packed = placed.groupBy("block").applyInPandas(pack, "block long, cell long, ids binary, weights binary, points binary, nodes binary")
    packed = materialize(packed, "blocks")
    a, b = (packed.select([F.col(c).alias(f"{c}_{side}") for c in packed.columns]) for side in "ab")
    # every pair once, and as many with the greater block on the left as on the right
    once = F.when((F.col("block_a") + F.col("block_b")) % 2 == 0, F.col("block_a") <= F.col("block_b")).otherwise(F.col("block_a") > F.col("block_b"))
    return a.join(b, once).mapInArrow(meet, "id long, links long, root long")


def embedding_classes(spark, folder: str) -> DataFrame:
    """Near-copy classes of all embeddings at cosine 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
