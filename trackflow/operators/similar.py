"""Tracks that sound most alike: nearest neighbours by audio features over a partitioned space.

The space is cut into cells of about equally many points, by medians of a bounded sample. Each
cell is searched for the neighbours of its own points first. A point then visits only the
other cells that come nearer to it than a part of the distance to its furthest neighbour so
far. With ``reach`` 1 the result is exact; below, neighbours just behind a border can be missed.

Points that very many tracks share can't be told apart by cells. So only the few smallest ids
of each point are searched, and all its further tracks get these as their neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.session import shared_dir

#: Features between 0 and 1, compared without scaling.
SOUND = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"]
#: Points that a cell should hold, and the most cells: their borders go to every task.
CELL_POINTS, MOST_CELLS = 4096, 1 << 14
SAMPLED_PER_CELL = 20
NEAR = "array<struct<distance:double,id:string>>"


class Cells(NamedTuple):
    """A tree of cuts: node i has the children 2i+1 (up to the cut) and 2i+2; ``low`` and ``high`` are the cells' corners."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(int(math.log2(len(self.low)))):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """Cells that come nearer to a point than radius."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap**2).sum(1) < radius**2)


def cut_space(sample: np.ndarray, depth: int) -> Cells:
    """2^depth cells with equally many sampled points, each cut across its widest side."""
    axis, cut, corners = [], [], [(np.full(sample.shape[1], -np.inf), np.full(sample.shape[1], np.inf))]
    parts = [sample]
    for _ in range(depth):
        next_parts, next_corners = [], []
        for part, (low, high) in zip(parts, corners, strict=True):
            widest = int(np.argmax(part.std(0))) if len(part) else 0
            middle = float(np.median(part[:, widest])) if len(part) else 0.0
            axis.append(widest)
            cut.append(middle)
            upto, above = high.copy(), low.copy()
            upto[widest] = above[widest] = middle
            next_parts += [part[part[:, widest] <= middle], part[part[:, widest] > middle]]
            next_corners += [(low, upto), (above, high)]
        parts, corners = next_parts, next_corners
    return Cells(np.array(axis, np.int64), np.array(cut), np.array([c[0] for c in corners]), np.array([c[1] for c in corners]))


def _points(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(asked: np.ndarray, own: np.ndarray, points: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k points nearest to each asked one, its own place among the points left out: (asked, point, distance).

    Equal distances go by the points' order. own is -1 for what is not among the points.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = max(1, (1 << 21) // max(1, points.size))
    for at in range(0, len(asked), step):
        distance = np.sqrt(((asked[at : at + step, None, :] - points) ** 2).sum(2))
        mine = own[at : at + step]
        distance[np.flatnonzero(mine >= 0), mine[mine >= 0]] = np.inf
        furthest = np.partition(distance, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
        row, point = np.nonzero((distance <= furthest[:, None]) & (distance < np.inf))
        by = np.lexsort((order[point], distance[row, point], row))
        row, point = row[by], point[by]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((row[first] + at, point[first], distance[row[first], point[first]]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _near(n: int, ids: pa.Array, found: tuple[np.ndarray, ...]) -> pa.Array:
    row, point, distance = found
    pairs = pa.StructArray.from_arrays([pa.array(distance), ids.take(pa.array(point))], ["distance", "id"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pairs)


def similar_tracks(dimension: DataFrame, k: int = 10, reach: float = 0.6) -> DataFrame:
    """``id, rank, similar_id, distance``: for each track its k nearest others, or all if there are fewer.

    ``dimension`` has one row per track id with the features of SOUND; tracks that lack one
    are left out. distance is Euclidean and exact for each pair. Equal distances are ranked
    by id. An empty table gives an empty table.
    """
    spark = dimension.sparkSession
    shared_dir(spark)
    known = F.forall("point", lambda x: x.isNotNull() & ~F.isnan(x))
    rows = dimension.select("id", F.array(*[F.col(c).cast("double") for c in SOUND]).alias("point")).filter(known)
    # The limit on row numbers holds before the shuffle too, so no point gathers all its tracks.
    same = Window.partitionBy("point").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(same)).checkpoint()
    points = rows.filter(F.col("copy") <= k + 1).select("id", "point")
    n = points.count()
    depth = min(int(math.log2(MOST_CELLS)), max(0, math.ceil(math.log2(max(1, n) / CELL_POINTS))))
    most = SAMPLED_PER_CELL << depth
    sample = points.select("point").sample(min(1.0, 1.2 * most / max(1, n)), seed=1).limit(most)
    cells = cut_space(np.array([r["point"] for r in sample.collect()]).reshape(-1, len(SOUND)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(cells.of(_points(batch["point"])))], names=["id", "point", "cell"])

    def at_home(table: pa.Table) -> pa.Table:
        at, ids = _points(table["point"]), table["id"].combine_chunks()
        order = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False)))
        return table.select(["id", "point", "cell"]).append_column("near", _near(len(at), ids, nearest(at, np.arange(len(at)), at, order, k)))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, near = batch["cell"].to_numpy(), batch["near"].to_pylist()
            # With too few neighbours at home, every cell may hold the rest.
            radius = [reach * x[-1]["distance"] if len(x) == k else np.inf for x in near]
            to = [np.setdiff1d(cells.within(p, r), h) for p, r, h in zip(_points(batch["point"]), radius, home, strict=True)]
            row = pa.array(np.repeat(np.arange(len(to)), [len(x) for x in to]))
            cell = pa.array(np.concatenate([np.zeros(0, np.int64), *to]), pa.int64())
            yield pa.record_batch([batch["id"].take(row), batch["point"].take(row), cell], names=["id", "point", "cell"])

    def away(guests: pa.Table, own: pa.Table) -> pa.Table:
        asked, at, ids = _points(guests["point"]), _points(own["point"]), own["id"].combine_chunks()
        if not len(asked) or not len(at):
            return pa.table({"id": guests["id"].slice(0, 0), "near": pa.array([], pa.list_(pa.struct({"distance": pa.float64(), "id": pa.string()})))})
        order = np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False)))
        return pa.table({"id": guests["id"], "near": _near(len(asked), ids, nearest(asked, np.full(len(asked), -1), at, order, k))})

    kind = "id string, point array<double>, cell bigint"
    placed = points.mapInArrow(place, kind)
    home = placed.groupBy("cell").applyInArrow(at_home, f"{kind}, near {NEAR}").checkpoint()
    near = home.select("id", "near")
    if depth:
        guests = home.mapInArrow(visits, kind)
        near = near.unionByName(guests.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(away, f"id string, near {NEAR}"))
        # A track has one short list from each cell it visited.
        near = near.groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
    found = near.select("id", F.posexplode("near").alias("at", "x")).select(
        "id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("similar_id"), F.col("x.distance").alias("distance")
    )
    first = rows.filter(F.col("copy") <= k).select("point", F.col("copy").alias("rank"), F.col("id").alias("similar_id"))
    further = rows.filter(F.col("copy") > k + 1).select("id", "point").join(first, "point")
    return found.unionByName(further.select("id", "rank", "similar_id", F.lit(0.0).alias("distance")))
