"""Exact search for the vectors with the greatest inner products, by ball trees.

The vectors are dealt to shards of bounded size. A task builds a ball tree over its shard:
each node has a centre and a radius, so the product of a query with anything inside is at
most query . centre + |query| * radius. A query opens its leaves from the greatest bound
down, and stops when a bound falls below the k-th best score known.

That score is shared: a first, cheap round opens one leaf of every shard for each query, and
the k-th best of all these scores is where the full search starts on every shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.session import run_dir

SHARD = 8192
QUERIES = 8192
LEAF = 128


class BallTree:
    """Leaves of a shard's tree, with the centres and radii of all nodes by level."""

    def __init__(self, vectors: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        level, self.leaves = [np.arange(len(vectors))], []
        while True:
            centres = np.stack([vectors[rows].mean(0) for rows in level])
            radii = np.array([np.sqrt(((vectors[rows] - c) ** 2).sum(1).max()) for rows, c in zip(level, centres, strict=True)])
            self.levels.append((centres, radii))
            if len(level[0]) <= LEAF:
                break
            level = [half for rows, c in zip(level, centres, strict=True) for half in self._halves(vectors, rows, c)]
        self.leaves = level

    @staticmethod
    def _halves(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two equal parts along the line between two far points, so that every level is full."""
        mine = vectors[rows]
        a = mine[((mine - centre) ** 2).sum(1).argmax()]
        b = mine[((mine - a) ** 2).sum(1).argmax()]
        order = np.argsort(mine @ (b - a), kind="stable")
        return rows[order[: (len(rows) + 1) // 2]], rows[order[(len(rows) + 1) // 2 :]]

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Upper bound of every leaf's products for each query; -inf below a node that ``least`` rules out."""
        norms = np.sqrt((queries**2).sum(1))
        bound = np.zeros((len(queries), 0))
        for centres, radii in self.levels:
            own = queries @ centres.T + norms[:, None] * radii
            own += 1e-9 * (1 + np.abs(own))  # rounding must not rule out an equal score
            if bound.shape[1]:
                own = np.where(np.repeat(bound, 2, 1)[:, : own.shape[1]] == -np.inf, -np.inf, own)
            bound = np.where(own < least[:, None], -np.inf, own)
        return bound


def search(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray,
           least: np.ndarray, k: int, leaves: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query among a shard's vectors, other than its own row.

    least is a score that the k-th best reaches at least. Places without a result score
    -inf. With ``leaves``, only so many leaves are opened per query.
    """
    tree = BallTree(vectors)
    best = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)
    bounds = tree.bounds(queries, least)
    order = np.argsort(-bounds, 1, kind="stable")
    least = least.copy()
    active = np.arange(len(queries))
    for turn in range(min(leaves or len(tree.leaves), len(tree.leaves))):
        leaf = order[active, turn]
        bound = bounds[active, leaf]
        open_ = (bound >= least[active]) & (bound > -np.inf)
        active, leaf = active[open_], leaf[open_]
        if not len(active):
            break
        sort = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[sort])) + 1
        for part in np.split(sort, cuts):
            inside = tree.leaves[leaf[part[0]]]
            asking = active[part]
            scores = queries[asking] @ vectors[inside].T
            scores[own[asking][:, None] == rows[inside]] = -np.inf
            better = (scores >= least[asking][:, None]).any(1)
            asking, scores = asking[better], scores[better]
            if not len(asking):
                continue
            every = np.concatenate([best[asking], scores], 1)
            names = np.concatenate([found[asking], np.broadcast_to(ids[inside], scores.shape)], 1)
            top = np.lexsort((names, -every), axis=1)[:, :k]
            best[asking] = np.take_along_axis(every, top, 1)
            found[asking] = np.take_along_axis(names, top, 1)
            least[asking] = np.maximum(least[asking], best[asking, -1])
    return best, found


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, id, score``: for each query row its k greatest inner products, ties to the smaller id.

    vectors has an id (bigint) and a vector (array<double>) of one length throughout;
    is_query is a SQL condition that marks the query rows. A query's own row is no candidate
    for it, repeated rows and rows that share an id are. With fewer other rows than k all are
    returned. Rows take no part whose id or vector is null or whose vector holds a null, NaN
    or infinity. Scores are double sums, exact for whole numbers up to 2^53. An empty table
    gives an empty table.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "vectors")
    clean = vectors.select(
        F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    ).filter("id is not null and vector is not null and size(vector) > 0").filter(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    clean.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD) or 1, -(-asking // QUERIES) or 1
    # Every block of queries meets every shard once.
    shard = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    stored = rows.select("id", "row", "vector", shard, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = spark.read.parquet(path).filter("asks").select("id", "row", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    kind = "query_id bigint, query_row bigint, id bigint, score double"

    def visit(leaves: int | None):
        def run(mine: pa.Table, asked: pa.Table) -> pa.Table:
            if not mine.num_rows or not asked.num_rows:
                return pa.table({n: pa.array([], t) for n, t in zip(("query_id", "query_row", "id", "score"), (pa.int64(),) * 3 + (pa.float64(),), strict=True)})
            least = asked.column("least").to_numpy() if "least" in asked.column_names else np.full(asked.num_rows, -np.inf)
            ids, own = asked.column("id").to_numpy(), asked.column("row").to_numpy()
            best, found = search(_matrix(mine), mine.column("id").to_numpy(), mine.column("row").to_numpy(), _matrix(asked), own, least, k, leaves)
            q, place = np.nonzero(best > -np.inf)
            return pa.table({"query_id": ids[q], "query_row": own[q], "id": found[q, place], "score": best[q, place]})

        return run

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    if shards > 1:
        probes = stored.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(visit(1), kind)
        known = best(probes).filter(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").alias("least"))
        queries = queries.join(known, "row", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = stored.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(visit(None), kind)
    return best(found).select("query_id", "rank", "id", "score")


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
