"""Exact top-k search by inner product with KD-trees.

Vectors are dealt into shards of bounded size.  Each shard builds a tree by
median splits, with the tight bounding box of every node.  A box and a query
give an upper bound for the scores inside, so the tree is searched best bound
first and left as soon as no bound reaches the k-th best score so far.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_QUERIES, LEAF = 20_000, 4096, 256
EXACT = 2.0**53


class KDTree:
    """A tree over the rows of ``points``; node ``i`` has the children ``2 i`` and ``2 i + 1``."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        depth = max(ceil(len(points) / LEAF) - 1, 0).bit_length()
        self.leaves, width = 1 << depth, points.shape[1]
        self.low, self.high = np.zeros((2 * self.leaves, width)), np.zeros((2 * self.leaves, width))
        self.rows: dict[int, np.ndarray] = {}
        waiting = [(1, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            own = points[rows]
            self.low[node], self.high[node] = own.min(0), own.max(0)
            if node >= self.leaves:
                self.rows[node] = rows
                continue
            axis = int(np.argmax(self.high[node] - self.low[node]))
            order = np.argpartition(own[:, axis], len(rows) // 2)
            waiting += [(2 * node, rows[order[: len(rows) // 2]]), (2 * node + 1, rows[order[len(rows) // 2 :]])]
        self.points = {node: points[rows] for node, rows in self.rows.items()}
        self.ids = {node: ids[rows] for node, rows in self.rows.items()}

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """The greatest inner product that any point in each node's box could have."""
        return self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best points other than ``own``; ties go to the lesser id."""
        bounds = self.bounds(query)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        heap = [(-bounds[1], 1)]
        while heap:
            bound, node = heapq.heappop(heap)
            if len(scores) == k and -bound < scores[-1]:
                break
            if node < self.leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            found = self.points[node] @ query
            good = self.ids[node] != own
            if len(scores) == k:
                good &= found >= scores[-1]
            if good.any():
                ids, scores = np.append(ids, self.ids[node][good]), np.append(scores, found[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
        return scores, ids


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = column.combine_chunks().flatten().to_numpy().astype(float)
    return np.floor(scale * flat).reshape(len(column), -1)


def _search(k: int, scale: int):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(points) and len(queries):
            data, wanted = _matrix(points["vector"], scale), _matrix(queries["vector"], scale)
            if np.abs(data).max(initial=0) * np.abs(wanted).max(initial=0) * data.shape[1] >= EXACT:
                raise ValueError("vector components are too large for exact scores")
            tree = KDTree(data, points["vec_id"].to_numpy())
            for query_id, query in zip(queries["vec_id"].to_pylist(), wanted):
                scores, ids = tree.search(query, query_id, k)
                rows += [(query_id, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist())]
        names = ["query_id", "vec_id", "score"]
        return pa.table({n: pa.array([r[c] for r in rows], pa.int64()) for c, n in enumerate(names)})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  Components count as the
    whole number below ``scale`` times their value, so scores are exact; where
    they could exceed 53 bits, the search fails rather than round.  A query is
    compared with all vectors of its length but those with its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by ``vec_id``.  Vectors that are null or empty, have no id or
    hold a null or non-finite component take no part.  Of queries that repeat an
    id one is answered.  A query with fewer than ``k`` candidates returns them
    all.
    """
    whole = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("length")]
    points = vectors.where(whole).select(*columns, F.col("embedding").alias("vector"))
    asked = queries.where(whole).select(*columns, F.col("embedding").alias("vector"))
    asked = asked.groupBy("vec_id").agg(F.min(F.struct("length", "vector")).alias("q")).select("vec_id", "q.*")

    shards = ceil(vectors.count() / SHARD_ROWS) or 1
    blocks = ceil(queries.count() / BLOCK_QUERIES) or 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["length", "shard", "block"]
    left = points.withColumn("shard", own(shards)).withColumn("block", every(blocks)).groupBy(*key)
    right = asked.withColumn("block", own(blocks)).withColumn("shard", every(shards)).groupBy(*key)
    found = left.cogroup(right).applyInArrow(_search(k, scale), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
