"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt evenly to shards of bounded size. A task builds a KD-tree over its shard by
median splits, with the tight bounding box of every node, and answers a block of queries:
nodes are visited best first by the largest inner product their box allows, and the search
ends when no box can reach the k-th best score any more. Every query is first answered in the
shard it belongs to; the k-th score found there goes along to all other shards, so that most
of their boxes can be ruled out where the vectors form clusters.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campaignkit.llm.frames import read, saved

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Median splits over integer vectors; node 0 is the root."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.low, self.high, self.children, self.leaves = [], [], [], {}
        self._add(ids, points, leaf_rows)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> int:
        node = len(self.low)
        low, high = points.min(axis=0), points.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.children.append(())
        if len(ids) <= leaf_rows:
            self.leaves[node] = ids, points
        else:
            half = len(ids) // 2
            order = np.argpartition(points[:, np.argmax(high - low)], half)
            self.children[node] = tuple(self._add(ids[part], points[part], leaf_rows) for part in (order[:half], order[half:]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product of every query with any point in the box of every node."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` best ``(score, id)`` with a score of at least ``floor``, ties to smaller ids."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= floor:
            node = heapq.heappop(queue)[1]
            for child in self.children[node]:
                if bounds[child] >= floor:
                    heapq.heappush(queue, (-bounds[child], child))
            if node in self.leaves:
                ids, points = self.leaves[node]
                scores = points @ query
                able = (scores >= floor) & (ids != query_id)
                if able.any():
                    scores, ids = np.concatenate([[s for s, _ in best], scores[able]]), np.concatenate([[i for _, i in best], ids[able]])
                    order = np.lexsort((ids, -scores))[:k]
                    best = [(int(scores[i]), int(ids[i])) for i in order]
                    if len(best) == k:
                        floor = max(floor, best[-1][0])
        return best


def _search_shard(k: int):
    """Answers the queries of one (shard, block) group from the vectors beside them."""

    def run(table: pa.Table) -> pa.Table:
        is_query = np.array(table.column("is_query").combine_chunks())
        ids = table.column("id").to_numpy()
        points = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        rows: list[tuple[int, int, int]] = []
        if is_query.any() and not is_query.all():
            # Doubles multiply faster and are exact while no sum can pass 2 ** 53.
            if points.shape[1] * float(np.abs(points).max(initial=0)) ** 2 < 2**53:
                points = points.astype(np.float64)
            tree = KDTree(ids[~is_query], points[~is_query])
            queries, floors = points[is_query], table.column("floor").to_numpy()[is_query]
            bounds = tree.bounds(queries)
            for n, query_id in enumerate(ids[is_query].tolist()):
                rows += [(query_id, i, s) for s, i in tree.search(query_id, queries[n], bounds[n], k, floors[n])]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.table({n: pa.array(list(c), pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    return run


def _answer(vectors: DataFrame, queries: DataFrame, blocks: int, k: int) -> DataFrame:
    """Search ``queries (id, vector, dims, shard, block, floor)`` in the vectors of their shard."""
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    held = vectors.select("id", "vector", "dims", "shard", everywhere, F.lit(None).cast("double").alias("floor"), F.lit(False).alias("is_query"))
    asked = queries.select("id", "vector", "dims", "shard", "block", "floor", F.lit(True).alias("is_query"))
    return held.unionByName(asked).groupBy("dims", "shard", "block").applyInArrow(_search_shard(k), FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product for every query.

    ``vectors`` has ``id`` and ``vector`` (whole numbers, no nulls); ``is_query`` chooses the
    queries among them. A query is compared with every row of another id whose vector is as
    long as its own. Ties go to the smaller id, ranks start at 1, and a query id that is
    repeated is answered once, for its smallest vector.
    """
    sized = saved(vectors.select("id", "vector", F.size("vector").alias("dims"), is_query.alias("asks")).where("dims > 0"))
    rows = sized.count()
    shards = -(-max(rows, 1) // shard_rows)
    placed = sized.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = placed.where("asks").groupBy("id").agg(F.min(F.struct("vector", "dims", "shard")).alias("q")).select("id", "q.*")
    queries = saved(queries)
    blocks = -(-max(queries.count(), 1) // block_queries)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(blocks)).cast("int"))

    lowest = F.lit(float("-inf"))
    home = saved(_answer(placed, queries.withColumn("floor", lowest), blocks, k))
    # The k-th score of the home shard, where it has k rows to offer.
    reached = _ranked(home, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    away = (
        queries.join(reached, "id", "left")
        .select("id", "vector", "dims", "block", F.coalesce("floor", lowest).alias("floor"), F.explode(others).alias("shard"))
    )
    found = home.unionByName(_answer(placed, away, blocks, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``id, vector``: every component times ``scale``, rounded down to a whole number.

    Rows without an id, and vectors that are null or hold a null or non-finite component, are
    left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
    return embeddings.where(valid).select(F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def nearest_vectors_report(spark: SparkSession, root: str) -> DataFrame:
    """The 5 rows nearest to every embedding whose id is divisible by 50, among all embeddings."""
    return top_k(whole_vectors(read(spark, root, "embeddings")), F.col("id") % 50 == 0)
