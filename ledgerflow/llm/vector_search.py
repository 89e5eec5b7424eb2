"""Exact top-k search by inner product with a KD-tree per shard.

The vectors are dealt into shards of bounded size. Each shard's tree splits its vectors at the median of the
widest dimension and keeps the tight bounding box of every node. A box bounds the inner product of a query
with anything in it, so nodes are visited best bound first, until no bound reaches the k-th score so far.
A query first searches the shard it lives in; the k-th score found there goes along to the other shards,
where most of the tree then is out of reach from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

SHARD_ROWS, QUERY_ROWS = 16_384, 4_096
LEAF_ROWS = 256
HITS = "query_id bigint, vec_id bigint, score bigint"
LIMIT = np.iinfo(np.int64)


class Tree:
    """KD-tree over integer vectors. ``dtype`` float64 is exact while inner products stay below 2**53."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray | None] = []
        low, high = [], []
        work = [(np.arange(len(ids)), -1, 0)]
        while work:
            rows, parent, side = work.pop()
            own = vectors[rows]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            node = len(self.rows)
            self.rows.append(None)
            self.children.append(None)
            if parent >= 0:
                pair = self.children[parent] or (0, 0)
                self.children[parent] = (node, pair[1]) if side == 0 else (pair[0], node)
            if len(rows) <= LEAF_ROWS:
                self.rows[node] = rows
                continue
            axis = int(np.argmax(high[-1] - low[-1]))
            order = np.argpartition(own[:, axis], len(rows) // 2)
            work += [(rows[order[:len(rows) // 2]], node, 0), (rows[order[len(rows) // 2:]], node, 1)]
        self.ids, self.vectors = ids, vectors
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and node, the largest inner product that anything in the node's box could have."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The best ``k`` (score, id) that reach ``floor``, without the query's own id; ties go to smaller ids."""
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < floor:
                break
            rows = self.rows[node]
            if rows is None:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            scores = self.vectors[rows] @ query
            near = np.flatnonzero((scores >= floor) & (self.ids[rows] != query_id))
            if len(near) > 4 * k:
                near = near[np.lexsort((self.ids[rows[near]], -scores[near]))[:k]]
            best = sorted(best + [(int(scores[i]), int(self.ids[rows[i]])) for i in near], key=lambda hit: (-hit[0], hit[1]))[:k]
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Hits of a block of queries (``vec_id, vector, floor``) among one shard (``vec_id, vector``)."""
    found = []
    if len(vectors) and len(queries):
        matrix, asked = np.array(vectors.vector.tolist(), dtype=float), np.array(queries.vector.tolist(), dtype=float)
        if np.abs(matrix).max(initial=1) * np.abs(asked).max(initial=1) * max(matrix.shape[1], 1) >= 2 ** 53:
            matrix, asked = (np.array(v.vector.tolist(), dtype=object).reshape(len(v), -1) for v in (vectors, queries))
        tree = Tree(vectors.vec_id.to_numpy(), matrix) if matrix.shape[1] else None
        floors = queries.floor.fillna(-np.inf)
        bounds = tree.bounds(asked) if tree else None
        for i, (query_id, floor) in enumerate(zip(queries.vec_id, floors)):
            hits = tree.search(query_id, asked[i], bounds[i], k, floor) if tree else [
                (0, x) for x in sorted(vectors.vec_id[vectors.vec_id != query_id])[:k]]
            found += [(query_id, other, min(max(score, LIMIT.min), LIMIT.max)) for score, other in hits]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query, ties to smaller ids.

    Components become ``floor(scale * x)`` and the score is the integer inner product. Queries are the rows
    for which ``is_query`` (over ``vec_id``) holds. Vectors that are NULL or hold NULL or non-finite
    components, and rows without an id, take no part; vectors of different length never meet. A repeated
    row counts as often as it occurs among the hits and once as a query. With fewer than ``k`` others all
    are returned.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    clean = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    shards = max(1, -(-clean.count() // shard_rows))
    vectors = materialize(clean.select(
        F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
        F.coalesce(is_query, F.lit(False)).alias("asks")))

    def at_home(rows: pd.DataFrame) -> pd.DataFrame:
        return search_block(rows, rows[rows.asks].drop_duplicates("vec_id").assign(floor=np.nan), k)

    hits = vectors.groupBy("length", "shard").applyInPandas(at_home, HITS)
    if shards > 1:
        hits = materialize(hits)
        floors = hits.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
        queries = vectors.where("asks").dropDuplicates(["vec_id"]).join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        blocks = max(1, -(-queries.count() // QUERY_ROWS))
        block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
        asked = (queries.withColumn("block", block).withColumn("home", F.col("shard"))
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
                 .select("length", "shard", "block", "vec_id", "vector", "floor"))
        offered = vectors.select("length", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector")
        keys = ["length", "shard", "block"]
        asked = asked.toDF(*asked.columns)  # columns of its own: both sides stem from the same table
        away = offered.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(lambda v, q: search_block(v, q, k), HITS)
        hits = hits.union(away)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
