"""Exact top-k search by inner product with two cover trees.

Queries and candidates meet in blocks.  In each block both sides are indexed
as cover trees: a node is a centre, the radius that covers its vectors, and
children of about half that radius.  A pair of nodes bounds all inner products
between its vectors, and goes unseen when the bound is below the worst k-th
score of its queries.  The blocks' best candidates are then ranked together.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.sources.tables import table

#: Vectors in a block of queries, in one of candidates, and in a leaf.
_QUERIES, _CANDIDATES, _LEAF = 1024, 4096, 48


class CoverTree:
    """``centre``, covering ``radius`` and ``rows`` of vectors; inner nodes have ``children``."""

    __slots__ = ("centre", "radius", "norm", "rows", "children")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows, self.children = rows, []
        own = vectors[rows]
        self.centre = own.mean(axis=0)
        distance = np.sqrt(((own - self.centre) ** 2).sum(axis=1))
        self.radius, self.norm = float(distance.max()), float(np.sqrt((self.centre ** 2).sum()))
        if len(rows) <= _LEAF or self.radius == 0:
            return
        # Cover the vectors with balls around far-apart ones until half the radius suffices.
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        seed = int(distance.argmax())
        for k in range(16):
            away = np.sqrt(((own - own[seed]) ** 2).sum(axis=1))
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], k
            seed = int(nearest.argmax())
            if k and nearest[seed] <= self.radius / 2:
                break
        self.children = [CoverTree(vectors, rows[owner == k]) for k in np.unique(owner)]


def _most(query: CoverTree, node: CoverTree) -> float:
    """No inner product between the two nodes' vectors is larger."""
    most = float(query.centre @ node.centre) + query.radius * node.norm + node.radius * (query.norm + query.radius)
    return most + 1e-9 * (abs(most) + (query.norm + query.radius) * (node.norm + node.radius))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors for each query, -inf where there are fewer.

    Equal scores go to the smaller id, and a vector with a query's own id is none of its results.
    """
    scores, best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(vectors):
        return scores, best
    turn = count()
    start = CoverTree(queries, np.arange(len(queries))), CoverTree(vectors, np.arange(len(vectors)))
    # The most promising pairs go first, so that the k-th scores rise early.
    open_ = [(-_most(*start), next(turn), *start)]
    while open_:
        bound, _, q, node = heapq.heappop(open_)
        if -bound < scores[q.rows, -1].min():
            continue
        if not q.children and not node.children:
            found = queries[q.rows] @ vectors[node.rows].T
            found[query_ids[q.rows][:, None] == ids[node.rows]] = -np.inf
            every = np.concatenate([scores[q.rows], found], axis=1)
            names = np.concatenate([best[q.rows], np.broadcast_to(ids[node.rows], found.shape)], axis=1)
            order = np.lexsort((names, -every), axis=1)[:, :k]
            scores[q.rows], best[q.rows] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
            continue
        down = node.children and (not q.children or node.radius >= q.radius)
        for child in node.children if down else q.children:
            pair = (q, child) if down else (child, node)
            most = _most(*pair)
            if most >= scores[pair[0].rows, -1].min():
                heapq.heappush(open_, (-most, next(turn), *pair))
    return scores, best


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` and ``vectors`` without rows that repeat another one."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    rows = np.column_stack([ids, np.ascontiguousarray(vectors).view(np.int64)])
    first = np.unique(rows, axis=0, return_index=True)[1]
    return ids[first], vectors[first]


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: floor(scale * x) of each component; without vectors that hold a null or a non-finite one."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole) \
        .select(F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` candidates with the highest inner products.

    Both sides have ``vec_id`` and ``v``, whole numbers as doubles, whose
    products are exact while they stay below 2^53.  Missing components of a
    shorter vector count as 0.  Rows that repeat another one on their side count
    once.  Queries with equal ids must be equal; one with no other candidate has
    no rows.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    blocks = [-(-n_queries // _QUERIES) or 1, -(-n_candidates // _CANDIDATES) or 1]
    place = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asks = queries.select(place(blocks[0]).alias("q"), every(blocks[1]).alias("c"), F.lit(True).alias("asks"), "vec_id", "v")
    offers = candidates.select(every(blocks[0]).alias("q"), place(blocks[1]).alias("c"), F.lit(False).alias("asks"), "vec_id", "v")

    def search(rows: pa.Table) -> pa.Table:
        lists = rows.column("v").combine_chunks()
        cuts, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        sizes = np.diff(cuts)
        dense = np.zeros((len(sizes), sizes.max()))
        dense[np.repeat(np.arange(len(sizes)), sizes), np.arange(cuts[-1] - cuts[0]) - np.repeat(cuts[:-1] - cuts[0], sizes)] = \
            values[cuts[0]:cuts[-1]]
        asks, ids = np.asarray(rows.column("asks")), rows.column("vec_id").to_numpy()
        # Equal rows have one place, so they meet in this block.
        (query_ids, queries), (ids, vectors) = _distinct(ids[asks], dense[asks]), _distinct(ids[~asks], dense[~asks])
        scores, best = search_block(queries, query_ids, vectors, ids, k)
        row, column = np.nonzero(np.isfinite(scores))
        return pa.table({"query_id": query_ids[row], "vec_id": best[row, column], "score": scores[row, column].astype(np.int64)})

    found = asks.unionByName(offers).groupBy("q", "c").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth one."""
    vectors = whole_numbers(table(spark, data_dir, "embeddings"))
    return nearest(vectors.where("vec_id % 50 = 0"), vectors)
