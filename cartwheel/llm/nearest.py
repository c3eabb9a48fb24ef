"""Approximate nearest neighbours with vantage-point trees.

The vectors are dealt into shards, each indexed by a vantage-point tree. A
subtree is skipped when the triangle inequality puts it beyond the neighbours
found so far, times a factor: below one more subtrees are skipped, at one the
search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import read_table

# Vectors of one tree, and queries searched in it at a time.
SHARD_ROWS = 8192
LEAF = 128


@dataclass
class Node:
    """A vantage point with its nearer and farther half, or a leaf of points."""

    points: np.ndarray
    halves: tuple[tuple[Node, float, float], ...] = ()


def build_tree(x: np.ndarray, points: np.ndarray) -> Node:
    if len(points) <= LEAF:
        return Node(points)
    vantage, rest = points[:1], points[1:]
    distance = np.linalg.norm(x[rest] - x[vantage], axis=1)
    order = np.argsort(distance, kind="stable")
    half = len(order) // 2
    return Node(vantage, tuple((build_tree(x, rest[part]), distance[part[0]], distance[part[-1]])
                               for part in (order[:half], order[half:])))


class Search:
    """The nearest points of many queries at once."""

    def __init__(self, x: np.ndarray, queries: np.ndarray, k: int, factor: float) -> None:
        self.x, self.queries, self.factor = x, queries, factor
        self.distance = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        cosine = self.queries[active] @ self.x[node.points].T
        distance = np.sqrt(np.maximum(0, 2 - 2 * cosine))
        k = self.distance.shape[1]
        together = np.hstack([self.distance[active], distance])
        ids = np.hstack([self.found[active], np.broadcast_to(node.points, distance.shape)])
        best = np.argpartition(together, k - 1, axis=1)[:, :k]
        self.distance[active] = np.take_along_axis(together, best, 1)
        self.found[active] = np.take_along_axis(ids, best, 1)
        if not node.halves:
            return
        to_vantage = distance[:, 0]
        nearer = to_vantage <= (node.halves[0][2] + node.halves[1][1]) / 2
        for side, order in ((nearer, node.halves), (~nearer, node.halves[::-1])):
            queries, away = active[side], to_vantage[side]
            for child, low, high in order:
                bound = np.maximum(low - away, away - high)
                reach = self.factor * self.distance[queries].max(axis=1)
                self.visit(child, queries[bound <= reach + 1e-9])


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, cosine) of each query's ``k`` best in one shard, itself left out.

    Equal vectors are searched once and stand for their smallest ids.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    starts = np.searchsorted(group.ravel()[by_group], np.arange(len(distinct) + 1))
    norms, query_norms = np.sqrt((distinct ** 2).sum(axis=1)), np.sqrt((queries ** 2).sum(axis=1))
    # A few more than k: the query itself, and near ties that rounding may order wrongly.
    search = Search(distinct / norms[:, None], queries / query_norms[:, None], k + 5, factor)
    search.visit(build_tree(search.x, np.random.default_rng(1).permutation(len(distinct))), np.arange(len(queries)))
    q, v, s = [], [], []
    for i, found in enumerate(search.found):
        found = found[found >= 0]
        score = (distinct[found] * queries[i]).sum(axis=1) / (norms[found] * query_norms[i])
        members = [ids[by_group[starts[g]:min(starts[g + 1], starts[g] + k + 1)]] for g in found]
        candidates = np.concatenate(members)
        scores = np.repeat(score, [len(m) for m in members])
        keep = candidates != query_ids[i]
        candidates, scores = candidates[keep], scores[keep]
        best = np.lexsort((candidates, -scores))[:k]
        q.append(np.full(len(best), query_ids[i]))
        v.append(candidates[best])
        s.append(scores[best])
    return np.concatenate(q), np.concatenate(v), np.concatenate(s)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 0.8) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest cosine to each query.

    Queries are the rows of ``vectors`` that meet ``is_query``; all other rows
    are their candidates. Rank 1 is the nearest; ties go to the smaller vec_id.
    ``factor`` trades recall for speed and is exact at 1.

    Null and zero vectors and those with a null or non-finite component take no
    part. Vectors of different lengths are never compared. Rows repeating a
    vec_id with another vector are separate candidates. A query with fewer than
    ``k`` candidates returns all of them.
    """
    usable = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query"))
              .filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                      & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("embedding", lambda x: x != 0))
              .withColumn("length", F.size("embedding")))
    rows, queries = usable.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-queries // SHARD_ROWS))

    def part(seed: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # Every block of queries meets every shard once; both are of bounded size.
    indexed = usable.withColumn("shard", part(1, shards)).withColumn("block", every(blocks))
    asked = usable.filter("query").withColumn("block", part(2, blocks)).withColumn("shard", every(shards))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        q, v, s = [], [], []
        if left.num_rows and right.num_rows:
            q, v, s = search_shard(left.column("vec_id").to_numpy(), _matrix(left),
                                   right.column("vec_id").to_numpy(), _matrix(right), k, factor)
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()),
                         "score": pa.array(s, pa.float64())})

    keys = ["length", "shard", "block"]
    best = (indexed.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
