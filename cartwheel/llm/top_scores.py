"""Exact top-k search by integer inner product, with MaxScore.

Each dimension and sign is a term, and its postings are the vectors with a
component of that sign. Only terms of the query's own signs can raise a score,
each by a known most. Terms whose mosts together stay below the scores found so
far are non-essential: vectors in no other postings cannot win, so only the
essential postings are traversed and the rest is probed for the vectors that
are still competitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import read_table

# Vectors with postings of their own, and queries sent to every task at a time.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096

# Non-essential terms probed between two looks at which vectors still compete.
_PROBED = 8

_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` in the fastest type that holds every sum of products with components up to ``largest``."""
    most = int(np.abs(x.astype(np.float64)).max(initial=0)) * largest * x.shape[1]
    return x.astype(np.float64 if most < 1 << 52 else np.int64 if most < 1 << 62 else object)


class Shard:
    """Postings of some vectors."""

    def __init__(self, ids: np.ndarray, x: np.ndarray) -> None:
        self.ids, self.x = ids, x
        self.high, self.low = x.max(axis=0), x.min(axis=0)
        self.postings = {(d, sign): np.flatnonzero(x[:, d] * sign > 0) for d in range(x.shape[1]) for sign in (1, -1)}

    def search(self, query: np.ndarray, own: int, k: int, found: tuple) -> tuple:
        """(scores, ids) of the ``k`` best of ``found`` and this shard, best first, without the id ``own``."""
        found = self._add(found, np.arange(min(len(self.ids), k + 1)), query, own, k)
        rows = np.arange(k + 1, len(self.ids))
        if len(found[0]) == k and len(rows):
            rows = self._competitive(query, found[0][-1] if found[0][-1] > _LEAST else -np.inf)
            rows = rows[rows > k]
        return self._add(found, rows, query, own, k)

    def _competitive(self, query: np.ndarray, threshold) -> np.ndarray:
        """Rows that may score ``threshold`` or more."""
        most = np.maximum(0, np.maximum(query * self.high, query * self.low))
        order = np.argsort(most, kind="stable")
        together = most[order].cumsum()
        optional = int(np.searchsorted(together, threshold)) if threshold > 0 else 0
        essential, rest = order[optional:], order[:optional]
        if threshold > 0:
            seen = np.zeros(len(self.ids), bool)
            for d in essential:
                seen[self.postings[int(d), 1 if query[d] > 0 else -1]] = True
            rows = np.flatnonzero(seen)
        else:
            rows = np.arange(len(self.ids))
        score = self.x[rows][:, essential] @ query[essential]
        while len(rest):
            alive = score + most[rest].sum() >= threshold
            rows, score = rows[alive], score[alive]
            probed, rest = rest[-_PROBED:], rest[:-_PROBED]
            score = score + self.x[np.ix_(rows, probed)] @ query[probed]
        return rows[score >= threshold]

    def _add(self, found: tuple, rows: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple:
        rows = rows[self.ids[rows] != own]
        scores = self.x[rows] @ query
        if scores.dtype == object:
            scores = np.clip(scores, _LEAST, _MOST)
        scores = np.concatenate([found[0], scores])
        ids = np.concatenate([found[1], self.ids[rows]])
        best = np.lexsort((ids, -scores))[:k]
        return scores[best], ids[best]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    largest = int(np.abs(queries.astype(np.float64)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)

        def look(rows: list[pa.RecordBatch]) -> None:
            x = _exact(np.concatenate([_matrix(b.column("vector")) for b in rows]), largest)
            shard = Shard(np.concatenate([b.column("vec_id").to_numpy() for b in rows]), x)
            asked = queries.astype(x.dtype)
            for i, own in enumerate(query_ids):
                found[i] = shard.search(asked[i], own, k, found[i])

        held: list[pa.RecordBatch] = []
        for b in batches:
            for start in range(0, b.num_rows, SHARD_ROWS):
                held.append(b.slice(start, SHARD_ROWS))
                if sum(h.num_rows for h in held) >= SHARD_ROWS:
                    look(held)
                    held = []
        if held:
            look(held)
        for i, (scores, ids) in enumerate(found):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_ids[i])), pa.array(ids),
                                                  pa.array([int(s) for s in scores], pa.int64())],
                                                 names=["query_id", "vec_id", "score"])

    return run


def highest_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                   block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query.

    Every component x counts as floor(``scale`` * x), so scores are whole
    numbers and exact. Queries are the rows that meet ``is_query``; every row
    but those with the query's own id is a candidate. Rank 1 is the highest
    score; ties go to the smaller vec_id.

    Null ids, null vectors and those with a null or non-finite component take no
    part. Vectors of different lengths are never compared. If several vectors
    share a query's id, the smallest asks. A query with fewer than ``k``
    candidates returns all of them. Scores beyond 64 bits count as the largest
    or smallest 64-bit number.

    Queries go to the tasks in blocks of at most ``block_queries``; each block
    reads the vectors once, where they lie.
    """
    whole = (vectors.withColumn("asks", is_query)
             .select(F.col("vec_id").cast("bigint").alias("vec_id"), "asks",
                     F.col("embedding").cast("array<double>").alias("x"))
             .filter(F.col("vec_id").isNotNull() & (F.size("x") > 0)
                     & F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
             .select("vec_id", "asks", F.size("x").alias("length"),
                     F.transform("x", lambda c: F.floor(c * scale)).alias("vector")))
    queries = whole.filter("asks").groupBy("vec_id").agg(F.min(F.struct("length", "vector")).alias("q"))
    sizes = queries.groupBy("q.length").count().collect()
    best = None
    for length, count in sizes:
        blocks = -(-count // block_queries)
        for block in range(blocks):
            part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block
            asked = queries.filter((F.col("q.length") == length) & part).select("vec_id", "q.vector").toArrow()
            if not asked.num_rows:
                continue
            run = _search(asked.column("vec_id").to_numpy(), _matrix(asked.column("vector").combine_chunks()), k)
            found = (whole.filter(F.col("length") == length).select("vec_id", "vector")
                     .mapInArrow(run, "query_id bigint, vec_id bigint, score bigint"))
            best = found if best is None else best.unionByName(found)
    if best is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_scores_of_every_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-scoring vectors for every hundredth one."""
    return highest_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
