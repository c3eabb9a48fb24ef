"""Mixing sources to target weights by fitting subset sums of document lengths.

Every source gets a word budget. Whole passes over a source use up most of it;
the rest is filled with single documents: how many of each length follows from
the source's length counts, first in proportion, then by a bounded knapsack that
closes the remaining gap. Which documents of a length are taken is decided by a
seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.corpus import read_table, space_words, stage, texts_of

# Gap in words that the knapsack closes exactly where the lengths allow it.
KNAPSACK_WORDS = 16_384

# The widest gap that it closes where documents are long against the budget.
LONGEST_KNAPSACK_WORDS = 4_194_304

# Equal-length documents of a source are ranked in this many hash ranges, so a
# length shared by a large part of the corpus is not ordered in one task.
HASH_RANGES = 65_536


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come close to ``budget``.

    Never exceeds a count or the budget. Lengths are taken in proportion as far
    as that meets the budget. Otherwise less and less is taken so, and the rest
    is free for the knapsack; up to ``LONGEST_KNAPSACK_WORDS`` that is the whole
    budget, and the result the best there is. Above, the documents that are long
    against the budget are also tried first.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(sizes), np.int64)
    budget = min(budget, total)
    # All sums are multiples of this.
    goal = budget - budget % int(np.gcd.reduce(sizes[counts > 0]))
    best, free = _fit(sizes, counts, budget, 0), min(budget, KNAPSACK_WORDS)
    while (best * sizes).sum() < goal:
        best = max(best, _fit(sizes, counts, budget, free), key=lambda take: int((take * sizes).sum()))
        if free == min(budget, LONGEST_KNAPSACK_WORDS):
            break
        free = min(free * 4, budget, LONGEST_KNAPSACK_WORDS)
    if (best * sizes).sum() < goal and budget > LONGEST_KNAPSACK_WORDS:
        take, left, long = np.zeros(len(sizes), np.int64), budget, sizes * 64 > budget
        for i in np.argsort(-sizes, kind="stable")[:int(long.sum())]:
            take[i] = min(int(counts[i]), left // int(sizes[i]))
            left -= int(take[i] * sizes[i])
        if long.any() and left:
            take[~long] = fit_lengths(sizes[~long], counts[~long], left)
        best = max(best, take, key=lambda take: int((take * sizes).sum()))
    return best


def _fit(sizes: np.ndarray, counts: np.ndarray, budget: int, free: int) -> np.ndarray:
    """Take all but ``free`` words of the budget in proportion, then close the gap by a bounded knapsack."""
    total, gap = int((sizes * counts).sum()), max(free, KNAPSACK_WORDS)
    take = np.array([int(c) * (budget - free) // total for c in counts], np.int64)
    left = budget - int((take * sizes).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= gap:
            break
        if sizes[i] > 0:
            more = min(int(counts[i] - take[i]), (left - gap) // int(sizes[i]))
            take[i] += more
            left -= more * int(sizes[i])
    # Bounded knapsack: counts are split into powers of two, and for every sum
    # the item that first reached it is kept, which is enough to walk back.
    reached = np.full(max(0, min(left, total)) + 1, -1, np.int64)
    reached[0] = 0
    items: list[tuple[int, int]] = [(0, 0)]
    for i in np.argsort(-sizes, kind="stable"):
        free, chunk = int(counts[i] - take[i]), 1
        while free and 0 < sizes[i] * min(chunk, free) < len(reached) and reached[-1] < 0:
            number = min(chunk, free)
            weight = number * int(sizes[i])
            new = (reached[weight:] < 0) & (reached[:-weight] >= 0)
            reached[weight:][new] = len(items)
            items.append((int(i), number))
            free, chunk = free - number, chunk * 2
    best = int(np.flatnonzero(reached >= 0)[-1])
    while best:
        i, number = items[reached[best]]
        take[i] += number
        best -= number * int(sizes[i])
    return take


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, repeat: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: words each source should give.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words. A target stops at ``repeat`` times its source's
    size and the excess goes to the others by weight. One row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    ranked = (totals.withColumn("number", number)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("number") - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(repeat)))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share))))
    # Sources reach their cap in order of cap per weight; ``rate`` is the words
    # per weight left for a source and all after it once those before are full.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rated = (ranked.withColumn("rate", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                               / F.sum("weight").over(after))
             .withColumn("full", F.col("cap") <= F.col("weight") * F.col("rate"))
             .withColumn("place", F.row_number().over(order)))
    settled = F.min(F.when(~F.col("full"), F.struct("place", "rate"))).over(everything)
    return (rated.withColumn("settled", settled)
            .select("source", "source_size", "number",
                    F.when(F.col("settled").isNull() | (F.col("place") < F.col("settled.place")), F.col("cap"))
                    .otherwise(F.col("weight") * F.col("settled.rate")).alias("target")))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id").cast(pa.int64()), b.column("key").cast(pa.int64()), b.column("source"),
             pa.array([len(space_words(t)) for t in texts_of(b)], pa.int64())],
            names=["doc_id", "key", "source", "size"])


def mixture(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeat: int = 2,
            seed: int = 1, key: str = "doc_id") -> DataFrame:
    """``doc_id, key, size, source_size, target, copies``: how often the mix takes each document.

    ``size`` is the number of words between ASCII white space (0 for null,
    empty and blank texts, which are never taken), ``target`` the word budget of
    the document's source (see ``source_targets``). A null source is a source of
    its own. ``copies`` is at most ``repeat``. Reruns with the same seed agree on
    any partitioning as long as doc_ids are unique; rows repeating a doc_id are
    separate documents. ``key`` is the whole-number column named so, by which
    callers with null or repeated doc_ids can tell rows apart. An empty table
    gives an empty result.
    """
    sized = stage(documents.select("doc_id", F.col(key).alias("key"), F.col("source").cast("string").alias("source"), "text")
                  .mapInArrow(_sizes, "doc_id bigint, key bigint, source string, size bigint"), "document-sizes")
    # One row for each length that occurs in a source.
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, share, repeat).withColumnRenamed("source", "of")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
        passes = min(repeat, int(target // total)) if total else 0
        group["passes"] = passes
        group["take"] = 0 if passes == repeat else fit_lengths(
            group["size"].to_numpy(), group.n.to_numpy(), min(total, round(target - passes * total)))
        return group[["number", "size", "source_size", "target", "passes", "take"]]

    fitted = (lengths.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .groupBy("number").applyInPandas(fit, "number int, size bigint, source_size bigint, target double, "
                                                    "passes int, take bigint"))
    fitted = (fitted.join(targets.select("number", "of"), "number").withColumnRenamed("size", "length")
              .drop("number").checkpoint())

    # The first ``take`` documents of a length in hash order: whole hash ranges, and a rank inside the last one.
    keyed = (sized.withColumn("h", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("range", F.pmod("h", F.lit(HASH_RANGES))))
    ranges = (keyed.groupBy("source", "size", "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("source", "size").orderBy("range")) - F.col("n"))
              .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("range").alias("r"), "before"))
    ranked = keyed.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "range").orderBy("h", "doc_id", "key")))
    placed = ranked.join(ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                         & (F.col("range") == F.col("r")))
    return (placed.join(fitted, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
            .select("doc_id", "key", "size", "source_size", "target",
                    F.when(F.col("size") == 0, 0)
                    .otherwise(F.col("passes") + (F.col("before") + F.col("rank") <= F.col("take")).cast("int"))
                    .alias("copies")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 3:1:2 mix of 1.5 times the corpus takes from every document."""
    return (mixture(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
