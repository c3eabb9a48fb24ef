"""Products bought together: exact pair counts and frequent sets of up to three.

A basket is the set of distinct products of one order.  Counting pairs means
looking at every pair of products inside each basket, so the work is pruned
before any pair is formed:

* ``top_pairs`` first finds a lower bound T on the count of the k-th best
  pair from the pairs among the most frequent products.  A pair seen in at
  least T baskets needs both products in at least T baskets, so only those
  products are paired over all baskets.  The result is exact.
* ``frequent_itemsets`` is Apriori: a set can only be frequent if all of its
  subsets are, so pairs are formed from frequent products only and triples
  from frequent pairs only.

Both run as joins on ``order_id`` and aggregations with map-side combining.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir


def baskets(order_details: DataFrame) -> DataFrame:
    """Distinct ``order_id, product_id`` pairs."""
    return order_details.select("order_id", "product_id").dropDuplicates()


def _pairs_in_baskets(b: DataFrame) -> DataFrame:
    x = b.select("order_id", F.col("product_id").alias("product_a"))
    y = b.select("order_id", F.col("product_id").alias("product_b"))
    return x.join(y, "order_id").filter(F.col("product_a") < F.col("product_b"))


def pair_counts(b: DataFrame) -> DataFrame:
    return _pairs_in_baskets(b).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def top_pairs(b: DataFrame, top: int = 100, seed_items: int | None = None) -> DataFrame:
    """The ``top`` pairs by number of baskets (ties: smaller ids first), exactly.

    The baskets are read three times, so they are checkpointed once to the
    shared checkpoint folder rather than deduplicated three times.
    """
    ensure_checkpoint_dir(b.sparkSession)
    b = b.checkpoint()
    item_counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    k = seed_items or max(2 * top, 50)
    seeds = item_counts.orderBy(F.col("_n").desc(), "product_id").limit(k).select("product_id")
    candidate = (pair_counts(b.join(seeds, "product_id", "left_semi"))
                 .orderBy(F.col("orders").desc()).limit(top).select("orders").collect())
    floor = candidate[-1]["orders"] if len(candidate) == top else 1
    eligible = item_counts.filter(F.col("_n") >= floor).select("product_id")
    counted = pair_counts(b.join(eligible, "product_id", "left_semi")).filter(F.col("orders") >= floor)
    best = counted.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(top)
    order = Window.orderBy(F.col("orders").desc(), "product_a", "product_b")  # at most ``top`` rows
    return best.select(F.row_number().over(order).cast("int").alias("rank"),
                       "product_a", "product_b", "orders")


def frequent_itemsets(b: DataFrame, min_support: str = "0.005") -> DataFrame:
    """Sets of 1 to 3 products in at least ``min_support`` of the baskets.

    Returns ``items`` (ascending product ids), ``orders`` and ``support``.
    ``min_support`` is a decimal string so the threshold is compared exactly.
    """
    frac = Fraction(min_support)
    ensure_checkpoint_dir(b.sparkSession)
    b = b.checkpoint()
    n = b.select("order_id").distinct().count()

    def frequent(col: str = "orders"):
        return F.col(col) * F.lit(frac.denominator) >= F.lit(n * frac.numerator)

    singles = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(frequent())
    b1 = b.join(singles.select("product_id"), "product_id", "left_semi").checkpoint()
    pairs = pair_counts(b1).filter(frequent())
    in_basket = _pairs_in_baskets(b1).join(pairs.select("product_a", "product_b"),
                                           ["product_a", "product_b"], "left_semi")
    x = in_basket.select("order_id", "product_a", F.col("product_b").alias("_b"))
    y = in_basket.select("order_id", "product_a", F.col("product_b").alias("_c"))
    triples = (x.join(y, ["order_id", "product_a"]).filter(F.col("_b") < F.col("_c"))
               .join(pairs.select(F.col("product_a").alias("_b"), F.col("product_b").alias("_c")),
                     ["_b", "_c"], "left_semi")
               .groupBy("product_a", "_b", "_c").agg(F.count(F.lit(1)).alias("orders"))
               .filter(frequent()))
    out = (singles.select(F.array("product_id").alias("items"), "orders")
           .unionByName(pairs.select(F.array("product_a", "product_b").alias("items"), "orders"))
           .unionByName(triples.select(F.array("product_a", "_b", "_c").alias("items"), "orders")))
    return out.select("items", F.col("orders").cast("bigint"),
                      (F.col("orders") / F.lit(float(n))).alias("support"))
