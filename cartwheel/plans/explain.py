"""Explaining a change in sales by the few groups of orders behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import marts
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.tables import read_sources

DIMENSIONS = ("category_id", "month", "status")
_GROUP = ("step int, category_id int, month int, status string, fixed array<string>, old_sales decimal(20,2), "
          "new_sales decimal(20,2), change decimal(20,2), share double")


def yearly_sales(order_details: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """``category_id, month, status, old_sales, new_sales``: the last year with orders, and the year before."""
    dated = orders.filter("order_date is not null").select("order_id", "status", F.year("order_date").alias("_year"),
                                                           F.month("order_date").alias("month"))
    last = dated.agg(F.max("_year")).first()[0] or 0
    lines = marts.counted_lines(order_details, orders, products, categories).join(
        dated.filter(F.col("_year") >= last - 1), "order_id")

    def sales(year: int):
        return F.coalesce(F.sum(F.when(F.col("_year") == year, F.col("total_price"))), F.lit(0)).cast("decimal(20,2)")

    return lines.groupBy(*DIMENSIONS).agg(sales(last - 1).alias("old_sales"), sales(last).alias("new_sales"))


def explain_change(cells: DataFrame, groups: int = 5) -> DataFrame:
    """Up to ``groups`` groups of category, month and status that account for a change in sales.

    ``cells`` has one row per combination, with ``old_sales`` and ``new_sales``.
    Every step looks at all groups that fix one, two or three of the dimensions
    and takes the one with the largest change, weighed by how far its own cells
    agree on the direction; its cells are then settled, so no sale explains two groups.

    ``fixed`` names the dimensions that define a group; the others are NULL and
    stand for every value. ``share`` is the group's part of the whole change,
    NULL if that is zero. The search works on the table of combinations, whose
    size does not depend on the number of sales.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    left = cells.withColumn("_change", F.col("new_sales") - F.col("old_sales")).checkpoint()
    whole = left.agg(F.sum("_change")).first()[0]
    found = []
    for step in range(1, groups + 1):
        change, moved = F.sum("_change"), F.sum(F.abs("_change"))
        best = (left.cube(*DIMENSIONS)
                .agg(F.array_compact(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])).alias("fixed"),
                     F.sum("old_sales").alias("old_sales"), F.sum("new_sales").alias("new_sales"), change.alias("change"),
                     F.try_divide(F.pow(change.cast("double"), 2), moved.cast("double")).alias("_weight"))
                .filter((F.size("fixed") > 0) & (F.col("change") != 0))
                .orderBy(F.desc("_weight"), F.size("fixed"), *DIMENSIONS).first())
        if best is None:
            break
        found.append((step, best.category_id, best.month, best.status, best.fixed, best.old_sales, best.new_sales,
                      best.change, float(best.change / whole) if whole else None))
        inside = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.lit(best[d])) for d in best.fixed])
        left = left.filter(~inside)
    return spark.createDataFrame(found, _GROUP)


def sales_change_explained(spark: SparkSession, source_dir: str) -> DataFrame:
    """The groups behind the change in sales from the year before to the last one."""
    t = read_sources(spark, source_dir)
    return explain_change(yearly_sales(t["order_details"], t["orders"], t["products"], t["product_categories"]))
