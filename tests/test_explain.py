"""The explanation of a change in sales, on made-up figures with known causes."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.plans import explain, marts
from cartwheel.sources.tables import read_sources


def test_planted_causes_are_found(spark):
    rng = random.Random(3)
    rows = []
    for category in range(1, 9):
        for month in range(1, 13):
            for status in ("Completed", "Pending", None):
                old = rng.randrange(900, 1100)
                new = old + rng.randrange(-20, 21)
                new += 700 * (category == 3) - 600 * (month == 7 and status is None and category != 3)
                rows.append((category, month, status, Decimal(old), Decimal(new)))
    cells = spark.createDataFrame(rows, "category_id int, month int, status string, old_sales decimal(20,2), "
                                        "new_sales decimal(20,2)")
    first, second, *others = explain.explain_change(cells).collect()
    assert (first.category_id, first.fixed) == (3, ["category_id"])
    assert (second.month, second.status, second.fixed) == (7, None, ["month", "status"])
    assert second.new_sales - second.old_sales == second.change < -4000
    assert all(abs(r.change) < 500 for r in others)
    assert explain.explain_change(cells.limit(0)).count() == 0


def test_yearly_sales_add_up_to_the_mart(spark, sf_dir):
    t = read_sources(spark, sf_dir)
    tables = t["order_details"], t["orders"].filter("order_date is not null"), t["products"], t["product_categories"]
    both = explain.yearly_sales(*tables).agg(F.sum("old_sales") + F.sum("new_sales")).first()[0]
    assert both == marts.sales_by_category(*tables).agg(F.sum("total_sales")).first()[0]
