"""Marts: golden rows on a hand-built edge case and equality with the check SQL."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import marts
from cartwheel.sources.store import SnapshotStore, TableCheckError
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def edge(spark):
    users = spark.createDataFrame([
        (1, "Ada", "Stone"), (2, "Ben", "Reed"), (3, "Ada", "Stone"), (4, "Cy", None), (5, "Di", "Lane"),
        (1, "Ada", "Stone"),  # exact repeat
    ], "user_id bigint, first_name string, last_name string")
    categories = spark.createDataFrame([
        (1, "books", None), (2, "games", 1), (3, "books", 3), (4, "tools", 99),
    ], "category_id int, name string, parent_category_id int")
    products = spark.createDataFrame([
        (1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 77), (7, 4),
    ], "product_id bigint, category_id int")
    orders = spark.createDataFrame([
        (1, 1, D("100.10"), "Completed"), (2, 1, D("50.25"), "Cancelled"), (3, 2, D("20.00"), "Pending"),
        (4, 3, D("499.99"), "Completed"), (5, 5, None, None), (6, 1, D("10.00"), "Completed"),
        (7, 42, D("5.00"), "Completed"),  # unknown user
    ], "order_id bigint, user_id bigint, total_amount decimal(10,2), status string")
    lines = spark.createDataFrame([
        (1, 1, 1, 2, D("10.00"), D("20.00")), (2, 1, 2, 1, D("15.50"), D("15.50")),
        (3, 1, 3, 3, D("20.00"), D("60.00")), (4, 2, 1, 1, D("11.00"), D("11.00")),
        (5, 3, 5, 4, D("10.00"), D("40.00")), (6, 3, 6, 1, D("30.00"), D("30.00")),
        (7, 4, 4, 10, D("99.99"), D("999.90")), (8, 4, 4, 1, D("10.01"), D("10.01")),
        (8, 4, 4, 1, D("10.01"), D("10.01")),  # exact repeat
        (9, 99, 1, 1, D("10.00"), D("10.00")),  # order 99 does not exist
    ], "order_detail_id bigint, order_id bigint, product_id bigint, quantity int, "
       "price_per_unit decimal(10,2), total_price decimal(10,2)")
    return dict(users=users, categories=categories, products=products, orders=orders, lines=lines)


def test_sales_by_category_edge(edge):
    got = marts.sales_by_category(edge["lines"], edge["orders"], edge["products"], edge["categories"])
    assert sorted(map(tuple, got.collect())) == [
        (1, "books", D("46.50"), 4, 2),
        (2, "games", D("60.00"), 3, 1),
        (3, "books", D("1009.91"), 11, 1),
    ]


def test_user_activity_edge(edge):
    got = marts.user_activity(edge["users"], edge["orders"])
    assert sorted(map(tuple, got.collect())) == [
        (1, "Ada", "Stone", 3, D("160.35")),
        (2, "Ben", "Reed", 1, D("20.00")),
        (3, "Ada", "Stone", 1, D("499.99")),
        (4, "Cy", None, 0, None),
        (5, "Di", "Lane", 1, None),
    ]


def test_user_activity_by_status_edge(edge):
    got = marts.user_activity_by_status(edge["users"], edge["orders"])
    rows = sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3] or ""))
    assert rows == [
        (1, "Ada", "Stone", "Cancelled", 1, D("50.25")),
        (1, "Ada", "Stone", "Completed", 2, D("110.10")),
        (2, "Ben", "Reed", "Pending", 1, D("20.00")),
        (3, "Ada", "Stone", "Completed", 1, D("499.99")),
        (4, "Cy", None, None, 0, None),
        (5, "Di", "Lane", None, 1, None),
    ]


def test_empty_inputs(edge, spark):
    no_orders = edge["orders"].limit(0)
    ua = marts.user_activity(edge["users"], no_orders).collect()
    assert len(ua) == 5 and all(r.total_orders == 0 and r.total_spent is None for r in ua)
    assert marts.sales_by_category(edge["lines"].limit(0), edge["orders"], edge["products"],
                                   edge["categories"]).count() == 0


def test_user_spend_overflow_raises(edge, spark):
    big = spark.createDataFrame([(10, 1, D("60000000.00"), "Completed"), (11, 1, D("60000000.00"), "Completed")],
                                edge["orders"].schema)
    narrow = marts.user_activity(edge["users"], big).select(F.col("total_spent").cast("decimal(10,2)"))
    with pytest.raises(Exception):
        narrow.collect()


def test_marts_match_check_sql(spark, sf_dir):
    assert_same_rows(marts.sales_by_category_report(spark, sf_dir), marts.SALES_BY_CATEGORY_SQL, sf_dir)
    assert_same_rows(marts.category_sales_summary_report(spark, sf_dir), marts.CATEGORY_SALES_SUMMARY_SQL, sf_dir)
    assert_same_rows(marts.user_activity_by_status_report(spark, sf_dir), marts.USER_ACTIVITY_BY_STATUS_SQL, sf_dir)


def test_stored_marts_replace_and_rerun(spark, sf_dir, scratch):
    first = marts.sales_by_category_mart(spark, sf_dir, scratch).collect()
    again = marts.sales_by_category_mart(spark, sf_dir, scratch).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert_same_rows(marts.user_activity_mart(spark, sf_dir, scratch), marts.USER_ACTIVITY_SQL, sf_dir)
    assert_same_rows(marts.user_activity_mart(spark, sf_dir, scratch), marts.USER_ACTIVITY_SQL, sf_dir)


def test_append_rerun(spark, small_dir, scratch):
    rows = {r.table_name: r for r in marts.mart_append_rerun(spark, small_dir, scratch).collect()}
    ua, sc = rows["user_activity"], rows["sales_by_category"]
    assert ua.rows_after_second == 2 * ua.rows_after_first and ua.second_status == "ok"
    assert sc.rows_after_second == sc.rows_after_first and sc.second_status == "failed"
    store = SnapshotStore(spark, scratch)
    assert store.row_count("sales_by_category") == sc.rows_after_first


def test_keyed_append_refused_before_write(spark, scratch):
    from cartwheel.schemas import SALES_BY_CATEGORY
    store = SnapshotStore(spark, scratch)
    df = spark.createDataFrame([(1, "a", D("1.00"), 1, 1)], SALES_BY_CATEGORY.schema)
    marts.materialize_mart(df, store, SALES_BY_CATEGORY, mode="append")
    with pytest.raises(TableCheckError):
        marts.materialize_mart(df, store, SALES_BY_CATEGORY, mode="append")
    assert store.row_count("sales_by_category") == 1


def test_store_compaction_keeps_rows(spark, scratch):
    store = SnapshotStore(spark, scratch)
    df = spark.range(5).withColumnRenamed("id", "k")
    store.replace("t", df)
    store.append("t", df)
    store.append("t", df)
    assert len(store.segments("t")) == 3
    store.compact("t")
    assert len(store.segments("t")) == 1 and store.row_count("t") == 15
