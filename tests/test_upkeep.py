"""Upkeep of stored tables: range comparison, corrected marts, order versions and merged accounts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import marts, upkeep
from cartwheel.plans.replication import ORDER_COLUMNS
from cartwheel.schemas import SALES_BY_CATEGORY
from cartwheel.sources.store import SnapshotStore
from cartwheel.sources.tables import read_replica_orders, read_source, read_sources
from tests.conftest import assert_same_rows, data_dir, normalise


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(upkeep.replica_range_differences, upkeep.REPLICA_RANGE_DIFFERENCES_SQL),
                                      (upkeep.merge_duplicate_users, upkeep.MERGE_DUPLICATE_USERS_SQL)],
                         ids=["ranges", "users"])
def test_job_matches_check_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_copying_the_differing_ranges_makes_both_tables_equal(spark, sf_dir):
    source, replica = read_source(spark, sf_dir, "orders"), read_replica_orders(spark, sf_dir)
    # An id below zero belongs to the range below zero.
    source = source.unionByName(source.limit(1).withColumn("order_id", F.lit(-1).cast("bigint")))
    ranges = upkeep.range_differences(source, replica, 1000).select("range_no").checkpoint()
    assert ranges.filter("range_no = -1").count() == 1
    number = F.floor(F.col("order_id") / 1000)
    kept = replica.withColumn("range_no", number).join(ranges, "range_no", "left_anti").select(*ORDER_COLUMNS)
    copied = source.withColumn("range_no", number).join(ranges, "range_no", "left_semi").select(*ORDER_COLUMNS)
    assert upkeep.range_differences(source, kept.unionByName(copied)).count() == 0


def test_order_versions(spark, sf_dir, scratch):
    store = SnapshotStore(spark, scratch)
    days = {dt.date(2026, 12, 31): read_replica_orders(spark, sf_dir), dt.date(2027, 1, 1): read_source(spark, sf_dir, "orders")}
    for day, orders in days.items():
        assert upkeep.record_orders(store, orders, day) > 0
        assert upkeep.record_orders(store, orders, day) == 0
    assert_same_rows(upkeep.order_versions(store), upkeep.ORDERS_HISTORY_SQL, sf_dir)
    for day, orders in days.items():
        assert normalise(upkeep.orders_on(store, day).collect()) == normalise(orders.select(*ORDER_COLUMNS).collect())
    with pytest.raises(ValueError):
        upkeep.record_orders(store, days[dt.date(2026, 12, 31)], dt.date(2027, 1, 1))
    # An order that returns as it once was has a third version.
    upkeep.record_orders(store, days[dt.date(2026, 12, 31)], dt.date(2027, 1, 2))
    assert normalise(upkeep.orders_on(store, dt.date(2027, 1, 5)).collect()) == normalise(
        days[dt.date(2026, 12, 31)].select(*ORDER_COLUMNS).collect())


@pytest.mark.parametrize("all_orders", [False, True])
def test_sales_mart_after_corrections(spark, sf_dir, scratch, all_orders):
    store, t, previous = SnapshotStore(spark, scratch), read_sources(spark, sf_dir), read_replica_orders(spark, sf_dir)
    lookups = t["products"], t["product_categories"]
    first = upkeep.update_sales_mart(store, t["order_details"], previous, *lookups)
    assert first.filter("old_num_orders is not null").count() == 0
    touched = None if all_orders else (
        t["order_details"].filter("total_price <> quantity * price_per_unit").select("order_id")
        .unionByName(t["orders"].select("order_id").exceptAll(previous.select("order_id")))
        .unionByName(previous.select("order_id").exceptAll(t["orders"].select("order_id"))))
    lines = upkeep.corrected_lines(t["order_details"])
    # Stopped after the orders' shares were stored, before the mart was.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(marts, "materialize_mart", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            upkeep.update_sales_mart(store, lines, t["orders"], *lookups, touched)
    assert_same_rows(upkeep.update_sales_mart(store, lines, t["orders"], *lookups, touched),
                     upkeep.SALES_MART_AFTER_CORRECTIONS_SQL, sf_dir)
    stored = store.segments(SALES_BY_CATEGORY.name), store.segments(upkeep.CATEGORY_ORDERS)
    upkeep.update_sales_mart(store, lines, t["orders"], *lookups, touched)
    assert stored == (store.segments(SALES_BY_CATEGORY.name), store.segments(upkeep.CATEGORY_ORDERS))


def test_merged_accounts_are_stored(spark, small_dir, scratch):
    upkeep.merge_duplicate_users(spark, small_dir, scratch)
    store, orders = SnapshotStore(spark, scratch), read_source(spark, small_dir, "orders")
    accounts, persons = store.read("merged_accounts"), store.read("persons")
    assert store.row_count("merged_orders") == orders.count()
    assert persons.count() == persons.select("user_id").distinct().count() == accounts.select("kept_id").distinct().count()
    assert accounts.filter("kept_id > user_id").count() == 0 < accounts.filter("kept_id < user_id").count()
