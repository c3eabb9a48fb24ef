"""Replication: snapshot semantics, failure isolation, merge and change capture."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import replication as rep
from cartwheel.schemas import REPLICA
from cartwheel.sources.store import SnapshotStore
from cartwheel.sources.tables import read_replica_orders, read_source
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (rep.orders_change_capture, rep.ORDERS_CHANGE_CAPTURE_SQL),
    (rep.status_transition_counts, rep.STATUS_TRANSITION_COUNTS_SQL),
    (rep.replica_reconciliation, rep.REPLICA_RECONCILIATION_SQL),
    (rep.replicate_orders_snapshot, rep.REPLICATED_ORDERS_SQL),
    (rep.replicate_order_lines_snapshot, rep.REPLICATED_ORDER_LINES_SQL),
    (rep.export_order_lines_by_month, rep.EXPORT_ORDER_LINES_BY_MONTH_SQL),
    (rep.replicate_all_tables, rep.REPLICATE_ALL_TABLES_SQL),
    (rep.extract_source_differences, rep.EXTRACT_SOURCE_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_replicate_all_reports_each_table(spark, sf_dir, scratch):
    rows = {r.table_name: r for r in rep.replicate_all_tables(spark, sf_dir, scratch).collect()}
    assert set(rows) == {"users", "products", "orders", "order_details", "product_categories"}
    store = SnapshotStore(spark, scratch)
    for name, r in rows.items():
        if r.status == "ok":
            assert r.violations == 0 and store.row_count(name) == r.rows_written
        else:
            assert r.rows_written is None and r.violations > 0 and not store.exists(name)
    distinct_orders = read_source(spark, sf_dir, "orders").distinct().count()
    assert rows["orders"].status == "ok" and rows["orders"].rows_written == distinct_orders
    # the users extract carries conflicting versions of some user ids
    assert rows["users"].status == "failed"


def test_failed_refresh_keeps_previous_contents(spark, scratch):
    store = SnapshotStore(spark, scratch)
    spec = REPLICA["orders"]
    good = spark.createDataFrame([(1, 7, None, D("1.00"), "Pending", None)],
                                 "order_id bigint, user_id bigint, order_date timestamp_ntz, "
                                 "total_amount decimal(10,2), status string, delivery_date date")
    rep.replicate_table(good, store, spec)
    too_wide = good.withColumn("user_id", F.lit(2147483648))
    with pytest.raises(rep.ReplicationError):
        rep.replicate_table(too_wide, store, spec)
    repeated = good.unionByName(good.withColumn("status", F.lit("Completed")))
    with pytest.raises(rep.ReplicationError):
        rep.replicate_table(repeated, store, spec)
    assert [tuple(r) for r in store.read("orders").collect()] == [(1, 7, None, D("1.00"), "Pending", None)]
    rep.replicate_table(good.limit(0), store, spec)
    assert store.row_count("orders") == 0


def test_missing_source_table_reported(spark, scratch):
    sources = {"users": None}
    results = rep.replicate_all(spark, sources, SnapshotStore(spark, scratch),
                                specs={"users": REPLICA["users"]}, errors={"users": "missing"})
    assert [(r.table_name, r.status) for r in results] == [("users", "failed")]


def test_merge_equals_snapshot_and_rerun_is_noop(spark, sf_dir, scratch):
    store = SnapshotStore(spark, scratch)
    store.replace("orders", read_replica_orders(spark, sf_dir))
    counts = rep.merge_orders(read_source(spark, sf_dir, "orders"), store)
    assert counts["inserted"] > 0 and counts["deleted"] > 0 and counts["updated"] > 0
    assert_same_rows(store.read("orders"), rep.REPLICATED_ORDERS_SQL, sf_dir)
    before = store.segments("orders")
    again = rep.merge_orders(read_source(spark, sf_dir, "orders"), store)
    assert again == {"inserted": 0, "updated": 0, "deleted": 0}
    assert store.segments("orders") == before


def test_daily_refresh_steps(spark, small_dir, scratch):
    steps = {r.step: r for r in rep.daily_refresh(spark, small_dir, scratch).collect()}
    tables = {r.table_name: r for r in rep.replicate_all_tables(spark, small_dir).collect()}
    for name, t in tables.items():
        assert steps[name].status == t.status
        assert steps[name].rows == (t.rows_written if t.status == "ok" else 0)
    assert steps["user_activity"].status == "ok" and steps["sales_by_category"].status == "ok"
    again = {r.step: tuple(r) for r in rep.daily_refresh(spark, small_dir, scratch).collect()}
    assert again == {k: tuple(v) for k, v in steps.items()}


def test_create_tables_is_idempotent(spark, scratch):
    store = SnapshotStore(spark, scratch)
    first = {r.table_name: (r.created, r.row_count) for r in rep.create_shop_tables(spark, store).collect()}
    assert len(first) == 7 and all(created and rows == 0 for created, rows in first.values())
    second = {r.table_name: (r.created, r.row_count) for r in rep.create_shop_tables(spark, store).collect()}
    assert all(not created for created, _ in second.values())


def test_foreign_key_check_is_opt_in(spark, scratch):
    store = SnapshotStore(spark, scratch)
    orders = spark.createDataFrame([(1, 42, None, D("1.00"), "Pending", None)],
                                   "order_id bigint, user_id bigint, order_date timestamp_ntz, "
                                   "total_amount decimal(10,2), status string, delivery_date date")
    users = spark.createDataFrame([(1,)], "user_id bigint")
    assert rep.replicate_table(orders, store, REPLICA["orders"]).status == "ok"
    with pytest.raises(rep.ReplicationError):
        rep.replicate_table(orders, store, REPLICA["orders"], parents={"users": users})


def _text_orders(spark, *rows):
    # made-up orders as all-text extracts hold them
    return spark.createDataFrame(list(rows), "order_id long, user_id long, order_date string, total_amount string, "
                                             "status string, delivery_date string")


def test_values_that_do_not_convert_fail_the_table(spark, scratch):
    store = SnapshotStore(spark, scratch)
    zero = "0000-00-00 00:00:00"
    good = _text_orders(spark, (1, 7, zero, "1.00", zero, "2025-01-02"))
    rep.replicate_table(good, store, REPLICA["orders"])
    stored = store.read("orders").first()
    assert stored.order_date is None and stored.status == zero
    for bad in ((2, 7, "2025-13-45 00:00:00", "1.00", None, None), (2, 7, None, "999999999999.00", None, None)):
        with pytest.raises(Exception, match="does not fit its type"):
            rep.replicate_table(_text_orders(spark, bad), store, REPLICA["orders"])
    assert store.read("orders").first() == stored


@pytest.mark.parametrize("key", [1, None])
def test_merge_refuses_repeated_and_null_keys(spark, scratch, key):
    store = SnapshotStore(spark, scratch)
    schema = REPLICA["orders"].schema
    before = spark.createDataFrame([(1, 7, None, D("1.00"), "Pending", None)], schema)
    store.replace("orders", before)
    changed = spark.createDataFrame([(1, 7, None, D("2.00"), "Pending", None), (key, 7, None, D("3.00"), "Pending", None)],
                                    schema)
    with pytest.raises(rep.ReplicationError):
        rep.merge_orders(changed, store)
    assert store.read("orders").collect() == before.collect()


def test_orphans_under_every_foreign_key(spark, scratch):
    store = SnapshotStore(spark, scratch)

    def table(name, *rows):
        return spark.createDataFrame([r + (None,) * (len(REPLICA[name].columns) - len(r)) for r in rows],
                                     REPLICA[name].schema)

    users, orders = table("users", (1,), (2,)), table("orders", (10, 1), (11, 2), (12, 3))
    store.replace("users", table("users", (1,)))
    store.replace("orders", orders)
    store.replace("order_details", table("order_details", (100, 10, 5), (101, 99, 6)))
    got = {tuple(r) for r in rep.replica_orphans(
        {"users": users, "orders": orders, "products": table("products", (5,))}, store).collect()}
    assert got == {("orders", "user_id", 11, 2, True), ("orders", "user_id", 12, 3, False),
                   ("order_details", "order_id", 101, 99, False), ("order_details", "product_id", 100, 5, True),
                   ("order_details", "product_id", 101, 6, False)}
