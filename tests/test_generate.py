"""Synthetic shop generation: domains, foreign keys, determinism under any split."""

from __future__ import annotations

from pyspark.sql import functions as F
from cartwheel.plans import generate as g


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_same_seed_same_rows_any_split(spark):
    a = g.generate_shop(spark, users=30, products=20, orders=50, seed=9)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = g.generate_shop(spark, users=30, products=20, orders=50, seed=9)
        for name in a:
            assert _rows(a[name]) == _rows(b[name].repartition(5))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = g.generate_shop(spark, users=30, products=20, orders=50, seed=10)
    assert _rows(a["orders"]) != _rows(c["orders"])


def test_lines_fill_given_orders_with_gapped_product_ids(spark):
    orders = g.generate_orders(spark, 20, 5, seed=3).filter(F.col("order_id") % 2 == 0)
    products = g.generate_products(spark, 30, seed=3).filter(F.col("product_id") % 3 == 0)
    lines = g.generate_order_details(orders, products, seed=3)
    assert {r.order_id for r in lines.collect()} == {r.order_id for r in orders.collect()}
    assert {r.product_id for r in lines.collect()} <= {r.product_id for r in products.collect()}


def test_generate_job_sizes_from_extract(spark, small_dir):
    got = {r.table_name: (r.rows, r.orphans) for r in g.generate_shop_data(spark, small_dir).collect()}
    orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet").count()
    assert got["orders"] == (orders, 0) and got["order_details"][1] == 0
    assert orders <= got["order_details"][0] <= 5 * orders


def test_marts_over_replica_equal_marts_over_source(spark, scratch):
    from cartwheel.plans import marts, replication
    from cartwheel.schemas import REPLICA
    from cartwheel.sources.store import SnapshotStore
    shop = g.generate_shop(spark, users=80, categories=10, products=60, orders=300, seed=21)
    store = SnapshotStore(spark, scratch)
    results = replication.replicate_all(spark, shop, store)
    assert all(r.status == "ok" for r in results), results
    replica = {n: store.read(n, REPLICA[n].schema) for n in shop}
    from_source = marts.sales_by_category(shop["order_details"], shop["orders"], shop["products"],
                                          shop["product_categories"])
    from_replica = marts.sales_by_category(replica["order_details"], replica["orders"], replica["products"],
                                           replica["product_categories"])
    assert _rows(from_source) == _rows(from_replica) and from_source.count() > 0
    assert _rows(marts.user_activity(shop["users"], shop["orders"])) == \
        _rows(marts.user_activity(replica["users"], replica["orders"]))
