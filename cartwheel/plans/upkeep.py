"""Keeping stored tables true as the shop's data changes.

* :func:`range_differences` finds the key ranges in which a replica differs.
* :func:`update_sales_mart` brings the stored category mart up to date after
  order lines were corrected, added or deleted.
* :func:`record_orders` keeps every version of each order; :func:`orders_on`
  restores the orders of a recorded day.
* :func:`merge_users` moves the orders of one person's accounts to one account.

Stored tables grow by what changed. Each function compares with what is stored,
so calling it again with the same input changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.graph import connected_components
from cartwheel.plans import marts
from cartwheel.plans.analytics import USER_IDENTITY_CLUSTERS_SQL, identity_keys
from cartwheel.plans.replication import ORDER_COLUMNS, ORDER_VALUE_COLUMNS, changed_orders
from cartwheel.schemas import SALES_BY_CATEGORY
from cartwheel.session import bounded_tasks, ensure_checkpoint_dir, new_work_dir
from cartwheel.sources.store import SnapshotStore
from cartwheel.sources.tables import read_replica_orders, read_source

# --------------------------------------------------------------------------
# Differing key ranges
# --------------------------------------------------------------------------


def _range_no(width: int) -> Column:
    key = F.col("order_id").cast("bigint")
    return F.call_function("div", key - F.pmod(key, F.lit(width)), F.lit(width))


def _range_digests(orders: DataFrame, width: int, side: str) -> DataFrame:
    """Per range: the number of rows and two digests of 64 bits over whole rows."""
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    row = [F.col("order_id"), F.col("user_id").cast("bigint"), *ORDER_VALUE_COLUMNS[1:],
           F.concat(*[F.col(c).isNull().cast("string") for c in ORDER_VALUE_COLUMNS])]
    return (orders.filter("order_id is not null").groupBy(_range_no(width).alias("range_no"))
            .agg(F.count("*").alias(f"{side}_rows"), F.bit_xor(F.xxhash64(*row)).alias(f"{side}_x"),
                 F.bit_xor(F.xxhash64(F.lit(1), *row[::-1])).alias(f"{side}_y")))


def range_differences(source: DataFrame, replica: DataFrame, width: int = 50) -> DataFrame:
    """The ranges of ``width`` order ids in which the replica differs from the source.

    Ranges are compared by digest first, so only rows of differing ranges are
    joined. ``source_rows`` and ``replica_rows`` count all orders of a range,
    ``differing_orders`` those on one side only or with another value.
    Orders without an id belong to no range.
    """
    digests = (_range_digests(source, width, "source").join(_range_digests(replica, width, "replica"), "range_no", "full")
               .filter(~F.col("source_x").eqNullSafe(F.col("replica_x"))
                       | ~F.col("source_y").eqNullSafe(F.col("replica_y"))
                       | ~F.col("source_rows").eqNullSafe(F.col("replica_rows")))
               .select("range_no", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_rows", "replica_rows")])
               .checkpoint())

    def inside(orders: DataFrame) -> DataFrame:
        return orders.withColumn("range_no", _range_no(width)).join(digests, "range_no", "left_semi").drop("range_no")

    differing = (changed_orders(inside(source), inside(replica)).groupBy(_range_no(width).alias("range_no"))
                 .agg(F.count("*").alias("differing_orders"), F.min("order_id").alias("first_order_id"),
                      F.max("order_id").alias("last_order_id")))
    return digests.join(differing, "range_no").select("range_no", "source_rows", "replica_rows", "differing_orders",
                                                      "first_order_id", "last_order_id")


def replica_range_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranges of 50 order ids that have to be copied to the replica again."""
    ensure_checkpoint_dir(spark)
    return range_differences(read_source(spark, source_dir, "orders"), read_replica_orders(spark, source_dir))


# --------------------------------------------------------------------------
# The category mart after corrected lines
# --------------------------------------------------------------------------

CATEGORY_ORDERS = "sales_by_category_orders"
_CATEGORY_ORDER = "category_id int, order_id bigint, sales decimal(20,2), units bigint, lines bigint"


def _category_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """What each order bought in each category."""
    return (marts.distinct_lines(lines).join(products.select("product_id", "category_id"), "product_id")
            .filter("category_id is not null").groupBy("category_id", "order_id")
            .agg(F.sum("total_price").cast("decimal(20,2)").alias("sales"),
                 F.sum("quantity").cast("bigint").alias("units"), F.count("*").alias("lines")))


def _held(store: SnapshotStore) -> DataFrame:
    """The stored figures per category and order: the sum of all changes to them."""
    if not store.exists(CATEGORY_ORDERS):
        return store.spark.createDataFrame([], _CATEGORY_ORDER)
    return (store.spark.read.schema(_CATEGORY_ORDER).parquet(*store.segments(CATEGORY_ORDERS))
            .groupBy("category_id", "order_id")
            .agg(F.sum("sales").cast("decimal(20,2)").alias("sales"), F.sum("units").alias("units"),
                 F.sum("lines").alias("lines")).filter("lines <> 0"))


def update_sales_mart(store: SnapshotStore, lines: DataFrame, orders: DataFrame, products: DataFrame,
                      categories: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Bring the stored category mart up to date; return its figures before and after.

    ``touched`` holds the ``order_id`` of every order whose lines changed, were
    added or deleted, or that itself came or went; without it all orders count
    as touched, as on the first call. Only their lines are read into the
    comparison. Beside the mart, the store keeps each order's share of each
    category, so the number of orders can go down as well. New shares are
    counted anew and stored as differences to the stored ones, each update in
    one commit, and the mart is replaced in one commit after it. A call that
    was stopped can be repeated.

    Returns a row for each category in the mart before or after, with NULL where
    the mart lacks it. Exactly repeated lines count once.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    with bounded_tasks(spark, lines):
        counted, held = lines.join(orders.select("order_id"), "order_id", "left_semi"), _held(store)
        if touched is not None:
            touched = touched.select("order_id").distinct()
            counted = counted.join(touched, "order_id", "left_semi")
            held = held.join(touched, "order_id", "left_semi")
        figures = ("sales", "units", "lines")
        signed = (_category_orders(counted, products).select("category_id", "order_id", *figures)
                  .unionByName(held.select("category_id", "order_id", *[(-F.col(c)).alias(c) for c in figures]))
                  .groupBy("category_id", "order_id").agg(*[F.sum(c).alias(c) for c in figures])
                  .filter("sales <> 0 or units <> 0 or lines <> 0")
                  .select(F.col("category_id").cast("int"), F.col("order_id").cast("bigint"),
                          F.col("sales").cast("decimal(20,2)").alias("sales"), "units", "lines").checkpoint())
        if not signed.isEmpty():
            store.append(CATEGORY_ORDERS, signed)
        values = ("total_sales", "total_quantity", "num_orders")
        before = (store.read(SALES_BY_CATEGORY.name, SALES_BY_CATEGORY.schema) if store.exists(SALES_BY_CATEGORY.name)
                  else spark.createDataFrame([], SALES_BY_CATEGORY.schema))
        after = (_held(store).groupBy("category_id")
                 .agg(F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity"),
                      F.count("*").alias("num_orders"))
                 .join(categories.select("category_id", F.col("name").alias("category_name")), "category_id")
                 .select([F.col(c.name).cast(c.dtype).alias(c.name) for c in SALES_BY_CATEGORY.columns]))
        compared = (before.withColumnsRenamed({c: f"old_{c}" for c in (*values, "category_name")})
                    .join(after, "category_id", "full")
                    .select("category_id", F.coalesce("category_name", "old_category_name").alias("category_name"),
                            *[f"old_{c}" for c in values], *values).checkpoint())
        if compared.filter(" or ".join(f"not (old_{c} <=> {c})" for c in values)).isEmpty():
            return compared
        marts.materialize_mart(compared.filter("num_orders is not null"), store, SALES_BY_CATEGORY)
        return compared


def corrected_lines(lines: DataFrame) -> DataFrame:
    """Lines with quantity times unit price as their total."""
    return lines.withColumn("total_price", (F.col("quantity") * F.col("price_per_unit")).cast("decimal(10,2)"))


# --------------------------------------------------------------------------
# Versions of orders
# --------------------------------------------------------------------------

ORDER_VERSIONS = "orders_history"
_ORDER = ("order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), status string, "
          "delivery_date date")
_VERSION = f"{_ORDER}, valid_from date, valid_to date"


def order_versions(store: SnapshotStore) -> DataFrame:
    """Every version of every order; ``valid_to`` is NULL while a version is current.

    A version is stored when it first shows, and once more, with ``valid_to``, when it no longer does.
    """
    if not store.exists(ORDER_VERSIONS):
        return store.spark.createDataFrame([], _VERSION)
    rows = store.spark.read.schema(_VERSION).parquet(*store.segments(ORDER_VERSIONS))
    ends = rows.filter("valid_to is not null").select("order_id", "valid_from", "valid_to")
    return rows.filter("valid_to is null").drop("valid_to").join(ends, ["order_id", "valid_from"], "left").select(
        *ORDER_COLUMNS, "valid_from", "valid_to")


def record_orders(store: SnapshotStore, orders: DataFrame, day: dt.date) -> int:
    """Record the orders as the refresh of ``day`` shows them, in one commit; return the rows stored.

    Only new, changed and vanished orders are stored. Recording the latest day
    again with the same orders stores nothing. Days must rise: an earlier day,
    or other orders for the latest day, raise an error. Orders need a unique id.
    """
    ensure_checkpoint_dir(store.spark)
    versions = order_versions(store)
    latest = versions.agg(F.max(F.greatest("valid_from", F.coalesce("valid_to", "valid_from")))).first()[0]
    current = versions.filter("valid_to is null")
    changed = (changed_orders(orders, current.drop("valid_from", "valid_to"))
               .join(current.select("order_id", "valid_from"), "order_id", "left").checkpoint())

    def rows(side: str, start: Column, end: Column) -> DataFrame:
        return (changed.filter(f"_in_{side}").select("order_id", *[F.col(f"{side}_{c}").alias(c) for c in ORDER_VALUE_COLUMNS],
                                                    start.alias("valid_from"), end.alias("valid_to"))
                .select([F.col(f.name).cast(f.dataType) for f in versions.schema]))

    written = rows("s", F.lit(day), F.lit(None)).unionByName(rows("r", F.col("valid_from"), F.lit(day)))
    if changed.isEmpty():
        return 0
    if latest is not None and day <= latest:
        raise ValueError(f"orders of {day} differ from those recorded up to {latest}")
    return store.append(ORDER_VERSIONS, written).rows


def orders_on(store: SnapshotStore, day: dt.date) -> DataFrame:
    """The orders as the refresh of ``day``, or the last one before it, showed them."""
    return (order_versions(store).filter((F.col("valid_from") <= F.lit(day))
                                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
            .select(*ORDER_COLUMNS))


# --------------------------------------------------------------------------
# One account per person
# --------------------------------------------------------------------------

def merge_users(users: DataFrame, orders: DataFrame, store: SnapshotStore) -> DataFrame:
    """Merge accounts linked by email or phone into the one with the smallest id.

    Stores ``merged_accounts`` (which ``user_id`` went into which ``kept_id``),
    ``persons`` (the kept account's row; of several versions the first in column
    order) and ``merged_orders`` (all orders with the kept user_id), then
    returns each person's number of accounts, orders and total amount.
    Orders of unknown users keep their user_id and count for nobody.
    """
    ensure_checkpoint_dir(store.spark)
    linked = connected_components(identity_keys(users), "user_id", "key").select(
        "user_id", F.col("component").alias("kept_id"))
    accounts = (users.select("user_id").filter("user_id is not null").distinct().join(linked, "user_id", "left")
                .select("user_id", F.coalesce("kept_id", "user_id").alias("kept_id")))
    store.replace("merged_accounts", accounts)
    accounts = store.read("merged_accounts", accounts.schema)
    kept = accounts.filter("user_id = kept_id").select("user_id")
    store.replace("persons", users.join(kept, "user_id", "left_semi").groupBy("user_id")
                  .agg(F.min(F.struct(*users.columns)).alias("first")).select("first.*"))
    moved = (orders.join(accounts, "user_id", "left")
             .withColumns({"user_id": F.coalesce("kept_id", "user_id"), "known": F.col("kept_id").isNotNull()}))
    merged = moved.select(*orders.columns, "known")
    store.replace("merged_orders", merged)
    totals = (store.read("merged_orders", merged.schema).filter("known").groupBy("user_id")
              .agg(F.count("*").alias("total_orders"), F.sum("total_amount").alias("total_spent")))
    return (accounts.groupBy(F.col("kept_id").alias("user_id")).agg(F.count("*").alias("accounts"))
            .join(totals, "user_id", "left")
            .select(F.col("user_id").cast("bigint"), "accounts", F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
                    F.col("total_spent").cast("decimal(20,2)").alias("total_spent")))


def merge_duplicate_users(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """User-activity figures per person, with the orders of all the person's accounts."""
    return merge_users(read_source(spark, source_dir, "users"), read_source(spark, source_dir, "orders"),
                       SnapshotStore(spark, store_root or new_work_dir(spark, "merged-users")))


# --------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: tables are views under their file names.
# --------------------------------------------------------------------------

_DIFFERENT = " OR ".join(f"s.{c} IS DISTINCT FROM r.{c}" for c in ORDER_VALUE_COLUMNS)

REPLICA_RANGE_DIFFERENCES_SQL = f"""
SELECT CAST(FLOOR(COALESCE(s.order_id, r.order_id) / 50) AS BIGINT) AS range_no,
       COUNT(s.order_id) AS source_rows, COUNT(r.order_id) AS replica_rows,
       COUNT(*) FILTER (s.order_id IS NULL OR r.order_id IS NULL OR {_DIFFERENT}) AS differing_orders,
       MIN(COALESCE(s.order_id, r.order_id)) FILTER (s.order_id IS NULL OR r.order_id IS NULL OR {_DIFFERENT}),
       MAX(COALESCE(s.order_id, r.order_id)) FILTER (s.order_id IS NULL OR r.order_id IS NULL OR {_DIFFERENT})
FROM shop_orders s FULL JOIN replica_orders r ON s.order_id = r.order_id
GROUP BY 1 HAVING differing_orders > 0
"""


def _sales_sql(orders: str, total: str) -> str:
    return f"""
  SELECT c.category_id, c.name, CAST(SUM({total}) AS DECIMAL(15,2)) AS sales, CAST(SUM(l.quantity) AS INTEGER) AS units,
         CAST(COUNT(DISTINCT l.order_id) AS INTEGER) AS orders
  FROM (SELECT DISTINCT * FROM order_details) l JOIN products p ON l.product_id = p.product_id
  JOIN product_categories c ON p.category_id = c.category_id
  WHERE l.order_id IN (SELECT order_id FROM {orders}) GROUP BY 1, 2"""


SALES_MART_AFTER_CORRECTIONS_SQL = f"""
WITH a AS ({_sales_sql("replica_orders", "l.total_price")}),
     b AS ({_sales_sql("shop_orders", "l.quantity * l.price_per_unit")})
SELECT COALESCE(a.category_id, b.category_id), COALESCE(b.name, a.name), a.sales, a.units, a.orders,
       b.sales, b.units, b.orders
FROM a FULL JOIN b ON a.category_id = b.category_id
"""

ORDERS_HISTORY_SQL = f"""
SELECT r.order_id, r.user_id, r.order_date, r.total_amount, r.status, r.delivery_date, DATE '2026-12-31' AS valid_from,
       CASE WHEN s.order_id IS NULL OR {_DIFFERENT} THEN DATE '2027-01-01' END AS valid_to
FROM replica_orders r LEFT JOIN shop_orders s ON s.order_id = r.order_id
UNION ALL
SELECT s.order_id, s.user_id, s.order_date, s.total_amount, s.status, s.delivery_date, DATE '2027-01-01', NULL
FROM shop_orders s LEFT JOIN replica_orders r ON s.order_id = r.order_id
WHERE r.order_id IS NULL OR {_DIFFERENT}
"""

MERGE_DUPLICATE_USERS_SQL = f"""
WITH clusters AS ({USER_IDENTITY_CLUSTERS_SQL}),
accounts AS (SELECT u.user_id, COALESCE(c.cluster_id, u.user_id) AS kept
             FROM (SELECT DISTINCT user_id FROM shop_users) u LEFT JOIN clusters c ON c.user_id = u.user_id)
SELECT CAST(a.kept AS BIGINT), COUNT(DISTINCT a.user_id), COUNT(o.order_id), CAST(SUM(o.total_amount) AS DECIMAL(20,2))
FROM accounts a LEFT JOIN shop_orders o ON o.user_id = a.user_id GROUP BY 1
"""
