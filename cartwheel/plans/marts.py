"""The user-activity and sales-by-category marts.

Both marts are full recomputations over all history:

* ``user_activity``: one row per distinct (user_id, first_name, last_name) of
  the users table, with the number of the user's orders and the sum of their
  amounts over every status and date.  A user without orders gets 0 and a NULL
  spend, never 0.00.
* ``sales_by_category``: one row per category with at least one counted line.
  A line counts once (exact repeats collapse) when its order, its product and
  the product's category all exist; every status counts; nothing rolls up to
  parent categories.

Plan shape.  Orders are aggregated per user *before* the join to users, so the
join sees one row per user rather than every order, and a busy account is
collapsed on the map side.  The distinct order count per category is a
two-level aggregation, (category, order) then category, instead of
``count(DISTINCT)``, which Spark plans with an Expand that multiplies rows.
No side is forced into a broadcast: adaptive execution converts a join to a
broadcast only when the runtime size of a side is under the threshold, and
falls back to a sort-merge join (with skew splitting) above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.dedupe import distinct_by_key, distinct_rows
from cartwheel.schemas import SALES_BY_CATEGORY, USER_ACTIVITY, TableSpec
from cartwheel.session import bounded_tasks, new_work_dir
from cartwheel.sources.store import SnapshotStore, TableCheckError
from cartwheel.sources.tables import read_sources

LINE_COLUMNS = ("order_detail_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price")


# --------------------------------------------------------------------------
# Shared building blocks
# --------------------------------------------------------------------------

def distinct_lines(order_details: DataFrame) -> DataFrame:
    """Order lines with exact repeats collapsed.

    Lines that share an ``order_detail_id`` are copies of one another, so the
    repeats collapse on (``order_id``, ``order_detail_id``): copies agree on
    both, and keying on ``order_id`` too lets a shuffle by ``order_id`` (the
    join to orders, the per-order aggregations) serve the dedup as well.
    """
    return distinct_by_key(order_details, ["order_id", "order_detail_id"], LINE_COLUMNS)


def with_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach ``category_id`` and ``category_name`` to lines whose product and category exist.

    Lines join products first and the category table last: without column
    statistics Spark estimates a join's size as the product of its inputs, so
    joining products to categories first would make the catalogue look larger
    than the lines and turn the lines into the broadcast side.
    """
    return (lines.join(products.select("product_id", "category_id"), "product_id")
                 .join(categories.select("category_id", F.col("name").alias("category_name")), "category_id"))


def counted_lines(order_details: DataFrame, orders: DataFrame, products: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """The lines the category figures count.

    Distinct lines whose order exists, whose product exists and whose product's
    category exists, with ``category_id`` and ``category_name`` attached.  The
    order table contributes only its key (a semi-join), so no order column is
    read beyond ``order_id``.
    """
    return with_category(distinct_lines(order_details).join(orders.select("order_id"), "order_id", "left_semi"),
                         products, categories)


# --------------------------------------------------------------------------
# Marts as DataFrames
# --------------------------------------------------------------------------

def sales_by_category(order_details: DataFrame, orders: DataFrame, products: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Sales, units and distinct orders per category, in the mart's types."""
    per_order = (counted_lines(order_details, orders, products, categories)
                 .groupBy("category_id", "category_name", "order_id")
                 .agg(F.sum("total_price").alias("_sales"), F.sum("quantity").alias("_units")))
    return (per_order.groupBy("category_id", "category_name")
                     .agg(F.sum("_sales").alias("total_sales"),
                          F.sum("_units").alias("total_quantity"),
                          F.count(F.lit(1)).alias("num_orders"))
                     .select(F.col("category_id").cast("int"),
                             "category_name",
                             F.col("total_sales").cast("decimal(15,2)"),
                             F.col("total_quantity").cast("int"),
                             F.col("num_orders").cast("int")))


def category_sales_summary(sales: DataFrame) -> DataFrame:
    """The documented category mart: the sales mart renamed, without the order count."""
    return sales.select("category_id",
                        F.col("category_name").alias("name"),
                        F.col("total_quantity").alias("total_quantity_sold"),
                        "total_sales")


def user_triples(users: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name), compared exactly."""
    return distinct_rows(users, ("user_id", "first_name", "last_name"))


def user_activity(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and spend per user, keeping users without orders."""
    per_user = orders.groupBy("user_id").agg(F.count("order_id").alias("_orders"),
                                             F.sum("total_amount").alias("_spent"))
    return (user_triples(users).join(per_user, "user_id", "left")
            .select(F.col("user_id").cast("int"), "first_name", "last_name",
                    F.coalesce(F.col("_orders"), F.lit(0)).cast("int").alias("total_orders"),
                    F.col("_spent").cast("decimal(20,2)").alias("total_spent")))


def user_activity_by_status(users: DataFrame, orders: DataFrame) -> DataFrame:
    """The documented user mart: one row per user and order status as stored.

    A user without orders gets one row with status NULL, order_count 0 and a
    NULL spend.  Orders of unknown users are ignored.
    """
    per_status = orders.groupBy("user_id", "status").agg(F.count("order_id").alias("_orders"),
                                                         F.sum("total_amount").alias("_spent"))
    return (user_triples(users).join(per_status, "user_id", "left")
            .select(F.col("user_id").cast("int"), "first_name", "last_name", "status",
                    F.coalesce(F.col("_orders"), F.lit(0)).cast("int").alias("order_count"),
                    F.col("_spent").cast("decimal(20,2)").alias("total_spent")))


# --------------------------------------------------------------------------
# Storing a mart
# --------------------------------------------------------------------------

def _key_check(existing: DataFrame | None, key: str):
    """A staged-copy check: keys repeated in the new rows or clashing with stored ones."""
    def check(staged: DataFrame) -> int:
        keys = staged.select(key)
        if existing is not None:
            keys = keys.unionByName(existing.select(key))
        return (keys.groupBy(key).count()
                    .filter(F.col(key).isNull() | (F.col("count") > 1))
                    .count())
    return check


def materialize_mart(df: DataFrame, store: SnapshotStore, spec: TableSpec,
                     mode: str = "replace") -> int:
    """Create the mart if missing, then store ``df`` in the declared types.

    ``replace`` publishes the new contents in one commit.  ``append`` adds the
    rows in one commit; for a keyed mart the keys of the stored and new rows are
    checked together first, and a clash raises before anything is published.
    Returns the number of rows written.
    """
    typed = df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
    key = spec.key[0] if spec.key else None
    if mode == "replace":
        # The replacement is itself the first snapshot of a missing table.
        check = _key_check(None, key) if key else None
        return store.replace(spec.name, typed, check).rows
    if mode == "append":
        store.create(spec.name, spec.schema)
        check = _key_check(store.read(spec.name, spec.schema), key) if key else None
        return store.append(spec.name, typed, check).rows
    raise ValueError("mode must be 'replace' or 'append'")


# --------------------------------------------------------------------------
# Jobs over an extract folder
# --------------------------------------------------------------------------

def _store(spark: SparkSession, store_root: str | None, label: str) -> SnapshotStore:
    return SnapshotStore(spark, store_root or new_work_dir(spark, label))


def sales_by_category_mart(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the sales-by-category mart, replace the stored copy, return it as stored."""
    t = read_sources(spark, source_dir)
    store = _store(spark, store_root, "marts")
    with bounded_tasks(spark, t["order_details"]):
        materialize_mart(sales_by_category(t["order_details"], t["orders"], t["products"],
                                           t["product_categories"]), store, SALES_BY_CATEGORY)
    return store.read(SALES_BY_CATEGORY.name, SALES_BY_CATEGORY.schema)


def user_activity_mart(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the user-activity mart, replace the stored copy, return it as stored."""
    t = read_sources(spark, source_dir)
    store = _store(spark, store_root, "marts")
    materialize_mart(user_activity(t["users"], t["orders"]), store, USER_ACTIVITY)
    return store.read(USER_ACTIVITY.name, USER_ACTIVITY.schema)


def sales_by_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales-by-category figures without storing them."""
    t = read_sources(spark, source_dir)
    return sales_by_category(t["order_details"], t["orders"], t["products"], t["product_categories"])


def category_sales_summary_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documented category mart over an extract folder."""
    return category_sales_summary(sales_by_category_report(spark, source_dir))


def user_activity_by_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documented user mart over an extract folder."""
    t = read_sources(spark, source_dir)
    return user_activity_by_status(t["users"], t["orders"])


def mart_append_rerun(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Store both marts twice in append mode, as a daily job that only appends would.

    The user mart has no key, so the second run adds a second copy of every row.
    The category mart is keyed on category_id, so the second append is refused
    before anything is written and the stored rows stay as they were.
    """
    t = read_sources(spark, source_dir)
    store = _store(spark, store_root, "append-rerun")
    marts = [(USER_ACTIVITY, user_activity(t["users"], t["orders"])),
             (SALES_BY_CATEGORY, sales_by_category(t["order_details"], t["orders"], t["products"],
                                                   t["product_categories"]))]
    rows = []
    with bounded_tasks(spark, t["order_details"], t["orders"]):
        for spec, df in marts:
            materialize_mart(df, store, spec, mode="append")
            first = store.row_count(spec.name)
            try:
                materialize_mart(df, store, spec, mode="append")
                status = "ok"
            except TableCheckError:
                status = "failed"
            rows.append((spec.name, first, store.row_count(spec.name), status))
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, second_status string")


# --------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: tables are views under their file names.
# --------------------------------------------------------------------------

SALES_BY_CATEGORY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT c.category_id,
       c.name AS category_name,
       CAST(SUM(l.total_price) AS DECIMAL(15,2)) AS total_sales,
       CAST(SUM(l.quantity) AS INTEGER) AS total_quantity,
       CAST(COUNT(DISTINCT l.order_id) AS INTEGER) AS num_orders
FROM lines l
JOIN products p ON l.product_id = p.product_id
JOIN product_categories c ON p.category_id = c.category_id
WHERE l.order_id IN (SELECT order_id FROM shop_orders)
GROUP BY c.category_id, c.name
"""

CATEGORY_SALES_SUMMARY_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_details)
SELECT c.category_id,
       c.name AS name,
       CAST(SUM(l.quantity) AS INTEGER) AS total_quantity_sold,
       CAST(SUM(l.total_price) AS DECIMAL(15,2)) AS total_sales
FROM lines l
JOIN products p ON l.product_id = p.product_id
JOIN product_categories c ON p.category_id = c.category_id
WHERE l.order_id IN (SELECT order_id FROM shop_orders)
GROUP BY c.category_id, c.name
"""

USER_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT user_id, first_name, last_name FROM shop_users),
     o AS (SELECT user_id, COUNT(*) AS n, SUM(total_amount) AS s FROM shop_orders GROUP BY user_id)
SELECT CAST(u.user_id AS INTEGER) AS user_id, u.first_name, u.last_name,
       CAST(COALESCE(o.n, 0) AS INTEGER) AS total_orders,
       CAST(o.s AS DECIMAL(20,2)) AS total_spent
FROM u LEFT JOIN o ON u.user_id = o.user_id
"""

USER_ACTIVITY_BY_STATUS_SQL = """
WITH u AS (SELECT DISTINCT user_id, first_name, last_name FROM shop_users),
     o AS (SELECT user_id, status, COUNT(*) AS n, SUM(total_amount) AS s
           FROM shop_orders GROUP BY user_id, status)
SELECT CAST(u.user_id AS INTEGER) AS user_id, u.first_name, u.last_name, o.status,
       CAST(COALESCE(o.n, 0) AS INTEGER) AS order_count,
       CAST(o.s AS DECIMAL(20,2)) AS total_spent
FROM u LEFT JOIN o ON u.user_id = o.user_id
"""
