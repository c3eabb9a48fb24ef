"""Reports over the shop tables: sales, customers, orders and catalogue.

Every report is a DataFrame plan over the extract folder.  Patterns used
throughout:

* Exact repeated order lines are collapsed before anything is summed.  Rows
  sharing an ``order_detail_id`` are copies, so the dedup hashes that key alone
  and carries only the columns the report reads.
* Distinct counts are two-level aggregations (group by the counted key first),
  which Spark runs with map-side partial aggregation and no Expand.
* Windows run only on already aggregated tables whose size does not grow with
  the order history (per-day, per-month or per-category rows), or carry a rank
  limit that Spark applies per partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.text import email_key, month_label
from cartwheel.operators.dedupe import distinct_by_key, distinct_rows
from cartwheel.plans.marts import distinct_lines, with_category
from cartwheel.sources.tables import read_source, read_sources

KNOWN_STATUSES = ("Pending", "Completed", "Cancelled")


def _lines(t: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Distinct order lines projected to ``order_detail_id`` plus ``columns``."""
    key = ["order_id", "order_detail_id"] if "order_id" in columns else ["order_detail_id"]
    return distinct_by_key(t["order_details"], key, ("order_detail_id",) + columns)


def _dated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())


# --------------------------------------------------------------------------
# Orders by time
# --------------------------------------------------------------------------

def daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: orders, distinct buyers, summed amounts, cancelled orders."""
    orders = _dated_orders(read_source(spark, source_dir, "orders"))
    per_buyer = (orders.groupBy(F.to_date("order_date").alias("order_day"), "user_id")
                       .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amount"),
                            F.count(F.when(F.col("status") == "Cancelled", 1)).alias("_cancelled")))
    return (per_buyer.groupBy("order_day")
                     .agg(F.sum("_n").alias("orders"), F.count(F.lit(1)).alias("buyers"),
                          F.sum("_amount").cast("decimal(20,2)").alias("total_amount"),
                          F.sum("_cancelled").alias("cancelled"))
                     .select("order_day", F.col("orders").cast("bigint"), F.col("buyers").cast("bigint"),
                             "total_amount", F.col("cancelled").cast("bigint")))


def order_status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, orders by status as stored and each status's share of the month."""
    orders = _dated_orders(read_source(spark, source_dir, "orders"))
    counts = (orders.groupBy(month_label(F.col("order_date")).alias("order_month"), "status")
                    .agg(F.count(F.lit(1)).alias("orders")))
    month = Window.partitionBy("order_month")  # one small row per month and status
    return counts.select("order_month", "status", "orders",
                        (F.col("orders") / F.sum("orders").over(month)).alias("share"))


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and its trailing seven-day total over every day of the span.

    Each day's revenue is spread to itself and the six following days and
    summed per target day, so no window spans the whole calendar.  The calendar
    is generated from the first and last order day.
    """
    orders = _dated_orders(read_source(spark, source_dir, "orders"))
    daily = (orders.groupBy(F.to_date("order_date").alias("order_day"))
                   .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    span = daily.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("order_day"), "last")
    spread = (daily.select(F.explode(F.sequence(F.col("order_day"), F.date_add("order_day", 6)))
                              .alias("order_day"), "revenue")
                   .groupBy("order_day").agg(F.sum("revenue").alias("rolling_7d")))
    return (calendar.join(daily, "order_day", "left").join(spread, "order_day", "left")
                    .select("order_day",
                            F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                            F.coalesce("rolling_7d", F.lit(0)).cast("decimal(20,2)").alias("rolling_7d")))


def delivery_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered before the calendar day they were placed."""
    orders = read_source(spark, source_dir, "orders")
    placed = F.to_date("order_date")
    return (orders.filter(F.col("delivery_date").isNotNull() & F.col("order_date").isNotNull()
                          & (F.col("delivery_date") < placed))
                  .select("order_id", "order_date", "delivery_date",
                          F.datediff(placed, F.col("delivery_date")).cast("int").alias("days_early")))


def unexpected_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per raw status text that is not exactly Pending, Completed or Cancelled."""
    orders = read_source(spark, source_dir, "orders")
    odd = orders.filter(F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES))
    return odd.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


# --------------------------------------------------------------------------
# Sales
# --------------------------------------------------------------------------

def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category sales figures per calendar month of each line's order."""
    t = read_sources(spark, source_dir)
    orders = t["orders"].select("order_id", month_label(F.col("order_date")).alias("order_month"))
    lines = with_category(distinct_lines(t["order_details"]).join(orders, "order_id"),
                          t["products"], t["product_categories"])
    per_order = (lines.groupBy("order_month", "category_id", "category_name", "order_id")
                      .agg(F.sum("total_price").alias("_sales"), F.sum("quantity").alias("_units")))
    return (per_order.groupBy("order_month", "category_id", "category_name")
                     .agg(F.sum("_sales").cast("decimal(20,2)").alias("total_sales"),
                          F.sum("_units").cast("bigint").alias("total_quantity"),
                          F.count(F.lit(1)).alias("num_orders")))


def top_products_per_category(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The best-selling products by revenue in each category (ties: smaller id first)."""
    t = read_sources(spark, source_dir)
    lines = with_category(_lines(t, "order_id", "product_id", "quantity", "total_price")
                          .join(t["orders"].select("order_id"), "order_id", "left_semi"),
                          t["products"], t["product_categories"])
    per_product = (lines.groupBy("category_id", "product_id")
                        .agg(F.sum("total_price").cast("decimal(20,2)").alias("revenue"),
                             F.sum("quantity").cast("bigint").alias("units")))
    ranking = Window.partitionBy("category_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(ranking))
                       .filter(F.col("rank") <= top)
                       .select(F.col("category_id").cast("int"), F.col("rank").cast("int"),
                               "product_id", "revenue", "units"))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product on the lines: lines, units, revenue and distinct orders (no joins)."""
    t = read_sources(spark, source_dir)
    per_order = (_lines(t, "order_id", "product_id", "quantity", "total_price")
                 .groupBy("product_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
                      F.sum("total_price").alias("_revenue")))
    return (per_order.groupBy("product_id")
                     .agg(F.sum("_lines").cast("bigint").alias("lines"),
                          F.sum("_units").cast("bigint").alias("units"),
                          F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
                          F.count(F.lit(1)).alias("orders")))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of distinct lines (0 included) and the units on them."""
    t = read_sources(spark, source_dir)
    per_order = (_lines(t, "order_id", "quantity").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_units")))
    sized = (t["orders"].select("order_id").join(per_order, "order_id", "left")
             .select(F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"),
                     F.coalesce("_units", F.lit(0)).alias("_units")))
    return sized.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"),
                                           F.sum("_units").cast("bigint").alias("units"))


def stock_coverage(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2027, 1, 1),
                   days: int = 30) -> DataFrame:
    """Per product, units sold in the ``days`` before ``as_of`` against stock, as days of cover."""
    t = read_sources(spark, source_dir)
    start = F.lit(f"{as_of - dt.timedelta(days=days)} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz")
    recent = t["orders"].filter((F.col("order_date") >= start) & (F.col("order_date") < end)).select("order_id")
    sold = (_lines(t, "order_id", "product_id", "quantity").join(recent, "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("_units")))
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    cover = F.when((units == 0) | F.col("stock_quantity").isNull(), F.lit(None).cast("double")) \
             .otherwise(F.col("stock_quantity").cast("double") / (units.cast("double") / F.lit(float(days))))
    return (t["products"].select("product_id", "stock_quantity").join(sold, "product_id", "left")
            .select("product_id", "stock_quantity", units.alias("units_30d"), cover.alias("days_of_cover")))


def price_deviation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold product, the catalogue price against the unit prices charged."""
    t = read_sources(spark, source_dir)
    stats = (_lines(t, "product_id", "price_per_unit").groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.min("price_per_unit").alias("min_unit_price"),
                  F.max("price_per_unit").alias("max_unit_price"),
                  F.avg("price_per_unit").alias("_avg")))
    return (t["products"].select("product_id", F.col("price").alias("catalogue_price")).join(stats, "product_id")
            .select("product_id", "catalogue_price", "lines", "min_unit_price", "max_unit_price",
                    F.round("_avg", 6).cast("decimal(14,6)").alias("avg_unit_price")))


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def _per_user(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"),
                                         F.sum("total_amount").alias("_spent"))


def top_customers(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The users with the highest total order amount (ties: smaller id first)."""
    t = read_sources(spark, source_dir)
    known = t["users"].select("user_id")
    spend = _per_user(t["orders"]).join(known, "user_id", "left_semi").filter(F.col("_spent").isNotNull())
    # A global top-k: each partition keeps its best rows before the final merge.
    best = spend.orderBy(F.col("_spent").desc(), F.col("user_id").asc()).limit(top)
    order = Window.orderBy(F.col("_spent").desc(), F.col("user_id").asc())  # at most ``top`` rows
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "user_id",
                       F.col("_spent").cast("decimal(20,2)").alias("total_spent"),
                       F.col("_orders").cast("bigint").alias("orders"))


def loyalty_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, orders and spend per loyalty status exactly as stored (NULL included)."""
    t = read_sources(spark, source_dir)
    members = distinct_rows(t["users"], ("user_id", "loyalty_status"))
    return (members.join(_per_user(t["orders"]), "user_id", "left")
            .groupBy("loyalty_status")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
                 F.sum("_spent").cast("decimal(20,2)").alias("total_spent")))


def customer_order_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many accounts placed each number of orders."""
    orders = read_source(spark, source_dir, "orders")
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    return per_user.groupBy("order_count").agg(F.count(F.lit(1)).alias("users"))


def first_order_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered user, the first order's time and the days since registration."""
    t = read_sources(spark, source_dir)
    pairs = distinct_rows(t["users"].filter(F.col("registration_date").isNotNull()),
                          ("user_id", "registration_date"))
    first = (_dated_orders(t["orders"]).groupBy("user_id")
             .agg(F.min("order_date").alias("first_order_at")))
    return (pairs.join(first, "user_id")
            .select("user_id", "registration_date", "first_order_at",
                    F.datediff(F.to_date("first_order_at"), F.col("registration_date"))
                     .cast("int").alias("days_to_first_order")))


def registration_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registration-month cohort, distinct members ordering in each later month."""
    t = read_sources(spark, source_dir)
    members = (t["users"].filter(F.col("registration_date").isNotNull())
               .select("user_id", month_label(F.col("registration_date")).alias("cohort_month"),
                       (F.year("registration_date") * 12 + F.month("registration_date")).alias("_cm"))
               .dropDuplicates())
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # A busy account's orders collapse to one row per month before the join.
    active_months = (_dated_orders(t["orders"])
                     .select("user_id", (F.year("order_date") * 12 + F.month("order_date")).alias("_om"))
                     .dropDuplicates())
    activity = (members.join(active_months, "user_id")
                .select("cohort_month", "user_id", (F.col("_om") - F.col("_cm")).alias("months_since"))
                .filter(F.col("months_since") >= 0))
    return (activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int"), "cohort_size", "active_users"))


def duplicate_user_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email keys (trimmed, lower-cased) shared by two or more user ids."""
    users = read_source(spark, source_dir, "users").filter(F.col("email").isNotNull())
    pairs = users.select(email_key(F.col("email")).alias("email_key"), "user_id").dropDuplicates()
    return (pairs.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("user_count"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
            .filter(F.col("user_count") >= 2))


# --------------------------------------------------------------------------
# Orders and lines that need attention
# --------------------------------------------------------------------------

def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no order line at all."""
    t = read_sources(spark, source_dir)
    return (t["orders"].join(t["order_details"].select("order_id"), "order_id", "left_anti")
            .select("order_id", "user_id", "order_date", "total_amount", "status"))


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's stored total against the sum of its distinct line totals."""
    t = read_sources(spark, source_dir)
    per_order = (_lines(t, "order_id", "total_price").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("lines_total")))
    joined = t["orders"].select("order_id", "total_amount").join(per_order, "order_id", "left")
    return joined.select("order_id", "total_amount",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         F.col("lines_total").cast("decimal(20,2)").alias("lines_total"),
                         (F.col("total_amount") - F.col("lines_total")).cast("decimal(21,2)").alias("difference"))


def line_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines whose total differs from quantity times unit price."""
    lines = distinct_lines(read_source(spark, source_dir, "order_details"))
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("price_per_unit")).cast("decimal(21,2)")
    return (lines.select("order_detail_id", "quantity", "price_per_unit", "total_price",
                         expected.alias("expected_total"))
                 .withColumn("difference", (F.col("total_price") - F.col("expected_total")).cast("decimal(22,2)"))
                 .filter(F.col("difference") != 0))


def uncategorized_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose category is NULL or names no category."""
    t = read_sources(spark, source_dir)
    known = t["product_categories"].select(F.col("category_id").alias("_known"))
    products = t["products"].select("product_id", "category_id")
    unknown = (products.filter(F.col("category_id").isNotNull())
               .join(known, F.col("category_id") == F.col("_known"), "left_anti")
               .withColumn("reason", F.lit("unknown")))
    missing = products.filter(F.col("category_id").isNull()).withColumn("reason", F.lit("null"))
    return missing.unionByName(unknown)


def sales_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct line by which of its parents exist: the category mart's lines and what it leaves out.

    Lines are summed per product before the products are joined, so a product
    on a large part of all lines is one row by then.
    """
    t = read_sources(spark, source_dir)
    found = F.lit(True)
    orders = t["orders"].select("order_id", found.alias("order_found")).dropDuplicates(["order_id"])
    categories = t["product_categories"].select("category_id", found.alias("_category")).dropDuplicates(["category_id"])
    products = (t["products"].join(categories, "category_id", "left")
                .groupBy("product_id").agg(F.max(F.coalesce("_category", F.lit(False))).alias("category_found"))
                .withColumn("product_found", found))
    per_product = (distinct_lines(t["order_details"]).join(orders, "order_id", "left")
                   .groupBy("product_id", F.coalesce("order_found", F.lit(False)).alias("order_found"))
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                        F.sum("total_price").alias("sales")))
    return (per_product.join(products, "product_id", "left")
            .groupBy("order_found", F.coalesce("product_found", F.lit(False)).alias("product_found"),
                     F.coalesce("category_found", F.lit(False)).alias("category_found"))
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                 F.sum("sales").cast("decimal(20,2)").alias("sales")))


# --------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: tables are views under their file names.
# --------------------------------------------------------------------------

DAILY_ORDER_SUMMARY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(COUNT(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""

ORDER_STATUS_MIX_BY_MONTH_SQL = """
WITH c AS (SELECT strftime(order_date, '%Y-%m') AS order_month, status, COUNT(*) AS n
           FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_month, status, CAST(n AS BIGINT) AS orders,
       CAST(n AS DOUBLE) / SUM(n) OVER (PARTITION BY order_month) AS share
FROM c
"""

ROLLING_7DAY_REVENUE_SQL = """
WITH d AS (SELECT CAST(order_date AS DATE) AS day, COALESCE(SUM(total_amount), 0) AS r
           FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
     cal AS (SELECT CAST(unnest(generate_series(CAST(MIN(day) AS TIMESTAMP), CAST(MAX(day) AS TIMESTAMP),
                                                INTERVAL 1 DAY)) AS DATE) AS day FROM d),
     f AS (SELECT cal.day, COALESCE(d.r, 0) AS r FROM cal LEFT JOIN d ON cal.day = d.day)
SELECT day AS order_day, CAST(r AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(r) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS rolling_7d
FROM f
"""

DELIVERY_BEFORE_ORDER_SQL = """
SELECT order_id, order_date, delivery_date,
       CAST(date_diff('day', delivery_date, CAST(order_date AS DATE)) AS INTEGER) AS days_early
FROM shop_orders
WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL AND delivery_date < CAST(order_date AS DATE)
"""

UNEXPECTED_ORDER_STATUS_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS orders FROM shop_orders
WHERE status IS NULL OR status NOT IN ('Pending', 'Completed', 'Cancelled')
GROUP BY status
"""

MONTHLY_SALES_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT strftime(o.order_date, '%Y-%m') AS order_month, c.category_id, c.name AS category_name,
       CAST(SUM(l.total_price) AS DECIMAL(20,2)) AS total_sales,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS num_orders
FROM l JOIN shop_orders o ON l.order_id = o.order_id
       JOIN products p ON l.product_id = p.product_id
       JOIN product_categories c ON p.category_id = c.category_id
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     a AS (SELECT c.category_id, l.product_id, SUM(l.total_price) AS revenue, SUM(l.quantity) AS units
           FROM l JOIN products p ON l.product_id = p.product_id
                  JOIN product_categories c ON p.category_id = c.category_id
           WHERE l.order_id IN (SELECT order_id FROM shop_orders)
           GROUP BY 1, 2),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id) AS rn FROM a)
SELECT category_id, CAST(rn AS INTEGER) AS rank, product_id,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(units AS BIGINT) AS units
FROM r WHERE rn <= 5
"""

PRODUCT_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM l GROUP BY product_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     p AS (SELECT order_id, COUNT(*) AS n, SUM(quantity) AS q FROM l GROUP BY 1)
SELECT CAST(COALESCE(p.n, 0) AS BIGINT) AS line_count, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(p.q), 0) AS BIGINT) AS units
FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id
GROUP BY 1
"""

STOCK_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     w AS (SELECT l.product_id, SUM(l.quantity) AS u
           FROM l JOIN shop_orders o ON l.order_id = o.order_id
           WHERE o.order_date >= TIMESTAMP '2026-12-02 00:00:00' AND o.order_date < TIMESTAMP '2027-01-01 00:00:00'
           GROUP BY 1)
SELECT p.product_id, p.stock_quantity, CAST(COALESCE(w.u, 0) AS BIGINT) AS units_30d,
       CASE WHEN COALESCE(w.u, 0) = 0 OR p.stock_quantity IS NULL THEN NULL
            ELSE CAST(p.stock_quantity AS DOUBLE) / (CAST(w.u AS DOUBLE) / 30.0) END AS days_of_cover
FROM products p LEFT JOIN w ON p.product_id = w.product_id
"""

PRICE_DEVIATION_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     s AS (SELECT product_id, COUNT(*) AS n, MIN(price_per_unit) AS lo, MAX(price_per_unit) AS hi,
                  SUM(CAST(price_per_unit * 100 AS BIGINT)) AS cents
           FROM l GROUP BY 1)
SELECT p.product_id, p.price AS catalogue_price, CAST(s.n AS BIGINT) AS lines,
       s.lo AS min_unit_price, s.hi AS max_unit_price,
       CAST(CAST(sign(s.cents) * ((abs(s.cents) * 20000 + s.n) // (2 * s.n)) AS DECIMAL(20,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS avg_unit_price
FROM products p JOIN s ON p.product_id = s.product_id
"""

TOP_CUSTOMERS_SQL = """
WITH s AS (SELECT user_id, SUM(total_amount) AS spent, COUNT(*) AS n FROM shop_orders
           WHERE user_id IN (SELECT user_id FROM shop_users) GROUP BY 1 HAVING SUM(total_amount) IS NOT NULL),
     r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY spent DESC, user_id) AS rn FROM s)
SELECT CAST(rn AS INTEGER) AS rank, user_id, CAST(spent AS DECIMAL(20,2)) AS total_spent, CAST(n AS BIGINT) AS orders
FROM r WHERE rn <= 100
"""

LOYALTY_TIER_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT user_id, loyalty_status FROM shop_users),
     o AS (SELECT user_id, COUNT(*) AS n, SUM(total_amount) AS s FROM shop_orders GROUP BY 1)
SELECT m.loyalty_status, CAST(COUNT(*) AS BIGINT) AS users, CAST(COALESCE(SUM(o.n), 0) AS BIGINT) AS orders,
       CAST(SUM(o.s) AS DECIMAL(20,2)) AS total_spent
FROM m LEFT JOIN o ON m.user_id = o.user_id GROUP BY 1
"""

CUSTOMER_ORDER_FREQUENCY_SQL = """
SELECT CAST(n AS BIGINT) AS order_count, CAST(COUNT(*) AS BIGINT) AS users
FROM (SELECT user_id, COUNT(*) AS n FROM shop_orders GROUP BY 1) GROUP BY 1
"""

FIRST_ORDER_LATENCY_SQL = """
WITH p AS (SELECT DISTINCT user_id, registration_date FROM shop_users WHERE registration_date IS NOT NULL),
     f AS (SELECT user_id, MIN(order_date) AS first_order_at FROM shop_orders
           WHERE order_date IS NOT NULL GROUP BY 1)
SELECT p.user_id, p.registration_date, f.first_order_at,
       CAST(date_diff('day', p.registration_date, CAST(f.first_order_at AS DATE)) AS INTEGER) AS days_to_first_order
FROM p JOIN f ON p.user_id = f.user_id
"""

REGISTRATION_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, strftime(registration_date, '%Y-%m') AS cohort_month,
                  year(registration_date) * 12 + month(registration_date) AS cm
           FROM shop_users WHERE registration_date IS NOT NULL),
     s AS (SELECT cohort_month, COUNT(*) AS n FROM m GROUP BY 1),
     a AS (SELECT DISTINCT m.cohort_month, m.user_id,
                  year(o.order_date) * 12 + month(o.order_date) - m.cm AS ms
           FROM m JOIN shop_orders o ON o.user_id = m.user_id WHERE o.order_date IS NOT NULL)
SELECT a.cohort_month, CAST(a.ms AS INTEGER) AS months_since, CAST(s.n AS BIGINT) AS cohort_size,
       CAST(COUNT(*) AS BIGINT) AS active_users
FROM a JOIN s ON a.cohort_month = s.cohort_month WHERE a.ms >= 0 GROUP BY 1, 2, 3
"""

DUPLICATE_USER_CANDIDATES_SQL = """
WITH p AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, user_id
           FROM shop_users WHERE email IS NOT NULL)
SELECT email_key, CAST(COUNT(*) AS BIGINT) AS user_count, list_sort(list(user_id)) AS user_ids
FROM p GROUP BY 1 HAVING COUNT(*) >= 2
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, user_id, order_date, total_amount, status FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_details)
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     p AS (SELECT order_id, COUNT(*) AS n, SUM(total_price) AS t FROM l GROUP BY 1)
SELECT o.order_id, o.total_amount, CAST(COALESCE(p.n, 0) AS BIGINT) AS lines,
       CAST(p.t AS DECIMAL(20,2)) AS lines_total, CAST(o.total_amount - p.t AS DECIMAL(21,2)) AS difference
FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id
"""

LINE_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT order_detail_id, quantity, price_per_unit, total_price,
       CAST(quantity * price_per_unit AS DECIMAL(21,2)) AS expected_total,
       CAST(total_price - quantity * price_per_unit AS DECIMAL(22,2)) AS difference
FROM l WHERE total_price <> quantity * price_per_unit
"""

UNCATEGORIZED_PRODUCTS_SQL = """
SELECT product_id, category_id, CASE WHEN category_id IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM products
WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM product_categories)
"""

SALES_MART_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     p AS (SELECT product_id, bool_or(category_id IS NOT NULL AND category_id IN
                    (SELECT category_id FROM product_categories WHERE category_id IS NOT NULL)) AS category_found
           FROM products GROUP BY product_id)
SELECT l.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS order_found,
       p.product_id IS NOT NULL AS product_found, COALESCE(p.category_found, false) AS category_found,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.total_price) AS DECIMAL(20,2)) AS sales
FROM l LEFT JOIN p ON l.product_id = p.product_id
GROUP BY 1, 2, 3
"""
