"""Data-quality jobs: the orders text export, key and column rules, duplicates.

The legacy side exports orders as text.  ``load_orders_extract`` converts it to
the replica's types: rows that convert cleanly are loaded, the rest go to a
quarantine table with their original text and the first column that failed.
``validate_orders_extract`` lists every failing value under the same rules.

Conversion rules, in order: the exact zero timestamp becomes NULL; surrounding
white space is ignored except in ``status``; empty text is invalid (not NULL);
``order_id`` must be an integer fitting BIGINT; ``user_id`` must be present and
fit INT; ``order_date`` must be NULL or a real ``YYYY-MM-DD HH:MM:SS``;
``total_amount`` NULL or digits with an optional minus and at most two
decimals after a dot, fitting DECIMAL(10,2); ``delivery_date`` NULL or a real
``YYYY-MM-DD``; ``status`` NULL or at most 20 characters.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.parse import amount_ok, date_ok, integer_ok, timestamp_ok
from cartwheel.functions.text import null_if_zero_timestamp, strip_spaces
from cartwheel.operators.checks import (column_violations, foreign_key_violations,
                                        primary_key_violations, schema_differences)
from cartwheel.operators.clean import null_zero_timestamps
from cartwheel.operators.dedupe import conflicting_versions, distinct_rows
from cartwheel.operators.keys import consecutive_numbers
from cartwheel.schemas import SOURCE, TABLE_ORDER
from cartwheel.session import bounded_tasks, ensure_checkpoint_dir, new_work_dir
from cartwheel.sources.store import SnapshotStore
from cartwheel.sources.tables import (EXTRACT_COLUMNS, SOURCE_FILES, read_file, read_orders_extract,
                                      read_source, read_sources)

PRIMARY_KEYS = {"users": "user_id", "products": "product_id", "orders": "order_id",
                "order_details": "order_detail_id", "product_categories": "category_id"}


# --------------------------------------------------------------------------
# The orders text export
# --------------------------------------------------------------------------

def null_zero_timestamps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders export with the zero timestamp turned into NULL in every column."""
    return null_zero_timestamps(read_orders_extract(spark, source_dir))


def _prepared(raw: DataFrame) -> DataFrame:
    """Add ``_v_<column>`` (cleaned text) and ``_ok_<column>`` (converts) columns."""
    cleaned = {c: null_if_zero_timestamp(F.col(c)) for c in EXTRACT_COLUMNS}
    value = {c: (cleaned[c] if c == "status" else strip_spaces(cleaned[c])) for c in EXTRACT_COLUMNS}
    ok: dict[str, Column] = {
        "order_id": value["order_id"].isNotNull() & integer_ok(value["order_id"], "bigint"),
        "user_id": value["user_id"].isNotNull() & integer_ok(value["user_id"], "int"),
        "order_date": value["order_date"].isNull() | timestamp_ok(value["order_date"]),
        "total_amount": value["total_amount"].isNull() | amount_ok(value["total_amount"]),
        "status": value["status"].isNull() | ((F.char_length(value["status"]) <= 20)
                                              & (value["status"] != "")),
        "delivery_date": value["delivery_date"].isNull() | date_ok(value["delivery_date"]),
    }
    cols = {f"_v_{c}": value[c] for c in EXTRACT_COLUMNS}
    cols.update({f"_ok_{c}": F.coalesce(ok[c], F.lit(False)) for c in EXTRACT_COLUMNS})
    return raw.withColumns(cols)


def _first_failure() -> Column:
    expr = F.lit(None).cast("string")
    for c in reversed(EXTRACT_COLUMNS):
        expr = F.when(~F.col(f"_ok_{c}"), F.lit(c)).otherwise(expr)
    return expr


def _typed(prepared: DataFrame) -> DataFrame:
    return prepared.select(
        F.col("_v_order_id").cast("bigint").alias("order_id"),
        F.col("_v_user_id").cast("int").alias("user_id"),
        F.col("_v_order_date").cast("timestamp_ntz").alias("order_date"),
        F.col("_v_total_amount").cast("decimal(10,2)").alias("total_amount"),
        F.col("_v_status").alias("status"),
        F.col("_v_delivery_date").cast("date").alias("delivery_date"),
    )


def classify_orders_extract(extract: DataFrame) -> DataFrame:
    """The export's rows with ``failing_column``: NULL for a good row, else the
    first column, in table order, whose value does not convert."""
    return _prepared(extract).withColumn("failing_column", _first_failure())


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed orders from the rows that convert cleanly."""
    return _typed(classified.filter(F.col("failing_column").isNull()))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rows that do not convert, with their original text and the failing column."""
    return classified.filter(F.col("failing_column").isNotNull()).select(*EXTRACT_COLUMNS, "failing_column")


def load_orders_extract(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the export's clean rows as typed orders and quarantine the rest.

    Works on the distinct rows of the export; good plus quarantined rows equal
    them.  Both tables are published to the store and the typed table is
    returned as stored.  The classified rows are persisted once so the two
    writes do not repeat the deduplicating shuffle.
    """
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "extract-load"))
    classified = (classify_orders_extract(distinct_rows(read_orders_extract(spark, source_dir), EXTRACT_COLUMNS))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        store.replace("orders_quarantine", quarantine_rows(classified))
        store.replace("orders_loaded", good_rows(classified))
    finally:
        classified.unpersist()
    return store.read("orders_loaded")


def validate_orders_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value of the export that would not convert: ``order_id, column_name, value``."""
    prepared = _prepared(distinct_rows(read_orders_extract(spark, source_dir), EXTRACT_COLUMNS))
    failures = F.array(*[
        F.when(~F.col(f"_ok_{c}"), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in EXTRACT_COLUMNS])
    return (prepared.select("order_id", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("_f"))
                    .select("order_id", "_f.column_name", "_f.value"))


# --------------------------------------------------------------------------
# Key and column rules over the source tables
# --------------------------------------------------------------------------

def primary_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the five source tables, with row counts."""
    t = read_sources(spark, source_dir)
    parts = [primary_key_violations(t[name], PRIMARY_KEYS[name])
             .select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "row_count")
             for name in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of unknown users and lines of unknown orders or products."""
    ensure_checkpoint_dir(spark)
    t = read_sources(spark, source_dir)
    checks = [("orders", "user_id", t["orders"], t["users"], "user_id", "order_id"),
              ("order_details", "order_id", t["order_details"], t["orders"], "order_id", "order_detail_id"),
              ("order_details", "product_id", t["order_details"], t["products"], "product_id", "order_detail_id")]
    out = None
    for table, column, child, parent, parent_column, key in checks:
        part = (foreign_key_violations(child, column, parent, parent_column, key)
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.col("row_key").cast("bigint"), F.col("value").cast("bigint")))
        out = part if out is None else out.unionByName(part)
    with bounded_tasks(spark, t["order_details"], t["orders"]):
        return out.checkpoint()


def column_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in NOT NULL columns, over-long text and integers that do not fit INT."""
    t = read_sources(spark, source_dir)
    out = None
    for name in TABLE_ORDER:
        spec = SOURCE[name]
        not_null = spec.names if name == "order_details" else spec.not_null
        part = (column_violations(t[name], spec, PRIMARY_KEYS[name], not_null=not_null)
                .select(F.lit(name).alias("table_name"), "row_key", "column_name", "rule"))
        out = part if out is None else out.unionByName(part)
    return out


def schema_conformance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract's stored columns and types against the declared source schema.

    Only the Parquet footers are read, so the check runs before any table is
    loaded and costs the same at any size.
    """
    out = None
    for name in TABLE_ORDER:
        found = read_file(spark, source_dir, SOURCE_FILES[name]).schema
        part = schema_differences(spark, name, found, SOURCE[name])
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Duplicates and keys
# --------------------------------------------------------------------------

def dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each distinct order line."""
    return distinct_rows(read_source(spark, source_dir, "order_details"))


def dedupe_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each distinct users row; conflicting versions are all kept."""
    return distinct_rows(read_source(spark, source_dir, "users"))


def users_conflicting_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids carried with several distinct rows, and which columns differ."""
    return conflicting_versions(read_source(spark, source_dir, "users"), "user_id")


def renumber_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """A gap-free key 1..n for the distinct lines, in ascending order_detail_id."""
    ids = distinct_rows(read_source(spark, source_dir, "order_details"), ("order_detail_id",))
    return consecutive_numbers(ids, ["order_detail_id"], "line_key")


# --------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: tables are views under their file names.
# --------------------------------------------------------------------------

_ZERO = "'0000-00-00 00:00:00'"
_TRIM = "regexp_replace(NULLIF({c}, " + _ZERO + "), '^\\s+|\\s+$', '', 'g')"

_EXTRACT_CHECKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM orders_extract),
     c AS (SELECT d.*, {_TRIM.format(c='order_id')} AS v_order_id, {_TRIM.format(c='user_id')} AS v_user_id,
                  {_TRIM.format(c='order_date')} AS v_order_date, {_TRIM.format(c='total_amount')} AS v_total_amount,
                  NULLIF(status, {_ZERO}) AS v_status, {_TRIM.format(c='delivery_date')} AS v_delivery_date
           FROM d),
     v AS (SELECT c.*,
         COALESCE(v_order_id IS NOT NULL AND regexp_full_match(v_order_id, '-?[0-9]+')
                  AND TRY_CAST(v_order_id AS BIGINT) IS NOT NULL, false) AS ok_order_id,
         COALESCE(v_user_id IS NOT NULL AND regexp_full_match(v_user_id, '-?[0-9]+')
                  AND TRY_CAST(v_user_id AS INTEGER) IS NOT NULL, false) AS ok_user_id,
         COALESCE(v_order_date IS NULL OR (regexp_full_match(v_order_date,
                  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  AND TRY_CAST(v_order_date AS TIMESTAMP) IS NOT NULL), false) AS ok_order_date,
         COALESCE(v_total_amount IS NULL OR (regexp_full_match(v_total_amount, '-?[0-9]+(\\.[0-9]{{1,2}})?')
                  AND TRY_CAST(v_total_amount AS DECIMAL(10,2)) IS NOT NULL), false) AS ok_total_amount,
         COALESCE(v_status IS NULL OR (length(v_status) <= 20 AND v_status <> ''), false) AS ok_status,
         COALESCE(v_delivery_date IS NULL OR (regexp_full_match(v_delivery_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND TRY_CAST(v_delivery_date AS DATE) IS NOT NULL), false) AS ok_delivery_date
         FROM c)
"""

LOAD_ORDERS_EXTRACT_SQL = _EXTRACT_CHECKS_SQL + """
SELECT CAST(v_order_id AS BIGINT) AS order_id, CAST(v_user_id AS INTEGER) AS user_id,
       CAST(v_order_date AS TIMESTAMP) AS order_date, CAST(v_total_amount AS DECIMAL(10,2)) AS total_amount,
       v_status AS status, CAST(v_delivery_date AS DATE) AS delivery_date
FROM v
WHERE ok_order_id AND ok_user_id AND ok_order_date AND ok_total_amount AND ok_status AND ok_delivery_date
"""

VALIDATE_ORDERS_EXTRACT_SQL = _EXTRACT_CHECKS_SQL + """
SELECT order_id, 'order_id' AS column_name, order_id AS value FROM v WHERE NOT ok_order_id
UNION ALL SELECT order_id, 'user_id', user_id FROM v WHERE NOT ok_user_id
UNION ALL SELECT order_id, 'order_date', order_date FROM v WHERE NOT ok_order_date
UNION ALL SELECT order_id, 'total_amount', total_amount FROM v WHERE NOT ok_total_amount
UNION ALL SELECT order_id, 'status', status FROM v WHERE NOT ok_status
UNION ALL SELECT order_id, 'delivery_date', delivery_date FROM v WHERE NOT ok_delivery_date
"""

NULL_ZERO_TIMESTAMPS_SQL = f"""
SELECT NULLIF(order_id, {_ZERO}) AS order_id, NULLIF(user_id, {_ZERO}) AS user_id,
       NULLIF(order_date, {_ZERO}) AS order_date, NULLIF(total_amount, {_ZERO}) AS total_amount,
       NULLIF(status, {_ZERO}) AS status, NULLIF(delivery_date, {_ZERO}) AS delivery_date
FROM orders_extract
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM shop_users GROUP BY user_id HAVING COUNT(*) > 1 OR user_id IS NULL
UNION ALL SELECT 'products', CAST(product_id AS BIGINT), COUNT(*) FROM products
GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'orders', CAST(order_id AS BIGINT), COUNT(*) FROM shop_orders
GROUP BY order_id HAVING COUNT(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'order_details', CAST(order_detail_id AS BIGINT), COUNT(*) FROM order_details
GROUP BY order_detail_id HAVING COUNT(*) > 1 OR order_detail_id IS NULL
UNION ALL SELECT 'product_categories', CAST(category_id AS BIGINT), COUNT(*) FROM product_categories
GROUP BY category_id HAVING COUNT(*) > 1 OR category_id IS NULL
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT DISTINCT 'orders' AS table_name, 'user_id' AS column_name, CAST(order_id AS BIGINT) AS row_key,
       CAST(user_id AS BIGINT) AS value
FROM shop_orders WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_details', 'order_id', order_detail_id, order_id FROM order_details
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_details', 'product_id', order_detail_id, product_id FROM order_details
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""

COLUMN_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS row_key, 'first_name' AS column_name, 'too_long' AS rule
  FROM shop_users WHERE length(first_name) > 50
  UNION ALL SELECT 'users', user_id, 'last_name', 'too_long' FROM shop_users WHERE length(last_name) > 50
  UNION ALL SELECT 'users', user_id, 'email', 'too_long' FROM shop_users WHERE length(email) > 100
  UNION ALL SELECT 'users', user_id, 'phone', 'too_long' FROM shop_users WHERE length(phone) > 15
  UNION ALL SELECT 'users', user_id, 'loyalty_status', 'too_long' FROM shop_users WHERE length(loyalty_status) > 10
  UNION ALL SELECT 'users', user_id, 'user_id', 'out_of_range' FROM shop_users
            WHERE user_id IS NOT NULL AND TRY_CAST(user_id AS INTEGER) IS NULL
  UNION ALL SELECT 'products', product_id, 'name', 'too_long' FROM products WHERE length(name) > 100
  UNION ALL SELECT 'products', product_id, 'product_id', 'out_of_range' FROM products
            WHERE product_id IS NOT NULL AND TRY_CAST(product_id AS INTEGER) IS NULL
  UNION ALL SELECT 'orders', order_id, 'user_id', 'not_null' FROM shop_orders WHERE user_id IS NULL
  UNION ALL SELECT 'orders', order_id, 'status', 'too_long' FROM shop_orders WHERE length(status) > 20
  UNION ALL SELECT 'orders', order_id, 'user_id', 'out_of_range' FROM shop_orders
            WHERE user_id IS NOT NULL AND TRY_CAST(user_id AS INTEGER) IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'order_detail_id', 'not_null' FROM order_details
            WHERE order_detail_id IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'order_id', 'not_null' FROM order_details WHERE order_id IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'product_id', 'not_null' FROM order_details WHERE product_id IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'quantity', 'not_null' FROM order_details WHERE quantity IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'price_per_unit', 'not_null' FROM order_details
            WHERE price_per_unit IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'total_price', 'not_null' FROM order_details
            WHERE total_price IS NULL
  UNION ALL SELECT 'order_details', order_detail_id, 'product_id', 'out_of_range' FROM order_details
            WHERE product_id IS NOT NULL AND TRY_CAST(product_id AS INTEGER) IS NULL
  UNION ALL SELECT 'product_categories', category_id, 'name', 'too_long' FROM product_categories
            WHERE length(name) > 100
)
"""

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_details"

DEDUPE_USERS_SQL = "SELECT DISTINCT * FROM shop_users"

RENUMBER_ORDER_LINES_SQL = """
SELECT order_detail_id, ROW_NUMBER() OVER (ORDER BY order_detail_id) AS line_key
FROM (SELECT DISTINCT order_detail_id FROM order_details)
"""

_DIFFERS = ("CASE WHEN COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 "
            "THEN '{c}' END")

USERS_CONFLICTING_VERSIONS_SQL = """
WITH d AS (SELECT user_id, first_name, last_name, email, phone, registration_date, loyalty_status,
                  COUNT(*) AS c FROM shop_users GROUP BY ALL)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS versions, CAST(SUM(c) AS BIGINT) AS rows,
       list_filter([""" + ", ".join(_DIFFERS.format(c=c) for c in
                                    ("first_name", "last_name", "email", "phone", "registration_date",
                                     "loyalty_status")) + """], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY user_id HAVING COUNT(*) > 1
"""
