"""Readers for the shop's extract files.

The operational database arrives as one Parquet file per table in a folder:
``shop_users``, ``products``, ``shop_orders``, ``order_details``,
``product_categories``, the previous replica of orders (``replica_orders``) and
the legacy text export of orders (``orders_extract``).  Readers return lazy
DataFrames, so each job's column selection and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# File name of each logical source table inside an extract folder.
SOURCE_FILES = {
    "users": "shop_users",
    "products": "products",
    "orders": "shop_orders",
    "order_details": "order_details",
    "product_categories": "product_categories",
}

EXTRACT_COLUMNS = ("order_id", "user_id", "order_date", "total_amount", "status", "delivery_date")
EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXTRACT_COLUMNS])

# Column layout of each extract file.  Reading with a known schema skips
# Spark's schema-inference job (one per file and query).  The source system
# writes ids as BIGINT; the declared DDL types are checked separately by the
# schema conformance job, which reads the files' own footers.
FILE_SCHEMAS = {
    "shop_users": "user_id bigint, first_name string, last_name string, email string, phone string, "
                  "registration_date date, loyalty_status string",
    "products": "product_id bigint, name string, description string, category_id int, price decimal(10,2), "
                "stock_quantity int, creation_date date",
    "product_categories": "category_id int, name string, parent_category_id int",
    "shop_orders": "order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), "
                   "status string, delivery_date date",
    "replica_orders": "order_id bigint, user_id int, order_date timestamp_ntz, total_amount decimal(10,2), "
                      "status string, delivery_date date",
    "order_details": "order_detail_id bigint, order_id bigint, product_id bigint, quantity int, "
                     "price_per_unit decimal(10,2), total_price decimal(10,2)",
}


def read_file(spark: SparkSession, folder: str, file_name: str,
              schema: T.StructType | str | None = None) -> DataFrame:
    """Read one extract file; without ``schema`` the file's own footer decides."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{file_name}.parquet")


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table by its logical name (users, products, orders, ...)."""
    name = SOURCE_FILES[table]
    return read_file(spark, folder, name, FILE_SCHEMAS.get(name))


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five source tables by logical name."""
    return {name: read_source(spark, folder, name) for name in SOURCE_FILES}


def read_replica_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders replica as the previous refresh left it."""
    return read_file(spark, folder, "replica_orders", FILE_SCHEMAS["replica_orders"])


def read_orders_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy orders export, every column read as text."""
    return read_file(spark, folder, "orders_extract", EXTRACT_SCHEMA)
