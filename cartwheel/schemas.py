"""Declared shapes of the shop tables.

A :class:`TableSpec` carries what the shop's DDL declares for a table: column
names and Spark types in table order, the primary key, NOT NULL columns and the
character limits of VARCHAR columns.  Spark's Parquet tables enforce none of
these, so the checks in :mod:`cartwheel.operators.checks` test them as jobs.

Two profiles exist.  The *source* profile is the operational database; the
*replica* profile is the copy the marts read.  They differ in two columns that
narrow from BIGINT to INT: ``orders.user_id`` and ``order_details.product_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def text_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


INT = T.IntegerType()
BIGINT = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _users(user_id_type: T.DataType) -> TableSpec:
    return TableSpec("users", (
        Column("user_id", user_id_type),
        Column("first_name", TEXT, 50),
        Column("last_name", TEXT, 50),
        Column("email", TEXT, 100),
        Column("phone", TEXT, 15),
        Column("registration_date", DATE),
        Column("loyalty_status", TEXT, 10),
    ), key=("user_id",))


def _products(product_id_type: T.DataType) -> TableSpec:
    return TableSpec("products", (
        Column("product_id", product_id_type),
        Column("name", TEXT, 100),
        Column("description", TEXT),
        Column("category_id", INT),
        Column("price", MONEY),
        Column("stock_quantity", INT),
        Column("creation_date", DATE),
    ), key=("product_id",))


def _orders(user_id_type: T.DataType) -> TableSpec:
    return TableSpec("orders", (
        Column("order_id", BIGINT),
        Column("user_id", user_id_type, not_null=True),
        Column("order_date", TS),
        Column("total_amount", MONEY),
        Column("status", TEXT, 20),
        Column("delivery_date", DATE),
    ), key=("order_id",), foreign_keys=(("user_id", "users", "user_id"),))


def _order_details(product_id_type: T.DataType) -> TableSpec:
    return TableSpec("order_details", (
        Column("order_detail_id", BIGINT),
        Column("order_id", BIGINT, not_null=True),
        Column("product_id", product_id_type, not_null=True),
        Column("quantity", INT, not_null=True),
        Column("price_per_unit", MONEY, not_null=True),
        Column("total_price", MONEY, not_null=True),
    ), key=("order_detail_id",), foreign_keys=(("order_id", "orders", "order_id"),
                                               ("product_id", "products", "product_id")))


PRODUCT_CATEGORIES = TableSpec("product_categories", (
    Column("category_id", INT),
    Column("name", TEXT, 100),
    Column("parent_category_id", INT),
), key=("category_id",))

# Source profile: the operational database's DDL (SERIAL and INT map to INT,
# BIGSERIAL and BIGINT to BIGINT, VARCHAR and TEXT to STRING).
SOURCE = {
    "users": _users(INT),
    "products": _products(INT),
    "orders": _orders(BIGINT),
    "order_details": _order_details(BIGINT),
    "product_categories": PRODUCT_CATEGORIES,
}

# Replica profile: the copy the marts read; user_id and product_id are INT.
REPLICA = {
    "users": _users(INT),
    "products": _products(INT),
    "orders": _orders(INT),
    "order_details": _order_details(INT),
    "product_categories": PRODUCT_CATEGORIES,
}

# The marts.  total_spent is DECIMAL(20,2) rather than DECIMAL(10,2) so that
# a busy account's lifetime spend fits.
USER_ACTIVITY = TableSpec("user_activity", (
    Column("user_id", INT),
    Column("first_name", TEXT),
    Column("last_name", TEXT),
    Column("total_orders", INT),
    Column("total_spent", T.DecimalType(20, 2)),
))

SALES_BY_CATEGORY = TableSpec("sales_by_category", (
    Column("category_id", INT),
    Column("category_name", TEXT, 100),
    Column("total_sales", T.DecimalType(15, 2)),
    Column("total_quantity", INT),
    Column("num_orders", INT),
), key=("category_id",))

MARTS = {"user_activity": USER_ACTIVITY, "sales_by_category": SALES_BY_CATEGORY}

# Table order used by every multi-table job.
TABLE_ORDER = ("users", "products", "orders", "order_details", "product_categories")
