"""Seeded synthetic shop data of any size.

The five tables are generated parents first, with every declared foreign key
satisfied: orders point to existing users, order lines to existing orders and
products.  Rows start from ``spark.range`` and every random column is a hash
draw (:mod:`cartwheel.functions.draw`), so generation is distributed, and the
same seed gives the same rows however the work is split.

Value domains: names, emails and phone numbers of at most 15 characters;
registration and product creation dates in the decade of ``as_of``; one of
Gold, Silver, Bronze; category parents NULL half the time, otherwise 1..5;
prices 10.00..100.00; stock 1..500; orders by users 1..n, timestamped in the
year of ``as_of``, amounts 20.00..500.00, one of Pending, Completed,
Cancelled; 1 to 5 lines per order with quantity 1..10, unit price
10.00..100.00 and total = quantity x unit price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.draw import pick, uniform_cents, uniform_int
from cartwheel.operators.checks import foreign_key_violations
from cartwheel.operators.keys import consecutive_numbers
from cartwheel.schemas import SOURCE, TABLE_ORDER
from cartwheel.session import new_work_dir
from cartwheel.sources.store import SnapshotStore
from cartwheel.sources.tables import read_source

# Word lists for the generated text columns (our own, not tied to any data set).
FIRST_NAMES = ("Anna", "Boris", "Clara", "Daniel", "Elena", "Felix", "Greta", "Hugo", "Irina", "Jonas",
               "Katya", "Leon", "Maria", "Nikolai", "Olga", "Pavel", "Quinn", "Rosa", "Sergei", "Tanya",
               "Uma", "Viktor", "Wanda", "Yuri", "Zoe")
LAST_NAMES = ("Adams", "Baker", "Carter", "Dobrev", "Evans", "Fischer", "Garcia", "Hughes", "Ivanov", "Jensen",
              "Kowalski", "Larsen", "Morozov", "Novak", "Owens", "Petrov", "Quiroga", "Romanov", "Smirnov",
              "Turner", "Usov", "Volkov", "Walker", "Yates", "Zaitsev")
WORDS = ("amber", "basket", "cedar", "delta", "ember", "fable", "garnet", "harbor", "indigo", "juniper",
         "kettle", "lantern", "meadow", "nimbus", "orchid", "pebble", "quartz", "river", "saffron", "timber",
         "umbra", "velvet", "willow", "xenon", "yarrow", "zephyr")
TIERS = ("Gold", "Silver", "Bronze")
STATUSES = ("Pending", "Completed", "Cancelled")

DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 23, 59, 59)


def _decade_start(as_of: dt.datetime) -> dt.date:
    return dt.date(as_of.year - as_of.year % 10, 1, 1)


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def _date_in(seed: int, tag: str, row_id, start: dt.date, end: dt.date):
    return F.date_add(F.lit(start), uniform_int(seed, tag, row_id, 0, (end - start).days).cast("int"))


def generate_users(spark: SparkSession, n: int = 100, *, seed: int, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    uid = F.col("user_id")
    first = pick(seed, "first_name", uid, FIRST_NAMES)
    last = pick(seed, "last_name", uid, LAST_NAMES)
    phone = F.format_string("+1-%03d-%03d-%04d", uniform_int(seed, "phone_a", uid, 200, 999),
                            uniform_int(seed, "phone_b", uid, 0, 999), uniform_int(seed, "phone_c", uid, 0, 9999))
    return _ids(spark, n, "user_id").select(
        uid.cast("int").alias("user_id"), first.alias("first_name"), last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), uid.cast("string"), F.lit("@example.com")).alias("email"),
        F.substring(phone, 1, 15).alias("phone"),
        _date_in(seed, "registered", uid, _decade_start(as_of), as_of.date()).alias("registration_date"),
        pick(seed, "tier", uid, TIERS).alias("loyalty_status"))


def generate_categories(spark: SparkSession, n: int = 10, *, seed: int) -> DataFrame:
    cid = F.col("category_id")
    has_parent = uniform_int(seed, "has_parent", cid, 0, 1) == 1
    return _ids(spark, n, "category_id").select(
        cid.cast("int").alias("category_id"), pick(seed, "category_name", cid, WORDS).alias("name"),
        F.when(has_parent, uniform_int(seed, "parent", cid, 1, 5)).cast("int").alias("parent_category_id"))


def generate_products(spark: SparkSession, n: int = 100, n_categories: int = 10, *, seed: int,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    pid = F.col("product_id")
    words = [pick(seed, f"description_{i}", pid, WORDS) for i in range(8)]
    return _ids(spark, n, "product_id").select(
        pid.cast("int").alias("product_id"), pick(seed, "product_name", pid, WORDS).alias("name"),
        F.concat(F.initcap(F.concat_ws(" ", *words)), F.lit(".")).alias("description"),
        uniform_int(seed, "category", pid, 1, n_categories).cast("int").alias("category_id"),
        uniform_cents(seed, "price", pid, 1_000, 10_000).alias("price"),
        uniform_int(seed, "stock", pid, 1, 500).cast("int").alias("stock_quantity"),
        _date_in(seed, "created", pid, _decade_start(as_of), as_of.date()).alias("creation_date"))


def generate_orders(spark: SparkSession, n: int = 100, n_users: int = 100, *, seed: int,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    oid = F.col("order_id")
    year_start = dt.datetime(as_of.year, 1, 1)
    seconds = int((as_of - year_start).total_seconds())
    start = F.lit(year_start.isoformat(sep=" ")).cast("timestamp_ntz")
    return _ids(spark, n, "order_id").select(
        oid.cast("bigint").alias("order_id"),
        uniform_int(seed, "user", oid, 1, n_users).cast("bigint").alias("user_id"),
        F.timestamp_add("SECOND", uniform_int(seed, "ordered", oid, 0, seconds), start).alias("order_date"),
        uniform_cents(seed, "amount", oid, 2_000, 50_000).alias("total_amount"),
        pick(seed, "status", oid, STATUSES).alias("status"),
        _date_in(seed, "delivered", oid, year_start.date(), as_of.date()).alias("delivery_date"))


def generate_order_details(orders: DataFrame, products: DataFrame, *, seed: int) -> DataFrame:
    """1 to 5 lines for every given order, each with a product drawn from the given products.

    Products are numbered 1..m in id order (ids may have gaps) and each line
    draws a position, so every line names an existing product.  Line ids are
    numbered 1..n in (order_id, line) order.
    """
    numbered = consecutive_numbers(products.select("product_id"), ["product_id"], "_position")
    m = numbered.count()
    if m == 0:
        raise ValueError("order lines need at least one product")
    oid = F.col("order_id")
    lines = (orders.select("order_id", uniform_int(seed, "line_count", oid, 1, 5).alias("_k"))
             .select("order_id", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("_line")))
    line_id = F.concat_ws("-", oid.cast("string"), F.col("_line").cast("string"))
    lines = lines.select("order_id", "_line",
                         uniform_int(seed, "product", line_id, 1, m).alias("_position"),
                         uniform_int(seed, "quantity", line_id, 1, 10).cast("int").alias("quantity"),
                         uniform_cents(seed, "unit_price", line_id, 1_000, 10_000).alias("price_per_unit"))
    priced = lines.join(numbered, "_position").withColumn(
        "total_price", (F.col("quantity").cast("decimal(10,0)") * F.col("price_per_unit")).cast("decimal(10,2)"))
    keyed = consecutive_numbers(priced, ["order_id", "_line"], "order_detail_id")
    return keyed.select("order_detail_id", "order_id", F.col("product_id").cast("bigint"), "quantity",
                        "price_per_unit", "total_price")


def generate_shop(spark: SparkSession, *, users: int = 100, categories: int = 10, products: int = 100,
                  orders: int = 100, seed: int = 42, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All five tables, parents first, with every declared foreign key satisfied."""
    product_rows = generate_products(spark, products, categories, seed=seed, as_of=as_of)
    order_rows = generate_orders(spark, orders, users, seed=seed, as_of=as_of)
    return {
        "users": generate_users(spark, users, seed=seed, as_of=as_of),
        "product_categories": generate_categories(spark, categories, seed=seed),
        "products": product_rows,
        "orders": order_rows,
        "order_details": generate_order_details(order_rows, product_rows, seed=seed),
    }


def generate_shop_data(spark: SparkSession, source_dir: str, store_root: str | None = None,
                       seed: int = 42) -> DataFrame:
    """Generate a shop the size of the given extract and store it; report rows and orphans.

    Sizes are the given tables' row counts (distinct users, categories,
    products, orders).  The generated tables are stored in a snapshot store and
    checked for foreign-key orphans, which must be zero.
    """
    sizes = {
        "users": read_source(spark, source_dir, "users").select("user_id").distinct().count(),
        "categories": read_source(spark, source_dir, "product_categories").count(),
        "products": read_source(spark, source_dir, "products").count(),
        "orders": read_source(spark, source_dir, "orders").count(),
    }
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "generated"))
    tables = generate_shop(spark, seed=seed, **sizes)
    for name in TABLE_ORDER:
        store.replace(name, tables[name].select(*SOURCE[name].names))
    stored = {name: store.read(name) for name in TABLE_ORDER}
    orphans = {
        "orders": foreign_key_violations(stored["orders"], "user_id", stored["users"], "user_id", "order_id").count(),
        "order_details": (foreign_key_violations(stored["order_details"], "order_id", stored["orders"], "order_id",
                                                 "order_detail_id").count()
                          + foreign_key_violations(stored["order_details"], "product_id", stored["products"],
                                                   "product_id", "order_detail_id").count()),
    }
    rows = [(name, store.row_count(name), orphans.get(name, 0)) for name in TABLE_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows bigint, orphans bigint")
