"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from cartwheel.session import build_session

SHOP_FILES = ("shop_users", "products", "product_categories", "shop_orders", "replica_orders",
              "orders_extract", "order_details")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # TEST_SESSION_TIME_ZONE runs the suite in another session time zone; the
    # jobs must not depend on it.
    session = build_session("local[4]", "cartwheel-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.sql.session.timeZone": os.environ.get("TEST_SESSION_TIME_ZONE", "UTC")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SHOP_FILES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rows = con.sql(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The Spark result equals the check SQL's rows, in any order."""
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(duckdb_rows(sql, folder))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cartwheel-test-")
