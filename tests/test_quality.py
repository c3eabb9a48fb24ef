"""Quality jobs: check SQL equality, dirty-input cases and numbering laws."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from cartwheel.plans import quality as q
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (q.null_zero_timestamps_job, q.NULL_ZERO_TIMESTAMPS_SQL),
    (q.load_orders_extract, q.LOAD_ORDERS_EXTRACT_SQL),
    (q.validate_orders_extract, q.VALIDATE_ORDERS_EXTRACT_SQL),
    (q.primary_key_violations_job, q.PRIMARY_KEY_VIOLATIONS_SQL),
    (q.foreign_key_violations_job, q.FOREIGN_KEY_VIOLATIONS_SQL),
    (q.column_violations_job, q.COLUMN_VIOLATIONS_SQL),
    (q.dedupe_order_lines, q.DEDUPE_ORDER_LINES_SQL),
    (q.dedupe_users, q.DEDUPE_USERS_SQL),
    (q.users_conflicting_versions, q.USERS_CONFLICTING_VERSIONS_SQL),
    (q.renumber_order_lines, q.RENUMBER_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_check_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_load_splits_every_distinct_row(spark, sf_dir, scratch):
    from cartwheel.sources.store import SnapshotStore
    good = q.load_orders_extract(spark, sf_dir, scratch).count()
    bad = SnapshotStore(spark, scratch).read("orders_quarantine")
    distinct = spark.read.parquet(f"{sf_dir}/orders_extract.parquet").distinct().count()
    assert good + bad.count() == distinct
    assert bad.filter(F.col("failing_column").isNull()).count() == 0


def test_schema_conformance(spark, sf_dir):
    rows = {(r.table_name, r.column_name): r for r in q.schema_conformance_check(spark, sf_dir).collect()}
    assert rows[("users", "user_id")].status == "type_differs"
    assert rows[("users", "user_id")].found_type == "BIGINT"
    assert rows[("users", "user_id")].expected_type == "INT"
    assert rows[("products", "product_id")].status == "type_differs"
    assert rows[("orders", "order_date")].status == "ok"
    assert rows[("orders", "order_date")].found_type == "TIMESTAMP_NTZ"
    assert rows[("order_details", "price_per_unit")].expected_type == "DECIMAL(10,2)"
    others = [r for r in rows.values() if r.status != "ok"]
    assert len(others) == 2


def test_decimal_kept_exact(spark):
    df = spark.createDataFrame([(D("2.675"),)], "x decimal(10,3)")
    assert df.select(F.col("x").cast("decimal(10,2)")).first()[0] == D("2.68")
