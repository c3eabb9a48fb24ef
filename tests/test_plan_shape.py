"""Plan shape: no cartesian products, nested-loop joins or row-at-a-time Python UDFs over table data."""

from __future__ import annotations

import pytest
from cartwheel.plans import analytics, marts, quality, replication, reports

PLANNED = [
    marts.sales_by_category_report, marts.user_activity_by_status_report, marts.category_sales_summary_report,
    reports.daily_order_summary, reports.monthly_sales_by_category, reports.top_products_per_category,
    reports.product_sales, reports.top_customers, reports.loyalty_tier_summary, reports.customer_order_frequency,
    reports.basket_size_distribution, reports.stock_coverage, reports.first_order_latency,
    reports.rolling_7day_revenue, reports.order_status_mix_by_month, reports.registration_cohort_retention,
    reports.orders_without_lines, reports.order_total_reconciliation, reports.line_total_mismatches,
    reports.delivery_before_order, reports.duplicate_user_candidates, reports.price_deviation_report,
    reports.unexpected_order_status, reports.uncategorized_products,
    quality.null_zero_timestamps_job, quality.validate_orders_extract, quality.primary_key_violations_job,
    quality.foreign_key_violations_job, quality.column_violations_job, quality.dedupe_order_lines,
    quality.dedupe_users, quality.users_conflicting_versions,
    replication.orders_change_capture, replication.status_transition_counts, replication.replica_reconciliation,
    analytics.approx_daily_distinct_buyers, analytics.approx_distinct_buyers_per_category,
    analytics.approx_order_amount_quantiles, analytics.sample_orders_by_status,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_forbidden_operators(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_line_dedup_prunes_unused_columns(spark, sf_dir):
    plan = reports.product_sales(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "price_per_unit" not in plan


def test_date_window_reaches_the_scan(spark, sf_dir):
    plan = reports.stock_coverage(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_cluster_settings_scale_with_input_and_cores():
    from cartwheel.session import cluster_conf
    big = cluster_conf(100 * 2**40, executor_cores=8, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    small = cluster_conf(10 * 2**30, executor_cores=8, executors=10)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)
