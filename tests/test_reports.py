"""Reports: each equals its check SQL over the sf0.01 extract."""

from __future__ import annotations

import pytest

from cartwheel.plans import reports as r
from tests.conftest import assert_same_rows

CASES = [
    (r.daily_order_summary, r.DAILY_ORDER_SUMMARY_SQL),
    (r.order_status_mix_by_month, r.ORDER_STATUS_MIX_BY_MONTH_SQL),
    (r.rolling_7day_revenue, r.ROLLING_7DAY_REVENUE_SQL),
    (r.delivery_before_order, r.DELIVERY_BEFORE_ORDER_SQL),
    (r.unexpected_order_status, r.UNEXPECTED_ORDER_STATUS_SQL),
    (r.monthly_sales_by_category, r.MONTHLY_SALES_BY_CATEGORY_SQL),
    (r.top_products_per_category, r.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (r.product_sales, r.PRODUCT_SALES_SQL),
    (r.basket_size_distribution, r.BASKET_SIZE_DISTRIBUTION_SQL),
    (r.stock_coverage, r.STOCK_COVERAGE_SQL),
    (r.price_deviation_report, r.PRICE_DEVIATION_REPORT_SQL),
    (r.top_customers, r.TOP_CUSTOMERS_SQL),
    (r.loyalty_tier_summary, r.LOYALTY_TIER_SUMMARY_SQL),
    (r.customer_order_frequency, r.CUSTOMER_ORDER_FREQUENCY_SQL),
    (r.first_order_latency, r.FIRST_ORDER_LATENCY_SQL),
    (r.registration_cohort_retention, r.REGISTRATION_COHORT_RETENTION_SQL),
    (r.duplicate_user_candidates, r.DUPLICATE_USER_CANDIDATES_SQL),
    (r.orders_without_lines, r.ORDERS_WITHOUT_LINES_SQL),
    (r.order_total_reconciliation, r.ORDER_TOTAL_RECONCILIATION_SQL),
    (r.line_total_mismatches, r.LINE_TOTAL_MISMATCHES_SQL),
    (r.sales_mart_reconciliation, r.SALES_MART_RECONCILIATION_SQL),
    (r.uncategorized_products, r.UNCATEGORIZED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_check_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, job, sql):
    from tests.conftest import data_dir
    odd = data_dir("odd")
    assert_same_rows(job(spark, odd), sql, odd)
