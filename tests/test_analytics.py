"""Scoring, baskets, the category tree, identity clusters, estimates and samples."""

from __future__ import annotations

import math
import random

import pytest

from cartwheel.operators.graph import ancestor_pairs, connected_components, resolve_roots
from cartwheel.operators.itemsets import top_pairs
from cartwheel.plans import analytics as a
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

CASES = [
    (a.rfm_scores, a.RFM_SCORES_SQL),
    (a.user_spend_deciles, a.USER_SPEND_DECILES_SQL),
    (a.late_orders_report, a.LATE_ORDERS_REPORT_SQL),
    (a.frequently_bought_together, a.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    (a.frequent_product_sets, a.FREQUENT_PRODUCT_SETS_SQL),
    (a.category_root_resolution, a.CATEGORY_ROOT_RESOLUTION_SQL),
    (a.category_sales_rollup, a.CATEGORY_SALES_ROLLUP_SQL),
    (a.user_identity_clusters, a.USER_IDENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_roots_on_a_made_up_tree(spark):
    cats = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 4), (5, 6), (6, 5), (7, 5), (8, 99), (9, 8)],
                                 "category_id int, parent_category_id int")
    got = {r.category_id: (r.root_id, r.depth, r.status) for r in resolve_roots(cats).collect()}
    assert got == {1: (1, 0, "ok"), 2: (1, 1, "ok"), 3: (1, 2, "ok"), 4: (None, None, "cycle"),
                   5: (None, None, "cycle"), 6: (None, None, "cycle"), 7: (None, None, "cycle"),
                   8: (None, None, "dangling"), 9: (None, None, "dangling")}
    pairs = {(r.category_id, r.ancestor_id) for r in ancestor_pairs(cats).collect()}
    assert {(3, 3), (3, 2), (3, 1)} <= pairs and (3, 4) not in pairs
    assert {(7, 7), (7, 5), (7, 6)} <= pairs and {p for p in pairs if p[0] == 7} == {(7, 7), (7, 5), (7, 6)}
    assert {p for p in pairs if p[0] == 9} == {(9, 9), (9, 8)}


def test_long_chain_components(spark):
    # made-up keys: user i shares key i with user i+1, a chain of 200 users
    rows = [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(199)] + [(500, "solo")]
    got = {r.user_id: r.component for r in connected_components(spark.createDataFrame(rows, "user_id long, key string"))
           .collect()}
    assert all(got[i] == 0 for i in range(200)) and got[500] == 500


@pytest.mark.parametrize("chain", [[0, *range(400, 0, -1)], random.Random(3).sample(range(300), 300)])
def test_components_of_chains_in_any_order(spark, chain):
    # made-up links: each user shares a key with the next one in the chain
    rows = [(u, f"k{i + d}") for i, u in enumerate(chain) for d in (0, 1)]
    found = connected_components(spark.createDataFrame(rows, "user_id long, key string")).collect()
    assert len(found) == len(chain) and {r.component for r in found} == {0}


def test_top_pairs_exact_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = {(o, p) for o in range(400) for p in rnd.sample(range(30), rnd.randint(1, 6))}
    b = spark.createDataFrame(sorted(rows), "order_id long, product_id long")
    got = [tuple(r) for r in top_pairs(b, 20, seed_items=4).collect()]
    counts = {}
    by_order = {}
    for o, p in rows:
        by_order.setdefault(o, set()).add(p)
    for items in by_order.values():
        for x in items:
            for y in items:
                if x < y:
                    counts[(x, y)] = counts.get((x, y), 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert got == [(i + 1, k[0], k[1], n) for i, (k, n) in enumerate(want)]


def _exact(sql, folder):
    return {r[0]: r[1] for r in duckdb_rows(sql, folder)}


def test_approx_daily_buyers_within_error(spark, sf_dir):
    exact = _exact("SELECT CAST(order_date AS DATE), COUNT(DISTINCT user_id) FROM shop_orders "
                   "WHERE order_date IS NOT NULL GROUP BY 1", sf_dir)
    got = {r.order_day: r.buyers_estimate for r in a.approx_daily_distinct_buyers(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_buyers_per_category_within_error(spark, sf_dir):
    exact = _exact("""WITH l AS (SELECT DISTINCT * FROM order_details)
        SELECT c.category_id, COUNT(DISTINCT o.user_id) FROM l JOIN shop_orders o ON l.order_id = o.order_id
        JOIN products p ON l.product_id = p.product_id JOIN product_categories c ON p.category_id = c.category_id
        GROUP BY 1""", sf_dir)
    got = {r.category_id: r.buyers_estimate for r in a.approx_distinct_buyers_per_category(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quantiles_rank_error(spark, sf_dir):
    values = sorted(r[0] for r in duckdb_rows("SELECT total_amount FROM shop_orders WHERE total_amount IS NOT NULL",
                                              sf_dir))
    n = len(values)
    for r in a.approx_order_amount_quantiles(spark, sf_dir).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - r.p * n) <= 0.01 * n for k in ranks), (r.p, r.value)


def test_approx_top_products_thresholds(spark, sf_dir):
    exact = _exact("SELECT product_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_details) GROUP BY 1", sf_dir)
    n = sum(exact.values())
    got = {r.product_id: r.lines_estimate for r in a.approx_top_products(spark, sf_dir).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(v - exact[p]) <= 0.001 * n for p, v in got.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_sizes_per_stratum(spark, scale):
    folder = data_dir(scale)
    strata = {r[0]: r[1] for r in duckdb_rows("SELECT status, COUNT(*) FROM shop_orders GROUP BY 1", folder)}
    sample = a.sample_orders_by_status(spark, folder)
    got = {r.status: r["count"] for r in sample.groupBy("status").count().collect()}
    for status, n in strata.items():
        k = got.get(status, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (status, k, n)
    assert sample.count() == sample.select("order_id").distinct().count()
    again = {r.order_id for r in a.sample_orders_by_status(spark, folder).collect()}
    assert again == {r.order_id for r in sample.collect()}
