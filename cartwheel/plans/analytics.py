"""Customer scoring, ordering anomalies, baskets, the category tree and estimates.

Global rankings (RFM scores, spend deciles) use the range-partitioned
numbering of :mod:`cartwheel.operators.keys`; the out-of-order report uses the
partitioned running maximum of :mod:`cartwheel.operators.sequence`.  Baskets
use the pruned pair counting of :mod:`cartwheel.operators.itemsets`, the
category tree and the identity clusters the iterative joins of
:mod:`cartwheel.operators.graph`.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import email_key, phone_digits
from cartwheel.operators.graph import ancestor_pairs, connected_components, resolve_roots
from cartwheel.operators.itemsets import baskets, frequent_itemsets, top_pairs
from cartwheel.operators.keys import equal_groups
from cartwheel.operators.sequence import prior_max
from cartwheel.plans.marts import counted_lines, distinct_lines, with_category
from cartwheel.session import bounded_tasks, new_work_dir
from cartwheel.sources.tables import read_source, read_sources


# --------------------------------------------------------------------------
# Customer scoring
# --------------------------------------------------------------------------

def rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per buying user, scored 5 (best) to 1.

    For each measure users are ordered best first (ties: smaller id) and cut
    into five groups whose sizes differ by at most one, larger groups first.
    """
    t = read_sources(spark, source_dir)
    known = t["users"].select("user_id")
    per_user = (t["orders"].groupBy("user_id")
                .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                     F.sum("total_amount").alias("_spent"))
                .filter(F.col("_last").isNotNull())
                .join(known, "user_id", "left_semi")
                .select("user_id",
                        F.datediff(F.lit(as_of), F.to_date("_last")).cast("int").alias("recency_days"),
                        "frequency",
                        F.coalesce("_spent", F.lit(0)).cast("decimal(20,2)").alias("monetary")))
    scored = equal_groups(per_user, [F.col("recency_days").asc(), F.col("user_id").asc()], 5, "_r")
    scored = equal_groups(scored, [F.col("frequency").desc(), F.col("user_id").asc()], 5, "_f")
    scored = equal_groups(scored, [F.col("monetary").desc(), F.col("user_id").asc()], 5, "_m")
    return scored.select("user_id", "recency_days", "frequency", "monetary",
                         *[(F.lit(6) - F.col(f"_{m}")).cast("int").alias(f"{m}_score") for m in "rfm"])


def user_spend_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying users cut into ten equal groups by total spend (decile 1 lowest)."""
    orders = read_source(spark, source_dir, "orders")
    spend = (orders.groupBy("user_id").agg(F.sum("total_amount").alias("spend"))
             .filter(F.col("spend").isNotNull()))
    grouped = equal_groups(spend, [F.col("spend").asc(), F.col("user_id").asc()], 10, "decile")
    return grouped.groupBy("decile").agg(F.count(F.lit(1)).alias("users"),
                                         F.min("spend").cast("decimal(20,2)").alias("min_spend"),
                                         F.max("spend").cast("decimal(20,2)").alias("max_spend"))


def late_orders_report(spark: SparkSession, source_dir: str, tolerance_seconds: int = 86_400) -> DataFrame:
    """Orders placed more than a day before an order with a smaller id."""
    orders = read_source(spark, source_dir, "orders").filter(F.col("order_date").isNotNull())
    with_prior = prior_max(orders.select("order_id", "order_date"), "order_id", "order_date")
    lateness = F.timestamp_diff("SECOND", F.col("order_date"), F.col("prior_max"))
    return (with_prior.withColumn("lateness_seconds", lateness.cast("bigint"))
            .filter(F.col("lateness_seconds") > tolerance_seconds)
            .select("order_id", "order_date", "prior_max", "lateness_seconds"))


# --------------------------------------------------------------------------
# Baskets
# --------------------------------------------------------------------------

def frequently_bought_together(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The product pairs found together in the most orders (ties: smaller ids first)."""
    return top_pairs(baskets(read_source(spark, source_dir, "order_details")), top)


def frequent_product_sets(spark: SparkSession, source_dir: str, min_support: str = "0.005") -> DataFrame:
    """Every set of one to three products in at least ``min_support`` of the orders."""
    return frequent_itemsets(baskets(read_source(spark, source_dir, "order_details")), min_support)


# --------------------------------------------------------------------------
# The category tree
# --------------------------------------------------------------------------

def category_root_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's top-level ancestor and depth, or whether its chain dangles or loops."""
    return resolve_roots(read_source(spark, source_dir, "product_categories"))


def category_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each category together with all of its descendants.

    Counted lines are first reduced to one row per (category, order), then
    credited to the category and each of its ancestors.
    """
    t = read_sources(spark, source_dir)
    with bounded_tasks(spark, t["order_details"]):
        per_order = (counted_lines(t["order_details"], t["orders"], t["products"], t["product_categories"])
                     .groupBy("category_id", "order_id")
                     .agg(F.sum("total_price").alias("_sales"), F.sum("quantity").alias("_units")))
        # Stored, so that the size of the files decides how the (few) pairs are joined.
        ancestors = ancestor_pairs(t["product_categories"])
        path = new_work_dir(spark, "ancestors")
        ancestors.coalesce(1).write.parquet(path)
        credited = per_order.join(spark.read.schema(ancestors.schema).parquet(path), "category_id")
        per_ancestor_order = (credited.groupBy("ancestor_id", "order_id")
                              .agg(F.sum("_sales").alias("_sales"), F.sum("_units").alias("_units")))
        return (per_ancestor_order.groupBy("ancestor_id")
                .agg(F.sum("_sales").cast("decimal(20,2)").alias("subtree_sales"),
                     F.sum("_units").cast("bigint").alias("subtree_quantity"),
                     F.count(F.lit(1)).alias("subtree_orders"))
                .select(F.col("ancestor_id").cast("int").alias("category_id"),
                        "subtree_sales", "subtree_quantity", "subtree_orders")
                .checkpoint())


# --------------------------------------------------------------------------
# Identities
# --------------------------------------------------------------------------

def identity_keys(users: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """``user_id, key`` pairs: the normalised email and the phone digits (when long enough)."""
    emails = (users.filter(F.col("email").isNotNull())
              .select("user_id", F.concat(F.lit("e:"), email_key(F.col("email"))).alias("key")))
    digits = phone_digits(F.col("phone"))
    phones = (users.filter(F.col("phone").isNotNull() & (F.length(digits) >= min_phone_digits))
              .select("user_id", F.concat(F.lit("p:"), digits).alias("key")))
    return emails.unionByName(phones)


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids linked by a shared email or phone, directly or through others.

    One row per user in a cluster of two or more, labelled by its smallest id.
    """
    users = read_source(spark, source_dir, "users")
    labels = connected_components(identity_keys(users), "user_id", "key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.filter(F.col("cluster_size") >= 2), "component")
            .select("user_id", F.col("component").alias("cluster_id"), "cluster_size"))


# --------------------------------------------------------------------------
# Estimates and samples
# --------------------------------------------------------------------------

def distinct_estimate(col: str, lg_k: int = 16):
    """An HLL sketch estimate of the distinct values of ``col``.

    The sketch keeps exact hash lists while a group is small and switches to
    2^lg_k registers (relative standard error about 1.04 / 2^(lg_k/2), 0.4 %
    at 16) when it grows, so small groups are counted exactly and large ones
    in bounded memory.  Sketches merge across partitions before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_distinct_buyers(spark: SparkSession, source_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct buyers per order day, estimated with an HLL sketch."""
    orders = read_source(spark, source_dir, "orders").filter(F.col("order_date").isNotNull())
    return (orders.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(distinct_estimate("user_id", lg_k).alias("buyers_estimate")))


def approx_distinct_buyers_per_category(spark: SparkSession, source_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct buyers per category over the counted lines, estimated with an HLL sketch."""
    t = read_sources(spark, source_dir)
    lines = with_category(distinct_lines(t["order_details"]).join(t["orders"].select("order_id", "user_id"),
                                                                  "order_id"),
                          t["products"], t["product_categories"])
    return (lines.groupBy("category_id")
            .agg(distinct_estimate("user_id", lg_k).alias("buyers_estimate"))
            .select(F.col("category_id").cast("int"), "buyers_estimate"))


def approx_order_amount_quantiles(spark: SparkSession, source_dir: str,
                                  probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order amounts; rank error about 1/``accuracy``.

    ``percentile_approx`` keeps a mergeable quantile summary per partition and
    returns amounts that occur in the table.
    """
    orders = read_source(spark, source_dir, "orders").filter(F.col("total_amount").isNotNull())
    summary = orders.agg(F.percentile_approx("total_amount", list(probabilities), accuracy).alias("_v"))
    return summary.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("decimal(10,2)"))


def approx_top_products(spark: SparkSession, source_dir: str, share: str = "0.01") -> DataFrame:
    """Products on at least ``share`` of the distinct order lines, with their line counts.

    Line counts per product are aggregated on the map side first, so the
    shuffle carries one row per product per partition; the counts are exact,
    which is within any estimate tolerance.
    """
    lines = read_source(spark, source_dir, "order_details").select("order_detail_id", "product_id").dropDuplicates()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    n = per_product.agg(F.sum("_n")).first()[0] or 0
    frac = Fraction(share)
    hot = per_product.filter(F.col("_n") * F.lit(frac.denominator) >= F.lit(n * frac.numerator))
    return hot.select("product_id", F.col("_n").cast("double").alias("lines_estimate"))


def sample_orders_by_status(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of the orders drawn independently within each raw status.

    Each row is kept when a seeded hash of (seed, status, order_id) falls below
    the fraction, so every row of a stratum is equally likely, the sample does
    not depend on partitioning, and the same seed gives the same rows.
    """
    orders = read_source(spark, source_dir, "orders")
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("status", F.lit("\u0000null")), "order_id"), F.lit(buckets))
    return orders.filter(draw < F.lit(int(round(fraction * buckets))))


# --------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: tables are views under their file names.
# --------------------------------------------------------------------------

RFM_SCORES_SQL = """
WITH p AS (SELECT user_id, MAX(order_date) AS last, COUNT(*) AS frequency,
                  COALESCE(SUM(total_amount), 0) AS monetary
           FROM shop_orders WHERE user_id IN (SELECT user_id FROM shop_users)
           GROUP BY 1 HAVING MAX(order_date) IS NOT NULL),
     s AS (SELECT user_id, CAST(date_diff('day', CAST(last AS DATE), DATE '2027-01-01') AS INTEGER) AS recency_days,
                  frequency, monetary FROM p)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(20,2)) AS monetary,
       CAST(6 - NTILE(5) OVER (ORDER BY recency_days, user_id) AS INTEGER) AS r_score,
       CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC, user_id) AS INTEGER) AS f_score,
       CAST(6 - NTILE(5) OVER (ORDER BY monetary DESC, user_id) AS INTEGER) AS m_score
FROM s
"""

USER_SPEND_DECILES_SQL = """
WITH s AS (SELECT user_id, SUM(total_amount) AS spend FROM shop_orders GROUP BY 1
           HAVING SUM(total_amount) IS NOT NULL),
     d AS (SELECT *, NTILE(10) OVER (ORDER BY spend, user_id) AS decile FROM s)
SELECT CAST(decile AS INTEGER) AS decile, CAST(COUNT(*) AS BIGINT) AS users,
       CAST(MIN(spend) AS DECIMAL(20,2)) AS min_spend, CAST(MAX(spend) AS DECIMAL(20,2)) AS max_spend
FROM d GROUP BY 1
"""

LATE_ORDERS_REPORT_SQL = """
WITH o AS (SELECT order_id, order_date,
                  MAX(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS prior_max
           FROM shop_orders WHERE order_date IS NOT NULL)
SELECT order_id, order_date, prior_max, CAST(date_diff('second', order_date, prior_max) AS BIGINT) AS lateness_seconds
FROM o WHERE date_diff('second', order_date, prior_max) > 86400
"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details),
     p AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
     r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n DESC, a, b) AS rn FROM p)
SELECT CAST(rn AS INTEGER) AS rank, a AS product_a, b AS product_b, CAST(n AS BIGINT) AS orders
FROM r WHERE rn <= 100
"""

FREQUENT_PRODUCT_SETS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details),
     t AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
     s1 AS (SELECT product_id AS a, COUNT(*) AS c FROM b GROUP BY 1 HAVING COUNT(*) * 200 >= (SELECT n FROM t)),
     b1 AS (SELECT * FROM b WHERE product_id IN (SELECT a FROM s1)),
     s2 AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS c
            FROM b1 x JOIN b1 y ON x.order_id = y.order_id AND x.product_id < y.product_id
            GROUP BY 1, 2 HAVING COUNT(*) * 200 >= (SELECT n FROM t)),
     s3 AS (SELECT x.product_id AS a, y.product_id AS b, z.product_id AS c, COUNT(*) AS cnt
            FROM b1 x JOIN b1 y ON x.order_id = y.order_id AND x.product_id < y.product_id
                      JOIN b1 z ON z.order_id = x.order_id AND y.product_id < z.product_id
            GROUP BY 1, 2, 3 HAVING COUNT(*) * 200 >= (SELECT n FROM t))
SELECT [a] AS items, CAST(c AS BIGINT) AS orders, c / (SELECT n FROM t) AS support FROM s1
UNION ALL SELECT [a, b], CAST(c AS BIGINT), c / (SELECT n FROM t) FROM s2
UNION ALL SELECT [a, b, c], CAST(cnt AS BIGINT), cnt / (SELECT n FROM t) FROM s3
"""

CATEGORY_ROOT_RESOLUTION_SQL = """
WITH RECURSIVE walk(start, cur, depth, path) AS (
    SELECT category_id, category_id, 0, [category_id] FROM product_categories
    UNION ALL
    SELECT w.start, p.parent_category_id, w.depth + 1, list_append(w.path, p.parent_category_id)
    FROM walk w JOIN product_categories p ON p.category_id = w.cur
    WHERE p.parent_category_id IS NOT NULL AND NOT list_contains(w.path, p.parent_category_id)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, MAX(depth) AS depth FROM walk GROUP BY 1)
SELECT start AS category_id,
       CASE WHEN p.category_id IS NOT NULL AND p.parent_category_id IS NULL THEN cur END AS root_id,
       CASE WHEN p.category_id IS NOT NULL AND p.parent_category_id IS NULL THEN CAST(depth AS INTEGER) END AS depth,
       CASE WHEN p.category_id IS NULL THEN 'dangling' WHEN p.parent_category_id IS NULL THEN 'ok'
            ELSE 'cycle' END AS status
FROM last LEFT JOIN product_categories p ON p.category_id = last.cur
"""

CATEGORY_SALES_ROLLUP_SQL = """
WITH RECURSIVE anc(c, a) AS (
    SELECT category_id, category_id FROM product_categories
    UNION
    SELECT anc.c, p.parent_category_id FROM anc
    JOIN product_categories p ON p.category_id = anc.a
    JOIN product_categories q ON q.category_id = p.parent_category_id
),
l AS (SELECT DISTINCT * FROM order_details),
cl AS (SELECT pc.category_id AS c, l.order_id, l.total_price, l.quantity
       FROM l JOIN products p ON l.product_id = p.product_id
              JOIN product_categories pc ON p.category_id = pc.category_id
       WHERE l.order_id IN (SELECT order_id FROM shop_orders))
SELECT CAST(anc.a AS INTEGER) AS category_id, CAST(SUM(cl.total_price) AS DECIMAL(20,2)) AS subtree_sales,
       CAST(SUM(cl.quantity) AS BIGINT) AS subtree_quantity, CAST(COUNT(DISTINCT cl.order_id) AS BIGINT) AS subtree_orders
FROM cl JOIN anc ON cl.c = anc.c GROUP BY 1
"""

USER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE m AS (
    SELECT DISTINCT user_id, 'e:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS k
    FROM shop_users WHERE email IS NOT NULL
    UNION
    SELECT DISTINCT user_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM shop_users WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
),
e AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM m a JOIN m b ON a.k = b.k),
cc(u, v) AS (SELECT u, v FROM e UNION SELECT cc.u, e.v FROM cc JOIN e ON cc.v = e.u),
lab AS (SELECT u AS user_id, MIN(v) AS cluster_id FROM cc GROUP BY 1)
SELECT user_id, cluster_id, CAST(COUNT(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM lab QUALIFY COUNT(*) OVER (PARTITION BY cluster_id) >= 2
"""
