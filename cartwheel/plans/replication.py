"""Replicating the source tables into the replica store, and comparing the two.

A refresh copies each source table as a whole snapshot, so inserts, updates
and deletes since the last refresh all carry over.  Per table:

1. collapse exact repeated rows and clear the zero timestamp from text columns;
2. count the rows breaking the replica's rules: a NULL key or a key carried by
   another, different row; NULL in a NOT NULL column; an id that does not fit
   INT; text over its declared length;
3. the rows are staged in the replica types and the rules are checked on the
   staged copy; if any row breaks a rule the table fails and keeps its previous
   contents, otherwise the staged copy is published in one commit.

Foreign keys are not checked during the load (the replica is loaded with those
checks off); :func:`cartwheel.operators.checks.foreign_key_violations` reports
orphans separately.  Tables refresh independently and concurrently; each
outcome is reported and none is swallowed.

The orders comparison jobs (change capture, reconciliation, merge) share one
full outer join of the source and replica on ``order_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.checks import INT_COLUMNS, foreign_key_violations
from cartwheel.operators.clean import conform, null_zero_timestamps
from cartwheel.operators.dedupe import distinct_rows
from cartwheel.plans import marts
from cartwheel.plans.marts import LINE_COLUMNS
from cartwheel.plans.quality import LOAD_ORDERS_EXTRACT_SQL, classify_orders_extract, good_rows
from cartwheel.schemas import MARTS, REPLICA, TABLE_ORDER, TableSpec
from cartwheel.session import bounded_tasks, ensure_checkpoint_dir, new_work_dir
from cartwheel.sources.store import SnapshotStore, TableCheckError
from cartwheel.sources.tables import (EXTRACT_COLUMNS, read_orders_extract, read_replica_orders, read_source,
                                      read_sources)

_LOG = logging.getLogger(__name__)

ORDER_COLUMNS = ("order_id", "user_id", "order_date", "total_amount", "status", "delivery_date")
ORDER_VALUE_COLUMNS = ORDER_COLUMNS[1:]


class ReplicationError(Exception):
    def __init__(self, table: str, violations: int):
        self.table = table
        self.violations = violations
        super().__init__(f"{table}: {violations} rows break the replica rules; previous contents kept")


@dataclass(frozen=True)
class TableResult:
    table_name: str
    status: str
    rows_written: int | None
    violations: int
    error: str | None = None


# --------------------------------------------------------------------------
# One table
# --------------------------------------------------------------------------

def _row_breaks_column_rules(df: DataFrame, spec: TableSpec) -> Column:
    rules = [F.lit(False)]
    for name in spec.not_null:
        rules.append(F.col(name).isNull())
    for name, limit in spec.text_limits.items():
        rules.append(F.coalesce(F.char_length(F.col(name)) > limit, F.lit(False)))
    for name in INT_COLUMNS:
        if name in df.columns and spec.column(name).dtype.simpleString() == "int":
            rules.append(F.col(name).isNotNull() & F.col(name).try_cast("int").isNull())
    out = rules[0]
    for r in rules[1:]:
        out = out | r
    return out


def replica_violations(rows: DataFrame, spec: TableSpec) -> int:
    """Number of distinct rows breaking the replica's rules (``rows`` already distinct).

    One aggregation by key: a key group with several rows (or a NULL key)
    violates as a whole, a single row violates when it breaks a column rule.
    """
    key = spec.key[0]
    per_key = (rows.withColumn("_bad", _row_breaks_column_rules(rows, spec))
                   .groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max("_bad").alias("_bad")))
    bad_rows = (F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))
                 .when(F.col("_bad"), F.lit(1)).otherwise(F.lit(0)))
    return int(per_key.agg(F.sum(bad_rows)).first()[0] or 0)


def _narrowed(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows in the replica's column types.

    In key and NOT NULL columns a value that does not fit becomes NULL, which
    the rule check then counts. In every other column NULL is allowed and would
    hide the loss, so there such a value fails the load.
    """
    def narrowed(c) -> Column:
        value = F.col(c.name).try_cast(c.dtype)
        if c.name in spec.key or c.not_null:
            return value
        lost = F.concat(F.lit(f"{spec.name}.{c.name} does not fit its type: "), F.col(c.name).cast("string"))
        return F.when(F.col(c.name).isNotNull() & value.isNull(), F.raise_error(lost)).otherwise(value)

    return rows.select([narrowed(c).alias(c.name) for c in spec.columns])


def replicate_table(source: DataFrame, store: SnapshotStore, spec: TableSpec, clean: bool = True,
                    parents: dict[str, DataFrame] | None = None) -> TableResult:
    """Replace the replica table ``spec.name`` with the source snapshot.

    The distinct, cleaned rows are written once to the store's staging area in
    the replica types; the rules are then checked on that staged copy, so the
    check sees exactly the rows that would be published.  If any row breaks a
    rule, :class:`ReplicationError` is raised and nothing is published.
    Foreign keys are checked only when ``parents`` maps the referenced table
    names to their rows; then an orphan also fails the load.
    """
    rows = source.toDF(*spec.names) if len(source.columns) == len(spec.columns) else source
    if clean:
        # Only text that becomes a date or time; the same text elsewhere is a value like any other.
        rows = null_zero_timestamps(rows, [c.name for c in spec.columns if isinstance(c.dtype, T.DatetimeType)])
    rows = distinct_rows(rows, spec.names)

    def check(staged: DataFrame) -> int:
        violations = replica_violations(staged, spec)
        for column, parent_table, parent_column in spec.foreign_keys:
            if parents and parent_table in parents:
                violations += foreign_key_violations(staged, column, parents[parent_table], parent_column,
                                                     spec.key[0]).count()
        return violations

    try:
        written = store.replace(spec.name, _narrowed(rows, spec), check)
    except TableCheckError as err:
        raise ReplicationError(spec.name, err.violations) from None
    return TableResult(spec.name, "ok", written.rows, 0)


def _refresh_one(source: DataFrame | None, store: SnapshotStore, spec: TableSpec, load_error: str | None) -> TableResult:
    if source is None:
        return TableResult(spec.name, "failed", None, 0, load_error)
    try:
        return replicate_table(source, store, spec)
    except ReplicationError as err:
        _LOG.error("%s", err)
        return TableResult(spec.name, "failed", None, err.violations, str(err))
    except Exception as err:  # a failed read or write is reported, never hidden
        _LOG.exception("refresh of %s failed", spec.name)
        return TableResult(spec.name, "failed", None, 0, f"{type(err).__name__}: {err}")


def replicate_all(spark: SparkSession, sources: dict[str, DataFrame | None], store: SnapshotStore,
                  specs: dict[str, TableSpec] = REPLICA, errors: dict[str, str] | None = None,
                  parallel: bool = True) -> list[TableResult]:
    """Refresh every table independently; each result says whether it loaded.

    The refreshes run as concurrent Spark jobs (they share no data), so small
    tables do not wait for the large ones.
    """
    errors = errors or {}
    names = [n for n in TABLE_ORDER if n in specs]
    with bounded_tasks(spark, *[s for s in sources.values() if s is not None]):
        if parallel:
            with ThreadPoolExecutor(max_workers=len(names)) as pool:
                futures = [pool.submit(_refresh_one, sources.get(n), store, specs[n], errors.get(n)) for n in names]
                return [f.result() for f in futures]
        return [_refresh_one(sources.get(n), store, specs[n], errors.get(n)) for n in names]


def _results_frame(spark: SparkSession, results: list[TableResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.status, r.rows_written, r.violations) for r in results],
                                 "table_name string, status string, rows_written bigint, violations bigint")


def _read_sources_safely(spark: SparkSession, source_dir: str) -> tuple[dict, dict]:
    sources, errors = {}, {}
    for name in TABLE_ORDER:
        try:
            sources[name] = read_source(spark, source_dir, name)
        except Exception as err:
            sources[name] = None
            errors[name] = f"{type(err).__name__}: {err}"
    return sources, errors


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def replicate_all_tables(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Refresh the five replica tables and report ``table_name, status, rows_written, violations``."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "replica"))
    sources, errors = _read_sources_safely(spark, source_dir)
    return _results_frame(spark, replicate_all(spark, sources, store, errors=errors))


def replica_orphans(sources: dict[str, DataFrame | None], store: SnapshotStore,
                    specs: dict[str, TableSpec] = REPLICA) -> DataFrame:
    """Stored replica rows whose foreign key names no stored parent.

    ``table_name, column_name, row_key, value, parent_in_source``: one row for
    each row and foreign key. ``parent_in_source`` tells whether the source has
    that parent, so a parent table that failed to load can be told from data
    that never had one.
    """
    def stored(name: str) -> DataFrame:
        spec = specs[name]
        return store.read(name, spec.schema) if store.exists(name) else store.spark.createDataFrame([], spec.schema)

    ensure_checkpoint_dir(store.spark)
    found = []
    for child, spec in specs.items():
        for column, parent, parent_key in spec.foreign_keys:
            if child not in ("orders", "order_details"):
                continue
            orphans = foreign_key_violations(stored(child), column, stored(parent), parent_key, spec.key[0])
            source = sources.get(parent)
            if source is None:
                orphans = orphans.withColumn("parent_in_source", F.lit(False))
            else:
                known = source.select(F.col(parent_key).alias("_known")).dropDuplicates()
                orphans = (orphans.join(known, F.col("value") == F.col("_known"), "left")
                           .withColumn("parent_in_source", F.col("_known").isNotNull()))
            found.append(orphans.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                        F.col("row_key").cast("bigint"), F.col("value").cast("bigint"),
                                        "parent_in_source"))
    with bounded_tasks(store.spark, stored("orders"), stored("order_details")):
        return reduce(DataFrame.unionByName, found).checkpoint()


def replica_orphans_after_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows that a refresh, which does not check foreign keys, leaves in the replica without their parent."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "replica"))
    sources, errors = _read_sources_safely(spark, source_dir)
    replicate_all(spark, sources, store, errors=errors)
    return replica_orphans(sources, store)


def replicate_orders_snapshot(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Replace the orders replica with the source snapshot; return the replica as stored."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "replica"))
    replicate_table(read_source(spark, source_dir, "orders"), store, REPLICA["orders"])
    return store.read("orders", REPLICA["orders"].schema)


def replicate_order_lines_snapshot(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Replace the order-lines replica with the distinct source lines; return it as stored."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "replica"))
    replicate_table(read_source(spark, source_dir, "order_details"), store, REPLICA["order_details"])
    return store.read("order_details", REPLICA["order_details"].schema)


def create_tables(store: SnapshotStore, specs: dict[str, TableSpec]) -> dict[str, bool]:
    """Create each missing table empty; leave existing tables and their rows alone.

    Returns whether each table was created by this call.
    """
    return {name: store.create(name, spec.schema) for name, spec in specs.items()}


def create_shop_tables(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Make sure the five replica tables and both marts exist; report ``table_name, created, row_count``."""
    specs = {**{n: REPLICA[n] for n in TABLE_ORDER}, **MARTS}
    created = create_tables(store, specs)
    return spark.createDataFrame([(name, made, 0 if made else store.row_count(name)) for name, made in created.items()],
                                 "table_name string, created boolean, row_count bigint")


def daily_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None,
                  on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Refresh all replica tables, then rebuild both marts from the replica.

    Marts start only after every table refresh has finished.  Returns one row
    per step (``step, status, rows``) where rows is the table's row count
    afterwards.  ``on_step`` is called with each step's name after it
    finishes.  Every table is replaced in one commit, so rerunning after a stop
    at any point ends in the same tables as one uninterrupted run.
    """
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "daily"))
    sources, errors = _read_sources_safely(spark, source_dir)
    results = replicate_all(spark, sources, store, errors=errors)
    # A table that failed before it ever loaded exists empty, so the marts see
    # the replica as it stands.
    create_tables(store, {n: REPLICA[n] for n in TABLE_ORDER})
    steps = []
    for result in results:
        rows = result.rows_written if result.status == "ok" else store.row_count(result.table_name)
        steps.append((result.table_name, result.status, rows))
        if on_step:
            on_step(result.table_name)
    replica = {n: store.read(n, REPLICA[n].schema) for n in TABLE_ORDER}
    builds = [
        (MARTS["user_activity"], lambda: marts.user_activity(replica["users"], replica["orders"])),
        (MARTS["sales_by_category"], lambda: marts.sales_by_category(
            replica["order_details"], replica["orders"], replica["products"], replica["product_categories"])),
    ]

    def build_one(spec: TableSpec, build: Callable[[], DataFrame]) -> tuple[str, str, int]:
        try:
            return spec.name, "ok", marts.materialize_mart(build(), store, spec)
        except Exception:
            _LOG.exception("build of %s failed", spec.name)
            return spec.name, "failed", store.row_count(spec.name)

    # The two marts share no output, so they are built as concurrent Spark jobs.
    with bounded_tasks(spark, replica["order_details"], replica["orders"]):
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            futures = [pool.submit(build_one, spec, build) for spec, build in builds]
            for future in futures:
                steps.append(future.result())
                if on_step:
                    on_step(steps[-1][0])
    return spark.createDataFrame(steps, "step string, status string, rows bigint")


# --------------------------------------------------------------------------
# Comparing the orders source with the replica
# --------------------------------------------------------------------------

def _compared(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Full outer join on order_id with ``_in_s``, ``_in_r`` and per-column ``_d_<c>`` flags."""
    s = source.select(F.col("order_id"), F.lit(True).alias("_in_s"),
                      *[F.col(c).alias(f"s_{c}") for c in ORDER_VALUE_COLUMNS])
    r = replica.select(F.col("order_id"), F.lit(True).alias("_in_r"),
                       *[F.col(c).alias(f"r_{c}") for c in ORDER_VALUE_COLUMNS])
    joined = s.join(r, "order_id", "full_outer")
    flags = {}
    for c in ORDER_VALUE_COLUMNS:
        left, right = F.col(f"s_{c}"), F.col(f"r_{c}")
        if c == "user_id":
            left, right = left.cast("bigint"), right.cast("bigint")
        flags[f"_d_{c}"] = ~left.eqNullSafe(right)
    return joined.withColumns({"_in_s": F.coalesce("_in_s", F.lit(False)),
                               "_in_r": F.coalesce("_in_r", F.lit(False)), **flags})


def _any_change() -> Column:
    out = F.lit(False)
    for c in ORDER_VALUE_COLUMNS:
        out = out | F.col(f"_d_{c}")
    return out


def changed_orders(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Orders on one side only or with differing values, both sides' columns as ``s_<c>`` and ``r_<c>``."""
    return _compared(source, replica).filter(~F.col("_in_s") | ~F.col("_in_r") | _any_change())


def change_capture(source: DataFrame, replica: DataFrame) -> DataFrame:
    """``order_id, change_type, changed_columns`` for every order that differs."""
    cmp = _compared(source, replica)
    change = (F.when(~F.col("_in_r"), F.lit("insert"))
               .when(~F.col("_in_s"), F.lit("delete"))
               .when(_any_change(), F.lit("update")))
    changed = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in ORDER_VALUE_COLUMNS]),
                       lambda x: x.isNotNull())
    return (cmp.withColumn("change_type", change)
               .filter(F.col("change_type").isNotNull())
               .select("order_id", "change_type",
                       F.when(F.col("change_type") == "update", changed).alias("changed_columns")))


def orders_change_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders inserted, updated or deleted since the replica's last refresh."""
    return change_capture(read_source(spark, source_dir, "orders"), read_replica_orders(spark, source_dir))


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per (replica status, source status) for orders whose status changed."""
    s = read_source(spark, source_dir, "orders").select("order_id", F.col("status").alias("new_status"))
    r = read_replica_orders(spark, source_dir).select("order_id", F.col("status").alias("old_status"))
    changed = s.join(r, "order_id").filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return changed.groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("orders"))


def replica_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: counts on each side, one-sided and changed orders, amount totals."""
    cmp = _compared(read_source(spark, source_dir, "orders"), read_replica_orders(spark, source_dir))
    both = F.col("_in_s") & F.col("_in_r")
    return cmp.agg(
        F.count(F.when(F.col("_in_s"), 1)).alias("source_rows"),
        F.count(F.when(F.col("_in_r"), 1)).alias("replica_rows"),
        F.count(F.when(F.col("_in_s") & ~F.col("_in_r"), 1)).alias("only_in_source"),
        F.count(F.when(F.col("_in_r") & ~F.col("_in_s"), 1)).alias("only_in_replica"),
        F.count(F.when(both & _any_change(), 1)).alias("changed"),
        F.sum("s_total_amount").cast("decimal(20,2)").alias("source_amount"),
        F.sum("r_total_amount").cast("decimal(20,2)").alias("replica_amount"),
    )


def merge_orders(source: DataFrame, store: SnapshotStore, name: str = "orders") -> dict[str, int]:
    """Merge the source orders into the stored replica by ``order_id``.

    New orders are inserted, changed orders take the source values and orders
    missing from the source are deleted; unchanged rows keep the replica's
    values.  The merged table is published in one commit, and nothing is
    written when there is no difference.  A user_id that does not fit INT, or a
    NULL or repeated order_id, fails the merge before anything is published.  Returns the change counts.
    """
    spec = REPLICA["orders"]
    replica = store.read(name, spec.schema)
    cmp = _compared(source, replica).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = cmp.agg(
            F.count(F.when(~F.col("_in_r"), 1)).alias("inserted"),
            F.count(F.when(F.col("_in_s") & F.col("_in_r") & _any_change(), 1)).alias("updated"),
            F.count(F.when(~F.col("_in_s"), 1)).alias("deleted"),
            F.count(F.when(F.col("_in_s") & F.col("s_user_id").isNotNull()
                           & F.col("s_user_id").try_cast("int").isNull(), 1)).alias("_too_wide"),
        ).first().asDict()
        if counts.pop("_too_wide"):
            raise ReplicationError(name, 1)
        if any(counts.values()):
            take_source = F.col("_in_s") & (~F.col("_in_r") | _any_change())
            merged = cmp.filter(F.col("_in_s")).select(
                "order_id",
                *[F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"r_{c}")).alias(c)
                  for c in ORDER_VALUE_COLUMNS])
            store.replace(name, conform(merged, spec, by="name"), lambda staged: replica_violations(staged, spec))
    except TableCheckError as err:
        raise ReplicationError(name, err.violations) from None
    finally:
        cmp.unpersist()
    return counts


def extract_source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the legacy text export that disagree with the source orders table.

    The export's rows that convert cleanly (the rules of the export loader) are
    compared with ``shop_orders`` on order_id, NULL-safely and exactly.  One
    row per exported order that is missing from the source (``not_in_source``)
    or differs in any column (``differs``, with the columns in table order).
    """
    exported = good_rows(classify_orders_extract(distinct_rows(read_orders_extract(spark, source_dir),
                                                               EXTRACT_COLUMNS)))
    cmp = _compared(exported, read_source(spark, source_dir, "orders")).filter(F.col("_in_s"))
    changed = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in ORDER_VALUE_COLUMNS]),
                       lambda x: x.isNotNull())
    kind = F.when(~F.col("_in_r"), F.lit("not_in_source")).when(_any_change(), F.lit("differs"))
    return (cmp.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
               .select("order_id", "change_type",
                       F.when(F.col("change_type") == "differs", changed).alias("changed_columns")))


def export_order_lines_by_month(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the distinct lines, tagged with their order's month, partitioned by month.

    Rows are gathered by month before the write, in pieces of a size that Spark
    chooses at run time, so a month has as many files as its bytes need. The
    folder is replaced as a whole in one commit; the result is what reading it
    back gives.  Lines of unknown or undated orders get a NULL month.
    """
    t = read_sources(spark, source_dir)
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "export"))
    months = t["orders"].select("order_id", F.date_format("order_date", "yyyy-MM").alias("order_month"))
    tagged = (marts.distinct_lines(t["order_details"]).join(months, "order_id", "left")
              .select(*LINE_COLUMNS, "order_month").hint("rebalance", F.col("order_month")))
    store.replace("order_lines_by_month", tagged, partition_by=("order_month",))
    return store.read("order_lines_by_month", tagged.schema)


# --------------------------------------------------------------------------
# Check SQL (DuckDB) for the tests: tables are views under their file names.
# --------------------------------------------------------------------------

_NE = "{a} IS DISTINCT FROM {b}"
_ORDER_DIFF = " OR ".join(_NE.format(a=f"s.{c}" if c != "user_id" else "CAST(s.user_id AS BIGINT)",
                                     b=f"r.{c}" if c != "user_id" else "CAST(r.user_id AS BIGINT)")
                          for c in ORDER_VALUE_COLUMNS)

ORDERS_CHANGE_CAPTURE_SQL = f"""
SELECT COALESCE(s.order_id, r.order_id) AS order_id,
       CASE WHEN r.order_id IS NULL THEN 'insert' WHEN s.order_id IS NULL THEN 'delete' ELSE 'update' END
         AS change_type,
       CASE WHEN r.order_id IS NOT NULL AND s.order_id IS NOT NULL THEN list_filter([
         CASE WHEN CAST(s.user_id AS BIGINT) IS DISTINCT FROM CAST(r.user_id AS BIGINT) THEN 'user_id' END,
         CASE WHEN s.order_date IS DISTINCT FROM r.order_date THEN 'order_date' END,
         CASE WHEN s.total_amount IS DISTINCT FROM r.total_amount THEN 'total_amount' END,
         CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
         CASE WHEN s.delivery_date IS DISTINCT FROM r.delivery_date THEN 'delivery_date' END],
         lambda x: x IS NOT NULL) END AS changed_columns
FROM shop_orders s FULL OUTER JOIN replica_orders r ON s.order_id = r.order_id
WHERE s.order_id IS NULL OR r.order_id IS NULL OR ({_ORDER_DIFF})
"""

STATUS_TRANSITION_COUNTS_SQL = """
SELECT r.status AS old_status, s.status AS new_status, CAST(COUNT(*) AS BIGINT) AS orders
FROM shop_orders s JOIN replica_orders r ON s.order_id = r.order_id
WHERE s.status IS DISTINCT FROM r.status
GROUP BY 1, 2
"""

REPLICA_RECONCILIATION_SQL = f"""
SELECT (SELECT COUNT(*) FROM shop_orders) AS source_rows,
       (SELECT COUNT(*) FROM replica_orders) AS replica_rows,
       (SELECT COUNT(*) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM replica_orders))
         AS only_in_source,
       (SELECT COUNT(*) FROM replica_orders WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
         AS only_in_replica,
       (SELECT COUNT(*) FROM shop_orders s JOIN replica_orders r ON s.order_id = r.order_id
         WHERE {_ORDER_DIFF}) AS changed,
       (SELECT CAST(SUM(total_amount) AS DECIMAL(20,2)) FROM shop_orders) AS source_amount,
       (SELECT CAST(SUM(total_amount) AS DECIMAL(20,2)) FROM replica_orders) AS replica_amount
"""

def _extract_differences_sql() -> str:
    diffs = ",\n         ".join(
        f"CASE WHEN {'CAST(e.user_id AS BIGINT)' if c == 'user_id' else 'e.' + c} IS DISTINCT FROM "
        f"{'CAST(s.user_id AS BIGINT)' if c == 'user_id' else 's.' + c} THEN '{c}' END"
        for c in ORDER_VALUE_COLUMNS)
    return f"""
WITH e AS ({LOAD_ORDERS_EXTRACT_SQL}),
     c AS (SELECT e.order_id, s.order_id IS NULL AS missing,
                  list_filter([{diffs}], lambda x: x IS NOT NULL) AS cols
           FROM e LEFT JOIN shop_orders s ON e.order_id = s.order_id)
SELECT order_id, CASE WHEN missing THEN 'not_in_source' ELSE 'differs' END AS change_type,
       CASE WHEN missing THEN NULL ELSE cols END AS changed_columns
FROM c WHERE missing OR len(cols) > 0
"""


EXTRACT_SOURCE_DIFFERENCES_SQL = _extract_differences_sql()

REPLICATED_ORDERS_SQL = """
SELECT order_id, CAST(user_id AS INTEGER) AS user_id, order_date, total_amount, status, delivery_date
FROM shop_orders
"""

REPLICATED_ORDER_LINES_SQL = """
SELECT DISTINCT order_detail_id, order_id, CAST(product_id AS INTEGER) AS product_id, quantity,
       price_per_unit, total_price
FROM order_details
"""

EXPORT_ORDER_LINES_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT l.*, strftime(o.order_date, '%Y-%m') AS order_month
FROM l LEFT JOIN shop_orders o ON l.order_id = o.order_id
"""


def _replica_check_sql(name: str, file_name: str) -> str:
    spec = REPLICA[name]
    rules = [f"{c} IS NULL" for c in spec.not_null]
    rules += [f"COALESCE(length({c}) > {n}, false)" for c, n in spec.text_limits.items()]
    rules += [f"({c} IS NOT NULL AND TRY_CAST({c} AS INTEGER) IS NULL)" for c in INT_COLUMNS
              if c in spec.names and spec.column(c).dtype.simpleString() == "int"]
    key = spec.key[0]
    return f"""
SELECT '{name}' AS table_name, CASE WHEN v = 0 THEN 'ok' ELSE 'failed' END AS status,
       CAST(CASE WHEN v = 0 THEN n END AS BIGINT) AS rows_written, CAST(v AS BIGINT) AS violations
FROM (SELECT COUNT(*) AS n, COALESCE(SUM(CASE WHEN k IS NULL OR kc > 1 OR bad THEN 1 ELSE 0 END), 0) AS v
      FROM (SELECT {key} AS k, COUNT(*) OVER (PARTITION BY {key}) AS kc, ({" OR ".join(rules) or "false"}) AS bad
            FROM (SELECT DISTINCT * FROM {file_name}) d) x) y"""


REPLICATE_ALL_TABLES_SQL = "\nUNION ALL".join(
    _replica_check_sql(name, file_name) for name, file_name in
    (("users", "shop_users"), ("products", "products"), ("orders", "shop_orders"),
     ("order_details", "order_details"), ("product_categories", "product_categories")))
