"""Spark session settings and the shared work folder.

Jobs that stage or publish tables need a folder that every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the same
folder also holds the checkpoints that cut the lineage of iterative jobs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI casts (overflow raises instead of
# wrapping), a fixed session time zone so zoned parsing is reproducible,
# adaptive execution for runtime join selection, skew splitting and partition
# coalescing, and the RocksDB state store so streaming state spills to disk
# instead of living in executor memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# The share of a table that one task of a memory-bounded job takes.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 16 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (for scripts and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as it is.  Only a local
    session without one gets a fresh temporary folder; a cluster session without
    one is an error, because a machine-local folder is invisible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage tables "
                           "need a shared folder that all executors can reach")
    folder = tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs create their stores."""
    root = ensure_checkpoint_dir(spark)
    return root.rstrip("/") + "/cartwheel-work"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path (not yet created) under the work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Within this block, the session has these settings; afterwards its own ones again."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_files_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark deletes each query's shuffle files as soon as the query has ended.

    Otherwise they stay until the driver happens to collect its garbage. For
    jobs that store the results of many large steps.
    """
    return session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def bounded_tasks(spark: SparkSession, *tables: DataFrame) -> AbstractContextManager[None]:
    """Within this block, larger ``tables`` give more tasks, not larger ones.

    A task's hash maps and sort buffers hold its whole share of the rows. With
    a fixed number of shuffle partitions that share grows with the tables, and
    narrow rows compress so well that a scan split or a merged partition of
    Spark's default size holds many millions of them. The rows of one very
    frequent join key are split up too, even where the step after the join then
    needs a shuffle of its own. Settings of the session that are stricter stay.
    Only queries that run inside the block are bounded, so jobs store their
    result in it. Parquet tables are counted by their footers; one that cannot
    be read counts as empty, as the job itself reports why.
    """
    def count(table: DataFrame) -> int:
        try:
            return table.count()
        except Exception:
            return 0

    rows = sum(count(table) for table in tables)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {"spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": BYTES_PER_TASK}
    return session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions),
                                    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"} | {
        key: str(min(limit, as_bytes(spark.conf.get(key)))) for key, limit in limits.items()})


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on a cluster.

    Scan splits hold about ``target_partition_bytes``.  Shuffles start with
    one partition per ``target_partition_bytes`` of input, but at least one
    per core, so a partition fits in memory whatever the input size.
    Adaptive execution then coalesces small partitions and splits skewed join
    partitions.
    """
    cores = executor_cores * executors
    partitions = max(cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(cores),
    }
