"""Tables in a relational database, through Spark's JDBC source and sink.

Reads are split on the primary key: Spark issues one range query per
partition between the key's minimum and maximum, so a large table is read in
parallel instead of through one cursor.  Writes are batched inserts from every
partition.  A replacement truncates and reloads the table; Spark commits each
partition on its own, so unlike :class:`cartwheel.sources.store.SnapshotStore`
a failed replacement can leave a partial table.  Stage and check the rows
first, and create the target without foreign keys so a truncate is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcTables:
    spark: SparkSession
    url: str
    options: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    batch_size: int = 10_000

    def read(self, table: str, key: str | None = None, partitions: int = 8) -> DataFrame:
        """Scan a whole table, split on ``key`` into ``partitions`` range queries."""
        reader = (self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
                  .option("fetchsize", self.fetch_size).options(**self.options))
        if key is None:
            return reader.load()
        bounds = (self.spark.read.format("jdbc").option("url", self.url).options(**self.options)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
        if bounds is None or bounds["lo"] is None:
            return reader.load()
        return (reader.option("partitionColumn", key).option("lowerBound", int(bounds["lo"]))
                .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", partitions).load())

    def append(self, df: DataFrame, table: str) -> None:
        """Insert the rows in batches from every partition."""
        self._writer(df, table).mode("append").save()

    def replace(self, df: DataFrame, table: str) -> None:
        """Empty the table (keeping its definition) and load ``df``."""
        self._writer(df, table).mode("overwrite").option("truncate", "true").save()

    def _writer(self, df: DataFrame, table: str):
        return (df.write.format("jdbc").option("url", self.url).option("dbtable", table)
                .option("batchsize", self.batch_size).options(**self.options))

