"""Running values in a global order without a single-task window.

``prior_max`` gives each row the greatest value among rows earlier in the
order.  A window with no partition would pull every row into one task.
Instead the rows are range-partitioned and sorted on the ordering column;
each partition computes its local running maximum in one pass (Arrow batches
through ``mapInPandas``), and the maxima of the earlier partitions, one small
row per partition, are added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import ensure_checkpoint_dir


def _local_prior_max(value_col: str, out_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            running = pdf[value_col].cummax()
            if best is not None:
                running = running.clip(lower=best)
            prior = running.shift(1)
            prior.iloc[0] = best if best is not None else pd.NaT
            best = running.iloc[-1]
            pdf[out_col] = prior
            yield pdf
    return run


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
              partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique and ``value_col`` a non-NULL timestamp.  The
    first row gets NULL.  The range-partitioned, sorted rows are checkpointed to
    the shared checkpoint folder so both passes read the same partitions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    value_type = ranged.schema[value_col].dataType
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", value_type, True)])
    local = ranged.mapInPandas(_local_prior_max(value_col, "_local"), schema)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
                    .select("_part", F.max("_pmax").over(earlier).alias("_before")))
    # One row per partition: a bounded broadcast.
    return (local.join(F.broadcast(before), "_part")
                 .withColumn(out_col, F.greatest("_local", "_before"))
                 .drop("_part", "_local", "_before"))
