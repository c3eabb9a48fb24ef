"""Exact duplicate handling.

Extracts repeat rows when a batch is retried, and can carry one key with
several different rows when the source changed while it was read.  Both
operators aggregate on the map side first, so a row copied many times, or one
key with very many rows, is collapsed per partition before anything is
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One copy of each distinct row (over ``columns`` if given); NULL equals NULL."""
    if columns is not None:
        df = df.select(*columns)
    return df.dropDuplicates()


def distinct_by_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` (a column or columns), for tables where rows sharing a key are exact copies.

    Equal to :func:`distinct_rows` on such tables, but only the key is hashed
    and compared, and columns the caller never reads are pruned before the
    shuffle.  Copies still collapse on the map side first.  Use
    :func:`distinct_rows` where a key may carry different rows.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys carried with more than one distinct row.

    Returns ``key, versions, rows, differing_columns``: the number of distinct
    rows, the number of raw rows (repeats included) and, in table order, the
    columns whose values are not all equal across the versions (NULL differs
    from a value, NULL equals NULL).
    """
    others = [c for c in df.columns if c != key]
    with_copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("rows")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_set_{c}")]
    per_key = with_copies.groupBy(key).agg(*aggs).filter(F.col("versions") > 1)
    differs = [
        F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
               | ((F.col(f"_set_{c}") > 0) & (F.col(f"_set_{c}") < F.col("versions"))), F.lit(c))
        for c in others
    ]
    return per_key.select(
        key, "versions", F.col("rows").cast("bigint").alias("rows"),
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing_columns"),
    )
