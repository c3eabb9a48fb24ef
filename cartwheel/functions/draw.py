"""Seeded random columns that do not depend on partitioning.

``F.rand(seed)`` changes with the number and order of partitions.  Here each
value is derived from ``md5("<seed>:<tag>:<row id>")``, so the same seed and
row id always give the same value on any cluster, and different tags give
independent columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform integer in [0, 16^15) from the first 15 hex digits of the hash."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_int(seed: int, tag: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both ends included."""
    return F.lit(low) + F.pmod(draw(seed, tag, row_id), F.lit(high - low + 1))


def pick(seed: int, tag: str, row_id: Column, values: Sequence[str]) -> Column:
    """A uniformly chosen element of ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (F.pmod(draw(seed, tag, row_id), F.lit(len(values))) + 1).cast("int"))


def uniform_cents(seed: int, tag: str, row_id: Column, low_cents: int, high_cents: int) -> Column:
    """A uniform amount between two amounts in cents, as DECIMAL(10,2)."""
    cents = uniform_int(seed, tag, row_id, low_cents, high_cents)
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")
