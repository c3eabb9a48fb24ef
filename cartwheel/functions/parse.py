"""Strict text-to-type conversion for the legacy orders export.

Each rule returns a boolean column that is true when the text converts
exactly: the shape must match the declared format and the value must exist
(a real calendar day and time, a number that fits the declared type).  Spark's
``try_cast`` does the range and calendar checks; the patterns reject what a
lenient cast would accept (single-digit months, decimal commas, extra digits).
"""

from __future__ import annotations

from pyspark.sql import Column

INTEGER_PATTERN = r"^-?[0-9]+$"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_type(col: Column, sql_type: str) -> Column:
    """``try_cast`` to a SQL type: NULL instead of an error when it does not fit."""
    return col.try_cast(sql_type)


def integer_ok(col: Column, sql_type: str) -> Column:
    return col.rlike(INTEGER_PATTERN) & as_type(col, sql_type).isNotNull()


def amount_ok(col: Column, sql_type: str = "decimal(10,2)") -> Column:
    return col.rlike(AMOUNT_PATTERN) & as_type(col, sql_type).isNotNull()


def timestamp_ok(col: Column) -> Column:
    return col.rlike(TIMESTAMP_PATTERN) & as_type(col, "timestamp_ntz").isNotNull()


def date_ok(col: Column) -> Column:
    return col.rlike(DATE_PATTERN) & as_type(col, "date").isNotNull()
