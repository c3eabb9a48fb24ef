"""Text rules shared by cleaning, matching and checking jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MySQL's "zero" datetime, written by the legacy side for an unknown time.
ZERO_TIMESTAMP = "0000-00-00 00:00:00"
# MySQL's zero date; it is not a real date and is never turned into NULL.
ZERO_DATE = "0000-00-00"


def null_if_zero_timestamp(col: Column) -> Column:
    """NULL where the text is exactly the zero timestamp, else the value as it is."""
    return F.nullif(col, F.lit(ZERO_TIMESTAMP))


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def email_key(col: Column) -> Column:
    """An email address compared without case and surrounding white space."""
    return F.lower(strip_spaces(col))


def phone_digits(col: Column) -> Column:
    """The digits of a phone number, every other character removed."""
    return F.regexp_replace(col, r"[^0-9]", "")


def month_label(col: Column) -> Column:
    """'YYYY-MM' of a date or timestamp; NULL stays NULL."""
    return F.date_format(col, "yyyy-MM")
