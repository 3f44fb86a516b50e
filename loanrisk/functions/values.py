"""Value cleaning expressions shared by the origination and performance jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill(column: Column | str, sentinel, replacement) -> Column:
    """``replacement`` where the value is null or equals ``sentinel``, else the value."""
    c = _col(column)
    value = F.lit(replacement) if not isinstance(replacement, Column) else replacement
    if sentinel is None:
        return F.coalesce(c, value)
    return F.when(c.isNull() | (c == F.lit(sentinel)), value).otherwise(c)


def decimal_value(text: Column | str) -> Column:
    """Text read as a decimal number, or null when it is not one."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def normalized_name(name: Column | str) -> Column:
    """A name with outer white space removed and upper-cased (full Unicode case
    mapping); inner spaces and accents are kept."""
    return F.upper(F.regexp_replace(_col(name), r"^\s+|\s+$", ""))
