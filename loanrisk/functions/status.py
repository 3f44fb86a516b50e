"""Monthly delinquency status and default rules as Spark column expressions.

All rules are native expressions, so they stay inside whole-stage code
generation instead of calling back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk import schema

# An integer numeral: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_months(status: Column | str) -> Column:
    """Months delinquent: the status text read as an integer, surrounding spaces
    ignored; null for any text that is not an integer numeral ('XX', 'R', ...)."""
    trimmed = F.trim(_col(status))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def is_integer_status(status: Column | str) -> Column:
    """True when the status is an integer numeral after trimming; null for null."""
    return F.trim(_col(status)).rlike(INTEGER_PATTERN)


def recode_status(status: Column | str) -> Column:
    """The status as label derivation reads it: null and 'XX' give -1, 'R' gives
    -10, 'Space (3)' gives -12, an integer numeral its value, other text null."""
    s = _col(status)
    expr = F.when(s.isNull(), F.lit(schema.MISSING_STATUS))
    for code, value in schema.STATUS_CODES.items():
        expr = expr.when(s == F.lit(code), F.lit(value))
    return expr.otherwise(status_months(s)).cast("int")


def zero_balance_text(code: Column | str) -> Column:
    """The zero-balance code with null read as the empty string."""
    return F.coalesce(_col(code), F.lit(""))


def default_flag(status: Column | str, zero_balance_code: Column | str) -> Column:
    """1 when a month is a default month: 90 or more days delinquent, or a
    zero-balance code of short sale, repurchase or REO disposition."""
    # Read as a double: a numeral too long for an int is still a number of months.
    trimmed = F.trim(_col(status))
    months = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("double"))
    by_status = F.coalesce(months >= schema.DEFAULT_DELINQUENCY_MONTHS, F.lit(False))
    by_code = F.coalesce(
        _col(zero_balance_code).isin(*schema.DEFAULT_ZERO_BALANCE_CODES), F.lit(False)
    )
    return (by_status | by_code).cast("int")


def default_label(rate: Column | str) -> Column:
    """1 when the share of default months is at least one half (a tie defaults)."""
    return F.coalesce(_col(rate) >= schema.DEFAULT_RATE_THRESHOLD, F.lit(False)).cast("int")


def delinquency_bucket(status: Column | str) -> Column:
    """Reporting bucket of a month: '0', '1', '2', '3+' or 'other'."""
    months = status_months(status)
    return (
        F.when(months == 0, F.lit("0"))
        .when(months == 1, F.lit("1"))
        .when(months == 2, F.lit("2"))
        .when(months >= 3, F.lit("3+"))
        .otherwise(F.lit("other"))
    )
