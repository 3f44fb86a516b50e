"""Reporting-period (YYYYMM text) and delivery-time arithmetic.

Periods are compared as calendar month numbers (year * 12 + month - 1), and
delivery lags are computed from epoch microseconds, so results do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^[0-9]{6}\z"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_period(period: Column | str) -> Column:
    """True for six-digit YYYYMM text with a month from 01 to 12."""
    p = _col(period)
    month = F.substring(p, 5, 2).try_cast("int")
    return F.coalesce(p.rlike(PERIOD_PATTERN) & month.between(1, 12), F.lit(False))


def month_number(period: Column | str) -> Column:
    """Calendar month number of a YYYYMM period; null when not a valid period."""
    p = _col(period)
    year = F.substring(p, 1, 4).try_cast("int")
    month = F.substring(p, 5, 2).try_cast("int")
    return F.when(is_period(p), year * 12 + month - 1)


def yyyymm_month_number(value: Column | str) -> Column:
    """Calendar month number of a YYYYMM integer (such as a first payment date)."""
    v = _col(value)
    return F.when(
        (v % 100).between(1, 12), F.floor(v / 100).cast("int") * 12 + (v % 100) - 1
    )


def months_between_periods(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end`` (both YYYYMM text)."""
    return month_number(end) - month_number(start)


def month_end_micros(period: Column | str) -> Column:
    """Epoch microseconds of the first instant (UTC) of the month after ``period``."""
    number = month_number(period) + 1
    first_day = F.make_date(
        F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )
    return F.unix_date(first_day).cast("long") * F.lit(MICROS_PER_DAY)


def lag_micros(period: Column | str, delivered_at: Column | str) -> Column:
    """Microseconds from the end of ``period`` to ``delivered_at``."""
    return F.unix_micros(_col(delivered_at)) - month_end_micros(period)


def lag_days(period: Column | str, delivered_at: Column | str) -> Column:
    """Whole days (rounded down) from the end of ``period`` to ``delivered_at``."""
    return F.floor(lag_micros(period, delivered_at) / F.lit(MICROS_PER_DAY)).cast("int")


def delivery_month(delivered_at: str = "delivered_at") -> Column:
    """Calendar month (UTC) of a delivery time as YYYYMM text, independent of the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(delivered_at)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.date_format(day, "yyyyMM")
