"""Early-warning training rows as past scoring dates would have seen them.

Scoring dates are the first days of the quarters, numbered year * 4 + quarter - 1. A monthly
row becomes known at the first such date that is not before its delivery. Of the deliveries
of one month that become known together only the latest matters, so a history that is resent
many times shrinks to a few rows before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions import periods as pr
from loanrisk.functions import status as st
from loanrisk.operators.early_warning import HORIZON
from loanrisk.operators.history import PERIOD, STATUS, loan_months
from loanrisk.schema import KEY


def known_from(delivered_at: str) -> Column:
    """The number of the first quarter that does not start before a delivery (UTC)."""
    micros = F.unix_micros(delivered_at)
    day = F.date_from_unix_date(F.floor(micros / pr.MICROS_PER_DAY).cast("int"))
    at_start = (F.trunc(day, "quarter") == day) & (micros % pr.MICROS_PER_DAY == 0)
    return F.year(day) * 4 + F.quarter(day) - F.when(at_start, 1).otherwise(0)


def scored_loans(performance: DataFrame) -> DataFrame:
    """Open loans at every past scoring date, from the rows delivered by then.

    Returns scoring_date, key, monthly_reporting_period (the latest known month), months_late
    and late_months as of that month, and target: 1 if the loan has a default month after it
    and within the twelve months from the scoring date on, by all deliveries. Only dates
    whose twelve months have been reported count.
    """
    rows = performance.where(F.col(KEY).isNotNull() & pr.is_period(PERIOD))
    latest = rows.agg(F.max(pr.month_number(PERIOD))).first()[0]
    if latest is None:
        latest = 0
    last_date = (latest - HORIZON + 1) // 3

    fields = [STATUS, "zero_balance_code"]
    known = rows.withColumn("known", known_from("delivered_at")).where(F.col("known") <= last_date)
    known = known.groupBy(KEY, PERIOD, "known").agg(F.max(F.struct("delivered_at", *fields)).alias("row"))
    known = known.select(KEY, PERIOD, "known", pr.month_number(PERIOD).alias("month"), *(f"row.{c}" for c in fields))

    # A row serves the dates until its month is delivered again, or until a month a year later is known.
    again = F.lead("known").over(Window.partitionBy(KEY, PERIOD).orderBy("known"))
    year_later = Window.partitionBy(KEY).orderBy("month").rangeBetween(HORIZON, Window.unboundedFollowing)
    until = F.least(again, F.min("known").over(year_later), F.lit(last_date + 1))
    served = known.withColumn("until", until).where("known < until")
    served = served.withColumn("date", F.explode(F.sequence("known", F.col("until") - 1)))

    late = F.coalesce(st.status_months(STATUS), F.lit(0))
    closed = (st.default_flag(*fields) == 1) | F.col("zero_balance_code").isNotNull()
    loans = served.groupBy("date", KEY).agg(
        F.max(F.struct("month", PERIOD, late.alias("months_late"), closed.alias("closed"))).alias("now"),
        F.count_if(late >= 1).cast("int").alias("late_months"),
    )

    defaults = loan_months(rows, fields).where(st.default_flag(*fields) == 1)
    defaults = defaults.groupBy(KEY).agg(F.collect_set(pr.month_number(PERIOD)).alias("defaults"))
    horizon = F.col("date") * 3 + HORIZON - 1
    ahead = F.exists("defaults", lambda month: (month > F.col("now.month")) & (month <= horizon))
    date = F.make_date(F.floor(F.col("date") / 4).cast("int"), F.col("date") % 4 * 3 + 1, F.lit(1))
    # Both sides grow with the loans, so neither is copied to every machine.
    return loans.where("NOT now.closed").join(defaults.hint("merge"), KEY, "left").select(
        date.alias("scoring_date"), KEY, f"now.{PERIOD}", "now.months_late", "late_months",
        F.coalesce(ahead, F.lit(False)).cast("int").alias("target"),
    )
