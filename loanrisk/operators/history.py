"""Loan-history operators over monthly performance rows.

A *loan-month* is one row per (key, reporting period): the latest delivery of
that month. It is computed with a grouped ``max`` over a struct led by the
delivery time, which Spark aggregates partially in every task before the
shuffle, so a history that was resent many times collapses map-side instead
of piling up in one task. Per-loan sequences (lags between consecutive months)
use windows partitioned by the loan key over the already deduplicated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.functions import periods as pr
from loanrisk.functions import status as st
from loanrisk.functions.values import decimal_value
from loanrisk.schema import KEY

PERIOD = "monthly_reporting_period"
STATUS = "current_loan_delinquency_status"


def spread(performance: DataFrame) -> DataFrame:
    """The same monthly rows, dealt over tasks of a limited size.

    Monthly rows compress so well that one part of a file can hold tens of millions of them,
    too many for a task to group at once. Rows are dealt by delivery, so a loan that holds a
    large share of all rows still reaches many tasks, which combine its rows before they are
    brought together. They are dealt by a hash, not by the columns: grouping by the same columns
    then starts a new stage, instead of piling up its tables of groups in the same tasks.
    """
    return performance.repartition(F.xxhash64(KEY, PERIOD, "delivered_at"))


def loan_months(performance: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-null key and period: the latest delivery, with ``columns``."""
    extra = [c for c in columns if c not in (KEY, PERIOD, "delivered_at")]
    latest = F.max(F.struct("delivered_at", *extra)).alias("r")
    grouped = (
        spread(performance.where(F.col(KEY).isNotNull()))
        .groupBy(KEY, PERIOD)
        .agg(latest)
    )
    return grouped.select(KEY, PERIOD, "r.delivered_at", *[F.col(f"r.{c}") for c in extra])


def all_loan_months(performance: DataFrame) -> DataFrame:
    """The full loan-month table: every monthly field of the latest delivery."""
    return loan_months(performance, schema.PERFORMANCE_TEXT_COLUMNS)


CURRENT_COLUMNS = [PERIOD, "current_actual_upb", STATUS, "zero_balance_code", "delivered_at"]


def current_status(performance: DataFrame) -> DataFrame:
    """Per key, the loan-month with the greatest reporting period.

    A later delivery of the same month replaces an earlier one; a late row for
    an older month never replaces a newer month.
    """
    latest = F.max(
        F.struct(PERIOD, "delivered_at", "current_actual_upb", STATUS, "zero_balance_code")
    ).alias("r")
    return (
        spread(performance.where(F.col(KEY).isNotNull()))
        .groupBy(KEY)
        .agg(latest)
        .select(KEY, *[F.col(f"r.{c}") for c in CURRENT_COLUMNS])
    )


def _with_previous(months: DataFrame, order: Column, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(KEY).orderBy(order)
    out = months
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out


def bucketed_months(performance: DataFrame) -> DataFrame:
    return bucket_loan_months(loan_months(performance, [STATUS]))


def bucket_loan_months(months: DataFrame) -> DataFrame:
    """Loan-months with their calendar month number, bucket and months delinquent."""
    return months.select(
        KEY,
        PERIOD,
        pr.month_number(PERIOD).alias("month"),
        st.delinquency_bucket(STATUS).alias("bucket"),
        st.status_months(STATUS).alias("status_months"),
    )


def roll_rates(performance: DataFrame) -> DataFrame:
    """Transition counts and shares between buckets of consecutive calendar months."""
    return roll_rates_from_months(loan_months(performance, [STATUS]))


def roll_rates_from_months(loan_month_rows: DataFrame) -> DataFrame:
    months = _with_previous(bucket_loan_months(loan_month_rows), F.col("month"), ["month", "bucket"])
    transitions = months.where(F.col("month") - F.col("prev_month") == 1).select(
        F.col("prev_bucket").alias("from_bucket"), F.col("bucket").alias("to_bucket")
    )
    counts = transitions.groupBy("from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    per_from = Window.partitionBy("from_bucket")
    return counts.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(per_from)
    )


def delinquency_mix(performance: DataFrame) -> DataFrame:
    """Per reporting month, loan-months per delinquency bucket."""
    return delinquency_mix_from_months(loan_months(performance, [STATUS]))


def delinquency_mix_from_months(loan_month_rows: DataFrame) -> DataFrame:
    months = bucket_loan_months(loan_month_rows)

    def n(bucket: str) -> Column:
        return F.sum((F.col("bucket") == bucket).cast("long"))

    return months.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("loans"),
        n("0").alias("current_loans"),
        n("1").alias("dpd30"),
        n("2").alias("dpd60"),
        n("3+").alias("dpd90_plus"),
        n("other").alias("other_status"),
    )


def prepayment_rate(performance: DataFrame, prepaid_code: str = "01") -> DataFrame:
    """Per reporting month, the share of loan-months that pay off in full."""
    return prepayment_rate_from_months(loan_months(performance, ["zero_balance_code"]), prepaid_code)


def prepayment_rate_from_months(months: DataFrame, prepaid_code: str = "01") -> DataFrame:
    return (
        months.groupBy(PERIOD)
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(F.coalesce(F.col("zero_balance_code") == prepaid_code, F.lit(False)).cast("long")).alias(
                "prepaid"
            ),
        )
        .withColumn("prepayment_rate", F.col("prepaid") / F.col("loans"))
    )


def cures(performance: DataFrame) -> DataFrame:
    """Loans that returned to current right after a delinquent month."""
    return cures_from_months(loan_months(performance, [STATUS]))


def cures_from_months(loan_month_rows: DataFrame) -> DataFrame:
    months = _with_previous(
        bucket_loan_months(loan_month_rows), F.col("month"), ["month", "status_months"]
    )
    cured = months.where(
        (F.col("status_months") == 0)
        & (F.col("prev_status_months") >= 1)
        & (F.col("month") - F.col("prev_month") == 1)
    )
    return cured.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("cures"), F.min(PERIOD).alias("first_cure_period")
    )


def reporting_gaps(performance: DataFrame) -> DataFrame:
    """Runs of missing calendar months between two reported months of a loan."""
    distinct_months = (
        performance.where(F.col(KEY).isNotNull() & pr.is_period(PERIOD))
        .groupBy(KEY, PERIOD)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(KEY, PERIOD, pr.month_number(PERIOD).alias("month"))
    )
    w = Window.partitionBy(KEY).orderBy("month")
    with_prev = distinct_months.withColumn("prev_month", F.lag("month").over(w)).withColumn(
        "prev_period", F.lag(PERIOD).over(w)
    )
    return with_prev.where(F.col("month") - F.col("prev_month") > 1).select(
        KEY,
        F.col("prev_period").alias("gap_after"),
        F.col(PERIOD).alias("gap_before"),
        (F.col("month") - F.col("prev_month") - 1).cast("int").alias("missing_months"),
    )


def zero_balance_outcomes(performance: DataFrame) -> DataFrame:
    """Per zero-balance code among loan-months: distinct loans and loan-months."""
    return zero_balance_outcomes_from_months(loan_months(performance, ["zero_balance_code"]))


def zero_balance_outcomes_from_months(loan_month_rows: DataFrame) -> DataFrame:
    months = loan_month_rows.where(F.col("zero_balance_code").isNotNull())
    per_loan = months.groupBy("zero_balance_code", KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_loan.groupBy("zero_balance_code").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("n").cast("long").alias("loan_months")
    )


def loan_losses(performance: DataFrame) -> DataFrame:
    """Per key with a liquidated loan-month: the loss (minus the summed loss amounts)."""
    return loan_losses_from_months(loan_months(performance, ["actual_loss_calculation"]))


def loan_losses_from_months(months: DataFrame) -> DataFrame:
    amount = decimal_value("actual_loss_calculation")
    return (
        months.where(amount.isNotNull())
        .groupBy(KEY)
        .agg((-F.sum(amount)).alias("loss"))
    )


def loss_severity_by_vintage(performance: DataFrame, origination: DataFrame) -> DataFrame:
    """Liquidated loans, total loss, total original balance and severity per first payment month."""
    return severity_from_losses(loan_losses(performance), origination)


def severity_from_losses(losses: DataFrame, origination: DataFrame) -> DataFrame:
    loans = (
        origination.where(F.col(KEY).isNotNull() & F.col("original_upb").isNotNull())
        .select(KEY, "first_payment_date", "original_upb")
        .distinct()
    )
    joined = loans.join(losses.hint("merge"), KEY, "inner")
    return (
        joined.groupBy("first_payment_date")
        .agg(
            F.count(F.lit(1)).alias("liquidated_loans"),
            F.sum("loss").alias("total_loss"),
            F.sum("original_upb").cast("long").alias("total_upb"),
        )
        .withColumn("severity", F.col("total_loss") / F.col("total_upb"))
    )


def _flagged_rows(performance: DataFrame) -> DataFrame:
    return performance.where(F.col(KEY).isNotNull()).select(
        KEY,
        PERIOD,
        st.default_flag(STATUS, "zero_balance_code").alias("flag"),
    )


def first_default_period(performance: DataFrame) -> DataFrame:
    """Per loan with a default month: first month, first default month and months between."""
    rows = _flagged_rows(performance).where(pr.is_period(PERIOD))
    per_loan = rows.groupBy(KEY).agg(
        F.min(PERIOD).alias("first_period"),
        F.min(F.when(F.col("flag") == 1, F.col(PERIOD))).alias("first_default_period"),
    )
    return per_loan.where(F.col("first_default_period").isNotNull()).select(
        KEY,
        "first_period",
        "first_default_period",
        pr.months_between_periods("first_period", "first_default_period")
        .cast("int")
        .alias("months_to_default"),
    )


def survival_times(performance: DataFrame) -> DataFrame:
    """Per key: time in months from its first reported month to its first default
    month (an event) or to its latest month (censored)."""
    rows = _flagged_rows(performance).where(pr.is_period(PERIOD))
    per_loan = rows.groupBy(KEY).agg(
        F.min(PERIOD).alias("start"),
        F.max(PERIOD).alias("last"),
        F.min(F.when(F.col("flag") == 1, F.col(PERIOD))).alias("first_default"),
    )
    event = F.col("first_default").isNotNull()
    end = F.coalesce(F.col("first_default"), F.col("last"))
    return per_loan.select(
        KEY,
        pr.months_between_periods("start", end).cast("int").alias("t"),
        event.alias("event"),
    )


def _time_grid(counts: DataFrame, time_col: str, group: list[str]) -> DataFrame:
    """Every time 0..max per group (the grid is bounded by the span of months)."""
    bounds = counts.groupBy(*group).agg(F.max(time_col).alias("_max"))
    return bounds.select(
        *group, F.explode(F.sequence(F.lit(0), F.col("_max"))).alias(time_col)
    )


def survival_curve(performance: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of time to first default month."""
    times = survival_times(performance)
    counts = times.groupBy("t").agg(
        F.count(F.lit(1)).alias("ended"),
        F.sum(F.col("event").cast("long")).alias("events"),
    )
    grid = (
        _time_grid(counts.withColumn("_g", F.lit(0)), "t", ["_g"])
        .join(counts, "t", "left")
        .select("t", F.coalesce("ended", F.lit(0)).alias("ended"), F.coalesce("events", F.lit(0)).alias("events"))
    )
    # The grid holds one row per month of the observed span, so these running
    # totals over the whole grid stay small whatever the number of loans.
    later = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    with_risk = grid.withColumn("at_risk", F.sum("ended").over(later))
    factor = F.when(F.col("at_risk") > 0, 1 - F.col("events") / F.col("at_risk")).otherwise(1.0)
    with_factor = with_risk.withColumn("_f", factor)
    zero_seen = F.max((F.col("_f") <= 0).cast("int")).over(upto)
    log_sum = F.sum(F.when(F.col("_f") > 0, F.log(F.col("_f"))).otherwise(0.0)).over(upto)
    return with_factor.select(
        F.col("t").cast("int").alias("t"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.when(zero_seen == 1, F.lit(0.0)).otherwise(F.exp(log_sum)).alias("survival"),
    )


def vintage_default_curve(performance: DataFrame, origination: DataFrame) -> DataFrame:
    """Cumulative share of each first-payment-month cohort with a default month, by age."""
    per_loan = (
        _flagged_rows(performance)
        .groupBy(KEY)
        .agg(F.min(F.when(F.col("flag") == 1, F.col(PERIOD))).alias("first_default"))
    )
    cohorts = (
        origination.where(F.col(KEY).isNotNull() & F.col("first_payment_date").isNotNull())
        .select(KEY, "first_payment_date")
        .distinct()
    )
    loans = cohorts.join(per_loan, KEY, "inner")
    months = pr.month_number("first_default") - pr.yyyymm_month_number("first_payment_date")
    # greatest() skips nulls: without the condition a loan that never defaults gets age 0.
    age = F.when(months.isNotNull(), F.greatest(months, F.lit(0)))
    aged = loans.select("first_payment_date", age.cast("int").alias("default_age"))
    sizes = aged.groupBy("first_payment_date").agg(F.count(F.lit(1)).alias("cohort_loans"))
    hist = (
        aged.where(F.col("default_age").isNotNull())
        .groupBy("first_payment_date", "default_age")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = _time_grid(hist.withColumnRenamed("default_age", "age"), "age", ["first_payment_date"])
    filled = grid.join(
        hist.withColumnRenamed("default_age", "age"), ["first_payment_date", "age"], "left"
    ).fillna(0, subset=["n"])
    upto = (
        Window.partitionBy("first_payment_date")
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    curve = filled.withColumn("defaulted", F.sum("n").over(upto)).join(
        sizes, "first_payment_date"
    )
    return curve.select(
        "first_payment_date",
        F.col("age").cast("int").alias("age"),
        F.col("cohort_loans").cast("long").alias("cohort_loans"),
        F.col("defaulted").cast("long").alias("defaulted"),
        (F.col("defaulted") / F.col("cohort_loans")).alias("cumulative_share"),
    )


def balance_paydown(performance: DataFrame, origination: DataFrame) -> DataFrame:
    """Share of the original balance paid down as of each loan's latest month."""
    current = current_status(performance).select(KEY, PERIOD, "current_actual_upb")
    balances = (
        origination.where(F.col(KEY).isNotNull() & (F.col("original_upb") > 0))
        .select(KEY, "original_upb")
        .distinct()
    )
    joined = balances.join(current.hint("merge"), KEY, "inner")
    current_upb = decimal_value("current_actual_upb")
    return joined.select(
        KEY,
        "original_upb",
        PERIOD,
        current_upb.alias("current_upb"),
        (1 - current_upb / F.col("original_upb")).alias("paid_share"),
    )


def late_rows(performance: DataFrame, days: int = 60) -> DataFrame:
    """Rows delivered more than ``days`` days after the end of their month."""
    valid = performance.where(pr.is_period(PERIOD))
    lag = pr.lag_micros(PERIOD, "delivered_at")
    return valid.where(lag > F.lit(days * pr.MICROS_PER_DAY)).select(
        KEY, PERIOD, "delivered_at", pr.lag_days(PERIOD, "delivered_at").alias("days_late")
    )


def delivery_lag_profile(performance: DataFrame, late_days: int = 60) -> DataFrame:
    """Per reporting month: rows, smallest and largest lag in days, late rows."""
    valid = performance.where(pr.is_period(PERIOD)).select(
        PERIOD, pr.lag_days(PERIOD, "delivered_at").alias("lag")
    )
    return valid.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag").alias("min_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.sum((F.col("lag") > late_days).cast("long")).alias("late_rows"),
    )


def latest_period_mix(performance: DataFrame) -> DataFrame:
    """Bucket shares among the loan-months of the latest reporting period."""
    return latest_period_mix_from_months(loan_months(performance, [STATUS]))


def latest_period_mix_from_months(loan_month_rows: DataFrame) -> DataFrame:
    months = bucket_loan_months(loan_month_rows)
    latest = months.agg(F.max(PERIOD).alias("_p"))
    current = months.join(latest, months[PERIOD] == latest["_p"]).select("bucket")
    counts = current.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
