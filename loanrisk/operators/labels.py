"""Per-loan default labels from monthly performance rows.

The per-loan aggregation is a partial + final hash aggregate: each task first
combines its own rows per key, so a loan that holds a large share of all rows
(a resent history) reaches the shuffle as a handful of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions import status as st
from loanrisk.schema import KEY

STATUS = "current_loan_delinquency_status"
ZERO_BALANCE = "zero_balance_code"


def parse_delinquency(performance: DataFrame) -> DataFrame:
    """Status recoded and typed, and the zero-balance code with null as ''."""
    return performance.select(
        KEY,
        "monthly_reporting_period",
        st.recode_status(STATUS).alias("delinquency_status"),
        st.zero_balance_text(ZERO_BALANCE).alias("zero_balance_code"),
    )


def flag_months(performance: DataFrame) -> DataFrame:
    """Every monthly row with its default-month flag."""
    return performance.select(
        KEY,
        "monthly_reporting_period",
        "delivered_at",
        st.default_flag(STATUS, ZERO_BALANCE).alias("default_flag"),
    )


def loan_default_rates(performance: DataFrame) -> DataFrame:
    """Per key (null keys form one group): rows, flagged rows and their share.

    Repeated, restated and late rows count every time they occur.
    """
    flagged = performance.select(KEY, st.default_flag(STATUS, ZERO_BALANCE).alias("flag"))
    return (
        flagged.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("flag").cast("long").alias("flagged_rows"))
        .withColumn("default_rate", F.col("flagged_rows") / F.col("rows"))
    )


def loan_labels(performance: DataFrame) -> DataFrame:
    """One label row per key: default share and label (1 when the share is at least 0.5)."""
    rates = loan_default_rates(performance)
    return rates.select(
        KEY, "default_rate", st.default_label("default_rate").alias("label")
    )


def labels_from_counts(counts: DataFrame) -> DataFrame:
    """Label rows from stored per-key ``rows`` and ``flagged_rows`` counts."""
    rate = F.col("flagged_rows") / F.col("rows")
    return counts.select(KEY, rate.alias("default_rate"), st.default_label(rate).alias("label"))


def label_history(performance: DataFrame) -> DataFrame:
    """The label of each key over time, by the rows delivered up to then.

    One row per key and longest span with the same label: ``valid_from`` is the
    delivery that starts it, ``valid_to`` the start of the next span (null for the
    last), with the row count and default share as of ``valid_from``. Null keys form
    one group. Rows are counted per key and delivery time before they are sorted, so
    a history resent many times adds no more than its delivery times.
    """
    flagged = performance.select(KEY, "delivered_at", st.default_flag(STATUS, ZERO_BALANCE).alias("flag"))
    deliveries = flagged.groupBy(KEY, "delivered_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("flag").alias("flagged")
    )
    in_order = Window.partitionBy(KEY).orderBy("delivered_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = deliveries.select(
        KEY,
        F.col("delivered_at").alias("valid_from"),
        F.sum("rows").over(so_far).alias("known_rows"),
        (F.sum("flagged").over(so_far) / F.sum("rows").over(so_far)).alias("default_rate"),
    ).withColumn("label", st.default_label("default_rate"))
    in_order = Window.partitionBy(KEY).orderBy("valid_from")
    starts = known.withColumn("before", F.lag("label").over(in_order)).where("before IS NULL OR before <> label")
    return starts.select(
        KEY, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "label", "known_rows", "default_rate"
    )


def label_rule_disagreements(performance: DataFrame) -> DataFrame:
    """Loans with at least one default month that the half-of-rows rule labels 0."""
    flagged = performance.where(F.col(KEY).isNotNull()).select(
        KEY,
        "monthly_reporting_period",
        st.default_flag(STATUS, ZERO_BALANCE).alias("flag"),
    )
    per_loan = flagged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("flag").cast("long").alias("flagged_rows"),
        F.min(F.when(F.col("flag") == 1, F.col("monthly_reporting_period"))).alias(
            "first_flagged_period"
        ),
    )
    rate = F.col("flagged_rows") / F.col("rows")
    return per_loan.where((F.col("flagged_rows") >= 1) & (rate < 0.5)).select(
        KEY, "rows", "flagged_rows", rate.alias("default_rate"), "first_flagged_period"
    )
