"""Load-quality audits of the origination and performance tables.

Distinct counts are written as two-level aggregations (group by the finer key,
then by the coarser one) rather than ``count(DISTINCT ...)``, so each level is a
partial + final hash aggregate and a hot key is combined inside each task
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import schema
from loanrisk.functions import status as st
from loanrisk.operators.history import spread
from loanrisk.schema import KEY

PERIOD = "monthly_reporting_period"


def most_reported_loans(performance: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most monthly rows (ties by smaller key)."""
    per_month = (
        spread(performance.where(F.col(KEY).isNotNull()))
        .groupBy(KEY, PERIOD)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_loan = per_month.groupBy(KEY).agg(
        F.sum("n").cast("long").alias("monthly_rows"),
        F.count(F.lit(1)).alias("distinct_periods"),
    )
    ranked = per_loan.orderBy(F.desc("monthly_rows"), F.asc(KEY)).limit(top)
    # At most ``top`` rows remain, so the numbering window is tiny.
    order = Window.orderBy(F.desc("monthly_rows"), F.asc(KEY))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), KEY, "monthly_rows", "distinct_periods"
    )


def performance_keys(performance: DataFrame) -> DataFrame:
    """Distinct non-null loan keys of the monthly rows."""
    return performance.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("monthly_rows"))


def unlabelled_loans(origination: DataFrame, performance: DataFrame) -> DataFrame:
    """Origination keys with no monthly rows, with their origination row counts."""
    keys = origination.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("origination_rows")
    )
    return keys.join(performance_keys(performance).select(KEY), KEY, "left_anti")


def orphan_performance_loans(origination: DataFrame, performance: DataFrame) -> DataFrame:
    """Monthly keys with no origination record: rows, first and last period."""
    per_loan = (
        spread(performance.where(F.col(KEY).isNotNull()))
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("monthly_rows"),
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
        )
    )
    known = origination.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return per_loan.join(known.hint("merge"), KEY, "left_anti")


def origination_key_duplicates(origination: DataFrame) -> DataFrame:
    """Keys on two or more origination rows, with the number of differing versions."""
    versions = (
        origination.where(F.col(KEY).isNotNull())
        .groupBy(*schema.ORIGINATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = versions.groupBy(KEY).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") >= 2)


def performance_repeated_rows(performance: DataFrame) -> DataFrame:
    """Loan-months delivered more than once: rows, versions, statuses, last delivery.

    Rows of a loan-month with the same delivery time are copies of one version.
    """
    status = "current_loan_delinquency_status"
    versions = (
        spread(performance.where(F.col(KEY).isNotNull()))
        .groupBy(KEY, PERIOD, status, "delivered_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_status = versions.groupBy(KEY, PERIOD, status).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    per_month = per_status.groupBy(KEY, PERIOD).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("versions").cast("long").alias("versions"),
        F.count(F.lit(1)).alias("statuses"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )
    return per_month.where(F.col("rows") >= 2)


def delinquency_status_values(performance: DataFrame) -> DataFrame:
    """Every raw status text: rows, distinct keys and whether it is an integer numeral."""
    status = "current_loan_delinquency_status"
    per_key = performance.groupBy(status, KEY).agg(F.count(F.lit(1)).alias("n"))
    per_status = per_key.groupBy(status).agg(
        F.sum("n").cast("long").alias("rows"), F.count(KEY).alias("loans")
    )
    return per_status.select(
        F.col(status).alias("status"), "rows", "loans", st.is_integer_status(status).alias("is_integer")
    )


def _profile_value(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, T.DoubleType):
        # Equal doubles must give equal text: fold -0.0 into 0.0.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _sentinel_test(name: str):
    codes = schema.ORIGINATION_SENTINELS.get(name)
    if not codes:
        return F.lit(False)
    return F.coalesce(F.col(name).isin(*codes), F.lit(False))


def origination_field_profile(origination: DataFrame) -> DataFrame:
    """Per origination column: rows, nulls, sentinel codes and distinct non-null values.

    The 31 columns are unpivoted into (column, value) pairs and counted per
    distinct pair, so every column is profiled in one scan with a single
    shuffle whose size is bounded by the distinct values, not the rows.
    """
    parts = []
    for name, dtype in schema.ORIGINATION_FIELDS:
        parts += [F.lit(name), _profile_value(name, dtype), _sentinel_test(name)]
    n = len(schema.ORIGINATION_FIELDS)
    stacked = origination.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        parts[3 * i].alias("column_name"),
                        parts[3 * i + 1].alias("value"),
                        parts[3 * i + 2].alias("sentinel"),
                    )
                    for i in range(n)
                ]
            )
        )
    )
    per_value = stacked.groupBy("column_name", "value", "sentinel").agg(
        F.count(F.lit(1)).alias("n")
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.col("sentinel"), F.col("n")).otherwise(0)).cast("long").alias("sentinels"),
        F.count("value").alias("distinct_values"),
    )
    names = origination.sparkSession.createDataFrame(
        [(name,) for name in schema.ORIGINATION_COLUMNS], "column_name string"
    )
    return (
        names.join(F.broadcast(profile), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            F.coalesce("sentinels", F.lit(0)).cast("long").alias("sentinels"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_credit_score_quantiles(origination: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of known credit scores (rank error about n / accuracy)."""
    known = origination.where(
        F.col("credit_score").isNotNull() & (F.col("credit_score") != schema.UNKNOWN_CREDIT_SCORE)
    )
    values = known.agg(
        F.percentile_approx("credit_score", QUANTILES, accuracy).alias("q")
    )
    return values.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in QUANTILES]).alias("percentile"),
                F.col("q").alias("credit_score"),
            )
        )
    ).select(F.col("percentile").cast("double"), F.col("credit_score").cast("int"))


def approx_loans_per_period(performance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct loans reporting in each month (HyperLogLog++ sketch)."""
    return (
        performance.where(F.col(KEY).isNotNull())
        .groupBy(PERIOD)
        .agg(F.approx_count_distinct(KEY, rsd).cast("long").alias("approx_loans"))
    )
