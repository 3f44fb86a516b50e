"""Cohort comparisons over origination records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.schema import KEY

COHORT = ["first_payment_date", "original_loan_term"]


def rate_spread(origination: DataFrame) -> DataFrame:
    """Each record's rate, its cohort's mean rate and the difference.

    The cohort means are a grouped aggregate (partial sums per task, so a
    cohort holding a large share of rows costs one small partial per task) and
    are joined back to the records; the join broadcasts them only when their
    row count is below the checked limit, otherwise it shuffles.
    """
    rated = origination.where(
        F.col("original_interest_rate").isNotNull()
        & F.col("first_payment_date").isNotNull()
        & F.col("original_loan_term").isNotNull()
    ).select(KEY, *COHORT, "original_interest_rate")
    means = rated.groupBy(*COHORT).agg(F.avg("original_interest_rate").alias("cohort_mean_rate"))
    joined = rated.join(means, COHORT)
    return joined.select(
        KEY,
        *COHORT,
        "original_interest_rate",
        "cohort_mean_rate",
        (F.col("original_interest_rate") - F.col("cohort_mean_rate")).alias("spread"),
    )
