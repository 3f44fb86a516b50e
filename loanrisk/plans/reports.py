"""The monthly portfolio report suite, built from one shared loan-month table.

Every history report starts from the same deduplicated loan-months (the
latest delivery of each loan and month). Computing that table once, storing it
partitioned by reporting period, and running every report from the stored
table replaces one full aggregation of the raw monthly feed per report with a
single one; later reports read the compact stored table (and monthly reports
over recent periods prune to the partitions they need).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanrisk import schema
from loanrisk.operators import history
from loanrisk.sources import sinks, tables

PERIOD = history.PERIOD

LOAN_MONTH_SCHEMA_COLUMNS = [schema.KEY, PERIOD, "delivered_at"] + [
    c for c in schema.PERFORMANCE_TEXT_COLUMNS if c not in (schema.KEY, PERIOD)
]


def store_loan_months(spark: SparkSession, performance: DataFrame, path: str) -> DataFrame:
    """Write the full loan-month table partitioned by reporting period; returns it as stored."""
    months = history.all_loan_months(performance).select(*LOAN_MONTH_SCHEMA_COLUMNS)
    months.write.partitionBy(PERIOD).parquet(path)
    return read_loan_months(spark, path)


def read_loan_months(spark: SparkSession, path: str) -> DataFrame:
    """The stored loan-month table, with the period partition column read as text."""
    struct = T.StructType(
        [T.StructField(schema.KEY, T.StringType())]
        + [T.StructField("delivered_at", T.TimestampType())]
        + [
            T.StructField(c, T.StringType())
            for c in schema.PERFORMANCE_TEXT_COLUMNS
            if c not in (schema.KEY, PERIOD)
        ]
        + [T.StructField(PERIOD, T.StringType())]
    )
    return spark.read.schema(struct).parquet(path)


def portfolio_reports(months: DataFrame, origination: DataFrame) -> dict[str, DataFrame]:
    """Every loan-month report, computed from a loan-month table."""
    return {
        "current_loan_status": history.current_status(months),
        "delinquency_roll_rates": history.roll_rates_from_months(months),
        "monthly_delinquency_mix": history.delinquency_mix_from_months(months),
        "monthly_prepayment_rate": history.prepayment_rate_from_months(
            months, schema.PREPAID_ZERO_BALANCE_CODE
        ),
        "delinquency_cures": history.cures_from_months(months),
        "reporting_gaps": history.reporting_gaps(months),
        "zero_balance_outcomes": history.zero_balance_outcomes_from_months(months),
        "loss_severity_by_vintage": history.severity_from_losses(
            history.loan_losses_from_months(months), origination
        ),
        "loan_balance_paydown": history.balance_paydown(months, origination),
    }


def run_portfolio_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Store the loan-month table once, then write every report under ``out_dir``.

    Returns the path of each written report.
    """
    months = store_loan_months(
        spark, tables.performance(spark, tables_dir), f"{out_dir}/loan_months"
    )
    origination = tables.origination(spark, tables_dir)
    paths = {}
    for name, report in portfolio_reports(months, origination).items():
        paths[name] = f"{out_dir}/{name}"
        sinks.write_parquet(report, paths[name])
    return paths
