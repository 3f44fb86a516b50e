"""Typed monthly history: one current row per loan and month, unreadable rows set aside.

The SQL constant states the same history for DuckDB over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.functions import periods as pr
from loanrisk.functions import status as st
from loanrisk.functions.values import decimal_value
from loanrisk.operators.history import PERIOD, STATUS, spread
from loanrisk.plans.label_jobs import RECODED_STATUS_SQL
from loanrisk.schema import KEY
from loanrisk.session import work_dir
from loanrisk.sources import tables

INT_COLUMNS = [
    "loan_age",
    "remaining_months_to_legal_maturity",
    "zero_balance_effective_date",
    "due_date_of_last_paid_installment",
]
DOUBLE_COLUMNS = [
    "current_actual_upb",
    "current_interest_rate",
    "current_deferred_upb",
    "actual_loss_calculation",
    "estimated_ltv",
]


def _typed(name: str) -> Column:
    """A monthly field as its type; null where the text does not read as one."""
    if name == PERIOD:
        return F.when(pr.is_period(name), F.col(name).try_cast("int"))
    if name == STATUS:
        return st.recode_status(name)
    if name == "zero_balance_code":
        return st.zero_balance_text(name)
    if name in INT_COLUMNS:
        return F.when(F.col(name).rlike(st.INTEGER_PATTERN), F.col(name).try_cast("int"))
    return decimal_value(name) if name in DOUBLE_COLUMNS else F.col(name)


def reject_reason() -> Column:
    """Why a monthly row cannot be loaded, by its first unreadable field; null if it can."""
    reason = F.when(F.col(KEY).isNull(), F.lit("no loan key")).when(~pr.is_period(PERIOD), F.lit(f"unreadable {PERIOD}"))
    for name in INT_COLUMNS + DOUBLE_COLUMNS:
        reason = reason.when(F.col(name).isNotNull() & _typed(name).isNull(), F.lit(f"unreadable {name}"))
    return reason


def current_history(performance: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The readable rows of ``performance`` merged into ``history``, typed.

    Of each loan and month the row delivered last stays, taken whole. Merging rows
    that the history has already seen changes nothing.
    """
    rows = performance.where(reject_reason().isNull()).select(*[_typed(c).alias(c) for c in schema.PERFORMANCE_COLUMNS])
    if history is not None:
        rows = rows.unionByName(history)
    values = [c for c in schema.PERFORMANCE_COLUMNS if c not in (KEY, PERIOD, "delivered_at")]
    latest = spread(rows).groupBy(KEY, PERIOD).agg(F.max(F.struct("delivered_at", *values)).alias("r"))
    return latest.select(KEY, PERIOD, "r.*").select(schema.PERFORMANCE_COLUMNS)


def rejected_rows(performance: DataFrame) -> DataFrame:
    """The rows that cannot be loaded, as stored, with a ``reason``."""
    return performance.withColumn("reason", reject_reason()).where("reason is not null")


def monthly_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all monthly rows: store the history by month and the rejected rows beside it."""
    base = work_dir(spark, "monthly_history_load")
    performance = tables.performance(spark, tables_dir)
    rejected_rows(performance).write.parquet(f"{base}/rejected")
    history = current_history(performance)
    history.hint("rebalance", PERIOD).write.partitionBy(PERIOD).parquet(f"{base}/history")
    return spark.read.schema(history.schema).parquet(f"{base}/history").select(history.columns)


def _typed_sql(name: str) -> str:
    if name == STATUS:
        return RECODED_STATUS_SQL
    if name == "zero_balance_code":
        return "coalesce(zero_balance_code, '')"
    if name == PERIOD:
        return f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN TRY_CAST({name} AS INTEGER) END"
    if name in INT_COLUMNS:
        return f"CASE WHEN regexp_full_match({name}, '-?[0-9]+') THEN TRY_CAST({name} AS INTEGER) END"
    if name in DOUBLE_COLUMNS:
        return f"TRY_CAST({name} AS DOUBLE)"
    return name


# The latest readable delivery of each loan and month.
MONTHLY_HISTORY_LOAD_SQL = f"""
WITH typed AS (
    SELECT {", ".join(f"{_typed_sql(c)} AS {c}" for c in schema.PERFORMANCE_COLUMNS)},
           {" AND ".join(f"({c} IS NULL OR ({_typed_sql(c)}) IS NOT NULL)" for c in INT_COLUMNS + DOUBLE_COLUMNS)} AS readable
    FROM performance)
SELECT DISTINCT {", ".join(schema.PERFORMANCE_COLUMNS)} FROM typed
WHERE readable AND {KEY} IS NOT NULL AND {PERIOD} IS NOT NULL
QUALIFY rank() OVER (PARTITION BY {KEY}, {PERIOD} ORDER BY delivered_at DESC) = 1
"""
