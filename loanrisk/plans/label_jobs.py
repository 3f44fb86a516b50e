"""Label derivation jobs over a folder of loan tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.functions import status as st
from loanrisk.functions.sql import register_label_functions
from loanrisk.operators import labels
from loanrisk.operators.labels import STATUS, ZERO_BALANCE
from loanrisk.plans import pipeline
from loanrisk.schema import KEY
from loanrisk.session import work_dir
from loanrisk.sources import tables

# Status text read as an integer (spaces trimmed), else null.
STATUS_INT_SQL = (
    "CASE WHEN regexp_full_match(trim(current_loan_delinquency_status), '-?[0-9]+') "
    "THEN TRY_CAST(trim(current_loan_delinquency_status) AS INTEGER) END"
)

# 1 for a default month: 90+ days delinquent or a default zero-balance code.
FLAG_SQL = (
    f"CASE WHEN coalesce(({STATUS_INT_SQL}) >= 3, false) "
    "OR coalesce(zero_balance_code IN ('03', '06', '09'), false) THEN 1 ELSE 0 END"
)

# Status recoded the way label derivation reads it.
RECODED_STATUS_SQL = f"""CAST(CASE
    WHEN current_loan_delinquency_status IS NULL THEN -1
    WHEN current_loan_delinquency_status = 'XX' THEN -1
    WHEN current_loan_delinquency_status = 'R' THEN -10
    WHEN current_loan_delinquency_status = 'Space (3)' THEN -12
    ELSE {STATUS_INT_SQL} END AS INTEGER)"""

# Per-key label: share of flagged rows and the half-or-more rule.
LOAN_DEFAULT_LABELS_SQL = f"""
WITH f AS (SELECT loan_sequence_number, {FLAG_SQL} AS flag FROM performance)
SELECT loan_sequence_number, avg(flag) AS default_rate,
       CAST(CASE WHEN avg(flag) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM f GROUP BY loan_sequence_number
"""

# Per-key row counts, flagged counts and share.
LOAN_DEFAULT_RATE_SQL = f"""
WITH f AS (SELECT loan_sequence_number, {FLAG_SQL} AS flag FROM performance)
SELECT loan_sequence_number, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(flag) AS BIGINT) AS flagged_rows, avg(flag) AS default_rate
FROM f GROUP BY loan_sequence_number
"""

# Every monthly row with its default flag.
MONTHLY_DEFAULT_FLAG_SQL = f"""
SELECT loan_sequence_number, monthly_reporting_period, delivered_at,
       CAST({FLAG_SQL} AS INTEGER) AS default_flag
FROM performance
"""

# Every monthly row with its recoded status and zero-balance code.
PARSE_DELINQUENCY_STATUS_SQL = f"""
SELECT loan_sequence_number, monthly_reporting_period,
       {RECODED_STATUS_SQL} AS delinquency_status,
       coalesce(zero_balance_code, '') AS zero_balance_code
FROM performance
"""

# The SQL-function view of the flag over every monthly row.
SQL_LABEL_FUNCTIONS_SQL = f"""
SELECT loan_sequence_number, {RECODED_STATUS_SQL} AS status,
       coalesce(zero_balance_code, '') AS zero_balance_code,
       CAST({FLAG_SQL} AS INTEGER) AS flag
FROM performance
"""

# Keys with a default month that the half-of-rows rule still labels 0.
LABEL_RULE_DISAGREEMENTS_SQL = f"""
WITH f AS (
  SELECT loan_sequence_number, monthly_reporting_period, {FLAG_SQL} AS flag
  FROM performance WHERE loan_sequence_number IS NOT NULL
),
g AS (
  SELECT loan_sequence_number, CAST(count(*) AS BIGINT) AS rows,
         CAST(sum(flag) AS BIGINT) AS flagged_rows,
         min(CASE WHEN flag = 1 THEN monthly_reporting_period END) AS first_flagged_period
  FROM f GROUP BY loan_sequence_number
)
SELECT loan_sequence_number, rows, flagged_rows,
       CAST(flagged_rows AS DOUBLE) / rows AS default_rate, first_flagged_period
FROM g WHERE flagged_rows >= 1 AND CAST(flagged_rows AS DOUBLE) / rows < 0.5
"""


def _performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.performance(spark, tables_dir)


def loan_default_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive and store one default label per loan key; returns the stored table."""
    out = f"{work_dir(spark, 'loan_default_labels')}/labels"
    pipeline.run_label_stage(spark, _performance(spark, tables_dir), out)
    return spark.read.parquet(out)


def loan_default_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan key: monthly rows, flagged rows and their share."""
    return labels.loan_default_rates(_performance(spark, tables_dir)).select(
        KEY, "rows", "flagged_rows", "default_rate"
    )


def monthly_default_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly row flagged as a default month or not."""
    return labels.flag_months(_performance(spark, tables_dir))


def parse_delinquency_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly status recoded to an integer and the zero-balance code with null as ''."""
    return labels.parse_delinquency(_performance(spark, tables_dir))


def sql_label_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the SQL functions ``function`` and ``masker`` and flag every row through SQL."""
    register_label_functions(spark)
    p = _performance(spark, tables_dir)
    recoded = p.select(
        KEY,
        st.recode_status("current_loan_delinquency_status").alias("status"),
        st.zero_balance_text("zero_balance_code").alias("zero_balance_code"),
    )
    return recoded.select(
        KEY, "status", "zero_balance_code", F.expr("`function`(status, zero_balance_code)").alias("flag")
    )


def label_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans with a default month that the half-of-rows rule labels non-default."""
    return labels.label_rule_disagreements(_performance(spark, tables_dir))


# The three monthly fields label derivation reads, as stored.
SELECT_PERFORMANCE_SQL = """
SELECT loan_sequence_number, current_loan_delinquency_status, zero_balance_code FROM performance
"""

# The same three fields under the names label derivation uses.
RENAME_PERFORMANCE_SQL = """
SELECT loan_sequence_number, current_loan_delinquency_status AS delinquency_status, zero_balance_code
FROM performance
"""

# Missing status filled with '-1'.
FILL_DELINQUENCY_STATUS_SQL = """
SELECT loan_sequence_number, coalesce(current_loan_delinquency_status, '-1') AS delinquency_status
FROM performance
"""

# Missing zero-balance code filled with ''.
FILL_ZERO_BALANCE_CODE_SQL = """
SELECT loan_sequence_number, coalesce(zero_balance_code, '') AS zero_balance_code FROM performance
"""

# Whole-value recoding of the filled status text.
RECODE_DELINQUENCY_STATUS_SQL = """
SELECT loan_sequence_number, CASE coalesce(current_loan_delinquency_status, '-1')
    WHEN 'XX' THEN '-1' WHEN 'R' THEN '-10' WHEN 'Space (3)' THEN '-12'
    ELSE coalesce(current_loan_delinquency_status, '-1') END AS delinquency_status
FROM performance
"""

# The key and default flag of every monthly row.
PROJECT_DEFAULT_FLAGS_SQL = f"""
SELECT loan_sequence_number, CAST({FLAG_SQL} AS INTEGER) AS default_flag FROM performance
"""

# Per-key label computed in memory (the same rows as the stored label table).
LOAN_DEFAULT_LABEL_SQL = LOAN_DEFAULT_LABELS_SQL

# Label spans per key: labels after each delivery, numbered by their changes.
LABEL_HISTORY_SQL = f"""
WITH f AS (SELECT loan_sequence_number AS k, delivered_at AS t, {FLAG_SQL} AS flag FROM performance),
known AS (
  SELECT DISTINCT k, t, count(*) OVER w AS n, avg(flag) OVER w AS rate
  FROM f WINDOW w AS (PARTITION BY k ORDER BY t RANGE UNBOUNDED PRECEDING)
),
changes AS (
  SELECT *, coalesce((rate >= 0.5) <> lag(rate >= 0.5) OVER (PARTITION BY k ORDER BY t), true) AS changed FROM known
)
SELECT k AS loan_sequence_number, t AS valid_from, lead(t) OVER (PARTITION BY k ORDER BY t) AS valid_to,
       CAST(rate >= 0.5 AS INTEGER) AS label, CAST(n AS BIGINT) AS known_rows, rate AS default_rate
FROM changes WHERE changed
"""


def select_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key, raw delinquency status and zero-balance code of every monthly row."""
    return _performance(spark, tables_dir).select(KEY, STATUS, ZERO_BALANCE)


def rename_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three label fields under the names label derivation uses."""
    return _performance(spark, tables_dir).select(
        KEY, F.col(STATUS).alias("delinquency_status"), ZERO_BALANCE
    )


def fill_delinquency_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly row's status with a missing value read as '-1'."""
    return _performance(spark, tables_dir).select(
        KEY, F.coalesce(F.col(STATUS), F.lit("-1")).alias("delinquency_status")
    )


def fill_zero_balance_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly row's zero-balance code with a missing value read as ''."""
    return _performance(spark, tables_dir).select(
        KEY, st.zero_balance_text(ZERO_BALANCE).alias(ZERO_BALANCE)
    )


def recode_delinquency_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled status text with 'XX', 'R' and 'Space (3)' recoded to '-1', '-10', '-12'."""
    filled = _performance(spark, tables_dir).select(
        KEY, F.coalesce(F.col(STATUS), F.lit("-1")).alias("delinquency_status")
    )
    mapping = {code: str(value) for code, value in schema.STATUS_CODES.items()}
    return filled.replace(mapping, subset=["delinquency_status"])


def project_default_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key and default flag of every monthly row."""
    return labels.flag_months(_performance(spark, tables_dir)).select(KEY, "default_flag")


def loan_default_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan key: default share and label, computed without storing."""
    return labels.loan_labels(_performance(spark, tables_dir))


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loan key, the spans of time in which its default label stayed the same."""
    return labels.label_history(_performance(spark, tables_dir))
