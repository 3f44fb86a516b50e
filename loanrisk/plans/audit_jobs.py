"""Load-quality audit jobs over a folder of loan tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.operators import audit, loan_counts, names
from loanrisk.session import work_dir
from loanrisk.sources import tables

# The ten keys with the most monthly rows.
MOST_REPORTED_LOANS_SQL = """
WITH g AS (
  SELECT loan_sequence_number, CAST(count(*) AS BIGINT) AS monthly_rows,
         CAST(count(DISTINCT monthly_reporting_period) AS BIGINT) AS distinct_periods
  FROM performance WHERE loan_sequence_number IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY monthly_rows DESC, loan_sequence_number) AS INTEGER) AS rank,
       loan_sequence_number, monthly_rows, distinct_periods
FROM g ORDER BY monthly_rows DESC, loan_sequence_number LIMIT 10
"""

# Origination keys without monthly rows.
UNLABELLED_LOANS_SQL = """
SELECT loan_sequence_number, CAST(count(*) AS BIGINT) AS origination_rows
FROM origination o
WHERE loan_sequence_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM performance p WHERE p.loan_sequence_number = o.loan_sequence_number)
GROUP BY 1
"""

# Monthly keys without an origination record.
ORPHAN_PERFORMANCE_LOANS_SQL = """
SELECT loan_sequence_number, CAST(count(*) AS BIGINT) AS monthly_rows,
       min(monthly_reporting_period) AS first_period, max(monthly_reporting_period) AS last_period
FROM performance p
WHERE loan_sequence_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM origination o WHERE o.loan_sequence_number = p.loan_sequence_number)
GROUP BY 1
"""

# Keys on several origination rows, with their distinct versions.
ORIGINATION_KEY_DUPLICATES_SQL = f"""
WITH v AS (
  SELECT {", ".join(schema.ORIGINATION_COLUMNS)}, count(*) AS n
  FROM origination WHERE loan_sequence_number IS NOT NULL
  GROUP BY {", ".join(schema.ORIGINATION_COLUMNS)}
)
SELECT loan_sequence_number, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM v GROUP BY 1 HAVING sum(n) >= 2
"""

# Loan-months delivered more than once.
PERFORMANCE_REPEATED_ROWS_SQL = f"""
WITH v AS (
  SELECT {", ".join(schema.PERFORMANCE_COLUMNS)}, count(*) AS n
  FROM performance WHERE loan_sequence_number IS NOT NULL
  GROUP BY {", ".join(schema.PERFORMANCE_COLUMNS)}
)
SELECT loan_sequence_number, monthly_reporting_period, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT current_loan_delinquency_status)
            + max(CASE WHEN current_loan_delinquency_status IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS statuses,
       max(delivered_at) AS last_delivered_at
FROM v GROUP BY 1, 2 HAVING sum(n) >= 2
"""

# Every raw status text with rows, loans and whether it is an integer.
DELINQUENCY_STATUS_VALUES_SQL = """
SELECT current_loan_delinquency_status AS status, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT loan_sequence_number) AS BIGINT) AS loans,
       regexp_full_match(trim(current_loan_delinquency_status), '-?[0-9]+') AS is_integer
FROM performance GROUP BY 1
"""


def _profile_sql() -> str:
    parts = []
    for name, dtype in schema.ORIGINATION_FIELDS:
        codes = schema.ORIGINATION_SENTINELS.get(name)
        if codes:
            lits = ", ".join(f"'{c}'" if isinstance(c, str) else str(c) for c in codes)
            sentinel = f"count(*) FILTER (WHERE {name} IN ({lits}))"
        else:
            sentinel = "0"
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({name}) AS BIGINT) AS nulls, CAST({sentinel} AS BIGINT) AS sentinels, "
            f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values FROM origination"
        )
    return "\nUNION ALL\n".join(parts)


# Per origination column: rows, nulls, sentinel codes and distinct values.
ORIGINATION_FIELD_PROFILE_SQL = _profile_sql()


def _perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.performance(spark, tables_dir)


def _orig(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.origination(spark, tables_dir)


def most_reported_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten loan keys with the most monthly rows."""
    return audit.most_reported_loans(_perf(spark, tables_dir), 10)


def unlabelled_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination keys with no monthly performance rows."""
    return audit.unlabelled_loans(_orig(spark, tables_dir), _perf(spark, tables_dir))


def orphan_performance_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly keys with no origination record."""
    return audit.orphan_performance_loans(_orig(spark, tables_dir), _perf(spark, tables_dir))


def origination_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination keys delivered more than once, with their differing versions."""
    return audit.origination_key_duplicates(_orig(spark, tables_dir))


def performance_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan-months delivered more than once, with versions and statuses."""
    return audit.performance_repeated_rows(_perf(spark, tables_dir))


def delinquency_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every raw delinquency status text."""
    return audit.delinquency_status_values(_perf(spark, tables_dir))


def origination_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origination column: rows, nulls, sentinels and distinct values."""
    return audit.origination_field_profile(_orig(spark, tables_dir))


def approx_credit_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of known credit scores."""
    return audit.approx_credit_score_quantiles(_orig(spark, tables_dir))


def approx_loans_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct loans reporting in each month."""
    return audit.approx_loans_per_period(_perf(spark, tables_dir))


def servicer_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller and servicer name with its records and the commonest spelling of its institution."""
    loans = tables.origination(spark, tables_dir)
    return names.name_groups(loans.select(F.explode(F.array("seller_name", "servicer_name")).alias("name")))


def mergeable_loan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct loans for any span of delivery months, from stored monthly summaries."""
    path = work_dir(spark, "mergeable_loan_counts")
    loan_counts.add_deliveries(tables.performance(spark, tables_dir), path)
    return loan_counts.loans_by_span(spark, path)
