"""Loan-history report jobs over a folder of loan tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the tables as views.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.operators import history
from loanrisk.plans.label_jobs import FLAG_SQL, STATUS_INT_SQL
from loanrisk.sources import tables

PROJECTION_MONTHS = 12


def _months_sql(p: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({p}, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN "
        f"CAST(substr({p}, 1, 4) AS INTEGER) * 12 + CAST(substr({p}, 5, 2) AS INTEGER) - 1 END"
    )


PERIOD_MONTH_SQL = _months_sql("monthly_reporting_period")

BUCKET_SQL = f"""CASE WHEN ({STATUS_INT_SQL}) = 0 THEN '0' WHEN ({STATUS_INT_SQL}) = 1 THEN '1'
  WHEN ({STATUS_INT_SQL}) = 2 THEN '2' WHEN ({STATUS_INT_SQL}) >= 3 THEN '3+' ELSE 'other' END"""

LOAN_MONTHS_SQL = """
lm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY loan_sequence_number, monthly_reporting_period ORDER BY delivered_at DESC) AS rn
    FROM performance WHERE loan_sequence_number IS NOT NULL
  ) WHERE rn = 1
)
"""

# Lag of a delivery behind the end of its month, in microseconds.
LAG_US_SQL = f"""(epoch_us(delivered_at) - epoch_us(CAST(make_date(
    CAST(floor(({PERIOD_MONTH_SQL} + 1) / 12) AS INTEGER),
    CAST((({PERIOD_MONTH_SQL} + 1) % 12) + 1 AS INTEGER), 1) AS TIMESTAMP)))"""

# Latest loan-month of every loan.
CURRENT_LOAN_STATUS_SQL = f"""
WITH {LOAN_MONTHS_SQL}
SELECT loan_sequence_number, monthly_reporting_period, current_actual_upb,
       current_loan_delinquency_status, zero_balance_code, delivered_at
FROM (SELECT *, row_number() OVER (PARTITION BY loan_sequence_number
                                   ORDER BY monthly_reporting_period DESC) AS k FROM lm)
WHERE k = 1
"""

_BUCKETED_SQL = f"""
b AS (
  SELECT loan_sequence_number, monthly_reporting_period, {PERIOD_MONTH_SQL} AS month,
         {BUCKET_SQL} AS bucket, {STATUS_INT_SQL} AS si
  FROM lm
)
"""

# Transition counts and shares between buckets of consecutive months.
DELINQUENCY_ROLL_RATES_SQL = f"""
WITH {LOAN_MONTHS_SQL}, {_BUCKETED_SQL},
t AS (
  SELECT a.bucket AS from_bucket, c.bucket AS to_bucket
  FROM b a JOIN b c ON a.loan_sequence_number = c.loan_sequence_number AND c.month = a.month + 1
),
g AS (SELECT from_bucket, to_bucket, CAST(count(*) AS BIGINT) AS transitions FROM t GROUP BY 1, 2)
SELECT from_bucket, to_bucket, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_bucket) AS share
FROM g
"""

# Per month, loan-months per bucket.
MONTHLY_DELINQUENCY_MIX_SQL = f"""
WITH {LOAN_MONTHS_SQL}, {_BUCKETED_SQL}
SELECT monthly_reporting_period, CAST(count(*) AS BIGINT) AS loans,
  CAST(count(*) FILTER (WHERE bucket = '0') AS BIGINT) AS current_loans,
  CAST(count(*) FILTER (WHERE bucket = '1') AS BIGINT) AS dpd30,
  CAST(count(*) FILTER (WHERE bucket = '2') AS BIGINT) AS dpd60,
  CAST(count(*) FILTER (WHERE bucket = '3+') AS BIGINT) AS dpd90_plus,
  CAST(count(*) FILTER (WHERE bucket = 'other') AS BIGINT) AS other_status
FROM b GROUP BY 1
"""

# Per month, the share of loan-months prepaid in full.
MONTHLY_PREPAYMENT_RATE_SQL = f"""
WITH {LOAN_MONTHS_SQL}
SELECT monthly_reporting_period, CAST(count(*) AS BIGINT) AS loans,
  CAST(count(*) FILTER (WHERE zero_balance_code = '01') AS BIGINT) AS prepaid,
  count(*) FILTER (WHERE zero_balance_code = '01') / count(*) AS prepayment_rate
FROM lm GROUP BY 1
"""

# Loans that returned to current right after a delinquent month.
DELINQUENCY_CURES_SQL = f"""
WITH {LOAN_MONTHS_SQL}, {_BUCKETED_SQL}
SELECT c.loan_sequence_number, CAST(count(*) AS BIGINT) AS cures,
       min(c.monthly_reporting_period) AS first_cure_period
FROM b c JOIN b a ON a.loan_sequence_number = c.loan_sequence_number AND c.month = a.month + 1
WHERE c.si = 0 AND a.si >= 1
GROUP BY 1
"""

# Missing-month runs between consecutive reported months.
REPORTING_GAPS_SQL = f"""
WITH d AS (
  SELECT DISTINCT loan_sequence_number, monthly_reporting_period, {PERIOD_MONTH_SQL} AS month
  FROM performance WHERE loan_sequence_number IS NOT NULL AND {PERIOD_MONTH_SQL} IS NOT NULL
),
w AS (
  SELECT *, lag(month) OVER (PARTITION BY loan_sequence_number ORDER BY month) AS pm,
            lag(monthly_reporting_period) OVER (PARTITION BY loan_sequence_number ORDER BY month) AS pp
  FROM d
)
SELECT loan_sequence_number, pp AS gap_after, monthly_reporting_period AS gap_before,
       CAST(month - pm - 1 AS INTEGER) AS missing_months
FROM w WHERE month - pm > 1
"""

# Loans and loan-months per zero-balance code.
ZERO_BALANCE_OUTCOMES_SQL = f"""
WITH {LOAN_MONTHS_SQL}
SELECT zero_balance_code, CAST(count(DISTINCT loan_sequence_number) AS BIGINT) AS loans,
       CAST(count(*) AS BIGINT) AS loan_months
FROM lm WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""

# Liquidation losses per first payment month.
LOSS_SEVERITY_BY_VINTAGE_SQL = f"""
WITH {LOAN_MONTHS_SQL},
l AS (
  SELECT loan_sequence_number, -sum(CAST(actual_loss_calculation AS DOUBLE)) AS loss
  FROM lm
  WHERE regexp_full_match(actual_loss_calculation, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
  GROUP BY 1
),
o AS (
  SELECT DISTINCT loan_sequence_number, first_payment_date, original_upb FROM origination
  WHERE loan_sequence_number IS NOT NULL AND original_upb IS NOT NULL
)
SELECT first_payment_date, CAST(count(*) AS BIGINT) AS liquidated_loans, sum(loss) AS total_loss,
       CAST(sum(original_upb) AS BIGINT) AS total_upb, sum(loss) / sum(original_upb) AS severity
FROM o JOIN l USING (loan_sequence_number) GROUP BY 1
"""

_FLAGGED_SQL = f"""
f AS (
  SELECT loan_sequence_number, monthly_reporting_period, {PERIOD_MONTH_SQL} AS month,
         {FLAG_SQL} AS flag
  FROM performance WHERE loan_sequence_number IS NOT NULL
)
"""

# First month, first default month and months between, per defaulting loan.
FIRST_DEFAULT_PERIOD_SQL = f"""
WITH {_FLAGGED_SQL},
g AS (
  SELECT loan_sequence_number, min(monthly_reporting_period) AS first_period,
         min(CASE WHEN flag = 1 THEN monthly_reporting_period END) AS first_default_period
  FROM f WHERE month IS NOT NULL GROUP BY 1
)
SELECT loan_sequence_number, first_period, first_default_period,
  CAST(({_months_sql('first_default_period')}) - ({_months_sql('first_period')}) AS INTEGER)
    AS months_to_default
FROM g WHERE first_default_period IS NOT NULL
"""

# Kaplan-Meier curve of time to the first default month.
DEFAULT_SURVIVAL_CURVE_SQL = f"""
WITH {_FLAGGED_SQL},
k AS (
  SELECT loan_sequence_number, min(month) AS s, max(month) AS e,
         min(CASE WHEN flag = 1 THEN month END) AS d
  FROM f WHERE month IS NOT NULL GROUP BY 1
),
tt AS (SELECT coalesce(d, e) - s AS t, d IS NOT NULL AS ev FROM k),
grid AS (SELECT unnest(range(0, (SELECT max(t) FROM tt) + 1)) AS t),
c AS (
  SELECT grid.t,
    (SELECT count(*) FROM tt WHERE tt.t >= grid.t) AS at_risk,
    (SELECT count(*) FROM tt WHERE tt.t = grid.t AND ev) AS events
  FROM grid
)
SELECT CAST(t AS INTEGER) AS t, CAST(at_risk AS BIGINT) AS at_risk, CAST(events AS BIGINT) AS events,
  CASE WHEN bool_or(CASE WHEN at_risk > 0 THEN 1 - events / at_risk ELSE 1 END <= 0)
            OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) THEN 0.0
       ELSE exp(sum(CASE WHEN at_risk > 0 AND events < at_risk THEN ln(1 - events / at_risk) ELSE 0 END)
            OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS survival
FROM c
"""

# Cumulative default share of each first-payment-month cohort by age.
VINTAGE_DEFAULT_CURVE_SQL = f"""
WITH {_FLAGGED_SQL},
p AS (
  SELECT loan_sequence_number, min(CASE WHEN flag = 1 THEN month END) AS fd
  FROM f GROUP BY 1
),
o AS (
  SELECT DISTINCT loan_sequence_number, first_payment_date FROM origination
  WHERE loan_sequence_number IS NOT NULL AND first_payment_date IS NOT NULL
),
a AS (
  SELECT first_payment_date,
         CASE WHEN fd IS NOT NULL THEN
           greatest(fd - (CAST(floor(first_payment_date / 100) AS INTEGER) * 12
                          + first_payment_date % 100 - 1), 0) END AS age
  FROM o JOIN p USING (loan_sequence_number)
),
sz AS (SELECT first_payment_date, count(*) AS cohort_loans, max(age) AS mx FROM a GROUP BY 1),
grid AS (
  SELECT first_payment_date, cohort_loans, unnest(range(0, mx + 1)) AS age
  FROM sz WHERE mx IS NOT NULL
)
SELECT g.first_payment_date, CAST(g.age AS INTEGER) AS age, CAST(g.cohort_loans AS BIGINT) AS cohort_loans,
  CAST((SELECT count(*) FROM a WHERE a.first_payment_date = g.first_payment_date AND a.age <= g.age)
       AS BIGINT) AS defaulted,
  (SELECT count(*) FROM a WHERE a.first_payment_date = g.first_payment_date AND a.age <= g.age)
    / g.cohort_loans AS cumulative_share
FROM grid g
"""

# Share of the original balance paid down as of the latest month.
LOAN_BALANCE_PAYDOWN_SQL = f"""
WITH cur AS ({CURRENT_LOAN_STATUS_SQL}),
o AS (
  SELECT DISTINCT loan_sequence_number, original_upb FROM origination
  WHERE loan_sequence_number IS NOT NULL AND original_upb > 0
),
j AS (
  SELECT o.loan_sequence_number, o.original_upb, cur.monthly_reporting_period,
    CASE WHEN regexp_full_match(cur.current_actual_upb, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN CAST(cur.current_actual_upb AS DOUBLE) END AS current_upb
  FROM o JOIN cur USING (loan_sequence_number)
)
SELECT loan_sequence_number, original_upb, monthly_reporting_period, current_upb,
       1 - current_upb / original_upb AS paid_share
FROM j
"""

# Rows delivered more than 60 days after their month end.
LATE_PERFORMANCE_ROWS_SQL = f"""
SELECT loan_sequence_number, monthly_reporting_period, delivered_at,
       CAST(floor({LAG_US_SQL} / 86400000000) AS INTEGER) AS days_late
FROM performance
WHERE {PERIOD_MONTH_SQL} IS NOT NULL AND {LAG_US_SQL} > 60 * CAST(86400000000 AS BIGINT)
"""

# Per month: rows, lag range in days and late rows.
DELIVERY_LAG_PROFILE_SQL = f"""
WITH d AS (
  SELECT monthly_reporting_period, CAST(floor({LAG_US_SQL} / 86400000000) AS INTEGER) AS lag
  FROM performance WHERE {PERIOD_MONTH_SQL} IS NOT NULL
)
SELECT monthly_reporting_period, CAST(count(*) AS BIGINT) AS rows, min(lag) AS min_lag_days,
       max(lag) AS max_lag_days, CAST(count(*) FILTER (WHERE lag > 60) AS BIGINT) AS late_rows
FROM d GROUP BY 1
"""


def _perf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.performance(spark, tables_dir)


def _orig(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.origination(spark, tables_dir)


def current_loan_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest known monthly record of every loan."""
    return history.current_status(_perf(spark, tables_dir))


def delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month transition shares between delinquency buckets."""
    return history.roll_rates(_perf(spark, tables_dir))


def monthly_delinquency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month, reporting loans in each delinquency bucket."""
    return history.delinquency_mix(_perf(spark, tables_dir))


def monthly_prepayment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month, the single-month prepayment rate by count."""
    return history.prepayment_rate(_perf(spark, tables_dir), schema.PREPAID_ZERO_BALANCE_CODE)


def delinquency_cures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans that returned to current after being delinquent."""
    return history.cures(_perf(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of calendar months missing inside loan histories."""
    return history.reporting_gaps(_perf(spark, tables_dir))


def zero_balance_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and loan-months per zero-balance code."""
    return history.zero_balance_outcomes(_perf(spark, tables_dir))


def loss_severity_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquidation losses per first payment month."""
    return history.loss_severity_by_vintage(_perf(spark, tables_dir), _orig(spark, tables_dir))


def vintage_default_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default share of each first-payment-month cohort by months since first payment."""
    return history.vintage_default_curve(_perf(spark, tables_dir), _orig(spark, tables_dir))


def default_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier curve of months to the first default month."""
    return history.survival_curve(_perf(spark, tables_dir))


def first_default_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First month, first default month and months between for every defaulting loan."""
    return history.first_default_period(_perf(spark, tables_dir))


def loan_balance_paydown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each loan's original balance paid down as of its latest month."""
    return history.balance_paydown(_perf(spark, tables_dir), _orig(spark, tables_dir))


def late_performance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows delivered more than 60 days after the end of their month."""
    return history.late_rows(_perf(spark, tables_dir), 60)


def delivery_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month: rows, lag range in days and late rows."""
    return history.delivery_lag_profile(_perf(spark, tables_dir), 60)


def delinquency_status_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket mix 1 to 12 months ahead under the observed monthly transition shares.

    The transition table (at most 5 x 5 shares) and the starting mix (at most
    5 shares) are distributed aggregates of the whole history; only those
    fixed-size results are collected to the application for the repeated
    matrix product.
    """
    # Both aggregates start from the same loan-months: build them once.
    months = history.loan_months(_perf(spark, tables_dir), [history.STATUS]).persist(StorageLevel.MEMORY_AND_DISK)
    buckets = schema.DELINQUENCY_BUCKETS
    index = {b: i for i, b in enumerate(buckets)}
    matrix = np.zeros((len(buckets), len(buckets)))
    mix = np.zeros(len(buckets))
    try:
        for r in history.roll_rates_from_months(months).collect():
            matrix[index[r["from_bucket"]], index[r["to_bucket"]]] = r["share"]
        for r in history.latest_period_mix_from_months(months).collect():
            mix[index[r["bucket"]]] = r["share"]
    finally:
        months.unpersist()
    for i in range(len(buckets)):
        if matrix[i].sum() == 0:
            matrix[i, i] = 1.0
    rows = []
    for k in range(1, PROJECTION_MONTHS + 1):
        mix = mix @ matrix
        rows += [(k, b, float(mix[index[b]])) for b in buckets]
    return spark.createDataFrame(rows, "months_ahead int, bucket string, share double")
