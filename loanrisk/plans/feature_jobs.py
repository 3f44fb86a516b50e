"""Feature preparation jobs over a folder of loan tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The SQL
constants beside them state the same results for DuckDB over the tables
registered as views, and the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.operators import cohorts
from loanrisk.operators import origination as orig
from loanrisk.plans import pipeline
from loanrisk.session import work_dir
from loanrisk.sources import tables

KEPT_ROWS_SQL = """
kept AS (
  SELECT * FROM origination
  WHERE credit_score IS NOT NULL AND credit_score <> 9999
    AND loan_sequence_number IS NOT NULL AND original_upb IS NOT NULL
),
means AS (
  SELECT avg(msa) AS msa_m, avg(cltv) AS cltv_m, avg(dti) AS dti_m, avg(ltv) AS ltv_m,
         avg(original_interest_rate) AS rate_m
  FROM kept
),
cleaned AS (
  SELECT
    credit_score,
    CASE WHEN first_time_homebuyer_flag IS NULL OR first_time_homebuyer_flag = '9' THEN 'N'
         ELSE first_time_homebuyer_flag END AS first_time_homebuyer_flag,
    coalesce(msa, means.msa_m) AS msa,
    CASE WHEN mi_pct IS NULL OR mi_pct = 999 THEN 0.0 ELSE mi_pct END AS mi_pct,
    CASE WHEN number_of_units IS NULL OR number_of_units = '999' THEN '1'
         ELSE number_of_units END AS number_of_units,
    CASE WHEN occupancy_status IS NULL OR occupancy_status = '9' THEN 'P'
         ELSE occupancy_status END AS occupancy_status,
    CASE WHEN cltv IS NULL OR cltv = 999 THEN means.cltv_m ELSE cltv END AS cltv,
    CASE WHEN dti IS NULL OR dti = 999 THEN means.dti_m ELSE dti END AS dti,
    original_upb,
    CASE WHEN ltv IS NULL OR ltv = 999 THEN means.ltv_m ELSE ltv END AS ltv,
    coalesce(original_interest_rate, means.rate_m) AS original_interest_rate,
    CASE WHEN property_type IS NULL OR property_type = '99' THEN 'SF'
         ELSE property_type END AS property_type,
    loan_sequence_number,
    CASE WHEN loan_purpose IS NULL OR loan_purpose = '9' THEN 'R' ELSE loan_purpose END AS loan_purpose,
    CAST(coalesce(original_loan_term, 365) AS INTEGER) AS original_loan_term,
    CASE WHEN property_valuation_method IS NULL OR property_valuation_method = '9' THEN '3'
         ELSE property_valuation_method END AS property_valuation_method
  FROM kept CROSS JOIN means
)
"""

# Rows whose credit score is known.
FILTER_CREDIT_SCORE_SQL = """
SELECT * FROM origination WHERE credit_score IS NOT NULL AND credit_score <> 9999
"""

# Rows with score, key and balance present (the 9999 sentinel stays).
DROP_INCOMPLETE_LOANS_SQL = """
SELECT * FROM origination
WHERE credit_score IS NOT NULL AND loan_sequence_number IS NOT NULL AND original_upb IS NOT NULL
"""

# Kept rows after every fill rule.
CLEAN_ORIGINATION_SQL = f"WITH {KEPT_ROWS_SQL} SELECT * FROM cleaned"

# Kept row count and fill means before any replacement.
IMPUTATION_MEANS_SQL = f"""
WITH {KEPT_ROWS_SQL}
SELECT CAST(count(*) AS BIGINT) AS kept_rows, avg(msa) AS msa_mean, avg(cltv) AS cltv_mean,
       avg(dti) AS dti_mean, avg(ltv) AS ltv_mean, avg(original_interest_rate) AS interest_rate_mean
FROM kept
"""

# Distinct cleaned category values with their row counts.
CATEGORY_VOCABULARY_SQL = f"""
WITH {KEPT_ROWS_SQL}
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'number_of_units' AS column_name, number_of_units AS value FROM cleaned
  UNION ALL SELECT 'occupancy_status', occupancy_status FROM cleaned
  UNION ALL SELECT 'first_time_homebuyer_flag', first_time_homebuyer_flag FROM cleaned
  UNION ALL SELECT 'property_type', property_type FROM cleaned
  UNION ALL SELECT 'loan_purpose', loan_purpose FROM cleaned
  UNION ALL SELECT 'property_valuation_method', property_valuation_method FROM cleaned
) GROUP BY column_name, value
"""

# Range of the cleaned min-max columns.
MIN_MAX_STATS_SQL = f"""
WITH {KEPT_ROWS_SQL}
SELECT 'mi_pct' AS column_name, CAST(min(mi_pct) AS DOUBLE) AS min_value,
       CAST(max(mi_pct) AS DOUBLE) AS max_value FROM cleaned
UNION ALL
SELECT 'original_loan_term', CAST(min(original_loan_term) AS DOUBLE),
       CAST(max(original_loan_term) AS DOUBLE) FROM cleaned
"""

# Mean and population deviation of the cleaned standardized columns.
STANDARDIZATION_STATS_SQL = f"""
WITH {KEPT_ROWS_SQL}
SELECT 'msa' AS column_name, avg(msa) AS mean, stddev_pop(msa) AS stddev FROM cleaned
UNION ALL SELECT 'original_interest_rate', avg(original_interest_rate),
                 stddev_pop(original_interest_rate) FROM cleaned
UNION ALL SELECT 'original_upb', avg(original_upb), stddev_pop(original_upb) FROM cleaned
"""

# Cleaned MI percent and term scaled onto [0, 1].
MIN_MAX_SCALE_SQL = f"""
WITH {KEPT_ROWS_SQL},
r AS (SELECT min(mi_pct) AS mi_lo, max(mi_pct) AS mi_hi,
             min(original_loan_term) AS t_lo, max(original_loan_term) AS t_hi FROM cleaned)
SELECT loan_sequence_number,
  CASE WHEN mi_hi = mi_lo THEN 0.0 ELSE (mi_pct - mi_lo) / (mi_hi - mi_lo) END AS mi_pct,
  CASE WHEN t_hi = t_lo THEN 0.0
       ELSE CAST(original_loan_term - t_lo AS DOUBLE) / (t_hi - t_lo) END AS original_loan_term
FROM cleaned CROSS JOIN r
"""

# Cleaned MSA, rate and balance as population z-scores.
STANDARD_SCALE_SQL = f"""
WITH {KEPT_ROWS_SQL},
s AS (SELECT avg(msa) AS m1, stddev_pop(msa) AS s1,
             avg(original_interest_rate) AS m2, stddev_pop(original_interest_rate) AS s2,
             avg(original_upb) AS m3, stddev_pop(original_upb) AS s3 FROM cleaned)
SELECT loan_sequence_number,
  CASE WHEN s1 = 0 THEN 0.0 ELSE (msa - m1) / s1 END AS msa,
  CASE WHEN s2 = 0 THEN 0.0 ELSE (original_interest_rate - m2) / s2 END AS original_interest_rate,
  CASE WHEN s3 = 0 THEN 0.0 ELSE (original_upb - m3) / s3 END AS original_upb
FROM cleaned CROSS JOIN s
"""

# Rows feature preparation drops, with the first failing rule.
ORIGINATION_DROPPED_ROWS_SQL = """
SELECT loan_sequence_number, credit_score, original_upb, reason FROM (
  SELECT *, CASE
    WHEN credit_score = 9999 THEN 'credit_score_unknown'
    WHEN credit_score IS NULL THEN 'credit_score_missing'
    WHEN loan_sequence_number IS NULL THEN 'key_missing'
    WHEN original_upb IS NULL THEN 'balance_missing' END AS reason
  FROM origination
) WHERE reason IS NOT NULL
"""


def _origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.origination(spark, tables_dir)


def _cleaned(spark: SparkSession, tables_dir: str):
    o = _origination(spark, tables_dir)
    kept = orig.kept_rows(o)
    stats = orig.fit_numeric_stats(kept)
    return orig.clean(kept, stats.means), stats


def _filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows cleaned by the fill rules that need no statistics."""
    return orig.clean(orig.kept_rows(_origination(spark, tables_dir)), {})


def filter_credit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination rows with a known credit score (not null, not 9999)."""
    return orig.filter_credit_score(_origination(spark, tables_dir))


def drop_incomplete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination rows with credit score, loan key and original balance present."""
    return orig.drop_incomplete_loans(_origination(spark, tables_dir))


def origination_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the rows feature preparation drops, with the first rule each fails."""
    return orig.dropped_rows(_origination(spark, tables_dir))


def clean_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept origination rows with sentinels and missing values filled."""
    cleaned, _ = _cleaned(spark, tables_dir)
    return cleaned


def imputation_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept row count and the fill means of MSA, CLTV, DTI, LTV and interest rate."""
    return orig.imputation_means(orig.kept_rows(_origination(spark, tables_dir)))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned values of the six categorical fields, with row counts."""
    return orig.category_counts(_filled(spark, tables_dir))


def min_max_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of the cleaned MI percent and loan term."""
    _, stats = _cleaned(spark, tables_dir)
    rows = [(c, *map(float, stats.min_max[c])) for c in schema.MIN_MAX_COLUMNS if stats.min_max[c][0] is not None]
    return spark.createDataFrame(rows, "column_name string, min_value double, max_value double")


def standardization_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of the cleaned MSA, rate and balance."""
    _, stats = _cleaned(spark, tables_dir)
    rows = [(c, *map(float, stats.standardization[c])) for c in schema.STANDARDIZED_COLUMNS if stats.standardization[c][0] is not None]
    return spark.createDataFrame(rows, "column_name string, mean double, stddev double")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept row: the key and a map of 0/1 indicators, one per category value."""
    cleaned = _filled(spark, tables_dir)
    return orig.one_hot_encode(cleaned, orig.FeatureStats(0, {}, {}, {}, orig.fit_vocabulary(cleaned)))


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept row: the key, MI percent and loan term scaled onto [0, 1]."""
    cleaned, stats = _cleaned(spark, tables_dir)
    return orig.min_max_scale(cleaned, stats)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept row: the key and the z-scored MSA, interest rate and balance."""
    cleaned, stats = _cleaned(spark, tables_dir)
    return orig.standard_scale(cleaned, stats)


def origination_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the model feature table (4 Parquet files); returns the stored rows."""
    out = f"{work_dir(spark, 'origination_features')}/features"
    pipeline.run_feature_stage(spark, _origination(spark, tables_dir), out)
    return spark.read.parquet(out)


def rate_spread_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's interest rate against the mean of its first-payment-month and term cohort."""
    return cohorts.rate_spread(_origination(spark, tables_dir))


# Rate against the cohort mean of equal first payment month and term.
RATE_SPREAD_BY_COHORT_SQL = """
WITH r AS (
  SELECT * FROM origination
  WHERE original_interest_rate IS NOT NULL AND first_payment_date IS NOT NULL
    AND original_loan_term IS NOT NULL
),
c AS (
  SELECT first_payment_date, original_loan_term, avg(original_interest_rate) AS cohort_mean_rate
  FROM r GROUP BY 1, 2
)
SELECT r.loan_sequence_number, r.first_payment_date, r.original_loan_term,
       r.original_interest_rate, c.cohort_mean_rate,
       r.original_interest_rate - c.cohort_mean_rate AS spread
FROM r JOIN c USING (first_payment_date, original_loan_term)
"""


# The 16 origination fields feature preparation keeps, as stored.
SELECT_ORIGINATION_SQL = f"SELECT {', '.join(schema.FEATURE_SOURCE_COLUMNS)} FROM origination"


def select_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 origination fields feature preparation uses, for every row."""
    return _origination(spark, tables_dir).select(*schema.FEATURE_SOURCE_COLUMNS)


def transform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and apply encoding and scaling in one projection, without storing the result."""
    o = _origination(spark, tables_dir)
    return orig.transform(o, orig.fit_feature_stats(o))


def _cleaned_column_job(column: str, rule: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        needs_mean = column in (*schema.MEAN_FILL_COLUMNS, *schema.SENTINEL_MEAN_COLUMNS)
        cleaned = _cleaned(spark, tables_dir)[0] if needs_mean else _filled(spark, tables_dir)
        return cleaned.select(schema.KEY, column)

    job.__name__ = f"clean_{column}"
    job.__doc__ = f"Per kept origination row: the key and {column} after its fill rule ({rule})."
    return job


def _cleaned_column_sql(column: str) -> str:
    return f"WITH {KEPT_ROWS_SQL} SELECT loan_sequence_number, {column} FROM cleaned"


clean_homebuyer_flag = _cleaned_column_job("first_time_homebuyer_flag", "null or '9' -> 'N'")
impute_msa = _cleaned_column_job("msa", "null -> mean of kept rows")
clean_mi_pct = _cleaned_column_job("mi_pct", "null or 999 -> 0")
clean_number_of_units = _cleaned_column_job("number_of_units", "null or '999' -> '1'")
clean_occupancy_status = _cleaned_column_job("occupancy_status", "null or '9' -> 'P'")
impute_cltv = _cleaned_column_job("cltv", "null or 999 -> mean counting the 999s")
impute_dti = _cleaned_column_job("dti", "null or 999 -> mean counting the 999s")
impute_ltv = _cleaned_column_job("ltv", "null or 999 -> mean counting the 999s")
impute_interest_rate = _cleaned_column_job("original_interest_rate", "null -> mean of kept rows")
fill_loan_term = _cleaned_column_job("original_loan_term", "null -> 365")
clean_valuation_method = _cleaned_column_job("property_valuation_method", "null or '9' -> '3'")
clean_property_type = _cleaned_column_job("property_type", "null or '99' -> 'SF'")
clean_loan_purpose = _cleaned_column_job("loan_purpose", "null or '9' -> 'R'")

# Each fill rule's output column over the kept rows.
CLEAN_HOMEBUYER_FLAG_SQL = _cleaned_column_sql("first_time_homebuyer_flag")
IMPUTE_MSA_SQL = _cleaned_column_sql("msa")
CLEAN_MI_PCT_SQL = _cleaned_column_sql("mi_pct")
CLEAN_NUMBER_OF_UNITS_SQL = _cleaned_column_sql("number_of_units")
CLEAN_OCCUPANCY_STATUS_SQL = _cleaned_column_sql("occupancy_status")
IMPUTE_CLTV_SQL = _cleaned_column_sql("cltv")
IMPUTE_DTI_SQL = _cleaned_column_sql("dti")
IMPUTE_LTV_SQL = _cleaned_column_sql("ltv")
IMPUTE_INTEREST_RATE_SQL = _cleaned_column_sql("original_interest_rate")
FILL_LOAN_TERM_SQL = _cleaned_column_sql("original_loan_term")
CLEAN_VALUATION_METHOD_SQL = _cleaned_column_sql("property_valuation_method")
CLEAN_PROPERTY_TYPE_SQL = _cleaned_column_sql("property_type")
CLEAN_LOAN_PURPOSE_SQL = _cleaned_column_sql("loan_purpose")
