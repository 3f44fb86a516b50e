"""Segment report jobs: default shares of labelled loans by origination field.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import labels as label_ops
from loanrisk.operators import segments
from loanrisk.plans.label_jobs import LOAN_DEFAULT_LABELS_SQL
from loanrisk.sources import tables


def _segment_sql(expr: str, name: str, where: str = "") -> str:
    return f"""
WITH lab AS ({LOAN_DEFAULT_LABELS_SQL}),
seg AS (
  SELECT DISTINCT loan_sequence_number, {expr} AS {name} FROM origination
  WHERE loan_sequence_number IS NOT NULL
)
SELECT {name}, CAST(count(*) AS BIGINT) AS loans, CAST(sum(label) AS BIGINT) AS defaults,
       sum(label) / count(*) AS default_share
FROM seg JOIN lab USING (loan_sequence_number) {where}
GROUP BY {name}
"""


# Default share per property state.
DEFAULT_RATE_BY_STATE_SQL = _segment_sql("property_state", "property_state")

# Default share per 20-point credit band.
DEFAULT_RATE_BY_CREDIT_BAND_SQL = _segment_sql(
    "CASE WHEN credit_score BETWEEN 300 AND 850 THEN CAST(floor(credit_score / 20) * 20 AS INTEGER) END",
    "credit_band",
)

# Default share per origination channel; the unknown code '9' stays its own value.
DEFAULT_RATE_BY_CHANNEL_SQL = _segment_sql("channel", "channel")

# Default share per first payment month.
DEFAULT_RATE_BY_VINTAGE_SQL = _segment_sql("first_payment_date", "first_payment_date")

# Default share per normalized servicer name.
DEFAULT_RATE_BY_SERVICER_SQL = _segment_sql(
    "upper(regexp_replace(servicer_name, '^\\s+|\\s+$', '', 'g'))", "servicer"
)

# Default share by purpose and occupancy with subtotals and a total.
DEFAULT_RATE_ROLLUP_SQL = f"""
WITH lab AS ({LOAN_DEFAULT_LABELS_SQL}),
seg AS (
  SELECT DISTINCT loan_sequence_number,
    CASE WHEN loan_purpose IS NULL OR loan_purpose = '9' THEN 'R' ELSE loan_purpose END AS loan_purpose,
    CASE WHEN occupancy_status IS NULL OR occupancy_status = '9' THEN 'P'
         ELSE occupancy_status END AS occupancy_status
  FROM origination WHERE loan_sequence_number IS NOT NULL
),
j AS (SELECT * FROM seg JOIN lab USING (loan_sequence_number)),
l0 AS (SELECT loan_purpose, occupancy_status, 0 AS level, count(*) AS loans, sum(label) AS defaults
       FROM j GROUP BY 1, 2),
l1 AS (SELECT loan_purpose, NULL AS occupancy_status, 1 AS level, count(*) AS loans, sum(label) AS defaults
       FROM (SELECT DISTINCT loan_sequence_number, loan_purpose, label FROM j) GROUP BY 1),
l2 AS (SELECT NULL AS loan_purpose, NULL AS occupancy_status, 2 AS level, count(*) AS loans,
              sum(label) AS defaults
       FROM (SELECT DISTINCT loan_sequence_number, label FROM j))
SELECT CAST(loan_purpose AS VARCHAR) AS loan_purpose, CAST(occupancy_status AS VARCHAR) AS occupancy_status,
       CAST(level AS INTEGER) AS level, CAST(loans AS BIGINT) AS loans, CAST(defaults AS BIGINT) AS defaults,
       defaults / loans AS default_share
FROM (SELECT * FROM l0 UNION ALL SELECT * FROM l1 UNION ALL SELECT * FROM l2)
"""

# The 20 areas with the highest default share among areas with 10+ loans.
TOP_MSA_DEFAULT_RATES_SQL = f"""
WITH s AS ({_segment_sql("msa", "msa")})
SELECT CAST(row_number() OVER (ORDER BY default_share DESC, msa) AS INTEGER) AS rank,
       msa, loans, defaults, default_share
FROM s WHERE msa IS NOT NULL AND loans >= 10
ORDER BY default_share DESC, msa LIMIT 20
"""


def _inputs(spark: SparkSession, tables_dir: str):
    labels = label_ops.loan_labels(tables.performance(spark, tables_dir))
    return labels, tables.origination(spark, tables_dir)


def default_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled loans that default, per property state."""
    labels, o = _inputs(spark, tables_dir)
    return segments.default_share_by(labels, o, "property_state", F.col("property_state"))


def default_rate_by_credit_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled loans that default, per 20-point credit score band."""
    labels, o = _inputs(spark, tables_dir)
    return segments.default_share_by(labels, o, "credit_band", segments.credit_band())


def default_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled loans that default, per origination channel (retail,
    correspondent, broker, TPO not specified, with '9' kept as its own value)."""
    labels, o = _inputs(spark, tables_dir)
    return segments.default_share_by(labels, o, "channel", F.col("channel"))


def default_rate_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled loans that default, per first payment month."""
    labels, o = _inputs(spark, tables_dir)
    return segments.default_share_by(labels, o, "first_payment_date", F.col("first_payment_date"))


def default_rate_by_servicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled loans that default, per servicer (case and outer spaces merged)."""
    labels, o = _inputs(spark, tables_dir)
    return segments.default_share_by(labels, o, "servicer", segments.servicer())


def default_rate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share by purpose and occupancy, with purpose subtotals and a total."""
    labels, o = _inputs(spark, tables_dir)
    return segments.default_share_rollup(labels, o)


def top_msa_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 areas with the highest default share among areas with 10 or more loans."""
    labels, o = _inputs(spark, tables_dir)
    return segments.top_msa_default_rates(labels, o, 20, 10)


def approx_default_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default share per state with 1,000+ loans, estimated from a uniform loan sample."""
    return segments.approx_default_share_by_state(
        tables.origination(spark, tables_dir),
        tables.performance(spark, tables_dir),
        label_ops.loan_labels,
    )
