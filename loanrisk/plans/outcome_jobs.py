"""Jobs on how and when loans end, over a folder of loan tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL constants state the
same results for DuckDB over the tables as views.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import hazard, history, outcomes, point_in_time
from loanrisk.operators import model as model_ops
from loanrisk.plans.history_jobs import BUCKET_SQL, LOAN_MONTHS_SQL, PERIOD_MONTH_SQL
from loanrisk.plans.label_jobs import FLAG_SQL
from loanrisk.plans.model_jobs import joined_features
from loanrisk.schema import KEY
from loanrisk.session import work_dir
from loanrisk.sources import tables

_MONTHS_SQL = f"""
m AS (
  SELECT loan_sequence_number AS k, {PERIOD_MONTH_SQL} AS month, ({FLAG_SQL}) = 1 AS flag,
         {BUCKET_SQL} AS bucket, zero_balance_code
  FROM lm WHERE {PERIOD_MONTH_SQL} IS NOT NULL
)
"""

# Cumulative shares of loans defaulted, prepaid and open by months since first report.
DEFAULT_PREPAY_INCIDENCE_SQL = f"""
WITH {LOAN_MONTHS_SQL}, {_MONTHS_SQL},
e AS (SELECT k, min(month) AS first_end FROM m WHERE flag OR zero_balance_code = '01' GROUP BY k),
s AS (SELECT k, min(month) AS start, max(month) AS last FROM m GROUP BY k),
tt AS (
  SELECT coalesce(e.first_end, s.last) - s.start AS t, coalesce(m.flag, false) AS d,
         coalesce(NOT m.flag, false) AS p
  FROM s LEFT JOIN e ON s.k = e.k LEFT JOIN m ON m.k = e.k AND m.month = e.first_end
),
c AS (
  SELECT g.t, count(*) FILTER (WHERE tt.t >= g.t) AS at_risk,
         count(*) FILTER (WHERE tt.t = g.t AND d) AS defaults,
         count(*) FILTER (WHERE tt.t = g.t AND p) AS prepayments
  FROM (SELECT unnest(range(0, (SELECT max(t) FROM tt) + 1)) AS t) g CROSS JOIN tt GROUP BY g.t
),
o AS (SELECT *, product(1 - (defaults + prepayments) / at_risk) OVER (ORDER BY t) AS open_share FROM c),
b AS (SELECT *, coalesce(lag(open_share) OVER (ORDER BY t), 1) AS open_before FROM o)
SELECT CAST(t AS INTEGER) AS t, at_risk, defaults, prepayments, open_share,
       sum(open_before * defaults / at_risk) OVER (ORDER BY t) AS default_incidence,
       sum(open_before * prepayments / at_risk) OVER (ORDER BY t) AS prepay_incidence
FROM b
"""

# Runs of delinquency states that come right before at least one in a hundred defaults.
DELINQUENCY_PATHS_SQL = f"""
WITH {LOAN_MONTHS_SQL}, {_MONTHS_SQL},
f AS (SELECT k, min(month) AS first_default FROM m WHERE flag GROUP BY k),
c AS (
  SELECT m.k, m.month, bucket, lag(bucket) OVER (PARTITION BY m.k ORDER BY m.month) AS previous
  FROM m LEFT JOIN f ON m.k = f.k WHERE first_default IS NULL OR m.month < first_default
),
h AS (
  SELECT c.k, list(bucket ORDER BY month) AS states, any_value(f.k) IS NOT NULL AS defaulted
  FROM c LEFT JOIN f ON c.k = f.k WHERE previous IS NULL OR previous <> bucket GROUP BY c.k
),
a AS (SELECT k, states, defaulted, unnest(range(1, len(states) + 1)) AS i FROM h),
r AS (SELECT *, unnest(range(i, len(states) + 1)) AS j FROM a),
p AS (
  SELECT k, array_to_string(states[i:j], '>') AS path, max(CAST(defaulted AND j = len(states) AS INTEGER)) AS ends
  FROM r GROUP BY 1, 2
)
SELECT path, CAST(sum(ends) AS BIGINT) AS defaulted_loans, count(*) AS passing_loans,
       sum(ends) / count(*) AS default_share
FROM p GROUP BY path HAVING sum(ends) > 0 AND sum(ends) >= 0.01 * (SELECT count(*) FROM f)
"""


def default_prepay_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of loans defaulted, prepaid and still open by months since first report."""
    return outcomes.cumulative_incidence(outcomes.outcome_times(tables.performance(spark, tables_dir)))


def delinquency_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent delinquency histories right before a default, and how often they lead to one.

    The counted histories are stored, since they are read several times.
    """
    path = f"{work_dir(spark, 'delinquency_paths')}/histories"
    outcomes.delinquency_histories(tables.performance(spark, tables_dir)).write.parquet(path)
    return outcomes.delinquency_paths(spark.read.parquet(path))


def default_hazard_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and hazard ratio of every loan feature for the time to the first default month."""
    times = history.survival_times(tables.performance(spark, tables_dir))
    rows, indicators = joined_features(spark, tables_dir, times)
    vector = vector_to_array(model_ops.feature_vector(indicators)).alias("x")
    path = f"{work_dir(spark, 'default_hazard_model')}/rows"
    rows.select("t", "event", vector).write.parquet(path)
    weights = hazard.fit_hazard(spark.read.parquet(path))
    names = model_ops.predictor_names(indicators)
    rows = [(name, float(w), math.exp(w)) for name, w in zip(names, weights if len(weights) else [0.0] * len(names))]
    return spark.createDataFrame(rows, "feature string, coefficient double, hazard_ratio double")


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-warning training rows for every past scoring date, stored by date."""
    scored = point_in_time.scored_loans(tables.performance(spark, tables_dir))
    rows, _ = joined_features(spark, tables_dir, scored)
    features = [c for c in rows.columns if c not in scored.columns]
    columns = [c for c in scored.columns if c != "target"] + features + ["target"]
    path = f"{work_dir(spark, 'point_in_time_training_set')}/rows"
    rows.select(columns).write.partitionBy("scoring_date").parquet(path)
    return spark.read.schema(rows.select(columns).schema).parquet(path).select(columns)
