"""Outcomes of loans: hand-made histories, a direct hazard fit and point-in-time rows by plain SQL."""

from datetime import datetime, timezone

import numpy as np
import pytest

from loanrisk import schema
from loanrisk.functions.sql import register_label_functions
from loanrisk.operators import hazard, outcomes, point_in_time
from loanrisk.plans import model_jobs, outcome_jobs
from loanrisk.plans.history_jobs import PERIOD_MONTH_SQL, STATUS_INT_SQL
from loanrisk.plans.label_jobs import FLAG_SQL
from loanrisk.testing import compare_frames, duckdb_rows


def _performance(spark, rows):
    """Monthly rows from (key, period, status, zero-balance code, delivery time)."""
    names = schema.PERFORMANCE_SCHEMA.fieldNames()
    place = [names.index(c) for c in ("loan_sequence_number", "monthly_reporting_period", "current_loan_delinquency_status", "zero_balance_code", "delivered_at")]
    table = [[None] * len(names) for _ in rows]
    for out, row in zip(table, rows):
        for i, value in zip(place, row):
            out[i] = value
    return spark.createDataFrame(table, schema.PERFORMANCE_SCHEMA)


def _day(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _histories(spark, **loans):
    """Made-up loans with one status a month from 2020-01 on; 'P' is a prepayment."""
    rows = [
        (key, f"2020{month:02d}", None if state == "P" else state, "01" if state == "P" else None, _day("2021-01-01"))
        for key, states in loans.items()
        for month, state in enumerate(states.split(), 1)
        if state != "-"
    ]
    return _performance(spark, rows)


def test_incidence_of_few_loans(spark):
    table = _histories(spark, a="0 3", b="0 P", c="0 0 0 3 P", d="0 -", e="0 0 0 0")
    curve = outcomes.cumulative_incidence(outcomes.outcome_times(table)).orderBy("t").collect()
    assert [tuple(r)[:4] for r in curve] == [(0, 5, 0, 0), (1, 4, 1, 1), (2, 2, 0, 0), (3, 2, 1, 0)]
    assert [r["default_incidence"] for r in curve] == pytest.approx([0, 0.25, 0.25, 0.5])
    assert [r["prepay_incidence"] for r in curve] == pytest.approx([0, 0.25, 0.25, 0.25])
    assert all(sum(tuple(r)[4:]) == pytest.approx(1) for r in curve)


def test_paths_of_few_loans(spark):
    table = _histories(spark, a="0 0 1 2 3 0", b="0 1 0 1 2 - 3", c="0 1 2 0", d="3 0", e="0 XX", f="2 P")
    found = outcomes.delinquency_paths(outcomes.delinquency_histories(table)).collect()
    assert {r["path"]: (r["defaulted_loans"], r["passing_loans"]) for r in found} == {
        "2": (2, 4), "1>2": (2, 3), "0>1>2": (2, 3), "1>0>1>2": (1, 1), "0>1>0>1>2": (1, 1),
    }
    assert {r["path"] for r in outcomes.delinquency_paths(outcomes.delinquency_histories(table), 0.5).collect()} == {"2", "1>2", "0>1>2"}


def test_no_rows_give_no_outcomes(spark):
    table = _performance(spark, [(None, "202001", "0", None, _day("2020-02-01")), ("a", "2020", "0", None, _day("2020-02-01"))])
    assert outcomes.cumulative_incidence(outcomes.outcome_times(table)).count() == 0
    assert outcomes.delinquency_paths(outcomes.delinquency_histories(table)).count() == 0
    assert point_in_time.scored_loans(table).count() == 0


def _slope(weights, x, t, event):
    """Gradient of the penalized partial likelihood, one event at a time."""
    gradient = weights.copy()
    for i in np.flatnonzero(event):
        ahead = x[t >= t[i]]
        risk = np.exp(ahead @ weights - (ahead @ weights).max())
        gradient += risk @ ahead / risk.sum() - x[i]
    return gradient


def test_hazard_weights_are_the_optimum(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=500), rng.random(500) * 300 + 500, rng.integers(0, 2, 500), np.ones(500)])
    t = np.minimum(rng.exponential(9 * np.exp(-x[:, 0] + x[:, 2])).astype(int), 30)
    event = rng.random(500) < 0.7
    rows = spark.createDataFrame([(int(a), bool(b), c.tolist()) for a, b, c in zip(t, event, x)], "t int, event boolean, x array<double>")
    weights = hazard.fit_hazard(rows)
    assert np.abs(_slope(weights, x, t, event)).max() < 1e-2 and weights[0] > 0.5 > -0.5 > weights[2]
    assert not hazard.fit_hazard(rows.withColumn("event", rows["t"] < 0)).any()


def test_hazard_job_over_the_stored_loans(spark, sf001):
    found = outcome_jobs.default_hazard_model(spark, sf001).toPandas()
    features, indicators = model_jobs.loan_features(spark, sf001)
    table = features.toPandas()
    columns = [table.indicators.map(lambda v: v[name]) for name in indicators] + [table[c] for c in schema.NUMERIC_FEATURE_COLUMNS]
    times = duckdb_rows(sf001, f"""
        SELECT loan_sequence_number AS k, coalesce(min(m) FILTER (f = 1), max(m)) - min(m) AS t, max(f) AS e
        FROM (SELECT loan_sequence_number, {PERIOD_MONTH_SQL} AS m, {FLAG_SQL} AS f FROM performance)
        WHERE loan_sequence_number IS NOT NULL AND m IS NOT NULL GROUP BY 1""".replace("FILTER (f", "FILTER (WHERE f")).set_index("k")
    known = table.loan_sequence_number.isin(times.index).to_numpy()
    x = np.column_stack([c.astype(float) for c in columns])[known]
    times = times.loc[table.loan_sequence_number[known]]
    slope = _slope(found.coefficient.to_numpy(), x, times.t.to_numpy(), times.e.to_numpy() == 1)
    # Credit scores are in the hundreds, so their slope is measured against their spread.
    assert np.abs(slope / np.maximum(1, x.std(0))).max() < 1e-3
    assert found.hazard_ratio.to_numpy() == pytest.approx(np.exp(found.coefficient))


POINT_IN_TIME_SQL = f"""
WITH p AS (
  SELECT loan_sequence_number AS k, monthly_reporting_period AS period, {PERIOD_MONTH_SQL} AS m, delivered_at,
         coalesce({STATUS_INT_SQL}, 0) AS late, {FLAG_SQL} AS flag, zero_balance_code AS code
  FROM performance WHERE loan_sequence_number IS NOT NULL AND {PERIOD_MONTH_SQL} IS NOT NULL
),
d AS (
  SELECT q, make_date(CAST(floor(q / 4) AS INTEGER), CAST(q % 4 * 3 + 1 AS INTEGER), 1) AS date
  FROM (SELECT unnest(range(2018 * 4, 2026 * 4)) AS q) WHERE q * 3 + 11 <= (SELECT max(m) FROM p)
),
known AS (
  SELECT * FROM (
    SELECT d.q, d.date, p.*, row_number() OVER (PARTITION BY d.q, k, m ORDER BY delivered_at DESC) AS n
    FROM p JOIN d ON p.delivered_at <= CAST(d.date AS TIMESTAMP)
  ) WHERE n = 1
),
now AS (SELECT q, k, max(m) AS m FROM known GROUP BY q, k),
final AS (
  SELECT k, m, flag FROM (SELECT *, row_number() OVER (PARTITION BY k, m ORDER BY delivered_at DESC) AS n FROM p) WHERE n = 1
)
SELECT a.date AS scoring_date, a.k AS loan_sequence_number, a.period AS monthly_reporting_period, a.late AS months_late,
  (SELECT count(*) FROM known b WHERE b.q = a.q AND b.k = a.k AND b.m > a.m - 12 AND b.late >= 1) AS late_months,
  (SELECT count(*) > 0 FROM final f WHERE f.k = a.k AND f.flag = 1 AND f.m > a.m AND f.m <= a.q * 3 + 11) AS target
FROM known a JOIN now ON now.q = a.q AND now.k = a.k AND now.m = a.m
WHERE a.flag = 0 AND a.code IS NULL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scored_loans_equal_a_filter_per_date(spark, tables, request):
    path = request.getfixturevalue(tables)
    performance = spark.read.parquet(f"{path}/performance.parquet")
    actual, expected = point_in_time.scored_loans(performance).toPandas(), duckdb_rows(path, POINT_IN_TIME_SQL)
    for frame in (actual, expected):
        frame["scoring_date"] = frame["scoring_date"].astype(str).str[:10]
        frame["target"] = frame["target"].astype(int)
    assert compare_frames(actual, expected) is None


def test_training_rows_are_stored_by_date_with_their_features(spark, sf001):
    rows = outcome_jobs.point_in_time_training_set(spark, sf001)
    features, _ = model_jobs.loan_features(spark, sf001)
    scored = point_in_time.scored_loans(spark.read.parquet(f"{sf001}/performance.parquet"))
    assert rows.count() == scored.join(features, "loan_sequence_number").count() > 0
    assert rows.columns[:2] == ["scoring_date", "loan_sequence_number"] and rows.columns[-1] == "target"
    assert all("scoring_date=" in f for f in rows.inputFiles())


def test_label_rules_by_name_in_sql(spark):
    register_label_functions(spark)
    row = spark.sql("SELECT masker(0.5), masker(0.49), masker(NULL), `function`(3, ''), `function`(2, '3'), `function`(NULL, '03')").first()
    assert tuple(row) == (1, 0, 0, 1, 0, 1)
