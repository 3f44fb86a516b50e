"""Queries whose result SQL cannot state directly, checked against brute-force
computations in pandas / NumPy over the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from loanrisk import schema
from loanrisk.plans import audit_jobs, feature_jobs, history_jobs, model_jobs, segment_jobs
from loanrisk.plans.label_jobs import LOAN_DEFAULT_LABELS_SQL
from loanrisk.testing import duckdb_rows


def _pandas_features(origination: pd.DataFrame) -> pd.DataFrame:
    """Feature preparation written directly in pandas, row by row semantics."""
    o = origination
    kept = o[o.credit_score.notna() & (o.credit_score != 9999) & o.loan_sequence_number.notna()
             & o.original_upb.notna()].copy()
    means = {c: kept[c].mean() for c in ["msa", "cltv", "dti", "ltv", "original_interest_rate"]}
    for c, (sentinel, fill) in schema.CATEGORY_FILLS.items():
        kept[c] = kept[c].where(kept[c].notna() & (kept[c] != sentinel), fill)
    for c in ["msa", "original_interest_rate"]:
        kept[c] = kept[c].fillna(means[c])
    for c in ["cltv", "dti", "ltv"]:
        kept[c] = kept[c].where(kept[c].notna() & (kept[c] != 999), means[c])
    kept["mi_pct"] = kept.mi_pct.where(kept.mi_pct.notna() & (kept.mi_pct != 999), 0.0)
    kept["original_loan_term"] = kept.original_loan_term.fillna(365).astype(float)
    vocab = {c: sorted(kept[c].unique()) for c in schema.CATEGORICAL_COLUMNS}
    out = pd.DataFrame({"loan_sequence_number": kept.loan_sequence_number})
    out["indicators"] = [
        {f"{c}_{v}": int(row[c] == v) for c in schema.CATEGORICAL_COLUMNS for v in vocab[c]}
        for _, row in kept.iterrows()
    ]
    for c in schema.MIN_MAX_COLUMNS:
        lo, hi = kept[c].min(), kept[c].max()
        out[c] = 0.0 if hi == lo else (kept[c] - lo) / (hi - lo)
    for c in schema.STANDARDIZED_COLUMNS:
        x = kept[c].astype(float)
        sd = x.std(ddof=0)
        out[c] = 0.0 if sd == 0 else (x - x.mean()) / sd
    for c in schema.PASSTHROUGH_COLUMNS:
        out[c] = kept[c]
    return out


def _canonical(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.to_dict("records"):
        rows.append(
            (rec["loan_sequence_number"], tuple(sorted(rec["indicators"].items())))
            + tuple(round(float(rec[c]), 6) for c in schema.NUMERIC_FEATURE_COLUMNS)
        )
    return sorted(rows)


def test_features_match_pandas(spark, sf001):
    expected = _pandas_features(pd.read_parquet(f"{sf001}/origination.parquet"))
    actual = feature_jobs.origination_features(spark, sf001).toPandas()
    actual["indicators"] = actual["indicators"].apply(dict)
    a, e = _canonical(actual), _canonical(expected)
    assert len(a) == len(e)
    for x, y in zip(a, e):
        assert x[:2] == y[:2]
        assert all(math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-6) for p, q in zip(x[2:], y[2:]))


def test_training_set_rows(spark, sf001):
    from loanrisk.plans.feature_jobs import KEPT_ROWS_SQL

    sql = f"""WITH {KEPT_ROWS_SQL}, lab AS ({LOAN_DEFAULT_LABELS_SQL})
              SELECT count(*) AS n, sum(label) AS pos FROM cleaned JOIN lab USING (loan_sequence_number)"""
    expected = duckdb_rows(sf001, sql).iloc[0]
    df = model_jobs.join_features_labels(spark, sf001)
    assert df.count() == int(expected["n"])
    assert df.where("label = 1").count() == int(expected["pos"])
    assert "default_rate" in df.columns and "indicators" in df.columns


def test_projection_matches_numpy(spark, sf001):
    rates = duckdb_rows(sf001, history_jobs.DELINQUENCY_ROLL_RATES_SQL)
    buckets = schema.DELINQUENCY_BUCKETS
    P = np.zeros((5, 5))
    for r in rates.itertuples():
        P[buckets.index(r.from_bucket), buckets.index(r.to_bucket)] = r.share
    for i in range(5):
        if P[i].sum() == 0:
            P[i, i] = 1
    mix_sql = f"""WITH {history_jobs.LOAN_MONTHS_SQL}, {history_jobs._BUCKETED_SQL}
                  SELECT bucket, count(*) AS n FROM b
                  WHERE monthly_reporting_period = (SELECT max(monthly_reporting_period) FROM b) GROUP BY 1"""
    start = duckdb_rows(sf001, mix_sql)
    mix = np.zeros(5)
    for r in start.itertuples():
        mix[buckets.index(r.bucket)] = r.n
    mix = mix / mix.sum()
    got = history_jobs.delinquency_status_projection(spark, sf001).toPandas()
    for k in range(1, 13):
        mix = mix @ P
        month = got[got.months_ahead == k].set_index("bucket")["share"]
        assert month.sum() == pytest.approx(1.0)
        for b in buckets:
            assert month[b] == pytest.approx(mix[buckets.index(b)], abs=1e-12)


def test_approx_loans_per_period_within_five_percent(spark, sf001):
    exact = duckdb_rows(
        sf001,
        "SELECT monthly_reporting_period, count(DISTINCT loan_sequence_number) AS n FROM performance "
        "WHERE loan_sequence_number IS NOT NULL GROUP BY 1",
    ).set_index("monthly_reporting_period")["n"]
    got = audit_jobs.approx_loans_per_period(spark, sf001).toPandas().set_index("monthly_reporting_period")
    assert set(got.index) == set(exact.index)
    for period, n in exact.items():
        assert abs(got.loc[period, "approx_loans"] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    scores = pd.read_parquet(f"{sf001}/origination.parquet").credit_score
    scores = np.sort(scores[scores.notna() & (scores != 9999)].astype(int).to_numpy())
    n = len(scores)
    got = audit_jobs.approx_credit_score_quantiles(spark, sf001).toPandas()
    assert len(got) == 7
    for r in got.itertuples():
        target = math.ceil(r.percentile * n)
        ranks = np.nonzero(scores == r.credit_score)[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - target)) <= 0.01 * n


def test_approx_state_share_within_two_points(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    exact = duckdb_rows(tables_dir, segment_jobs.DEFAULT_RATE_BY_STATE_SQL)
    exact = exact[exact.loans >= 1000].set_index("property_state")["default_share"]
    got = segment_jobs.approx_default_share_by_state(spark, tables_dir).toPandas().set_index("property_state")
    assert set(got.index) == set(exact.index)
    for state, share in exact.items():
        assert abs(got.loc[state, "approx_default_share"] - share) <= 0.02


def test_evaluation_and_calibration_match_predictions(spark, sf001):
    preds = model_jobs.predict_default(spark, sf001).toPandas()
    labels = duckdb_rows(sf001, LOAN_DEFAULT_LABELS_SQL)
    joined = preds.merge(labels, on="loan_sequence_number")
    p, y = joined.probability.to_numpy(), joined.label.to_numpy()
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ev = model_jobs.default_model_evaluation(spark, sf001).first()
    assert ev["training_rows"] == len(joined) and ev["positives"] == int(y.sum())
    assert ev["auc"] == pytest.approx(auc, rel=1e-3)
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert ev["log_loss"] == pytest.approx(loss, rel=1e-3)
    assert ev["accuracy"] == pytest.approx(np.mean((p > 0.5).astype(int) == y), rel=1e-3)
    bins = model_jobs.model_calibration_bins(spark, sf001).toPandas().set_index("bin")
    b = np.minimum(9, np.floor(10 * p)).astype(int)
    for k in np.unique(b):
        assert bins.loc[k, "rows"] == (b == k).sum()
        assert bins.loc[k, "observed_rate"] == pytest.approx(y[b == k].mean())
