"""The default model against an independent Newton solver, plus its guards."""

import zlib

import numpy as np
from pyspark.sql import functions as F
import pytest
from pyspark.ml.functions import vector_to_array

from loanrisk.operators import labels, metrics, model, origination
from loanrisk.plans import model_jobs
from loanrisk.sources import tables


def _newton(X, y, inverse_strength=1.0):
    """Minimize sum(log-loss) + ||w||^2 / (2C) with an unpenalized intercept."""
    n, d = X.shape
    Xa = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xa @ w))
        g = Xa.T @ (p - y)
        g[:d] += w[:d] / inverse_strength
        H = (Xa * (p * (1 - p))[:, None]).T @ Xa
        H[np.arange(d), np.arange(d)] += 1 / inverse_strength
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w, 1 / (1 + np.exp(-Xa @ w))


@pytest.fixture(scope="module")
def training(spark, sf001):
    o = tables.origination(spark, sf001)
    stats = origination.fit_feature_stats(o)
    feats = origination.transform(o, stats)
    return model.training_set(feats, labels.loan_labels(tables.performance(spark, sf001))), stats


def test_fit_matches_newton_solver(spark, training):
    rows, stats = training
    fitted, assembled, names = model.fit_on_training_set(rows, stats.indicator_names())
    try:
        pdf = assembled.select(vector_to_array("features").alias("x"), "label").toPandas()
        X = np.array(pdf["x"].tolist())
        y = pdf["label"].to_numpy(dtype=float)
        w, p_ref = _newton(X, y)
        coef = np.append(fitted.coefficients.toArray(), fitted.intercept)
        assert len(names) == X.shape[1]
        assert np.allclose(coef, w, rtol=1e-3, atol=1e-4)
        scored = model.score(fitted, assembled, ["label"]).toPandas()
        # Row order of the scored frame follows the assembled rows.
        p = 1 / (1 + np.exp(-(np.hstack([X, np.ones((len(X), 1))]) @ coef)))
        assert np.max(np.abs(p - p_ref)) < 1e-4
        assert np.max(np.abs(np.sort(scored["probability"].to_numpy()) - np.sort(p_ref))) < 1e-4
        assert ((scored["probability"] > 0.5).astype(int) == scored["prediction"]).all()
    finally:
        assembled.unpersist()


def test_indicator_names_of_feature_table_follow_fitted_order(spark, sf001):
    o = tables.origination(spark, sf001)
    stats = origination.fit_feature_stats(o)
    assert model.indicator_names(origination.transform(o, stats)) == stats.indicator_names()


def test_exact_auc_matches_pairwise_count(spark):
    # Made-up scores with ties across and within classes.
    rows = [(0.1, 0), (0.1, 1), (0.2, 0), (0.3, 1), (0.3, 1), (0.3, 0), (0.9, 1), (0.05, 0)]
    df = spark.createDataFrame(rows, "probability double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    expected = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert metrics.exact_auc(df) == pytest.approx(expected)


def test_single_class_is_rejected(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (1, [1.0, 0.0])], "label int, x array<double>")
    from pyspark.ml.functions import array_to_vector

    assembled = df.select("label", array_to_vector("x").alias("features"))
    with pytest.raises(ValueError):
        model.fit_default_model(assembled)


def test_nearly_unpenalized_fit_predicts_category_means(spark):
    from pyspark.ml.functions import array_to_vector

    # Made-up loans in three categories with known default shares 1/4, 1/2 and 3/4.
    rows = []
    for cat, (pos, neg) in enumerate([(1, 3), (2, 2), (3, 1)]):
        vec = [1.0 if i == cat else 0.0 for i in range(3)]
        rows += [(1, cat, vec)] * pos + [(0, cat, vec)] * neg
    df = spark.createDataFrame(rows * 25, "label int, cat int, x array<double>")
    assembled = df.select("label", "cat", array_to_vector("x").alias("features"))
    fitted = model.fit_default_model(assembled, inverse_strength=1e9)
    scored = model.score(fitted, assembled, ["cat"])
    means = {r["cat"]: r["p"] for r in scored.groupBy("cat").agg(F.avg("probability").alias("p")).collect()}
    assert means[0] == pytest.approx(0.25, abs=1e-4)
    assert means[1] == pytest.approx(0.5, abs=1e-4)
    assert means[2] == pytest.approx(0.75, abs=1e-4)


def test_unseen_category_encodes_as_zeros(spark, sf001):
    from loanrisk import schema

    o = tables.origination(spark, sf001)
    stats = origination.fit_feature_stats(o)
    # A made-up record whose occupancy code never occurs in the fitted data.
    new = o.where("credit_score IS NOT NULL AND credit_score <> 9999 AND loan_sequence_number IS NOT NULL "
                  "AND original_upb IS NOT NULL").limit(1).withColumn("occupancy_status", F.lit("Z"))
    row = origination.transform(new, stats).first()
    occupancy = {k: v for k, v in row["indicators"].items() if k.startswith("occupancy_status_")}
    assert occupancy and all(v == 0 for v in occupancy.values())
    assert set(row["indicators"]) == set(stats.indicator_names())
    assert len(stats.indicator_names()) + len(schema.NUMERIC_FEATURE_COLUMNS) == 31


def test_cross_validation_reports_every_candidate(spark, sf001):
    rows = model_jobs.default_model_cross_validation(spark, sf001).collect()
    assert [r["inverse_strength"] for r in rows] == model_jobs.CV_CANDIDATES
    assert all(r["folds"] == model_jobs.CV_FOLDS for r in rows)
    assert sum(r["chosen"] for r in rows) == 1
    assert all(0.0 <= r["mean_auc"] <= 1.0 and r["mean_log_loss"] > 0 for r in rows)
    best = max(rows, key=lambda r: r["mean_auc"])
    assert best["chosen"]


def test_coefficients_by_fold_match_newton_solver(spark, sf001, training):
    rows, stats = training
    got = model_jobs.model_coefficients_by_fold(spark, sf001).toPandas()
    assert len(got) == 5 * 3 * (len(model.predictor_names(stats.indicator_names())) + 1)
    data = model.assemble(rows, stats.indicator_names()).select(
        vector_to_array("features").alias("x"), "label", "loan_sequence_number"
    ).toPandas()
    fold = data["loan_sequence_number"].map(lambda k: zlib.crc32(k.encode()) % 5)
    for k, strength in [(0, 0.1), (2, 1.0), (4, 10.0)]:
        rest = data[fold != k]
        expected, _ = _newton(np.array(rest["x"].tolist()), rest["label"].to_numpy(float), strength)
        found = got[(got["fold"] == k) & (got["inverse_strength"] == strength)]["coefficient"]
        assert np.allclose(found, expected, rtol=1e-2, atol=1e-3)


def test_stored_predictions_match_newton_solver(spark, sf001, training):
    rows, stats = training
    data = model.assemble(rows, stats.indicator_names()).select(vector_to_array("features").alias("x"), "label").toPandas()
    _, expected = _newton(np.array(data["x"].tolist()), data["label"].to_numpy(float))
    got = model_jobs.default_predictions(spark, sf001).toPandas()
    assert np.allclose(np.sort(got["probability"]), np.sort(expected), atol=1e-4)


def test_backtest_counts_repeats_and_needs_both_classes_for_auc(spark):
    # Made-up scores: one loan scored twice, one without an outcome, one without a key.
    scores = spark.createDataFrame(
        [("a", 0.9, 1), ("a", 0.9, 1), ("b", 0.2, 0), ("c", 0.4, 0), (None, 0.5, 0)],
        "k string, probability double, prediction int",
    )
    outcome = spark.createDataFrame([("a", 1), ("b", 0), (None, 1)], "k string, label int")
    row = metrics.backtest(scores, outcome, "k").first()
    assert (row["scored_rows"], row["evaluated_rows"], row["positives"], row["auc"], row["accuracy"]) == (5, 3, 2, 1.0, 1.0)
    empty = metrics.backtest(scores, outcome.where("false"), "k").first()
    assert (empty["scored_rows"], empty["evaluated_rows"], empty["auc"], empty["observed_rate"]) == (5, 0, None, None)
    assert metrics.backtest(scores, outcome.where("k = 'a'"), "k").first()["auc"] is None


def test_challenger_is_compared_on_unseen_loans(spark, sf001, training):
    rows, _ = training
    held_out = rows.where(F.pmod(F.xxhash64("loan_sequence_number"), F.lit(5)) == 0).agg(F.count("*"), F.sum("label")).first()
    got = {r["model"]: r for r in model_jobs.challenger_model_comparison(spark, sf001).collect()}
    assert set(got) == {"logistic_regression", "boosted_trees"}
    for r in got.values():
        assert (r["held_out_rows"], r["positives"]) == tuple(held_out)
        assert 0 <= r["auc"] <= 1 and r["log_loss"] > 0 and r["accuracy"] > 0.5
