"""Calibrated scores against a plain pool-adjacent-violators fit."""

import numpy as np

from loanrisk.operators import calibration
from loanrisk.plans import model_jobs


def _steps(scores, labels):
    """Distinct scores in order with the values of the nearest non-decreasing function."""
    pools = []
    for score in np.unique(scores):
        same = labels[scores == score]
        pools.append([same.sum(), len(same), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, members = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + members]
    return np.array([(s, total / n) for total, n, members in pools for s in members])


def test_correction_equals_plain_fit(spark):
    rng = np.random.default_rng(2)
    scores = rng.integers(0, 60, 800) / 64
    labels = (rng.random(800) < scores**2).astype(int)
    rows = spark.createDataFrame(list(zip(scores.tolist(), labels.tolist())), "probability double, label int")
    correction = calibration.fit_correction(rows)
    asked = np.concatenate([scores, [0.0, 0.001, 0.5001, 0.99, 1.0]])
    found = calibration.correct(spark.createDataFrame([(float(p),) for p in asked], "probability double"), correction).collect()
    steps = _steps(scores, labels)
    assert len(found) == len(asked)
    for row in found:
        at = max(0, np.searchsorted(steps[:, 0], row["probability"], side="right") - 1)
        assert abs(row["calibrated_probability"] - steps[at, 1]) < 1e-9
    fitted = calibration.correct(rows, correction).toPandas()
    assert abs(fitted.calibrated_probability.mean() - labels.mean()) < 1e-9


def test_one_score_and_no_scores(spark):
    rows = spark.createDataFrame([(0.3, 1), (0.3, 0)], "probability double, label int")
    asked = spark.createDataFrame([(0.1,), (0.3,), (1.0,)], "probability double")
    assert [r[1] for r in calibration.correct(asked, calibration.fit_correction(rows)).collect()] == [0.5] * 3
    assert [r[1] for r in calibration.correct(asked, calibration.fit_correction(rows.limit(0))).collect()] == [None] * 3


def test_job_over_the_stored_loans(spark, sf001):
    found = model_jobs.calibrated_default_scores(spark, sf001).toPandas().sort_values("probability")
    plain = model_jobs.score_new_loans(spark, sf001).toPandas()
    assert np.allclose(found.probability, np.sort(plain.probability), atol=1e-6)
    assert (np.diff(found.calibrated_probability) >= 0).all() and found.calibrated_probability.between(0, 1).all()
