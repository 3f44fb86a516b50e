"""Correction of default probabilities by how held-out loans with similar scores turned out."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators import model as model_ops
from loanrisk.schema import KEY


def held_out_scores(assembled: DataFrame, folds: int) -> DataFrame:
    """Score each training row by a model that has not seen its loan: columns probability, label.

    A loan's fold is the CRC-32 checksum of its key modulo ``folds``. Rows have no score if
    the other folds hold one label only.
    """
    fold = F.crc32(KEY) % folds
    scores = assembled.select(F.lit(0.0).alias("probability"), "label").limit(0)
    for k in range(folds):
        try:
            model = model_ops.fit_default_model(assembled.where(fold != k))
        except ValueError:
            continue
        scores = scores.union(model_ops.score(model, assembled.where(fold == k), ["label"]).select("probability", "label"))
    return scores


def fit_correction(scores: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``probability`` nearest to ``label``; None without rows."""
    if scores.isEmpty():
        return None
    rows = scores.withColumn("label", F.col("label").cast("double"))
    return IsotonicRegression(featuresCol="probability", labelCol="label").fit(rows)


def correct(scored: DataFrame, correction: IsotonicRegressionModel | None) -> DataFrame:
    """``scored`` with its calibrated_probability.

    That is the corrected value of the greatest fitted score that is not above the row's
    probability, or of the smallest score. Without a correction it is null.
    """
    if correction is None:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    starts = correction.boundaries.toArray().tolist()
    # Infinity twice at the end would be no valid bucket, so a single score gets one above all probabilities.
    splits = [float("-inf"), *(starts[1:] or [2.0]), float("inf")]
    steps = enumerate(correction.predictions.toArray().tolist())
    steps = scored.sparkSession.createDataFrame([(float(i), p) for i, p in steps], "step double, calibrated_probability double")
    placed = Bucketizer(splits=splits, inputCol="probability", outputCol="step").transform(scored)
    return placed.join(steps, "step").drop("step")
