"""The three stages of the default model and the resumable run that chains them.

1. Feature preparation: origination records -> stored feature table.
2. Label derivation: monthly performance rows -> stored label table.
3. Prediction: stored features + labels -> fitted model -> stored predictions.

Each stage writes its output to a fresh attempt folder; Spark's job commit
writes ``_SUCCESS`` last, so a stage whose committed attempt exists is complete
and a restarted run skips it, while a partly written attempt is never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import labels as label_ops
from loanrisk.operators import model as model_ops
from loanrisk.operators import origination as orig
from loanrisk.schema import KEY
from loanrisk.sources import sinks

FEATURE_FILES = 4

# Version of the stage logic. Stored stages are only resumed by runs of the
# same version; raise it whenever a stage would compute different rows.
PIPELINE_VERSION = 1


def run_feature_stage(
    spark: SparkSession, origination: DataFrame, out_path: str, num_files: int = FEATURE_FILES
) -> orig.FeatureStats:
    """Fit feature statistics on ``origination``, store them and the feature table."""
    stats = orig.fit_feature_stats(origination)
    sinks.write_text_file(spark, f"{out_path}.stats.json", stats.to_json())
    sinks.write_parquet(orig.transform(origination, stats), out_path, num_files=num_files)
    return stats


def load_feature_stats(spark: SparkSession, feature_path: str) -> orig.FeatureStats:
    return orig.FeatureStats.from_json(sinks.read_text_file(spark, f"{feature_path}.stats.json"))


def run_label_stage(spark: SparkSession, performance: DataFrame, out_path: str) -> None:
    """Derive one label per loan key and store the label table."""
    sinks.write_parquet(label_ops.loan_labels(performance), out_path)


@dataclass
class PredictionResult:
    model: LogisticRegressionModel
    predictors: list[str]
    predictions_path: str


def run_prediction_stage(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    out_path: str,
    model_path: str | None = None,
    inverse_strength: float = 1.0,
) -> PredictionResult:
    """Join the stored tables, fit on every training row and store one prediction each."""
    features = spark.read.parquet(features_path)
    labels = spark.read.parquet(labels_path)
    training = model_ops.training_set(features, labels)
    indicators = model_ops.indicator_names(features)
    model, assembled, predictors = model_ops.fit_on_training_set(training, indicators, inverse_strength)
    try:
        if model_path is not None:
            model.write().save(model_path)
        predictions = model_ops.score(model, assembled, [KEY])
        sinks.write_parquet(predictions, out_path)
    finally:
        assembled.unpersist()
    return PredictionResult(model, predictors, out_path)


def _stage(spark: SparkSession, store: str, name: str, build) -> str:
    stage_dir = f"{store.rstrip('/')}/{name}"
    done = sinks.completed_attempt(spark, stage_dir)
    if done is not None:
        return done
    attempt = sinks.new_attempt(stage_dir)
    build(attempt)
    return attempt


@dataclass
class ScoringRun:
    features_path: str
    labels_path: str
    predictions_path: str
    model_path: str


def scoring_run(
    spark: SparkSession, origination: DataFrame, performance: DataFrame, store: str
) -> ScoringRun:
    """Run (or resume) feature preparation, label derivation and scoring under ``store``."""
    features_path = _stage(
        spark, store, "features", lambda p: run_feature_stage(spark, origination, p)
    )
    labels_path = _stage(spark, store, "labels", lambda p: run_label_stage(spark, performance, p))

    def predict(path: str) -> None:
        run_prediction_stage(spark, features_path, labels_path, path, model_path=f"{path}.model")

    predictions_path = _stage(spark, store, "predictions", predict)
    return ScoringRun(features_path, labels_path, predictions_path, f"{predictions_path}.model")
