"""The default model: training set, logistic regression fit and scoring.

The model minimizes the total log-loss plus half the squared norm of the
non-intercept weights (inverse strength C = 1), with an unpenalized intercept.
MLlib minimizes the mean log-loss plus ``regParam * ||w||^2 / 2``, so
``regParam = 1 / (C * n)`` over n training rows gives the same optimum;
``standardization=False`` keeps the penalty on the weights as they are.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.schema import KEY

FEATURES = "features"

# Training rows per partition of the persisted training set (about 300 bytes a
# row, so roughly 75 MB per partition). Each optimizer iteration is one pass
# over every partition, so the partition count follows the data size.
ROWS_PER_PARTITION = 250_000


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows (or the records they are made from) joined with label rows on equal non-null keys.

    Both sides grow with the number of loans, and compressed files look smaller than their
    rows are. So neither side is copied to every machine: both are dealt by key, and each
    task looks its rows up in its share of the labels, which are small and unique.
    """
    labelled = labels.where(F.col(KEY).isNotNull()).select(KEY, "default_rate", "label")
    return features.join(labelled.hint("shuffle_hash"), KEY, "inner").select(
        *[F.col(c) for c in features.columns], "default_rate", "label"
    )


def indicator_names(features: DataFrame) -> list[str]:
    """Indicator keys of a feature table (every row carries the same keys).

    Call it on the feature table itself, not on a join: reading one row of a
    scan or projection is cheap, while one row of a join runs the whole join.
    """
    row = features.select(F.map_keys("indicators").alias("k")).first()
    return list(row["k"]) if row is not None else []


def predictor_names(indicators: list[str]) -> list[str]:
    """Predictor columns: the indicators, then the numeric feature columns."""
    return list(indicators) + list(schema.NUMERIC_FEATURE_COLUMNS)


def feature_vector(indicators: list[str], further: list[str] | None = None) -> Column:
    """All predictors as one dense vector (the key and default rate stay outside).

    ``further`` names numeric columns that follow the features.
    """
    parts = [F.col("indicators")[k].cast("double") for k in indicators]
    parts += [F.col(c).cast("double") for c in [*schema.NUMERIC_FEATURE_COLUMNS, *(further or [])]]
    return array_to_vector(F.array(*parts))


def assemble(df: DataFrame, indicators: list[str], keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else [c for c in (KEY, "label") if c in df.columns]
    return df.select(*keep, feature_vector(indicators).alias(FEATURES))


def fit_default_model(
    assembled: DataFrame,
    inverse_strength: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
    rows: int | None = None,
) -> LogisticRegressionModel:
    """Fit the L2-penalized logistic regression on all assembled training rows."""
    n = rows if rows is not None else assembled.count()
    if n == 0:
        raise ValueError("cannot fit the default model: there are no training rows")
    classes = assembled.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if classes["lo"] == classes["hi"]:
        raise ValueError("cannot fit the default model: every training row has the same label")
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol="label",
        regParam=1.0 / (inverse_strength * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(assembled.withColumn("label", F.col("label").cast("double")))


def score(model: LogisticRegressionModel, assembled: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of default and predicted class (1 when the probability exceeds 0.5)."""
    scored = model.transform(assembled)
    prob = vector_to_array("probability")[1]
    return scored.select(
        *keep, prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction")
    )


def coefficients(spark, model: LogisticRegressionModel, names: list[str]) -> DataFrame:
    """One row per predictor plus '(intercept)': the fitted weights."""
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = list(zip(names, weights)) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def persist_sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, int]:
    """Persist ``df`` with a partition count that matches its row count.

    Returns the persisted frame and its row count. Small inputs are coalesced
    (no shuffle); large ones are spread over more partitions.
    """
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = persisted.count()
    target = max(1, math.ceil(n / rows_per_partition))
    current = persisted.rdd.getNumPartitions()
    if target == current:
        return persisted, n
    resized = persisted.coalesce(target) if target < current else persisted.repartition(target)
    resized = resized.persist(StorageLevel.MEMORY_AND_DISK)
    resized.count()
    persisted.unpersist()
    return resized, n


def fit_on_training_set(training: DataFrame, indicators: list[str], inverse_strength: float = 1.0):
    """Assemble, persist and fit; returns (model, persisted assembled rows, predictor names).

    ``indicators`` are the indicator keys in model order (from the fitted
    statistics or ``indicator_names`` of the feature table). The caller
    unpersists the assembled rows when it is done with them.
    """
    assembled, n = persist_sized(assemble(training, indicators))
    model = fit_default_model(assembled, inverse_strength, rows=n)
    return model, assembled, predictor_names(indicators)
