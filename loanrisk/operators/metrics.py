"""Model quality measures computed as distributed aggregates.

The area under the ROC curve is exact (ties count one half) without a global
sort in one task: scores are first collapsed to distinct values, split into
quantile buckets, and the count of lower-scored negatives is assembled from a
bucket-level running total (a bounded table) plus a running total inside each
bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 256
PROBABILITY_FLOOR = 1e-15


def exact_auc(scored: DataFrame, score: str = "probability", label: str = "label"):
    """P(score of a random positive > score of a random negative), ties one half.

    Returns None when either class is absent.
    """
    per_score = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) != 1).cast("long")).alias("neg"),
    )
    discretizer = QuantileDiscretizer(
        numBuckets=AUC_BUCKETS,
        inputCol="s",
        outputCol="bucket",
        relativeError=1e-3,
        handleInvalid="keep",
    )
    bucketed = discretizer.fit(per_score).transform(per_score)
    # At most AUC_BUCKETS rows: a running total over them fits in one task.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_totals = (
        bucketed.groupBy("bucket")
        .agg(F.sum("neg").alias("bucket_neg"))
        .withColumn("neg_before", F.coalesce(F.sum("bucket_neg").over(before), F.lit(0)))
        .select("bucket", "neg_before")
    )
    inside = Window.partitionBy("bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(bucket_totals), "bucket").withColumn(
        "neg_below", F.col("neg_before") + F.coalesce(F.sum("neg").over(inside), F.lit(0))
    )
    row = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    ).first()
    if not row["p"] or not row["n"]:
        return None
    return float(row["num"]) / (float(row["p"]) * float(row["n"]))


def log_loss_term(probability: str = "probability", label: str = "label"):
    p = F.least(F.greatest(F.col(probability), F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR))
    y = F.col(label).cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def evaluation(spark, scored: DataFrame) -> DataFrame:
    """One row: training rows, positives, exact AUC, mean log-loss and accuracy."""
    summary = scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.sum((F.col("label") == 1).cast("long")).alias("positives"),
        F.avg(log_loss_term()).alias("log_loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    auc = exact_auc(scored)
    return spark.createDataFrame(
        [
            (
                int(summary["training_rows"]),
                int(summary["positives"] or 0),
                auc,
                summary["log_loss"],
                summary["accuracy"],
            )
        ],
        "training_rows bigint, positives bigint, auc double, log_loss double, accuracy double",
    )


def backtest(scores: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """One row: how stored ``scores`` agree with later ``labels`` of the same non-null key.

    Repeated score rows each count; scores without a label are only counted in
    ``scored_rows``. The area under the curve is null unless both classes occur.
    """
    spark = scores.sparkSession
    evaluated = scores.join(labels.select(key, "label"), key)
    summary = evaluated.agg(
        F.count(F.lit(1)).alias("evaluated_rows"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("positives"),
        F.avg(log_loss_term()).alias("log_loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("observed_rate"),
    ).first()
    both = 0 < summary["positives"] < summary["evaluated_rows"]
    row = {"scored_rows": scores.count(), "auc": exact_auc(evaluated) if both else None, **summary.asDict()}
    return spark.createDataFrame(
        [row],
        "scored_rows bigint, evaluated_rows bigint, positives bigint, auc double, log_loss double, "
        "accuracy double, mean_probability double, observed_rate double",
    )


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per probability bin: rows, mean predicted probability and observed default share."""
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.col("label").cast("double")).alias("observed_rate"),
        )
    )
