"""Model jobs: training set, predictions, the resumable scoring run, model
quality reports and scoring of next-quarter loans.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import calibration, early_warning
from loanrisk.operators import labels as label_ops
from loanrisk.operators import metrics
from loanrisk.operators import model as model_ops
from loanrisk.operators import origination as orig
from loanrisk.plans import pipeline
from loanrisk.schema import KEY
from loanrisk.session import checkpoint_root, table_path, work_dir
from loanrisk.sources import sinks, tables, text

# Inverse regularization strengths tried by cross-validation.
CV_CANDIDATES = [0.1, 1.0, 10.0]
CV_FOLDS = 3
# Folds whose fitted weights are compared.
COEFFICIENT_FOLDS = 5
# Fits submitted at the same time during cross-validation.
CV_PARALLELISM = 3


def loan_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The feature table computed in memory, with its indicator keys in model order."""
    o = tables.origination(spark, tables_dir)
    stats = orig.fit_feature_stats(o)
    return orig.transform(o, stats), stats.indicator_names()


def joined_features(spark: SparkSession, tables_dir: str, loan_rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """The features of each loan followed by its rows in ``loan_rows``, with the indicator keys."""
    o = tables.origination(spark, tables_dir)
    stats = orig.fit_feature_stats(o)
    further = [c for c in loan_rows.columns if c != KEY]
    return orig.transform(orig.with_loan_rows(o, loan_rows), stats, further), stats.indicator_names()


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_ops.loan_labels(tables.performance(spark, tables_dir))


def _training(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    o = tables.origination(spark, tables_dir)
    stats = orig.fit_feature_stats(o)
    labelled = model_ops.training_set(o, _labels(spark, tables_dir))
    return orig.transform(labelled, stats, ["default_rate", "label"]), stats.indicator_names()


def join_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows joined with label rows on equal non-null loan keys."""
    training, _ = _training(spark, tables_dir)
    return training


def _stored_inputs(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str, str]:
    base = work_dir(spark, job)
    features_path, labels_path = f"{base}/features", f"{base}/labels"
    pipeline.run_feature_stage(spark, tables.origination(spark, tables_dir), features_path)
    pipeline.run_label_stage(spark, tables.performance(spark, tables_dir), labels_path)
    return base, features_path, labels_path


def default_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store features and labels, then fit on the stored tables and store predictions."""
    base, features_path, labels_path = _stored_inputs(spark, tables_dir, "default_predictions")
    out = f"{base}/predictions"
    pipeline.run_prediction_stage(spark, features_path, labels_path, out)
    return spark.read.parquet(out)


def scoring_store(spark: SparkSession, tables_dir: str) -> str:
    """The stable store of a scoring run over ``tables_dir``: a restarted run
    over the same, unchanged input files finds the stages already completed
    there, while changed inputs get a store of their own."""
    inputs = [table_path(tables_dir, "origination"), table_path(tables_dir, "performance")]
    digest = sinks.fingerprint(spark, inputs)
    return f"{checkpoint_root(spark)}/loanrisk/default_scoring_run/v{pipeline.PIPELINE_VERSION}-{digest}"


def default_scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, labels and predictions in order, resuming from completed stages."""
    run = pipeline.scoring_run(
        spark,
        tables.origination(spark, tables_dir),
        tables.performance(spark, tables_dir),
        scoring_store(spark, tables_dir),
    )
    return spark.read.parquet(run.predictions_path)


def _fitted(spark: SparkSession, tables_dir: str, inverse_strength: float = 1.0):
    training, indicators = _training(spark, tables_dir)
    return model_ops.fit_on_training_set(training, indicators, inverse_strength)


def default_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fitted weight per predictor plus the intercept."""
    model, assembled, names = _fitted(spark, tables_dir)
    assembled.unpersist()
    return model_ops.coefficients(spark, model, names)


def _scored(spark: SparkSession, tables_dir: str):
    model, assembled, _ = _fitted(spark, tables_dir)
    scored = model_ops.score(model, assembled, [KEY, "label"]).persist(StorageLevel.MEMORY_AND_DISK)
    return scored, assembled


def default_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample rows, positives, exact AUC, mean log-loss and accuracy."""
    scored, assembled = _scored(spark, tables_dir)
    try:
        return metrics.evaluation(spark, scored)
    finally:
        scored.unpersist()
        assembled.unpersist()


def model_calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted probability against observed default share in ten bins."""
    model, assembled, _ = _fitted(spark, tables_dir)
    try:
        bins = metrics.calibration_bins(model_ops.score(model, assembled, [KEY, "label"]))
        # At most ten rows: collect them so the training rows can be released.
        return spark.createDataFrame(bins.collect(), bins.schema)
    finally:
        assembled.unpersist()


def default_model_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-fold cross-validation over loans for each inverse regularization strength.

    Folds are assigned by a hash of the loan key, so all rows of one loan are
    held out together. Every (candidate, fold) fit is an independent Spark job
    submitted from a small thread pool, so fits run concurrently on the
    cluster. Each held-out fold is scored by exact AUC and mean log-loss; the
    penalty of each fit follows its own training-row count. The candidate with
    the best mean AUC is marked as chosen; ``folds`` counts the folds that
    could be scored (a training part holding a single class cannot be fitted).
    """
    training, indicators = _training(spark, tables_dir)
    with_folds = model_ops.assemble(training, indicators, keep=[KEY, "label"]).withColumn(
        "fold", F.pmod(F.xxhash64(KEY), F.lit(CV_FOLDS)).cast("int")
    )
    assembled, n = model_ops.persist_sized(with_folds)
    try:
        # One row per fold: the held-out sizes (bounded by the fold count).
        held_rows = {r["fold"]: r["n"] for r in assembled.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}

        def evaluate(candidate: float, fold: int) -> tuple[float, int, float | None, float | None]:
            train = assembled.where(F.col("fold") != fold)
            held = assembled.where(F.col("fold") == fold)
            try:
                fitted = model_ops.fit_default_model(
                    train, inverse_strength=candidate, tol=1e-8, rows=n - held_rows.get(fold, 0)
                )
            except ValueError:
                # A training part with a single class cannot be fitted; the fold is not scored.
                return candidate, fold, None, None
            scored = model_ops.score(fitted, held, [KEY, "label"])
            auc = metrics.exact_auc(scored)
            loss = scored.agg(F.avg(metrics.log_loss_term())).first()[0]
            return candidate, fold, auc, loss

        tasks = [(c, k) for c in CV_CANDIDATES for k in range(CV_FOLDS) if held_rows.get(k)]
        with ThreadPoolExecutor(max_workers=CV_PARALLELISM) as pool:
            results = list(pool.map(inheritable_thread_target(lambda t: evaluate(*t)), tasks))
    finally:
        assembled.unpersist()
    rows = []
    for c in CV_CANDIDATES:
        mine = [r for r in results if r[0] == c]
        aucs = [r[2] for r in mine if r[2] is not None]
        losses = [r[3] for r in mine if r[3] is not None]
        rows.append(
            (
                c,
                len(losses),
                sum(aucs) / len(aucs) if aucs else None,
                sum(losses) / len(losses) if losses else None,
            )
        )
    best = max(rows, key=lambda r: (r[2] if r[2] is not None else float("-inf"), -r[0]))[0]
    out = [(c, folds, auc, loss, c == best) for c, folds, auc, loss in rows]
    return spark.createDataFrame(
        out,
        "inverse_strength double, folds int, mean_auc double, mean_log_loss double, chosen boolean",
    )


def challenger_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare boosted trees with the logistic regression on loans that neither has seen.

    A fifth of the loans, chosen by a hash of the key, is held out with all its rows;
    both models learn from the rest. One row per model: held-out rows, positives, exact
    AUC, mean log-loss and accuracy.
    """
    training, indicators = _training(spark, tables_dir)
    path = f"{work_dir(spark, 'challenger_model_comparison')}/rows"
    model_ops.assemble(training, indicators, keep=[KEY, "label"]).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("held_out", F.pmod(F.xxhash64(KEY), F.lit(5)) == 0)
    known, held_out = rows.where("not held_out"), rows.where("held_out")
    trees = GBTClassifier(featuresCol=model_ops.FEATURES, maxIter=30, maxDepth=4, stepSize=0.1, seed=1)
    models = {"logistic_regression": model_ops.fit_default_model(known), "boosted_trees": trees.fit(known)}
    results = [
        metrics.evaluation(spark, model_ops.score(model, held_out, ["label"])).withColumn("model", F.lit(name))
        for name, model in models.items()
    ]
    result = results[0].union(results[1]).withColumnRenamed("training_rows", "held_out_rows")
    return result.select("model", *[c for c in result.columns if c != "model"])


def model_coefficients_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted weights for each left-out fold of loans and each regularization strength.

    A loan's fold is the CRC-32 checksum of its key modulo the number of folds. A
    fold whose other rows hold a single class gives no rows.
    """
    training, indicators = _training(spark, tables_dir)
    with_folds = model_ops.assemble(training, indicators, keep=[KEY, "label"]).withColumn(
        "fold", (F.crc32(KEY) % COEFFICIENT_FOLDS).cast("int")
    )
    assembled, _ = model_ops.persist_sized(with_folds)
    names = [*model_ops.predictor_names(indicators), "(intercept)"]

    def fit(fold: int, candidate: float) -> list[tuple]:
        try:
            fitted = model_ops.fit_default_model(assembled.where(F.col("fold") != fold), inverse_strength=candidate)
        except ValueError:
            return []
        weights = [*fitted.coefficients.toArray().tolist(), fitted.intercept]
        return [(fold, candidate, name, weight) for name, weight in zip(names, weights)]

    tasks = [(k, c) for k in range(COEFFICIENT_FOLDS) for c in CV_CANDIDATES]
    try:
        with ThreadPoolExecutor(max_workers=CV_PARALLELISM) as pool:
            results = list(pool.map(inheritable_thread_target(lambda t: fit(*t)), tasks))
    finally:
        assembled.unpersist()
    return spark.createDataFrame(
        [row for rows in results for row in rows],
        "fold int, inverse_strength double, feature string, coefficient double",
    )


def next_quarter_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the current quarter's model on next-quarter loans whose outcome is known."""
    path = f"{work_dir(spark, 'next_quarter_backtest')}/scores"
    score_new_loans(spark, tables_dir).write.parquet(path)
    return metrics.backtest(spark.read.parquet(path), _labels(spark, tables_dir), KEY)


def score_new_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score next-quarter loans from raw text with the stored statistics and model.

    Fits (and stores) the feature statistics and the model on the current
    quarter, then cleans, encodes and scales the parsed new records with the
    stored values only; nothing is refitted on the new loans.
    """
    base, features_path, labels_path = _stored_inputs(spark, tables_dir, "score_new_loans")
    model_path = f"{base}/model"
    pipeline.run_prediction_stage(
        spark, features_path, labels_path, f"{base}/predictions", model_path=model_path
    )
    return score_with_stored(spark, tables.origination_text(spark, tables_dir), features_path, model_path)


def score_with_stored(
    spark: SparkSession, lines: DataFrame, features_path: str, model_path: str
) -> DataFrame:
    """Score parsed origination lines with stored feature statistics and model."""
    stats = pipeline.load_feature_stats(spark, features_path)
    model = LogisticRegressionModel.load(model_path)
    records = text.origination_records(lines)
    new_features = orig.transform(records, stats)
    assembled = model_ops.assemble(new_features, stats.indicator_names(), keep=[KEY])
    return model_ops.score(model, assembled, [KEY])


def calibrated_default_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of next-quarter loans, corrected by how held-out loans with similar scores turned out.

    The correction learns from models that have not seen the loan they score. It is stored
    beside the default model, and nothing is refitted on the new loans.
    """
    base, features_path, labels_path = _stored_inputs(spark, tables_dir, "calibrated_default_scores")
    model_path = f"{base}/model"
    pipeline.run_prediction_stage(spark, features_path, labels_path, f"{base}/predictions", model_path=model_path)
    training = model_ops.training_set(spark.read.parquet(features_path), spark.read.parquet(labels_path))
    indicators = pipeline.load_feature_stats(spark, features_path).indicator_names()
    model_ops.assemble(training, indicators).write.parquet(f"{base}/rows")
    scores = calibration.held_out_scores(spark.read.parquet(f"{base}/rows"), COEFFICIENT_FOLDS)
    scores.write.parquet(f"{base}/held_out_scores")
    correction = calibration.fit_correction(spark.read.parquet(f"{base}/held_out_scores"))
    if correction is not None:
        correction.save(f"{base}/correction")
    scored = score_with_stored(spark, tables.origination_text(spark, tables_dir), features_path, model_path)
    return calibration.correct(scored, correction).select(KEY, "probability", "calibrated_probability")


def early_warning_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every open loan with its chance of a default month in the next twelve months.

    The model learns from all open months whose next twelve months are known. Both
    these rows and the scores are stored.
    """
    base = work_dir(spark, "early_warning_scores")
    months = early_warning.open_months(tables.performance(spark, tables_dir))
    months = months.where(f"month = latest or month <= latest - {early_warning.HORIZON}")
    rows, indicators = joined_features(spark, tables_dir, months.withColumn("current", F.expr("month = latest")))
    vector = model_ops.feature_vector(indicators, early_warning.LATENESS).alias(model_ops.FEATURES)
    keep = [KEY, "monthly_reporting_period", *early_warning.LATENESS]
    rows.select("current", *keep, "label", vector).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    model = model_ops.fit_default_model(rows.where("not current").select("label", model_ops.FEATURES))
    scores = model_ops.score(model, rows.where("current"), keep).drop("prediction")
    scores.write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def assemble_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as the key, the predictor values in model order and the label.

    The key and the default share stay outside the predictors.
    """
    training, indicators = _training(spark, tables_dir)
    assembled = model_ops.assemble(training, indicators, keep=[KEY, "label"])
    return assembled.select(KEY, vector_to_array(model_ops.FEATURES).alias("features"), "label")


def predict_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample probability and class for every training row, without storing.

    The persisted training rows are released once the model is fitted; the
    returned scores are recomputed from the tables when they are used.
    """
    model, assembled, _ = _fitted(spark, tables_dir)
    assembled.unpersist()
    return model_ops.score(model, assembled, [KEY])
