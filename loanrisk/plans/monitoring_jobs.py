"""Model-input monitoring: is the next quarter's population like the fitted one?

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk import schema
from loanrisk.operators import labels as label_ops
from loanrisk.operators import model as model_ops
from loanrisk.operators import origination as orig
from loanrisk.operators import stability
from loanrisk.sources import tables, text


def feature_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of every model input, current quarter against next.

    The current quarter's kept origination rows are cleaned, encoded and
    scaled with statistics fitted on them; the next quarter's loans, parsed
    from raw text, get the same treatment with the same fitted statistics
    (nothing is refitted). Numeric inputs are compared over the current
    quarter's deciles, categorical inputs over their cleaned values. A PSI
    under 0.1 is usually read as stable and over 0.25 as a shift worth a refit.
    """
    current_records = tables.origination(spark, tables_dir)
    stats = orig.fit_feature_stats(current_records)
    current = orig.model_view(orig.clean(orig.kept_rows(current_records), stats.means), stats)
    new_records = text.origination_records(tables.origination_text(spark, tables_dir))
    new = orig.model_view(orig.clean(orig.kept_rows(new_records), stats.means), stats)
    return stability.stability_index(current, new, schema.NUMERIC_FEATURE_COLUMNS)


def score_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of the model's default probability, current quarter against next.

    The model is fitted on the current quarter's training rows (features and
    labels as the prediction stage builds them) and scores both its own
    training rows and the next quarter's loans parsed from raw text, encoded
    with the current quarter's statistics. The two score distributions are
    compared over the deciles of the in-sample scores. One row, for the
    feature 'probability'.
    """
    current_records = tables.origination(spark, tables_dir)
    stats = orig.fit_feature_stats(current_records)
    labels = label_ops.loan_labels(tables.performance(spark, tables_dir))
    training = orig.transform(model_ops.training_set(current_records, labels), stats, ["default_rate", "label"])
    model, assembled, _ = model_ops.fit_on_training_set(training, stats.indicator_names())
    try:
        current = model_ops.score(model, assembled, [schema.KEY])
        new_records = text.origination_records(tables.origination_text(spark, tables_dir))
        new_assembled = model_ops.assemble(
            orig.transform(new_records, stats), stats.indicator_names(), keep=[schema.KEY]
        )
        new = model_ops.score(model, new_assembled, [schema.KEY])
        result = stability.stability_index(current, new, ["probability"], categorical=[])
        # One row: collect it so the training rows can be released.
        return spark.createDataFrame(result.collect(), result.schema)
    finally:
        assembled.unpersist()
