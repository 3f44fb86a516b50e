"""Origination cleaning, fitted statistics, one-hot encoding and scaling.

Fitting is separate from transforming. ``fit_feature_stats`` runs two small
distributed jobs (one global aggregate, one grouped vocabulary count) and
collects only scalars and the bounded vocabularies; ``features``
then applies them as literals in a single projection, so the transform is one
map-only stage fused by whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.functions.values import fill
from loanrisk.schema import KEY


def filter_credit_score(origination: DataFrame) -> DataFrame:
    """Rows whose credit score is known: neither null nor the 9999 sentinel."""
    score = F.col("credit_score")
    return origination.where(score.isNotNull() & (score != schema.UNKNOWN_CREDIT_SCORE))


def drop_incomplete_loans(origination: DataFrame) -> DataFrame:
    """Rows with a credit score, a loan key and an original balance."""
    return origination.dropna(how="any", subset=["credit_score", KEY, "original_upb"])


def kept_rows(origination: DataFrame) -> DataFrame:
    """Rows feature preparation keeps: known score, key and balance present."""
    return drop_incomplete_loans(filter_credit_score(origination))


def dropped_rows(origination: DataFrame) -> DataFrame:
    """Rows feature preparation drops, with the first rule each fails."""
    score = F.col("credit_score")
    reason = (
        F.when(score == schema.UNKNOWN_CREDIT_SCORE, F.lit("credit_score_unknown"))
        .when(score.isNull(), F.lit("credit_score_missing"))
        .when(F.col(KEY).isNull(), F.lit("key_missing"))
        .when(F.col("original_upb").isNull(), F.lit("balance_missing"))
    )
    return (
        origination.select(KEY, "credit_score", "original_upb", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def imputation_means(kept: DataFrame) -> DataFrame:
    """One row: kept row count and the fill means, taken before any replacement
    (the CLTV, DTI and LTV means count the 999 sentinel as a value)."""
    return kept.agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.avg("msa").alias("msa_mean"),
        F.avg("cltv").alias("cltv_mean"),
        F.avg("dti").alias("dti_mean"),
        F.avg("ltv").alias("ltv_mean"),
        F.avg("original_interest_rate").alias("interest_rate_mean"),
    )


@dataclass
class FeatureStats:
    """Statistics fitted on the kept origination rows."""

    kept_rows: int
    means: dict[str, float]
    min_max: dict[str, tuple[float, float]]
    standardization: dict[str, tuple[float, float]]
    vocabulary: dict[str, list[str]] = field(default_factory=dict)

    def indicator_names(self) -> list[str]:
        return [
            f"{column}_{value}"
            for column in schema.CATEGORICAL_COLUMNS
            for value in self.vocabulary.get(column, [])
        ]

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureStats":
        raw = json.loads(text)
        return FeatureStats(
            kept_rows=raw["kept_rows"],
            means=raw["means"],
            min_max={k: tuple(v) for k, v in raw["min_max"].items()},
            standardization={k: tuple(v) for k, v in raw["standardization"].items()},
            vocabulary=raw["vocabulary"],
        )


def clean(kept: DataFrame, means: dict[str, float | None], further: Sequence[str] = ()) -> DataFrame:
    """Kept rows with every sentinel and missing value replaced by its fill rule.

    Columns that are filled with a mean need it in ``means``; without one, their
    sentinels and missing values become null. The columns named in ``further`` follow as they are.
    """
    out: dict[str, Column] = {}
    for name, (sentinel, replacement) in schema.CATEGORY_FILLS.items():
        out[name] = fill(name, sentinel, replacement)
    for name in schema.MEAN_FILL_COLUMNS:
        out[name] = fill(name, None, F.lit(means.get(name)).cast("double"))
    for name in schema.SENTINEL_MEAN_COLUMNS:
        out[name] = fill(name, schema.NUMERIC_SENTINEL, F.lit(means.get(name)).cast("double"))
    out["mi_pct"] = fill("mi_pct", schema.NUMERIC_SENTINEL, schema.MI_PCT_FILL)
    out["original_loan_term"] = fill("original_loan_term", None, schema.LOAN_TERM_FILL).cast("int")
    cols = [
        (out[name].alias(name) if name in out else F.col(name))
        for name in schema.FEATURE_SOURCE_COLUMNS
    ]
    return kept.select(*cols, *further)


def _cleaned_min_max() -> list[Column]:
    mi = fill("mi_pct", schema.NUMERIC_SENTINEL, schema.MI_PCT_FILL)
    term = fill("original_loan_term", None, schema.LOAN_TERM_FILL)
    return [
        F.min(mi).alias("mi_pct_min"),
        F.max(mi).alias("mi_pct_max"),
        F.min(term).cast("double").alias("original_loan_term_min"),
        F.max(term).cast("double").alias("original_loan_term_max"),
    ]


def _number(value) -> float | None:
    return None if value is None else float(value)


def fit_numeric_stats(kept: DataFrame) -> FeatureStats:
    """Means, min/max and standardization statistics in one aggregate job.

    A column filled with its own mean keeps that mean, and its population
    variance shrinks by the share of filled rows, so the statistics of the
    cleaned MSA and rate columns follow from the raw ones in the same pass. The
    statistics of a column without any value are None.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in schema.MEAN_FILL_COLUMNS:
        aggs += [
            F.avg(name).alias(f"{name}_avg"),
            F.var_pop(name).alias(f"{name}_var"),
            F.count(name).alias(f"{name}_cnt"),
        ]
    for name in schema.SENTINEL_MEAN_COLUMNS:
        aggs.append(F.avg(name).alias(f"{name}_avg"))
    aggs += [F.avg("original_upb").alias("upb_avg"), F.stddev_pop("original_upb").alias("upb_sd")]
    aggs += _cleaned_min_max()
    row = kept.agg(*aggs).first().asDict()
    n = int(row["n"])
    means = {}
    standardization = {}
    for name in schema.MEAN_FILL_COLUMNS:
        mean = _number(row[f"{name}_avg"])
        means[name] = mean
        var = float(row[f"{name}_var"] or 0.0) * int(row[f"{name}_cnt"]) / max(n, 1)
        standardization[name] = (mean, math.sqrt(max(var, 0.0)))
    for name in schema.SENTINEL_MEAN_COLUMNS:
        means[name] = _number(row[f"{name}_avg"])
    standardization["original_upb"] = (_number(row["upb_avg"]), float(row["upb_sd"] or 0.0))
    min_max = {
        name: (_number(row[f"{name}_min"]), _number(row[f"{name}_max"]))
        for name in schema.MIN_MAX_COLUMNS
    }
    return FeatureStats(
        kept_rows=n, means=means, min_max=min_max, standardization=standardization
    )


def category_counts(cleaned: DataFrame) -> DataFrame:
    """Per categorical column and cleaned value: the number of kept rows with it."""
    pairs = ", ".join(f"'{c}', {c}" for c in schema.CATEGORICAL_COLUMNS)
    stacked = cleaned.selectExpr(
        f"stack({len(schema.CATEGORICAL_COLUMNS)}, {pairs}) AS (column_name, value)"
    )
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def fit_vocabulary(cleaned: DataFrame) -> dict[str, list[str]]:
    """Sorted distinct cleaned values per categorical column.

    Every encoded row holds one entry per value, so the vocabulary is no larger than a row.
    """
    rows = category_counts(cleaned).select("column_name", "value").collect()
    vocabulary: dict[str, list[str]] = {c: [] for c in schema.CATEGORICAL_COLUMNS}
    for r in rows:
        vocabulary[r["column_name"]].append(r["value"])
    for values in vocabulary.values():
        values.sort()
    return vocabulary


def fit_feature_stats(origination: DataFrame) -> FeatureStats:
    """Fit every statistic the model features need on the kept rows.

    The features cannot do without any column, so one without a value is an error.
    """
    kept = kept_rows(origination)
    stats = fit_numeric_stats(kept)
    if stats.kept_rows == 0:
        raise ValueError("cannot fit feature statistics: no origination row is kept")
    for name, mean in stats.means.items():
        if mean is None:
            raise ValueError(f"cannot fit the mean of {name}: no kept origination row has a value")
    stats.vocabulary = fit_vocabulary(clean(kept, stats.means))
    return stats


def indicator_map(stats: FeatureStats) -> Column:
    """A map with one 0/1 entry '<column>_<value>' per fitted category value.

    A value outside the fitted vocabulary gives all zeros for its column.
    """
    entries: list[Column] = []
    for column in schema.CATEGORICAL_COLUMNS:
        for value in stats.vocabulary.get(column, []):
            entries += [
                F.lit(f"{column}_{value}"),
                F.coalesce(F.col(column) == F.lit(value), F.lit(False)).cast("int"),
            ]
    if not entries:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*entries)


def min_max_scaled(column: str, stats: FeatureStats) -> Column:
    lo, hi = stats.min_max[column]
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(lo)) / F.lit(hi - lo)


def standard_scaled(column: str, stats: FeatureStats) -> Column:
    mean, sd = stats.standardization[column]
    if mean is None:
        return F.lit(None).cast("double")
    if sd == 0:
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(mean)) / F.lit(sd)


def features(cleaned: DataFrame, stats: FeatureStats, further: Sequence[str] = ()) -> DataFrame:
    """The feature table: indicator map, min-max and z-scored columns, the
    unscaled credit score, CLTV, DTI and LTV, the key, and the columns named in ``further``."""
    return cleaned.select(
        indicator_map(stats).alias("indicators"),
        *[min_max_scaled(c, stats).alias(c) for c in schema.MIN_MAX_COLUMNS],
        *[standard_scaled(c, stats).alias(c) for c in schema.STANDARDIZED_COLUMNS],
        *[F.col(c) for c in schema.PASSTHROUGH_COLUMNS],
        F.col(KEY),
        *further,
    )


def transform(origination: DataFrame, stats: FeatureStats, further: Sequence[str] = ()) -> DataFrame:
    """Apply fitted statistics to origination records (nothing is refitted).

    An encoded row is many times larger than its record. To join features with other rows
    of the loans, join the records and name the other rows' columns in ``further``.
    """
    return features(clean(kept_rows(origination), stats.means, further), stats, further)


def with_loan_rows(origination: DataFrame, loan_rows: DataFrame) -> DataFrame:
    """Origination records next to the rows of the same loan in another table.

    Both sides grow with the number of loans. Well compressed files look small enough to
    copy to every machine when their rows are not, so the join has to be a sort-merge join.
    """
    return origination.select(*schema.FEATURE_SOURCE_COLUMNS).join(loan_rows.hint("merge"), KEY)


def one_hot_encode(cleaned: DataFrame, stats: FeatureStats) -> DataFrame:
    return cleaned.select(KEY, indicator_map(stats).alias("indicators"))


def min_max_scale(cleaned: DataFrame, stats: FeatureStats) -> DataFrame:
    return cleaned.select(KEY, *[min_max_scaled(c, stats).alias(c) for c in schema.MIN_MAX_COLUMNS])


def standard_scale(cleaned: DataFrame, stats: FeatureStats) -> DataFrame:
    return cleaned.select(
        KEY, *[standard_scaled(c, stats).alias(c) for c in schema.STANDARDIZED_COLUMNS]
    )


def model_view(cleaned: DataFrame, stats: FeatureStats) -> DataFrame:
    """Cleaned categories next to the numeric features as the model sees them."""
    return cleaned.select(
        *schema.CATEGORICAL_COLUMNS,
        *[min_max_scaled(c, stats).alias(c) for c in schema.MIN_MAX_COLUMNS],
        *[standard_scaled(c, stats).alias(c) for c in schema.STANDARDIZED_COLUMNS],
        *[F.col(c) for c in schema.PASSTHROUGH_COLUMNS],
    )
