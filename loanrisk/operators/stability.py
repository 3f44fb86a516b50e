"""Population stability of model inputs between a fitted and a new population.

For each numeric feature the fitted population's deciles define ten buckets;
for each categorical feature every cleaned value is a bucket. Both populations
are unpivoted into (feature, bucket) pairs and counted in one grouped
aggregation, and the population stability index per feature is

    PSI = sum over buckets of (new share - fitted share) * ln(new share / fitted share)

with shares floored at ``SHARE_FLOOR`` so that an empty bucket stays finite.
Only the decile edges (nine per numeric feature) reach the application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk import schema

SHARE_FLOOR = 1e-4
DECILES = [i / 10 for i in range(1, 10)]


def decile_edges(features: DataFrame, columns: list[str], accuracy: int = 10_000) -> dict[str, list[float]]:
    """Approximate decile edges of each numeric column (distinct, ascending)."""
    row = features.agg(
        *[F.percentile_approx(c, DECILES, accuracy).alias(c) for c in columns]
    ).first()
    return {c: sorted(set(float(v) for v in (row[c] or []))) for c in columns}


def _numeric_bucket(column: str, edges: list[float]) -> Column:
    """Index of the decile bucket: the number of edges strictly below the value."""
    value = F.col(column).cast("double")
    bucket = F.lit(0)
    for edge in edges:
        bucket = bucket + (value > F.lit(edge)).cast("int")
    return F.when(value.isNotNull(), bucket.cast("string"))


def _long_buckets(
    df: DataFrame, population: str, edges: dict[str, list[float]], categorical: list[str]
) -> DataFrame:
    pairs = [
        F.struct(F.lit(c).alias("feature"), F.lit("numeric").alias("kind"), _numeric_bucket(c, e).alias("bucket"))
        for c, e in edges.items()
    ] + [
        F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("kind"), F.col(c).cast("string").alias("bucket"))
        for c in categorical
    ]
    return df.select(F.lit(population).alias("population"), F.inline(F.array(*pairs)))


def stability_index(
    fitted: DataFrame,
    new: DataFrame,
    numeric: list[str],
    categorical: list[str] = schema.CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Per feature: kind, number of buckets, PSI and the two population sizes.

    ``fitted`` and ``new`` hold one row per record with the numeric columns
    (scaled as the model sees them) and the cleaned categorical columns.
    """
    edges = decile_edges(fitted, numeric)
    rows = _long_buckets(fitted, "fitted", edges, categorical).unionByName(
        _long_buckets(new, "new", edges, categorical)
    )
    counts = rows.groupBy("feature", "kind", "bucket").agg(
        F.sum((F.col("population") == "fitted").cast("long")).alias("fitted_n"),
        F.sum((F.col("population") == "new").cast("long")).alias("new_n"),
    )
    totals = counts.groupBy("feature").agg(
        F.sum("fitted_n").alias("fitted_rows"), F.sum("new_n").alias("new_rows")
    )
    shares = counts.join(totals, "feature").select(
        "feature",
        "kind",
        "fitted_rows",
        "new_rows",
        F.greatest(F.col("fitted_n") / F.col("fitted_rows"), F.lit(SHARE_FLOOR)).alias("p"),
        F.greatest(F.col("new_n") / F.col("new_rows"), F.lit(SHARE_FLOOR)).alias("q"),
    )
    return shares.groupBy("feature", "kind", "fitted_rows", "new_rows").agg(
        F.count(F.lit(1)).cast("int").alias("buckets"),
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
    ).select("feature", "kind", "buckets", "psi", F.col("fitted_rows").cast("long"), F.col("new_rows").cast("long"))
