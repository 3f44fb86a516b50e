"""Default shares of labelled loans by origination segment.

A labelled loan is a label row with a non-null key that appears in the
origination table; it counts once in every segment value found on its
origination rows. Segments come from a distinct (key, segment) projection,
joined to the per-loan labels: both sides grow with the number of loans, so
the join is left to adaptive execution rather than a forced broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.functions.values import fill, normalized_name
from loanrisk.schema import KEY


def loan_segments(origination: DataFrame, segments: dict[str, Column]) -> DataFrame:
    """Distinct (key, segment values) pairs of the origination rows."""
    return (
        origination.where(F.col(KEY).isNotNull())
        .select(KEY, *[expr.alias(name) for name, expr in segments.items()])
        .distinct()
    )


def labelled_segments(
    labels: DataFrame, origination: DataFrame, segments: dict[str, Column]
) -> DataFrame:
    loans = labels.where(F.col(KEY).isNotNull()).select(KEY, "label")
    return loan_segments(origination, segments).join(loans, KEY, "inner")


def _shares(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("loans"), F.sum("label").cast("long").alias("defaults")
    ).withColumn("default_share", F.col("defaults") / F.col("loans"))


def default_share_by(
    labels: DataFrame, origination: DataFrame, name: str, segment: Column
) -> DataFrame:
    """Loans, defaults and default share per value of one segment (null is a value)."""
    joined = labelled_segments(labels, origination, {name: segment})
    return _shares(joined.groupBy(name))


def credit_band(score: Column | str = "credit_score") -> Column:
    """20-point band of a score from 300 to 850; null for any other score."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.between(300, 850), (F.floor(s / 20) * 20).cast("int"))


def servicer(name: Column | str = "servicer_name") -> Column:
    return normalized_name(name)


def default_share_rollup(labels: DataFrame, origination: DataFrame) -> DataFrame:
    """Default share per (purpose, occupancy), per purpose, and overall.

    Grouping sets that include the loan key first reduce each level to one
    row per loan, so a loan with several occupancy values still counts once in
    its purpose subtotal; a second aggregation then counts loans per level.
    """
    purpose_sentinel, purpose_fill = schema.CATEGORY_FILLS["loan_purpose"]
    occ_sentinel, occ_fill = schema.CATEGORY_FILLS["occupancy_status"]
    joined = labelled_segments(
        labels,
        origination,
        {
            "loan_purpose": fill("loan_purpose", purpose_sentinel, purpose_fill),
            "occupancy_status": fill("occupancy_status", occ_sentinel, occ_fill),
        },
    )
    per_loan = joined.groupingSets(
        [["loan_purpose", "occupancy_status", KEY], ["loan_purpose", KEY], [KEY]],
        "loan_purpose",
        "occupancy_status",
        KEY,
    ).agg(F.max("label").alias("label"), F.grouping_id().alias("gid"))
    level = (
        F.when(F.col("gid") == 0, F.lit(0)).when(F.col("gid") == 2, F.lit(1)).otherwise(F.lit(2))
    )
    shares = _shares(per_loan.groupBy("loan_purpose", "occupancy_status", level.alias("level")))
    return shares.select(
        "loan_purpose",
        "occupancy_status",
        F.col("level").cast("int"),
        "loans",
        "defaults",
        "default_share",
    )


def top_msa_default_rates(
    labels: DataFrame, origination: DataFrame, top: int = 20, min_loans: int = 10
) -> DataFrame:
    """The ``top`` areas by default share among areas with at least ``min_loans`` loans."""
    shares = default_share_by(labels, origination, "msa", F.col("msa")).where(
        F.col("msa").isNotNull() & (F.col("loans") >= min_loans)
    )
    ranked = shares.orderBy(F.desc("default_share"), F.asc("msa")).limit(top)
    # At most ``top`` rows remain, so the numbering window is tiny.
    order = Window.orderBy(F.desc("default_share"), F.asc("msa"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "msa",
        "loans",
        "defaults",
        "default_share",
    )


SAMPLE_BUCKETS = 1_000_000


def key_sample(fraction: float, seed: int) -> Column:
    """A uniform sample of loans by key hash: the same loans are chosen on every
    run and retry, and every row of a chosen loan is kept."""
    bucket = F.pmod(F.xxhash64(F.col(KEY), F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS)))


def approx_default_share_by_state(
    origination: DataFrame,
    performance: DataFrame,
    labels_of,
    min_loans: int = 1000,
    rate: float = 0.8,
    seed: int = 17,
) -> DataFrame:
    """Default share per state estimated from a uniform sample of loans.

    Loans are sampled by key at ``rate`` before labels are derived, so only the sampled
    loans' monthly rows are flagged and aggregated. A state is reported if it has
    ``min_loans`` labelled loans, counted exactly and not in the sample.
    """
    state = {"property_state": F.col("property_state")}
    labelled = performance.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    sizes = loan_segments(origination, state).join(labelled, KEY).groupBy("property_state").agg(F.count("*").alias("n"))
    chosen = key_sample(rate, seed)
    sampled = labelled_segments(labels_of(performance.where(chosen)), origination.where(chosen), state)
    shares = sampled.groupBy("property_state").agg(
        F.count(F.lit(1)).cast("long").alias("sampled_loans"),
        F.avg(F.col("label").cast("double")).alias("approx_default_share"),
    )
    reported = sizes.where(F.col("n") >= min_loans).select(F.col("property_state").alias("state"))
    return shares.join(reported, F.col("property_state").eqNullSafe(F.col("state")), "left_semi")
