"""Distinct loans of any span of delivery months, from one stored summary per month.

A summary is a HyperLogLog sketch of the loan keys. Its size is fixed, whatever the number of
rows, and the union of sketches counts a loan of several months once. Adding a sketch twice
changes nothing, so a repeated or continued delivery is simply appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.periods import delivery_month
from loanrisk.schema import KEY

# 2 ** 14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def add_deliveries(performance: DataFrame, path: str) -> None:
    """Append the summaries of the delivery months in ``performance`` to the table at ``path``."""
    loans = performance.where(F.col(KEY).isNotNull()).select(delivery_month().alias("month"), KEY)
    summaries = loans.groupBy("month").agg(F.hll_sketch_agg(KEY, SKETCH_BITS).alias("loans"))
    summaries.write.mode("append").parquet(path)


def loans_by_span(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct loans for every pair of a first and a last delivery month."""
    stored = spark.read.schema("month string, loans binary").parquet(path)
    months = stored.groupBy("month").agg(F.hll_union_agg("loans").alias("loans"))
    spans = months.select(F.col("month").alias("first_month")).join(
        months.withColumnRenamed("month", "last_month"), F.expr("first_month <= last_month")
    )
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    union = F.hll_union_agg("loans").over(so_far)
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(union).alias("approx_loans"))
