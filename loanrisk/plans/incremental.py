"""Incremental label maintenance: merge each delivery month into the label table.

Deliveries are the calendar months (UTC) of ``delivered_at``. The label table is
a Parquet table with one partition per delivery: the counts that the delivery
adds to each key. Merging a delivery writes its partition only. A partition whose
write is complete records that the delivery was applied, and merging it again does
nothing. Reading adds up the counts of each key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.periods import delivery_month
from loanrisk.functions import status as st
from loanrisk.functions.status import default_label
from loanrisk.operators.history import spread
from loanrisk.plans.label_jobs import FLAG_SQL
from loanrisk.schema import KEY
from loanrisk.session import work_dir
from loanrisk.sources import sinks, tables

COUNTS = f"{KEY} string, rows long, flagged_rows long, last_delivered_at timestamp"


def delivery_counts(performance: DataFrame) -> DataFrame:
    """Per delivery month and key: rows, flagged rows and the latest delivery time."""
    return (
        spread(performance).select(
            delivery_month().alias("delivery"),
            KEY,
            st.default_flag("current_loan_delinquency_status", "zero_balance_code").alias("flag"),
            "delivered_at",
        )
        .groupBy("delivery", KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("flag").cast("long").alias("flagged_rows"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )


def stage_deliveries(spark: SparkSession, performance: DataFrame, path: str) -> list[str]:
    """Store per-delivery counts partitioned by delivery; returns the delivery months in order."""
    # Rebalancing clusters rows by delivery (few files per delivery) while
    # adaptive execution still splits a large delivery across several tasks.
    counts = delivery_counts(performance).hint("rebalance", "delivery")
    counts.write.partitionBy("delivery").parquet(path)
    # The delivery months are the partition folders of the staged table.
    prefix = "delivery="
    return sorted(
        name[len(prefix):] for name in sinks.list_children(spark, path) if name.startswith(prefix)
    )


def merge_delivery(spark: SparkSession, staged: str, month: str, table: str) -> bool:
    """Apply one staged delivery to the label table; False if it is applied already."""
    partition = f"{table}/delivery={month}"
    if sinks.is_complete(spark, partition):
        return False
    spark.read.schema(COUNTS).parquet(f"{staged}/delivery={month}").write.mode("append").parquet(partition)
    return True


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows, flagged rows and latest delivery of each key over all applied deliveries.

    A delivery's row for a key counts once, even if a stopped write left a copy of it.
    """
    return sum_counts(spark.read.schema(f"{COUNTS}, delivery string").parquet(table).distinct())


def sum_counts(added: DataFrame) -> DataFrame:
    """The counts of each key over all deliveries in ``added``."""
    return added.groupBy(KEY).agg(
        F.sum("rows").alias("rows"),
        F.sum("flagged_rows").alias("flagged_rows"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )


class LabelStateTable:
    """Label counts by recorded delivery, for deliveries that come in any order.

    Each delivery's rows have a folder of their own. A marker file, written last, records the
    delivery and names its folder, so what a stopped run leaves behind is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _markers(self) -> list[str]:
        return sinks.list_markers(self.spark, f"{self.root}/commits")

    def commit_ids(self) -> list[str]:
        """The recorded deliveries, in the order in which they were recorded."""
        return [name.split("-", 1)[1] for name in self._markers()]

    def is_committed(self, delivery: str) -> bool:
        return delivery in self.commit_ids()

    def commit(self, delivery: str, counts: DataFrame) -> bool:
        """Add the counts of a delivery; False if it is recorded already."""
        if self.is_committed(delivery):
            return False
        folder = uuid.uuid4().hex
        counts.write.parquet(f"{self.root}/rows/{folder}")
        taken = [name for name in sinks.list_children(self.spark, f"{self.root}/commits") if name[0].isdigit()]
        number = int(taken[-1].split("-")[0]) + 1 if taken else 0
        sinks.write_text_file(self.spark, f"{self.root}/commits/{number:012d}-{delivery}", folder)
        return True

    def read(self) -> DataFrame:
        """Rows, flagged rows and latest delivery of each key over all recorded deliveries."""
        folders = [sinks.read_text_file(self.spark, f"{self.root}/commits/{name}") for name in self._markers()]
        if not folders:
            return self.spark.createDataFrame([], COUNTS)
        return sum_counts(self.spark.read.schema(COUNTS).parquet(*(f"{self.root}/rows/{f}" for f in folders)))


def label_state_table(spark: SparkSession, root: str) -> LabelStateTable:
    return LabelStateTable(spark, root)


def label_table(state: DataFrame) -> DataFrame:
    rate = F.col("flagged_rows") / F.col("rows")
    return state.select(
        KEY,
        "rows",
        "flagged_rows",
        rate.alias("default_rate"),
        default_label(rate).alias("label"),
        "last_delivered_at",
    )


def incremental_label_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert per-loan counts and labels one delivery month at a time; returns the final table."""
    base = work_dir(spark, "incremental_label_merge")
    months = stage_deliveries(spark, tables.performance(spark, tables_dir), f"{base}/deliveries")
    for month in months:
        merge_delivery(spark, f"{base}/deliveries", month, f"{base}/labels")
    return label_table(read_counts(spark, f"{base}/labels"))


# Final label table after every delivery.
INCREMENTAL_LABEL_MERGE_SQL = f"""
WITH f AS (SELECT loan_sequence_number, delivered_at, {FLAG_SQL} AS flag FROM performance)
SELECT loan_sequence_number, CAST(count(*) AS BIGINT) AS rows, CAST(sum(flag) AS BIGINT) AS flagged_rows,
       sum(flag) / count(*) AS default_rate,
       CAST(CASE WHEN sum(flag) / count(*) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label,
       max(delivered_at) AS last_delivered_at
FROM f GROUP BY 1
"""
