"""Structured Streaming jobs over the monthly performance feed.

Each job reads performance as a file stream, keeps its state in a checkpoint
(so a restarted query resumes exactly where the last committed batch ended)
and writes its result to a stored table:

- ``loan_label_stream``: per-loan row and flag counts (streaming aggregation,
  update mode) upserted into a label table after every batch.
- ``current_status_stream``: the latest loan-month per loan (a ``max`` over a
  struct led by the reporting period) upserted into a status table.
- ``dedup_stream``: exact repeated rows removed; new distinct rows appended to
  a Parquet table partitioned by delivery month, checked against the stored
  rows of the same months, so replays append nothing twice.
- ``monthly_default_count_stream``: per reporting month, on-time rows, on-time
  default months and rows more than 90 days late.

- ``streaming_default_alerts``: first defaults and open loans that stop reporting.

A table that is kept current is a plain Parquet table: each batch appends its
changed rows with the batch number, and reading keeps the row of each key from the
latest batch. A batch that is replayed after a stop appends equal rows, which
changes nothing. The ``(spark, tables_dir)`` functions run a job to completion over
the whole table with an available-now trigger and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk import schema
from loanrisk.functions import periods as pr
from loanrisk.functions import status as st
from loanrisk.operators import labels as label_ops
from loanrisk.operators.history import CURRENT_COLUMNS, PERIOD, STATUS
from loanrisk.plans.history_jobs import LAG_US_SQL, PERIOD_MONTH_SQL
from loanrisk.plans.label_jobs import FLAG_SQL
from loanrisk.schema import KEY
from loanrisk.session import checkpoint_root, table_path
from loanrisk.sources import sinks
from loanrisk.streaming.alerts import ALERTS, default_alerts

# Rows delivered at least this many days after their month end are too late to count.
LATE_DAYS = 90

LABEL_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("flagged_rows", T.LongType()),
    ]
)

CURRENT_STATUS_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CURRENT_COLUMNS if c != "delivered_at"]
    + [T.StructField("delivered_at", T.TimestampType())]
)

MONTHLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(PERIOD, T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("flagged_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch: a folder as is, a single file
    as a glob that matches only it."""
    fs_path = path.rstrip("/")
    fs, jpath = sinks._fs(spark, fs_path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = fs_path.rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return fs_path


def read_performance_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema.PERFORMANCE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


BATCH = "batch"


def keep_current(changes: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append the changed rows of every batch, full rows of a streaming aggregation, to ``table``."""

    def append(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return _run(changes.writeStream.outputMode("update").foreachBatch(append), checkpoint, available_now)


def read_current(spark: SparkSession, table: str, table_schema: T.StructType) -> DataFrame:
    """The latest row of each key, the first column of ``table_schema``; null keys are one key."""
    key, *values = table_schema.fieldNames()
    rows = spark.read.schema(T.StructType([*table_schema.fields, T.StructField(BATCH, T.LongType())])).parquet(table)
    latest = rows.groupBy(key).agg(F.max(F.struct(BATCH, *values)).alias("row"))
    return latest.select(key, *(f"row.{c}" for c in values))


def loan_label_stream(stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True):
    """Maintain per-loan row and flag counts (null keys one group) as rows arrive."""
    counts = (
        stream.select(KEY, st.default_flag(STATUS, "zero_balance_code").alias("flag"))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("flag").cast("long").alias("flagged_rows"))
    )

    return keep_current(counts, table_root, checkpoint, available_now)


def current_status_stream(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
):
    """Keep the latest loan-month of every loan; late rows for older months never win."""
    latest = (
        stream.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max(
                F.struct(PERIOD, "delivered_at", "current_actual_upb", STATUS, "zero_balance_code")
            ).alias("r")
        )
        .select(KEY, *[F.col(f"r.{c}") for c in CURRENT_COLUMNS])
    )

    return keep_current(latest, table_root, checkpoint, available_now)


DELIVERY_MONTH = "delivery_month"
# Parts into which the rows of a delivery month are dealt.
PART = "part"
PARTS_PER_MONTH = 16


DEDUP_SINK_SCHEMA = T.StructType(
    list(schema.PERFORMANCE_SCHEMA.fields) + [T.StructField(DELIVERY_MONTH, T.StringType())]
)


def dedup_stream(stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Pass rows on with exact repeats removed, appending new distinct rows to ``sink_path``.

    Exact repeats share their delivery time, so each micro-batch is first made
    distinct and then anti-joined (null-safe, on all 17 columns) with the rows
    already stored for the same delivery months only: the stored table is
    partitioned by delivery month, so the check reads just those partitions.
    No streaming state is kept and no late row is dropped. A batch replayed
    after a stop finds its rows already stored and appends nothing more.
    """
    spark = stream.sparkSession
    columns = schema.PERFORMANCE_COLUMNS

    def append_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(DELIVERY_MONTH, F.coalesce(pr.delivery_month(), F.lit("unknown")))
        # Months present in this batch: bounded by the span of deliveries.
        months = [r[0] for r in rows.select(DELIVERY_MONTH).distinct().collect()]
        if not months:
            return
        # Repeats share their month and part, so one shuffle serves both to find them and to
        # write few files per month.
        rows = rows.withColumn(PART, F.pmod(F.xxhash64(KEY, PERIOD), F.lit(PARTS_PER_MONTH)))
        rows = rows.repartition(DELIVERY_MONTH, PART).dropDuplicates().drop(PART)
        if sinks.path_exists(spark, sink_path):
            stored = (
                spark.read.schema(DEDUP_SINK_SCHEMA)
                .parquet(sink_path)
                .where(F.col(DELIVERY_MONTH).isin(months))
            )
            same = [rows[c].eqNullSafe(stored[c]) for c in columns]
            condition = same[0]
            for c in same[1:]:
                condition = condition & c
            rows = rows.join(stored, condition, "left_anti")
            # Few files per month again; adaptive execution still splits a large month.
            rows = rows.hint("rebalance", DELIVERY_MONTH)
        rows.write.mode("append").partitionBy(DELIVERY_MONTH).parquet(sink_path)

    return _run(stream.writeStream.foreachBatch(append_new), checkpoint, available_now)


def read_dedup_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The stored distinct rows with the 17 performance columns."""
    return spark.read.schema(DEDUP_SINK_SCHEMA).parquet(sink_path).select(*schema.PERFORMANCE_COLUMNS)


def on_time(period: str = PERIOD, delivered_at: str = "delivered_at"):
    return pr.lag_micros(period, delivered_at) < F.lit(LATE_DAYS * pr.MICROS_PER_DAY)


def monthly_default_count_stream(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
):
    """Per reporting month: on-time rows, on-time default months and too-late rows."""
    valid = stream.where(pr.is_period(PERIOD)).select(
        PERIOD,
        on_time().alias("on_time"),
        st.default_flag(STATUS, "zero_balance_code").alias("flag"),
    )
    counts = valid.groupBy(PERIOD).agg(
        F.sum(F.col("on_time").cast("long")).alias("rows"),
        F.sum((F.col("on_time") & (F.col("flag") == 1)).cast("long")).alias("flagged_rows"),
        F.sum((~F.col("on_time")).cast("long")).alias("late_rows"),
    )

    return keep_current(counts, table_root, checkpoint, available_now)


def alert_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append the alerts of a monthly stream to the Parquet table at ``path``, each one once."""
    return _run(default_alerts(stream).writeStream.format("parquet").option("path", path), checkpoint, available_now)


# Raise it when a rule or a stored layout changes, so that no run goes on from older tables.
TABLES_VERSION = 3
# Files that one micro-batch of a job over stored tables reads at most.
FILES_PER_TRIGGER = 256


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_performance_stream(spark, table_path(tables_dir, "performance"), FILES_PER_TRIGGER)


def _resumable_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a job's tables and checkpoint: the same for every run of this version over
    the same input files, so a stopped run goes on where it was."""
    digest = sinks.fingerprint(spark, [table_path(tables_dir, "performance")])
    return f"{checkpoint_root(spark)}/loanrisk/{name}/v{TABLES_VERSION}-{digest}"


def streaming_loan_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan default labels maintained from the monthly stream; returns the stored labels."""
    base = _resumable_dir(spark, tables_dir, "streaming_loan_labels")
    loan_label_stream(_stream(spark, tables_dir), f"{base}/label_counts", f"{base}/checkpoint")
    counts = read_current(spark, f"{base}/label_counts", LABEL_COUNTS_SCHEMA)
    return label_ops.labels_from_counts(counts)


def streaming_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loan-month of every loan, kept current from the monthly stream."""
    base = _resumable_dir(spark, tables_dir, "streaming_current_status")
    current_status_stream(_stream(spark, tables_dir), f"{base}/current_status", f"{base}/checkpoint")
    return read_current(spark, f"{base}/current_status", CURRENT_STATUS_SCHEMA)


def streaming_dedup_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly stream with exact repeated rows removed, as stored."""
    base = _resumable_dir(spark, tables_dir, "streaming_dedup_performance")
    dedup_stream(_stream(spark, tables_dir), f"{base}/performance", f"{base}/checkpoint")
    return read_dedup_sink(spark, f"{base}/performance")


def streaming_monthly_default_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporting month, on-time rows and default months from the stream, and late rows."""
    base = _resumable_dir(spark, tables_dir, "streaming_monthly_default_counts")
    monthly_default_count_stream(_stream(spark, tables_dir), f"{base}/counts", f"{base}/checkpoint")
    return read_current(spark, f"{base}/counts", MONTHLY_COUNTS_SCHEMA)


def streaming_default_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert when a loan first defaults and one whenever an open loan is silent for 90 days."""
    base = _resumable_dir(spark, tables_dir, "streaming_default_alerts")
    alert_stream(_stream(spark, tables_dir), f"{base}/alerts", f"{base}/checkpoint")
    return spark.read.schema(ALERTS).parquet(f"{base}/alerts")


# First defaults, and silences of more than 90 days before a loan is closed.
STREAMING_DEFAULT_ALERTS_SQL = f"""
WITH p AS (
  SELECT loan_sequence_number AS k, delivered_at AS a, max({FLAG_SQL}) AS flag,
         bool_or(zero_balance_code IS NOT NULL) AS closing
  FROM performance GROUP BY 1, 2
),
n AS (
  SELECT k, a, coalesce(lead(a) OVER (PARTITION BY k ORDER BY a), (SELECT max(a) FROM p)) AS next,
         bool_or(closing) OVER (PARTITION BY k ORDER BY a) AS closed
  FROM p WHERE k IS NOT NULL
)
SELECT k AS loan_sequence_number, 'default' AS alert, min(a) AS alert_at
FROM p WHERE k IS NOT NULL AND flag = 1 GROUP BY k
UNION ALL
SELECT k, 'silent', a + INTERVAL 90 DAY FROM n WHERE next > a + INTERVAL 90 DAY AND NOT closed
"""

# Every distinct performance row.
STREAMING_DEDUP_PERFORMANCE_SQL = (
    f"SELECT DISTINCT {', '.join(schema.PERFORMANCE_COLUMNS)} FROM performance"
)

# Per month: on-time rows, on-time default months, rows 90+ days late.
STREAMING_MONTHLY_DEFAULT_COUNTS_SQL = f"""
WITH r AS (
  SELECT monthly_reporting_period, {LAG_US_SQL} < 90 * CAST(86400000000 AS BIGINT) AS on_time,
         {FLAG_SQL} AS flag
  FROM performance WHERE {PERIOD_MONTH_SQL} IS NOT NULL
)
SELECT monthly_reporting_period,
  CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE on_time AND flag = 1) AS BIGINT) AS flagged_rows,
  CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_rows
FROM r GROUP BY 1
"""
