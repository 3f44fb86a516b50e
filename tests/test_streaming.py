"""Streaming jobs over a feed that arrives in several files and restarts."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import labels
from loanrisk.plans import history_jobs, incremental, label_jobs
from loanrisk.functions.periods import delivery_month
from loanrisk.sources import tables
from loanrisk.streaming import jobs
from loanrisk.streaming.alerts import ALERTS, _watch
from loanrisk.testing import compare_frames, duckdb_rows


def _land(spark, perf, landing, months):
    """Append the rows of the given delivery months to the landing folder, in order."""
    for m in months:
        perf.where(delivery_month() == m).coalesce(1).write.mode("append").parquet(landing)


def _delivery_months(perf):
    return [r[0] for r in perf.select(delivery_month()).distinct().orderBy(1).collect()]


def test_label_and_status_streams_survive_restart(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    perf = tables.performance(spark, tables_dir)
    months = _delivery_months(perf)
    half = len(months) // 2
    landing = f"{scratch}/landing"
    _land(spark, perf, landing, months[:half])

    def run():
        stream = jobs.read_performance_stream(spark, landing, max_files_per_trigger=3)
        jobs.loan_label_stream(stream, f"{scratch}/labels", f"{scratch}/ck_labels")
        stream = jobs.read_performance_stream(spark, landing, max_files_per_trigger=3)
        jobs.current_status_stream(stream, f"{scratch}/status", f"{scratch}/ck_status")
        stream = jobs.read_performance_stream(spark, landing, max_files_per_trigger=3)
        jobs.dedup_stream(stream, f"{scratch}/dedup", f"{scratch}/ck_dedup")
        stream = jobs.read_performance_stream(spark, landing, max_files_per_trigger=3)
        jobs.monthly_default_count_stream(stream, f"{scratch}/counts", f"{scratch}/ck_counts")

    run()
    assert spark.read.parquet(f"{scratch}/labels").select(jobs.BATCH).distinct().count() >= 2
    _land(spark, perf, landing, months[half:])
    run()
    counts = jobs.read_current(spark, f"{scratch}/labels", jobs.LABEL_COUNTS_SCHEMA)
    got = labels.labels_from_counts(counts).toPandas()
    assert compare_frames(got, duckdb_rows(tables_dir, label_jobs.LOAN_DEFAULT_LABELS_SQL)) is None
    status = jobs.read_current(spark, f"{scratch}/status", jobs.CURRENT_STATUS_SCHEMA).toPandas()
    assert compare_frames(status, duckdb_rows(tables_dir, history_jobs.CURRENT_LOAN_STATUS_SQL)) is None
    counts = jobs.read_current(spark, f"{scratch}/counts", jobs.MONTHLY_COUNTS_SCHEMA).toPandas()
    assert compare_frames(counts, duckdb_rows(tables_dir, jobs.STREAMING_MONTHLY_DEFAULT_COUNTS_SQL)) is None
    dedup = jobs.read_dedup_sink(spark, f"{scratch}/dedup")
    assert dedup.count() == perf.distinct().count()
    assert dedup.exceptAll(perf.distinct()).count() == 0


def test_dedup_keeps_late_rows_and_ignores_replays(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    perf = tables.performance(spark, tables_dir)
    months = _delivery_months(perf)
    landing = f"{scratch}/landing"
    # Newest deliveries first, then the oldest: every row arrives "late".
    _land(spark, perf, landing, list(reversed(months)))
    stream = jobs.read_performance_stream(spark, landing, max_files_per_trigger=5)
    jobs.dedup_stream(stream, f"{scratch}/dedup", f"{scratch}/ck")
    # The same files again in a new folder and checkpoint: everything is a repeat.
    again = f"{scratch}/landing_again"
    _land(spark, perf, again, months)
    stream = jobs.read_performance_stream(spark, again, max_files_per_trigger=5)
    jobs.dedup_stream(stream, f"{scratch}/dedup", f"{scratch}/ck_again")
    dedup = jobs.read_dedup_sink(spark, f"{scratch}/dedup")
    assert dedup.count() == perf.distinct().count()


def test_replayed_batch_is_applied_once(spark, scratch):
    # Made-up counts of three keys, one of them null; the second batch is written twice.
    batches = {0: [("A", 1, 0), (None, 1, 1)], 1: [("A", 2, 1), ("B", 1, 0)], 2: [(None, 2, 1), ("B", 3, 3)]}
    expected = {}
    for batch in (0, 1, 1, 2):
        rows = spark.createDataFrame(batches[batch], jobs.LABEL_COUNTS_SCHEMA)
        rows.withColumn(jobs.BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(f"{scratch}/t")
        expected.update({r[0]: r for r in batches[batch]})
        assert {r[0]: tuple(r) for r in jobs.read_current(spark, f"{scratch}/t", jobs.LABEL_COUNTS_SCHEMA).collect()} == expected


def test_incremental_merge_adds_counts_and_survives_a_stopped_write(spark, scratch):
    # Made-up deliveries; the first one's rows are left twice, as by a write that was stopped and repeated.
    at = datetime.datetime(2020, 1, 1)
    deliveries = {"202001": [("A", 2, 1, at), (None, 1, 0, at)], "202002": [("A", 1, 1, at.replace(month=2)), (None, 1, 0, at)]}
    for month, rows in deliveries.items():
        spark.createDataFrame(rows, incremental.COUNTS).write.parquet(f"{scratch}/staged/delivery={month}")
    spark.createDataFrame(deliveries["202001"], incremental.COUNTS).coalesce(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{scratch}/labels/delivery=202001")
    assert [incremental.merge_delivery(spark, f"{scratch}/staged", m, f"{scratch}/labels") for m in (*deliveries, "202001")] == [True, True, False]
    got = incremental.read_counts(spark, f"{scratch}/labels").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("A", 3, 2, at.replace(month=2)), (None, 2, 0, at)], key=str)


def test_incremental_merge_skips_applied_deliveries(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    perf = tables.performance(spark, tables_dir)
    months = incremental.stage_deliveries(spark, perf, f"{scratch}/deliveries")
    merge = lambda month: incremental.merge_delivery(spark, f"{scratch}/deliveries", month, f"{scratch}/labels")
    assert all(merge(month) for month in months)
    assert not any(merge(month) for month in months)
    counts = incremental.read_counts(spark, f"{scratch}/labels")
    got = incremental.label_table(counts).toPandas()
    assert compare_frames(got, duckdb_rows(tables_dir, incremental.INCREMENTAL_LABEL_MERGE_SQL)) is None
    assert counts.agg(F.sum("rows")).first()[0] == perf.count()


@pytest.mark.parametrize("files_per_batch", [1, 7])
def test_alerts_are_the_same_for_any_batches_and_restarts(spark, data_root, scratch, files_per_batch):
    tables_dir = f"{data_root}/sf0.001"
    perf = tables.performance(spark, tables_dir)
    months = _delivery_months(perf)
    for part in (months[:20], months[20:50], months[50:]):
        _land(spark, perf, f"{scratch}/landing", part)
        stream = jobs.read_performance_stream(spark, f"{scratch}/landing", files_per_batch)
        jobs.alert_stream(stream, f"{scratch}/alerts", f"{scratch}/checkpoint")
    got = spark.read.schema(ALERTS).parquet(f"{scratch}/alerts").toPandas()
    assert compare_frames(got, duckdb_rows(tables_dir, jobs.STREAMING_DEFAULT_ALERTS_SQL)) is None


class _State:
    """The state of a group of loans, as Spark hands it over."""

    exists = hasTimedOut = False
    now, timer = 0, None

    def update(self, values):
        self.get, self.exists = values, True

    def setTimeoutTimestamp(self, at):
        self.timer = at

    def getCurrentWatermarkMs(self):
        return self.now


def test_one_call_watches_all_loans_of_a_group():
    day = 24 * 3600 * 10**6
    names = ["loan_sequence_number", "micros", "closed", "defaulted"]
    rows = [("A", 10, False, False), ("B", 10, False, True), ("B", 110, True, False), (None, 50, False, True), ("C", 100, False, False)]
    rows = pd.DataFrame([(k, at * day, c, d) for k, at, c, d in rows], columns=names)
    alerts = lambda state, chunks: sorted((k, a, at) for out in _watch((0,), iter(chunks), state) for k, a, at in out.itertuples(index=False))
    at = lambda days: pd.Timestamp(days * day, unit="us")
    state = _State()
    assert alerts(state, [rows[:2], rows[2:]]) == [("B", "default", at(10)), ("B", "silent", at(100))]
    assert state.timer == 100 * day // 1000
    state.hasTimedOut, state.now = True, 110 * day // 1000
    assert alerts(state, []) == [("A", "silent", at(100))]
    assert state.timer == 190 * day // 1000
