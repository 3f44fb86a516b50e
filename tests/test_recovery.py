"""Upsert tables keep every recorded row through stops and late deliveries."""

from loanrisk.plans import incremental
from loanrisk.streaming import jobs


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "loan_sequence_number string, rows long, flagged_rows long, last_delivered_at timestamp")


def test_an_empty_commit_file_loses_nothing_and_its_batch_is_applied_again(spark, scratch):
    table = incremental.label_state_table(spark, scratch)
    assert table.commit("202001", _rows(spark, ("A", 1, 0, None)))
    open(f"{scratch}/commits/000000000001-202002", "w").close()  # made up: what a stopped run might leave
    assert [r["loan_sequence_number"] for r in table.read().collect()] == ["A"]
    assert not table.is_committed("202002")
    assert table.commit("202002", _rows(spark, ("B", 2, 1, None)))
    assert {r["loan_sequence_number"] for r in table.read().collect()} == {"A", "B"}


def test_deliveries_recorded_out_of_order_all_appear(spark, scratch):
    table = incremental.label_state_table(spark, scratch)
    for month in ("202001", "202003", "202002"):
        assert table.commit(month, _rows(spark, (month, 1, 0, None)))
        assert not table.commit(month, _rows(spark, (month, 1, 0, None)))
    assert table.commit_ids() == ["202001", "202003", "202002"]
    assert {r["loan_sequence_number"] for r in table.read().collect()} == {"202001", "202002", "202003"}


def test_a_repeated_stream_job_resumes_its_table(spark, sf001):
    first = {tuple(r) for r in jobs.streaming_monthly_default_counts(spark, sf001).collect()}
    assert {tuple(r) for r in jobs.streaming_monthly_default_counts(spark, sf001).collect()} == first
