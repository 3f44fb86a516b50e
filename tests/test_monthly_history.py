"""The typed monthly history and the early-warning rows on small rows made up for the tests."""

from datetime import datetime

from loanrisk import schema
from loanrisk.plans.monthly_history import current_history, rejected_rows


def _rows(spark, rows):
    """Monthly rows from dicts; fields that are not given are null."""
    rows = [{"delivered_at": datetime(2020, 1, 1), **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.PERFORMANCE_COLUMNS) for r in rows], schema.PERFORMANCE_SCHEMA)


def _month(key, period, status="0", **more):
    return {"loan_sequence_number": key, "monthly_reporting_period": period, "current_loan_delinquency_status": status, **more}


def test_history_keeps_the_latest_readable_row_and_loads_twice_without_change(spark):
    later = {"delivered_at": datetime(2020, 2, 1)}
    rows = _rows(
        spark,
        [
            _month("a", "201901", "R", loan_age="1", estimated_ltv="80"),
            _month("a", "201901", "2", loan_age=None, **later),
            _month("a", "201901", "5", loan_age="x", delivered_at=datetime(2020, 3, 1)),
            _month("b", "201913"),
            _month(None, "201901"),
            _month("c", "201901", loan_age="99999999999"),
        ],
    )
    history = current_history(rows)
    (row,) = history.collect()
    assert (row["monthly_reporting_period"], row["current_loan_delinquency_status"]) == (201901, 2)
    assert (row["loan_age"], row["estimated_ltv"], row["zero_balance_code"]) == (None, None, "")
    assert current_history(rows, history).collect() == [row]
    reasons = sorted(r["reason"] for r in rejected_rows(rows).collect())
    assert reasons == ["no loan key", "unreadable loan_age", "unreadable loan_age", "unreadable monthly_reporting_period"]
