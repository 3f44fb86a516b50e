"""Jobs work when columns they do not need are empty, or no row is kept."""

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import history, segments
from loanrisk.operators import labels as label_ops
from loanrisk.plans import feature_jobs
from loanrisk.plans.segment_jobs import DEFAULT_RATE_BY_STATE_SQL
from loanrisk.sources import tables
from loanrisk.testing import duckdb_rows

JOBS = [
    "category_vocabulary", "min_max_stats", "one_hot_encode", "min_max_scale", "clean_loan_purpose", "impute_dti",
    "standard_scale", "standardization_stats",
]


@pytest.mark.parametrize("job", JOBS)
def test_an_empty_column_or_table_is_no_error(spark, sf001, scratch, job):
    origination = tables.origination(spark, sf001)
    origination.withColumn("msa", F.lit(None).cast("double")).write.parquet(f"{scratch}/a/origination.parquet")
    expected = getattr(feature_jobs, job)(spark, sf001)
    actual = getattr(feature_jobs, job)(spark, f"{scratch}/a")
    if job == "standardization_stats":
        expected = expected.where("column_name <> 'msa'")
    assert actual.count() == expected.count() > 0
    origination.withColumn("credit_score", F.lit(9999)).write.parquet(f"{scratch}/b/origination.parquet")
    assert getattr(feature_jobs, job)(spark, f"{scratch}/b").count() == 0


def test_a_loan_without_default_is_never_counted_as_defaulted(spark):
    # Made up for the test: loan A defaults two months after its first payment, B never.
    months = [("A", "202001", "0"), ("A", "202003", "3"), ("B", "202001", "0"), ("B", "202003", "1")]
    performance = spark.createDataFrame(
        months, "loan_sequence_number string, monthly_reporting_period string, current_loan_delinquency_status string"
    ).withColumn("zero_balance_code", F.lit(None).cast("string"))
    origination = spark.createDataFrame([("A", 202001), ("B", 202001)], "loan_sequence_number string, first_payment_date int")
    curve = history.vintage_default_curve(performance, origination).orderBy("age").collect()
    assert [(r["age"], r["cohort_loans"], r["defaulted"]) for r in curve] == [(0, 2, 0), (1, 2, 0), (2, 2, 1)]


def test_sampled_shares_report_exactly_the_large_states(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    exact = duckdb_rows(tables_dir, DEFAULT_RATE_BY_STATE_SQL).set_index("property_state")
    exact = exact[exact["loans"] >= 300]
    got = segments.approx_default_share_by_state(
        tables.origination(spark, tables_dir), tables.performance(spark, tables_dir), label_ops.loan_labels, min_loans=300
    ).toPandas().set_index("property_state")
    assert set(got.index) == set(exact.index) and (got["sampled_loans"] < exact["loans"].loc[got.index]).all()
    assert (got["approx_default_share"] - exact["default_share"].loc[got.index]).abs().max() < 0.02
