"""The report suite built from the stored loan-month table gives the same rows
as each report computed from the raw monthly feed."""

from loanrisk.plans import history_jobs, reports
from loanrisk.testing import compare_frames, duckdb_rows


def test_report_suite_matches_single_reports(spark, odd, scratch):
    paths = reports.run_portfolio_reports(spark, odd, scratch)
    for name, path in paths.items():
        expected = duckdb_rows(odd, getattr(history_jobs, f"{name.upper()}_SQL"))
        assert compare_frames(spark.read.parquet(path).toPandas(), expected) is None, name
