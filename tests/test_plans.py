"""Physical plan checks: no Python evaluation, pruned scans, pushed filters and
a single shuffle for label derivation."""

import pytest

from loanrisk.plans import audit_jobs, feature_jobs, history_jobs, incremental, label_jobs, model_jobs, monthly_history
from loanrisk.operators import labels, origination, outcomes, point_in_time
from loanrisk.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_derivation_is_native_with_one_shuffle(spark, sf001):
    plan = _plan(labels.loan_labels(tables.performance(spark, sf001)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan or "partial_sum" in plan


def test_label_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(label_jobs.loan_default_rate(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    schema = scan.split("ReadSchema:")[1]
    assert "loan_sequence_number" in schema and "zero_balance_code" in schema
    assert "delivered_at" not in schema and "current_actual_upb" not in schema


def test_score_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(feature_jobs.filter_credit_score(spark, sf001))
    assert "PushedFilters: [IsNotNull(credit_score), Not(EqualTo(credit_score,9999))]" in plan


def test_segment_join_uses_no_python(spark, sf001):
    from loanrisk.plans import segment_jobs

    plan = _plan(segment_jobs.default_rate_by_state(spark, sf001))
    assert "Python" not in plan


@pytest.mark.parametrize("job", ["join_features_labels", "assemble_training_set"])
def test_training_rows_are_joined_without_copying_a_side_to_every_machine(spark, sf001, job):
    assert "Broadcast" not in _plan(getattr(model_jobs, job)(spark, sf001))


def test_loan_rows_are_joined_with_records_without_copying_a_side_to_every_machine(spark, sf001):
    scored = point_in_time.scored_loans(tables.performance(spark, sf001))
    joined = origination.with_loan_rows(tables.origination(spark, sf001), scored)
    assert "Broadcast" not in _plan(joined)


def test_loans_are_joined_before_they_are_encoded(spark, sf001):
    plan = _plan(model_jobs.join_features_labels(spark, sf001))
    assert plan.index("AS indicators") < plan.index("Join")


@pytest.mark.parametrize(
    "job",
    [
        history_jobs.current_loan_status,
        history_jobs.loan_balance_paydown,
        history_jobs.delinquency_roll_rates,
        history_jobs.monthly_delinquency_mix,
        history_jobs.monthly_prepayment_rate,
        history_jobs.loss_severity_by_vintage,
        audit_jobs.orphan_performance_loans,
        audit_jobs.most_reported_loans,
        audit_jobs.performance_repeated_rows,
    ],
)
def test_monthly_rows_are_dealt_to_tasks_before_they_are_grouped(spark, sf001, job):
    assert "REPARTITION_BY_COL" in _plan(job(spark, sf001))


def test_stored_histories_and_counts_deal_monthly_rows_before_they_are_grouped(spark, sf001):
    performance = tables.performance(spark, sf001)
    for grouped in (
        monthly_history.current_history(performance),
        incremental.delivery_counts(performance),
        outcomes.outcome_times(performance),
        outcomes.delinquency_histories(performance),
    ):
        assert "REPARTITION_BY_COL" in _plan(grouped)


def test_losses_are_joined_with_loans_without_copying_a_side_to_every_machine(spark, sf001):
    assert "Broadcast" not in _plan(history_jobs.loss_severity_by_vintage(spark, sf001))


def test_repeated_rows_hold_at_most_two_tables_of_groups_in_a_task(spark, sf001):
    stages = _plan(audit_jobs.performance_repeated_rows(spark, sf001)).split("Exchange")
    assert max(stage.count("HashAggregate") for stage in stages) == 2
