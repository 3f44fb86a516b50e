"""Properties of the feature and label operators on generated inputs."""

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.operators import labels, origination
from loanrisk.sources import tables

UNITS = st.sampled_from([None, "1", "2", "99", "999"])
OCC = st.sampled_from([None, "P", "I", "S", "9"])
MI = st.sampled_from([None, 0.0, 12.0, 35.0, 999.0])
TERM = st.sampled_from([None, 180, 360])
MSA = st.sampled_from([None, 10180.0, 49740.0])

ROW = st.tuples(UNITS, OCC, MI, TERM, MSA, st.integers(300, 850), st.integers(1, 9))


def _frame(spark, rows):
    records = []
    for i, (units, occ, mi, term, msa, score, k) in enumerate(rows):
        rec = {name: None for name in schema.ORIGINATION_COLUMNS}
        # Made-up loans: only the fields the properties look at are filled.
        rec.update(
            credit_score=score, number_of_units=units, occupancy_status=occ, mi_pct=mi,
            original_loan_term=term, msa=msa, original_upb=1000 * k, loan_sequence_number=f"K{i}",
            original_interest_rate=4.0 + k / 8, cltv=80.0, dti=30.0, ltv=80.0,
        )
        records.append(tuple(rec[name] for name in schema.ORIGINATION_COLUMNS))
    return spark.createDataFrame(records, schema.ORIGINATION_SCHEMA)


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=2, max_size=12))
def test_feature_properties(spark, rows):
    assume(any(r[4] is not None for r in rows))
    df = _frame(spark, rows)
    stats = origination.fit_feature_stats(df)
    feats = origination.transform(df, stats).collect()
    assert len(feats) == len(rows)
    for r in feats:
        for column in schema.CATEGORICAL_COLUMNS:
            assert sum(v for k, v in r["indicators"].items() if k.startswith(column + "_")) == 1
        assert 0.0 <= r["mi_pct"] <= 1.0 and 0.0 <= r["original_loan_term"] <= 1.0
    for column in schema.STANDARDIZED_COLUMNS:
        values = [r[column] for r in feats]
        mean = sum(values) / len(values)
        var = sum((v - mean) ** 2 for v in values) / len(values)
        assert abs(mean) < 1e-9
        assert abs(var - 1.0) < 1e-9 or all(v == 0.0 for v in values)


def test_all_null_column_has_no_mean(spark):
    df = _frame(spark, [("1", "P", 0.0, 360, None, 700, 1), ("2", "S", 1.0, 180, None, 710, 2)])
    with pytest.raises(ValueError, match="msa"):
        origination.fit_feature_stats(df)


def test_labels_do_not_depend_on_partitioning(spark, sf001):
    perf = tables.performance(spark, sf001)
    a = labels.loan_labels(perf)
    b = labels.loan_labels(perf.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
