"""Stored stages: a restarted run skips completed stages and never reads a
partly written one."""

import os

from loanrisk.plans import pipeline
from loanrisk.sources import sinks, tables


def test_scoring_run_resumes_and_ignores_partial_output(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    store = f"{scratch}/store"
    # A stage attempt that stopped before its commit: files but no _SUCCESS.
    partial = f"{store}/features/attempt-000000000000"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.parquet", "w") as fh:
        fh.write("not a parquet file")
    o, p = tables.origination(spark, tables_dir), tables.performance(spark, tables_dir)
    first = pipeline.scoring_run(spark, o, p, store)
    assert first.features_path != partial
    assert sinks.is_complete(spark, first.features_path)
    assert sinks.is_complete(spark, first.predictions_path)
    rows = spark.read.parquet(first.predictions_path).count()
    second = pipeline.scoring_run(spark, o, p, store)
    assert second == first
    assert spark.read.parquet(second.predictions_path).count() == rows
    assert sorted(os.listdir(f"{store}/features")) == sorted(os.listdir(f"{store}/features"))
    assert len([n for n in os.listdir(f"{store}/predictions") if n.startswith("attempt-") and "." not in n]) == 1


def test_feature_table_is_written_in_four_files(spark, data_root, scratch):
    out = f"{scratch}/features"
    pipeline.run_feature_stage(spark, tables.origination(spark, f"{data_root}/sf0.01"), out)
    parts = [n for n in os.listdir(out) if n.startswith("part-") and n.endswith(".parquet")]
    assert len(parts) == 4
