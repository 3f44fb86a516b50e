"""Hard negatives against a full comparison. All vectors are made up."""

import numpy as np
import pytest

from loanrisk.llm.hard_negatives import hard_negatives
from loanrisk.llm.jobs import mined_negatives

COLUMNS = "vec_id long, label int, embedding array<double>, score string, shard int"


def _expected(ids, labels, vectors, anchors):
    rows = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            for rank, n in enumerate(fits[:3], 1):
                rows.add((ids[a], ids[p], rank, ids[n], scores[p], scores[n]))
    return rows


@pytest.mark.parametrize("spread", [1, 40])
def test_negatives_equal_a_full_comparison(spark, spread):
    rng = np.random.default_rng(spread)
    n = 3000
    vectors = rng.integers(-9, 10, (n, 6)) * rng.integers(1, spread + 1, (n, 1)).astype(float)
    vectors[200:900] = vectors[200]
    vectors[900:910] = 0
    labels = np.where(rng.random(n) < 0.4, 0, rng.integers(0, 9, n))
    labels[50] = 77
    rows = [(i, int(labels[i]), vectors[i].tolist(), "x", 1) for i in range(n)]
    odd = [(5000, 1, None, "x", 1), (5050, None, [1.0] * 6, "x", 1), (None, 1, [1.0] * 6, "x", 1), (5100, 1, [float("nan")] * 6, "x", 1)]
    odd += [(5150, 1, [1.0, None], "x", 1), (5200, 1, [], "x", 1), rows[100], (100, int(labels[100]) + 1, [0.0] * 6, "x", 1)]
    table = spark.createDataFrame(rows + odd, COLUMNS)
    got = hard_negatives(table, table.where("vec_id % 50 = 0"))
    assert {tuple(r) for r in got.collect()} == _expected(np.arange(n), labels, vectors, range(0, n, 50))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], COLUMNS)
    assert hard_negatives(table, table).count() == 0


def test_job_over_the_stored_vectors(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    ids = np.array([r["vec_id"] for r in rows])
    labels = np.array([(r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"] for r in rows])
    vectors = np.floor(256 * np.array([r["embedding"] for r in rows], float))
    found = mined_negatives(spark, sf001)
    assert {tuple(r) for r in found.collect()} == _expected(ids, labels, vectors, range(0, int(ids.max()) + 1, 50))
