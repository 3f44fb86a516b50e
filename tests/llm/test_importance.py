"""Importance resampling against a plain computation. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from loanrisk.llm import importance
from loanrisk.llm.importance import resample
from loanrisk.llm.jobs import importance_sample


def _features(text, max_words):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    grams = [" ".join(words[i : i + w]) for w in range(1, max_words + 1) for i in range(len(words) - w + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def _expected(docs, target, percent, min_words, max_words):
    read = [(doc_id, *_features(text, max_words)) for doc_id, text in docs]
    s = Counter(b for _, _, grams in read for b in grams)
    t = Counter(b for text in target for b in _features(text, max_words)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, n_words, grams in read:
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in grams
        )
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(grams), weight, weight + noise, n_words))
    drawn = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {}
    for rank, row in enumerate(drawn[: percent * len(drawn) // 100], 1):
        ranks.setdefault(row, []).append(rank)
    return sorted(((*r[:4], ranks[r].pop() if ranks.get(r) else None, r[4]) for r in rows), key=str)


def _texts(rng, n):
    words = ["Alpha", "beta", "GAMMA9", "naïve", "日本語", "x", "long" * 40, "don't", "end."]
    return [" ".join(rng.choice(words) + str(rng.randrange(20)) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("max_words, percent", [(1, 10), (2, 50), (3, 100)])
def test_draw_equals_plain_computation(spark, max_words, percent):
    rng = random.Random(max_words)
    texts = _texts(rng, 400)
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (3, texts[5]), (None, texts[7]), (900, None), (901, ""), (902, "w " * 40_000)]
    target = [*_texts(rng, 5), None]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, weight string")
    got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, max_words)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, target, percent, 20, max_words)


def test_bracket_widens_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(importance, "MARGIN", 1e-9)
    monkeypatch.setattr(importance, "SKETCH_ACCURACY", 2)
    rows = spark.range(1000).selectExpr("id * id AS score")
    for k in (1, 100, 999, 1000):
        low, high, above = importance._bracket(rows, 1000, k)
        assert low <= (1000 - k) ** 2 <= high and above == sum(i * i > high for i in range(1000))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs).count() == 0
    short = spark.createDataFrame([(1, "few words")], "doc_id long, text string")
    assert [tuple(r)[:2] + (r["rank"],) for r in resample(short, docs).collect()] == [(1, 3, None)]


def test_job_over_the_stored_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, importance_sample(spark, sf001).collect()), key=str) == _expected(docs, target, 10, 20, 1)
