"""The n-gram similarity join against an all-pairs comparison. All texts are made up."""

import random
import re

import numpy as np
import pytest

from loanrisk.llm import ngram_join
from loanrisk.llm.jobs import similar_texts
from loanrisk.llm.ngram_join import PrefixTree, segment_keys, similar_documents
from loanrisk.llm.words import mix


def _grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def _expected(docs, percent):
    """doc_id, set size and smallest doc_id reachable, by comparing all distinct sets."""
    sets = {}
    for doc_id, text in docs:
        sets.setdefault(_grams(text), []).append(doc_id)
    classes = [s for s in sets if s]
    holders = {}
    for i, s in enumerate(classes):
        for gram in s:
            holders.setdefault(gram, []).append(i)
    root = list(range(len(classes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(classes):
        common = {}
        for gram in s:
            for j in holders[gram]:
                common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if 100 * n >= percent * (len(s) + len(classes[j]) - n):
                root[find(i)] = find(j)
    low = {}
    for i, s in enumerate(classes):
        known = [d for d in sets[s] if d is not None] + low.get(find(i), [])
        low[find(i)] = [min(known)] if known else []
    name = {s: (low[find(i)] or [None])[0] for i, s in enumerate(classes)}
    return sorted(((d, len(_grams(t)), name.get(_grams(t), d)) for d, t in docs), key=str)


def _text(rng, n):
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n))


def _edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(999)}"
    return " ".join(words)


def _found(spark, docs, percent=90):
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, key int, component string")
    return sorted(map(tuple, similar_documents(table, 3, percent).collect()), key=str)


@pytest.mark.parametrize("block, percent", [(512, 90), (7, 90), (7, 70)])
def test_groups_equal_all_pairs_comparison(spark, monkeypatch, block, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rng = random.Random(block + percent)
    texts = [None, "", " \t", "one", "ONE", "one two", "one two three", _text(rng, 6000)]
    texts.append(texts[-1] + " more")
    for n in (8, 15, 40, 150, 400):
        base = _text(rng, n)
        texts += [_edited(rng, base, rng.randrange(n // 12 + 2)) for _ in range(30)] + [base.upper(), base]
    for _ in range(60):
        texts.append(_edited(rng, rng.choice(texts[-150:]), 2))
    docs = [*enumerate(texts), (4, texts[30]), (4, texts[30]), (None, texts[31]), (None, _text(rng, 9))]
    assert _found(spark, docs, percent) == _expected(docs, percent)


def test_linked_sets_share_a_segment():
    rng = np.random.default_rng(5)
    for size in [*range(1, 60), 200, 999]:
        a = mix(rng.integers(0, 1 << 60, size).astype(np.uint64))
        for _ in range(40):
            kept = a[: rng.integers(max(1, int(0.9 * size)), size + 1)]
            b = np.concatenate([kept, mix(rng.integers(0, 1 << 60, size // 10 + 1).astype(np.uint64))])
            b = b[: rng.integers(len(kept), len(b) + 1)]
            common = len(kept)
            if common < max(len(a), len(b)) and 100 * common >= 90 * (len(a) + len(b) - common):
                assert np.intersect1d(segment_keys(a, 90), segment_keys(b, 90)).size


def test_tree_finds_every_group_of_links():
    rng = np.random.default_rng(6)
    for _ in range(200):
        sets = [np.flatnonzero(rng.random(14) < 0.7).astype(np.uint64) for _ in range(12)]
        sets = [s if len(s) else np.zeros(1, np.uint64) for s in sets]
        root = np.arange(12)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                common = len(np.intersect1d(a, b))
                if 100 * common >= 80 * (len(a) + len(b) - common):
                    root[root == root[j]] = root[i]
        got = np.arange(12)
        for a, b in PrefixTree(sets, np.arange(12), 80).merges():
            got[got == got[b]] = got[a]
        assert [set(np.flatnonzero(got == g)) for g in got] == [set(np.flatnonzero(root == r)) for r in root]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_over_the_stored_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_texts(spark, sf001).collect()), key=str) == _expected(docs, 90)
