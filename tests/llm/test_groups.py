"""Near-duplicates, leaks, repeated lines and neighbours against brute force. All texts are made up."""

import random
import re

import numpy as np
import pytest

from loanrisk.llm.decontamination import leaked_items
from loanrisk.llm.line_dedup import delete_repeated_lines
from loanrisk.llm.near_dedup import BAND_ROWS, bands_for, near_duplicate_groups
from loanrisk.llm.nearest_neighbours import nearest_neighbours
from loanrisk.llm.storage import labelled
from loanrisk.operators.components import connected_components

DOCS = "doc_id long, text string, id string, left string"


def _text(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(30)) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def _edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 60)]
    star = [(100, i) for i in range(101, 140)]
    found = connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 10 if i < 100 else 100 for i in [*range(10, 61), *range(100, 140)]}


def test_near_duplicates_equal_all_pairs_comparison(spark):
    rng = random.Random(1)
    base = _text(rng, 120)
    texts = [None, "", "  ", "one", "ONE", "one two", base, base.upper(), _text(rng, 3000)]
    texts += [_edited(rng, base, rng.randrange(1, 9)) for _ in range(60)] + [_text(rng, 80) for _ in range(20)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(_docs(spark, texts), 3, 85).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_the_threshold_are_compared(percent):
    no_band_agrees = (1 - (percent / 100) ** BAND_ROWS) ** bands_for(percent)
    assert 1 - (1 - no_band_agrees) ** 2 <= 1e-6


def test_items_of_few_words_are_found(spark):
    items = spark.createDataFrame(enumerate(["Blue whale", "四十二です", "one two three four", "...", "whale"]), "item_id long, text string")
    texts = ["the blue, whale sings a long song", "whale blue", "答え：四十二です。", "One two three four", "one two three five four", "blue"]
    got = leaked_items(_docs(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (0, 4), (1, 4), (2, 1), (3, 2)]
    assert all(r["n_item"] == r["n_shared"] == 1 for r in got)


def test_short_items_are_found_in_long_documents(spark):
    rng = random.Random(2)
    items = [_text(rng, n) for n in (5, 12, 40, 300)] + ["too short", None, ""]
    noise = _text(rng, 4000)
    texts = [noise, None, "", items[0], f"{noise} {items[1].upper()}, {noise}", noise + " " + _edited(rng, items[3], 3), _edited(rng, items[1], 6)]
    texts += [f"{items[2]}\n{items[3]}"]
    table = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    got = leaked_items(_docs(spark, texts), table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(3, 0), (4, 1), (5, 3), (7, 2), (7, 3)]
    assert all(r["containment"] == r["n_shared"] / r["n_item"] >= 0.8 for r in got)


def test_later_copies_of_long_line_runs_go(spark):
    rng = random.Random(3)
    lines = [_text(rng, 9) for _ in range(12)]
    run, short = "\n".join(lines[:8]), "\n".join(lines[8:10])
    texts = [f"start\n{run}\nend", f"{short}\n{run}\n\nnew", None, "", short, f"{run}\n{run}", "a\nb"]
    got = {r["doc_id"]: (r["n_deleted"], r["text"]) for r in delete_repeated_lines(_docs(spark, texts)).collect()}
    assert got == {0: (0, texts[0]), 1: (8, f"{short}\n\nnew"), 2: (0, None), 3: (0, ""), 4: (0, short), 5: (16, ""), 6: (0, "a\nb")}


def test_line_runs_with_gaps_repeated_rows_and_repeated_ids(spark):
    rng = random.Random(5)
    lines = [_text(rng, 9) for _ in range(8)]
    run, gap = "\n".join(lines), "\n".join([*lines[:4], "only here", *lines[4:]])
    rows = [(1, run), (2, gap), (3, run), (3, run), (3, "other\n" + run), (None, run), (4, "x\ny")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in delete_repeated_lines(table).select("doc_id", "n_deleted", "text").collect()]
    want = [(1, 0, run), (2, 0, gap), (3, 8, ""), (3, 8, ""), (3, 8, "other"), (None, 0, run), (4, 0, "x\ny")]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_short_last_line_of_a_repeated_run_goes(spark):
    rng = random.Random(6)
    run = f"{_text(rng, 60)}\n{_text(rng, 3)}"
    got = {r["doc_id"]: r["text"] for r in delete_repeated_lines(_docs(spark, [run, f"new\n{run}\nend"])).collect()}
    assert got == {0: run, 1: "new\nend"}


def test_line_runs_of_unequal_lines_equal_brute_force(spark):
    rng = random.Random(7)
    lines = [_text(rng, n) for n in (1, 1, 2, 3, 5, 8, 11, 14)]
    texts = [[rng.choice(lines) for _ in range(rng.randrange(1, 25))] for _ in range(40)]
    seen, gone = set(), {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                run = tuple(text[a:b])
                if len(" ".join(run).split(" ")) >= 12:
                    gone[i] |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
    docs = _docs(spark, ["\n".join(text) for text in texts])
    got = {r["doc_id"]: r["text"] for r in delete_repeated_lines(docs, 12).collect()}
    assert got == {i: "\n".join(x for n, x in enumerate(text) if n not in gone[i]) for i, text in enumerate(texts)}


@pytest.mark.parametrize("copies", [0, 700])
def test_neighbours_equal_a_full_scan(spark, copies):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8))
    vectors[:copies] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5100, [0.0] * 8, "x"), (5200, [float("nan")] * 8, "x"), (5300, [1.0, None], "x"), (5400, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 900, 100):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        far[q] = np.inf
        assert got.pop(q) == np.lexsort((np.arange(900), far))[:10].tolist()
    assert not got


def test_repeated_rows_give_different_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    table = spark.createDataFrame(rows + rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(i, i) for i in range(1, 11)]


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (near_duplicate_groups(docs), leaked_items(docs, items), delete_repeated_lines(docs), nearest_neighbours(vectors, vectors)):
        assert result.count() == 0


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_labelled_equals_a_join(spark, words):
    rng = random.Random(8)
    docs = _docs(spark, ["text %d" % i for i in range(300)]).select("doc_id", "text")
    docs = docs.union(docs.where("doc_id < 3")).union(spark.createDataFrame([(None, "no id")], docs.schema))
    labels = [(i, rng.randrange(2)) for i in range(0, 400, 2)] + [(4, 1), (6, 0), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = labelled(docs, labels, words)
    assert sorted(found.collect()) == sorted(docs.join(labels, "doc_id").collect())
