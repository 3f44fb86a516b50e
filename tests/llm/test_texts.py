"""Models, extraction, mixing and token files on small made-up texts."""

import os
import random
import time
import tracemalloc
import weakref
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import identify_languages
from loanrisk.llm import token_files, toxicity
from loanrisk.llm.html_text import extract_text, main_text
from loanrisk.llm.language_id import _gram_buckets, fit_languages, predict_languages
from loanrisk.llm.mixing import draw_shards, mix_sources, mixed_texts, numbered, permute, shard_texts, taken_words, targets
from loanrisk.llm.quality import fit_quality, score_quality
from loanrisk.llm.token_files import Encoder, from_planes, read_token_digests, to_planes, write_tokens
from loanrisk.llm.toxicity import fit_toxicity, score_toxicity


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 5))) for _ in range(n))


def test_languages_are_told_apart_by_their_letters(spark):
    rng = random.Random(1)
    rows = [(i, _words(rng, 30, "abcde" if i % 2 else "éèçàu"), "xy"[i % 2]) for i in range(60)]
    rows += [(100, None, "x"), (101, "", "y"), (102, "12 + 3", None), (103, _words(rng, 5000, "abcde"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, fit_languages(docs)).collect()}
    assert all(got[i][0] == "xy"[i % 2] and got[i][1] > 0.9 for i in range(60))
    assert [got[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3 and got[103][0] == "y"
    nothing = fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(spark, docs, "").collect()] == [(1, "some words", "und")]


def test_other_columns_may_have_any_name(spark):
    fields = ["score", "lang_pred", "known", "column 1"]
    rows = [(i, _words(random.Random(i), 30, "abcde" if i % 2 else "éèçàu"), "xy"[i % 2], *fields) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *fields])
    got = identify_languages(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == rows


def test_toxic_words_are_learned_and_found_in_long_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = _words(rng, 60).split(" ")
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["nastyword", "vileword"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(1000, None, 0), (1001, "", None), (1002, _words(rng, 3000) + " vileword " + _words(rng, 3000), None), (1003, _words(rng, 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs, fit_toxicity(docs)).collect()}
    assert np.mean([(score[i] >= 0.5) == (i % 4 == 0) for i in range(400)]) > 0.97
    assert score[1002] > 0.5 > score[1003] and score[1000] == score[1001] < 0.5


@pytest.mark.parametrize("block_words", [3, 2_000_000])
def test_every_word_has_its_own_toxicity(spark, monkeypatch, block_words):
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", block_words)
    rng = random.Random(6)
    rows = [(i, _words(rng, 60) + " nastyword" * (i % 4 == 0) + " " + _words(rng, 9), int(i % 4 == 0)) for i in range(400)]
    # The first 20 bits of these words' hashes are those of "nastyword".
    alike = ["pkdjg", "nznnj", "yqkmu", "osgpw", "bsinz", "mjnqz"]
    rows += [(1000 + i, f"{_words(rng, 20)} {word} {_words(rng, 20)}", None) for i, word in enumerate([*alike, "nastyword"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs)
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert [score[1000 + i] > 0.5 for i in range(7)] == [False] * 6 + [True]
    assert (len(model.blocks) > 1) == (block_words == 3)


def test_quality_follows_the_look_of_a_text(spark):
    rng = random.Random(3)
    rows = [(i, _words(rng, 50) if i % 3 else _words(rng, 50).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    rows += [(1000, None, None), (1001, "", None), (1002, _words(rng, 20000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    score = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, docs)).collect()}
    assert all((score[i] > 0.5) == (i % 3 > 0) for i in range(300))
    assert score[1000] == score[1001] and all(0 <= s <= 1 for s in score.values())


@pytest.mark.parametrize("wrapped", [True, False])
def test_article_text_without_furniture(wrapped):
    article = "<h1>A title</h1><p>First &amp; long\n paragraph " + "of text " * 20 + "</p><div class='ad'>Buy</div><p>Last&nbsp;one.</p>"
    article = f"<article>{article}</article>" if wrapped else f"<div>{article}</div>"
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><!-- <p>no</p> --><nav><a href="/">Menu</a></nav>
    {article}<div id="comments"><p>{'I disagree. ' * 30}</p></div><form>Name <input></form><footer>&copy; us</footer><script>"</p>"</script>"""
    assert main_text(page) == "A title First & long paragraph " + " ".join(["of text"] * 20) + " Last one."
    assert main_text("") == "" and main_text("<p>short") == "short"


PROSE = "A sentence of the article that goes on for a while, with all its clauses. " * 4


@pytest.mark.parametrize(
    "page, text",
    [
        # A wrapper named after its sidebar holds the article.
        ("<div class='content has-sidebar'><article><p>One.</p></article><div class=sidebar>Two</div></div>", "One."),
        ("<form id=page><div><h1>Title</h1><p>{0}</p></div></form><p><a href=x>Menu</a></p>", "Title {0}"),
        # Short lines before and after the dense text belong to it, also behind adverts.
        (
            "<ul><li><a href=x>Home</a></ul><div><h2>Title</h2><p>By A. B.<p>May 1<p><a href=y>Go</a><p>{0}"
            "<div class=ad>Buy</div><div class=ad>Buy</div><div class=ad>Buy</div><p>End.</div><div><div>Imprint</div></div>",
            "Title By A. B. May 1 Go {0} End.",
        ),
        # Icons and pictures stand within a line; rows, cells and breaks end it.
        ("<p>w<svg><path d='x'/></svg>or<img src=x>d<script>1</script>s<br>next", "words next"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        # Text outside a short article counts only if there is far more of it.
        ("<article>Teaser</article><div><p>{0}{0}{0}</div>", "Teaser {0}{0}{0}"),
        ("<div>We store data on your machine.</div><article><h1>T</h1><p>{0}</article><div>All rights reserved.</div>", "T {0}"),
        # Readers' comments are articles of their own at times.
        ("<main><h1>T</h1><p>Text.</main><section id=comments><article><p>{0}</article></section>", "T Text."),
        # An advert without an end tag ends where the next paragraph starts.
        ("<article><p class=ad>Buy<p>a &lt; b <b>bold <i>both</b> rest</i></article>", "a < b bold both rest"),
        ("<!-- no --><a href=x>Only</a> <a href=y>links</a><p title='a > b'></p>", "Only links"),
        ("text <b and the end", "text"),
    ],
)
def test_main_text_of_odd_pages(page, text):
    assert main_text(page.format(PROSE)) == " ".join(text.format(PROSE).split())


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<!--", "<script>", "<", "</b>", "= "])
def test_broken_pages_take_no_longer_than_others(part):
    start = time.process_time()
    main_text("<p>x" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 1


def test_pages_without_text_and_clashing_columns(spark):
    rows = [(1, None, None, "a"), (2, "u", "", "b"), (2, "u", "<p>x &amp; y", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in extract_text(pages).collect()]
    assert got == [(1, None, "", 0), (2, "u", "", 0), (2, "u", "x & y", 5)]
    assert extract_text(pages.limit(0)).collect() == []


def test_targets_and_permutations():
    assert targets([100, 100, 100]) == [200.0, 500 / 3, 250 / 3]
    assert targets([0, 10]) == [0.0, 15.0] and targets([]) == []
    for size in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(size), size, 7)) == list(range(size))
    assert np.sum(list(draw_shards([500, 30, 0], 100, 1)), 0).tolist() == [500, 30, 0]


def test_mix_takes_the_targets_and_its_texts(spark):
    rng = random.Random(4)
    rows = [(i, _words(rng, rng.randrange(1, 400)), rng.choice(["a", "a", "a", "b", None]), "x") for i in range(300)]
    rows += [(900, None, "a", "x"), (901, " \n", "c", "x")]
    docs = numbered(spark.createDataFrame(rows, "doc_id long, text string, source string, size string"))
    mixture = mix_sources(docs, block_words=32, shard_blocks=500)
    taken = {r["doc_id"]: r for r in taken_words(mixture).collect()}
    assert len(taken) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in taken.values())
    for source in ("a", "b", None):
        own = [taken[r[0]] for r in rows if r[2] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    texts = {r["doc_id"]: r["text"] for r in mixed_texts(docs, mixture).collect()}
    assert {i: len(t.split()) for i, t in texts.items()} == {i: r["taken"] for i, r in taken.items() if r["taken"]}


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    rng = random.Random(7)
    rows = [(i % 5 if i % 3 else None, _words(rng, 10 * (i % 4)), "ab"[i % 2], "x") for i in range(200)]
    docs = numbered(spark.createDataFrame(rows + rows[:40], "doc_id long, text string, source string, pieces string"))
    mixture = mix_sources(docs, block_words=16)
    taken = taken_words(mixture).collect()
    assert len(taken) == 240 and all(r["taken"] <= 2 * r["size"] for r in taken)
    assert sum(r["taken"] for r in taken) == pytest.approx(1.5 * sum(r["size"] for r in taken), rel=0.02)
    texts = mixed_texts(docs, mixture)
    assert texts.columns == ["doc_id", "text", "source", "pieces"]
    counts = sorted(len(r["text"].split()) for r in texts.collect())
    assert counts == sorted(r["taken"] for r in taken if r["taken"])


def test_shards_hold_the_drawn_blocks_of_every_source(spark):
    rows = [(i, " ".join(f"{i}.{k}" for k in range(i % 50)), "aaab"[i % 4]) for i in range(400)]
    docs = numbered(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mixture = mix_sources(docs, block_words=10, shard_blocks=200, seed=3)
    blocks = shard_texts(docs, mixture).collect()
    held = Counter((r["shard"], r["source_id"]) for r in blocks)
    slots = [sum(n for (_, source), n in held.items() if source == i) for i in range(2)]
    assert [[held[shard, i] for i in range(2)] for shard in range(len(blocks) // 200 + 1)] == list(draw_shards(slots, 200, 3))
    assert all(held[shard, i] for shard in range(len(blocks) // 200) for i in range(2))
    # Together the shards hold each word as often as the mix takes it.
    words = Counter(word for r in blocks for word in r["text"].split())
    taken = Counter(word for r in mixed_texts(docs, mixture).collect() for word in r["text"].split())
    assert words == taken and max(words.values()) <= 2


def test_token_files_hold_the_ids_of_every_text(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        content = f.read()
    texts = ["Hello  world", None, "", "tab\t\n next  line \x1c!\x1c!", "naïve café's   ", "x" * 3000, "a b\n" * 100_000, "日本 語"]
    docs = spark.createDataFrame([(len(texts) - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    write_tokens(docs, f"{scratch}/tokens", content, 2)
    got, start = {r["doc_id"]: tuple(r)[1:] for r in read_token_digests(spark, f"{scratch}/tokens").collect()}, 0
    tokenizer = Tokenizer.from_str(content)
    for i in range(1, len(texts) + 1):
        ids = np.array([*tokenizer.encode(texts[-i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_planes_give_back_any_ids():
    ids = np.random.default_rng(5).integers(0, 1 << 32, 1000, dtype=np.uint32)
    assert (from_planes(to_planes(ids), len(ids)) == ids).all()


def test_a_word_is_encoded_once_whatever_punctuation_follows_it():
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    encoder.encode(["The house, the house. The house! A house; maître, house?!"])
    assert len([piece for piece in encoder.known if "house" in piece]) == 1
    texts = ["it's, don't. e.g. x,y;z 3,5. á, ١٫٢, naïve:) 你好, ...\n\nWell, well  ,", ",", "a,", " , a"]
    direct = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [found.ids for found in direct]


def test_long_columns_of_text_need_little_memory_at_once():
    column = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    try:
        for _ in _gram_buckets(column):
            pass
        assert tracemalloc.get_traced_memory()[1] < 24e6
    finally:
        tracemalloc.stop()


def test_a_process_gives_up_its_encoder_when_no_task_wants_it(monkeypatch):
    monkeypatch.setattr(token_files, "IDLE_SECONDS", 0.2)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    with token_files.borrowed_encoder(tokenizer_json) as encoder:
        first = weakref.ref(encoder)
    with token_files.borrowed_encoder(tokenizer_json) as encoder:
        time.sleep(0.5)
        assert encoder is first() is token_files.shared_encoder(tokenizer_json)
    del encoder
    time.sleep(0.5)
    assert first() is None
