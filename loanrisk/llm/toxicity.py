"""Toxicity of texts by two class-conditional Kneser-Ney models.

One model is counted on toxic documents and one on ordinary ones. As in Kneser-Ney
smoothing, the probability of a word rests on how many different words it follows,
not on how often it occurs, so a text that is copied a thousand times weighs no more
than one. Both models back off to the same distribution, counted over both classes;
rare words get their probability from there alone.

A passage's evidence is log P(words | toxic) - log P(words | ordinary), divided by
its number of words. A document is as toxic as its most toxic passage: a few insults
in a long text count as much as in a short one. A logistic curve, fitted on documents
that were not counted, turns evidence into a probability.

All labelled documents are counted, in Spark, and each word by itself, under its 64-bit
hash. The model grows with the vocabulary: it is cut into blocks of bounded size, of which
the driver and each task hold one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.sampling import bounded_sample
from loanrisk.llm.storage import store
from loanrisk.llm.words import LETTERS, LOWER_CASE, STEP, span_hashes, text_slices, word_spans

# About so many words make up a block of the model.
BLOCK_WORDS = 2_000_000
DISCOUNT = 0.75
# Words that follow fewer different words, in both classes together, are rare.
RARE = 5
PASSAGE_WORDS = 2
CALIBRATION_ROWS = 20_000


@dataclass
class ToxicityModel:
    """Log-ratios of the two models for the words that are not rare; intercept and slope of the curve.

    A block holds the sorted hashes of its words and their ratios. Blocks do not overlap.
    All other words have the ratio ``rare``.
    """

    blocks: list[Broadcast]
    rare: float
    curve: tuple[float, float]


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of a text column, and the first word of each row plus the end.

    Words are runs of letters, with A-Z in lower case.
    """
    for _, data, offsets in text_slices(column):
        data = LOWER_CASE[data]
        starts, ends, bounds = word_spans(data, offsets, LETTERS)
        yield span_hashes(data, starts, ends).view(np.int64), bounds


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the distinct pairs of neighbouring words, with the classes they occur in."""
    for batch in batches:
        labels, row = np.array(batch["toxic"].to_pylist(), np.int64), 0
        for words, bounds in _words(batch["text"]):
            before = np.zeros_like(words)
            before[1:] = words[:-1]
            before[bounds[:-1][bounds[:-1] < len(words)]] = 0
            label = np.repeat(labels[row : row + len(bounds) - 1], np.diff(bounds))
            row += len(bounds) - 1
            keys = (before.view(np.uint64) * np.uint64(STEP) + words.view(np.uint64)) * np.uint64(STEP) + label.view(np.uint64)
            _, first = np.unique(keys, return_index=True)
            columns = [pa.array(x[first]) for x in (before, words, label)]
            yield pa.RecordBatch.from_arrays(columns, ["before", "word", "toxic"])


def _opened(block: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """The contents of a block. The task reads them again next time instead of keeping them."""
    contents = block.value
    if getattr(block, "_path", None):
        vars(block).pop("_value", None)
    return contents


def _evidence(blocks: list[Broadcast], rare: float):
    """Arrow function: the evidence of the most toxic passage of each text, 0 without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = [(*np.unique(words, return_inverse=True), bounds) for words, bounds in _words(batch["text"])]
            found = [np.full(len(words), rare) for words, _, _ in slices]
            for block in blocks:
                known, ratios = _opened(block)
                for (words, _, _), own in zip(slices, found):
                    a, b = np.searchsorted(words, known[0]), np.searchsorted(words, known[-1], side="right")
                    at = np.searchsorted(known, words[a:b])
                    own[a:b] = np.where(known[at] == words[a:b], ratios[at], own[a:b])
            out = []
            for (_, places, bounds), own in zip(slices, found):
                sums = np.concatenate([[0.0], np.cumsum(own[places])])
                for a, b in zip(bounds[:-1], bounds[1:]):
                    n = min(PASSAGE_WORDS, b - a)
                    out.append((sums[a + n : b + 1] - sums[a : b - n + 1]).max() / n if n else 0.0)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "evidence", pa.array(out, pa.float64()))

    return run


def _with_evidence(rows: DataFrame, blocks: list[Broadcast], rare: float) -> DataFrame:
    """``rows`` with the column text replaced by its evidence."""
    fields = (f"{f.name} {f.dataType.simpleString()}" if f.name != "text" else "evidence double" for f in rows.schema)
    return rows.mapInArrow(_evidence(blocks, rare), ", ".join(fields))


def _log_ratios(counts: DataFrame) -> tuple[DataFrame, float]:
    """Log-ratio (word, ratio) of each word that is not rare, and the one that all rare words have.

    ``counts`` has the number of words before each word: toxic, ordinary and both.
    """
    frequent = F.col("toxic") + F.col("ordinary") >= RARE
    sums = {"shared": F.sum(F.col("both") + 1)}
    for name in ("toxic", "ordinary"):
        sums[name] = F.sum(name)
        sums[f"own_{name}"] = F.sum(F.when(frequent, F.greatest(F.col(name) - DISCOUNT, F.lit(0.0))))
    total = {k: v or 0 for k, v in counts.agg(*(v.alias(k) for k, v in sums.items())).first().asDict().items()}
    logs, left = [], []
    for name in ("toxic", "ordinary"):
        size = max(total[name], 1)
        left.append(1 - total[f"own_{name}"] / size)
        own = F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / size
        logs.append(F.log(own + left[-1] * (F.col("both") + 1) / max(total["shared"], 1)))
    ratios = counts.where(frequent).select("word", (logs[0] - logs[1]).cast("float").alias("ratio"))
    return ratios, float(np.log(left[0]) - np.log(left[1]))


def _blocks(ratios: DataFrame) -> list[Broadcast]:
    """Broadcast ``ratios`` (word, ratio) in blocks of neighbouring hashes."""
    ratios = store(ratios.orderBy("word"), "word-ratios")
    n = ratios.count() // BLOCK_WORDS + 1
    edges = [(i << 64) // n - (1 << 63) for i in range(n + 1)]
    blocks = []
    for first, end in zip(edges[:-1], edges[1:]):
        block = ratios.where(F.col("word").between(first, end - 1)).toArrow()
        if len(block):
            words = block["word"].to_numpy()
            order = np.argsort(words)
            blocks.append(ratios.sparkSession.sparkContext.broadcast((words[order], block["ratio"].to_numpy()[order])))
    return blocks


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve for labels ``y``, by Newton steps.

    A small penalty keeps both finite when the classes separate or one is missing.
    """
    rows, w = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (p - y) + 0.01 * w
        w = w - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text, toxic), with toxic 1 or 0.

    Four fifths of the rows are counted, all of them; about ``calibration_rows`` of the
    others fit the logistic curve. Rows without a text or label teach nothing. Other
    columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string"), F.col("toxic").cast("int"))
    rows = rows.where("text is not null and toxic in (0, 1)")
    aside = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0

    pairs = rows.where(~aside).select("text", "toxic").mapInArrow(_pairs, "before long, word long, toxic long")
    pairs = pairs.groupBy("before", "word").agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("ordinary"))
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("both"))
    ratios, rare = _log_ratios(store(counts, "word-counts"))
    blocks = _blocks(ratios)

    known = bounded_sample(rows.where(aside).withColumn("all", F.lit("all")), "all", calibration_rows)
    known = _with_evidence(known.select("text", "toxic"), blocks, rare).toArrow()
    return ToxicityModel(blocks, rare, fit_curve(known["evidence"].to_numpy(), known["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text) is toxic: doc_id, score.

    A null or empty text has no evidence and scores like a text of neutral words.
    Other columns are ignored.
    """
    rows = _with_evidence(docs.select("doc_id", F.col("text").cast("string")), model.blocks, model.rare)
    intercept, slope = model.curve
    return rows.select("doc_id", (1 / (1 + F.exp(-(intercept + slope * F.col("evidence"))))).alias("score"))
