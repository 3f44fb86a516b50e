"""Quality of texts by a generalised additive model with pairwise interactions.

The score is a sum of table values: one table per feature of a text and one per chosen
pair of features, each indexed by the features' bins. The tables are learned by
boosting shallow trees on one feature (then one pair) at a time, round after round, with
a small step, so that no feature takes the credit of another. Scoring looks up and adds
table values for whole batches; every table can be plotted and read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.sampling import bounded_sample
from loanrisk.llm.words import LOWER_CASE, NOT_SPACE, span_hashes, text_slices, word_spans

SAMPLE_PER_LABEL = 10_000
BINS = 32
ROUNDS = 150
PAIRS = 5
STEP = 0.1
# Added to the weight of a leaf, which shrinks leaves that hold few rows.
SHRINK = 2.0

# Shares are of characters (bytes) unless a name says otherwise.
FEATURES = (
    "log_words", "word_length", "capital_share", "digit_share", "symbol_share", "accent_share",
    "bar_share", "exclamation_share", "line_words", "distinct_words", "repeated_words",
    "words_without_letters", "words_ending_in_symbol", "distinct_lines",
)


def _distinct_share(words: np.ndarray, block: int = 100) -> float:
    """Share of words that are the first of their kind in their block of words.

    Blocks make texts of different lengths comparable.
    """
    whole = len(words) // block * block
    rows = np.sort(words[:whole].reshape(-1, block), 1)
    distinct = len(rows) + (rows[:, 1:] != rows[:, :-1]).sum() + len(np.unique(words[whole:]))
    return distinct / len(words)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null or empty text has all zeros."""
    kind = np.zeros((7, 256), bool)
    kind[0, 0x41:0x5B] = True
    kind[1, 0x30:0x3A] = True
    kind[2, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
    kind[3, 0x80:] = True
    kind[4, ord("|")] = True
    kind[5, ord("!")] = True
    kind[6, 0x0A] = True
    letter = kind[0] | kind[3]
    letter[0x61:0x7B] = True
    sentence_end = np.zeros(256, bool)
    sentence_end[[ord(c) for c in ".,;:?"]] = True
    out = []
    for _, data, offsets in text_slices(column):
        share = np.empty((7, len(offsets) - 1))
        size = np.maximum(np.diff(offsets), 1)
        total = np.zeros(len(data) + 1, np.int32)
        for i, members in enumerate(kind):
            np.cumsum(members[data], out=total[1:])
            share[i] = np.diff(total[offsets]) / size
        np.cumsum(letter[data], out=total[1:])
        starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
        words = span_hashes(LOWER_CASE[data], starts, ends)
        bare = total[ends] == total[starts]
        odd_end = (kind[2] & ~sentence_end)[data[ends - 1]]
        breaks = np.ones(256, bool)
        breaks[0x0A] = False
        line_starts, line_ends, line_bounds = word_spans(data, offsets, breaks)
        lines = span_hashes(data, line_starts, line_ends)
        for i in range(len(offsets) - 1):
            a, b = bounds[i], bounds[i + 1]
            if a == b:
                out.append(np.zeros(len(FEATURES)))
                continue
            n, own, own_lines = b - a, words[a:b], lines[line_bounds[i] : line_bounds[i + 1]]
            out.append(
                [
                    np.log(n), (ends[a:b] - starts[a:b]).mean(), *share[:6, i], n / len(own_lines),
                    _distinct_share(own),
                    (own[1:] == own[:-1]).mean() if n > 1 else 0.0,
                    bare[a:b].mean(), odd_end[a:b].mean(), len(np.unique(own_lines)) / len(own_lines),
                ]
            )
    return np.array(out, float).reshape(-1, len(FEATURES))


@dataclass
class QualityModel:
    """Bin edges and lookup table per feature, and a table per pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        bins = _bins(features, self.edges)
        total = np.full(len(bins), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(edges, features.T)], 1)


def _leaf(gradient, weight):
    return gradient / (weight + SHRINK)


def _gain(gradient, weight):
    return gradient**2 / (weight + SHRINK)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a shallow tree on one feature."""
    left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = _gain(left, left_weight) + _gain(gradient.sum() - left, weight.sum() - left_weight)
    if not depth or len(gradient) < 2 or gain.max() <= _gain(gradient.sum(), weight.sum()) + 1e-9:
        return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both features once."""
    corner = lambda x: np.cumsum(np.cumsum(x, 0), 1)
    g, w = corner(gradient), corner(weight)
    quarters = lambda x: (
        x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1], x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1]
    )
    parts = list(zip(quarters(g), quarters(w)))
    gain = sum(_gain(a, b) for a, b in parts)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = (_leaf(x[i, j], y[i, j]) for x, y in parts)
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = a, b, c, d
    return float(gain[i, j]), out


def fit_tables(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the tables from rows of features and their labels, 1 or 0."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else x for x in features.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    bins = _bins(features, edges)
    total = np.full(len(labels), model.intercept)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = STEP * _tree(*sums(bins[:, i], len(table)))
            table += step
            total += step[bins[:, i]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(edges[i]) + 1, len(edges[j]) + 1
        return _pair_tree(*(x.reshape(shape) for x in sums(bins[:, i] * shape[1] + bins[:, j], shape[0] * shape[1])))

    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -pair_tree(*p)[0])
    model.pairs = {p: np.zeros((len(edges[p[0]]) + 1, len(edges[p[1]]) + 1)) for p in ranked[:PAIRS]}
    for _ in range(ROUNDS):
        for (i, j), table in model.pairs.items():
            step = STEP * pair_tree(i, j)[1]
            table += step
            total += step[bins[:, i], bins[:, j]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the id, label and features of each text."""
    for batch in batches:
        rows = text_features(batch["text"])
        rows = pa.array(list(rows), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], rows], ["doc_id", "quality", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), with quality 1 or 0.

    About ``per_label`` documents of each label are used, chosen from the labels alone, so
    no other text is moved; the intercept is then set for the labels' true shares. Rows
    without a label teach nothing, and repeated ones no more than one; null texts count as
    empty. Other columns are ignored.
    """
    rows = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    chosen = F.broadcast(bounded_sample(rows, "quality", per_label).distinct())
    sample = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id")
    id_type = sample.schema["doc_id"].dataType.simpleString()
    sample = sample.mapInArrow(_features, f"doc_id {id_type}, quality int, features array<double>")
    sample = sample.groupBy("doc_id", "quality").agg(F.min("features").alias("features")).orderBy("doc_id", "quality").toArrow()
    labels = sample["quality"].to_numpy().astype(float)
    features = np.array(sample["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    model = fit_tables(features, labels)
    true = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    for label, sign in ((1, 1), (0, -1)):
        if true.get(label) and (labels == label).any():
            model.intercept += sign * float(np.log(true[label] / (labels == label).sum()))
    return model


def _score(score):
    """Arrow function: the score of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(text_features(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text) is of good quality: doc_id, score.

    A null text scores like an empty one. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double"
    return texts.mapInArrow(_score(model.score), schema)
