"""Choice of the documents that read most like a target text, by importance resampling.

Every run of one to ``max_words`` words is a feature, counted in a fixed number of hash
buckets. The gain of a bucket is the logarithm of its smoothed share in the target over its
share in the documents, and a document weighs the sum of its features' gains. Adding Gumbel
noise to the weights and taking the highest sums draws documents without replacement, in
proportion to the exponential of their weight.

The cutoff of the draw is found without sorting all scores. A quantile sketch proposes a
bracket of scores around it, exact counts outside the bracket confirm or widen it, and only
the bracket is sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store
from loanrisk.llm.words import LOWER_CASE, text_slices, word_spans

# Digits, small letters and every byte of a character outside ASCII belong to words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# What a byte adds to a running checksum, for each value of its low byte.
CRC_STEP = np.array([zlib.crc32(bytes([255 - i])) for i in range(256)], np.uint32) ^ np.uint32(0xFF000000)
# Words are hashed side by side up to this length; the rest of longer ones follows singly.
SIDE_BY_SIDE = 64

# First half-width of the bracket around the cutoff, as a share of all scores.
MARGIN = 0.002
SKETCH_ACCURACY = 10_000


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """Unsigned crc32 of each byte span, continued from the checksums ``before`` if given."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    start, length = starts[order], lengths[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    longest = int(length[0]) if len(length) else 0
    for k in range(min(longest, SIDE_BY_SIDE)):
        n = int(np.searchsorted(-length, -k))
        crc[:n] = CRC_STEP[(crc[:n] ^ data[start[:n] + k]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
    crc = ~crc
    for i in range(int(np.searchsorted(-length, -SIDE_BY_SIDE))):
        crc[i] = zlib.crc32(data[start[i] + SIDE_BY_SIDE : start[i] + length[i]].tobytes(), int(crc[i]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def feature_buckets(column: pa.Array, max_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The features of whole texts: words in a feature, row of each feature, bucket of each feature."""
    for first, data, offsets in text_slices(column):
        data = LOWER_CASE[data]
        starts, ends, bounds = word_spans(data, offsets, WORD_BYTES)
        row = first + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        crc = checksums(data, starts, ends)
        yield 1, row, crc % np.uint32(buckets)
        for more in range(1, min(max_words, len(row))):
            spaced = ~crc[:-1]
            spaced = ~(CRC_STEP[(spaced ^ np.uint32(0x20)) & np.uint32(255)] ^ (spaced >> np.uint32(8)))
            crc = checksums(data, starts[more:], ends[more:], spaced)
            whole = row[:-more] == row[more:]
            yield more + 1, row[:-more][whole], crc[whole] % np.uint32(buckets)


def _count(max_words: int, buckets: int):
    """Arrow function: how many features of a task's texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket in feature_buckets(batch["text"], max_words, buckets):
                counts += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """The number of features per bucket over all ``texts`` (column text)."""
    counted = texts.select(F.col("text").cast("string")).mapInArrow(_count(max_words, buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the corpus."""
    corpus, target = corpus.astype(float), target.astype(float)
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, max_words: int):
    """Arrow function: words, features and summed gains per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, len(batch)), np.int64)
            for width, row, bucket in feature_buckets(batch["text"], max_words, len(gains)):
                found = np.bincount(row, minlength=len(batch))
                features += found
                weight += np.bincount(row, gains[bucket], len(batch)).astype(np.int64)
                if width == 1:
                    words += found
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return run


def _gumbel(seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by the seed and the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    place = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(place)))


def _bracket(rows: DataFrame, n: int, k: int) -> tuple[int, int, int]:
    """Lowest and highest score of a bracket that holds the ``k``-th highest of ``n``, and the rows above it."""
    margin = MARGIN
    while True:
        shares = [1 - k / n - margin, 1 - k / n + margin]
        inner = [min(1.0, max(0.0, share)) for share in shares]
        low, high = rows.select(F.percentile_approx("score", inner, SKETCH_ACCURACY)).first()[0]
        low = low if shares[0] > 0 else -(1 << 63)
        high = high if shares[1] < 1 else (1 << 63) - 1
        above, below = rows.select(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < k <= n - below:
            return low, high, above
        margin *= 4


def _numbered(rows: DataFrame, after: int) -> DataFrame:
    """``rows`` with their rank from ``after`` + 1 by falling score, equal ones by doc_id."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = store(ordered.withColumn("place", F.monotonically_increasing_id()), "ranked")
    part, inside = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).count()
    parts = parts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = ordered.withColumn("part", part).join(parts, "part")
    return ranked.select(*rows.columns, (F.col("base") + inside + 1 + after).alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) towards the texts of ``target`` (text).

    Words are runs of ASCII letters and digits, A-Z in lower case, and characters outside
    ASCII. Only documents with at least ``min_words`` words can be drawn. Returns every row of
    ``docs``: doc_id, n_features, weight, score, rank and n_words. ``rank`` counts from 1 by
    falling score, ties to the smaller doc_id, and is null for rows that are not drawn. A null
    text has no words. Rows that repeat a doc_id are drawn separately, and a row without doc_id
    comes after equal scores. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _weigh(gains, max_words), "doc_id long, n_words long, n_features long, weight long"
    )
    scored = store(weighed.withColumn("score", F.col("weight") + _gumbel(seed)), "scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    n = eligible.count()
    k = percent * n // 100
    undrawn = F.lit(None).cast("long")
    if not k:
        ranked = scored.withColumn("rank", undrawn)
    else:
        low, high, above = _bracket(eligible, n, k)
        score = F.col("score")
        cut = _numbered(eligible.where(score.between(low, high)), above)
        ranked = (
            _numbered(eligible.where(score > high), 0)
            .unionByName(cut.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank"))))
            .unionByName(scored.where((F.col("n_words") < min_words) | (score < low)).withColumn("rank", undrawn))
        )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
