"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.sampling import bounded_sample
from loanrisk.llm.words import text_slices

BUCKETS = 1 << 16
LARGEST_GRAM = 3
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"

# Letters below this code point are put in lower case and everything else is a
# space. Above it all characters count as letters.
TABLE_SIZE = 0x250


def _letters() -> np.ndarray:
    lower = [chr(i).lower() if chr(i).isalpha() else " " for i in range(TABLE_SIZE)]
    return np.array([ord(c) if len(c) == 1 else i for i, c in enumerate(lower)], np.uint32)


@dataclass
class LanguageModel:
    """Log-probability of each n-gram bucket per language, and of each language."""

    languages: list[str]
    grams: np.ndarray
    priors: np.ndarray


def _gram_buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Hashed character n-grams of a text column, slice by slice.

    Yields the first row, the first character of each row plus the end, and for
    each n the bucket of the n-gram from each character on. Runs of characters that
    are no letters count as one space.
    """
    lower = _letters()
    for row, data, offsets in text_slices(column):
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        counts = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
        offsets = counts[offsets]
        low = chars < TABLE_SIZE
        chars = np.where(low, lower[np.where(low, chars, 0)], chars)
        keep = chars != 32
        keep[1:] |= keep[:-1].copy()
        counts = np.zeros(len(chars) + 1, np.int64)
        np.cumsum(keep, out=counts[1:])
        offsets, chars = counts[offsets], chars[keep]
        grams, h = [], np.zeros(len(chars), np.uint32)
        for n in range(LARGEST_GRAM):
            h = h[: len(chars) - n] * np.uint32(0x01000193) + chars[n:] + np.uint32(1)
            grams.append(((h * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32))
        yield row, offsets, grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: how often each bucket occurs in the texts of each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["lang"].to_pylist()
        for row, offsets, grams in _gram_buckets(batch["text"]):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                total = totals.setdefault(languages[row + i], np.zeros(BUCKETS, np.int64))
                for n, g in enumerate(grams):
                    total += np.bincount(g[a : max(a, b - n)], minlength=BUCKETS)
    for language, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
            ["lang", "bucket", "n"],
        )


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``docs`` (doc_id, text, lang).

    About ``per_language`` documents of each language are used. Rows without a text
    or language teach nothing. All languages count as equally likely beforehand.
    """
    rows = docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string"))
    sample = bounded_sample(rows.where("text is not null and lang is not null"), "lang", per_language)
    counted = sample.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()
    languages = sorted(counted["lang"].unique())
    grams = np.full((len(languages), BUCKETS), 0.5)
    grams[np.searchsorted(languages, counted["lang"]) if languages else [], counted["bucket"]] += counted["n"]
    grams = np.log(grams / grams.sum(1, keepdims=True))
    return LanguageModel(languages, grams.astype(np.float32), np.zeros(len(languages)))


def _predict(model, kept: tuple[str, ...]):
    """Arrow function: the most likely language of each text and its probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, priors = model.value
        names = np.array(languages, object)
        for batch in batches:
            best, score = [], []
            for _, offsets, grams in _gram_buckets(batch["text"]):
                logs = np.tile(priors, (len(offsets) - 1, 1))
                for n, g in enumerate(grams):
                    ends = np.maximum(offsets[1:] - n, offsets[:-1])
                    for k in range(len(names)):
                        sums = np.zeros(len(g) + 1)
                        np.cumsum(table[k][g], dtype=np.float64, out=sums[1:])
                        logs[:, k] += sums[np.minimum(ends, len(g))] - sums[np.minimum(offsets[:-1], len(g))]
                odds = np.exp(logs - logs.max(1, keepdims=True))
                best.extend(names[logs.argmax(1)])
                score.extend(odds.max(1) / odds.sum(1))
            known = batch["known"].to_pylist()
            best = [b if k else UNKNOWN for b, k in zip(best, known)]
            score = [float(s) if k else 0.0 for s, k in zip(score, known)]
            batch = batch.select([*kept]).append_column("lang_pred", pa.array(best, pa.string()))
            yield batch.append_column("score", pa.array(score, pa.float64()))

    return run


def predict_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of each text of ``docs``: the columns ``keep``, lang_pred and score.

    ``score`` is the probability of ``lang_pred`` among the model's languages; equally
    likely languages go to the first by name. A text that is null or has no letter,
    or a model without languages, gives ``und`` with score 0. Other columns are ignored.
    """
    kept = docs.select(*keep)
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.grams, model.priors))
    known = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("known")
    rows = docs.select(*keep, *(["text"] if "text" not in keep else []), known)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.mapInArrow(_predict(shared, keep), f"{fields}, lang_pred string, score double")
