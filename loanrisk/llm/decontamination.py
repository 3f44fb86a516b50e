"""Search for benchmark items inside documents, with Spark functions only.

An item leaks when a document contains enough of the item's word shingles,
however long the document is. Containment, not Jaccard similarity, is therefore
the measure, and only the items are sketched:

1. Items are partitioned by the size of their shingle set. The MinHash sketch of
   an item is its k smallest shingle hashes; each partition has the k that its
   largest set needs. A set of n shingles may lack (1 - threshold) * n of them, so
   one more hash than that cannot all be missing; for large sets k stops where the
   chance that all are missing is below ``MISS``.
2. A document that contains any sketch hash of an item is a candidate for it.
3. Candidates are confirmed on the full shingle sets.

The sketches are joined to the documents in blocks of a fixed number of hashes,
which bounds what is broadcast; one pass over the documents serves one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

SHINGLE_WORDS = 5
MISS = 1e-9
SKETCH_BLOCK = 1_000_000


def _words(text: Column) -> Column:
    """The words of a text: runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, widths: Iterable[int] = (SHINGLE_WORDS,), least: int = 0) -> Column:
    """Hashes of the distinct shingles of ``widths`` words, in order of first occurrence.

    With ``least`` 1, fewer words than a width make one shingle of their own length. The
    words are bound to a lambda variable, so that each text is split once.
    """
    of_width = lambda w, width: F.slice(
        F.transform(w, lambda _, i: F.xxhash64(*(F.get(w, i + k) for k in range(width)))),
        1,
        F.greatest(F.size(w) - (width - 1), F.lit(least)),
    )
    each = lambda w: F.concat(*(of_width(w, width) for width in widths))
    return F.array_distinct(F.get(F.transform(F.array(words), each), F.lit(0)))


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) it contains.

    Returns doc_id, item_id, n_item (distinct 5-word shingles of the item), n_shared
    (those in the document) and containment = n_shared / n_item, which is at least
    ``threshold``. An item with fewer than five words is one shingle of its own length.
    Texts without words, null texts and null ids have no pairs. Repeated rows give one pair. Other columns of
    either table are ignored.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    largest_sketch = math.ceil(math.log(MISS) / math.log(1 - threshold)) if threshold < 1 else 1
    sets = store(
        items.select("item_id", _words(F.col("text").cast("string")).alias("words"))
        .select("item_id", _shingles(F.col("words"), least=1).alias("item"), F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width"))
        .where("item_id is not null and size(item) > 0")
        .distinct(),
        "items",
    )
    widths = sorted({SHINGLE_WORDS, *(r["width"] for r in sets.select("width").distinct().collect())})
    doc_shingles = _shingles(_words(F.col("text")), widths)
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("item"))))
    k = F.least(F.floor(F.round((1 - threshold) * size_class, 6)) + 1, F.lit(largest_sketch)).cast("int")
    sketches = store(
        sets.select("item_id", F.explode(F.slice(F.array_sort("item"), 1, k)).alias("hash")), "sketches"
    )
    blocks = math.ceil(sketches.count() / SKETCH_BLOCK) or 1
    hashes = docs.select("doc_id", F.explode(doc_shingles).alias("hash"))
    in_block = lambda b: sketches.where(F.pmod(F.hash("hash"), F.lit(blocks)) == b)
    found = [hashes.join(F.broadcast(in_block(b)), "hash").select("doc_id", "item_id") for b in range(blocks)]
    candidates = reduce(DataFrame.union, found).groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    candidates = store(candidates, "candidates")
    return (
        docs.join(candidates, "doc_id")
        .select("doc_id", doc_shingles.alias("doc"), "items")
        .select("doc_id", "doc", F.explode("items").alias("item_id"))
        .join(sets, "item_id")
        .select(
            "doc_id",
            "item_id",
            F.size("item").alias("n_item"),
            F.size(F.array_intersect("item", "doc")).alias("n_shared"),
        )
        .withColumn("containment", F.col("n_shared") / F.col("n_item"))
        .where(F.col("containment") >= threshold)
        .distinct()
    )
