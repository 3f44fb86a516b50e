"""Groups of near-identical documents, found by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. A table key that joins candidates combines one band
of a left collection of MinHash values with one band of a right collection. With m
bands on each side that makes m * m tables from 2 * m bands, so the number of
hash functions is about the square root of what separate tables would need.

Candidates are compared in two steps, so that the work stays in proportion to the
documents even when a large share of them are copies of one text:

1. In each table bucket one member of the largest group is the pivot. Each document
   outside that group is compared with its nearest pivot. A second round with several
   other pivots joins most of the remaining copies to their group.
2. What is still apart in some bucket is compared pair by pair, each pair once. Pairs inside one
   group are skipped, since they cannot change the groups.

A link is confirmed on the full shingle sets. Before that, pairs that cannot be links
are dropped by parity sketches: each shingle flips one of 1024 bits, so two sketches
differ in no more bits than their sets differ in shingles. This loses no link.

Texts with equal shingle sets are one document in these steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import marked, store
from loanrisk.llm.words import mix, seeds, shingle_sets
from loanrisk.operators.components import connected_components

# MinHash values in a band; a table key has twice as many.
BAND_ROWS = 2
# Largest accepted chance that a pair at the threshold shares no table.
MISS = 1e-6
# Pivots that a document still apart after the first round meets over all its buckets.
LATER_PIVOTS = 288
# The lowest 16 bits of a table key number its table: left band times this, plus right band.
TABLE_ROW = 256
# Different pivots that a group offers over all its buckets: few enough that its pairs grow with its size.
PIVOT_SETS = 8
SKETCH = [f"s{i}" for i in range(16)]


def bands_for(percent: int, miss: float = MISS) -> int:
    """Bands per side so that a pair at ``percent`` similarity is missed with chance ``miss``.

    A pair shares a table if any left band and any right band agree.
    """
    band_differs = 1 - (percent / 100) ** BAND_ROWS
    n = 1
    while 1 - (1 - band_differs**n) ** 2 > miss:
        n += 1
    return n


def _signatures(width: int, bands: int):
    """Arrow function: set size, digest of the set, left and right bands per document."""
    n_hashes = 2 * bands * BAND_ROWS
    multiply = seeds(n_hashes, 1) | np.uint64(1)
    add = seeds(n_hashes, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first, second, values, parity = [], [], [], [], []
            for shingles in shingle_sets(batch["text"], width):
                size.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64))
                second.append(np.bitwise_xor.reduce(mix(shingles)) if len(shingles) else np.uint64(0))
                bits = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * len(SKETCH)) & 1
                parity.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                low = np.full(n_hashes, 0xFFFFFFFF, np.uint32)
                for i in range(0, len(shingles), 4096):
                    block = shingles[i : i + 4096, None] * multiply + add
                    low = np.minimum(low, (block >> np.uint64(32)).astype(np.uint32).min(0))
                values.append(low)
            n = len(size)
            low = np.array(values, np.uint64).reshape(n * 2 * bands, BAND_ROWS)
            keys = low[:, 0].copy()
            for k in range(1, BAND_ROWS):
                keys = mix(keys) ^ low[:, k]
            keys = mix(keys).view(np.int64).reshape(n, 2, bands)
            parity = np.array(parity, np.int64).reshape(n, len(SKETCH))
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.array(size, np.int64)),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(keys[:, 0].ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(keys[:, 1].ravel())),
                    *(pa.array(column) for column in parity.T.copy()),
                ],
                ["doc_id", "n_shingles", "digest", "digest2", "left", "right", *SKETCH],
            )

    return run


def _confirm(width: int, percent: int):
    """Arrow function: the pairs whose full shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch["text_a"], width), shingle_sets(batch["text_b"], width)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the near-identical documents of ``docs`` (doc_id, text).

    Words are runs without white space, with A-Z in lower case; a document's set
    holds its distinct ``width``-word shingles, or its whole word sequence if it
    has fewer words. Documents are linked when 100 * common >= ``percent`` * union,
    and links carry over. Returns doc_id, n_shingles and component_id, the smallest
    doc_id of the group. A null or empty text has no shingles and stays alone. Other
    columns of ``docs`` are ignored.
    """
    signatures = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = store(
        signatures.mapInArrow(
            _signatures(width, bands_for(percent)),
            "doc_id long, n_shingles long, digest long, digest2 long, left array<long>, right array<long>, "
            + ", ".join(f"{c} long" for c in SKETCH),
        ),
        "signatures",
    )
    digest = ["digest", "digest2", "n_shingles"]
    classes = signatures.where("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("id"))
    members = store(
        signatures.select("doc_id", *digest).join(classes, digest, "left").select("doc_id", "n_shingles", "id"),
        "members",
    )
    heads = members.where("doc_id = id").select("id")
    bands = signatures.withColumnRenamed("doc_id", "id").join(heads, "id")
    keys = (
        bands.select("id", F.posexplode("left").alias("i", "l"), "right")
        .select("id", "i", "l", F.posexplode("right").alias("j", "r"))
        .select("id", (F.shiftleft(F.xxhash64("l", "r"), 16) + F.col("i") * TABLE_ROW + F.col("j")).alias("key"))
    )
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = store(keys.join(shared, "key"), "buckets")
    # Half of each band's hash tells whether two documents share it.
    bands = [F.transform(side, lambda band: F.shiftright(band, 32).cast("int")).alias(side) for side in ("left", "right")]
    sketches = signatures.select(F.col("doc_id").alias("id"), "n_shingles", *bands, *SKETCH)
    groups = _link(docs, buckets, sketches, width, percent)
    return members.join(groups, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")
    )


def _may_link(percent: int) -> str:
    """Condition on rows x and y with sketches: false only if the pair is no link."""
    differ = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in SKETCH)
    return f"({differ}) * {100 + percent} <= (x.n_shingles + y.n_shingles) * {100 - percent}"


def _link(docs: DataFrame, buckets: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The component of each document that shares a bucket: columns id, component."""
    groups = store(buckets.select("id").distinct().withColumn("component", F.col("id")), "groups")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = marked(texts, groups.select("id")).withColumnRenamed("doc_id", "id")
    texts = store(texts.join(groups.select("id"), "id"), "texts")
    sketches = store(sketches.join(groups.select("id"), "id"), "sketches")

    def merge(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """Join the components that a confirmed pair (a, b) connects."""
        pairs = store(pairs, "pairs")
        with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        links = with_texts.mapInArrow(_confirm(width, percent), "a long, b long")
        of = lambda side: groups.toDF(side, f"component_{side}")
        edges = links.join(of("a"), "a").join(of("b"), "b")
        roots = connected_components(
            edges.select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
        )
        roots = roots.withColumnRenamed("node", "component")
        return store(
            groups.join(roots, "component", "left").select("id", F.coalesce("root", "component").alias("component")),
            "groups",
        )

    def contested(groups: DataFrame, n_pivots: int) -> DataFrame:
        """Members of the buckets that hold several components, with the pivots of their bucket."""
        sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
        placed = buckets.join(groups.join(sizes, "component"), "id")
        pivots = placed.groupBy("key").agg(
            F.array(
                *(
                    F.max_by(F.struct("id", "component"), F.struct("size", "component", F.xxhash64("id", F.pmod(F.xxhash64("key"), F.lit(PIVOT_SETS)), F.lit(i))))
                    for i in range(n_pivots)
                )
            ).alias("pivots"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        pivots = pivots.where("low < high").select("key", "pivots")
        return placed.join(pivots, "key").withColumn("main", F.col("component") == F.col("pivots")[0]["component"])

    for n_pivots in (1, max(1, LATER_PIVOTS // bands_for(percent) ** 2)):
        pairs = contested(groups, n_pivots).where("not main").select(F.col("id").alias("a"), F.explode("pivots.id").alias("b"))
        pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n"))
        pairs = pairs.join(sketches.alias("x"), F.expr("a = x.id")).join(
            sketches.alias("y"), F.expr(f"b = y.id and {_may_link(percent)}")
        )
        groups = merge(groups, pairs.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))

    # Two documents share table (i, j) if left bands i and right bands j agree. They meet in the first such table only.
    first = " and ".join(
        f"array_position(zip_with(x.{side}, y.{side}, (p, q) -> p = q), true) = {place} + 1"
        for side, place in (("left", f"pmod(x.key, {TABLE_ROW**2}) div {TABLE_ROW}"), ("right", f"pmod(x.key, {TABLE_ROW})"))
    )
    members = contested(groups, 1).select("key", "id", "component", "main").join(sketches, "id")
    pairs = members.where("not main").alias("x").join(
        members.alias("y"),
        F.expr(f"x.key = y.key and x.component <> y.component and (y.main or x.id < y.id) and {_may_link(percent)} and {first}"),
    )
    return merge(groups, pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
