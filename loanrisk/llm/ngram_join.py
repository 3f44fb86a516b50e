"""Similarity join of documents on their word n-gram sets, by prefix trees.

Two documents are linked when the Jaccard similarity of their sets reaches a threshold.
No link between different sets is lost:

1. Two linked sets of at most s n-grams each differ in no more than a number d of n-grams
   that follows from s and the threshold. Each set is cut by hash into more than d segments,
   so linked sets agree in at least one whole segment. Sets that agree in a segment, directly
   or through others, are a family; most families are the edited copies of one text.
2. The sets of a family are ordered by one order of their n-grams, the commonest first, and
   stored in a prefix tree. One descent carries all sets along that can still link with some
   set below: they share the overlap counted so far, and a subtree is left as soon as the
   n-grams that remain cannot reach the threshold any more.

Only groups of linked documents are asked for, so a set no longer meets those of its own
group. Large families are cut into blocks: two rounds join each set within one block, which
brings most copies together, and a last one lets the sets outside the family's largest group
meet all its blocks. Texts with equal sets are one set in these steps.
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

# A size band ends at this multiple of its start.
BAND_RATIO = 1.25
# Segments beyond those that linked sets need to agree in one. A set with no more empty
# segments than this needs no key for them, since it also agrees in one that is not empty.
SPARE_SEGMENTS = 2
# Most sets and n-grams in a block, and n-grams that one task receives at a time.
BLOCK_SETS = 512
BLOCK_GRAMS = 1 << 22
PILE_GRAMS = 1 << 21


def band_of(size: int) -> tuple[int, int, int]:
    """The size band of a set: its number, its first size and the first size above it."""
    band, low = 0, 1
    while True:
        high = max(low + 1, int(low * BAND_RATIO))
        if size < high:
            return band, low, high
        band, low = band + 1, high


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's segments; sets with at least ``percent`` similarity share one.

    A pair meets in the band of its larger set, so a set also has keys in the next band
    if it can link with a set there. Sets that can only link with an equal one have none.
    """
    size = len(grams)
    band, _, high = band_of(size)
    keys = []
    for _ in range(2):
        next_band, _, next_high = band_of(high)
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        if differ:
            n = differ + 1 + SPARE_SEGMENTS
            segment = (grams % np.uint64(n)).astype(np.int64)
            sums = np.zeros(n, np.uint64)
            np.add.at(sums, segment, mix(grams))
            found = mix(sums + seeds(n, band))
            filled = np.bincount(segment, minlength=n) > 0
            keys.append(found[filled] if n - filled.sum() <= SPARE_SEGMENTS else found)
        if 100 * size < percent * high:
            break
        band, high = next_band, next_high
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _digest(grams: np.ndarray) -> int:
    return int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True))[:1].view(np.int64)[0])


def _describe(width: int, percent: int):
    """Arrow function: set size, digest of the set and segment keys per document.

    Of the equal sets that a task meets, only the first has keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = {None}
        for batch in batches:
            sizes, digests, keys = [], [], []
            for grams in shingle_sets(batch["text"], width):
                digest = _digest(grams) if len(grams) else None
                sizes.append(len(grams))
                digests.append(digest)
                keys.append(np.zeros(0, np.uint64) if digest in met else segment_keys(grams, percent))
                met.add(digest)
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "digest", "keys"],
            )

    return run


def _sets(width: int):
    """Arrow function: digest and n-gram hashes of each document that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams for grams in shingle_sets(batch["text"], width) if len(grams)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["digest", "grams"],
            )

    return run


class PrefixTree:
    """The sets of one block in a prefix tree, and the search for links among them.

    The tree is held as the sorted sequences of the sets with the length of the prefix that
    each one shares with the sequence before it; a node is a run of sequences.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        grams, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(grams), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        rows = [np.sort(row) for row in np.split(rank[place], cuts)]
        order = sorted(range(len(rows)), key=lambda i: rows[i].astype(">i8").tobytes())
        self.rows = [rows[i] for i in order]
        self.labels = labels[order]
        self.sizes = np.array([len(row) for row in self.rows])
        self.shared = np.array([0, *map(self._shared, self.rows, self.rows[1:])])
        # All sequences one after another; a row's n-grams lie between two multiples of ``span``.
        self.span = len(grams)
        self.flat = np.concatenate([i * self.span + row for i, row in enumerate(self.rows)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.percent = percent

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        return int(differ.argmax()) if differ.any() else n

    def merges(self) -> list[tuple[int, int]]:
        """Pairs of labels that a link connects, enough to connect all that belong together."""
        found = []
        n = len(self.rows)
        waiting = [(0, n, 0, np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64))]
        while waiting:
            low, high, depth, *probes = waiting.pop()
            end = int(self.sizes[low]) if high - low == 1 else int(self.shared[low + 1 : high].min())
            probes = self._descend(low, high, depth, end, *probes)
            if not len(probes[0]):
                continue
            if high - low > 1:
                cuts = [low, *(low + 1 + np.flatnonzero(self.shared[low + 1 : high] == end)).tolist(), high]
                waiting += [(a, b, end, *probes) for a, b in zip(cuts[-2::-1], cuts[:0:-1])]
                continue
            joined = np.unique(self.labels[[low, *probes[0]]])
            self.labels[np.isin(self.labels, joined)] = joined[0]
            found += [(int(joined[0]), int(label)) for label in joined[1:]]
        return found

    def _descend(self, low: int, high: int, depth: int, end: int, probes, overlap, used):
        """Take the sets ``probes`` along the path of a node; those that cannot link below drop out.

        ``overlap`` counts the n-grams a set has in common with the path so far, ``used``
        those of its own that come before the path's end. Each pair meets at its later row.
        """
        least, most = self.sizes[low:high].min(), self.sizes[low:high].max()
        labels = self.labels[low:high]
        keep = probes < high - 1
        if (labels == labels[0]).all():
            keep &= self.labels[probes] != labels[0]
        step = 8
        while True:
            rest = self.sizes[probes] - used
            best = np.clip(depth + rest, least, most)
            reach = overlap + np.minimum(rest, best - depth)
            keep &= (100 + self.percent) * reach >= self.percent * (self.sizes[probes] + best)
            probes, overlap, used = probes[keep], overlap[keep], used[keep]
            if depth == end or not len(probes):
                return probes, overlap, used
            path = self.rows[low][depth : min(end, depth + step)]
            wanted = probes[:, None] * self.span + path
            at = np.searchsorted(self.flat, wanted)
            hit = self.flat[np.minimum(at, len(self.flat) - 1)] == wanted
            overlap = overlap + hit.sum(1)
            used = at[:, -1] + hit[:, -1] - self.starts[probes]
            keep = np.ones(len(probes), bool)
            depth, step = depth + len(path), min(2 * step, 256)


def _link(percent: int):
    """Arrow function: pairs of components that a link connects, over the blocks of a pile."""

    def run(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        order = np.argsort(block, kind="stable")
        component, grams = table["component"].to_numpy(), table["grams"].combine_chunks()
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            if len(rows) > 1:
                sets = [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in rows]
                found += PrefixTree(sets, component[rows], percent).merges()
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _merge(groups: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Join the components of ``groups`` that a link within a block of ``members`` connects."""
    total = members.agg(F.sum("n_shingles")).first()[0]
    if not total:
        return groups
    piled = members.join(sets.select("digest", "grams"), "digest").select("block", "component", "grams")
    pile = F.pmod(F.xxhash64("block"), F.lit(total // PILE_GRAMS + 1))
    links = store(piled.groupBy(pile.alias("pile")).applyInArrow(_link(percent), "a long, b long"), "links")
    roots = connected_components(links).withColumnRenamed("node", "component")
    merged = groups.join(roots, "component", "left").withColumn("component", F.coalesce("root", "component"))
    return store(merged.select(groups.columns), "groups")


def _families(buckets: DataFrame) -> DataFrame:
    """The digests that share a key, directly or through others: columns digest, family.

    Each digest first takes the smallest one it shares a key with. That leaves few
    different names to connect.
    """
    named = store(buckets.groupBy("digest").agg(F.min("first").alias("name")), "named")
    placed = buckets.select("key", "digest").join(named, "digest").select("key", "name").distinct()
    links = placed.join(placed.groupBy("key").agg(F.min("name").alias("b")), "key").where("name <> b")
    roots = connected_components(links.select(F.col("name").alias("a"), "b")).withColumnRenamed("node", "name")
    return named.join(roots, "name", "left").select("digest", F.coalesce("root", "name").alias("family"))


def _contested(groups: DataFrame) -> DataFrame:
    """Members of the families that hold several components, with the family's numbers of blocks.

    ``blocks`` cuts all members, ``chunks`` those outside the largest component.
    """
    parts = groups.groupBy("family", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams"))
    whole = parts.groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.sum("n").alias("n"),
        F.max("n").alias("n_main"),
        F.sum("grams").alias("grams"),
        F.max_by("grams", F.struct("n", "component")).alias("grams_main"),
    )
    blocks = "CAST(ceil(greatest(({n}) / {sets}, ({grams}) / {size})) AS INT)"
    limits = {"sets": BLOCK_SETS, "size": BLOCK_GRAMS}
    whole = whole.where("n > n_main").selectExpr(
        "family",
        "main",
        blocks.format(n="n", grams="grams", **limits) + " AS blocks",
        blocks.format(n="n - n_main", grams="grams - grams_main", **limits) + " AS chunks",
    )
    return groups.join(whole, "family")


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Link the ``docs`` (doc_id, text) whose n-gram sets have a Jaccard similarity of ``percent``.

    Words are runs without white space, with A-Z in lower case. A document's set holds its
    distinct ``width``-word n-grams, or its whole word sequence if it has fewer words. Links
    carry over. Returns doc_id, n_shingles (the set's size) and component_id, the smallest
    doc_id reachable, one row per row of ``docs``. A null or empty text has an empty set and
    stays alone. Rows that repeat a doc_id count as documents of their own, and a row without
    doc_id gives its group no name. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = store(
        docs.mapInArrow(_describe(width, percent), "doc_id long, n_shingles long, digest long, keys array<long>"),
        "described",
    )
    classes = store(
        described.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("low"), F.max("n_shingles").alias("n_shingles")),
        "classes",
    )

    keys = described.select("digest", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
    buckets = store(keys.join(shared.where("first < last").select("key", "first"), "key"), "buckets")

    involved = classes.join(buckets.select("digest").distinct(), "digest").select("digest", "low", "n_shingles")
    involved = store(involved, "involved")
    families = _families(buckets)
    groups = involved.select("digest", "n_shingles", F.col("digest").alias("component")).join(families, "digest")
    groups = store(groups, "groups")

    whole = store(_contested(groups), "families")

    texts = marked(docs, involved.select("low"))
    texts = texts.join(involved, texts["doc_id"].eqNullSafe(involved["low"]), "left_semi")
    sets = texts.mapInArrow(_sets(width), "digest long, grams binary").dropDuplicates(["digest"])
    sets = store(sets.join(whole.select("digest", "blocks"), "digest"), "sets")

    groups = _merge(groups, whole.withColumn("block", F.xxhash64("family", F.pmod("digest", "blocks"))), sets, percent)
    # What follows concerns families of several blocks only: new blocks, then every pair of blocks.
    large, large_sets = (table.where("blocks > 1") for table in (whole, sets))
    parted = _contested(groups.join(large, "family", "left_semi"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    groups = _merge(groups, parted.withColumn("block", F.xxhash64("family", block)), large_sets, percent)

    parted = _contested(groups.join(large, "family", "left_semi"))
    parted = parted.withColumns({"i": F.pmod("digest", "blocks"), "j": F.pmod("digest", "chunks")})
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - F.lit(1).cast("long")))
    hosts = parted.withColumn("j", every("chunks"))
    guests = parted.where("component <> main").withColumn("i", every("blocks"))
    groups = _merge(groups, hosts.unionByName(guests).withColumn("block", F.xxhash64("family", "i", "j")), large_sets, percent)

    named = groups.join(involved.select("digest", "low"), "digest")
    names = named.groupBy("component").agg(F.min("low").alias("name"))
    named = named.join(names, "component").select("digest", "name")
    classes = classes.select("digest", "low").join(named, "digest", "left")
    return described.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("name", "low", "doc_id").alias("component_id")
    )
