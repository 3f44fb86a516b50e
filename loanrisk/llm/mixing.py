"""Mixing of sources to target weights, in fixed-length blocks of words.

The words of each source, document after document, are packed into blocks of one
length. The number of blocks a source gives to the mix follows from its weight. An
output shard draws how many of its slots each source fills from a multinomial
distribution over what the sources still have to give, so every shard resembles the
mix and the totals come out exactly. The slots of a source are numbered through;
slot t takes block p(t mod n) of the n blocks, where p is a pseudorandom permutation
of its own for each source and pass. Slots and blocks meet in a join by block index.
The mix can be had as the blocks of each shard, or as what it takes of each document.

Everything follows from the seed and the table, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store
from loanrisk.llm.words import NOT_SPACE, mix, text_slices, word_spans

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SHARD_BLOCKS = 1 << 17
BUCKET_ROWS = 100_000
# Column that tells rows apart where doc_id does not.
ROW = "mixed row"


def targets(sizes: list[int], share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> list[float]:
    """Words that each source gives to the mix.

    ``share`` times all words are dealt by weight (repeating over the sources in
    order). No source gives more than ``most`` times its size; what is left over goes
    to the others by weight.
    """
    weight = np.resize(np.array(weights, float), len(sizes))
    size = np.array(sizes, float)
    out, full = np.zeros(len(sizes)), size == 0
    while not full.all():
        rest = share * size.sum() - out[full].sum()
        out[~full] = rest * weight[~full] / weight[~full].sum()
        over = ~full & (out > most * size)
        if not over.any():
            break
        out[over] = most * size[over]
        full |= over
    return out.tolist()


def draw_shards(slots: list[int], shard_blocks: int, seed: int) -> Iterator[list[int]]:
    """For each output shard, the number of its slots that each source fills."""
    rng, left = np.random.default_rng(seed), np.array(slots, np.int64)
    while left.sum() > shard_blocks:
        drawn = np.zeros_like(left)
        while (missing := shard_blocks - drawn.sum()) > 0:
            open_ = left - drawn
            drawn = np.minimum(drawn + rng.multinomial(missing, open_ / open_.sum()), left)
        left -= drawn
        yield drawn.tolist()
    yield left.tolist()


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1, applied to ``index``.

    A four-round Feistel network permutes the next power of four; values that fall
    outside are sent through again until they fall inside.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the column text replaced by its number of words."""
    for batch in batches:
        counts = [np.diff(word_spans(data, offsets, NOT_SPACE)[2]) for _, data, offsets in text_slices(batch["text"])]
        size = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        yield batch.set_column(batch.schema.get_field_index("text"), "size", size)


def _slot_blocks(seed: int):
    """Arrow function: the block that fills each slot of a run of slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for start in range(row["first"], row["first"] + row["count"], 1 << 16):
                    slots = np.arange(start, min(start + (1 << 16), row["first"] + row["count"]))
                    turn, blocks = slots // row["blocks"], np.empty_like(slots)
                    for t in np.unique(turn):
                        key = (seed * 1_000_003 + row["source_id"]) * 1_000_003 + int(t)
                        blocks[turn == t] = permute(slots[turn == t] % row["blocks"], row["blocks"], key)
                    same = lambda x: pa.array(np.full(len(slots), x, np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [same(row["shard"]), same(row["source_id"]), pa.array(blocks)],
                        ["shard", "source_id", "block"],
                    )

    return run


@dataclass
class Mixture:
    """What a mix takes.

    ``sizes`` has row, doc_id, size, source_size and target for every document. ``slots``
    has the source_id and block that fill each slot of each output shard. ``pieces``
    has the part of each row that lies in a drawn block: words ``start`` to ``end``
    (exclusive), taken ``times`` times.
    """

    sizes: DataFrame
    slots: DataFrame
    pieces: DataFrame


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number for each row, as the functions that return texts need them."""
    return store(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> Mixture:
    """Mix ``docs`` (doc_id, text, source) by the weights of their sources.

    Sources are in order of their names by code point, null last. Documents without
    words, also those with a null text, take no part and have size 0. The number of
    sources must be small enough for a list of them; documents of one source may be
    any share of all. Rows with the same doc_id or none are documents of their own. Other
    columns are ignored, but for the numbers of ``numbered``.
    """
    spark = docs.sparkSession
    row = F.col(ROW) if ROW in docs.columns else F.lit(None).cast("long")
    texts = docs.select("doc_id", row.alias("row"), F.col("source").cast("string"), F.col("text").cast("string"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sized = texts.mapInArrow(_sizes, f"doc_id {id_type}, row long, source string, size long")
    sized = store(sized.withColumn("row", F.coalesce("row", F.monotonically_increasing_id())), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    blocks = [-(-s // block_words) for s in sizes]
    goal = targets(sizes)
    # A source's last block may be short: slots count blocks of its mean length.
    slots = [round(g * b / s) if s else 0 for g, b, s in zip(goal, blocks, sizes)]

    plan, first = [], [0] * len(slots)
    for shard, counts in enumerate(draw_shards(slots, shard_blocks, seed)):
        for i, count in enumerate(counts):
            if count:
                plan.append((shard, i, first[i], count, blocks[i]))
                first[i] += count
    plan = spark.createDataFrame(plan, "shard long, source_id long, first long, count long, blocks long")
    filled = store(
        plan.repartition(F.col("shard"), F.col("source_id")).mapInArrow(
            _slot_blocks(seed), "shard long, source_id long, block long"
        ),
        "slots",
    )

    facts = [(r["source"], i, s, g) for i, (r, s, g) in enumerate(zip(totals, sizes, goal))]
    facts = spark.createDataFrame(facts, "source string, source_id long, source_size long, target double")
    named = sized.join(F.broadcast(facts), sized["source"].eqNullSafe(facts["source"])).drop("source")

    # Offsets of the documents in their source: running sums inside buckets of
    # documents, on top of the sizes of the buckets before. No source is one task.
    buckets = max(1, -(-sum(r["n"] for r in totals) // BUCKET_ROWS)) * 8
    named = named.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(buckets)))
    bucket_sizes = named.groupBy("source_id", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = bucket_sizes.select("source_id", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source_id", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        named.where("size > 0")
        .withColumn("local", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(bases, ["source_id", "bucket"])
        .withColumn("offset", F.col("base") + F.col("local"))
    )
    parts = placed.select(
        "row", "source_id", "offset", "size",
        F.explode(F.expr(f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})")).alias("block"),
    )
    drawn = filled.groupBy("source_id", "block").agg(F.count("*").alias("times"))
    pieces = parts.join(drawn, ["source_id", "block"]).select(
        "row", "source_id", "block", "offset",
        F.greatest(F.col("block") * block_words - F.col("offset"), F.lit(0)).alias("start"),
        F.least((F.col("block") + 1) * block_words - F.col("offset"), "size").alias("end"),
        "times",
    )
    return Mixture(named.select("row", "doc_id", "size", "source_size", "target"), filled, pieces)


def _with_pieces(docs: DataFrame, mixture: Mixture, columns: list[str]) -> DataFrame:
    """``columns`` of the drawn rows of ``docs``, and last a list of what is drawn from each."""
    fields = F.struct("start", "end", "times", "source_id", "block", "offset")
    pieces = mixture.pieces.groupBy("row").agg(F.collect_list(fields).alias("pieces"))
    joined = docs.join(pieces, docs[ROW] == pieces["row"])
    return joined.select(*(docs[c] for c in columns), pieces["pieces"].alias("drawn pieces"))


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the drawn words of each text, once more for each further draw."""
    for batch in batches:
        texts, pieces = [], batch["drawn pieces"].to_pylist()
        for row, data, offsets in text_slices(batch["text"]):
            starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
            for i in range(len(offsets) - 1):
                a, b = starts[bounds[i] : bounds[i + 1]], ends[bounds[i] : bounds[i + 1]]
                runs: list[list[int]] = []
                own = sorted((p["start"], p["end"], p["times"]) for p in pieces[row + i])
                for turn in range(max(p[2] for p in own)):
                    for start, end, times in own:
                        if times > turn:
                            if runs and runs[-1][1] == start:
                                runs[-1][1] = end
                            else:
                                runs.append([start, end])
                texts.append("\n".join(data[a[s] : b[e - 1]].tobytes().decode() for s, e in runs))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["drawn pieces"])


def mixed_texts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``docs`` as the mix takes them: each text holds the words drawn from it.

    ``docs`` are the numbered ones that were mixed. Words drawn twice occur twice;
    documents of which nothing is drawn are left out. All columns stay but the number.
    """
    columns = [c for c in docs.columns if c != ROW]
    return _with_pieces(docs, mixture, columns).mapInArrow(_cut_texts, docs.drop(ROW).schema)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the part of a block that each drawn piece of a text is."""
    for batch in batches:
        pieces = batch["drawn pieces"].to_pylist()
        for row, data, offsets in text_slices(batch["text"]):
            starts, ends, bounds = word_spans(data, offsets, NOT_SPACE)
            parts = []
            for i in range(len(offsets) - 1):
                a, b = starts[bounds[i] : bounds[i + 1]], ends[bounds[i] : bounds[i + 1]]
                for p in pieces[row + i]:
                    part = data[a[p["start"]] : b[p["end"] - 1]].tobytes().decode()
                    parts.append((p["source_id"], p["block"], p["offset"], part))
            columns = list(zip(*parts)) or [()] * 4
            types = pa.int64(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["source_id", "block", "offset", "part"])


def shard_texts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The blocks of each output shard of the mix: shard, source_id, block, text.

    ``docs`` are the numbered ones that were mixed. ``source_id`` counts the sources in
    order of their names. Parts of different documents in a block stand on lines of their own.
    """
    parts = _with_pieces(docs, mixture, ["text"]).mapInArrow(_cut_blocks, "source_id long, block long, offset long, part string")
    blocks = parts.groupBy("source_id", "block").agg(F.sort_array(F.collect_list(F.struct("offset", "part"))).alias("parts"))
    text = F.array_join(F.col("parts.part"), "\n").alias("text")
    return mixture.slots.join(blocks, ["source_id", "block"]).select("shard", "source_id", "block", text)


def taken_words(mixture: Mixture) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes."""
    taken = mixture.pieces.groupBy("row").agg(F.sum(F.expr("(end - start) * times")).alias("taken"))
    return mixture.sizes.join(taken, "row", "left").drop("row").fillna(0, ["taken"])
