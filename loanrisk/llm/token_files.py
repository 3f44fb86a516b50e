"""Token ids of a corpus in compressed binary chunks.

The documents are encoded in ascending doc_id order and their ids strung together.
Fixed-size blocks of ids are split into byte planes (all lowest bytes, then all
second bytes, and so on), since the planes compress far better than whole ids, and
each plane is compressed by itself with zstandard.

A corpus is a folder of Parquet files with one row per chunk. The columns that are
not planes are the chunk index: the file part and place of a chunk, its number of
ids, and which documents end in it and where. Reading the index does not touch the
planes, and Spark's writer commits whole files only, on any file system it knows.
"""

from __future__ import annotations

import functools
import os
import re
import threading
import zlib
from array import array
from collections import ChainMap
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_IDS = 1 << 18
CACHED_PIECES = 1 << 20
# Seconds without a task after which a Python process gives up its encoder.
IDLE_SECONDS = 3.0
CHUNKS = (
    "part long, chunk long, n_ids long, doc_ids array<long>, doc_ends array<long>, planes array<binary>"
)

# White space by Unicode, which is where the tokenizer's own pattern may cut.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# It always cuts between a letter and a punctuation mark too. So a word is one piece, whatever
# mark follows it. Latin letters only: on those, all versions of Unicode agree.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PIECE = re.compile(f"[{SPACE}]*+(?:[{LETTERS}]++(?=[,.;:!?])|[^{SPACE}]++)|[{SPACE}]+")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of a block of 32-bit ids."""
    pack = zstandard.ZstdCompressor(level=3)
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [pack.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The block of ids that ``to_planes`` packed."""
    unpack = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpack.decompress(p, max_output_size=n_ids), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(rows, 1)).view("<u4").ravel()


class Encoder:
    """Encodes whole texts with a tokenizer file; each distinct piece is encoded once.

    A byte-level tokenizer never joins text across the start of a run of white space
    or between a letter and the punctuation after it, so the ids of a text are those of
    its pieces, each a word with the space before it or the punctuation after one.
    Strings that name special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        # Spark runs one task per core: threads of their own would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.tasks = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [PIECE.findall(text) for text in texts]
        out = [self._join(self.known, text) for text in pieces]
        unknown = [i for i, ids in enumerate(out) if ids is None]
        new = list(set().union(*(pieces[i] for i in unknown)).difference(self.known))
        coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh = {piece: array("I", found.ids).tobytes() for piece, found in zip(new, coded)}
        # Frequent pieces come early, so a full cache keeps what it has.
        known = self.known if len(self.known) + len(fresh) <= CACHED_PIECES else ChainMap(fresh, self.known)
        known.update(fresh)
        for i in unknown:
            out[i] = self._join(known, pieces[i])
        return out

    @staticmethod
    def _join(known: dict[str, bytes], pieces: list[str]) -> bytes | None:
        """The ids of all pieces, or None if one is not known."""
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            return None


@functools.cache
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python process, so that later tasks know the pieces of earlier ones."""
    return Encoder(tokenizer_json)


@contextmanager
def borrowed_encoder(tokenizer_json: str) -> Iterator[Encoder]:
    """The shared encoder, for one task.

    Spark keeps its Python processes for other work, and the pieces take hundreds of megabytes
    in each. So they are given up when no further task wants them within ``IDLE_SECONDS``.
    """
    encoder = shared_encoder(tokenizer_json)
    encoder.tasks += 1
    task = encoder.tasks
    try:
        yield encoder
    finally:
        pa.default_memory_pool().release_unused()
        give_up = threading.Timer(IDLE_SECONDS, lambda: encoder.tasks == task and shared_encoder.cache_clear())
        give_up.daemon = True
        give_up.start()


def _encode(tokenizer_json, end_id: int):
    """Arrow function: the chunks of one file part."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_encoder(tokenizer_json.value) as encoder:
            yield from chunks(batches, encoder)

    def chunks(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
        part, chunk, done = TaskContext.get().partitionId(), 0, 0
        waiting, ids, ends = bytearray(), [], []

        def cut(n: int) -> pa.RecordBatch:
            nonlocal chunk, done, ids, ends
            block = np.frombuffer(bytes(waiting[: 4 * n]), "<u4")
            del waiting[: 4 * n]
            done += n
            inside = sum(e <= done for e in ends)
            row = {"part": part, "chunk": chunk, "n_ids": n, "doc_ids": ids[:inside], "doc_ends": ends[:inside], "planes": to_planes(block)}
            ids, ends, chunk = ids[inside:], ends[inside:], chunk + 1
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                texts = [t or "" for t in some["text"].to_pylist()]
                for doc_id, coded in zip(some["doc_id"].to_pylist(), encoder.encode(texts)):
                    waiting += coded + end
                    ids.append(doc_id)
                    ends.append(done + len(waiting) // 4)
                    while len(waiting) >= 4 * CHUNK_IDS:
                        yield cut(CHUNK_IDS)
        if waiting:
            yield cut(len(waiting) // 4)

    long, longs = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema(
        [("part", long), ("chunk", long), ("n_ids", long), ("doc_ids", longs), ("doc_ends", longs), ("planes", pa.list_(pa.binary()))]
    )
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) into a new token folder at ``path``.

    ``tokenizer_json`` is the content of a tokenizer file. Each document ends with
    ``end_id``; a null or empty text has that id only. Documents are in ascending
    doc_id order, equal doc_ids by text. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_encode(shared, end_id), CHUNKS).write.parquet(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function over the chunks of whole parts in order: length and checksum per document."""
    part, at, length, crc = None, 0, 0, 0
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if row["part"] != part:
                part, at, length, crc = row["part"], 0, 0, 0
            data = memoryview(from_planes(row["planes"], row["n_ids"]).tobytes())
            chunk_start, from_, out = at, 0, []
            for doc_id, end in zip(row["doc_ids"], row["doc_ends"]):
                to = end - chunk_start
                crc = zlib.crc32(data[4 * from_ : 4 * to], crc)
                length += to - from_
                out.append((part, doc_id, end - length, length, crc))
                from_, length, crc = to, 0, 0
            crc = zlib.crc32(data[4 * from_ :], crc)
            length += row["n_ids"] - from_
            at += row["n_ids"]
            columns = zip(*out) if out else [[]] * 5
            names = ["part", "doc_id", "local", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token folder: doc_id, start, n_tokens and ids_crc32 per document.

    ``start`` is the number of ids of all documents before; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    digests = (
        chunks.repartition("part")
        .sortWithinPartitions("part", "chunk")
        .mapInArrow(_digest, "part long, doc_id long, local long, n_tokens long, ids_crc32 long")
    )
    return digests.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"
    )
