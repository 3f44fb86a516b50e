"""Nearest neighbours by vantage-point trees, one tree per shard of the vectors.

A node of a tree holds a vantage point and a radius that halves its vectors by their
distance from that point. The triangle inequality tells how near the vectors on the
other side of the radius can be; a search skips them if that bound, times ``relax``,
exceeds the distance of its k-th best match. ``relax`` = 1 gives exact results, and a
larger factor skips more and may miss some.

Queries are packed in blocks. Each block meets each shard once, and the best matches of
all shards are merged, so neither the vectors nor the queries are ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
LEAF_ROWS = 128
# At most so many differences of vector components are held at once.
WORKING_VALUES = 1 << 21


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` from every row of ``b``, in double precision."""
    out = np.empty((len(a), len(b)))
    step = max(1, WORKING_VALUES // max(1, b.size))
    for i in range(0, len(a), step):
        difference = a[i : i + step, None] - b
        out[i : i + step] = np.sqrt(np.einsum("ijk,ijk->ij", difference, difference))
    return out


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None):
    """A vantage-point tree: (vantage row, radius, inside, outside), or the rows of a leaf."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF_ROWS:
        return rows
    vantage = rows[0]
    far = np.concatenate([distances(vectors[rows[i : i + 4096]], vectors[vantage : vantage + 1])[:, 0] for i in range(0, len(rows), 4096)])
    radius = float(np.median(far))
    inside = far <= radius
    if inside.all():
        inside = far < radius
    if not inside.any():
        return rows  # all equally far, as copies of one vector are
    return vantage, radius, build_tree(vectors, rows[inside]), build_tree(vectors, rows[~inside])


class Search:
    """The k nearest vectors of one shard for a block of queries."""

    def __init__(self, ids, vectors, query_ids, queries, k: int, relax: float):
        self.ids, self.vectors, self.query_ids, self.queries = ids, vectors, query_ids, queries
        self.k, self.relax = k, relax
        self.far = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, node, active: np.ndarray) -> None:
        """Search below ``node`` for the queries with the numbers ``active``."""
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            for i in range(0, len(node), 1024):
                self._compare(node[i : i + 1024], active)
            return
        vantage, radius, inside, outside = node
        gap = distances(self.queries[active], self.vectors[vantage : vantage + 1])[:, 0] - radius
        for near, other, side in ((inside, outside, gap <= 0), (outside, inside, gap > 0)):
            self.visit(near, active[side])
            reach = np.abs(gap[side]) * self.relax <= self.far[active[side], -1] * (1 + 1e-12)
            self.visit(other, active[side][reach])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        far = distances(self.queries[active], self.vectors[rows])
        far[self.query_ids[active][:, None] == self.ids[rows]] = np.inf
        better = (far <= self.far[active, -1:]).any(1)
        active, far = active[better], far[better]
        far = np.concatenate([self.far[active], far], 1)
        found = np.concatenate([self.found[active], np.broadcast_to(self.ids[rows], (len(active), len(rows)))], 1)
        order = np.lexsort((found, far), axis=1)[:, : self.k]
        self.far[active] = np.take_along_axis(far, order, 1)
        self.found[active] = np.take_along_axis(found, order, 1)


def _pack(batches_of):
    """Arrow function: all vectors of a group in one row, as bytes."""

    def run(table: pa.Table) -> pa.Table:
        values = table["vector"].combine_chunks()
        return pa.table(
            {
                **{c: table[c][:1] for c in batches_of},
                "ids": pa.array([table["vec_id"].to_numpy().astype(np.int64).tobytes()]),
                "vectors": pa.array([values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).tobytes()]),
            }
        )

    return run


def _search(k: int, relax: float):
    """Arrow function: the best matches of each block of queries in a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in ("dim", "ids", "vectors", "query_ids", "queries")}
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                shape = -1, row["dim"]
                vectors = np.frombuffer(row["vectors"]).reshape(shape)
                search = Search(ids, vectors, query_ids, np.frombuffer(row["queries"]).reshape(shape), k, relax)
                search.visit(build_tree(vectors), np.arange(len(query_ids)))
                real = np.isfinite(search.far)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, real.sum(1))),
                        pa.array(search.found[real]),
                        pa.array(search.far[real]),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision; equally near vectors are in order of vec_id. A query is no match for
    itself, and equal rows count once. Vectors that are null or zero or have a null or non-finite component take no
    part, and vectors only meet others with as many components. Other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(~bad)
        rows = rows.where(F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id", "vector"])
        return rows.withColumn("dim", F.size("vector"))

    vectors, queries = usable(vectors), usable(queries)

    def packed(rows: DataFrame, group: str, size: int, names: list[str]) -> tuple[DataFrame, DataFrame]:
        """Groups of about ``size`` vectors, one row each, and the number of groups per dimension."""
        groups = rows.groupBy("dim").agg(F.ceil(F.count("*") / size).cast("int").alias("groups"))
        keyed = rows.join(F.broadcast(groups), "dim").withColumn(group, F.pmod(F.xxhash64("vec_id"), F.col("groups")).cast("int"))
        keyed = keyed.groupBy("dim", group).applyInArrow(_pack(["dim", group]), f"dim int, {group} int, ids binary, vectors binary")
        return store(keyed.toDF("dim", group, *names), group), groups

    shards, counts = packed(vectors, "shard", SHARD_ROWS, ["ids", "vectors"])
    blocks, _ = packed(queries, "block", BLOCK_QUERIES, ["query_ids", "queries"])
    everywhere = blocks.join(F.broadcast(counts), "dim").withColumn("shard", F.explode(F.expr("sequence(0, groups - 1)")))
    met = everywhere.join(shards, ["dim", "shard"]).select("dim", "ids", "vectors", "query_ids", "queries")
    found = met.repartition(F.xxhash64("ids"), F.xxhash64("query_ids")).mapInArrow(
        _search(k, relax), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
