"""Hard negatives for contrastive training: close rows of another label, not too close.

An anchor's positives are the rows of its own label with the highest inner product. For each
positive, the negatives are the best rows of other labels whose score lies within two shares
of the positive's score.

Both searches prune by coordinates. The vectors of a shard are sorted by length and cut into
buckets. Each bucket keeps one sorted list per coordinate of its vectors, scaled to length
one. The score that an anchor still needs and the bucket's longest vector give the smallest
cosine of a match; that leaves a feasible range of values for each coordinate. The ranges of
the anchor's largest coordinates select candidates from the sorted lists, and only rows in all
of them are scored exactly.

Each shard's vectors are brought to one task and indexed once, and the anchors pass by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

# Vector components in a shard, rows in a length bucket, anchors that search together.
SHARD_VALUES = 1 << 20
BUCKET_ROWS = 1024
ANCHOR_ROWS = 256
# Coordinates of an anchor whose feasible ranges are intersected.
FOCUS = 3
# Allowance for rounding in the feasible ranges.
SLACK = 1e-9

ROWS = "shard long, anchor boolean, vec_id long, label long, vector array<double>, windows array<double>"


class LengthBucket:
    """Vectors of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths[0]
        unit = (vectors / np.where(lengths > 0, lengths, 1)[:, None]).T
        order = np.argsort(unit, axis=1)
        # The lists of all coordinates stand in one ascending array: values of coordinate f lie around 4 * f.
        self.values = (np.take_along_axis(unit, order, 1) + 4 * np.arange(len(unit))[:, None]).ravel()
        self.places = np.empty(order.shape, np.int64)
        np.put_along_axis(self.places, order, np.arange(order.size).reshape(order.shape), 1)

    def candidates(self, anchors: np.ndarray, focus: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """For each anchor, scaled to length one, the rows that may reach the cosine."""
        at = np.arccos(np.clip(np.take_along_axis(anchors, focus, 1), -1, 1))
        reach = np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(np.pi, at + reach)) - SLACK + 4 * focus
        high = np.cos(np.maximum(0, at - reach)) + SLACK + 4 * focus
        first, last = np.searchsorted(self.values, low), np.searchsorted(self.values, high, side="right")
        found = np.ones((len(anchors), len(self.ids)), bool)
        for k in range(focus.shape[1]):
            places = self.places[focus[:, k]]
            found &= (places >= first[:, k, None]) & (places < last[:, k, None])
        return found


class Shard:
    """The vectors of one shard in buckets of falling length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        cuts = [order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
        self.buckets = [LengthBucket(ids[rows], labels[rows], vectors[rows], lengths[rows]) for rows in cuts]

    def search(self, ids, labels, anchors, windows, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and their ids for each anchor and window of scores (low, high)."""
        lengths = np.sqrt((anchors**2).sum(1))
        unit = anchors / np.where(lengths > 0, lengths, 1)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        lowest = np.where(windows[:, :, 0] <= windows[:, :, 1], windows[:, :, 0], np.inf)
        best = np.full((len(anchors), windows.shape[1], k), -np.inf)
        found = np.full(best.shape, np.iinfo(np.int64).max)
        for bucket in self.buckets:
            needed = np.maximum(lowest, best[:, :, -1]).min(1)
            most = lengths * bucket.longest
            active = np.flatnonzero(needed <= most * (1 + SLACK))
            if not len(active):
                continue
            # Shorter vectors reach a positive score only at a larger cosine, but a negative one at any.
            bounded = (needed > 0) & (most > 0)
            cosine = np.where(bounded, needed / np.where(bounded, most, 1), -1)[active]
            inside = bucket.candidates(unit[active], focus[active], cosine)
            inside &= (bucket.labels == labels[active, None]) == same_label
            inside &= bucket.ids != ids[active, None]
            columns = np.flatnonzero(inside.any(0))
            if not len(columns):
                continue
            scores = np.where(inside[:, columns], anchors[active] @ bucket.vectors[columns].T, -np.inf)
            for w in range(windows.shape[1]):
                low, high = windows[active, w].T[:, :, None]
                fits = (scores >= low) & (scores <= high) & (scores >= best[active, w, -1:])
                rows = np.flatnonzero(fits.any(1))
                all_scores = np.concatenate([best[active[rows], w], np.where(fits[rows], scores[rows], -np.inf)], 1)
                new_ids = np.broadcast_to(bucket.ids[columns], (len(rows), len(columns)))
                all_ids = np.concatenate([found[active[rows], w], new_ids], 1)
                order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                best[active[rows], w] = np.take_along_axis(all_scores, order, 1)
                found[active[rows], w] = np.take_along_axis(all_ids, order, 1)
        return best, found


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _search(k: int, same_label: bool):
    """Arrow function over rows in order of shard, its vectors before the anchors that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gathered, shard = None, [], None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            anchor = batch["anchor"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(shards) != 0) | (np.diff(anchor.astype(int)) != 0)) + 1
            for first, last in zip([0, *changes], [*changes, len(batch)]):
                if last == first:
                    continue
                if shards[first] != current:
                    current, gathered, shard = shards[first], [], None
                for start in range(first, last, ANCHOR_ROWS if anchor[first] else last - first):
                    part = batch.slice(start, min(last - start, ANCHOR_ROWS) if anchor[first] else last - first)
                    ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                    vectors = _matrix(part["vector"], len(part))
                    if not anchor[first]:
                        gathered.append((ids, labels, vectors))
                        continue
                    if shard is None:
                        if not gathered:
                            continue
                        shard, gathered = Shard(*map(np.concatenate, zip(*gathered))), []
                    windows = _matrix(part["windows"], len(part)).reshape(len(part), -1, 2)
                    best, found = shard.search(ids, labels, vectors, windows, k, same_label)
                    row, window, place = np.nonzero(best > -np.inf)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[row]),
                            pa.array(window),
                            pa.array(found[row, window, place]),
                            pa.array(best[row, window, place]),
                        ],
                        ["anchor_id", "window", "vec_id", "score"],
                    )

    return run


def _best(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of the same or of other labels per anchor and window of scores.

    Anchors only visit the shards of their own label, or all shards.
    """
    by = ["dim", "label"] if same_label else ["dim"]
    pieces = F.ceil(F.count("*") * F.col("dim") / SHARD_VALUES).alias("pieces")
    pieces = vectors.groupBy(by).agg(pieces)
    names = ROWS.replace(",", "").split()[::2]

    def dealt(rows: DataFrame, piece) -> DataFrame:
        return rows.join(pieces, by).withColumn("piece", piece).withColumn("shard", F.xxhash64(*by, "piece")).select(names)

    stay = vectors.withColumns({"anchor": F.lit(False), "windows": F.lit(None).cast("array<double>")})
    stay = dealt(stay, F.pmod(F.xxhash64("vec_id"), F.col("pieces")))
    visit = dealt(anchors.withColumn("anchor", F.lit(True)), F.explode(F.expr("sequence(0L, pieces - 1)")))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = stay.unionByName(visit).repartition(tasks, "shard").sortWithinPartitions("shard", "anchor")
    found = met.mapInArrow(_search(k, same_label), "anchor_id long, window long, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """Negatives for the positives of each anchor among ``vectors`` (vec_id, label, embedding).

    ``anchors`` holds the vec_ids (column vec_id) of the rows to serve. Scores are inner
    products in double precision; equal ones are in order of vec_id. An anchor's positives are
    its ``n_positives`` best other rows of the same label. Each gets the best ``n_negatives``
    rows of other labels with a score of ``low`` to ``high`` percent of its own. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no
    part. Of rows that repeat a vec_id, the one with the smallest label and vector counts.
    Vectors only meet others with as many components. Other columns are ignored.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.dropna().where(~bad & (F.size("vector") > 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = store(rows.withColumn("dim", F.size("vector")), "vectors")
    asked = store(rows.join(anchors.select(F.col("vec_id").cast("long")), "vec_id", "left_semi"), "anchors")

    every_score = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    positives = _best(rows, asked.withColumn("windows", every_score), n_positives, same_label=True)
    positives = store(positives.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score"))).alias("found"))
    # Windows of missing positives are empty, so that all anchors have the same number.
    edge = lambda i, share, none: F.coalesce(F.get("found", F.lit(i))["positive_score"] * share / 100, F.lit(none))
    windows = F.array(*(edge(i, *side) for i in range(n_positives) for side in ((low, float("inf")), (high, float("-inf")))))
    searching = asked.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("windows", windows)
    negatives = _best(rows, searching.drop("found"), n_negatives, same_label=False)
    negatives = negatives.select(
        "anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return negatives.join(positives.withColumnRenamed("rank", "place"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
