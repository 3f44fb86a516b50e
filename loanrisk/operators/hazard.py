"""Proportional hazards: how loan features speed up or delay the first default month.

The weights minimize the negative log partial likelihood (loans with equal times are all in
each other's risk sets) plus half their squared norm, by Newton's method. A step reads the
rows twice. The first pass sums the risks per month; from these follows how much each row
counts in the curvature, so the second pass needs one matrix and not one per month. Tasks
return sums whose size depends on the number of months and features, never on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 50
TOLERANCE = 1e-8


def _risk_sums(batch: pa.RecordBatch, means: np.ndarray, weights: np.ndarray):
    """Times, centred predictors and relative risks of the rows of a batch."""
    x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) - means
    return batch["t"].to_numpy(), x, np.exp(x @ weights)


def _totals(rows: DataFrame, task, size: int) -> np.ndarray:
    """Sum over all rows of the arrays of ``size`` numbers that ``task`` gives per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += task(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "value"])

    out = np.zeros(size)
    for row in rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[row["place"]] = row["value"]
    return out


def fit_hazard(rows: DataFrame) -> np.ndarray:
    """Weights of the predictors ``x`` (array) for ``rows`` with a time ``t`` >= 0 and an ``event`` flag.

    Without events, or without rows, all weights are 0.
    """
    shape = rows.agg(F.count("*"), F.max("t"), F.max(F.size("x"))).first()
    if not shape[0]:
        return np.zeros(0)
    n, last, width = shape
    times = last + 1

    def first(batch: pa.RecordBatch) -> np.ndarray:
        t, x, _ = _risk_sums(batch, np.zeros(width), np.zeros(width))
        event = batch["event"].to_numpy(zero_copy_only=False).astype(bool)
        return np.concatenate([np.bincount(t[event], minlength=times), x[event].sum(0), x.sum(0)])

    sums = _totals(rows, first, times + 2 * width)
    events, of_events, means = sums[:times], sums[times : times + width], sums[times + width :] / n
    of_events = of_events - events.sum() * means

    def at_risk(weights: np.ndarray) -> np.ndarray:
        """Summed risks of the rows with at least each time."""

        def task(batch: pa.RecordBatch) -> np.ndarray:
            t, _, risk = _risk_sums(batch, means, weights)
            return np.bincount(t, risk, times)

        return _totals(rows, task, times)[::-1].cumsum()[::-1]

    def loss(weights: np.ndarray, risks: np.ndarray) -> float:
        return weights @ weights / 2 + events[events > 0] @ np.log(risks[events > 0]) - weights @ of_events

    def slopes(weights: np.ndarray, risks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the loss."""
        share = np.where(events > 0, events / np.where(risks > 0, risks, 1), 0)
        counted = share.cumsum()

        def task(batch: pa.RecordBatch) -> np.ndarray:
            t, x, risk = _risk_sums(batch, means, weights)
            by_time = np.zeros((times, width))
            np.add.at(by_time, t, x * risk[:, None])
            return np.concatenate([by_time.ravel(), (x.T @ (x * (risk * counted[t])[:, None])).ravel()])

        sums = _totals(rows, task, times * width + width * width)
        ahead = sums[: times * width].reshape(times, width)[::-1].cumsum(0)[::-1]
        mean = ahead / np.where(risks > 0, risks, 1)[:, None]
        gradient = weights + events @ mean - of_events
        curvature = np.eye(width) + sums[times * width :].reshape(width, width) - mean.T @ (mean * events[:, None])
        return gradient, curvature

    weights = np.zeros(width)
    risks = at_risk(weights)
    for _ in range(MAX_STEPS if events.any() else 0):
        gradient, curvature = slopes(weights, risks)
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step < TOLERANCE:
            break
        before, length = loss(weights, risks), 1.0
        while True:
            tried = weights - length * step
            risks = at_risk(tried)
            if loss(tried, risks) <= before or length < 1e-6:
                break
            length /= 2
        weights = tried
    return weights
