"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.sources.sinks import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a, b).

    Returns node, root, one row per node that has an edge. Each round takes the
    smallest label among a node's neighbours and then that label's own label, so
    the number of rounds grows with the logarithm of the longest path. Minima are
    combined before the shuffle: a node with very many edges is no hot spot.
    """
    both = stored(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b")
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("far"))
        labels = stored(
            lower.join(jump, "next", "left").select(
                "node", F.least("next", "far").alias("root"), "old"
            ),
            "labels",
        )
        if labels.where("root <> old").isEmpty():
            return labels.select("node", "root")
        labels = labels.select("node", "root")
