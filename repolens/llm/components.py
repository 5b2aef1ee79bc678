"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.tables import stored


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked positions one label, the smallest position of their component.

    ``labels[i]`` must name a position whose own label is itself, as after
    ``np.arange`` or an earlier call, so links can arrive in portions.
    """
    while True:
        a, b = labels[left], labels[right]
        if np.array_equal(a, b):
            return labels
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(following := labels[labels], labels):
            labels = following


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, root)``.

    ``links`` has columns ``a`` and ``b`` (any orderable type, never NULL).
    Each round lets every node pass the smallest neighbour it knows on to its
    larger neighbours, then to its smaller ones (large-star and small-star
    steps), so long chains shrink by more than half a round. Both steps are a
    partial aggregate and a join, which Spark splits for nodes with very many
    links. Rounds are written to shared storage, so lineage stays short.
    """
    edges = _ordered(links.select("a", "b"))
    edges, mark = _round(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.union(least.select("a", F.col("m").alias("b")))
        edges, reached = _round(_ordered(small))
        if reached == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        mark = reached


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, larger node first, without links of a node to itself."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _round(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Store one round's links; the count and checksum tell when nothing changes."""
    edges = stored(edges, "links")
    total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, tuple(total)
