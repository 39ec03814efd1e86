"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and links a-b, the smallest node each reaches."""
    labels = np.arange(size)
    while True:
        least = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, labels[a], least)
        np.minimum.at(new, labels[b], least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the least node among them and
    ``a`` itself: only the neighbours above ``a``, or all given ones."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every linked ``node`` but
    the roots themselves, from links ``a``-``b`` in any direction.

    Neighbours are linked to the least node around, in turn from above and
    from below, until only stars are left; this takes a number of steps that
    grows with the logarithm of the graph. Each step is checkpointed in the
    shared folder.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = links.checkpoint()
    before = None
    while (now := state(links)) != before:
        both = links.union(links.select("b", "a"))
        large = _towards_least(both, larger_only=True).where("a != b").distinct()
        links = _towards_least(large, larger_only=False).where("a != b").distinct().checkpoint()
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
