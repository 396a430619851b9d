"""Connected components of links, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Update ``labels`` (for each item the smallest known item of its component) with links a-b."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while not np.array_equal(labels, jumped := labels[labels]):
            labels[:] = jumped
        open_links = labels[a] != labels[b]
        a, b = a[open_links], b[open_links]


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``root``) of every ``id`` that occurs in ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: larger neighbours, then smaller ones, are hung onto the
    smallest neighbour. That takes a number of passes logarithmic in the longest chain, and no
    component is ever gathered in one place.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outer = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.where("u != m")).distinct())
        low = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(inner.union(low).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct())
