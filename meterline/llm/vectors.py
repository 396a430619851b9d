"""Near duplicates of embeddings by a dual traversal of cover trees.

On the unit sphere a cosine is a distance, so a cover tree applies: nested groups around centres, with
radii that halve from level to level. Two groups whose centres are farther apart than both covering
radii and the threshold together hold no pair, and are left at once. The pairs found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored
from meterline.llm.graph import components, join_labels

LEAF = 64


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, reach: float = 2.0) -> Node:
    """Group ``rows`` of unit ``vectors`` around centres at least ``reach / 2`` apart, and so on below."""
    centre = vectors[rows[0]]
    away = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(centre, float(away.max()), rows)
    while reach > 1e-3 and node.radius <= reach / 2:
        reach /= 2
    if len(rows) <= LEAF or reach <= 1e-3:
        return node
    left, groups = rows, []
    # Groups of few vectors each prune no better than comparing all of them at once.
    while len(left) and len(groups) <= len(rows) // LEAF + 1:
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= reach / 2
        groups.append(left[near])
        left = left[~near]
    if not len(left) and len(groups) > 1:
        node.children = [cover_tree(vectors, g, reach / 2) for g in groups]
    return node


def close_pairs(one: Node, two: Node, vectors: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows below ``one`` and ``two`` with at least that cosine; each pair once if they are the same."""
    within = np.sqrt(2 - 2 * cosine) + 1e-9
    stack = [(one, two)]
    while stack:
        p, q = stack.pop()
        if np.linalg.norm(p.centre - q.centre) > p.radius + q.radius + within:
            continue
        if p is q and p.children:
            stack += [(a, b) for i, a in enumerate(p.children) for b in p.children[i:]]
        elif p.children and (p.radius >= q.radius or not q.children):
            stack += [(a, q) for a in p.children]
        elif q.children:
            stack += [(p, b) for b in q.children]
        else:
            a, b = np.nonzero(vectors[p.rows] @ vectors[q.rows].T >= cosine)
            if p is q:
                a, b = a[a < b], b[a < b]
            yield p.rows[a], q.rows[b]


def near_vectors(table: DataFrame, cosine: float = 0.93, block_rows: int = 2000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns per row of ``table`` its ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable)
    and ``kept`` (it is that id). Null labels and vectors that are null, zero, or hold null or
    non-finite numbers link with nothing; so do vectors of another length. Equal vectors are compared
    once. Labels with many vectors are dealt into blocks, and each task compares two blocks.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = stored(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = distinct.groupBy("label").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = distinct.join(sizes, "label").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "id", "copies", "embedding", "mine",
        F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        lengths = group["embedding"].map(len).to_numpy()
        counts, labels = np.zeros(len(group), dtype=np.int64), np.arange(len(group))
        first = (group["mine"] == group["one"]).to_numpy()
        for length in np.unique(lengths):
            same = lengths == length
            vectors = np.zeros((len(group), length))
            vectors[same] = np.stack(group["embedding"][same])
            vectors[same] /= np.abs(vectors[same]).max(axis=1, keepdims=True)
            vectors[same] /= np.linalg.norm(vectors[same], axis=1, keepdims=True)
            sides = [np.flatnonzero(same & first), np.flatnonzero(same & ~first)]
            trees = [cover_tree(vectors, side) for side in sides if len(side)]
            if group["one"].iloc[0] == group["two"].iloc[0]:
                trees = trees * 2
            if len(trees) == 2:
                for a, b in close_pairs(*trees, vectors, cosine):
                    np.add.at(counts, a, copies[b])
                    np.add.at(counts, b, copies[a])
                    join_labels(labels, a, b)
        linked = counts > 0
        return pd.DataFrame({"id": ids[linked], "n": counts[linked], "root": ids[labels[linked]]})

    found = stored(pairs.groupBy("label", "one", "two").applyInPandas(compare, "id long, n long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(links, "id", "left").join(roots, "id", "left")
               .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                       (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("_links"),
                       F.coalesce("root", "id").alias("_root")))
    return (rows.join(classes, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("_root", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings; see ``near_vectors``."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
