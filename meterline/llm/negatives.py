"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score nearly as high.

Rows are dealt into buckets of similar vector length. A bucket keeps, for each coordinate, its unit vectors
in sorted order. A score that must be reached and the bucket's greatest length give the
least cosine a row needs; that bounds each coordinate of the row, closest where the anchor's own
coordinate is large. Rows within the bounds of a few such focus coordinates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import stored

FOCUS = 4
SLACK = 1e-9


class Bucket:
    """Integer vectors with sorted lists of the coordinates of their directions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(float)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = float(lengths.max(initial=0.0))
        self.unit = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)
        self.exact_ints = vectors

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        # Floating-point sums are exact as long as no partial sum can reach 2 ** 53.
        if self.longest * np.linalg.norm(anchor.astype(float)) < 2 ** 52:
            found = self.vectors @ anchor if len(rows) == len(self.vectors) else self.vectors[rows] @ anchor
            return found.astype(np.int64)
        return self.exact_ints[rows] @ anchor

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more with ``anchor``, in ascending order."""
        everything = np.arange(len(self.vectors))
        length = float(np.linalg.norm(anchor.astype(float)))
        if least <= 0:
            return everything
        if least > self.longest * length * (1 + SLACK):
            return everything[:0]
        direction = anchor / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        # The angle to the axis differs by at most the angle allowed between the vectors.
        own = np.arccos(np.clip(direction[focus], -1, 1))
        allowed = np.arccos(min(least / (self.longest * length), 1.0))
        low = np.cos(np.minimum(own + allowed, np.pi)) - SLACK
        high = np.cos(np.maximum(own - allowed, 0)) + SLACK
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, side="right"))
                 for f, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        rows = self.order[spans[best][0]:spans[best][1], focus[best]]
        for i in (i for i in range(len(focus)) if i != best):
            if spans[i][1] - spans[i][0] < len(everything):
                inside = self.unit[rows, focus[i]]
                rows = rows[(inside >= low[i]) & (inside <= high[i])]
        return np.sort(rows)


def best_rows(bucket: Bucket, ids: np.ndarray, anchor: np.ndarray, anchor_id: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``count`` best partners of an anchor, without itself; ties go to smaller ids."""
    if not len(ids):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Rows far along the strongest coordinate give a score that the best ones must reach.
    strongest = int(np.argmax(np.abs(anchor)))
    ends = bucket.order[:, strongest][:10 * count] if anchor[strongest] < 0 else bucket.order[:, strongest][-10 * count:]
    seen = np.sort(bucket.scores(ends[ids[ends] != anchor_id], anchor))
    rows = bucket.candidates(anchor, float(seen[-count]) if len(seen) >= count else 0.0)
    rows = rows[ids[rows] != anchor_id]
    scores = bucket.scores(rows, anchor)
    best = np.lexsort((ids[rows], -scores))[:count]
    return rows[best], scores[best]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int) -> Iterator[tuple]:
    """Best partners of equal label within one bucket."""
    for label, same in rows.groupby("label"):
        ids, bucket = same["vec_id"].to_numpy(), Bucket(_matrix(same["vector"]))
        for anchor in anchors[anchors["label"] == label].itertuples():
            vector = np.asarray(anchor.vector, dtype=np.int64)
            for row, score in zip(*best_rows(bucket, ids, vector, anchor.vec_id, count)):
                yield anchor.vec_id, int(ids[row]), int(score)


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, low: int, high: int) -> Iterator[tuple]:
    """Best partners of other labels within one bucket, with ``low`` to ``high`` hundredths of each positive's score."""
    ids, labels, bucket = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Bucket(_matrix(rows["vector"]))
    for anchor in anchors.itertuples():
        # A negative score has no range below it: its ``low`` share is the greater number.
        positives = [p for p in anchor.positives if p["score"] >= 0]
        if not positives:
            continue
        vector = np.asarray(anchor.vector, dtype=np.int64)
        found = bucket.candidates(vector, low * min(p["score"] for p in positives) / 100)
        found = found[labels[found] != anchor.label]
        scores = bucket.scores(found, vector)
        order = np.lexsort((ids[found], -scores))
        found, scores = found[order], scores[order]
        for positive in positives:
            at = int(np.searchsorted(-100 * scores, -high * positive["score"]))
            for row, score in zip(found[at:at + count], scores[at:at + count]):
                if 100 * score >= low * positive["score"]:
                    yield anchor.vec_id, positive["vec_id"], positive["score"], int(ids[row]), int(score)


def _first(found: DataFrame, group: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, bucket_rows: int = 4000, anchor_rows: int = 4000) -> DataFrame:
    """Hard negatives of the rows of ``table`` (vec_id, label, embedding) that ``is_anchor`` selects.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two such
    vectors, which must fit 64 bits. An anchor's positives are its ``positives`` best rows of the same
    label. For each of them come the ``negatives`` best rows of other labels whose score is
    between ``low`` and ``high`` hundredths of the positive's. Equal scores are ranked by vec_id.

    Rows with a null label or vector, or a null or non-finite component, take no part. Vectors of
    different lengths are not compared. Rows that share an id are never each other's partners. Anchors without positives or
    negatives give no rows. Every block of anchors meets every bucket of rows, each time in a task of its own.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    integers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (table.where(F.col("label").isNotNull() & F.forall("embedding", finite) & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    integers.alias("vector"), is_anchor.alias("is_anchor"))
            .withColumn("size", F.size("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))
    buckets = max(1, -(-table.count() // bucket_rows))
    dealt = stored(rows.repartitionByRange(buckets, "size", "label", F.desc("length"), F.xxhash64("vec_id"))
                   .withColumn("bucket", F.spark_partition_id()), "vector-buckets")
    anchors = dealt.where("is_anchor").select("vec_id", "label", "vector", "size")
    blocks = max(1, -(-anchors.count() // anchor_rows))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def search(queries: DataFrame, meet: list[str], compare, schema: str) -> DataFrame:
        """Bring blocks of ``queries`` and buckets together where they agree in ``meet``, and run ``compare`` on each pair."""
        places = dealt.select("bucket", *meet).distinct()
        sent = queries.join(places, meet)
        needed = dealt.join(sent.select("bucket", "size", "block").distinct(), ["bucket", "size"])
        names = [part.split()[0] for part in schema.split(", ")]

        def task(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            both = len(left) and len(right)
            return pd.DataFrame(list(compare(left, right)) if both else [], columns=names)

        keys = ["bucket", "size", "block"]
        # Both sides come from one table; new names for the columns of one keep them apart.
        other = needed.select(*keys, "vec_id", "label", "vector").toDF(*keys, "vec_id", "label", "vector")
        return sent.groupBy(*keys).cogroup(other.groupBy(*keys)).applyInPandas(task, schema)

    near = search(anchors, ["size", "label"], lambda a, r: _positives(a, r, positives),
                  "anchor_id long, positive_id long, score long")
    chosen = stored(_first(near, ["anchor_id"], "score", "positive_id", positives), "positives")
    asked = anchors.join(chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("vec_id"), "score")).alias("positives")), "vec_id")
    found = search(asked, ["size"], lambda a, r: _negatives(a, r, negatives, low, high),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
