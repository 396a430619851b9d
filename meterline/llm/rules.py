"""Quality rules: fixed rules first, then an isolation forest on the same statistics.

Counting gives each document a few rule statistics: word length, symbols, capitals, repeated lines
and phrases. An isolation tree splits documents at random values of random statistics. An unusual
document is alone after few splits, so a short mean path over many trees marks it. How short is
too short is calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = re.compile(r"[\x20\x09-\x0D]")
SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_capitals",
          "n_letters", "n_marks")
LEAST_WORDS = 50
MOST_REPEATED = 0.5


def _slices(text: str, size: int = 1_000_000) -> Iterator[str]:
    """Cut a text at white space, so that a very long one is never held as a list of words."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + size)
        end = space.start() if space else len(text)
        yield text[at:end]
        at = end


def _repeated(ids: np.ndarray) -> int:
    """Words inside windows of three words that occur twice or more."""
    if len(ids) < 4:
        return 0
    pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(ids), dtype=bool)
    for at in range(3):
        inside[at:len(ids) - 2 + at] |= twice
    return int(inside.sum())


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for a whole text; all 0 for a null or empty one."""
    text = text or ""
    known: dict[str, int] = {}
    parts, chars, bytes_seen = [], 0, np.zeros(256, dtype=np.int64)
    for piece in _slices(text):
        words = WORD.findall(piece)
        chars += sum(map(len, words))
        for word in words:
            known.setdefault(word, len(known))
        parts.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        bytes_seen += np.bincount(np.frombuffer(piece.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    ids = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    lines = Counter(text.split("\n"))
    repeats = sum(n - 1 for line, n in lines.items() if n > 1 and WORD.search(line))
    capitals, small = int(bytes_seen[65:91].sum()), int(bytes_seen[97:123].sum())
    marks = int(bytes_seen[33:127].sum() - bytes_seen[48:58].sum()) - capitals - small
    return (len(ids), chars, int(bytes_seen[SYMBOLS].sum()), repeats, _repeated(ids), len(known),
            capitals, capitals + small, marks)


def count_rules(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every row's whole text; other columns are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([rule_counts(t) for t in batch["text"]], dtype=np.int64).reshape(len(batch), len(COUNTS))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(counts, columns=COUNTS)], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        count, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))


def rule_features(counts: pd.DataFrame) -> np.ndarray:
    """Statistics that do not depend on the length of a text.

    Repeated lines and digits are left to readers of the counts: good documents hold some too.
    """
    c = {name: counts[name].to_numpy(dtype=float) for name in COUNTS}
    words = np.maximum(c["n_words"], 1)
    return np.column_stack([
        c["word_chars"] / words, c["n_symbols"] / words, c["n_marks"] / words,
        c["n_capitals"] / np.maximum(c["n_letters"], 1), c["n_repeat_words"] / words,
        np.log1p(c["n_distinct"]) / np.log1p(words)])


def _usual_path(n: np.ndarray) -> np.ndarray:
    """Mean path length to one of ``n`` rows in a random tree."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Trees as arrays (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    rows: int

    @property
    def depth(self) -> int:
        return int(np.log2(self.feature.shape[1] + 1)) - 1

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The node of each tree at which a row ends."""
        tree, node = np.arange(len(self.feature)), np.zeros((len(x), len(self.feature)), dtype=np.int64)
        for _ in range(self.depth):
            feature = self.feature[tree, node]
            right = np.take_along_axis(x, np.maximum(feature, 0), axis=1) >= self.split[tree, node]
            node = np.where(feature < 0, node, 2 * node + 1 + right)
        return node

    def weighed(self, ends: np.ndarray) -> IsolationForest:
        """The same trees, with paths by how many rows of a whole table end at each node (tree, node)."""
        total = max(int(ends[:1].sum()), 1)
        level = np.floor(np.log2(np.arange(ends.shape[1]) + 1))
        return IsolationForest(self.feature, self.split, level + _usual_path(np.round(ends * self.rows / total)), self.rows)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; near 1 for rows that few splits isolate."""
        tree = np.arange(len(self.feature))
        total = np.zeros(len(x))
        for at in range(0, len(x), 4096):
            total[at:at + 4096] = self.path[tree, self.leaves(x[at:at + 4096])].mean(axis=1)
        return 2 ** (-total / max(float(_usual_path(np.array(self.rows))), 1e-9))


def fit_forest(x: np.ndarray, trees: int = 200, rows: int = 256, seed: int = 7) -> IsolationForest:
    """Grow each tree on ``rows`` random rows of ``x``, to the depth at which a usual row is alone."""
    rng = np.random.default_rng(seed)
    rows = max(min(rows, len(x)), 1)
    depth = max(int(np.ceil(np.log2(rows))), 1)
    nodes = 2 ** (depth + 1) - 1
    forest = IsolationForest(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes)), rows)
    for tree in range(trees if len(x) else 0):
        open_nodes = [(0, 0, x[rng.choice(len(x), rows, replace=False)])]
        while open_nodes:
            node, level, inside = open_nodes.pop()
            low, high = inside.min(axis=0), inside.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                forest.path[tree, node] = level + _usual_path(np.array(len(inside)))
                continue
            feature = rng.choice(varied)
            split = rng.uniform(low[feature], high[feature])
            right = inside[:, feature] >= split
            if right.all():  # the draw hit the lowest value
                split = np.nextafter(low[feature], np.inf)
                right = inside[:, feature] >= split
            forest.feature[tree, node], forest.split[tree, node] = feature, split
            open_nodes += [(2 * node + 1, level + 1, inside[~right]), (2 * node + 2, level + 1, inside[right])]
    return forest


def calibrate(scores: np.ndarray, good: np.ndarray, cost: float = 5.0, rows: np.ndarray | None = None) -> float:
    """The highest score still kept: losing a share of good rows weighs ``cost`` times missing that share of bad ones.

    ``rows`` says how many documents each score stands for. Without rows of both kinds every document is kept.
    """
    rows = np.ones(len(scores)) if rows is None else rows
    if good.all() or not good.any():
        return 1.0
    order = np.argsort(scores, kind="stable")
    kept_good, kept_bad = (np.cumsum((rows * kind)[order]) / (rows * kind).sum() for kind in (good, ~good))
    value = cost * kept_good - kept_bad
    last_of_equal = np.append(scores[order][1:] > scores[order][:-1], True)
    best = int(np.argmax(np.where(last_of_equal, value, -np.inf)))
    following = scores[order][best + 1:best + 2]
    return float((scores[order][best] + following[0]) / 2) if len(following) else 1.0


def with_base_rule(counts: DataFrame) -> DataFrame:
    """Add ``base_failed``: fewer than 50 words, or more than half of the words in repeated phrases."""
    return counts.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                             | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def judge_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 51_200) -> DataFrame:
    """Counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` for every row of ``docs``.

    Each tree splits at values drawn from a few documents, as isolation needs, out of ``max_rows`` in hash order
    of the id. How many documents end at each node is counted over all that pass the fixed rules, and
    the threshold comes from all labelled ones (``labels``: doc_id, quality 0 or 1), by scores of five decimals.
    A null text counts as empty. Without documents, the result is empty; without labels of both kinds, only
    the fixed rules drop documents.
    """
    counts = stored(with_base_rule(count_rules(docs)), "rule-counts")
    passing = counts.where(~F.col("base_failed")).withColumn("_h", F.xxhash64("doc_id"))
    # A hash range a little wider than needed, so that few rows beyond the draw reach the driver.
    share = min(1.0, 1.2 * max_rows / max(passing.count(), 1))
    drawn = passing.where(F.pmod("_h", F.lit(1_000_003)) < share * 1_000_003).orderBy("_h", *COUNTS).limit(max_rows)
    forest = fit_forest(rule_features(drawn.select(*COUNTS).toArrow().to_pandas()))
    grown = docs.sparkSession.sparkContext.broadcast(forest)

    def count_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, nodes = grown.value.feature.shape
        ends = np.zeros(trees * nodes, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                leaves = grown.value.leaves(rule_features(batch[at:at + 4096])) + np.arange(trees) * nodes
                ends += np.bincount(leaves.ravel(), minlength=len(ends))
        node = np.flatnonzero(ends)
        yield pd.DataFrame({"node": node, "n": ends[node]})

    # At most as many rows as the trees have nodes.
    found = (passing.select(*COUNTS).mapInPandas(count_ends, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
             .toArrow().to_pandas())
    ends = np.zeros(forest.feature.shape, dtype=np.int64)
    ends.ravel()[found["node"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(forest.weighed(ends))

    @F.pandas_udf("double")
    def anomaly(rows: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in rows:
            yield pd.Series(shared.value.scores(rule_features(batch)).round(5), dtype="float64")

    judged = stored(counts.withColumn("anomaly", anomaly(F.struct(*COUNTS))), "rule-scores")
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), "quality").distinct()
    labelled = (judged.where(~F.col("base_failed")).join(known, F.col("doc_id") == F.col("_id"))
                .groupBy("anomaly", "quality").agg(F.count("*").alias("n")).toArrow().to_pandas())
    limit = calibrate(labelled["anomaly"].to_numpy(float), labelled["quality"].to_numpy() == 1, rows=labelled["n"].to_numpy(float))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and the verdict for every document; see ``judge_documents``."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
