"""Text quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum of the random
vectors of its neighbours in the training texts. A document is the mean of its words' vectors, and a
network with one hidden layer turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import fold, read_table

TOKEN = re.compile(r"\w+|[^\w\s]+")
RARE, REPEATED = 0, 1


@dataclass
class QualityModel:
    """``vocabulary`` maps a token to its row of ``vectors``.

    Row 0 stands for all rare tokens, row 1 for a token that repeats one of the two before it.
    """

    vocabulary: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def pool(self, text: str | None) -> np.ndarray:
        """Mean word vector of a whole text; zeros for a text without tokens."""
        total, count = np.zeros(self.vectors.shape[1]), 0
        tokens = TOKEN.findall(text or "")
        # Slices bound the memory that a very long text takes.
        for at in range(0, len(tokens), 50_000):
            ids = _token_ids(tokens[at:at + 50_000], self.vocabulary)
            total += self.vectors[ids].sum(axis=0)
            count += len(ids)
        return total / max(count, 1)

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        logits = _forward(self.weights, (pooled - self.mean) / self.scale)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def _index_vector(token: str, dim: int) -> np.ndarray:
    rng = np.random.default_rng(zlib.crc32(token.encode("utf-8", "replace")))
    vector = np.zeros(dim)
    vector[rng.choice(dim, 6, replace=False)] = rng.choice([-1.0, 1.0], 6)
    return vector


def _token_ids(tokens: list[str], vocabulary: dict[str, int]) -> np.ndarray:
    ids = np.fromiter(map(vocabulary.get, tokens, repeat(RARE)), dtype=np.int64, count=len(tokens))
    for gap in (1, 2):
        same = np.fromiter(map(eq, tokens, tokens[gap:]), dtype=bool, count=max(len(tokens) - gap, 0))
        ids[gap:][same] = REPEATED
    return ids


def _word_vectors(texts: list[str], dim: int, min_count: int) -> tuple[dict[str, int], np.ndarray]:
    # Tokens are cut twice rather than kept: all of them together take many times the texts' memory.
    counts: Counter[str] = Counter()
    for text in texts:
        counts.update(TOKEN.findall(text))
    kept = sorted(t for t, n in counts.items() if n >= min_count)
    vocabulary = {t: i for i, t in enumerate(kept, start=2)}
    index = np.stack([_index_vector("", dim), _index_vector(" ", dim), *(_index_vector(t, dim) for t in kept)])
    context = np.zeros_like(index)
    for text in texts:
        ids = _token_ids(TOKEN.findall(text), vocabulary)
        if not len(ids):
            continue
        near = np.zeros((len(ids), dim))
        for gap in (1, 2):
            near[gap:] += index[ids[:-gap]]
            near[:-gap] += index[ids[gap:]]
        order = np.argsort(ids, kind="stable")
        words, starts = np.unique(ids[order], return_index=True)
        context[words] += np.add.reduceat(near[order], starts, axis=0)
    norm = np.linalg.norm(context, axis=1, keepdims=True)
    # The own random vector keeps words apart that share their neighbours.
    return vocabulary, (context / np.maximum(norm, 1e-9) + index / np.sqrt(6)).astype(np.float32)


def _forward(weights: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def _train(x: np.ndarray, y: np.ndarray, hidden: int, steps: int) -> list[np.ndarray]:
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        xb, yb = x[rows], y[rows]
        h, logits = _forward(weights, xb)
        slope = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - yb) / len(rows)
        back = np.outer(slope, weights[2]) * (1 - h * h)
        grads = [xb.T @ back, back.sum(axis=0), h.T @ slope, np.array([slope.sum()])]
        for i, g in enumerate(grads):
            g = g + 1e-4 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    grid = np.geomspace(0.25, 8, 41)
    sign = 2 * y - 1
    return float(min(grid, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))


def fit_quality(texts: list[str | None], labels: list[int], dim: int = 64, hidden: int = 24,
                min_count: int = 3, steps: int = 4000) -> QualityModel:
    """Fit the classifier; a fifth of the rows is kept apart to calibrate the temperature.

    Without rows of both labels, every text gets the share of label 1 (0.5 without rows).
    """
    texts = [t or "" for t in texts]
    y = np.array(labels, dtype=float)
    vocabulary, vectors = _word_vectors(texts, dim, min_count)
    model = QualityModel(vocabulary, vectors, np.zeros(dim), np.ones(dim),
                         [np.zeros((dim, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    if len(set(labels)) < 2:
        if len(y):
            model.weights[3][0] = 4.0 if y[0] else -4.0
        return model
    pooled = np.stack([model.pool(t) for t in texts])
    apart = np.arange(len(y)) % 5 == 4
    if len(set(y[apart])) < 2:
        apart[:] = False
    model.mean, model.scale = pooled[~apart].mean(axis=0), pooled[~apart].std(axis=0) + 1e-3
    x = (pooled - model.mean) / model.scale
    model.weights = _train(x[~apart], y[~apart], hidden, steps)
    if apart.any():
        model.temperature = _temperature(_forward(model.weights, x[apart])[1], y[apart])
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> DataFrame:
    """At most ``max_rows`` labelled texts of each class, without those of more than ``max_chars`` characters.

    Rows are taken in hash order of their id (``_h``), so the sample is the same in every run. The ids are
    chosen first, and only the chosen rows' texts are read.
    """
    known = (labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
             .join(docs.select(F.col("doc_id").alias("_id")), "_id", "left_semi").withColumn("_h", F.xxhash64("_id")))
    sizes = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    # A hash range a little wider than needed spares the tasks from sending rows beyond the sample.
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("_label") == value, min(1.0, 1.2 * max_rows / n)).otherwise(share)
    near = known.where(F.pmod("_h", F.lit(1_000_003)) < share * 1_000_003)
    chosen = [r for value in sizes for r in near.where(F.col("_label") == value).orderBy("_h", "_id").limit(max_rows).collect()]
    ids = docs.sparkSession.createDataFrame(chosen, near.schema)
    return (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("_h", "_label", "text"))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    max_chars: int) -> tuple[list[str], list[int]]:
    """The texts and labels of ``labelled_texts``, in hash order of their id."""
    picked = labelled_texts(docs, labels, label, max_rows, max_chars).collect()
    picked.sort(key=lambda r: (r["_h"], r["text"]))
    return [r["text"] for r in picked], [int(r["_label"]) for r in picked]


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Probability of label 1 from a whole text alone; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for batch in texts:
            yield pd.Series(fitted.scores(np.stack([fitted.pool(t) for t in batch])) if len(batch) else [],
                            dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` and ``predicted`` to every row of ``docs``. Columns of ``docs`` with these names are replaced."""
    return (docs.withColumn("score", quality_score(docs.sparkSession, model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, all columns unchanged."""
    return docs.where(quality_score(docs.sparkSession, model) >= threshold)


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000,
                  max_chars: int = 20_000) -> QualityModel:
    """Fit on labelled rows outside the held-out fold (CRC-32 of the id, modulo 3, is 1).

    A task fits the model, so neither the texts nor the word vectors in the making take the driver's memory.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(row for b in batches for row in zip(b["_h"].tolist(), b["text"], b["_label"].tolist()))
        yield pd.DataFrame({"model": [pickle.dumps(fit_quality([r[1] for r in rows], [int(r[2]) for r in rows]))]})

    learnable = docs.where(fold(F.col("doc_id"), 3) != 1)
    sample = labelled_texts(learnable, labels, "quality", max_rows, max_chars)
    fitted = sample.repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_quality([], [])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: id, whether it is held out from training, probability and decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")
