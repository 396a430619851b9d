"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what toxic text has beyond
it. A window of a document that compresses better with the toxic dictionary resembles toxic text.
The windows' differences give a document's evidence, and a logistic threshold on it is calibrated on
labelled rows that neither dictionary has seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import fold, read_table
from meterline.llm.quality import training_sample

WINDOW_BYTES = 64
N_FEATURES = 6


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    mean: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    scale: np.ndarray = field(default_factory=lambda: np.ones(N_FEATURES))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES + 1))

    def scorer(self) -> ToxicityScorer:
        return ToxicityScorer(self)


class ToxicityScorer:
    """Holds the prepared compressors, which cannot be sent between processes."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.toxic, self.ordinary = _compressor(model.ordinary + model.toxic), _compressor(model.ordinary)

    def evidence(self, text: str | None) -> np.ndarray:
        """Features of a whole text from how many bytes the toxic dictionary saves per window."""
        data = (text or "").lower().encode("utf-8", "replace")
        toxic, ordinary = self.toxic.compress, self.ordinary.compress
        windows = (data[at:at + WINDOW_BYTES] for at in range(0, max(len(data), 1), WINDOW_BYTES))
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], dtype=float)
        gained = np.maximum(saved, 0)
        best = np.sort(gained)[-3:]
        return np.array([min(best[-1], 12), np.log1p(gained.sum()), min(best.sum(), 30), saved.mean(),
                         gained.mean(), np.log1p(len(data))])

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        model = self.model
        logits = (evidence - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Only matches of five bytes or more count, so that shared syllables tell nothing.
    params = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False,
        write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=params)


def _varied(texts: list[str]) -> list[str]:
    """Leave near copies out of a sample: their chance words would look typical of their class."""
    seen, kept = set(), []
    for text in texts:
        words = text.split()
        pairs = {a + " " + b for a, b in zip(words, words[1:])} or {text}
        smallest = [(salt, min(zlib.crc32((salt + p).encode("utf-8", "replace")) for p in pairs)) for salt in "ab"]
        if seen.isdisjoint(smallest):
            kept.append(text)
        seen.update(smallest)
    return kept


def _dictionary(samples: list[str], size: int) -> bytes:
    data = [s.encode("utf-8", "replace") for s in samples if s.strip()]
    try:
        return zstandard.train_dictionary(size, data).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to choose from: keep them as they are
        return b" ".join(data)[:size]


def _train_dictionaries(toxic: list[str], ordinary: list[str], toxic_size: int,
                        ordinary_size: int) -> tuple[bytes, bytes]:
    """Toxic text is reduced to words at least five times as frequent there, ordinary text to the rest."""
    toxic, ordinary = _varied(toxic), _varied(ordinary)
    in_toxic = Counter(w for t in toxic for w in set(t.split()))
    in_ordinary = Counter(w for t in ordinary for w in set(t.split()))
    least = max(3, 0.02 * len(toxic))
    marks = {w for w, n in in_toxic.items()
             if n >= least and n * len(ordinary) >= 5 * (in_ordinary[w] + 0.5) * len(toxic)}
    return (_dictionary([f" {' '.join(w for w in t.split() if w in marks)} " for t in toxic], toxic_size),
            _dictionary([f" {' '.join(w for w in t.split() if w not in marks)} " for t in ordinary], ordinary_size))


def fit_toxicity(texts: list[str | None], labels: list[int], toxic_size: int = 2048,
                 ordinary_size: int = 65_000, steps: int = 3000) -> ToxicityModel:
    """Train the dictionaries on two thirds of the rows, calibrate on the others.

    Without rows of both labels in both parts, every text gets the share of label 1.
    """
    texts, y = [(t or "").lower() for t in texts], np.array(labels, dtype=float)
    apart = np.arange(len(y)) % 3 == 2
    if len(set(y[apart])) < 2 or len(set(y[~apart])) < 2:
        model = ToxicityModel(b"", b"")
        share = (y.sum() + 0.5) / (len(y) + 1)
        model.weights[-1] = np.log(share / (1 - share))
        return model
    split = {v: [t for t, label, out in zip(texts, y, apart) if label == v and not out] for v in (0, 1)}
    model = ToxicityModel(*_train_dictionaries(split[1], split[0], toxic_size, ordinary_size))
    scorer = model.scorer()
    features = np.stack([scorer.evidence(t) for t, out in zip(texts, apart) if out])
    model.mean, model.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([(features - model.mean) / model.scale, np.ones(len(features))])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))) - y[apart]
        model.weights = model.weights - 0.3 * (x.T @ error / len(x) + 1e-4 * model.weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` to every row of ``docs``, from its whole ``text`` alone.

    A null text counts as empty. Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for batch in texts:
            yield pd.Series(scorer.scores(np.stack([scorer.evidence(t) for t in batch])) if len(batch) else [],
                            dtype="float64")

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str, max_rows: int = 3000,
                      max_chars: int = 20_000) -> DataFrame:
    """Toxicity of every document: id, whether it is held out from training, probability and decision.

    Labels are learned outside the held-out fold only (CRC-32 of the id, modulo 4, is 2), from at most
    ``max_rows`` texts of each class with at most ``max_chars`` characters.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    sample = training_sample(docs.where(~held_out), read_table(spark, data_dir, "labels"), "toxic", max_rows, max_chars)
    return score_toxicity(docs, fit_toxicity(*sample)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
