"""K-means and Gaussian mixture fits of many candidate models at once.

Every step of all candidates is one Spark job: each task adds up what its points contribute to the
new centres, and the driver, which only ever holds the models, turns the sums into the next ones. So the number of
jobs is that of the slowest candidate's steps, whatever the number of models and restarts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

LABEL_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("k", T.IntegerType(), False),
    T.StructField("zone_id", T.IntegerType(), False),
    T.StructField("cluster", T.IntegerType(), False),
])

# Points from which starting centres are drawn; a few hundred zones are all in it.
SEED_POINTS = 5000


def _add_up(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all points; it maps an array of points to a vector of sums."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [measure(np.stack(b["features"])) for b in batches if len(b)]
        if sums:
            yield pd.DataFrame({"sums": [np.sum(sums, axis=0)]})

    return np.sum([np.array(r["sums"]) for r in points.mapInPandas(task, "sums array<double>").collect()], axis=0)


def _sample(points: DataFrame) -> np.ndarray:
    rows = points.orderBy(F.xxhash64("zone_id"), "zone_id").limit(SEED_POINTS).collect()
    return np.array([r["features"] for r in rows], dtype=float)


def _square_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def spread_seeds(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` sample points, each drawn with a chance that grows with its squared distance to those before."""
    chosen = [sample[rng.integers(len(sample))]]
    for _ in range(1, k):
        away = _square_distances(sample, np.array(chosen)).min(axis=1)
        total = away.sum()
        chosen.append(sample[rng.choice(len(sample), p=away / total if total else None)])
    return np.array(chosen)


@dataclass
class Means:
    """Centres of one k-means candidate."""

    k: int
    centres: np.ndarray
    cost: float = np.inf

    def labels(self, x: np.ndarray) -> np.ndarray:
        return _square_distances(x, self.centres).argmin(axis=1)

    def measure(self, x: np.ndarray) -> np.ndarray:
        away = _square_distances(x, self.centres)
        own = np.eye(self.k)[away.argmin(axis=1)]
        return np.concatenate([[away.min(axis=1).sum()], own.sum(axis=0), (own.T @ x).ravel()])

    def update(self, sums: np.ndarray, sample: np.ndarray) -> bool:
        """Move each centre to the mean of its points; returns whether any centre moved.

        A centre without points moves to the sample point that lies farthest from all centres.
        """
        self.cost, counts = float(sums[0]), sums[1:self.k + 1]
        moved = np.where(counts[:, None] > 0, sums[self.k + 1:].reshape(self.k, -1) / np.maximum(counts, 1)[:, None], self.centres)
        for empty in np.flatnonzero(counts == 0):
            away = _square_distances(sample, moved).min(axis=1)
            if away.max() > 0:
                moved[empty] = sample[away.argmax()]
        changed = not np.array_equal(moved, self.centres)
        self.centres = moved
        return changed


@dataclass
class Mixture:
    """A Gaussian mixture with full covariances; ``floor`` is added to each variance, so none collapses."""

    k: int
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    floor: float
    tolerance: float
    likelihood: float = -np.inf

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        out = np.empty((len(x), self.k))
        for i in range(self.k):
            root = np.linalg.cholesky(self.covariances[i])
            away = np.linalg.solve(root, (x - self.means[i]).T)
            out[:, i] = np.log(self.weights[i]) - np.log(np.diag(root)).sum() - (away ** 2).sum(axis=0) / 2
        return out - x.shape[1] / 2 * np.log(2 * np.pi)

    def labels(self, x: np.ndarray) -> np.ndarray:
        return self.log_densities(x).argmax(axis=1)

    def measure(self, x: np.ndarray) -> np.ndarray:
        densities = self.log_densities(x)
        highest = densities.max(axis=1, keepdims=True)
        share = np.exp(densities - highest)
        total = share.sum(axis=1, keepdims=True)
        return np.concatenate([[(highest + np.log(total)).sum()], _moments(x, share / total)])

    def update(self, sums: np.ndarray, sample: np.ndarray) -> bool:
        """Maximise the likelihood given the shares; returns whether it still grew by more than the tolerance."""
        grew = abs(float(sums[0]) - self.likelihood) > self.tolerance
        self.likelihood = float(sums[0])
        if grew:
            self.weights, self.means, self.covariances = _from_moments(sums[1:], self.k, self.means.shape[1], self.floor)
        return grew


def _moments(x: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Per component: its weight, sum and sum of products."""
    return np.concatenate([share.sum(axis=0), (share.T @ x).ravel(), np.einsum("nk,ni,nj->kij", share, x, x, optimize=True).ravel()])


def _from_moments(sums: np.ndarray, k: int, dim: int, floor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = sums[:k] + 1e-12
    means = sums[k:k + k * dim].reshape(k, dim) / counts[:, None]
    products = sums[k + k * dim:].reshape(k, dim, dim) / counts[:, None, None]
    covariances = products - means[:, :, None] * means[:, None, :]
    # Rounding can leave a collapsed covariance slightly below zero.
    values, vectors = np.linalg.eigh(covariances)
    covariances = np.einsum("kij,kj,klj->kil", vectors, np.maximum(values, 0) + floor, vectors)
    return counts / counts.sum(), means, covariances


def _settle(points: DataFrame, models: list, sample: np.ndarray, max_steps: int) -> None:
    """Update all ``models`` together until none changes any more."""
    moving = list(models)
    for step in range(max_steps):
        if not moving:
            log.info("%d models settled after %d steps", len(models), step)
            return
        current = list(moving)
        ends = np.cumsum([0] + [len(m.measure(sample[:1])) for m in current])
        sums = _add_up(points, lambda x, models=current: np.concatenate([m.measure(x) for m in models]))
        moving = [m for m, a, b in zip(current, ends, ends[1:]) if m.update(sums[a:b], sample)]
    if moving:
        log.warning("%d of %d models still changed after %d steps", len(moving), len(models), max_steps)


def _labelled(points: DataFrame, models: dict[str, Means | Mixture]) -> DataFrame:
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["features"])
                for name, model in models.items():
                    yield pd.DataFrame({"model": name, "k": model.k, "zone_id": batch["zone_id"], "cluster": model.labels(x)})

    return points.mapInPandas(task, LABEL_SCHEMA).checkpoint()


def _spread(points: DataFrame, task_points: int = 2000) -> tuple[DataFrame, int]:
    """The points in memory, in no more parts than their number or the cores call for, and their number."""
    n = points.count()
    parts = min(points.sparkSession.sparkContext.defaultParallelism, -(-n // task_points))
    return points.select("zone_id", "features").coalesce(max(parts, 1)).cache(), n


def _fit_means(points: DataFrame, sample: np.ndarray, ks: list[int], n_init: int, seed: int, max_steps: int) -> dict[int, Means]:
    models = [Means(k, spread_seeds(sample, k, np.random.default_rng([seed, k, r]))) for k in ks for r in range(n_init)]
    _settle(points, models, sample, max_steps)
    return {k: min((m for m in models if m.k == k), key=lambda m: m.cost) for k in ks}


def kmeans_sweep(points: DataFrame, ks=range(3, 11), n_init: int = 10, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Best-of-``n_init`` k-means labels per k below the number of points (model 'kmeans_k<k>').

    Every label from 0 to k - 1 is used, unless there are fewer than k different points.
    """
    held, n = _spread(points)
    ks = [k for k in ks if k < n]
    best = _fit_means(held, _sample(held), ks, n_init, seed, max_iter) if ks else {}
    labels = _labelled(held, {f"kmeans_k{k}": best[k] for k in ks})
    held.unpersist()
    return labels


def gmm_sweep(points: DataFrame, ks=range(3, 11), seed: int = 42, n_init: int = 1, tol: float = 1e-3, floor: float = 1e-6,
              max_iter: int = 1000) -> DataFrame:
    """Hard labels of full-covariance Gaussian mixtures per k below the number of points (model 'gmm_k<k>').

    A fit starts from k-means clusters and ends when a step changes the total log-likelihood by ``tol``
    or less. Of ``n_init`` fits the likeliest is kept. Variances have ``floor`` added, so repeated
    or collinear points fail no fit.
    """
    held, n = _spread(points)
    ks = [k for k in ks if k < n]
    models: list[Mixture] = []
    if ks:
        sample = _sample(held)
        for r in range(n_init):
            starts = list(_fit_means(held, sample, ks, 1, seed + r, 100).values())
            sizes = np.cumsum([0] + [len(_moments(sample[:1], np.ones((1, m.k)))) for m in starts])
            sums = _add_up(held, lambda x, starts=starts: np.concatenate([_moments(x, np.eye(m.k)[m.labels(x)]) for m in starts]))
            models += [Mixture(m.k, *_from_moments(sums[a:b], m.k, sample.shape[1], floor), floor, tol)
                       for m, a, b in zip(starts, sizes, sizes[1:])]
        _settle(held, models, sample, max_iter)
    labels = _labelled(held, {f"gmm_k{k}": max((m for m in models if m.k == k), key=lambda m: m.likelihood) for k in ks})
    held.unpersist()
    return labels
