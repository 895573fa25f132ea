"""Coarse quantizer for an inverted file (IVF) vector index, fitted and calibrated on a sample."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_ITERATIONS = 10
_MIN_SAMPLES_PER_LIST = 16
_CALIBRATION_QUERIES = 512
_CALIBRATION_NEIGHBOURS = 10
_DISTANCE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class Quantizer:
    """Inverted list centroids, a random rotation and the number of lists to probe per query."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_vectors: int, target_recall: float, seed: int
    ) -> Self:
        """Fit about sqrt(num_vectors) k-means centroids and tune probes for the target recall."""
        rng = np.random.default_rng(seed)
        num_lists = max(
            1, min(math.isqrt(num_vectors), len(sample) // _MIN_SAMPLES_PER_LIST)
        )
        centroids = sample[rng.choice(len(sample), num_lists, replace=False)]
        for _ in range(_ITERATIONS):
            list_ids = _find_nearest(sample, centroids, 1)[:, 0]
            sums = np.zeros_like(centroids)
            sizes = np.bincount(list_ids, minlength=num_lists)[:, None]
            np.add.at(sums, list_ids, sample)
            centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
        rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))

        queries = sample[rng.permutation(len(sample))[:_CALIBRATION_QUERIES]]
        # Skip the first match, which is the calibration query itself.
        neighbours = _find_nearest(queries, sample, _CALIBRATION_NEIGHBOURS + 1)[:, 1:]
        list_ranks = np.argsort(_find_nearest(queries, centroids, num_lists), axis=1)
        list_ids = _find_nearest(sample, centroids, 1)[:, 0]
        ranks = np.take_along_axis(list_ranks, list_ids[neighbours], axis=1)
        cutoff_rank = (
            np.quantile(ranks, target_recall, method="higher") if ranks.size else 0
        )
        return cls(centroids, rotation, int(cutoff_rank) + 1)

    @property
    def dimensions(self) -> int:
        """The vector dimensionality."""
        return len(self.rotation)

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return one row per vector with the ids of its ``k`` nearest lists, nearest first."""
        return _find_nearest(vectors, self.centroids, k).astype(np.int32)


def _find_nearest(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    # Centre on the targets' median, since dot products lose precision far from the origin.
    centre = np.median(targets, axis=0)
    targets = targets - centre
    squared_norms = (targets**2).sum(axis=1)
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(targets))
    nearest_indices = []
    for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
        scores = squared_norms - 2 * (batch - centre) @ targets.T
        order = (
            scores.argmin(axis=1, keepdims=True)
            if k == 1
            else scores.argsort(stable=True)
        )
        nearest_indices.append(order[:, :k].copy())
    return np.concatenate(nearest_indices)
