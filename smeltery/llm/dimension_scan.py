"""k-NN scan of one vector list with early abandoning (ADSampling; Gao and Long, 2023)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 256
# Relative tolerance for rounding error in the rotation, so that exact ties are never pruned.
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Vector ids and a float64 matrix with one vector per row."""

    ids: np.ndarray
    values: np.ndarray


class Matches(NamedTuple):
    """Pairs of query row index and candidate id, with their Euclidean distances."""

    rows: np.ndarray
    ids: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class DimensionScan:
    """Nearest-neighbour scan that prunes candidates every ``block_dimensions`` dimensions.

    After a random rotation, the first d of D dimensions contribute about d / D of the squared
    distance. A candidate is pruned once the distance estimated from those dimensions exceeds the
    current threshold by a factor of 1 + epsilon / sqrt(d). An infinite epsilon makes the scan exact.
    """

    block_dimensions: int = 16
    epsilon: float = 2.1

    def nearest(
        self,
        queries: Vectors,
        radii: np.ndarray,
        candidates: Vectors,
        rotation: np.ndarray,
        k: int,
    ) -> Matches:
        """Return each query's k nearest candidates within its radius, excluding its own id."""
        query_blocks, candidate_blocks = (
            self._column_blocks(v, rotation) for v in (queries, candidates)
        )
        tolerances = _ROUNDING_TOLERANCE * np.linalg.norm(queries.values, axis=1)
        radii, batch_results = radii.copy(), []
        for query_batch in _batch_indices(len(queries.ids), _QUERY_BATCH_SIZE):
            best = Matches(query_batch[:0], candidates.ids[:0], radii[:0])
            for candidate_batch in _batch_indices(
                len(candidates.ids), _CANDIDATE_BATCH_SIZE
            ):
                sq_thresholds = (radii * (1 + _ROUNDING_TOLERANCE) + tolerances) ** 2
                query_idx, candidate_idx = self._survivors(
                    query_blocks,
                    candidate_blocks,
                    query_batch,
                    candidate_batch,
                    sq_thresholds,
                )
                ids_differ = queries.ids[query_idx] != candidates.ids[candidate_idx]
                query_idx = query_idx[ids_differ]
                candidate_idx = candidate_idx[ids_differ]
                distances = _distances(
                    queries.values, query_idx, candidates.values, candidate_idx
                )
                best = _top_k(
                    _concat_matches(
                        [
                            best,
                            Matches(
                                query_idx, candidates.ids[candidate_idx], distances
                            ),
                        ]
                    ),
                    k,
                )
                is_kth = _ranks(best.rows) == k - 1
                np.minimum.at(radii, best.rows[is_kth], best.distances[is_kth])
            batch_results.append(best)
        return _concat_matches(batch_results)

    def _column_blocks(
        self, vectors: Vectors, rotation: np.ndarray
    ) -> list[np.ndarray]:
        split_points = range(
            self.block_dimensions, len(rotation), self.block_dimensions
        )
        return [
            vectors.values @ columns for columns in np.hsplit(rotation, split_points)
        ]

    def _survivors(
        self,
        query_blocks: list[np.ndarray],
        candidate_blocks: list[np.ndarray],
        query_batch: np.ndarray,
        candidate_batch: np.ndarray,
        sq_thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that pass every pruning check; pruned pairs skip later blocks."""
        query_idx = np.repeat(query_batch, len(candidate_batch))
        candidate_idx = np.tile(candidate_batch, len(query_batch))
        partial_sums = np.zeros(len(query_idx))
        scanned_dims = 0
        total_dims = sum(block.shape[1] for block in candidate_blocks)
        for query_block, candidate_block in zip(query_blocks, candidate_blocks):
            differences = query_block[query_idx] - candidate_block[candidate_idx]
            partial_sums += np.einsum("ij,ij->i", differences, differences)
            scanned_dims += candidate_block.shape[1]
            scale = min(
                1.0,
                scanned_dims / total_dims * (1 + self.epsilon / scanned_dims**0.5) ** 2,
            )
            keep_mask = partial_sums <= scale * sq_thresholds[query_idx]
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            partial_sums = partial_sums[keep_mask]
        return query_idx, candidate_idx


def _batch_indices(size: int, batch_size: int) -> list[np.ndarray]:
    return np.split(np.arange(size), range(batch_size, size, batch_size))


def _distances(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    batches = _batch_indices(len(a_rows), 16 * _CANDIDATE_BATCH_SIZE)
    return np.concatenate(
        [
            np.linalg.norm(a[a_rows[batch]] - b[b_rows[batch]], axis=1)
            for batch in batches
        ]
    )


def _concat_matches(matches: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*matches)))


def _ranks(sorted_rows: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_rows)) - np.searchsorted(sorted_rows, sorted_rows)


def _top_k(matches: Matches, k: int) -> Matches:
    order = np.lexsort((matches.ids, matches.distances, matches.rows))
    top_idx = order[_ranks(matches.rows[order]) < k]
    return Matches(*(values[top_idx] for values in matches))
