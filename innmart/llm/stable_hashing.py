"""Multi-probe locality-sensitive hashing (LSH) with p-stable hashes, over the vectors of one shard.

A hash is `floor((a . v + b) / w)` with Gaussian `a` (Datar et al., 2004). Vectors are normalised first, so Euclidean
distance gives the same ranking as cosine similarity. A query also probes the buckets reached by shifting any of its
hashes to the nearer adjacent slot, most probable first (Lv et al., "Multi-probe LSH", 2007).
"""

import math
from dataclasses import dataclass

import numpy as np

from innmart.llm.arrays import ranges

_NORMAL_GRID = np.linspace(-6, 6, 481)
_NORMAL_CDF = np.array([(1 + math.erf(z / math.sqrt(2))) / 2 for z in _NORMAL_GRID])


@dataclass(frozen=True)
class LSHConfig:
    """Parameters for `tables` hash tables with `hashes` hash functions each.

    Probing stops once a vector as close as the current k-th neighbour would be found with probability `recall`.
    """

    tables: int = 16
    hashes: int = 10
    slot_width: float = 3.0
    recall: float = 0.96
    seed: int = 0


class ShardIndex:
    """An LSH index over vectors of equal dimension, storing all tables in one sorted array of bucket keys."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LSHConfig):
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.hashes)
        self.ids = ids
        self.vectors = vectors
        self.norms = _norms(vectors)
        self.hashing = config
        self.directions = (
            rng.standard_normal((*shape, vectors.shape[1])) / config.slot_width
        )
        self.shifts = rng.random(shape)
        self.slot_weights = rng.integers(1 << 44, size=shape)
        self.table_keys = rng.integers(1 << 60, size=shape[0])
        self.perturbations = (
            np.arange(1 << config.hashes) >> np.arange(config.hashes)[:, None] & 1
        ).astype(float)
        slots = (
            np.floor(vectors @ a.T / self.norms[:, None] + b)
            for a, b in zip(self.directions, self.shifts)
        )
        keys = np.stack(
            [
                table.astype(np.int64) @ weights
                for table, weights in zip(slots, self.slot_weights)
            ]
        )
        keys = (keys + self.table_keys[:, None]).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rows = order % len(ids)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and cosine similarities, falling back to a full scan if the probes run out."""
        projection = self.directions @ (query / _norms(query)) + self.shifts
        slot = np.floor(projection)
        boundary_distance = np.abs(projection - np.round(projection))
        key_deltas = np.where(projection - slot < 0.5, -1.0, 1.0) * self.slot_weights
        base_keys = (slot.astype(np.int64) * self.slot_weights).sum(
            axis=1
        ) + self.table_keys
        probes = (
            base_keys[:, None] + (key_deltas @ self.perturbations).astype(np.int64)
        ).ravel()

        seen = self.ids == query_id
        top_rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        visited = np.zeros(len(probes), bool)
        batch_size = self.hashing.tables
        distance = math.sqrt(2)
        while not seen.all():
            probabilities = self._chances(boundary_distance, distance)
            miss_probability = np.prod(
                1
                - (probabilities * visited).reshape(self.hashing.tables, -1).sum(axis=1)
            )
            if len(top_rows) == k and miss_probability <= 1 - self.hashing.recall:
                break
            is_candidate = np.full(len(seen), visited.all())
            probabilities[visited] = -1
            next_probes = np.argpartition(probabilities, -min(batch_size, len(probes)))[
                -batch_size:
            ]
            start, end = (
                np.searchsorted(self.keys, probes[next_probes], side)
                for side in ("left", "right")
            )
            is_candidate[self.rows[ranges(start, end - start)]] = visited[
                next_probes
            ] = True
            top_rows, cosines = self._rerank(
                query,
                np.concatenate((top_rows, np.flatnonzero(is_candidate & ~seen))),
                k,
            )
            seen |= is_candidate
            batch_size = max(batch_size, np.count_nonzero(visited) // 2)
            if len(top_rows) == k:
                distance = math.sqrt(max(2 - 2 * cosines[-1], 1e-12))
        return self.ids[top_rows], cosines

    def _chances(self, boundary_distance: np.ndarray, distance: float) -> np.ndarray:
        """Return, for each probe, the probability that a vector at `distance` from the query falls in its bucket.

        `boundary_distance` is the distance to the nearer slot boundary, in slot widths. The vector's projection is
        normally distributed around the query's.
        """
        z = (
            np.stack((boundary_distance - 1, boundary_distance, boundary_distance + 1))
            * self.hashing.slot_width
            / distance
        )
        log_same, log_adjacent = np.log(
            np.diff(np.interp(z, _NORMAL_GRID, _NORMAL_CDF), axis=0) + 1e-12
        )
        return np.exp(
            log_same.sum(axis=1, keepdims=True)
            + (log_adjacent - log_same) @ self.perturbations
        ).ravel()

    def _rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by exact cosine similarity, and their similarities.

        Each dot product is summed independently, so identical vectors tie exactly regardless of row position.
        """
        cosines = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query) / (
            self.norms[rows] * _norms(query)
        )
        if len(rows) > k:
            in_top_k = cosines >= np.partition(cosines, -k)[-k]
            rows, cosines = rows[in_top_k], cosines[in_top_k]
        order = np.lexsort((self.ids[rows], -cosines))[:k]
        return rows[order], cosines[order]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))
