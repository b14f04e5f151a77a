"""Scan one inverted list of an index, one block of dimensions at a time (Gao and Long, 2023).

Vectors are stored as a norm and a randomly rotated unit vector. For unit vectors at squared
distance ``d``, the inner product is ``|q| |x| (1 - d / 2)``, so a score threshold implies a maximum
distance. After a random rotation, the fraction of ``d`` that falls in the first ``j`` of ``n``
dimensions follows Beta(j / 2, (n - j) / 2). A candidate whose partial distance exceeds the upper
quantile of that distribution is pruned, since it is unlikely to be close enough.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

# Unit vectors are single precision. This tolerance keeps rounding errors from pruning a tie.
_ROUNDING_TOLERANCE = 1e-4
_CANDIDATES_PER_STEP = 256


class VectorBatch(NamedTuple):
    """A batch of ids, original vectors, norms and rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    column_blocks: list[np.ndarray]


class SearchHits(NamedTuple):
    """Query row indices, candidate ids and their exact scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


EMPTY_HITS = SearchHits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


@cache
def rotation(n_dimensions: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix, generated from a fixed seed."""
    q, r = np.linalg.qr(
        np.random.default_rng(0).standard_normal((n_dimensions, n_dimensions))
    )
    return q * np.sign(np.diag(r))


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the norms and unit vectors of non-zero rows, scaling first to avoid overflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return (scales * norms).ravel(), vectors / scales / norms


def prepare_vectors(ids: np.ndarray, vectors: np.ndarray) -> VectorBatch:
    norms, unit_vectors = normalise_vectors(vectors)
    rotated = (unit_vectors @ rotation(vectors.shape[1])).astype(np.float32)
    split_points = range(BLOCK_DIMENSIONS, vectors.shape[1], BLOCK_DIMENSIONS)
    return VectorBatch(
        ids,
        vectors,
        norms,
        [block.copy() for block in np.hsplit(rotated, split_points)],
    )


@cache
def critical_share(n_seen: int, n_dimensions: int, significance: float) -> float:
    """Return the critical value for the fraction of a distance in the first ``n_seen`` dimensions.

    The fraction exceeds this value with probability ``significance``.
    """
    if n_seen >= n_dimensions or significance == 0:
        return 1.0
    # Substituting a squared sine for the fraction makes the density bounded and easy to integrate.
    angles = np.linspace(0, np.pi / 2, 20_001)[1:-1]
    n_unseen = n_dimensions - n_seen
    log_density = (n_seen - 1) * np.log(np.sin(angles)) + (n_unseen - 1) * np.log(
        np.cos(angles)
    )
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            angles[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
        ** 2
    )


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing left to right so that equal vectors tie exactly."""
    return np.cumsum(a * b, axis=1)[:, -1]


def merge(
    top_hits: SearchHits, new_hits: SearchHits, k: int, thresholds: np.ndarray
) -> SearchHits:
    """Merge hits and keep each query's top ``k`` by score, breaking ties by smaller id.

    Updates ``thresholds`` in place to the ``k``-th best score of each query that has ``k`` hits.
    """
    hits = SearchHits(*map(np.concatenate, zip(top_hits, new_hits)))
    order = np.lexsort((hits.ids, -hits.scores, hits.queries))
    query_idx = hits.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx, query_idx)
    thresholds[query_idx[ranks == k - 1]] = hits.scores[order[ranks == k - 1]]
    return SearchHits(*(column[order[ranks < k]] for column in hits))


def scan(
    queries: VectorBatch,
    thresholds: np.ndarray,
    candidates: VectorBatch,
    k: int,
    significance: float,
) -> SearchHits:
    """Return each query's top ``k`` candidates scoring at least its threshold, excluding itself.

    A threshold rises as soon as ``k`` better candidates are found, which tightens later pruning.
    """
    top_hits = EMPTY_HITS
    thresholds = thresholds.copy()
    for start in range(0, len(candidates.ids), _CANDIDATES_PER_STEP):
        chunk = slice(start, start + _CANDIDATES_PER_STEP)
        query_idx, candidate_idx = _prune_candidates(
            queries, thresholds, candidates, chunk, significance
        )
        scores = inner_products(
            queries.originals[query_idx], candidates.originals[candidate_idx]
        )
        is_hit = (scores >= thresholds[query_idx]) & (
            queries.ids[query_idx] != candidates.ids[candidate_idx]
        )
        new_hits = SearchHits(
            query_idx[is_hit], candidates.ids[candidate_idx[is_hit]], scores[is_hit]
        )
        top_hits = merge(top_hits, new_hits, k, thresholds)
    return top_hits


def _prune_candidates(
    queries: VectorBatch,
    thresholds: np.ndarray,
    candidates: VectorBatch,
    chunk: slice,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that pass the test after every block."""
    n_dimensions = candidates.originals.shape[1]
    with np.errstate(over="ignore"):
        max_distances = (
            2
            - 2 * (thresholds / queries.norms)[:, None] / candidates.norms[chunk]
            + _ROUNDING_TOLERANCE
        )
        max_distances = max_distances.astype(np.float32)

    # The first block covers all pairs, so use a matrix product. Later blocks skip pruned pairs.
    a = queries.column_blocks[0]
    b = candidates.column_blocks[0][chunk]
    distances = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    n_seen = a.shape[1]
    passed = distances <= max_distances * critical_share(
        n_seen, n_dimensions, significance
    )
    query_idx, candidate_idx = np.nonzero(passed)
    candidate_idx, distances, max_distances = (
        candidate_idx + chunk.start,
        distances[passed],
        max_distances[passed],
    )
    for a, b in zip(queries.column_blocks[1:], candidates.column_blocks[1:]):
        differences = a.take(query_idx, axis=0) - b.take(candidate_idx, axis=0)
        distances += np.einsum("ij,ij->i", differences, differences)
        n_seen += a.shape[1]
        max_fraction = critical_share(n_seen, n_dimensions, significance)
        passed = np.flatnonzero(distances <= max_distances * max_fraction)
        query_idx, candidate_idx, distances, max_distances = (
            x[passed] for x in (query_idx, candidate_idx, distances, max_distances)
        )
    return query_idx, candidate_idx
