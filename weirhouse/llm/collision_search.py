"""Approximate nearest neighbour search using collision counting in query-centred windows.

Implements query-aware locality-sensitive hashing (QALSH; Huang et al., 2015). Each hash function is
a random projection stored as a sorted array. A vector collides with a query when it falls in the
window around the query's projection, and is scored exactly once it reaches the collision threshold.
Widening the windows (virtual rehashing) searches a larger radius using the same arrays. A query
terminates when the radius covers its current k-th neighbour; the candidate count is not capped.

An extra dimension maps all vectors onto a sphere, where the nearest neighbour has the largest inner
product. Vectors of similar norm share an index, so that scaling by a few large norms does not make
the remaining vectors hard to distinguish.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    VectorBlock,
    TopKCandidates,
    filter_finite_vectors,
    search_blocks,
)

_INDEX_ROWS = 4096
# Window bounds are rounded outwards to a multiple of this many sorted-array entries.
_BITSET_STRIDE = 16
# Window half-width as a multiple of the search radius.
_WINDOW_SCALE = 1.25
_INITIAL_RADIUS = 0.25
_RADIUS_GROWTH_FACTOR = 1.2
_DIAMETER = 2.0


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    projections: int = 128,
    recall: float = 0.92,
    seed: int = 0,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Index all vectors and return each query's approximate top ``k`` by inner product.

    ``recall`` sets the collision threshold: it is the minimum probability that a query's k-th
    neighbour is verified, and the probability is higher for closer neighbours. Increasing
    ``projections`` (a power of two) reduces the number of false positives to verify.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in double precision.
    Matches on the query's own id are excluded, and ties are broken by ascending id. If there are
    fewer than ``k`` candidates, all are returned.

    Rows are dropped if they have a null id, a null, empty or zero vector, or a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector
    that sorts first. Empty inputs produce an empty result.
    """
    if projections.bit_count() != 1:
        raise ValueError("the number of projections must be a power of two")
    collision_prob = 2 * NormalDist().cdf(_WINDOW_SCALE) - 1
    collision_dist = NormalDist(
        projections * collision_prob,
        math.sqrt(projections * collision_prob * (1 - collision_prob)),
    )
    threshold = math.floor(collision_dist.inv_cdf(1 - recall))
    search = partial(
        _search, k=k, projections=projections, threshold=threshold, seed=seed
    )
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    vectors, queries = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (vectors, queries)
    )
    return search_blocks(vectors, queries, k, search, "double", block_components)


class SortedProjections:
    """An index of points with one sorted array per projection.

    Each array has a prefix bitset at every ``_BITSET_STRIDE``-th entry, holding the points before
    it. A window is the difference of two prefix bitsets, so collisions are counted for 64 points
    per machine word.
    """

    def __init__(self, projected: np.ndarray):
        num_projections, self._points = projected.shape
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        shape = (
            num_projections,
            math.ceil(self._points / _BITSET_STRIDE) + 1,
            math.ceil(self._points / 64),
        )
        self._before = np.zeros(shape, np.uint64)
        bitset_indices = (
            np.arange(num_projections)[:, None],
            np.arange(self._points) // _BITSET_STRIDE + 1,
            order // 64,
        )
        np.add.at(
            self._before, bitset_indices, np.uint64(1) << (order % 64).astype(np.uint64)
        )
        np.cumsum(self._before, axis=1, out=self._before)

    def collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """For each query, count the windows (centre +/- half-width) that contain each point."""
        windows = []
        for values, prefix_bitsets, centre in zip(
            self._sorted, self._before, centres, strict=True
        ):
            start = values.searchsorted(centre - half_widths) // _BITSET_STRIDE
            stop = -(
                -values.searchsorted(centre + half_widths, side="right")
                // _BITSET_STRIDE
            )
            windows.append(prefix_bitsets[stop] ^ prefix_bitsets[start])
        counts = np.zeros((len(half_widths), self._points), np.uint16)
        for plane in reversed(_sum_bit_sets(np.stack(windows))):
            counts <<= 1
            counts |= np.unpackbits(plane.view(np.uint8), 1, self._points, "little")
        return counts


def _sum_bit_sets(bitsets: np.ndarray) -> list[np.ndarray]:
    """Sum 2^n bitsets at each bit position, returning bit planes from least to most significant."""
    bit_planes = [bitsets]
    while half := len(bit_planes[0]) // 2:
        carry, sum_planes = np.uint64(0), []
        for plane in bit_planes:
            partial_sum = plane[:half] ^ plane[half:]
            sum_planes.append(partial_sum ^ carry)
            carry = (plane[:half] & plane[half:]) | (partial_sum & carry)
        bit_planes = [*sum_planes, carry]
    return [plane[0] for plane in bit_planes]


def _sample_directions(num_directions: int, dim: int, seed: int) -> np.ndarray:
    """Sample Gaussian directions in orthogonal blocks to reduce collision count variance."""
    rng, blocks = np.random.default_rng(seed), []
    for start in range(0, num_directions, dim):
        samples = rng.standard_normal((dim, min(dim, num_directions - start)))
        blocks.append(np.linalg.qr(samples).Q * np.linalg.norm(samples, axis=0))
    return np.hstack(blocks).T


def _search(
    queries: VectorBlock,
    vectors: VectorBlock,
    k: int,
    projections: int,
    threshold: int,
    seed: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    directions = _sample_directions(projections, vectors.rows.shape[1] + 1, seed)
    tiles = TopKCandidates.tiles(queries, k)
    norms = np.linalg.norm(vectors.rows, axis=1)
    descending_norm_order = np.argsort(-norms, kind="stable")
    for start in range(0, len(vectors), _INDEX_ROWS):
        vector_indices = descending_norm_order[start : start + _INDEX_ROWS]
        chunk = vectors[vector_indices]
        max_norm = norms[vector_indices[0]]
        extra_component = np.sqrt(1 - (norms[vector_indices] / max_norm) ** 2)
        index = SortedProjections(
            directions @ np.column_stack([chunk.rows / max_norm, extra_component]).T
        )
        for tile in tiles:
            _search_expanding_radii(tile, chunk, max_norm, index, directions, threshold)
    return map(TopKCandidates.found, tiles)


def _search_expanding_radii(
    tile: TopKCandidates,
    chunk: VectorBlock,
    max_norm: float,
    index: SortedProjections,
    directions: np.ndarray,
    threshold: int,
) -> None:
    """Search one index, expanding each query's radius until it covers the k-th neighbour."""
    norms = np.linalg.norm(tile.queries.rows, axis=1)
    centres = directions[:, :-1] @ (tile.queries.rows / norms[:, None]).T
    verified = np.zeros((len(norms), len(chunk)), bool)

    def compute_kth_distance() -> np.ndarray:
        return np.sqrt(2 - 2 * (tile.to_beat / (norms * max_norm)).clip(-1, 1 - 1e-9))

    radius = np.where(
        np.isfinite(tile.to_beat), compute_kth_distance(), _INITIAL_RADIUS
    )
    active_queries = np.arange(len(norms))
    while len(active_queries):
        candidate_mask = (
            index.collisions(
                centres[:, active_queries], _WINDOW_SCALE * radius[active_queries]
            )
            >= threshold
        )
        candidate_mask[radius[active_queries] >= _DIAMETER] = True
        rows, vector_indices = np.nonzero(candidate_mask & ~verified[active_queries])
        verified[active_queries] |= candidate_mask
        tile.verify(active_queries[rows], chunk, vector_indices)
        active_queries = np.flatnonzero(radius < compute_kth_distance())
        radius = np.minimum(_RADIUS_GROWTH_FACTOR * radius, compute_kth_distance())
