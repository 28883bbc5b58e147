"""Exact top-k search that prunes candidates using segment statistics at several resolutions.

Split two vectors into segments of n components. Within a segment their squared distance is at least
n * ((mean - mean')^2 + (std - std')^2) (Hwang, Han and Ahn, 2012). The distance between the summary
vectors sqrt(n) * (means, stds) is therefore a lower bound on the true distance. The summaries also
preserve norms, so their inner product is an upper bound on the true inner product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from weirhouse.llm.vector_blocks import (
    BLOCK_COMPONENTS,
    VectorBlock,
    TopKCandidates,
    filter_finite_vectors,
    search_blocks,
)

_CHUNK_ROWS = (64, 4096)
_ROUNDING_TOLERANCE = 1e-9


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    scale: float = 64,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` by inner product, quantizing components to floor(scale * x).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and the integer ``score``. Matches on the query's own id are
    excluded, and ties are broken by ascending id. If there are fewer than ``k`` candidates, all
    are returned.

    Rows are dropped if they have a null id, a null vector, or a null or non-finite component.
    Shorter and empty vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Scores are clamped to the int64 range. Empty inputs produce an empty result.
    """
    search = partial(_search, k=k, scale=scale, lengths=tuple(segment_lengths))
    return search_blocks(
        filter_finite_vectors(vectors),
        filter_finite_vectors(queries),
        k,
        search,
        "long",
        block_components,
    )


def compute_segment_stats(rows: np.ndarray, segment_length: int) -> np.ndarray:
    """Split each row into segments and return their scaled means and standard deviations."""
    padded = np.pad(rows.astype(float), ((0, 0), (0, -rows.shape[1] % segment_length)))
    segments = padded.reshape(len(rows), -1, segment_length)
    return np.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _search(
    queries: VectorBlock,
    vectors: VectorBlock,
    k: int,
    scale: float,
    lengths: Sequence[int],
) -> Iterator[tuple[np.ndarray, ...]]:
    queries, vectors = _quantize([queries, vectors], scale)
    tiles = TopKCandidates.tiles(queries, k)
    stats_by_tile = [
        [compute_segment_stats(tile.queries.rows, n) for n in lengths] for tile in tiles
    ]
    for chunk in _growing_chunks(vectors):
        vector_stats = [compute_segment_stats(chunk.rows, n) for n in lengths]
        for tile, query_stats in zip(tiles, stats_by_tile, strict=True):
            # Ids are in ascending order, so a later vector that ties the k-th score cannot replace it.
            query_indices, vector_indices = _find_candidate_pairs(
                query_stats, vector_stats, tile.to_beat + 1
            )
            tile.verify(query_indices, chunk, vector_indices)
    limits = np.iinfo(np.int64)
    for query_ids, vector_ids, scores in map(TopKCandidates.found, tiles):
        yield query_ids, vector_ids, scores.clip(limits.min, limits.max).astype(
            np.int64
        )


def _quantize(blocks: Sequence[VectorBlock], scale: float) -> list[VectorBlock]:
    """Quantize the blocks to the narrowest integer type that avoids product and sum overflow."""
    floored = [np.floor(scale * block.rows) for block in blocks]
    max_abs = max(int(np.abs(rows).max(initial=0)) for rows in floored)
    if max_abs**2 * floored[0].shape[1] >= 2**63:
        quantized = [np.frompyfunc(int, 1, 1)(rows) for rows in floored]
    else:
        quantized = [
            rows.astype(np.min_scalar_type(-(max_abs**2) - 1)) for rows in floored
        ]
    return [
        VectorBlock(block.ids, rows)
        for block, rows in zip(blocks, quantized, strict=True)
    ]


def _growing_chunks(vectors: VectorBlock) -> Iterator[VectorBlock]:
    """Yield chunks of increasing size, starting small because pruning needs initial top-k scores."""
    start, (size, max_size) = 0, _CHUNK_ROWS
    while start < len(vectors):
        yield vectors[start : start + size]
        start = start + size
        size = min(2 * size, max_size)


def _find_candidate_pairs(
    query_stats: Sequence[np.ndarray],
    vector_stats: Sequence[np.ndarray],
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) indices whose upper bound meets ``min_scores`` at every level."""
    max_norm = np.linalg.norm(vector_stats[0], axis=1).max()
    min_scores = min_scores - _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(
        query_stats[0], axis=1
    )
    query_indices = np.arange(len(min_scores))
    vector_indices = np.arange(len(vector_stats[0]))
    candidate_mask = np.ones((len(query_indices), len(vector_indices)), bool)
    for queries, vectors in zip(query_stats, vector_stats, strict=True):
        rows = candidate_mask.any(axis=1)
        columns = candidate_mask.any(axis=0)
        query_indices = query_indices[rows]
        vector_indices = vector_indices[columns]
        candidate_mask = candidate_mask[rows].compress(columns, axis=1)
        candidate_mask &= (
            queries[query_indices] @ vectors[vector_indices].T
            >= min_scores[query_indices, None]
        )
    rows, columns = np.nonzero(candidate_mask)
    return query_indices[rows], vector_indices[columns]
