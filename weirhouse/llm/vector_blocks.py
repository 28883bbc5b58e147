"""Top-k vector search, with queries and vectors partitioned into blocks that fit in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import concat_ranges, to_padded_matrix
from weirhouse.llm.tables import id_column

BLOCK_COMPONENTS = 1 << 21
"""Number of components per vector or query block: 16 MiB as doubles."""

_TILE_QUERIES = 64
_COMPONENTS_PER_BATCH = 1 << 16
_MAX_TASKS = 200_000


@dataclass(frozen=True)
class VectorBlock:
    """Vectors stored as the rows of a matrix, with their ids."""

    ids: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, indices: slice | np.ndarray) -> VectorBlock:
        return VectorBlock(self.ids[indices], self.rows[indices])


class TopKCandidates:
    """The running top-k candidates for each query in a tile."""

    def __init__(self, queries: VectorBlock, k: int):
        self.queries = queries
        self.to_beat = np.full(len(queries), -np.inf)
        """Pruning threshold for each query: its k-th best score so far."""
        self._k = k
        self._found = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.rows.dtype),
        )

    @classmethod
    def tiles(cls, queries: VectorBlock, k: int) -> list[TopKCandidates]:
        starts = range(0, len(queries), _TILE_QUERIES)
        return [cls(queries[start : start + _TILE_QUERIES], k) for start in starts]

    def verify(
        self, query_idx: np.ndarray, vectors: VectorBlock, vector_idx: np.ndarray
    ) -> None:
        """Score each (query index, vector index) pair by inner product and update the top k."""
        if not len(query_idx):
            return
        batch_size = max(_COMPONENTS_PER_BATCH // vectors.rows.shape[1], 1)
        slices = (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        )
        # Unlike a matrix product, a row-wise sum guarantees identical scores for identical vectors.
        scores = np.concatenate(
            [
                (self.queries.rows[query_idx[s]] * vectors.rows[vector_idx[s]]).sum(
                    axis=1
                )
                for s in slices
            ]
        )
        ids = vectors.ids[vector_idx]
        is_candidate = (scores.astype(float) >= self.to_beat[query_idx]) & (
            ids != self.queries.ids[query_idx]
        )
        query_idx, ids, scores = (
            np.concatenate([existing, column[is_candidate]])
            for existing, column in zip(
                self._found, (query_idx, ids, scores), strict=True
            )
        )
        order = np.lexsort((ids, -scores, query_idx))
        rank = concat_ranges(np.bincount(query_idx))
        top_k_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        self._found = query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]
        self.to_beat[query_idx[kth_idx]] = scores[kth_idx]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of the current candidates."""
        query_idx, ids, scores = self._found
        return self.queries.ids[query_idx], ids, scores


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and only finite components."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return df.filter(F.col("vec_id").isNotNull() & is_finite).select(
        id_column("vec_id"), "embedding"
    )


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search_fn: Callable[[VectorBlock, VectorBlock], Iterable[tuple[np.ndarray, ...]]],
    score_type: str,
    block_components: int,
) -> DataFrame:
    """Run ``search_fn(queries, vectors)`` on every pair of blocks and keep the top k per query.

    Rows are hash-partitioned into blocks by id, so duplicate vectors do not cause skew.
    Vector blocks depend only on the data, so results are independent of cluster size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    combined = vectors.withColumn("asks", F.lit(False)).union(
        queries.withColumn("asks", F.lit(True))
    )
    num_rows, num_queries, dim = combined.select(
        F.count("*"),
        F.count_if("asks"),
        F.greatest(F.max(F.size("embedding")), F.lit(1)),
    ).first()
    vector_blocks = max(math.ceil((num_rows - num_queries) * dim / block_components), 1)
    cores_per_block = math.ceil(
        combined.sparkSession.sparkContext.defaultParallelism / vector_blocks
    )
    query_blocks = max(
        math.ceil(num_queries * dim / block_components),
        min(cores_per_block, num_queries // _TILE_QUERIES),
        1,
    )
    num_cells = query_blocks * vector_blocks

    # Cell ids are row-major. Replicate each query across a grid row and each vector down a column.
    id_hash = F.xxhash64("vec_id")
    row_start = F.pmod(id_hash, F.lit(query_blocks)) * vector_blocks
    cell_ids = F.when(
        F.col("asks"), F.sequence(row_start, row_start + vector_blocks - 1)
    ).otherwise(
        F.sequence(
            F.pmod(id_hash, F.lit(vector_blocks)),
            F.lit(num_cells - 1),
            F.lit(vector_blocks),
        )
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        sides = cell.filter(cell["asks"]), cell.filter(pc.invert(cell["asks"]))
        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type))
        ]
        results += search_fn(*(_build_block(side, dim) for side in sides))
        columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        combined.withColumn("cell", F.explode(cell_ids))
        .repartition(min(4 * num_cells, _MAX_TASKS), "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, f"query_id long, vec_id long, score {score_type}")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _build_block(table: pa.Table, dim: int) -> VectorBlock:
    """Build a block sorted and deduplicated by id, keeping the lexicographically smallest vector."""
    block = VectorBlock(
        table["vec_id"].to_numpy(),
        to_padded_matrix(table["embedding"].combine_chunks(), dim),
    )
    if len(np.unique(block.ids)) < len(block):
        block = block[np.lexsort(block.rows.T[::-1])]
    return block[np.unique(block.ids, return_index=True)[1]]
