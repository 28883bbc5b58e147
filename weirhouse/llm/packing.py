"""Pack tokenized documents into training sequences using multiway differencing.

Each task tokenizes its own partition and packs it in pools of bounded size, so neither texts nor
token ids are shuffled. A pool of thousands of sequences needs only slightly more padding than
packing the whole corpus at once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.llm.byte_bpe import ByteBpe, Encoder
from weirhouse.llm.tables import id_column, sanitize_text

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> _Piece:
        return _Piece(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:stop]
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    *,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.005,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and pack into sequences of ``capacity`` tokens.

    Long documents fill whole sequences; their remainders and shorter documents are balanced across
    as few bins as possible by :func:`difference`. Bins are added whenever one overflows. If that
    would push a pool's padding ratio above ``max_padding``, excluding its last sequence, the
    overflow is split into separate pieces instead.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` (contiguous from 0) and
    ``ids`` (little-endian uint32 token ids).

    Reads only ``doc_id`` and ``text``. A null or empty text yields only the EOS token. All rows are
    packed, including duplicates and null ids. Pieces of equal length are placed in ``doc_id``
    order, so task retries are deterministic. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        pieces = _tokenize_into_pieces(batches, tokenizer.encoder(), capacity, eos_id)
        for pool in _group_into_pools(pieces, pool_tokens):
            yield _to_record_batch(
                _pack_pool(pool, capacity, max_padding), sequence_ids
            )

    texts = documents.select(id_column(), sanitize_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``piece_lengths`` and padded ``ids`` per sequence.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            n_tokens,
            F.col("parts.length").alias("piece_lengths"),
            F.rpad(
                token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
        )
    )


def difference(sizes: Sequence[int], n_bins: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into at most ``n_bins`` groups with nearly equal sums.

    Uses the largest differencing method of Karmarkar and Karp (1982). Each item starts as a
    partial partition. The two most imbalanced partitions are merged, pairing the largest group of
    one with the smallest of the other, until one remains. Each partition is a heap of its
    non-empty groups, so the cost of a merge is bounded by the size of the smaller partition.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_sum, groups = heapq.heappop(partitions)
        _, _, other_max_sum, other_groups = heapq.heappop(partitions)
        if len(groups) < len(other_groups):
            groups, other_groups = other_groups, groups
        other_groups.sort(reverse=True)
        for i in range(n_bins - len(groups), len(other_groups)):
            (group_sum, indices), (other_sum, other_indices) = (
                heapq.heappop(groups),
                other_groups[i],
            )
            other_groups[i] = group_sum + other_sum, indices + other_indices
        for group in other_groups:
            heapq.heappush(groups, group)
        max_sum = max(max_sum, other_max_sum, max(other_groups)[0])
        min_sum = groups[0][0] if len(groups) == n_bins else 0
        heapq.heappush(partitions, (min_sum - max_sum, tiebreaker, max_sum, groups))
    return sorted(
        sorted(indices) for partition in partitions for _, indices in partition[-1]
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encode: Encoder, capacity: int, eos_id: int
) -> Iterator[_Piece]:
    eos = np.array([eos_id], "<u4")
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"], strict=True
        ):
            token_ids = np.concatenate([encode(text.as_py()), eos], dtype="<u4")
            document = _Piece(doc_id, len(token_ids), 0, token_ids)
            yield from (
                document.part(start, start + capacity)
                for start in range(0, len(token_ids), capacity)
            )


def _group_into_pools(
    pieces: Iterable[_Piece], pool_tokens: int
) -> Iterator[list[_Piece]]:
    """Batch pieces into pools, counting each as at least 64 tokens to approximate its overhead."""
    pool, buffered_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        buffered_tokens += max(len(piece.ids), 64)
        if buffered_tokens >= pool_tokens:
            yield pool
            pool, buffered_tokens = [], 0
    if pool:
        yield pool


def _pack_pool(
    pool: list[_Piece], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    full_sequences = [[piece] for piece in pool if len(piece.ids) == capacity]
    short_pieces = [piece for piece in pool if len(piece.ids) < capacity]
    fractional_bins = sum(len(piece.ids) for piece in short_pieces) / capacity
    n_bins = math.ceil(fractional_bins)
    max_bins = math.floor(
        fractional_bins + max_padding * (fractional_bins + len(full_sequences))
    )
    while True:
        sizes = [len(piece.ids) for piece in short_pieces]
        groups = difference(sizes, n_bins)
        excess_per_group = [
            sum(sizes[index] for index in group) - capacity for group in groups
        ]
        overflow = sum(excess for excess in excess_per_group if excess > 0)
        if not overflow:
            return full_sequences + [
                [short_pieces[index] for index in group] for group in groups
            ]
        if n_bins < max_bins:
            n_bins = min(n_bins + math.ceil(overflow / capacity), max_bins)
            continue
        for group, excess in zip(groups, excess_per_group, strict=True):
            if excess > 0:
                index = max(group, key=sizes.__getitem__)
                split_offset = max(sizes[index] - excess, math.ceil(sizes[index] / 2))
                if split_offset < sizes[index]:
                    short_pieces.append(short_pieces[index].part(split_offset))
                    short_pieces[index] = short_pieces[index].part(0, split_offset)


def _to_record_batch(
    sequences: list[list[_Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = [
        (
            p.doc_id,
            p.start,
            len(p.ids),
            p.doc_tokens,
            sequence_id,
            end - len(p.ids),
            p.ids.tobytes(),
        )
        for sequence, sequence_id in zip(sequences, sequence_ids, strict=False)
        for p, end in zip(
            sequence, accumulate(len(piece.ids) for piece in sequence), strict=True
        )
    ]
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=_PIECES_SCHEMA
    )
