"""Exact SentencePiece token counts without tokenizing each document in full.

No piece can span two adjacent bytes unless that byte pair occurs in the vocabulary. A text can
therefore be split into pre-tokens that are encoded independently, and its token count is the sum of
frequency times piece count over its distinct pre-tokens. Each distinct pre-token is encoded once.

Word frequencies are highly skewed, so the join is split in two. Piece counts for the most common
pre-tokens are broadcast for a map-side join. Only the frequencies of the remaining pre-tokens are
shuffled and merged with their piece counts. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weirhouse.llm.arrays import slice_by_bytes, count_owner_hashes, to_utf8_buffer
from weirhouse.llm.tables import id_column, sanitize_text
from weirhouse.session import materialize

_SLICE_BYTES = 4 << 20
_MAX_COMMON_BYTES = 32

# When appended to a serialized model, these protobuf fields clear the normalizer's character map
# and disable add_dummy_prefix and remove_extra_whitespaces.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A SentencePiece BPE model with byte fallback, loaded on the driver."""

    def __init__(self, path: str | Path):
        self._proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._proto)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                f"{path} has no byte fallback, so its counts do not add up by word"
            )
        self._joined = np.zeros((256, 256), bool)
        # Never split inside a multi-byte UTF-8 character.
        self._joined[:, 0x80:0xC0] = True
        pieces = [
            model.id_to_piece(piece_id).encode()
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        ]
        left = b"".join(p[:-1] for p in pieces)
        right = b"".join(p[1:] for p in pieces)
        self._joined[list(left), list(right)] = True

    def split(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]:
        """Yield (rows, row index of each pre-token, pre-tokens) for each slice of documents."""
        model = SentencePieceProcessor(model_proto=self._proto)
        for batch in batches:
            for rows in (
                batch[text_slice]
                for text_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
            ):
                normalized = [
                    model.normalize(text) for text in rows["text"].to_pylist()
                ]
                data, offsets = to_utf8_buffer(pa.array(normalized, pa.large_string()))
                is_boundary = np.ones(len(data) + 1, bool)
                is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
                is_boundary[offsets] = True
                boundaries = np.flatnonzero(is_boundary)
                text_idx = np.repeat(
                    np.arange(len(rows)), np.diff(np.searchsorted(boundaries, offsets))
                )
                buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
                pre_tokens = pa.LargeStringArray.from_buffers(len(text_idx), *buffers)
                yield rows, text_idx, pre_tokens.dictionary_encode()

    def pieces(self, pre_token_col: str) -> Column:
        """Count the pieces in each pre-token. Sort by pre-token so duplicates share an encoding."""

        @F.arrow_udf("long")
        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = SentencePieceProcessor(model_proto=self._proto + _NO_NORMALIZATION)
            for batch in batches:
                pre_tokens = batch.dictionary_encode()
                encoded = model.encode(pre_tokens.dictionary.to_pylist(), num_threads=1)
                yield pa.array(map(len, encoded), pa.int64()).take(pre_tokens.indices)

        return count_pieces(pre_token_col)


def count_tokens(
    documents: DataFrame, model: PieceModel, max_common: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    ``max_common`` limits the number of broadcast pre-tokens, each of which is at most 32 bytes.

    Only ``doc_id`` and ``text`` are read. A null or empty text has zero bytes and tokens, and no
    text is truncated. Duplicate rows and rows with a null id each produce their own output row.
    Empty input returns no rows.
    """
    texts = documents.select(id_column(), sanitize_text())
    common_pretokens = _most_common_pretokens(texts, model, max_common).withColumn(
        "pieces", model.pieces("pre_token")
    )
    # Materialize so that the generated row ids stay stable across task retries.
    frequencies = materialize(
        _pretoken_frequencies(texts, model, common_pretokens.toArrow()).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_token_counts = (
        frequencies.select("row", F.inline("rare"))
        .hint("rebalance", "pre_token")
        .sortWithinPartitions("pre_token")
        .select(
            "row", (F.col("frequency") * model.pieces("pre_token")).alias("n_tokens")
        )
    )
    return (
        frequencies.drop("rare")
        .unionByName(rare_token_counts, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .drop("row")
    )


def _most_common_pretokens(
    texts: DataFrame, model: PieceModel, limit: int
) -> DataFrame:
    """Return the most frequent short pre-tokens, counting only slices in which they repeat."""

    def count_repeated_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, pre_tokens in model.split(batches):
            distinct = pre_tokens.dictionary.cast(pa.string())
            counts = np.bincount(pre_tokens.indices.to_numpy())
            is_candidate = (counts > 1) & (
                pc.binary_length(distinct).to_numpy() <= _MAX_COMMON_BYTES
            )
            yield pa.record_batch([distinct, counts], ["pre_token", "n"]).filter(
                is_candidate
            )

    return (
        texts.select("text")
        .mapInArrow(count_repeated_pretokens, "pre_token string, n long")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "pre_token")
        .limit(limit)
        .select("pre_token")
    )


def _pretoken_frequencies(
    texts: DataFrame, model: PieceModel, common_pretokens: pa.Table
) -> DataFrame:
    """Return each document's ``n_tokens`` for common pre-tokens and frequencies for rare ones."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        common_pretokens.combine_chunks()
    )

    def join_common_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, text_idx, pre_tokens in model.split(batches):
            distinct = pre_tokens.dictionary.cast(pa.string())
            codes = pre_tokens.indices.to_numpy()
            lookup_idx = pc.index_in(
                distinct, value_set=broadcast_lookup.value["pre_token"]
            )
            piece_counts = (
                broadcast_lookup.value["pieces"]
                .take(lookup_idx)
                .fill_null(0)
                .to_numpy()[codes]
            )
            is_rare = piece_counts == 0
            rare_text_idx, rare_codes, frequencies = count_owner_hashes(
                text_idx[is_rare], codes[is_rare].astype(np.uint64)
            )
            rare_pretokens = pa.StructArray.from_arrays(
                [distinct.take(rare_codes), frequencies], ["pre_token", "frequency"]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": pc.binary_length(rows["text"]).cast(pa.int64()),
                    "n_tokens": np.bincount(text_idx, piece_counts, len(rows)).astype(
                        np.int64
                    ),
                    "rare": pa.ListArray.from_arrays(
                        rare_text_idx.searchsorted(range(len(rows) + 1)), rare_pretokens
                    ),
                }
            )

    return texts.mapInArrow(
        join_common_pretokens,
        "doc_id long, n_bytes long, n_tokens long, "
        "rare array<struct<pre_token string, frequency long>>",
    )
