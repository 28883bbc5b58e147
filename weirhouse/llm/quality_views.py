"""Feature extraction for the two disjoint views used to co-train the quality classifier.

The text view covers word shapes, lengths, hashes and repetitions. The page view covers metadata
available from a crawl index: source, language, size, compressed size and line layout. All features
are scaled to roughly [0, 1] so that they can share one regularization strength.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    slice_by_bytes,
    count_owner_hashes,
)
from weirhouse.llm.tables import sanitize_text

_SHAPES = 32
_LENGTHS = 12
_WORD_BUCKETS = 16
_REPETITIONS = 3
_SOURCES, _LANGUAGES, _LAYOUT = 48, 16, 8
# Scale down hashed features so they need more evidence than numeric features to affect the score.
_HASHED_FEATURE_SCALE = 0.1

VIEW_DIMENSIONS = {
    "text": _SHAPES + _LENGTHS + _WORD_BUCKETS + _REPETITIONS,
    "page": _SOURCES + _LANGUAGES + _LAYOUT,
}


def _character_class(byte: int) -> int:
    """Return a byte's class flag: lowercase/non-ASCII, uppercase, digit, punctuation or symbol."""
    character = chr(byte)
    if byte > 127 or character.islower():
        return 1
    if character.isalnum():
        return 4 if character.isdigit() else 2
    if byte <= ord(" "):
        return 0
    return 8 if character in ".,;:?'\"()-" else 16


_CHARACTER_CLASSES = np.array([_character_class(byte) for byte in range(256)], np.uint8)


def view_inputs() -> list[Column]:
    """Return the input columns for :func:`extract_view_features`."""
    categorical_columns = [sanitize_text("source"), sanitize_text("lang")]
    return [sanitize_text(), *categorical_columns, F.col("n_chars").cast("bigint")]


def extract_view_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, n_chars: pa.Array
) -> dict[str, np.ndarray]:
    """Return a feature matrix for each view. A null ``n_chars`` defaults to the text length."""
    n_chars = (
        pc.coalesce(n_chars, pc.utf8_length(texts).cast(pa.int64())).to_numpy().clip(0)
    )
    row_slices = list(slice_by_bytes(texts)) or [slice(0)]
    text_features = np.vstack(
        [_text_features(texts[row_slice]) for row_slice in row_slices]
    )
    layout_features = np.vstack(
        [
            _layout_features(texts[row_slice], n_chars[row_slice])
            for row_slice in row_slices
        ]
    )
    page_features = np.hstack(
        [
            _hash_encode(sources, _SOURCES),
            _hash_encode(languages, _LANGUAGES),
            layout_features,
        ]
    )
    return {
        "text": text_features.astype(np.float32),
        "page": page_features.astype(np.float32),
    }


def _text_features(texts: pa.Array) -> np.ndarray:
    words = WordSpans.as_written(texts)
    doc_indices = words.owners
    hashes = words.hashes()
    n_docs = len(texts)

    def histogram(values: np.ndarray, n_bins: int) -> np.ndarray:
        flat_indices = doc_indices * n_bins + values.astype(np.int64)
        return np.bincount(flat_indices, minlength=n_docs * n_bins).reshape(
            n_docs, n_bins
        )

    def count_repeats(row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        row_indices, _, counts = count_owner_hashes(row_indices, values)
        return np.bincount(row_indices, counts - 1, n_docs)

    bigram_starts = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
    left_hashes = hashes[bigram_starts]
    right_hashes = hashes[bigram_starts + 1]
    feature_counts = [
        histogram(
            np.bitwise_or.reduceat(_CHARACTER_CLASSES[words.data], words.starts),
            _SHAPES,
        ),
        histogram(np.minimum(words.lengths, _LENGTHS) - 1, _LENGTHS),
        histogram(hashes % _WORD_BUCKETS, _WORD_BUCKETS) * _HASHED_FEATURE_SCALE,
        np.bincount(doc_indices[bigram_starts], left_hashes == right_hashes, n_docs),
        count_repeats(doc_indices, hashes),
        count_repeats(
            doc_indices[bigram_starts], left_hashes * GOLDEN_GAMMA + right_hashes
        ),
    ]
    # Add a pseudocount to the denominator to avoid extreme frequencies for very short texts.
    return np.sqrt(np.column_stack(feature_counts) / (words.counts[:, None] + 4))


def _layout_features(texts: pa.Array, n_chars: np.ndarray) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [len(compressor.compress(text.as_buffer())) for text in texts]
    )
    n_bytes = pc.binary_length(texts).to_numpy()
    lines = pc.split_pattern(texts, "\n")
    n_lines = lines.value_lengths().to_numpy()
    line_lengths = pc.binary_length(lines.flatten()).to_numpy()
    max_line_lengths = np.maximum.reduceat(line_lengths, np.cumsum(n_lines) - n_lines)
    compression_ratio = (compressed_sizes + 32) / (n_bytes + 64)
    log_sizes = np.log1p([n_chars, n_lines, n_bytes / n_lines, max_line_lengths]) / 8
    chars_per_byte = np.minimum((n_chars + 32) / (n_bytes + 32), 1)
    return np.column_stack(
        [
            *log_sizes,
            log_sizes[0] ** 2,
            compression_ratio,
            np.log(compression_ratio).clip(-4) / 2,
            chars_per_byte,
        ]
    )


def _hash_encode(names: pa.Array, n_buckets: int) -> np.ndarray:
    encoded = names.dictionary_encode()
    buckets = np.array(
        [zlib.crc32(name.as_buffer()) % n_buckets for name in encoded.dictionary], int
    )
    return (
        _HASHED_FEATURE_SCALE * np.eye(n_buckets)[buckets[encoded.indices.to_numpy()]]
    )
