"""NumPy views of Arrow batches, so that tasks handle words without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# A slice has few enough texts for their number to share one 64-bit sort key with a hash.
_OWNER_BITS = 12
_HASH_BITS = 64 - _OWNER_BITS
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Consecutive ranges of about ``max_bytes``, which bounds the working memory of a task."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right"))
        stop = min(stop, start + (1 << _OWNER_BITS))
        yield slice(start, stop)
        start = stop


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which they start and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles; shorter lists are filled up with zeros."""
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return rows


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each length n, end to end."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(bits: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one mix of unsigned 64-bit numbers."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def count_owner_hashes(
    owners: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of each distinct pair in one slice, ascending. Hashes keep 52 bits."""
    keys = (owners.astype(np.uint64) << _HASH_BITS) | (hashes & _HASH_MASK)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _HASH_BITS).astype(np.int64), keys & _HASH_MASK, counts


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class WordSpans:
    """The words of some texts, in order, as spans of one byte array."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    """The number of the text in which each word stands."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def folded(cls, texts: pa.Array) -> WordSpans:
        """Runs of letters and digits, in lower case."""
        data, offsets = _to_delimited_buffer(pc.utf8_lower(texts))
        inside = _IS_WORD_BYTE[data]
        # Beyond ASCII, the Latin-1, general and CJK punctuation blocks separate words.
        latin = np.flatnonzero(data == 0xC2)
        wide = np.flatnonzero((data | 1) == 0xE3)
        wide = wide[data[wide + 1] == 0x80]
        inside[np.concatenate([latin, latin + 1, wide, wide + 1, wide + 2])] = False
        return cls._runs(data, offsets, inside)

    @classmethod
    def as_written(cls, texts: pa.Array) -> WordSpans:
        """Whatever stands between spaces and control characters."""
        data, offsets = _to_delimited_buffer(texts)
        return cls._runs(data, offsets, data > ord(" "))

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
    ) -> WordSpans:
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[::2].copy()
        counts = np.diff(np.searchsorted(starts, offsets))
        owners = np.repeat(np.arange(len(counts)), counts)
        return cls(data, starts, edges[1::2] - starts, owners, counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        hashes = mix64(self._read(self.starts, self.lengths))
        long = np.flatnonzero(self.lengths > 8)
        more = (self.lengths[long] - 1) // 8
        word = np.repeat(long, more)
        step = concat_ranges(more) + 1
        rest = self._read(self.starts[word] + 8 * step, self.lengths[word] - 8 * step)
        np.add.at(hashes, word, mix64(rest + GOLDEN_GAMMA * step.astype(np.uint64)))
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Owner and hash of the first ``length`` bytes, up to eight, of words that have so many."""
        long = self.lengths >= length
        return self.owners[long], mix64(~self._read(self.starts[long], length))

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _to_delimited_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`utf8`, with a line break after each text and room to read past the last word."""
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    return np.concatenate([data, np.zeros(8, np.uint8)]), offsets
