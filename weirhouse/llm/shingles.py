"""Weighted word shingles, their ProbMinHash signatures and their exact similarity.

The similarity is the probability Jaccard index (Moulton and Jiang, 2018). A shingle that occurs n
times has weight 1 + ln n, so without repeated shingles it reduces to the standard Jaccard index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from weirhouse.llm.arrays import (
    GOLDEN_GAMMA,
    WordSpans,
    concat_ranges,
    mix64,
    slice_by_bytes,
    count_owner_hashes,
)

_MAX_ARRIVALS_PER_BATCH = 32
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, sorted by text index (``owners``) and hash."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Extract shingles. Short texts yield a single one; texts with no words are hashed as is."""
        chunks = []
        for text_slice in slice_by_bytes(texts):
            text_idx, hashes, counts = count_owner_hashes(
                *_shingle_hashes(texts[text_slice], shingle_size)
            )
            chunks.append((text_idx + text_slice.start, hashes, counts))
        text_idx, hashes, counts = map(np.concatenate, zip(*chunks, strict=True))
        return cls(
            text_idx, hashes, counts, text_idx.searchsorted(np.arange(len(texts) + 1))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash per text, equal for texts with the same weighted shingles."""
        pairs = np.column_stack([self.hashes, self.counts.astype(np.uint64)])
        return [xxhash.xxh3_128_digest(pairs[self._span(i)]) for i in range(len(self))]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) for each text.

        The probability that two signatures match in a slot equals the similarity of their texts.

        Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a
        random slot, and a slot keeps the shingle that arrives first. Sampling stops for a shingle
        once it can no longer improve any slot, which for long texts is usually after one arrival.
        """
        min_times = np.full((len(self), num_slots), np.inf)
        signatures = np.zeros((len(self), num_slots), np.uint32)
        text_idx = self.owners
        hashes = self.hashes
        rates = self._weights(slice(None))
        last_times, num_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            batch_size = min(max(num_drawn, 1), _MAX_ARRIVALS_PER_BATCH)
            arrivals = np.arange(
                num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64
            )
            bits = mix64(hashes + GOLDEN_GAMMA * arrivals[:, None])
            interarrival_times = -np.log(((bits >> 24) + 0.5) / 2**40) / rates
            times = last_times + np.cumsum(interarrival_times, axis=0)
            slot_idx = text_idx * num_slots + (
                (bits & 0xFFFFFF) * num_slots >> 24
            ).astype(np.int64)
            np.minimum.at(min_times.ravel(), slot_idx.ravel(), times.ravel())
            is_min = times == min_times.ravel()[slot_idx]
            signatures.ravel()[slot_idx[is_min]] = hashes[np.nonzero(is_min)[1]].astype(
                np.uint32
            )
            active = times[-1] < min_times.max(axis=1)[text_idx]
            text_idx = text_idx[active]
            hashes = hashes[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_drawn += batch_size
        return signatures

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the sum of 1 / sum_j max(x_j / x_i, y_j / y_i) over the shared shingles i."""
        a, b = self._span(left_idx), self._span(right_idx)
        _, idx_a, idx_b = np.intersect1d(
            self.hashes[a], self.hashes[b], True, return_indices=True
        )
        all_x, all_y = self._weights(a), self._weights(b)
        # Sorted by y / x, the maximum comes from x up to each shingle and from y after it.
        order = np.argsort(all_y[idx_b] / all_x[idx_a])
        x, y = all_x[idx_a][order], all_y[idx_b][order]
        prefix_sum = all_x.sum() - x.sum() + x.cumsum()
        suffix_sum = all_y.sum() - y.cumsum()
        return float((1 / (prefix_sum / x + suffix_sum / y)).sum())

    def similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds on the similarity, exact when all weights are equal.

        If the shared shingles make up fractions a and b of the two texts' weights, the similarity
        is at most 1 / (1 / a + 1 / b - 1). Matrix products compute all the fractions at once.
        """
        weights = self._weights(slice(None))
        normalized_weights = weights / np.bincount(self.owners, weights)[self.owners]
        _, inverse, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(doc_freq[inverse] > 1)
        blocks, columns = np.divmod(
            (np.cumsum(doc_freq > 1) - 1)[inverse[shared]], _COLUMNS_PER_BATCH
        )
        overlap = np.full((len(self), len(self)), 1e-4)
        for block in range(blocks.max(initial=-1) + 1):
            entries = shared[blocks == block]
            block_columns = columns[blocks == block]
            dense = np.zeros((len(self), block_columns.max() + 1), np.float32)
            dense[self.owners[entries], block_columns] = normalized_weights[entries]
            overlap += dense @ np.sign(dense).T
        return 1 / (1 / overlap + 1 / overlap.T - 1)

    def _span(self, text_idx: int) -> slice:
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])

    def _weights(self, span: slice) -> np.ndarray:
        return 1 + np.log(self.counts[span])


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans.folded(texts)
    # Zero-pad each text so that no shingle crosses into the next one.
    padded_lengths = words.counts + shingle_size
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[np.arange(len(words.owners)) + shingle_size * words.owners] = (
        words.hashes()
    )
    for i in np.flatnonzero(words.counts == 0):
        padded_hashes[starts[i]] = xxhash.xxh3_64_intdigest(texts[i].as_py().encode())
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded_hashes[offset : offset + len(rolling_hashes)]
        )
    counts = np.maximum(words.counts - shingle_size + 1, 1)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    return text_idx, mix64(rolling_hashes[starts[text_idx] + concat_ranges(counts)])
