"""Test word tokenization and hashing on Arrow buffers against a pure-Python reference."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from weirhouse.llm.arrays import WordSpans, slice_by_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAÉé漢1 .\n—«", max_size=40), min_size=1, max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans.folded(pa.array(["skipped", *texts])[1:])
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in re.findall(r"\w+", text.lower())
    ]
    assert spans.owners.tolist() == [row_index for row_index, _ in expected]
    hashed_words = set(
        zip(spans.hashes().tolist(), (word for _, word in expected), strict=True)
    )
    assert (
        len(hashed_words)
        == len({word for _, word in hashed_words})
        == len({digest for digest, _ in hashed_words})
    )


def test_slices_cover_all_rows_regardless_of_text_length():
    texts = pa.array(["x" * 50, "", "x" * 500, *[""] * 5000, "x"])
    batches = [
        range(len(texts))[row_slice]
        for row_slice in slice_by_bytes(texts, max_bytes=100)
    ]
    assert [row for batch in batches for row in batch] == list(range(len(texts)))
    assert max(map(len, batches)) == 4096
