"""Exact round-trip tests for tokenization and sequence packing."""

from __future__ import annotations

import json
import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_prose
from weirhouse.llm.byte_bpe import ByteBpe, vocabulary_path
from weirhouse.llm.packing import assemble_sequences, difference, pack_documents
from weirhouse.llm.queries import TRAINING_VOCABULARY, packed_pieces


def assert_packed(pieces, expected_ids, capacity):
    """Assert that each token is in exactly one piece and sequences have no gaps; return the sequence count."""
    tokens_by_doc = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = expected_ids[piece["doc_id"]], tokens_by_doc[piece["doc_id"]]
        expected_bytes = np.array(
            token_ids[start : start + piece["length"]], "<u4"
        ).tobytes()
        assert (piece["start"], piece["doc_tokens"]) == (
            start,
            len(token_ids),
        ) and piece["length"] > 0
        assert (
            piece["ids"] == expected_bytes
            if "ids" in piece
            else piece["ids_crc32"] == zlib.crc32(expected_bytes)
        )
        tokens_by_doc[piece["doc_id"]] += piece["length"]
    assert tokens_by_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in expected_ids.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_fast_encoder_matches_reference_tokenizer_for_every_character(
    byte_bpe, library_ids
):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    encode = byte_bpe.encoder()
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "".join(f"{c}'s" for c in characters),
        " " * 1_100_000 + "a",
    ]:
        assert encode(text).tolist() == library_ids(text)


def test_tokenizer_with_normalizer_falls_back_to_library_encoder(tmp_path):
    tokenizer_config = json.loads(
        vocabulary_path(TRAINING_VOCABULARY).read_text("utf-8")
    )
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps({**tokenizer_config, "normalizer": {"type": "Lowercase"}})
    )
    expected_ids = Tokenizer.from_file(str(path)).encode("LOUD Words").ids
    assert ByteBpe(path).encoder()("LOUD Words").tolist() == expected_ids


def test_differencing_matches_naive_karmarkar_karp():
    rng = Random(1)
    for num_bins in (1, 2, 3, 7, 40):
        sizes = rng.sample(range(1, 10**9), 30)
        bin_sums = [[size] + [0] * (num_bins - 1) for size in sizes]
        while len(bin_sums) > 1:
            *bin_sums, second, first = sorted(
                bin_sums, key=lambda sums: sums[0] - sums[-1]
            )
            bin_sums.append(
                sorted(map(sum, zip(first, reversed(second))), reverse=True)
            )
        groups = difference(sizes, num_bins)
        assert sorted(item for group in groups for item in group) == list(range(30))
        assert sorted(sum(sizes[i] for i in group) for group in groups) == sorted(
            filter(None, bin_sums[0])
        )


def test_packs_all_sample_tokens_with_under_one_percent_padding(
    spark, sample_dir, library_ids
):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected_ids = {doc_id: [*library_ids(text), 1] for doc_id, text in docs}
    pieces_df = packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_query_plan(pieces_df)
    num_sequences = assert_packed(pieces_df.toArrow().to_pylist(), expected_ids, 2048)
    assert sum(map(len, expected_ids.values())) > 0.99 * 2048 * num_sequences


@pytest.mark.parametrize("capacity", [1, 3, 64])
def test_edge_case_texts_round_trip_across_multiple_pools(
    spark, byte_bpe, library_ids, capacity
):
    rng = Random(2)
    texts_by_id = dict(
        enumerate([*EDGE_CASE_TEXTS, *(random_prose(rng, n) for n in range(40))])
    ) | {None: "no id"}
    docs_df = make_documents_df(spark, texts_by_id.items())
    pieces_df = pack_documents(docs_df, byte_bpe, capacity=capacity, pool_tokens=1000)
    expected_ids = {
        doc_id: [*library_ids(text), 1] for doc_id, text in texts_by_id.items()
    }
    assert_packed(pieces_df.toArrow().to_pylist(), expected_ids, capacity)


def test_adds_sequences_up_to_max_padding_then_splits_pieces(spark, byte_bpe):
    docs_df = make_documents_df(
        spark, [(doc_id, " a" * 59) for doc_id in range(50)]
    ).coalesce(1)
    expected_ids = dict.fromkeys(range(50), [257] * 59 + [1])
    for max_padding, num_sequences in ((1.0, 50), (0.0, math.ceil(50 * 60 / 100))):
        pieces = pack_documents(
            docs_df, byte_bpe, capacity=100, max_padding=max_padding
        ).toArrow()
        assert assert_packed(pieces.to_pylist(), expected_ids, 100) == num_sequences
        assert (len(pieces) == 50) == (max_padding == 1.0)


def test_packs_duplicate_rows_and_pads_unless_length_is_power_of_two(spark, byte_bpe):
    def build_sequences(num_copies):
        docs_df = make_documents_df(spark, [(7, " a")] * num_copies).coalesce(1)
        sequences_df = assemble_sequences(
            pack_documents(docs_df, byte_bpe, capacity=8), 8, pad_id=9
        )
        return [
            np.frombuffer(token_bytes, "<u4").tolist()
            for (token_bytes,) in collect_sorted_rows(sequences_df, "ids")
        ]

    assert build_sequences(0) == []
    assert build_sequences(2) == [[257, 1, 257, 1]]
    assert build_sequences(3) == [[257, 1, 257, 1, 257, 1, 9, 9]]
