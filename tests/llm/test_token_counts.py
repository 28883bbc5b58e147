"""Tests that token counts match encoding each full document with SentencePiece."""

from __future__ import annotations

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_prose
from weirhouse.llm.byte_bpe import vocabulary_path
from weirhouse.llm.queries import COUNTING_VOCABULARY, token_report
from weirhouse.llm.token_counts import PieceModel, count_tokens


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(vocabulary_path(COUNTING_VOCABULARY)))


@pytest.fixture(scope="module")
def model():
    return PieceModel(vocabulary_path(COUNTING_VOCABULARY))


def expected_token_counts(tokenizer, docs):
    docs = [(doc_id, text or "") for doc_id, text in docs]
    return [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("max_common", [0, 50, 1 << 18])
def test_counts_are_exact_regardless_of_join_split_threshold(
    spark, library, model, max_common
):
    rng = Random(4)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ") for piece_id in range(32_000)
    ] + [*" \n\r▁"] * 2000
    random_texts = ["".join(rng.choices(pieces, k=60)) for _ in range(300)]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, " " * 37, random_prose(rng, 60_000)]
        )
    )
    docs = [(None, "no id"), (None, "nor this"), *docs, docs[-1]]
    counts_df = count_tokens(make_documents_df(spark, docs), model, max_common)
    assert collect_sorted_rows(counts_df) == expected_token_counts(library, docs)


def test_token_report_matches_sentencepiece_on_sample_data(spark, library, sample_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(*row, row[-1] > 4096) for row in expected_token_counts(library, docs)]
    assert collect_sorted_rows(token_report(spark, sample_dir)) == expected


def test_handles_empty_input_and_null_text(spark, model):
    assert count_tokens(make_documents_df(spark, []), model).isEmpty()
    assert collect_sorted_rows(
        count_tokens(make_documents_df(spark, [(1, None)]), model)
    ) == [(1, 0, 0)]
