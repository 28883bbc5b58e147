"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.conftest import configured
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words
from weirhouse.llm import near_duplicates
from weirhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from weirhouse.llm.queries import near_duplicate_classes
from weirhouse.llm.shingles import Shingles
from weirhouse.llm.tables import MAX_BROADCAST_ROWS


def weighted_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    if x.keys().isdisjoint(y):
        return 0.0
    weight_pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_classes(texts):
    shingles, class_ids = list(map(weighted_shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted((class_ids[i], class_ids[j]))
        if (
            min_id != max_id
            and probability_jaccard(shingles[i], shingles[j]) > 0.8 - 1e-9
        ):
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(enumerate(class_ids))


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(edited_words)), num_edits):
        edited_words[position] = f"w{rng.randrange(10**6)}"
    return edited_words


def make_near_duplicate_corpus():
    """Build exact duplicates, a large cluster, a transitive chain and near misses sharing a passage."""
    rng = Random(9)
    base_words = random_words(rng, 200)
    shared_passage = random_words(rng, 80)
    edit_chain = [random_words(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    word_lists = [
        *[random_words(rng, 60)] * 150,
        *(apply_random_edits(rng, base_words, rng.randint(1, 7)) for _ in range(120)),
        *(shared_passage + random_words(rng, rng.randint(6, 40)) for _ in range(120)),
        *(random_words(rng, 50) for _ in range(50)),
        *edit_chain,
    ]
    rng.shuffle(word_lists)
    return [" ".join(words) for words in word_lists]


def test_signatures_approximate_exact_similarity_and_upper_bounds_hold():
    rng = Random(8)
    base_words = random_words(rng, 60)
    texts = [
        " ".join(base_words[:n] * repeats + base_words[n:])
        for n in (0, 9, 30)
        for repeats in (0, 2, 40)
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(4000)
    upper_bounds = shingles.similarity_bounds()
    for i, j in combinations(range(len(texts)), 2):
        exact_similarity = probability_jaccard(
            weighted_shingles(texts[i]), weighted_shingles(texts[j])
        )
        assert (
            shingles.similarity(i, j) == pytest.approx(exact_similarity)
            and upper_bounds[i, j] >= exact_similarity
        )
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            exact_similarity, abs=0.03
        )
    assert (
        Shingles.of(pa.array(texts[5:6]), 5).signatures(4000) == signatures[5]
    ).all()


@pytest.mark.parametrize(("tile_load", "broadcast_rows"), [(512, "1000000"), (24, "0")])
def test_classes_match_brute_force_regardless_of_bucket_splitting(
    spark, tile_load, broadcast_rows
):
    texts = make_near_duplicate_corpus()
    spark_conf = {
        MAX_BROADCAST_ROWS: broadcast_rows,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = spark.newSession()
    with configured(session, spark_conf):
        docs_df = make_documents_df(session, enumerate(texts))
        classes_df = find_duplicate_classes(
            docs_df, SimilarityConfig(tile_load=tile_load)
        )
        assert collect_sorted_rows(
            classes_df, "doc_id", "class_id"
        ) == brute_force_classes(texts)


def test_shared_boilerplate_leaves_no_candidates_for_pairwise_comparison(
    spark, monkeypatch
):
    rng, candidate_counts = Random(14), []
    shared_passage = random_words(rng, 60)
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(members_df, *args):
        candidate_counts.append(members_df.count())
        return original_remaining_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    texts = [
        " ".join([*shared_passage, *(f"w{n}x{k}" for k in range(70))])
        for n in range(1000)
    ]
    assert (
        find_duplicate_classes(make_documents_df(spark, enumerate(texts))).count()
        == 1000
    )
    assert candidate_counts == [0]


def test_classes_match_brute_force_on_sample_data(spark, sample_dir):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    classes = collect_sorted_rows(
        near_duplicate_classes(spark, sample_dir), "doc_id", "class_id"
    )
    assert classes == brute_force_classes([text for _, text in docs])


def test_handles_edge_case_texts_threshold_boundary_and_long_text_suffixes(spark):
    rng = Random(10)
    base_words = [f"w{n}" for n in range(104)]
    long_doc = random_words(rng, 200_000)
    word_lists = [
        base_words,
        base_words[:84],
        base_words[21:],
        long_doc,
        long_doc[:-9],
        long_doc[:150_000] + random_words(rng, 50_000),
    ]
    texts = [*EDGE_CASE_TEXTS, "X!", *map(" ".join, word_lists)]
    offset = len(EDGE_CASE_TEXTS)
    duplicate_class_ids = {
        1: 0,
        offset: EDGE_CASE_TEXTS.index("x"),
        offset + 2: offset + 1,
        offset + 5: offset + 4,
    }
    classes_df = find_duplicate_classes(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(classes_df) == [
        (doc_id, duplicate_class_ids.get(doc_id, doc_id), 1)
        for doc_id in range(len(texts))
    ]


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    docs = [
        (5, "same"),
        (5, "same"),
        (6, "Same."),
        (6, "other"),
        (7, "other"),
        (8, "alone"),
    ]
    docs_df = make_documents_df(spark, [*docs, (None, "same"), (None, "same")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *[(None, "same")] * 2,
        (5, "same"),
        (8, "alone"),
    ]
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
