"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import assert_tables_equal, collect_sorted_rows, run_statement
from tests.llm.corpora import make_embeddings_df
from weirhouse.llm import collision_search, exact_search
from weirhouse.llm.collision_search import SortedProjections, approximate_top_k
from weirhouse.llm.exact_search import exact_top_k, compute_segment_stats
from weirhouse.llm.queries import approximate_neighbours, exact_neighbours
from weirhouse.llm.vector_blocks import VectorBlock, TopKCandidates

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (1, [0.5]),
    (2, [0.5, 9.0]),
    (2, [0.5, 9.0]),
    (2, [7.0, 0.0]),
    (3, [0.0, 0.0]),
    (4, []),
    (5, [-1.0, 1.0]),
    (6, None),
    (7, [None, 1.0]),
    (8, [math.nan, 1.0]),
    (9, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(vectors, k):
    """Return the top-k (query_id, rank, vec_id, score) tuples, using every 20th vector as a query."""
    expected = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


def run_search(spark, search, vectors, **options):
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    return collect_sorted_rows(
        search(embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), **options)
    )


def random_vectors(kind, num_vectors=3000, dim=24):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (num_vectors, dim))
    if kind == "uneven":
        vectors *= rng.lognormal(0, 1.5, (num_vectors, 1))
    if kind == "crowded":
        vectors[::3] = vectors[0]
    if kind == "clustered":
        vectors = rng.normal(0, 1, (30, dim))[np.arange(num_vectors) % 30] + vectors / 4
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize("kind", ["even", "uneven", "crowded"])
def test_exact_search_over_many_blocks_matches_brute_force(spark, kind):
    vectors = random_vectors(kind, 1500)
    actual = run_search(spark, exact_top_k, vectors, k=7, block_components=1500)
    assert actual == brute_force_top_k(np.floor(64 * vectors), 7)


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    expected = run_statement("exact_neighbours", sample_dir)
    assert_tables_equal(exact_neighbours(spark, sample_dir), expected)


def test_score_upper_bounds_hold_and_tighten_with_shorter_segments():
    vectors = random_vectors("uneven", 200)
    segment_stats = [compute_segment_stats(vectors, length) for length in (16, 4, 2)]
    upper_bounds = [matrix @ matrix.T for matrix in (*segment_stats, vectors)]
    assert all(
        (coarse >= fine - 1e-9).all()
        for coarse, fine in zip(upper_bounds, upper_bounds[1:])
    )


@pytest.mark.parametrize(
    "search",
    [
        lambda *blocks: exact_search._search(
            *blocks, k=5, scale=64, lengths=(16, 4, 2)
        ),
        lambda *blocks: collision_search._search(
            *blocks, k=5, projections=128, threshold=94, seed=0
        ),
    ],
)
def test_prunes_most_candidate_pairs_for_clustered_unit_vectors(monkeypatch, search):
    verified_counts = []
    original_verify = TopKCandidates.verify
    monkeypatch.setattr(
        TopKCandidates,
        "verify",
        lambda *args: (verified_counts.append(len(args[1])), original_verify(*args)),
    )
    vectors = random_vectors("clustered", 6000)
    block = VectorBlock(
        np.arange(6000), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    list(search(block[::20], block))
    assert sum(verified_counts) < 0.1 * 300 * 6000


@pytest.mark.parametrize(
    ("kind", "width"),
    [("even", 64), ("even", 2), ("uneven", 24), ("crowded", 24), ("clustered", 24)],
)
def test_approximate_search_has_high_recall_and_exact_scores(spark, kind, width):
    vectors = random_vectors(kind, 5000, width)
    actual = run_search(
        spark, approximate_top_k, vectors, k=20, block_components=200_000
    )
    expected = brute_force_top_k(vectors, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], 1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_approximate_neighbours_have_high_recall_on_sample_data(spark, sample_dir):
    embeddings = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = {
        row[::2]
        for row in brute_force_top_k(np.array([vector for _, vector in embeddings]), 20)
    }
    actual = set(
        collect_sorted_rows(
            approximate_neighbours(spark, sample_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_collision_counts_use_window_bounds_rounded_outwards():
    projections = np.array(
        [np.random.default_rng(seed).permutation(100) for seed in range(8)], float
    )
    counts = SortedProjections(projections).collisions(
        np.full((8, 2), 40.0), np.array([3.0, 99.0])
    )
    assert counts.tolist() == [
        ((32 <= projections) & (projections < 48)).sum(0).tolist(),
        [8] * 100,
    ]


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    embeddings_df = make_embeddings_df(spark, EDGE_CASE_ROWS)
    queries_df = embeddings_df.filter("vec_id IN (0, 6, 8)")
    assert collect_sorted_rows(
        exact_top_k(embeddings_df, queries_df), "rank", "vec_id", "score"
    ) == [
        (1, 1, 2048),
        (2, 2, 2048),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, -4096),
    ]
    assert collect_sorted_rows(
        approximate_top_k(embeddings_df, queries_df), "rank", "vec_id", "score"
    ) == [
        (1, 1, 0.5),
        (2, 2, 0.5),
        (3, 5, -1.0),
    ]


def test_scores_are_exact_beyond_double_precision_and_saturate_on_long_overflow(spark):
    rows = [(0, [2.0**23, 1 / 64]), (1, [2.0**23, 1 / 64]), (2, [2.0**23, 2 / 64])]
    for extra_rows, expected_saturated in (
        ([], []),
        ([(3, [1e30, 0.0])], [(3, 2**63 - 1)]),
    ):
        embeddings_df = make_embeddings_df(spark, rows + extra_rows)
        actual = collect_sorted_rows(
            exact_top_k(embeddings_df, embeddings_df.filter("vec_id = 0"))
        )
        assert [row[2:] for row in actual] == [
            *expected_saturated,
            (2, 2**58 + 2),
            (1, 2**58 + 1),
        ]


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_returns_no_rows_for_empty_input_or_single_vector(spark, search):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, EDGE_CASE_ROWS[:1])
    assert all(
        search(*inputs).isEmpty()
        for inputs in [
            (empty_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, empty_df),
        ]
    )
    assert search(single_row_df, single_row_df).isEmpty()
