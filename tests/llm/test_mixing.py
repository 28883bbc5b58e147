"""Tests for temperature-based source mixing: sampling exponent, token budgets and read order."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from weirhouse.llm.mixing import plan_mixture, solve_exponent
from weirhouse.llm.queries import source_mixture

SIZES_SCHEMA = "doc_id bigint, source string, n_tokens bigint"


def make_skewed_rows():
    rng = Random(11)
    sources = rng.choices(["web", "books", "", None], [80, 14, 4, 2], k=4000)
    return [
        (doc_id, source, rng.randint(1, 100)) for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    token_counts = np.array([900.0, 40.0, 10.0])
    source_counts = np.array([1.0, 2.0, 2.0])
    token_shares = np.repeat(token_counts, source_counts.astype(int)) / 1000

    def compute_weights(*constraints):
        raw_weights = token_shares ** solve_exponent(
            token_counts, source_counts, *constraints
        )
        return raw_weights / raw_weights.sum()

    assert -compute_weights(0.9, 99) @ np.log(
        compute_weights(0.9, 99)
    ) == pytest.approx(0.9 * math.log(5))
    assert max(compute_weights(0.9, 3) / token_shares) == pytest.approx(3)
    assert compute_weights(0.1, 99) == pytest.approx(token_shares)
    assert compute_weights(1.0, 99) == pytest.approx([0.2] * 5, abs=1e-6)


@pytest.mark.parametrize(("max_epochs", "budget_share"), [(4, 1.0), (1, 0.5), (1, 1.0)])
def test_fills_each_source_budget_with_full_epochs_first(
    spark, max_epochs, budget_share
):
    rows = make_skewed_rows()
    sizes_df = with_conflicting_columns(make_df(spark, SIZES_SCHEMA, rows))
    plan = plan_mixture(
        sizes_df, max_epochs=max_epochs, budget_share=budget_share, block_tokens=500
    )
    mixed_df = plan.apply(sizes_df)
    assert sorted(mixed_df.columns) == sorted([*sizes_df.columns, "progress"])
    mixed_rows = collect_sorted_rows(
        mixed_df, "progress", "source", "doc_id", "epoch", "n_tokens"
    )

    tokens_by_source = Counter()
    for _, source, n_tokens in rows:
        tokens_by_source[source] += n_tokens
    scale = (
        budget_share
        * tokens_by_source.total()
        / sum(total**plan.exponent for total in tokens_by_source.values())
    )
    for source, total in tokens_by_source.items():
        source_rows = [row for row in mixed_rows if row[1] == source]
        assert sum(row[-1] for row in source_rows) == pytest.approx(
            scale * total**plan.exponent, abs=51
        )
        epochs_by_doc = Counter(row[2] for row in source_rows)
        epoch_counts = {
            epochs_by_doc[doc_id]
            for doc_id, doc_source, _ in rows
            if doc_source == source
        }
        assert (
            max(epoch_counts) - min(epoch_counts) <= 1
            and max(epoch_counts) <= max_epochs
        )
        assert [row[3] for row in source_rows] == sorted(row[3] for row in source_rows)
        assert sum(row[0] < 0.5 for row in source_rows) == pytest.approx(
            len(source_rows) / 2, rel=0.3
        )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    def collect_mixture(num_partitions, seed):
        sizes_df = make_df(spark, SIZES_SCHEMA, make_skewed_rows()).repartition(
            num_partitions
        )
        return collect_sorted_rows(
            plan_mixture(sizes_df, seed=seed).apply(sizes_df), "doc_id", "epoch"
        )

    assert collect_mixture(1, 0) == collect_mixture(5, 0) != collect_mixture(5, 1)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "b", 10),
        (2, "b", None),
        (3, "c", -4),
        (4, "c", 0),
    ]
    for input_rows, expected in ((rows, rows[:4]), (rows[4:], []), ([], [])):
        sizes_df = make_df(spark, SIZES_SCHEMA, input_rows)
        mixed_df = plan_mixture(sizes_df).apply(sizes_df)
        assert Counter(collect_sorted_rows(mixed_df, *sizes_df.columns)) == Counter(
            expected
        )
    with pytest.raises(ValueError, match="budget"):
        plan_mixture(sizes_df, max_epochs=1, budget_share=2)


def test_balanced_sources_get_exactly_one_epoch(spark, sample_dir, library_ids):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    mixed_rows = collect_sorted_rows(
        source_mixture(spark, sample_dir), "doc_id", "n_tokens", "epoch"
    )
    assert mixed_rows == [
        (doc_id, len(library_ids(text)) + 1, 0) for doc_id, text in docs
    ]
