"""Held-out accuracy tests for the toxicity and quality classifiers, using fictional insults and groups."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    random_words,
)
from weirhouse.llm.quality import fit_quality
from weirhouse.llm.queries import quality_scores, toxicity_scores
from weirhouse.llm.tables import sample_labels
from weirhouse.llm.toxicity import fit_toxicity


def make_labels_df(spark, labels):
    return with_conflicting_columns(
        make_df(
            spark, LABELS_SCHEMA, [(doc_id, label, label) for doc_id, label in labels]
        )
    )


def accuracy(docs_df, score_col, true_labels):
    scored_rows = collect_sorted_rows(
        docs_df.select("doc_id", score_col.alias("chance"))
    )
    return sum(
        (probability >= 0.5) == true_labels[doc_id]
        for doc_id, probability in scored_rows
    ) / len(scored_rows)


def test_toxicity_model_learns_feature_interactions_that_linear_model_cannot(spark):
    rng, texts, true_labels = Random(5), [], []
    for _ in range(1200):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        insult = ["grubby", "shifty"][insult_idx]
        group = ["Elbonians", "Ruritans"][group_idx]
        filler = random_prose(rng, 8)
        texts.append(f"{random_prose(rng, 16)} {insult} {filler} {group}")
        true_labels.append(int(insult_idx == group_idx))
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(true_labels[:900]))
    held_out_df = docs_df.filter("doc_id >= 900")
    assert (
        accuracy(held_out_df, fit_toxicity(docs_df, labels_df).score(), true_labels)
        > 0.98
    )
    assert (
        accuracy(
            held_out_df, fit_toxicity(docs_df, labels_df, rank=0).score(), true_labels
        )
        < 0.8
    )


def test_detects_insults_at_end_of_long_text_and_in_unseen_inflections(spark):
    rng = Random(6)
    insults = ["grubbly", "snorkwit", "blatherskite"]
    train_texts = [random_prose(rng, rng.choice([20, 200, 2000])) for _ in range(500)]
    train_texts[::8] = [
        f"{text} {' '.join(rng.sample(insults, 2))}" for text in train_texts[::8]
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(500)]
    )
    model = fit_toxicity(make_documents_df(spark, enumerate(train_texts)), labels_df)
    long_text = random_prose(rng, 250_000)
    test_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} Grubbly, snorkwit!",
        "SNORKWITS and blatherskites",
    ]
    true_labels = [0] * (len(test_texts) - 2) + [1, 1]
    assert (
        accuracy(
            make_documents_df(spark, enumerate(test_texts)), model.score(), true_labels
        )
        == 1
    )


def test_toxicity_model_distinguishes_high_from_low_term_frequency(spark):
    rng = Random(8)
    texts = []
    true_labels = [1, 0, 0, 0] * 200
    for num_words, num_mentions in [(60, 3), (60, 1), (60, 0), (1200, 3)] * 200:
        texts.append(
            " ".join([*random_words(rng, num_words), *["turnip"] * num_mentions])
        )
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(true_labels[:600]))
    assert (
        accuracy(
            docs_df.filter("doc_id >= 600"),
            fit_toxicity(docs_df, labels_df).score(),
            true_labels,
        )
        > 0.98
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(toxicity_scores, "toxic", 0.98), (quality_scores, "quality", 0.99)],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, query, label, least):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores_df = query(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        > least
    )


def test_held_out_labels_and_metadata_do_not_leak_into_toxicity_scores(
    spark, sample_dir, tmp_path
):
    tables = {
        name: spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    tables["labels"].withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tables["documents"].select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = collect_sorted_rows(toxicity_scores(spark, sample_dir))
    assert collect_sorted_rows(toxicity_scores(spark, str(tmp_path))) == expected


def test_co_training_improves_text_view_on_unlabelled_low_quality_text(spark):
    rng = Random(7)
    text_generators = {
        "good": lambda: random_prose(rng, 120),
        "shouting": lambda: " ".join(random_words(rng, 120)).upper(),
        "numbers": lambda: " ".join(
            f"{word} {rng.randrange(999)}" for word in random_words(rng, 60)
        ),
    }
    categories = ["good", "good", "shouting"] * 100 + ["good", "numbers"] * 300
    docs_df = make_documents_df(
        spark, enumerate(text_generators[category]() for category in categories)
    )
    true_labels = [int(category == "good") for category in categories]
    labels_df = make_labels_df(spark, enumerate(true_labels[:300]))
    unlabelled_df = docs_df.filter("doc_id >= 300")
    baseline_model = fit_quality(docs_df, labels_df, rounds=0)
    co_trained_model = fit_quality(docs_df, labels_df, confidence=0.9)
    assert (
        accuracy(unlabelled_df, baseline_model.scores()["text_score"], true_labels)
        < 0.7
    )
    assert (
        accuracy(unlabelled_df, co_trained_model.scores()["text_score"], true_labels)
        > 0.99
    )
    assert (
        accuracy(unlabelled_df, co_trained_model.scores()["score"], true_labels) > 0.99
    )
    assert (
        len(co_trained_model.pseudo_labels) == 3
        and min(co_trained_model.pseudo_labels[-1].values()) > 300
    )


@pytest.mark.parametrize(
    ("values", "flagged", "kept"),
    [
        ([], False, True),
        ([0, 0], False, False),
        ([1, 1], True, True),
        ([0, 1, None, 7], None, None),
    ],
)
def test_scores_edge_case_rows_with_missing_single_class_or_invalid_labels(
    spark, values, flagged, kept
):
    edge_case_rows = [
        (doc_id, text, None, None, doc_id - 3 or None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*edge_case_rows, *edge_case_rows, (None,) * 5]
        )
    )
    labels_df = make_labels_df(
        spark, [*enumerate(values), *enumerate(values), (None, 1), (99, 0)]
    )
    score_cols = (
        fit_toxicity(docs_df, labels_df).score(),
        fit_quality(docs_df, labels_df).scores()["score"],
    )
    for score_col, expected in zip(score_cols, (flagged, kept), strict=True):
        scored_rows = collect_sorted_rows(
            docs_df.select("doc_id", score_col.alias("chance"))
        )
        assert (
            len(scored_rows) == 2 * len(edge_case_rows) + 1
            and len(set(scored_rows)) == len(edge_case_rows) + 1
        )
        assert all(
            0 < probability < 1 and expected in (None, probability >= 0.5)
            for _, probability in scored_rows
        )


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    labels_df = make_labels_df(spark, [(1, 1), (2, 0)])
    score_cols = (
        fit_toxicity(docs_df, labels_df).score(),
        fit_quality(docs_df, labels_df).scores(),
    )
    assert docs_df.select(*score_cols).isEmpty()


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_label_sample(num_partitions):
        ids_df = spark.range(5000, numPartitions=num_partitions)
        labels_df = ids_df.selectExpr("id AS doc_id", "1 AS toxic")
        return collect_sorted_rows(sample_labels(labels_df, "toxic", 100))

    assert len(collect_label_sample(1)) == 100 and collect_label_sample(
        1
    ) == collect_label_sample(7)
