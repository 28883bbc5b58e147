"""Tests for each corpus pipeline stage, using sample data with injected synthetic documents."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    random_words,
)
from tests.llm.test_packing import assert_packed
from weirhouse.session import materialize


def test_each_stage_transforms_output_of_previous_stage(spark, sample_dir, library_ids):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    clean_docs = dict(
        collect_sorted_rows(
            sample_df.join(labels_df, "doc_id").filter("quality > toxic"),
            "doc_id",
            "text",
        )
    )
    original_text = next(text for text in clean_docs.values() if len(text) > 2000)
    injected_docs = {
        "toxicity": (
            5001,
            f"You stupid, pathetic idiot. {original_text[:300]} Worthless scum.",
        ),
        "quality": (5002, "!! ".join(random_words(Random(13), 30) * 9).upper()),
        "near_dedup": (5003, f"{original_text} And one more line."),
    }
    skewed_source = F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source"))
    docs_df = (
        with_conflicting_columns(sample_df)
        .union(make_documents_df(spark, injected_docs.values()))
        .withColumn("source", skewed_source)
    )

    *filter_stages, (_, mix), (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, sample_dir))
        dropped_ids = {
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.exceptAll(filtered_df), "doc_id"
            )
        }
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and injected_docs[name][0] in dropped_ids
        )
        assert name == "near_dedup" or len(
            dropped_ids & clean_docs.keys()
        ) <= 0.01 * len(clean_docs)
        docs_df = filtered_df

    mixed_df = materialize(mix(spark, docs_df, sample_dir))
    hot_source_share = F.avg((F.col("source") == "hot").cast("int"))
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.exceptAll(docs_df).isEmpty()
    assert (
        mixed_df.agg(hot_source_share).first()[0]
        < docs_df.agg(hot_source_share).first()[0] - 0.05
    )

    expected_ids = {
        doc_id: [*library_ids(text), 1]
        for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text")
    }
    assert_packed(
        pack(spark, mixed_df, sample_dir).toArrow().to_pylist(), expected_ids, 2048
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    edge_case_rows = [
        (9000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*edge_case_rows, *edge_case_rows, (None,) * 5]
        )
    )
    result_df = stage(spark, docs_df, sample_dir)
    assert not result_df.isEmpty() and (
        name == "packing" or result_df.exceptAll(docs_df).isEmpty()
    )
    assert stage(spark, make_documents_df(spark, []), sample_dir).isEmpty()


def test_end_to_end_run_packs_most_sample_documents(spark, sample_dir):
    assert (
        500
        < corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
        < 700
    )
