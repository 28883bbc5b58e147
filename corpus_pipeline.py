"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. ``sf_dir`` is the corpus directory, which
contains ``documents.parquet`` and ``labels.parquet``. Every stage accepts an empty DataFrame and
treats null text as an empty string; all but the last preserve their input columns.
This module is part of ``weirhouse.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.mixing import plan_mixture
from weirhouse.llm.near_duplicates import drop_near_duplicates
from weirhouse.llm.quality import fit_quality
from weirhouse.llm.queries import (
    training_labels,
    training_pieces,
    training_token_counts,
)
from weirhouse.llm.tables import read_documents
from weirhouse.llm.toxicity import fit_toxicity
from weirhouse.session import materialize

TOKEN_BUDGET_SHARE = 0.8
"""Token budget for the mixture, as a fraction of the tokens in the cleaned corpus."""


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5. Duplicate rows get the same outcome."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score() < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Duplicate rows get the same outcome."""
    model = fit_quality(docs, training_labels(spark, sf_dir))
    return docs.filter(model.scores()["score"] >= 0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling the large ones; null counts as its own source.

    Rows are never upsampled, since that would undo the deduplication.
    """
    mixture = plan_mixture(
        training_token_counts(docs), max_epochs=1, budget_share=TOKEN_BUDGET_SHARE
    )
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixture.apply(nested_df).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack each document's token ids into 2,048-token sequences, one row per chunk."""
    return training_pieces(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
