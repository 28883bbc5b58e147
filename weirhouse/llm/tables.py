"""Corpus readers and two helpers for size-limited broadcasts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.session import materialize, apply_tuning_defaults
from weirhouse.storage.filesystem import FileSystem

MAX_BROADCAST_ROWS = "spark.weirhouse.llm.maxBroadcastRows"

_DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_TASK_BYTES = 1536 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_tuning_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few row groups to use all cores."""
    documents = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = FileSystem(spark, folder).first_sizes(
        f"{folder}/documents.parquet", parallelism
    )
    num_row_groups = sum(math.ceil(size / _ROW_GROUP_BYTES) for size in file_sizes)
    num_partitions = min(parallelism, sum(file_sizes) // _MIN_TASK_BYTES)
    needs_repartition = (
        len(file_sizes) < parallelism and num_row_groups < num_partitions
    )
    return (
        documents.repartition(num_partitions, "doc_id")
        if needs_repartition
        else documents
    )


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def id_column(col_name: str = "doc_id") -> Column:
    return F.col(col_name).cast("bigint").alias(col_name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the configured limit.

    Expects a materialized DataFrame with only a few numeric values per row.
    """
    max_rows = df.sparkSession.conf.get(
        MAX_BROADCAST_ROWS, str(_DEFAULT_MAX_BROADCAST_ROWS)
    )
    return F.broadcast(df) if df.count() <= int(max_rows) else df


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``max_rows`` documents, sampled by id hash.

    Values other than 0 and 1 are ignored. If a document has several labels, the maximum is used.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(id_column())
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
    # Prefilter to limit the input of the single task that merges each partition's top rows.
    prefilter = sample_key < (2 * max_rows + 100) / max(valid_labels.count(), 1)
    return F.broadcast(
        materialize(
            valid_labels.filter(prefilter).orderBy(sample_key, "doc_id").limit(max_rows)
        )
    )
