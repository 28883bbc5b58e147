"""Deduplication and top-N selection per key.

Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, so each
task shuffles at most ``n`` rows per key, regardless of how many duplicates it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    # Keys are listed coarsest first, but sorting is fastest with a high-cardinality first column.
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {n}")


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key by ``version_cols``, treating nulls as oldest."""
    if not version_cols:
        return df.dropDuplicates(list(keys))
    return top_n_per_key(
        df, keys, [F.desc(name) for name in version_cols], 1, "_rank"
    ).drop("_rank")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first full row per key, sorted ascending by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
