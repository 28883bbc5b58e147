"""Joins that preserve parallelism when either side has skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.sizing import max_slices, rows_per_slice
from weirhouse.session import materialize, run_concurrently

# Approximate number of joined pairs that cost as much to produce as shuffling and sorting one row.
_PAIRS_PER_ROW = 4


def join_dimension(
    df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a dimension table that has one row per key.

    Adaptive query execution (AQE) broadcasts the dimension if its runtime size allows, and
    otherwise splits skewed partitions. However, skew handling requires a shuffle on both sides,
    and a dimension that was just deduplicated or aggregated by its key needs none. Adding a hash
    of the keys to the join key forces that shuffle. The hash is also a far better sort prefix
    than the tenant.
    """
    # Cast to string so the hashes match even if the two sides use different integer widths.
    string_keys = ", ".join(f"string(`{key}`)" for key in keys)
    key_hash = F.expr(f"xxhash64({string_keys})")
    hashed_df = df.withColumn("_route", key_hash)
    return hashed_df.join(
        dim_df.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key appears at least once in ``other_df``."""
    return join_dimension(df, other_df.select(*keys).distinct(), keys, "semi")


def join_one_to_many(
    parents_df: DataFrame,
    children_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each parent row to any number of child rows, using a 'left' or 'inner' join.

    AQE detects skew from a task's input bytes, so it misses keys whose few rows fan out into many
    pairs, and it cannot split the right side of a left join. Such keys are salted over a 2D grid:
    each side's rows are hash-partitioned along one axis and replicated along the other.
    """
    spark, keys = parents_df.sparkSession, list(keys)
    sides = run_concurrently(
        spark, [partial(materialize, df) for df in (parents_df, children_df)]
    )
    salt_grids = _hot_key_salt_grids(*sides, keys).toArrow()
    if not len(salt_grids):
        return sides[0].join(sides[1], keys, how)

    hot_keys_df = F.broadcast(spark.createDataFrame(salt_grids))
    num_cells = pc.sum(pc.multiply(salt_grids["_rows"], salt_grids["_columns"])).as_py()

    def salt_hot_keys(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        """Salt the rows with hot keys and repartition them by grid cell.

        An explicit partition count prevents AQE coalescing, and the extra partitions make it
        less likely that cells share one.
        """
        salted_df = df.join(hot_keys_df, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )
        return salted_df.repartition(
            min(4 * num_cells, max_slices(spark)), *keys, "_row", "_column"
        )

    hot_pairs_df = salt_hot_keys(sides[0], "_row", "_column").join(
        salt_hot_keys(sides[1], "_column", "_row"), [*keys, "_row", "_column"]
    )
    cold_parents_df, cold_children_df = (
        df.join(hot_keys_df, keys, "anti") for df in sides
    )
    return cold_parents_df.join(cold_children_df, keys, how).unionByName(
        hot_pairs_df.drop("_row", "_column")
    )


def _hot_key_salt_grids(
    parents_df: DataFrame, children_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute salt grid dimensions (``_rows``, ``_columns``) for a bounded number of hot keys."""
    slice_size = rows_per_slice(parents_df.sparkSession)
    slice_limit = max_slices(parents_df.sparkSession)
    key_counts = [
        df.groupBy(*keys).agg(F.count("*").cast("double").alias(name))
        for name, df in (("_parents", parents_df), ("_children", children_df))
    ]
    num_pairs = F.col("_parents") * F.col("_children")
    num_cells = F.least(num_pairs / (_PAIRS_PER_ROW * slice_size), F.lit(slice_limit))
    # Square cells minimize row replication.
    ideal_columns = F.least(
        F.sqrt(num_cells * F.col("_children") / F.col("_parents")), num_cells
    )
    num_columns = F.ceil(
        F.least(
            F.greatest(ideal_columns, F.col("_children") / slice_size),
            F.lit(slice_limit),
        )
    )
    return (
        key_counts[0]
        .join(key_counts[1].filter("_children > 1"), keys)
        .filter((num_cells > 1) | (F.col("_children") > slice_size))
        .orderBy(num_pairs.desc(), *keys)
        .limit(slice_limit)
        .select(
            *keys,
            F.ceil(num_cells / num_columns).alias("_rows"),
            num_columns.alias("_columns"),
        )
    )
