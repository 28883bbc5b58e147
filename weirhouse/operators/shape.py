"""Shared DataFrame projection, union and filter helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import Columns
from weirhouse.operators.sizing import bytes_per_batch, rows_per_batch


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Cast to the declared schema, dropping extra columns and filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any join or union."""
    return conform_to_schema(spark.sql("SELECT 1").limit(0), columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def only(df: DataFrame, column: str, values: str | int | Iterable | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``, or all rows if ``values`` is None."""
    if values is None:
        return df
    allowed_values = [values] if isinstance(values, str | int) else list(values)
    return df.filter(F.col(column).isin(allowed_values))


def evaluate_once(df: DataFrame, column: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and lambdas do not recompute it.

    Catalyst inlines a projected expression into every filter pushed below the projection, and
    into lambda bodies. It does neither with a column produced by a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(column))


def split_into_batches(
    df: DataFrame, order_col: str, at_least: int = 2
) -> Iterator[DataFrame]:
    """Split ``df`` into similarly sized, ascending ranges of a numeric or timestamp column.

    The batch count depends on the row count and the byte size of ``body``, if present. Empty
    input yields no batches. Ranges are plain comparisons, so each scan can skip the row groups
    of other batches.
    """
    spark = df.sparkSession
    num_bytes = F.octet_length("body") if "body" in df.columns else F.lit(0)
    num_rows, num_bytes = df.agg(
        F.count("*"), F.coalesce(F.sum(num_bytes), F.lit(0))
    ).first()
    if not num_rows:
        return
    required_batches = max(
        num_rows / rows_per_batch(spark), num_bytes / bytes_per_batch(spark)
    )
    num_batches = max(at_least, math.ceil(min(required_batches, num_rows)))
    boundaries = _quantiles(
        df, order_col, [index / num_batches for index in range(1, num_batches)]
    )
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch = df if lower_bound is None else df.filter(F.col(order_col) > lower_bound)
        yield (
            batch
            if upper_bound is None
            else batch.filter(F.col(order_col) <= upper_bound)
        )


def _quantiles(df: DataFrame, column: str, probabilities: list[float]) -> list[Column]:
    """Return a column's distinct approximate quantiles, ascending, as literals of its type."""
    if not probabilities:
        return []
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    numeric_col = F.unix_micros(column) if is_timestamp else F.col(column)
    quantiles = df.agg(F.percentile_approx(numeric_col, probabilities)).first()[0] or []
    literals = [F.lit(value) for value in sorted(set(quantiles))]
    return (
        [F.timestamp_micros(value) for value in literals] if is_timestamp else literals
    )
