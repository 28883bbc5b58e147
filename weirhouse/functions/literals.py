"""Build literal columns and DataFrames from small Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import Columns, to_ddl


def typed_literal(value: list | dict, sql_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of ``sql_type``."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows without requiring a Python worker."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(typed_literal(records, f"array<struct<{to_ddl(columns)}>>"))
    )
