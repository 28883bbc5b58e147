"""Helpers for comparing a job's output with its reference SQL or with expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from weirhouse.statements import load_statement

LEGACY_ID_OFFSET = 10**15


def run_statement(
    name: str, data_dir: str | Path, with_legacy: bool = False
) -> pa.Table:
    """Run a named query in DuckDB. ``with_legacy`` prepends legacy pages using negative ids."""
    with duckdb.connect() as connection:
        for log in Path(data_dir).glob("*.parquet"):
            files = log / "*.parquet" if log.is_dir() else log
            connection.read_parquet(str(files)).create_view(log.stem)
        for log in ("bulk_pages", "crm_pages") if with_legacy else ():
            legacy_sql = f"SELECT * REPLACE (page_id - {LEGACY_ID_OFFSET} AS page_id) FROM legacy_{log}"
            connection.sql(
                f"FROM '{data_dir}/{log}.parquet' UNION ALL {legacy_sql}"
            ).create_view(log)
        return connection.sql(load_statement(name)).to_arrow_table()


def _normalize_type(column_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(column_type):
        return pa.timestamp("us")
    if pa.types.is_list(column_type):
        return pa.list_(column_type.value_type)
    return column_type


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps and all columns nullable."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, since they may differ by rounding error."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(actual.schema) == list(
        expected.schema
    ), f"{actual.schema}\n\n{expected.schema}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples, ascending with nulls first; times are UTC."""
    table = _normalize_table(data.select(list(columns)) if columns else data)
    tuples = zip(*table.to_pydict().values(), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
