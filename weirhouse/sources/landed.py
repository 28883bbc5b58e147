"""Read landing zone files as rows of ``path``, ``modified_at``, ``size_bytes`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.functions.documents import get_single_element, parse_json_objects
from weirhouse.functions.literals import create_literal_df
from weirhouse.functions.text import trim_whitespace
from weirhouse.model.datasets import to_ddl, string_columns
from weirhouse.operators.shape import evaluate_once, union_all
from weirhouse.session import materialize
from weirhouse.sources import file_bytes
from weirhouse.storage import task_files
from weirhouse.storage.filesystem import FileSystem

cloudpickle.register_pickle_by_value(file_bytes)

_DESCRIPTION_SQL = "num_rows bigint, column_names array<string>, column_types array<string>, first_rows string"
_DESCRIPTION = pa.struct(
    {
        "num_rows": pa.int64(),
        "column_names": pa.list_(pa.string()),
        "column_types": pa.list_(pa.string()),
        "first_rows": pa.string(),
    }
)

_FILE_COLUMNS = {"path": "string", "modified_at": "timestamp", "size_bytes": "bigint"}
# Folders are distributed across tasks down to this depth; below it, each task lists recursively.
_PARALLEL_LISTING_DEPTH = 4
# Matches Hadoop checksum files, plus marker and in-progress files in a lake's landed batches.
_METADATA_FILE_PATTERN = (
    r"(^|/)\.[^/]*\.crc\z|/((load|batch|stream|resume)-[0-9a-f]+|snapshot)/[_.]"
)


def scan_folder(
    spark: SparkSession, root: str, prefix: str = "", max_bytes: int | None = None
) -> DataFrame:
    """Recursively list the files under ``root`` whose relative path starts with ``prefix``.

    Listing runs in tasks because Spark's built-in listing skips empty and hidden files and
    collects all paths on the driver. ``content`` is read only if the column is used, and never
    for files larger than ``max_bytes``.
    """
    location = FileSystem(spark, root).qualified(root).rstrip("/")
    path = F.col("path")
    may_match_prefix = path.startswith(prefix) | F.lit(prefix).startswith(path) & F.col(
        "is_folder"
    )
    folders_df = create_literal_df(spark, string_columns("path"), [[""]])
    listings = []
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        list_entries = partial(
            task_files.list_folders,
            location=location,
            deep=depth == _PARALLEL_LISTING_DEPTH,
        )
        entries_df = folders_df.mapInArrow(
            list_entries, from_arrow_schema(task_files.LISTING_SCHEMA)
        )
        listings.append(
            materialize(
                entries_df.where(may_match_prefix & ~path.rlike(_METADATA_FILE_PATTERN))
            )
        )
        folders_df = (
            listings[-1]
            .where("is_folder")
            .repartition(spark.sparkContext.defaultParallelism)
        )

    read_files = task_files.read_files

    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        return read_files(paths, location)

    path_to_read = (
        path if max_bytes is None else F.when(F.col("size_bytes") <= max_bytes, path)
    )
    return (
        union_all(listings)
        .where("NOT is_folder")
        .select(*_FILE_COLUMNS, read_content(path_to_read).alias("content"))
    )


def is_parquet() -> Column:
    """Check whether a file is Parquet, based only on its extension."""
    return F.col("path").endswith(".parquet")


def read_file_rows(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read the named columns of each file as strings, parsing non-Parquet files as JSON.

    Missing columns are null. Each row has its file's ``path``, ``modified_at`` and ``size_bytes``
    and a one-based ``position`` within the file. Position 0 is the file's metadata row. A file
    that cannot be fully decoded yields only that row, with ``error`` set.
    """
    columns = {
        **string_columns(*names),
        "position": "int",
        "error": "string",
        **_FILE_COLUMNS,
    }
    decode = partial(file_bytes.parquet_rows, names=list(names))
    parquet_df = files.where(is_parquet()).mapInArrow(decode, to_ddl(columns))
    return parquet_df.unionByName(_read_json_rows(files.where(~is_parquet()), names))


def _read_json_rows(files: DataFrame, names: Sequence[str]) -> DataFrame:
    with_metadata_row = F.array_prepend(F.coalesce("_records", F.array()), None)
    error = F.when(F.col("_records").isNull(), "not JSON objects").alias("error")
    return (
        _with_json_records(files, F.col("content"), names)
        .select(*_FILE_COLUMNS, error, with_metadata_row.alias("_rows"))
        .select(
            *_FILE_COLUMNS, "error", F.posexplode("_rows").alias("position", "_record")
        )
        .select(*_FILE_COLUMNS, "error", "position", "_record.*")
    )


def _with_json_records(
    files: DataFrame, content: Column, names: Sequence[str]
) -> DataFrame:
    """Add the decoded ``_text`` and the parsed ``_records`` (null if any record is malformed).

    Accepts a JSON array of objects, a single object, or JSON Lines (ignoring blank lines).
    """
    schema = to_ddl(string_columns(*names))
    text = F.col("_text")
    array_body = trim_whitespace(F.substring(text, 2, F.length(text) - 2))
    array_records = F.when(array_body == "", F.array()).otherwise(
        parse_json_objects(array_body, schema)
    )
    single_record = F.array(get_single_element(parse_json_objects(text, schema)))
    line_records = F.transform(
        _non_blank_lines(text),
        lambda line: get_single_element(parse_json_objects(line, schema)),
    )

    def null_if_malformed(records: Column) -> Column:
        return F.get(
            F.filter(F.array(records), lambda items: ~F.exists(items, F.isnull)), 0
        )

    records = F.when(_is_json_array(text), array_records).otherwise(
        F.coalesce(null_if_malformed(single_record), null_if_malformed(line_records))
    )
    text_df = evaluate_once(
        files, "_text", trim_whitespace(F.try_validate_utf8(content.cast("string")))
    )
    return evaluate_once(text_df, "_records", records)


def _is_json_array(text: Column) -> Column:
    return text.startswith("[") & text.endswith("]")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: trim_whitespace(line) != "")


def with_description(files: DataFrame, condition: Column, limit: int) -> DataFrame:
    """Add a ``description`` column with each file's row count, columns and first ``limit`` rows.

    It is null for files that are unreadable or do not match ``condition``. JSON records are
    validated and counted in Spark, as during a load, so only the preview rows are sent to Python.
    """
    describe = file_bytes.describe
    result_type = _DESCRIPTION

    @F.arrow_udf(_DESCRIPTION_SQL)
    def describe_files(contents: pa.Array, parquet_flags: pa.Array) -> pa.Array:
        descriptions = [
            (
                describe(payload.as_py(), parquet_flag.as_py(), limit)
                if payload.is_valid
                else None
            )
            for payload, parquet_flag in zip(contents, parquet_flags, strict=True)
        ]
        return pa.array(descriptions, result_type)

    content = F.col("content")
    text = F.col("_text")
    json_count = F.array_size("_records")
    raw_records = (
        F.when(_is_json_array(text), F.from_json(text, "array<string>"))
        .when(json_count == 1, F.array(text))
        .otherwise(_non_blank_lines(text))
    )
    preview = F.format_string(
        "[%s]", F.array_join(F.slice(raw_records, 1, limit), ",")
    ).cast("binary")
    description = describe_files(
        F.when(condition & is_parquet(), content).when(json_count >= 0, preview),
        is_parquet(),
    )
    num_rows = F.coalesce(json_count, F.col("description.num_rows"))
    return (
        _with_json_records(files, F.when(condition & ~is_parquet(), content), ["id"])
        .withColumn("description", description)
        .withColumn("description", F.col("description").withField("num_rows", num_rows))
        .drop("_text", "_records")
    )
