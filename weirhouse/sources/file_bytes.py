"""Decode whole files inside Spark tasks.

Spark cannot read Parquet from a binary column, so this step runs in Python on Arrow batches.
The module is pickled by value for the executors and imports nothing else from this package.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
import pyarrow.parquet as pq

# Approximate number of decoded rows per batch returned to Spark.
_BATCH_ROWS = 10_000
_DECODE_ERRORS = (pa.ArrowException, OSError, ValueError, RecursionError, OverflowError)


def _read_batches(content: bytes) -> Iterator[pa.RecordBatch]:
    file = pq.ParquetFile(pa.BufferReader(content))
    return file.iter_batches(_BATCH_ROWS, use_threads=False)


def _read_string_batches(
    content: bytes, names: Sequence[str]
) -> Iterator[list[pa.Array]]:
    for batch in _read_batches(content):
        columns_by_name = dict(zip(batch.column_names, batch.columns, strict=True))
        yield [
            columns_by_name.get(name, pa.nulls(len(batch))).cast(pa.string())
            for name in names
        ]


def _decode_file_rows(
    file: pa.RecordBatch, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a metadata row for the file, followed by its data rows.

    Multi-batch files are decoded twice, to validate them without holding every row in memory.
    """
    content, error = file["content"][0].as_py(), None
    try:
        batch_iter = _read_string_batches(content, names)
        batches = list(islice(batch_iter, 1))
        if sum(1 for _ in batch_iter):
            batches = _read_string_batches(content, names)
    except _DECODE_ERRORS as exc:
        batches, error = [], ascii(exc)
    offset = 0
    for arrays in chain([[pa.nulls(1, pa.string())] * len(names)], batches):
        row_count = len(arrays[0])
        metadata = {
            "position": pa.array(range(offset, offset + row_count), pa.int32()),
            "error": pa.repeat(pa.scalar(error, pa.string()), row_count),
            **{
                n: pa.repeat(file[n][0], row_count)
                for n in ("path", "modified_at", "size_bytes")
            },
        }
        yield pa.record_batch([*arrays, *metadata.values()], names=[*names, *metadata])
        offset += row_count


def parquet_rows(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode the named columns of each Parquet file as strings."""
    pending_batches, pending_rows = [], 0
    for file in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        for decoded_batch in _decode_file_rows(file, names):
            pending_batches.append(decoded_batch)
            pending_rows += len(decoded_batch)
            if pending_rows >= _BATCH_ROWS:
                yield pa.concat_batches(pending_batches)
                pending_batches, pending_rows = [], 0
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def describe(content: bytes, is_parquet: bool, limit: int) -> dict | None:
    """Return the row count, columns and first ``limit`` rows of a Parquet file or JSON array.

    Return None if any part of the content cannot be decoded.
    """
    try:
        if is_parquet:
            row_count, preview = 0, []
            for batch in _read_batches(content):
                row_count, preview = (
                    row_count + len(batch),
                    preview + batch[: limit - len(preview)].to_pylist(),
                )
            schema = pq.read_schema(pa.BufferReader(content))
            columns = [(field.name, str(field.type)) for field in schema]
        else:
            records = json.loads(content)
            row_count, preview = len(records), records[:limit]
            fields = records[0].items() if records else []
            columns = [(name, type(value).__name__) for name, value in fields]
    except _DECODE_ERRORS:
        return None
    # NaN and infinities are valid in Parquet but not in JSON, so convert them to strings.
    json_safe_preview = json.loads(json.dumps(preview, default=str), parse_constant=str)
    return {
        "num_rows": row_count,
        "column_names": [name.encode(errors="replace").decode() for name, _ in columns],
        "column_types": [type_name for _, type_name in columns],
        "first_rows": json.dumps(json_safe_preview),
    }
