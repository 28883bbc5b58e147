"""Listing, reading and writing files from inside Spark tasks.

This module is pickled by value for the executors and imports nothing else from this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def list_folders(
    batches: Iterator[pa.RecordBatch], location: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    """List each directory in the ``path`` column. Paths are relative to ``location``."""
    filesystem, root = resolve_filesystem(location)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{folder}".rstrip("/"), False, deep)
        )
        rows = [
            (e.path[len(root) + 1 :], e.mtime, e.size, not e.is_file) for e in entries
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=LISTING_SCHEMA
            )


def read_files(paths: pa.Array, location: str) -> pa.Array:
    """Return the binary content of each file, or null for a null path."""
    filesystem, root = resolve_filesystem(location)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(f"{root}/{path}", compression=None) as stream:
            return stream.read()

    return pa.array(
        [path and read_bytes(path) for path in paths.to_pylist()], pa.binary()
    )


def write_by_folder(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Write one Parquet file per directory in ``place``. Rows must be sorted by that column.

    Files are named by the task's partition ID, so a retried task overwrites its earlier output.
    """
    filesystem, root = resolve_filesystem(location)
    task_context = TaskContext.get()

    def split_by_folder() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch["place"])
            start = 0
            for folder, end in zip(
                encoded.values.to_pylist(), encoded.run_ends.to_pylist(), strict=True
            ):
                yield folder, batch[start:end].drop_columns("place")
                start = end

    for folder, chunks in groupby(split_by_folder(), lambda pair: pair[0]):
        output_dir, (_, first_chunk) = f"{root}/{folder}", next(chunks)
        filesystem.create_dir(output_dir)
        staging_path = f"{output_dir}/_attempt-{task_context.taskAttemptId()}"
        with pq.ParquetWriter(
            staging_path, first_chunk.schema, filesystem=filesystem
        ) as writer:
            writer.write_batch(first_chunk)
            for _, chunk in chunks:
                writer.write_batch(chunk)
        filesystem.move(
            staging_path, f"{output_dir}/part-{task_context.partitionId():05d}.parquet"
        )
        yield pa.record_batch([[folder]], ["place"])
