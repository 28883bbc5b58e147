"""A deterministic, sharded WARC writer and its matching reader.

The same pages produce byte-identical files regardless of partitioning or task retries: shard ranges
come from a hash-based sample, and no header depends on the current time or on randomness. A file is
renamed to its final path only when complete, and an archive is committed only once its manifest
exists. Readers open only the files listed in the manifest.

    <folder>/pages-<shard>-<sequence>.warc.gz
    <folder>/manifest/                        Parquet: one row per file

Payloads are shuffled once, into their shards. Duplicates are detected using digests alone.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.llm import warc_records as records
from weirhouse.llm.tables import id_column
from weirhouse.operators.joins import join_dimension
from weirhouse.session import materialize, scratch_scope
from weirhouse.storage.filesystem import FileSystem
from weirhouse.storage.task_files import resolve_filesystem

_SAMPLES_PER_SHARD = 32
_ROWS_PER_BATCH = 256

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
    shard_bytes: int = 8 << 20,
    max_shards: int = 65_536,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in id order and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets a
    response record and the others get revisit records. A shard holds about ``shard_bytes`` of
    payload, or more to stay within ``max_shards``, and rolls over to a new file at ``file_bytes``
    compressed bytes. ``date`` is every record's ``WARC-Date``. All executors must be able to access
    ``folder`` through ``pyarrow.fs``. A failed run can be retried in the same folder; a completed
    archive raises ``FileExistsError``.

    Every row produces a record, and other columns are ignored. Null html becomes an empty payload
    and a null or empty URL becomes ``about:blank``. A duplicate row is a revisit of its first copy.
    A page with a null id uses a hash as its sort key, and is a response only if no page with an id
    has the same payload. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    fs = FileSystem(pages.sparkSession, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sort_key = F.coalesce(id_column("page_id"), F.xxhash64("url", payload))
    normalized_pages = pages.select(
        sort_key.alias("place"),
        id_column("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
    )
    location = fs.qualified(folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(_iter_row_dicts(batches), itemgetter("shard")):
            record_iter = _encode_page_records(shard_rows, date)
            for file_idx, first_record in enumerate(record_iter):
                name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
                entry = _write_file(
                    location, name, chain([first_record], record_iter), file_bytes, date
                )
                yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    staging_path = f"{folder}/_manifest-{uuid.uuid4().hex}"
    with scratch_scope():
        # SHA-1 is vulnerable to collision attacks, so compare payloads by SHA-256.
        payload_metadata = {
            "content": F.unhex(F.sha2("payload", 256)),
            "size": F.length("payload"),
        }
        page_index = materialize(
            normalized_pages.withColumns(payload_metadata).drop("payload")
        )
        boundaries = _compute_shard_boundaries(page_index, shard_bytes, max_shards)
        markers = _build_revisit_markers(
            page_index.where(F.col("size") >= min_revisit_bytes)
        )
        (
            _with_shard(
                normalized_pages.unionByName(markers, allowMissingColumns=True),
                boundaries,
            )
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("place", F.col("content").isNull(), "url", "payload")
            .mapInArrow(write_shards, from_arrow_schema(_MANIFEST_SCHEMA))
            .hint("rebalance")
            .write.parquet(staging_path)
        )
    fs.rename(staging_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file``, ``n_records``, ``n_bytes`` and ``sha256`` for each file in an archive."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per page record, streaming each file.

    A revisit has a null ``payload``, and its ``refers_to_record`` is its response's ``record_id``.
    Reading fails on a digest mismatch or if a file's record count differs from the manifest.
    """
    location = FileSystem(spark, folder).qualified(folder)
    manifest = read_manifest(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for entry in _iter_row_dicts(batches)
            for row in _read_file(location, entry)
        )
        for _, chunk in groupby(
            enumerate(rows), lambda pair: pair[0] // _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist([row for _, row in chunk], _RECORD_SCHEMA)

    num_partitions = max(manifest.count(), 1)
    return manifest.repartition(num_partitions).mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(archive: DataFrame, **response_cols: Column) -> DataFrame:
    """Add each revisit's original page id as ``refers_to``, plus columns derived from its response.

    Responses use their own values, so ``payload=F.col("payload")`` restores every page's payload.
    """
    with_response = archive.withColumn(
        "response", F.struct(*(col.alias(name) for name, col in response_cols.items()))
    )
    page_records = materialize(with_response.drop("payload"))
    is_revisit = F.col("record_type") == "revisit"
    responses = page_records.where(~is_revisit)
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "response"
    )
    revisits = join_dimension(
        page_records.where(is_revisit).drop("response"), originals, ["refers_to_record"]
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select("*", "response.*").drop("response")


def _compute_shard_boundaries(
    page_index: DataFrame, shard_bytes: int, max_shards: int
) -> list[int]:
    """Compute the shards' range boundaries from a sample of sort keys weighted by page size."""
    # Add header overhead, which applies even to empty pages.
    record_size = F.col("size").cast("bigint") + 512
    total_bytes = page_index.agg(F.sum(record_size)).first()[0] or 0
    num_shards = min(math.ceil(total_bytes / shard_bytes), max_shards)
    if num_shards < 2:
        return []
    stride = math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))
    sample = page_index.where(
        F.pmod(F.xxhash64("place"), F.lit(stride)) < record_size
    ).select("place")
    keys = sorted(sample.distinct().toArrow()["place"].to_pylist())
    return sorted(
        {
            keys[len(keys) * shard // num_shards]
            for shard in range(1, num_shards)
            if keys
        }
    )


def _with_shard(df: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add ``shard``, the number of boundaries <= ``place``, using an unrolled binary search."""
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )
    shard = F.col("shard")
    df = df.withColumn("shard", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        in_upper_half = F.get(boundary_array, shard + (1 << bit) - 1) <= F.col("place")
        df = df.withColumn(
            "shard", shard + F.when(in_upper_half, 1 << bit).otherwise(0)
        )
    return df


def _build_revisit_markers(page_index: DataFrame) -> DataFrame:
    """Build a marker row pointing to the original for each page with a duplicated payload.

    Each marker sorts just before its page, which avoids a join on the rows that carry payloads.
    """
    precedence = F.struct(F.col("page_id").isNull().alias("has_no_id"), "place", "url")
    originals = (
        page_index.groupBy("content")
        .agg(F.min(precedence).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .selectExpr(
            "content",
            "original.place AS original_place",
            "original.url AS original_url",
        )
    )
    return join_dimension(
        page_index.select("place", "content"), originals, ["content"], "inner"
    )


def _iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _encode_page_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield compressed WARC records from a shard's sorted revisit markers and pages."""
    for sort_key, group in groupby(rows, itemgetter("place")):
        markers, occurrences = {}, Counter()
        for row in group:
            if row["content"] is not None:
                markers[row["content"].hex()] = row
                continue
            payload = row["payload"]
            content_hash = hashlib.sha256(payload).hexdigest()
            record_id = records.record_id(
                sort_key, content_hash, occurrences[content_hash]
            )
            occurrences[content_hash] += 1
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": date,
                "WARC-Target-URI": records.target_uri(row["url"]),
                "WARC-Page-ID": row["page_id"],
                "WARC-Payload-Digest": records.digest(payload),
                "Content-Type": "application/http; msgtype=response",
            }
            marker = markers.get(content_hash)
            original_id = (
                records.record_id(marker["original_place"], content_hash, 0)
                if marker
                else record_id
            )
            if original_id == record_id:
                yield records.encode_record(
                    headers, records.http_head(payload) + payload
                )
                continue
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": records.REVISIT_PROFILE,
                "WARC-Refers-To": original_id,
                "WARC-Refers-To-Target-URI": records.target_uri(marker["original_url"]),
                "WARC-Refers-To-Date": date,
            }
            yield records.encode_record(
                headers | revisit_headers, records.http_head(payload)
            )


def _write_file(
    location: str, name: str, record_iter: Iterator[bytes], file_bytes: int, date: str
) -> dict:
    """Write records to a temporary file, rename it into place and return its manifest entry.

    Stops once the file reaches ``file_bytes``, leaving the remaining records in ``record_iter``.
    """
    fs, folder = resolve_filesystem(location)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.open"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(name, date),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = records.encode_record(
        headers, b"software: weirhouse\r\nformat: WARC File Format 1.1\r\n"
    )
    checksum, n_records = hashlib.sha256(warcinfo), 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        n_bytes = stream.write(warcinfo)
        for record in record_iter:
            checksum.update(record)
            n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
            if n_bytes >= file_bytes:
                break
    fs.move(temp_path, f"{folder}/{name}")
    return {
        "file": name,
        "n_records": n_records,
        "n_bytes": n_bytes,
        "sha256": checksum.hexdigest(),
    }


def _read_file(location: str, entry: dict) -> Iterator[dict]:
    fs, folder = resolve_filesystem(location)
    name, n_records = entry["file"], 0
    with fs.open_input_stream(f"{folder}/{name}", compression=None) as stream:
        for headers, block in records.decode_records(stream):
            if headers["WARC-Type"] == "warcinfo":
                continue
            payload = (
                records.http_payload(block)
                if headers["WARC-Type"] == "response"
                else None
            )
            if (
                payload is not None
                and records.digest(payload) != headers["WARC-Payload-Digest"]
            ):
                raise records.CorruptArchiveError(
                    f"a payload in {name} fails its digest"
                )
            n_records += 1
            yield {
                "page_id": (
                    int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
                ),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "payload": payload,
                "file": name,
            }
    if n_records != entry["n_records"]:
        raise records.CorruptArchiveError(
            f"{name} has {n_records} of {entry['n_records']} records"
        )
