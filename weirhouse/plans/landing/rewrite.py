"""Reload a table from landed files, and compact small landed files."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.coercion import typed
from weirhouse.functions.text import all_non_empty
from weirhouse.ingest.ledger import batch_name
from weirhouse.model.chat import MESSAGES, REALTIME
from weirhouse.model.datasets import TENANT, to_ddl, string_columns
from weirhouse.model.objects import (
    CHAT,
    CRM,
    DEALS,
    RECORD_KEY,
    STRING,
    SourceObject,
    get_objects_by_name,
)
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import conform_to_schema, empty_dataframe
from weirhouse.plans.landing.rebuild import UNREADABLE_FILES, rebuild
from weirhouse.session import cached, materialize, run_concurrently
from weirhouse.sources import landed
from weirhouse.sources.raw import RawLogs
from weirhouse.storage import task_files
from weirhouse.storage.filesystem import FileSystem
from weirhouse.storage.lake import Lake

_LIVE_PREFIX = f"{CHAT}/{REALTIME}/"
_LIVE_COLUMNS = {
    name: sql_type for name, sql_type in MESSAGES.columns.items() if name != TENANT
}
_COMPACTED_COLUMNS = {
    **_LIVE_COLUMNS,
    **string_columns("folder", "path"),
    "position": "int",
}


def _report_unreadable(lake: Lake, rows: DataFrame) -> None:
    lake.insert_new(UNREADABLE_FILES, rows.filter("error IS NOT NULL"))


def reload_object(lake: Lake, obj: SourceObject, files: DataFrame) -> None:
    """Merge the files' rows into the object's table, tolerating schema drift between files."""
    casts = {
        name: typed(name, dtype)
        for name, dtype in obj.fields.items()
        if dtype is not STRING
    }
    with cached(landed.read_file_rows(files, [*RECORD_KEY, *obj.fields])) as rows:
        records = rows.filter(all_non_empty(*RECORD_KEY)).withColumns(casts)
        load = partial(lake.insert_versions, obj.table, records)
        run_concurrently(lake.spark, [load, partial(_report_unreadable, lake, rows)])


def landed_files_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    service: str = CRM,
    object_name: str = DEALS.name,
    prefix: str | None = None,
) -> DataFrame:
    """Rebuild an object's table from a landing zone of Parquet and JSON files.

    Rows in a lake's own landing zone are already versioned. In an external zone, the last row of
    the newest file takes precedence for each key, and files that cannot be fully read are skipped.
    Unreadable files are recorded in the lake.
    """
    (obj,) = get_objects_by_name(service, [object_name])
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    zone = raw.landing_zone()
    if FileSystem(spark, zone).exists(f"{zone}/{service}/{batch_name(1)}"):
        rebuild(lake, zone, [obj.table.name])
    else:
        folder = obj.name.lower() if service == CRM else obj.name
        files = raw.landed_files(f"{service}/" if prefix is None else prefix)
        reload_object(lake, obj, files.filter(F.col("path").contains(f"/{folder}/")))
    return lake.latest(obj.table).select(*RECORD_KEY, *obj.fields, "path")


def compacted_zone(lake: Lake, ahead: int = 0) -> str:
    """Return the output path of the latest compaction, or of the one ``ahead`` runs after it."""
    names = FileSystem(lake.spark, lake.root).names(f"{lake.root}/compacted")
    latest_version = max((int(name) for name in names if name.isdigit()), default=0)
    return f"{lake.root}/compacted/{latest_version + ahead:06d}"


def read_compacted_messages(lake: Lake) -> DataFrame:
    """Read the compacted messages, each with its source ``folder`` and ``path``."""
    zone = compacted_zone(lake)
    if not FileSystem(lake.spark, zone).exists(zone):
        return empty_dataframe(lake.spark, _COMPACTED_COLUMNS)
    return lake.spark.read.schema(to_ddl(_COMPACTED_COLUMNS)).parquet(
        zone, recursiveFileLookup=True
    )


def _cast_messages(rows: DataFrame) -> DataFrame:
    # Treat timestamps stored without a time zone as UTC.
    inserted_at_tz = F.regexp_replace("inserted_at", r"([T ][\d:.]+)\z", "$1Z")
    casts = {
        "processing_date": F.col("processing_date").try_cast("date"),
        "inserted_at": inserted_at_tz.try_cast("timestamp"),
    }
    return conform_to_schema(
        rows.filter(all_non_empty("message_id")).withColumns(casts), _COMPACTED_COLUMNS
    )


def _output_folder() -> Column:
    """Escape ``folder`` by prefixing empty, hidden or path-traversal segments with '~'."""
    return F.regexp_replace("folder", r"/(?=[_.~/]|\z)", "/~")


def _write_compacted(lake: Lake, messages: DataFrame) -> None:
    """Write a new compacted zone to a hidden staging directory, then commit it by renaming.

    Tasks write the files directly, since Spark's writer only supports ``column=value`` folders.
    """
    fs = FileSystem(lake.spark, lake.root)
    staging_dir = f"{lake.root}/compacted/_{uuid.uuid4().hex}"
    write_partition = partial(
        task_files.write_by_folder, location=fs.qualified(staging_dir)
    )
    partitioned = messages.withColumn("place", _output_folder()).hint(
        "rebalance", "place"
    )
    if (
        partitioned.sortWithinPartitions("place")
        .mapInArrow(write_partition, "place string")
        .count()
    ):
        fs.rename(staging_dir, compacted_zone(lake, ahead=1))


def compact_live_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Deduplicate and compact each folder's messages, and return before and after statistics."""
    folder = F.regexp_extract("path", r"(?s)^(.*)/", 1)
    rows = materialize(
        landed.read_file_rows(files, list(_LIVE_COLUMNS)).withColumn("folder", folder)
    )
    versions = _cast_messages(rows).union(read_compacted_messages(lake))
    deduplicated = latest(
        versions, ["folder", "message_id"], ["inserted_at", "path", "position"]
    )
    run_concurrently(
        lake.spark,
        [
            partial(_write_compacted, lake, deduplicated),
            partial(_report_unreadable, lake, rows),
        ],
    )

    stats_before = rows.groupBy("folder").agg(
        F.expr("count_if(position = 0) AS files"),
        F.expr("sum(if(position = 0, size_bytes, 0)) AS bytes_before"),
        F.count("error").alias("unreadable_files"),
        F.expr("count_if(position > 0) AS rows_before"),
    )
    stats_after = (
        read_compacted_messages(lake)
        .groupBy("folder")
        .agg(
            F.count("*").alias("rows_after"),
            F.max("inserted_at").alias("newest_inserted_at"),
        )
    )
    return stats_before.join(stats_after, "folder", "left").fillna(0)


def realtime_file_compaction(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compact the live landing zone's single-message files into a few files per folder.

    Messages are merged with earlier compaction output, keeping the latest version of each, and
    written to the same folders under the lake's ``compacted/<n>/``. Source files are left
    unchanged, and unreadable files are recorded in the lake.
    """
    files = (
        RawLogs(spark, data_dir).landed_files(_LIVE_PREFIX).filter(landed.is_parquet())
    )
    return compact_live_files(Lake(spark, lake_dir), files)
