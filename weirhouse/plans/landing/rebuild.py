"""Rebuild the object and message tables from landing zone files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ingest import backfill, live, objects
from weirhouse.model.chat import MESSAGES
from weirhouse.model.datasets import TENANT, LandingArea, Table, to_ddl, string_columns
from weirhouse.model.logs import CHAT_HISTORY, SYNC_RUNS
from weirhouse.model.objects import DATETIME, OBJECTS, STRING, SourceObject
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import empty_dataframe, only, union_all
from weirhouse.plans.landing.layout import (
    partition_value,
    list_data_files,
    percent_decode,
)
from weirhouse.session import materialize, run_concurrently
from weirhouse.sources.landed import scan_folder
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.filesystem import FileSystem
from weirhouse.storage.lake import Lake
from weirhouse.streaming.realtime import ingest_stream

logger = logging.getLogger(__name__)

UNREADABLE_FILES = Table(
    name="unreadable_files",
    columns={
        **string_columns("path", "error"),
        "modified_at": "timestamp",
        "size_bytes": "bigint",
    },
    key=("path", "modified_at"),
)
# Current rows found only in the original ('first') table or only in the 'rebuilt' table.
DIFFERENCES = Table(
    "rebuild_differences",
    string_columns("table_name", TENANT, "row_key", "only_in"),
    key=("table_name", TENANT, "row_key", "only_in"),
)

_MESSAGE_AREAS = (backfill.LANDING_AREAS[MESSAGES], live.LANDING_AREA)
TABLE_NAMES = (
    *(
        obj.table.name
        for service_objects in OBJECTS.values()
        for obj in service_objects
    ),
    MESSAGES.name,
)

_CURRENT_ROW_SCHEMA = {
    **string_columns("table_name", TENANT, "row_key"),
    "digest": "bigint",
    "null_values": "int",
    "text_length": "int",
    "time": "timestamp",
}


def table_files(spark: SparkSession, zone: str) -> DataFrame:
    """List a landing zone's data files, each with its target ``table_name``."""
    is_object = F.col("service").isin(*OBJECTS)
    is_message = F.col("path").rlike(
        f"^({'|'.join(area.folder for area in _MESSAGE_AREAS)})/"
    )
    table_name = F.when(
        is_object, F.format_string("bronze_%s_%s", "service", F.lower("dataset"))
    )
    zone_exists = FileSystem(spark, zone).exists(zone)
    files = (
        scan_folder(spark, zone)
        if zone_exists
        else empty_dataframe(spark, UNREADABLE_FILES.columns)
    )
    return list_data_files(files).withColumn(
        "table_name", table_name.when(is_message, MESSAGES.name)
    )


def _read_landing_area(spark: SparkSession, zone: str, area: LandingArea) -> DataFrame:
    """Read all batches of an area, adding ``path`` and flagging corrupt rows as ``damaged``.

    Partition columns are derived from the path, so filtering on them prunes whole files.
    """
    fs = FileSystem(spark, zone)
    folder = f"{zone}/{area.folder}"
    metadata_columns = {"path": "string", "load_no": "bigint", "damaged": "boolean"}
    if not fs.exists(folder):
        return empty_dataframe(spark, {**area.columns, **metadata_columns})
    data_columns = {
        name: sql_type
        for name, sql_type in area.columns.items()
        if name not in area.partition_by
    }
    key = next(iter(data_columns))
    options = {"recursiveFileLookup": True, "ignoreCorruptFiles": True}
    rows = (
        spark.read.schema(to_ddl({**data_columns, "_unparsed": "string"}))
        .options(columnNameOfCorruptRecord="_unparsed", **options)
        .load(folder, area.format)
    )
    depth = area.folder.count("/") + len(area.partition_by) + 3
    path = percent_decode(F.substring_index("_metadata.file_path", "/", -depth))
    return rows.withColumn("path", path).withColumns(
        {
            **{
                name: partition_value(name).try_cast(area.columns[name])
                for name in area.partition_by
            },
            "load_no": F.regexp_extract("path", r"/load-(\d+)/", 1).try_cast("bigint"),
            "damaged": F.col("_unparsed").isNotNull() | F.isnull(key),
        }
    )


def _filter_by_objects(
    df: DataFrame, source_objects: Sequence[SourceObject]
) -> DataFrame:
    """Filter to these objects' partitions, using a cheap predicate as Spark evaluates it per row."""
    predicates = (
        F.col("path").contains(f"/object_name={obj.name}/") for obj in source_objects
    )
    return df.filter(reduce(or_, predicates))


def _objects_for_tables(tables: Sequence[str]) -> dict[str, list[SourceObject]]:
    """Return the source objects that load into these tables, grouped by service."""
    by_service = {
        s: [obj for obj in objs if obj.table.name in tables]
        for s, objs in OBJECTS.items()
    }
    return {service: objs for service, objs in by_service.items() if objs}


def rebuild(
    lake: Lake,
    zone: str,
    tables: Sequence[str] = TABLE_NAMES,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Load a landing zone's files into the lake's tables and return the file listing.

    Rows are versioned, so the rebuild is idempotent and independent of file order.
    Files with a corrupt row or no readable rows are recorded in ``UNREADABLE_FILES``.
    """
    if unknown := set(tables) - set(TABLE_NAMES):
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose from {list(TABLE_NAMES)}"
        )
    spark = lake.spark
    objects_by_service = _objects_for_tables(tables)
    areas = [objects.LANDING[service] for service in objects_by_service]
    if MESSAGES.name in tables:
        areas += _MESSAGE_AREAS
    files, *area_dfs = run_concurrently(
        spark,
        [
            partial(table_files, spark, zone),
            *(partial(_read_landing_area, spark, zone, a) for a in areas),
        ],
    )
    selected_files = only(only(files, "table_name", tables), "org_id", tenants)
    rows_by_area = {
        area: only(df, TENANT, tenants)
        for area, df in zip(areas, area_dfs, strict=True)
    }

    sources = {}
    for service, service_objects in objects_by_service.items():
        area = objects.LANDING[service]
        for obj in service_objects:
            sources[obj.table] = objects.cast_to_table_schema(
                obj, _filter_by_objects(rows_by_area[area], [obj])
            )
        rows_by_area[area] = _filter_by_objects(rows_by_area[area], service_objects)
    if MESSAGES.name in tables:
        # Submit the largest load first so the smaller ones can use the cores it leaves idle.
        sources = {
            MESSAGES: union_all(rows_by_area[area] for area in _MESSAGE_AREAS),
            **sources,
        }

    def report_unreadable_files() -> None:
        rows = union_all(df.select("path", "damaged") for df in rows_by_area.values())
        valid_files = (
            rows.groupBy("path")
            .agg(F.bool_or("damaged").alias("damaged"))
            .filter("NOT damaged")
        )
        # The listing is a union. Materialize it, or Spark would push the join into each branch
        # and repeat the scans.
        unreadable_files = materialize(selected_files).join(valid_files, "path", "anti")
        lake.insert_new(
            UNREADABLE_FILES,
            unreadable_files.withColumn("error", F.lit("damaged or empty")),
        )

    loads = [
        partial(lake.insert_versions, table, df.filter("NOT damaged"))
        for table, df in sources.items()
    ]
    run_concurrently(spark, [report_unreadable_files, *loads])
    return selected_files


def _current_rows(
    lake: Lake, tables: Sequence[str], tenants: Sequence[str] | None
) -> DataFrame:
    """Return the key, digest and row-level metrics for the latest version of each row."""

    def summarize_object(obj: SourceObject) -> DataFrame:
        fields = obj.fields
        string_cols, timestamp_cols = (
            [n for n in fields if fields[n] is dtype] for dtype in (STRING, DATETIME)
        )
        return _summarize_versions(
            lake, obj.table, list(fields), list(fields), string_cols, timestamp_cols
        )

    def select_latest(versions: DataFrame, table: Table) -> DataFrame:
        # Keys share long prefixes, so including their hash speeds up sort comparisons.
        hashed = versions.withColumn("_hash", F.xxhash64("table_name", *table.key))
        rows = latest(hashed, ["table_name", *table.key, "_hash"], table.version)
        return rows.withColumn("row_key", F.col(table.key[-1])).select(
            *_CURRENT_ROW_SCHEMA
        )

    summaries = [empty_dataframe(lake.spark, _CURRENT_ROW_SCHEMA)]
    for service_objects in _objects_for_tables(tables).values():
        versions = run_concurrently(
            lake.spark, [partial(summarize_object, obj) for obj in service_objects]
        )
        summaries.append(select_latest(union_all(versions), service_objects[0].table))
    if MESSAGES.name in tables:
        message_cols = list(MESSAGES.columns)
        versions = _summarize_versions(
            lake, MESSAGES, message_cols, ["thread_ts"], ["text"], ["inserted_at"]
        )
        summaries.append(select_latest(versions, MESSAGES))
    return only(union_all(summaries), TENANT, tenants)


def _summarize_versions(
    lake: Lake,
    table: Table,
    hash_cols: list[str],
    nullable_cols: list[str],
    string_cols: list[str],
    timestamp_cols: list[str],
) -> DataFrame:
    """Reduce each row version to a digest and metrics to avoid shuffling its data columns."""
    # xxhash64 skips nulls, so add null flags to detect a value moving between columns.
    hash_args = ", ".join(
        [*table.key, *(f"`{name}` IS NULL, `{name}`" for name in hash_cols)]
    )
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in nullable_cols)
    return lake.versions(table).select(
        *(F.lit(table.name).alias("table_name"), *table.key, *table.version),
        F.expr(f"xxhash64({hash_args}) AS digest"),
        F.expr(f"{null_count_sql} AS null_values"),
        F.length(F.concat_ws("", *string_cols)).alias("text_length"),
        F.coalesce(*timestamp_cols, F.lit(None).cast("timestamp")).alias("time"),
    )


def _compute_table_stats(
    lake: Lake, tables: Sequence[str], tenants: Sequence[str] | None
) -> DataFrame:
    """Compute statistics and a combined ``digest`` of the current rows per table and tenant."""
    rows = _current_rows(lake, tables, tenants)
    stats = rows.groupBy("table_name", TENANT).agg(
        F.count("*").alias("row_count"),
        F.sum("null_values").alias("null_values"),
        F.sum("text_length").alias("text_length"),
        F.max("time").alias("newest_time"),
        F.bit_xor("digest").alias("digest"),
    )
    return materialize(stats)


def _find_mismatched_tables(original: DataFrame, rebuilt: DataFrame) -> list[str]:
    """Return the tables whose :func:`_compute_table_stats` results differ for any tenant."""
    unmatched = (
        original.union(rebuilt).groupBy(*original.columns).count().filter("count = 1")
    )
    return [name for (name,) in unmatched.select("table_name").distinct().collect()]


def _report_differences(lake: Lake, original: DataFrame, rebuilt: DataFrame) -> None:
    sides = {"first": original, "rebuilt": rebuilt}
    differences = (
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy("table_name", TENANT, "row_key", "digest")
        .agg(F.expr("sum(if(side = 'first', 1, -1)) AS surplus"))
        .filter("surplus != 0")
        .withColumn("only_in", F.expr("if(surplus > 0, 'first', 'rebuilt')"))
    )
    lake.insert_new(DIFFERENCES, differences)
    if count := lake.versions(DIFFERENCES).count():
        logger.warning(
            "%d rows differ; see table %s in %s", count, DIFFERENCES.name, lake.root
        )


def _sync_all_services(lake: Lake, raw: RawLogs) -> None:
    runs = raw.read(SYNC_RUNS)
    run_concurrently(
        lake.spark,
        [
            *(
                partial(objects.sync_pages, lake, OBJECTS[s], raw.pages(s), runs)
                for s in OBJECTS
            ),
            partial(backfill.backfill, lake, raw.read(CHAT_HISTORY), runs),
            partial(ingest_stream(Lake(lake.spark, lake.root), urgent=False).run, raw),
        ],
    )


def lake_rebuild_from_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    tables: Sequence[str] = TABLE_NAMES,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the object and message tables in a new lake using only landed files.

    If ``data_dir`` is a lake, with or without tables, its landing zone is read. If it holds raw
    logs, they are synced first. Unreadable files and rows that differ from the original tables are
    recorded in the new lake. Returns row and file statistics per table and tenant.
    """
    original = Lake(spark, data_dir)
    rebuilt = Lake(spark, lake_dir)
    if not FileSystem(spark, original.root).exists(original.landing_zone):
        original = Lake(spark)
        _sync_all_services(original, RawLogs(spark, data_dir))
    files = rebuild(rebuilt, original.landing_zone, tables, tenants)

    lakes = [original, rebuilt] if original.exists() else [rebuilt]
    stats = run_concurrently(
        spark, [partial(_compute_table_stats, lake, tables, tenants) for lake in lakes]
    )
    if original in lakes:
        mismatched_tables = _find_mismatched_tables(*stats)
        _report_differences(
            rebuilt,
            *(_current_rows(lake, mismatched_tables, tenants) for lake in lakes),
        )
    file_stats = files.groupBy("table_name", F.col("org_id").alias(TENANT)).agg(
        F.count("*").alias("landed_files"), F.sum("size_bytes").alias("landed_bytes")
    )
    return stats[-1].drop("digest").join(file_stats, ["table_name", TENANT], "left")
