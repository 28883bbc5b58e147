"""Read a folder of raw logs and derive tables from them without loading a lake."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model import logs
from weirhouse.model.chat import CHANNELS, FILES, MESSAGES, REACTIONS, USERS
from weirhouse.model.datasets import Table, to_ddl
from weirhouse.model.objects import (
    BULK,
    BULK_OBJECTS,
    CRM,
    CRM_OBJECTS,
    SourceObject,
    get_common_service,
)
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import conform_to_schema, empty_dataframe, only
from weirhouse.session import apply_tuning_defaults
from weirhouse.sources import directory, history, landed, records, webhooks
from weirhouse.sources.chat_pages import FLATTENERS
from weirhouse.storage.filesystem import FileSystem
from weirhouse.storage.lake import Lake

LEGACY_ID_OFFSET = -(1 << 62)
"""Added to the ids of an earlier release's pages, which puts them before all current ones."""

_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_TASK_BYTES = 256 * 1024

_PAGE_LOGS = {BULK: logs.BULK_PAGES, CRM: logs.CRM_PAGES}
_LEGACY_LOGS = {BULK: logs.LEGACY_BULK_PAGES, CRM: logs.LEGACY_CRM_PAGES}
_OBJECT_BY_TABLE = {obj.table: obj for obj in (*BULK_OBJECTS, *CRM_OBJECTS)}


class RawLogs:
    """Reader for the raw logs defined in ``model.logs``.

    Each log is a Parquet file or folder at ``<folder>/<name>.parquet``. ``versions``, ``latest``
    and ``records`` return the same results as a ``Lake`` loaded with all of the logs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_tuning_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def path(self, log: Table) -> str:
        return f"{self.folder}/{log.name}.parquet"

    def has(self, log: Table) -> bool:
        return self._files.exists(self.path(log))

    def read(self, log: Table) -> DataFrame:
        """Read the log's current files. Call again to pick up files that have arrived since."""
        if log in FLATTENERS and not self.has(log) and self.has(logs.CHAT_PAGES):
            content, flatten = FLATTENERS[log]
            return flatten(only(self.read(logs.CHAT_PAGES), "content", content))
        return self.spark.read.schema(to_ddl(log.columns)).parquet(self.path(log))

    def pages(self, service: str) -> DataFrame:
        return self.for_parsing(_PAGE_LOGS[service])

    def legacy_pages(self, service: str) -> DataFrame:
        """Read legacy pages with their ids offset. The result is empty if the log is missing."""
        log = _LEGACY_LOGS[service]
        pages = (
            self.for_parsing(log)
            if self.has(log)
            else empty_dataframe(self.spark, log.columns)
        )
        return pages.withColumn("page_id", F.col("page_id") + LEGACY_ID_OFFSET)

    def webhooks(self) -> DataFrame:
        return self.for_parsing(logs.CHAT_WEBHOOKS)

    def live_deliveries(self) -> DataFrame:
        return webhooks.live_deliveries(self.webhooks())

    def landing_zone(self) -> str:
        """Return the landing zone path if the folder is a lake, otherwise the folder itself."""
        landing_path = Lake(self.spark, self.folder).landing_zone
        return landing_path if self._files.exists(landing_path) else self.folder

    def landed_files(self, prefix: str = "", max_bytes: int | None = None) -> DataFrame:
        """Return the files under ``prefix`` from the landed files log, or else the landing zone.

        ``content`` may be skipped for files larger than ``max_bytes``.
        """
        if not self.has(logs.LANDED_FILES):
            return landed.scan_folder(
                self.spark, self.landing_zone(), prefix, max_bytes
            )
        size = F.length("content").cast("bigint").alias("size_bytes")
        return self.for_parsing(logs.LANDED_FILES, size).filter(
            F.col("path").startswith(prefix)
        )

    def for_parsing(self, log: Table, *extra_columns: Column) -> DataFrame:
        """Read a log that costs far more to parse than to shuffle, repartitioning it if needed.

        Spark cannot split a Parquet row group, so a log with a few modest files would use only a
        few cores. Such a log is repartitioned across the available cores; a large log keeps its
        input partitioning.
        """
        df = self.read(log).select("*", *extra_columns)
        parallelism = self.spark.sparkContext.defaultParallelism
        file_sizes = self._files.first_sizes(self.path(log), parallelism)
        estimated_row_groups = sum(
            math.ceil(size / _ROW_GROUP_BYTES) for size in file_sizes
        )
        num_partitions = min(parallelism, sum(file_sizes) // _MIN_TASK_BYTES)
        return (
            df.repartition(num_partitions, *log.key)
            if num_partitions > estimated_row_groups
            else df
        )

    def versions(self, table: Table) -> DataFrame:
        if table is MESSAGES:
            backfill_df = history.message_rows(self.read(logs.CHAT_HISTORY))
            live_df = conform_to_schema(self.live_deliveries(), table.stored_columns)
            return conform_to_schema(backfill_df, table.stored_columns).union(live_df)
        if table in _OBJECT_BY_TABLE:
            obj = _OBJECT_BY_TABLE[table]
            df = records.get_valid_records(self.pages(obj.service), [obj])
        else:
            transform, log = {
                FILES: (history.file_rows, logs.CHAT_HISTORY),
                REACTIONS: (history.reaction_rows, logs.CHAT_HISTORY),
                USERS: (directory.user_listings, logs.CHAT_USERS),
                CHANNELS: (directory.channel_listings, logs.CHAT_CHANNELS),
            }[table]
            df = transform(self.read(log))
        return conform_to_schema(df, table.stored_columns)

    def latest(self, table: Table) -> DataFrame:
        return latest(self.versions(table), table.key, table.version)

    def records(
        self, objects: Sequence[SourceObject], fields: Sequence[str] | None = None
    ) -> DataFrame:
        return records.current_records(
            self.pages(get_common_service(objects)), objects, fields
        )


Tables = Lake | RawLogs


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open ``folder`` as a ``Lake`` if it contains one, otherwise as ``RawLogs``."""
    lake = Lake(spark, folder)
    return lake if lake.exists() else RawLogs(spark, folder)
