"""A data lake directory holding landed files, keyed Parquet tables and stream checkpoints.

    landing/<area>/<batch>/                   data fetched by a batch; overwritten on replay
    tables/<name>/generation-<n>/write=<id>/  one append; a rewrite starts the next generation
    checkpoints/<stream>/                     Structured Streaming checkpoint

Each append has its own directory, so a backfill and a stream can write to a table concurrently.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import Columns, LandingArea, Table, to_ddl
from weirhouse.model.objects import (
    RECORD_KEY,
    RECORD_LINEAGE,
    SourceObject,
    merge_fields,
)
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import conform_to_schema, empty_dataframe, union_all
from weirhouse.session import new_scratch_path, run_concurrently, apply_tuning_defaults
from weirhouse.storage.filesystem import FileSystem
from weirhouse.storage.segments import SegmentStore

logger = logging.getLogger(__name__)

_PUBLISHED_MARKER_PATTERN = re.compile(r"generation-(\d+)\.published")

# Above this many candidate directories, filter by partition range instead of listing each path.
_MAX_EXPLICIT_PATHS = 2000


class Lake:
    """A data lake at ``root``, which defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = apply_tuning_defaults(spark)
        self.root = str(root or new_scratch_path(spark, "lake")).rstrip("/")
        self.landing_zone = f"{self.root}/landing"
        self._files = FileSystem(spark, self.root)
        self._opened: dict[str, SegmentStore] = {}
        self._untidy: dict[str, Table] = {}
        if not root:
            logger.info("no lake was named, so this job writes to %s", self.root)

    def exists(self, table: Table | None = None) -> bool:
        """Return whether ``table`` has been written, or any table if none is given."""
        return self._files.exists(self._home(table) if table else f"{self.root}/tables")

    def folder(self, table: Table) -> str:
        """Return the path of the table's current generation."""
        return f"{self._home(table)}/generation-{self._generation(table)}"

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def versions(self, table: Table) -> DataFrame:
        """Read all row versions, including superseded ones. A missing table reads as empty."""
        store = self._segments(table)
        return self._read(store.folder, store.live(), table.stored_columns)

    def versions_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read all row versions from the partitions that ``df`` touches.

        Partition pruning lets a small batch list and scan a few days or tenants, not the full table.
        """
        store = self._segments(table)
        live_segments = store.live()
        if not table.partition_by or not live_segments:
            return self._read(store.folder, live_segments, table.stored_columns)
        col_name = table.partition_by[0]
        max_partitions = _MAX_EXPLICIT_PATHS // len(live_segments)
        partition_col = F.col(col_name)
        values = [
            row[0]
            for row in df.select(partition_col).distinct().take(max_partitions + 1)
        ]
        if len(values) > max_partitions:
            lower, upper = df.select(F.min(partition_col), F.max(partition_col)).first()
            return self.versions(table).filter(
                partition_col.between(lower, upper) | partition_col.isNull()
            )
        partition_dirs = [
            self._files.partition_name(col_name, value) for value in values
        ]
        paths = (
            f"{segment}/{subdir}"
            for segment in live_segments
            for subdir in set(partition_dirs)
        )
        existing_paths = [
            path for path in paths if self._files.exists(f"{store.folder}/{path}")
        ]
        stored_df = self._read(store.folder, existing_paths, table.stored_columns)
        return stored_df.filter(partition_col.isin(values) | partition_col.isNull())

    def latest(self, table: Table) -> DataFrame:
        """Return the latest row for each key, across all partitions."""
        return latest(self.versions(table), table.key, table.version)

    def records(
        self, objects: Sequence[SourceObject], fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest records of one service's objects, tagged with ``object_name``.

        ``fields`` selects the fields to return and defaults to all of them.
        """
        selected_fields = merge_fields(objects) if fields is None else fields
        stored_df = union_all(
            self.versions(obj.table).withColumn("object_name", F.lit(obj.name))
            for obj in objects
        )
        key = ("object_name", *RECORD_KEY)
        return latest(
            stored_df.select(*key, *selected_fields, *RECORD_LINEAGE),
            key,
            list(RECORD_LINEAGE),
        )

    def append(self, table: Table, df: DataFrame, *, rebalance: bool = True) -> None:
        """Atomically append rows, creating the table if needed. Rows are merged by key on read.

        Disable ``rebalance`` to avoid a shuffle when the rows come directly from well-sized files
        that each span only a few of the table's partitions.
        """
        self._segments(table).add(
            _build_writer(df, table.stored_columns, table.partition_by, rebalance)
        )
        self._untidy[table.name] = table

    def insert_new(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose key is not already stored, so replays are idempotent.

        Keys must be unique in ``df``, and the key must determine the table's partition.
        """
        self.append(
            table, df.join(self.versions_near(table, df), list(table.key), "anti")
        )

    def insert_versions(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose (key, version) pair is not already stored."""
        join_key = F.struct(*table.key, *table.version).alias("_identity")
        df = conform_to_schema(df, table.stored_columns)
        stored_df = self.versions_near(table, df).select(join_key)
        self.append(
            table, df.select("*", join_key).join(stored_df, "_identity", "anti")
        )

    def tidy(self) -> None:
        """Compact small segments of tables written since the last call, without blocking other jobs."""

        def build_merge_writer(
            table: Table, base_path: str, segments: list[str]
        ) -> DataFrameWriter:
            df = self._read(base_path, segments, table.stored_columns)
            df = latest(df, table.key, table.version) if table.is_state else df
            return _build_writer(df, table.stored_columns, table.partition_by)

        def merge_segments(table: Table) -> None:
            store = self._segments(table)
            store.merge_small(partial(build_merge_writer, table, store.folder))

        tables, self._untidy = self._untidy.values(), {}
        run_concurrently(
            self.spark, [partial(merge_segments, table) for table in tables]
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table into fewer files, keeping only the latest row for each key."""
        self.rewrite(table, lambda df: latest(df, table.key, table.version))

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace a table with the result of applying ``transform`` to all its row versions.

        Readers switch to the new generation once its marker is written, so an interrupted rewrite
        leaves the table unchanged. The old generation is retained for in-flight queries; expiring
        it is left to the storage retention policy. Stop the table's writers first: a rewrite fails
        if it detects a newly committed append, but it cannot detect one still in progress.
        """
        initial_segments = self._segments(table).live()
        target_path = f"{self._home(table)}/generation-{self._generation(table) + 1}"
        writer = _build_writer(
            transform(self.versions(table)), table.stored_columns, table.partition_by
        )
        writer.mode("overwrite").parquet(f"{target_path}/write=compacted")
        if self._segments(table).live() != initial_segments:
            raise RuntimeError(
                f"{table.name} was written to during compaction; compact it again"
            )
        self._files.touch(f"{target_path}.published")

    def land(self, area: LandingArea, batch: str, df: DataFrame) -> None:
        """Write a batch to a landing area, overwriting any earlier attempt at the same batch."""
        self._land(area, batch, df, overwrite="static")

    def land_partitions(self, area: LandingArea, batch: str, df: DataFrame) -> None:
        """Overwrite only the batch's partitions present in ``df`` (dynamic partition overwrite)."""
        self._land(area, batch, df, overwrite="dynamic")

    def has_landed(self, area: LandingArea, batch: str) -> bool:
        """Return whether :meth:`land` has finished writing this batch."""
        return self._files.exists(f"{self.landing_folder(area, batch)}/_SUCCESS")

    def landed(self, area: LandingArea, batch: str) -> DataFrame:
        path = self.landing_folder(area, batch)
        return self._read(
            path, [""] * self._files.exists(path), area.columns, area.format
        )

    def landing_folder(self, area: LandingArea, batch: str) -> str:
        return f"{self.landing_zone}/{area.folder}/{batch}"

    def _land(
        self, area: LandingArea, batch: str, df: DataFrame, overwrite: str
    ) -> None:
        writer = _build_writer(df, area.columns, area.partition_by).format(area.format)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", overwrite).mode("overwrite").save(
            self.landing_folder(area, batch)
        )

    def _home(self, table: Table) -> str:
        return f"{self.root}/tables/{table.name}"

    def _generation(self, table: Table) -> int:
        markers = map(
            _PUBLISHED_MARKER_PATTERN.fullmatch, self._files.names(self._home(table))
        )
        return max((int(marker[1]) for marker in markers if marker), default=0)

    def _segments(self, table: Table) -> SegmentStore:
        path = self.folder(table)
        return self._opened.setdefault(path, SegmentStore(self._files, path))

    def _read(
        self,
        base_path: str,
        subdirs: Sequence[str],
        columns: Columns,
        file_format: str = "parquet",
    ) -> DataFrame:
        if not subdirs:
            return empty_dataframe(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        df = reader.format(file_format).load(
            [f"{base_path}/{subdir}" for subdir in subdirs]
        )
        return df.selectExpr(*(f"`{name}`" for name in columns))


def _build_writer(
    df: DataFrame, columns: Columns, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    """Build a partitioned writer. Rebalancing coalesces small partitions and splits skewed ones."""
    df = conform_to_schema(df, columns)
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    return df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
