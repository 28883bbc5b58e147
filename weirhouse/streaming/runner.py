"""Run a streaming query on live logs, or on a replay of historical logs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirhouse.model import logs
from weirhouse.model.datasets import Table, to_ddl
from weirhouse.operators.shape import split_into_batches, union_all
from weirhouse.operators.sizing import bytes_per_batch
from weirhouse.session import scratch_scope
from weirhouse.sources.raw import RawLogs
from weirhouse.storage.lake import Lake

# The column that defines arrival order for each streamed log.
_ARRIVAL_ORDER_COLUMNS = {
    logs.CHAT_WEBHOOKS: "received_at",
    logs.STREAM_STATES: "changed_at",
    logs.CRM_PAGES: "page_id",
}


@dataclass(frozen=True)
class Stream:
    """A streaming query over the union of source logs. ``name`` identifies its checkpoint.

    ``handle`` receives each micro-batch of parsed rows and its batch ID. It must be idempotent,
    because Spark retries a failed batch with the same ID. Between batches, the stream compacts
    the small files it has written to the lake's tables.
    """

    lake: Lake
    name: str
    sources: Sequence[Table]
    handle: Callable[[DataFrame, int], None]
    parse: Callable[[DataFrame], DataFrame] | None = None

    def start(self, *folders: str, every: str | None = None) -> StreamingQuery:
        """Process new log files since the checkpoint, at interval ``every`` or once if unset."""
        pairs = zip(self.sources, folders, strict=True)
        df = union_all(
            self._read(source, folder, limited=bool(every)) for source, folder in pairs
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            (self.parse(df) if self.parse else df)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", self.lake.checkpoint_folder(self.name))
            .trigger(**trigger)
            .start()
        )

    def replay(self, *source_dfs: DataFrame) -> None:
        """Replay each log's rows in arrival order, skipping rows that were already replayed.

        Rows are staged in the query's inbox table in batches. The query stops after each batch and
        restarts from its checkpoint for the next, so a long replay can be resumed.
        """
        # Use a separate Lake so the inbox is not compacted: a compacted file would be read as new.
        inbox_lake = Lake(self.lake.spark, self.lake.root)
        columns = {
            name: dtype
            for source in self.sources
            for name, dtype in source.columns.items()
        }
        inbox = Table(
            f"inbox_{self.name}",
            columns,
            tuple(source.key[0] for source in self.sources),
        )

        def process_inbox() -> None:
            self.start(
                *[inbox_lake.folder(inbox)] * len(self.sources)
            ).awaitTermination()

        pairs = zip(self.sources, source_dfs, strict=True)
        row_key = F.struct(*inbox.key).alias("_id")
        pending_df = union_all(
            df.withColumn("_arrival", F.col(_ARRIVAL_ORDER_COLUMNS[source]))
            for source, df in pairs
        )
        if inbox_lake.exists(inbox):
            process_inbox()
            replayed_keys = inbox_lake.versions(inbox).select(row_key)
            pending_df = pending_df.select("*", row_key).join(
                replayed_keys, "_id", "anti"
            )
        for batch_df in split_into_batches(pending_df, "_arrival"):
            inbox_lake.append(inbox, batch_df, rebalance=False)
            process_inbox()

    def run(self, raw_logs: RawLogs, follow: str | None = None) -> None:
        """Replay the logs or, if ``follow`` is set, tail them at that interval until stopped."""
        if follow:
            self.follow(raw_logs, follow).awaitTermination()
        else:
            self.replay(*map(raw_logs.for_parsing, self.sources))

    def follow(self, raw_logs: RawLogs, every: str) -> StreamingQuery:
        """Start tailing the logs in place. Paths are globs so they can also match a single file."""
        return self.start(
            *(
                f"{raw_logs.folder}/{{{source.name}.parquet}}"
                for source in self.sources
            ),
            every=every,
        )

    def _read(self, source: Table, folder: str, limited: bool) -> DataFrame:
        spark = self.lake.spark
        reader = spark.readStream.schema(to_ddl(source.columns)).option(
            "recursiveFileLookup", True
        )
        if limited:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch(spark))
        # An inbox holds rows from all sources, so keep only those with this source's key.
        return reader.parquet(folder).dropna(subset=list(source.key))

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.handle(batch_df, batch_id)
        self.lake.tidy()
