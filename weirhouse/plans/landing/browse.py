"""List and preview landed files, and derive landing paths for chat messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import cursor_label
from weirhouse.functions.times import to_utc_date
from weirhouse.model.chat import MESSAGE_KEY
from weirhouse.model.logs import CHAT_HISTORY, SYNC_RUNS
from weirhouse.model.objects import CHAT
from weirhouse.operators.joins import semi_join, join_dimension
from weirhouse.operators.shape import only
from weirhouse.plans.landing.layout import list_data_files
from weirhouse.session import materialize
from weirhouse.sources import landed
from weirhouse.sources.history import message_rows
from weirhouse.sources.messages import landing_date
from weirhouse.sources.raw import RawLogs

MAX_PREVIEW_BYTES = 25 * 1024 * 1024
MAX_PREVIEW_ROWS = 50
TEXT_HEAD_BYTES = 2000


def landed_file_listing(
    spark: SparkSession, data_dir: str, *, prefix: str = "", dataset: str | None = None
) -> DataFrame:
    """List the landed files under a prefix, with their service, tenant, dataset and size."""
    return only(
        list_data_files(RawLogs(spark, data_dir).landed_files(prefix)),
        "dataset",
        dataset,
    )


def preview_files(files: DataFrame, limit: int) -> DataFrame:
    """Return one preview row per file, parsing only Parquet and JSON within the size limit."""
    if not 1 <= limit <= MAX_PREVIEW_ROWS:
        raise ValueError(f"a preview shows 1 to {MAX_PREVIEW_ROWS} rows, not {limit}")
    is_json = F.col("path").endswith(".json") | F.col("path").endswith(".jsonl")
    is_tabular = landed.is_parquet() | is_json
    within_size_limit = F.col("size_bytes") <= MAX_PREVIEW_BYTES
    status = F.when(~within_size_limit, "too_large").when(
        is_tabular & F.isnull("description"), "unreadable"
    )
    text_head = F.make_valid_utf8(
        F.substring("content", 1, TEXT_HEAD_BYTES).cast("string")
    )
    return landed.with_description(files, is_tabular & within_size_limit, limit).select(
        "path",
        F.when(is_json, "json")
        .when(is_tabular, "parquet")
        .otherwise("text")
        .alias("format"),
        "size_bytes",
        status.otherwise("ok").alias("status"),
        "description.*",
        F.when(within_size_limit & ~is_tabular, text_head).alias("text_head"),
    )


def landed_file_preview(
    spark: SparkSession, data_dir: str, *, prefix: str = "", limit: int = 5
) -> DataFrame:
    """Preview landed files: row count, columns and first rows if tabular, else the leading text."""
    return preview_files(
        RawLogs(spark, data_dir).landed_files(prefix, MAX_PREVIEW_BYTES), limit
    )


def _path(processing_date: Column, file_stem: Column) -> Column:
    template = f"{CHAT}/%s/%s/channel_id=%s/processing_date=%s/%s.parquet"
    return F.format_string(
        template,
        "source",
        "org_id",
        "channel_id",
        processing_date.cast("string"),
        file_stem,
    )


def landing_paths(
    history: DataFrame, messages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count distinct messages per landing path.

    History page paths use the run date and page cursor. Live message paths use the message's
    date and id.
    """
    # Few runs are backfills. Materialize them so Spark knows their size and can broadcast them
    # instead of shuffling the history.
    backfills = materialize(
        semi_join(runs.select("run_id", "created_at"), history, ["run_id"])
    )
    history_messages = join_dimension(message_rows(history), backfills, ["run_id"])
    page_path = _path(
        to_utc_date(F.coalesce("created_at", "fetched_at")),
        F.concat(F.lit("part-"), cursor_label("page_cursor")),
    )
    message_path = _path(landing_date(), F.translate("message_id", ":", "_"))
    messages_with_paths = history_messages.select(
        page_path.alias("path"), "source", *MESSAGE_KEY
    ).union(messages.select(message_path, "source", *MESSAGE_KEY))
    return messages_with_paths.groupBy("path", "source").agg(
        F.count_distinct(*MESSAGE_KEY).alias("messages")
    )


def chat_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the landing paths for a layout with one file per chat page or live message.

    Paths do not depend on the current time, so a replayed page or redelivered message overwrites
    its own file. Returns each path with the number of messages it would hold; nothing is written.
    """
    raw = RawLogs(spark, data_dir)
    return landing_paths(
        raw.read(CHAT_HISTORY), raw.live_deliveries(), raw.read(SYNC_RUNS)
    )
