"""Flatten raw chat API responses, for fetchers that log whole pages.

Each function converts a log of pages into the equivalent flat log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.documents import parse_json_object
from weirhouse.model.datasets import Columns, Table, to_ddl
from weirhouse.model.logs import CHAT_CHANNELS, CHAT_HISTORY, CHAT_USERS
from weirhouse.operators.shape import conform_to_schema, evaluate_once

# An entry id is the page id shifted left by this many bits, plus the entry's position in the page.
_POSITION_BITS = 20
_ENTRY_ID_SQL = f"""
    if(_place < {1 << _POSITION_BITS} AND abs(page_id) < {1 << 63 - _POSITION_BITS},
       shiftleft(page_id, {_POSITION_BITS}) + _place,
       raise_error(printf('entry %d of chat page %d cannot be numbered', _place, page_id)))
"""

_MESSAGE_FIELDS = (
    "ts",
    "thread_ts",
    "bot_id",
    "subtype",
    "text",
    "reply_count",
    "files",
    "reactions",
)


def _get_field_types(log: Table, *names: str) -> Columns:
    return {name: log.columns[name] for name in names}


def _explode_entries(
    pages: DataFrame, array_field: str, field_types: Columns, id_column: str
) -> DataFrame:
    """Explode each body's ``array_field``. Error responses and truncated bodies yield no rows."""
    schema = f"{array_field} array<struct<{to_ddl(field_types)}>>, response_metadata struct<next_cursor string>"
    page_columns = [name for name in pages.columns if name != "body"]
    return (
        evaluate_once(pages, "_page", parse_json_object("body", schema))
        .select(
            *page_columns,
            F.expr("nullif(_page.response_metadata.next_cursor, '') AS next_cursor"),
            F.posexplode(f"_page.{array_field}").alias("_place", "_entry"),
        )
        .selectExpr(
            *page_columns,
            "next_cursor",
            f"{_ENTRY_ID_SQL} AS {id_column}",
            "_entry.*",
        )
    )


def history_from_pages(pages: DataFrame) -> DataFrame:
    """Extract messages from history pages and the reply pages fetched with them.

    A reply page has ``parent_ts`` set and shares its cursor and fetch time with the history page
    that listed the parent. Its rows inherit that page's next cursor, since only that cursor
    advances pagination.
    """
    field_types = {"user": "string", **_get_field_types(CHAT_HISTORY, *_MESSAGE_FIELDS)}
    fetch_key = F.struct("run_id", "org_id", "channel_id", "page_cursor", "fetched_at")
    messages_df = _explode_entries(
        pages.withColumn("_fetch", fetch_key), "messages", field_types, "row_id"
    )
    cursors_df = (
        messages_df.filter("parent_ts IS NULL")
        .groupBy("_fetch")
        .agg(F.max("next_cursor").alias("next_cursor"))
    )
    joined_df = messages_df.drop("next_cursor").join(cursors_df, "_fetch", "left")
    return conform_to_schema(
        joined_df.withColumnRenamed("user", "user_id"), CHAT_HISTORY.columns
    )


def users_from_pages(pages: DataFrame) -> DataFrame:
    field_types = _get_field_types(CHAT_USERS, "id", "name", "real_name", "deleted")
    return conform_to_schema(
        _explode_entries(pages, "members", field_types, "listing_id"),
        CHAT_USERS.columns,
    )


def channels_from_pages(pages: DataFrame) -> DataFrame:
    field_types = _get_field_types(CHAT_CHANNELS, "id", "name")
    return conform_to_schema(
        _explode_entries(pages, "channels", field_types, "listing_id"),
        CHAT_CHANNELS.columns,
    )


# Maps each flat log to the ``content`` value of its source pages and its flattening function.
FLATTENERS = {
    CHAT_HISTORY: ("history", history_from_pages),
    CHAT_USERS: ("users", users_from_pages),
    CHAT_CHANNELS: ("channels", channels_from_pages),
}
