"""Table definitions for chat messages, files, reactions, users and channels."""

from weirhouse.model.datasets import TENANT, Table, string_columns

HISTORICAL = "historical"
REALTIME = "realtime"

CHANNEL_KEY = (TENANT, "channel_id")
USER_KEY = (TENANT, "user_id")
MESSAGE_KEY = (*CHANNEL_KEY, "message_id")

# Deduplication keeps the most recently ingested row. On equal timestamps, 'realtime' sorts after
# 'historical' and takes precedence; `sequence` breaks ties within a source.
MESSAGES = Table(
    name="bronze_slack_messages",
    columns={
        **string_columns(
            *MESSAGE_KEY, "user_id", "text", "message_ts", "thread_ts", "source"
        ),
        "processing_date": "date",
        "inserted_at": "timestamp",
    },
    key=MESSAGE_KEY,
    version=("inserted_at", "source", "sequence"),
    partition_by=("processing_date",),
    lineage={"sequence": "bigint"},
)

FILES = Table(
    name="slack_files",
    columns={
        **string_columns(
            *CHANNEL_KEY, "file_id", "message_id", "file_name", "file_type"
        ),
        "size": "bigint",
    },
    key=(*CHANNEL_KEY, "file_id"),
    version=("fetched_at", "row_id", "position"),
    partition_by=(TENANT,),
    lineage={"fetched_at": "timestamp", "row_id": "bigint", "position": "int"},
)

REACTIONS = Table(
    name="slack_reactions",
    columns=string_columns(*MESSAGE_KEY, "emoji", "user_id"),
    key=(*MESSAGE_KEY, "emoji", "user_id"),
    partition_by=(TENANT,),
)

USERS = Table(
    name="slack_users",
    columns=string_columns(*USER_KEY, "name", "real_name"),
    key=USER_KEY,
    version=("listing_id",),
    partition_by=(TENANT,),
    lineage={"listing_id": "bigint", "fetched_at": "timestamp"},
)

CHANNELS = Table(
    name="slack_channels",
    columns=string_columns(*CHANNEL_KEY, "name"),
    key=CHANNEL_KEY,
    version=("listing_id",),
    partition_by=(TENANT,),
    lineage={"listing_id": "bigint", "fetched_at": "timestamp"},
)

CHAT_TABLES = (MESSAGES, CHANNELS, USERS, FILES, REACTIONS)
