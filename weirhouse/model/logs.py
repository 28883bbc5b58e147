"""Table definitions for the raw logs written by the fetchers, webhook endpoint and scheduler."""

from dataclasses import replace

from weirhouse.model.datasets import Table, string_columns

BULK_PAGES = Table(
    "bulk_pages",
    {
        "page_id": "bigint",
        "run_id": "bigint",
        **string_columns("org_id", "object_name"),
        "page_no": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
)

CRM_PAGES = Table(
    "crm_pages",
    {
        "page_id": "bigint",
        "run_id": "bigint",
        **string_columns("org_id", "object_name", "endpoint", "page_cursor"),
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
)

# Pages fetched by an earlier release, with free-form timestamps and a separate ID space.
LEGACY_BULK_PAGES = replace(BULK_PAGES, name="legacy_bulk_pages")
LEGACY_CRM_PAGES = replace(CRM_PAGES, name="legacy_crm_pages")

CHAT_HISTORY = Table(
    "chat_history",
    {
        "row_id": "bigint",
        "run_id": "bigint",
        **string_columns("org_id", "channel_id", "page_cursor", "next_cursor"),
        "fetched_at": "timestamp",
        **string_columns(
            "parent_ts", "ts", "thread_ts", "user_id", "bot_id", "subtype", "text"
        ),
        "reply_count": "int",
        "files": "array<struct<id string, name string, filetype string, size bigint>>",
        "reactions": "array<struct<name string, count int, users array<string>>>",
    },
    key=("row_id",),
)

CHAT_WEBHOOKS = Table(
    "chat_webhooks",
    {
        "delivery_id": "bigint",
        "org_id": "string",
        "received_at": "timestamp",
        **string_columns("request_timestamp", "signature"),
        "retry_num": "int",
        "body": "string",
    },
    key=("delivery_id",),
)

_LISTING_COLUMNS = {
    "listing_id": "bigint",
    "run_id": "bigint",
    "org_id": "string",
    "fetched_at": "timestamp",
    **string_columns("id", "name"),
}
CHAT_CHANNELS = Table("chat_channels", _LISTING_COLUMNS, key=("listing_id",))
CHAT_USERS = Table(
    "chat_users",
    {**_LISTING_COLUMNS, "real_name": "string", "deleted": "boolean"},
    key=("listing_id",),
)

# Full API responses, as an alternative to the three flattened chat logs. `content` is 'history',
# 'users' or 'channels'. The channel, cursor and parent columns come from the request.
CHAT_PAGES = Table(
    "chat_pages",
    {
        "page_id": "bigint",
        "run_id": "bigint",
        **string_columns("org_id", "content", "channel_id", "page_cursor", "parent_ts"),
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
)

STREAM_STATES = Table(
    "stream_states",
    {
        "change_id": "bigint",
        "org_id": "string",
        "changed_at": "timestamp",
        "status": "string",
    },
    key=("change_id",),
)

SYNC_RUNS = Table(
    "sync_runs",
    {
        "run_id": "bigint",
        **string_columns("service", "object_name", "org_id", "status", "checkpoint"),
        "row_count": "bigint",
        "retry_count": "int",
        **string_columns("error", "control", "owner"),
        "heartbeat_at": "timestamp",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("run_id",),
)

RUN_AUDIT = Table(
    "run_audit",
    {
        "audit_id": "bigint",
        "run_id": "bigint",
        **string_columns("event", "detail"),
        "created_at": "timestamp",
    },
    key=("audit_id",),
)

LEGACY_RUN_AUDIT = replace(RUN_AUDIT, name="legacy_run_audit")

SYNC_REQUESTS = Table(
    "sync_requests",
    {
        "request_id": "bigint",
        **string_columns("org_id", "object_name", "action"),
        "requested_at": "timestamp",
    },
    key=("request_id",),
)

LANDED_FILES = Table(
    "landed_files",
    {"path": "string", "modified_at": "timestamp", "content": "binary"},
    key=("path",),
)

CLIENT_REVIEWS = Table(
    "client_reviews",
    {
        "review_id": "bigint",
        **string_columns("org_id", "account_id", "company_id", "verdict"),
        "reviewed_at": "timestamp",
    },
    key=("review_id",),
)
