"""Test data builders for the raw logs. All names, messages and keys in the tests are synthetic."""

from __future__ import annotations

import hmac
import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.model import logs
from weirhouse.model.datasets import Table, to_ddl

# Dummy key used to sign the sample data.
SAMPLE_SIGNING_KEY = "fixture-signing-key"
START = datetime(2026, 2, 1)
LOG_TABLES = [
    log
    for log in vars(logs).values()
    if isinstance(log, Table) and log is not logs.CHAT_PAGES
]


def at_minute(minutes: float) -> datetime:
    """Return the naive UTC datetime that is the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


@cache
def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def make_log_table(log: Table, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), _arrow_schema(to_ddl(log.columns)))


def make_log_df(spark: SparkSession, log: Table, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_log_table(log, rows))


def make_df(spark: SparkSession, columns: str, rows: Sequence[Sequence]) -> DataFrame:
    schema = _arrow_schema(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_logs(folder: Path, **rows: Sequence[dict]) -> str:
    for log in LOG_TABLES:
        pq.write_table(
            make_log_table(log, rows.get(log.name, [])), folder / f"{log.name}.parquet"
        )
    return str(folder)


def make_bulk_page(
    page_id: int, body: str | None, object_name: str = "Accounts", **columns
) -> dict:
    page = {"page_id": page_id, "run_id": 1, "org_id": "org1", "page_no": page_id}
    return {
        **page,
        "object_name": object_name,
        "fetched_at": at_minute(page_id),
        "body": body,
        **columns,
    }


def make_crm_result(
    record_id: str | None, modified_at: datetime | None = None, **properties
) -> dict:
    timestamps = {"hs_lastmodifieddate": modified_at.isoformat()} if modified_at else {}
    return {"id": record_id, "properties": {**timestamps, **properties}}


def make_crm_page(
    page_id: int,
    results: list,
    after: str | None = None,
    object_name: str = "Deals",
    **columns,
) -> dict:
    paging = {} if after is None else {"paging": {"next": {"after": after}}}
    body = json.dumps({"results": results, **paging}, ensure_ascii=False)
    page = {"page_id": page_id, "run_id": 1, "org_id": "org1", "endpoint": "list"}
    return {
        **page,
        "object_name": object_name,
        "fetched_at": at_minute(page_id),
        "body": body,
        **columns,
    }


def make_sync_run(run_id: int, status: str = "COMPLETED", **columns) -> dict:
    timestamps = {"created_at": START, "updated_at": at_minute(run_id * 1000)}
    run = {"run_id": run_id, "service": "hubspot", "status": status, "retry_count": 0}
    return {**run, **timestamps, **columns}


def make_history_row(row_id: int, ts: str, channel_id: str = "C1", **columns) -> dict:
    row = {"row_id": row_id, "run_id": 1, "org_id": "org1", "fetched_at": START}
    return {
        **row,
        "channel_id": channel_id,
        "ts": ts,
        "user_id": "U1",
        "text": "hello",
        **columns,
    }


def make_signed_request(
    delivery_id: int,
    body: str | None,
    received_at: datetime,
    org_id: str = "org1",
    timestamp: str | None = None,
    key: str = SAMPLE_SIGNING_KEY,
) -> dict:
    if timestamp is None:
        timestamp = str(int(received_at.replace(tzinfo=UTC).timestamp()))
    digest = hmac.new(
        key.encode(), f"v0:{timestamp}:{body}".encode(), "sha256"
    ).hexdigest()
    return {
        "delivery_id": delivery_id,
        "org_id": org_id,
        "received_at": received_at,
        "request_timestamp": timestamp,
        "signature": f"v0={digest}",
        "body": body,
    }


def make_delivery(minute: int, ts: str | None, channel: str = "C1", **event) -> dict:
    """Build a validly signed message webhook; ``minute`` sets its delivery id and arrival time."""
    message = {
        "type": "message",
        "channel": channel,
        "ts": ts,
        "user": "U1",
        "text": "hi",
        **event,
    }
    return make_signed_request(
        minute,
        json.dumps({"type": "event_callback", "event": message}),
        at_minute(minute),
    )


def state_change(minute: int, status: str) -> dict:
    return {
        "change_id": minute,
        "org_id": "org1",
        "changed_at": at_minute(minute),
        "status": status,
    }


def to_parquet_bytes(rows: Sequence[dict]) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(list(rows)), sink)
    return sink.getvalue().to_pybytes()


def make_landed_file(path: str, content: bytes | str, minute: int = 0) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {"path": path, "modified_at": at_minute(minute), "content": data}
