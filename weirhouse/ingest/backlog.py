"""Backlog of messages that were acknowledged while their stream could not ingest them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.ingest import live
from weirhouse.model.chat import MESSAGE_KEY, MESSAGES
from weirhouse.model.datasets import TENANT, Table
from weirhouse.operators.latest import first_per_key, latest
from weirhouse.operators.shape import conform_to_schema, split_into_batches, union_all
from weirhouse.session import materialize, run_concurrently
from weirhouse.sources.messages import ARRIVAL_ORDER
from weirhouse.sources.stream_states import with_resume_time
from weirhouse.storage.lake import Lake

_ENTRY_COLUMNS = {**MESSAGES.stored_columns, "message_date": "date"}

# An entry is soft-deleted by appending a new version with ``drained_at`` set.
BACKLOG = Table(
    name="slack_backlog",
    columns={**_ENTRY_COLUMNS, "drained_at": "timestamp"},
    key=(*MESSAGE_KEY, "sequence"),
    version=("drained_at",),
    partition_by=(TENANT,),
    is_state=True,
)


def get_pending_entries(lake: Lake, tenants: DataFrame | None = None) -> DataFrame:
    """Return undrained entries, optionally pruning the read to the partitions of ``tenants``."""
    versions = (
        lake.versions(BACKLOG)
        if tenants is None
        else lake.versions_near(BACKLOG, tenants)
    )
    entries = latest(versions, BACKLOG.key, BACKLOG.version)
    return entries.filter("drained_at IS NULL").drop("drained_at")


def _union_with_pending(
    lake: Lake, messages: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Union the tenants' pending entries with ``messages``, flagging the latter as ``new``."""
    return union_all(
        [
            get_pending_entries(lake, tenants).withColumn("new", F.lit(False)),
            conform_to_schema(messages, _ENTRY_COLUMNS).withColumn("new", F.lit(True)),
        ]
    )


def _deduplicate_entries(entries: DataFrame, pause: Sequence[str] = ()) -> DataFrame:
    """Drop redeliveries by deduplicating on the message key and the ``pause`` columns."""
    return first_per_key(entries, [*MESSAGE_KEY, *pause], ["new", *ARRIVAL_ORDER])


def buffer_messages(lake: Lake, messages: DataFrame) -> None:
    """Add messages to the backlog unless they are already pending."""
    lake.insert_new(
        BACKLOG, _deduplicate_entries(_union_with_pending(lake, messages, messages))
    )


def buffer_until_resume(
    lake: Lake, messages: DataFrame, states: DataFrame, resumes: DataFrame
) -> DataFrame:
    """Buffer messages until their stream resumes, and return the entries that are ready to drain.

    Only the backlogs of the tenants in ``messages`` or ``resumes`` are read.
    """
    tenants = messages.select(TENANT).union(resumes.select(TENANT))
    buffered = with_resume_time(_union_with_pending(lake, messages, tenants), states)
    entries = materialize(_deduplicate_entries(buffered, pause=["resumes_at"]))
    lake.insert_new(BACKLOG, entries.filter("new"))
    return entries.filter("resumes_at IS NOT NULL").withColumnRenamed(
        "resumes_at", "drained_at"
    )


def to_arrivals(entries: DataFrame) -> DataFrame:
    """Add arrival metadata to backlog entries, using ``drained_at`` as the ingestion time."""
    return live.with_arrival_metadata(entries, live.FROM_BACKLOG, "drained_at")


def mark_drained(lake: Lake, loaded: DataFrame) -> None:
    """Mark the loaded messages that came from the backlog as drained."""
    drained = loaded.filter(F.col("arrived") == live.FROM_BACKLOG)
    if not drained.isEmpty():
        lake.append(
            BACKLOG, drained.withColumn("drained_at", F.col("ingested_at")).drop("text")
        )


def drain(lake: Lake, entries: DataFrame, alongside: DataFrame | None = None) -> None:
    """Land and load ``entries`` oldest first, marking them drained as of their ``drained_at``.

    A large backlog is processed in batches, so a failure leaves only unloaded entries pending.
    Within a batch, entries are versioned by arrival time, so the result matches loading them one
    at a time. Live messages passed as ``alongside`` are included in the same writes.
    """
    messages = [to_arrivals(entries)]
    if alongside is not None:
        messages.append(live.with_arrival_metadata(alongside, live.DIRECTLY))
    for batch in split_into_batches(union_all(messages), "inserted_at", at_least=1):
        run_concurrently(
            lake.spark, [partial(step, lake, batch) for step in (live.land, live.store)]
        )
        mark_drained(lake, batch)
