"""Backfill of chat history, with a checkpoint per run and channel."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import non_empty, null_to_empty
from weirhouse.ingest.ledger import Ledger, batch_name, next_load_no
from weirhouse.model.chat import FILES, HISTORICAL, MESSAGES, REACTIONS
from weirhouse.model.datasets import TENANT, LandingArea, Table, string_columns
from weirhouse.model.objects import CHAT
from weirhouse.operators.joins import semi_join, join_dimension
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import union_all
from weirhouse.session import materialize, run_concurrently, scratch_scope
from weirhouse.sources import history
from weirhouse.sources.runs import run_dates
from weirhouse.storage.lake import Lake

_RUN_KEY = ("run_id", "org_id")
_CHANNEL_RUN_KEY = (*_RUN_KEY, "channel_id")
_PAGE_KEY = (*_CHANNEL_RUN_KEY, "page_key")
_FETCH_KEY = (*_PAGE_KEY, "fetched_at")

HISTORY_PAGES = Table(
    name="slack_history_pages",
    columns={
        "run_id": "bigint",
        **string_columns("org_id", "channel_id", "page_key", "next_cursor"),
        "fetched_at": "timestamp",
        "last_row_id": "bigint",
        "row_count": "bigint",
        "run_date": "date",
        "load_no": "bigint",
    },
    key=_FETCH_KEY,
)

CHECKPOINTS = Table(
    name="slack_channel_checkpoints",
    columns={
        "run_id": "bigint",
        **string_columns("org_id", "channel_id"),
        "pages": "bigint",
        "row_count": "bigint",
        "resume_cursor": "string",
        "completed": "boolean",
    },
    key=_CHANNEL_RUN_KEY,
    version=("fetches",),
    lineage={"fetches": "bigint", "run_date": "date"},
)


def _landing_area(name: str, table: Table) -> LandingArea:
    columns = {**table.stored_columns, "run_id": "bigint", "run_date": "date"}
    return LandingArea(f"{CHAT}/{HISTORICAL}/{name}", columns, (TENANT, "run_date"))


LANDING_AREAS = {
    MESSAGES: _landing_area("messages", MESSAGES),
    FILES: _landing_area("files", FILES),
    REACTIONS: _landing_area("reactions", REACTIONS),
}
_ROW_EXTRACTORS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    MESSAGES: history.message_rows,
    FILES: history.file_rows,
    REACTIONS: history.reaction_rows,
}


def backfill(lake: Lake, fetched: DataFrame, runs: DataFrame | None = None) -> None:
    """Land and load the history page fetches that no earlier backfill committed.

    ``fetched`` holds complete pages, in any order. Pages are committed last, after the checkpoints,
    so an interrupted backfill retries only this load. A failure marks its runs FAILED in the ledger.
    """
    ledger = Ledger(lake, CHAT)
    load_no = next_load_no(lake, HISTORY_PAGES)
    rows = fetched.withColumn("page_key", null_to_empty("page_cursor"))
    with scratch_scope():
        page_counts = materialize(_page_counts(rows))
        pages = join_dimension(
            page_counts, run_dates(page_counts, _RUN_KEY, runs), _RUN_KEY
        )
        pages = materialize(
            pages.join(lake.versions(HISTORY_PAGES), list(_FETCH_KEY), "anti")
        )
        min_fetched_micros = pages.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
        if min_fetched_micros is None:
            return
        # The time filter lets the scan skip old files. A first load can join dates by run alone.
        join_keys = _FETCH_KEY if load_no > 1 else _RUN_KEY
        recent_rows = rows.filter(
            F.col("fetched_at") >= F.timestamp_micros(F.lit(min_fetched_micros))
        )
        date_lookup = materialize(pages.select(*join_keys, "run_date").distinct())
        pending = join_dimension(recent_rows, date_lookup, join_keys, "inner")

        with ledger.failures_of(pages.withColumn("object_name", F.lit(HISTORICAL))):
            load_tasks = [
                partial(_land_and_load, lake, table, pending, load_no)
                for table in LANDING_AREAS
            ]
            checkpoint_task = partial(materialize, _compute_checkpoints(lake, pages))
            updated_checkpoints, *_ = run_concurrently(
                lake.spark, [checkpoint_task, *load_tasks]
            )
            totals = _run_totals(lake.versions(CHECKPOINTS), updated_checkpoints)
            lake.append(CHECKPOINTS, updated_checkpoints)
            ledger.record_loaded(totals)
            lake.append(HISTORY_PAGES, pages.withColumn("load_no", F.lit(load_no)))


def _land_and_load(lake: Lake, table: Table, pending: DataFrame, load_no: int) -> None:
    area = LANDING_AREAS[table]
    batch = batch_name(load_no)
    lake.land(area, batch, _ROW_EXTRACTORS[table](pending))
    lake.append(table, lake.landed(area, batch), rebalance=False)


def _page_counts(df: DataFrame) -> DataFrame:
    """Return one row per page fetch, with its distinct message count and next cursor.

    A fetch is a single response, so the collected set is small and only a row per fetch is shuffled.
    """
    distinct_ts = F.collect_set(F.when(history.is_usable(), F.col("ts")))
    # The sort-based aggregation is fastest with the highest-cardinality column first.
    return df.groupBy(*reversed(_FETCH_KEY)).agg(
        F.size(distinct_ts).cast("bigint").alias("row_count"),
        F.max("row_id").alias("last_row_id"),
        non_empty(F.max_by("next_cursor", "row_id")).alias("next_cursor"),
    )


def _compute_checkpoints(lake: Lake, new_pages: DataFrame) -> DataFrame:
    """Compute checkpoints for the channels with new pages, using each page's latest fetch."""
    fetches = union_all(
        [
            semi_join(lake.versions(HISTORY_PAGES), new_pages, _CHANNEL_RUN_KEY),
            new_pages,
        ]
    )
    fetch_struct = F.struct("fetched_at", "last_row_id", "next_cursor", "row_count")
    run_date = F.min("run_date").alias("run_date")
    cursor = F.max("last")["next_cursor"]
    return (
        fetches.groupBy(*_PAGE_KEY)
        .agg(F.max(fetch_struct).alias("last"), F.count("*").alias("fetches"), run_date)
        .groupBy(*_CHANNEL_RUN_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.sum("last.row_count").alias("row_count"),
            cursor.alias("resume_cursor"),
            cursor.isNull().alias("completed"),
            F.sum("fetches").alias("fetches"),
            run_date,
        )
    )


def _run_totals(
    stored_checkpoints: DataFrame, updated_checkpoints: DataFrame
) -> DataFrame:
    """Aggregate totals per updated run. A run keeps a cursor while any of its channels has one."""
    checkpoints = union_all(
        [
            semi_join(stored_checkpoints, updated_checkpoints, _RUN_KEY),
            updated_checkpoints,
        ]
    )
    return (
        latest(checkpoints, CHECKPOINTS.key, CHECKPOINTS.version)
        .groupBy(*_RUN_KEY, F.lit(HISTORICAL).alias("object_name"))
        .agg(
            F.min("run_date").alias("run_date"),
            F.sum("pages").alias("pages"),
            F.sum("row_count").alias("row_count"),
            F.max("resume_cursor").alias("resume_cursor"),
            F.lit(True).alias("is_read"),
        )
    )
