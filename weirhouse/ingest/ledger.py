"""Per-service ingestion ledger of processed pages, run checkpoints and dead letters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.literals import create_literal_df
from weirhouse.functions.times import timestamp_literal
from weirhouse.model.datasets import Table, string_columns
from weirhouse.model.runs import COMPLETED, FAILED, PENDING, RUNNING
from weirhouse.operators.joins import semi_join
from weirhouse.operators.shape import only
from weirhouse.session import cached, run_concurrently
from weirhouse.sources.records import RUN_KEY, get_latest_readable_fetches
from weirhouse.storage.lake import Lake

# Stages of an active run. LANDED: files are written. LOADED: in the tables, with more to come.
LANDED, LOADED = "LANDED", "LOADED"

FAILURE_RECORDED_NOTE = "The runs that this failure stopped are FAILED in the ledger."
"""Note added to an exception once :meth:`Ledger.record_failure` has recorded it."""

_RUN_KEY_COLUMNS = {"run_id": "bigint", **string_columns("org_id", "object_name")}
_METRIC_COLUMNS = {
    "row_count": "bigint",
    "dead_letters": "bigint",
    "max_updated_at": "timestamp",
}
_LOAD_COLUMNS = {"load_no": "bigint", "object_name": "string"}
# ``since`` is the cutoff applied to a page; ``last_page_id`` is its run's last page at load time.
_PAGE_COLUMNS = {
    "page_id": "bigint",
    **_RUN_KEY_COLUMNS,
    **string_columns("page_key", "next_cursor", "mode"),
    "readable": "boolean",
    "run_date": "date",
    "since": "timestamp",
    "last_page_id": "bigint",
    **_METRIC_COLUMNS,
    "load_no": "bigint",
}
_CHECKPOINT_COLUMNS = {
    "run_date": "date",
    "pages": "bigint",
    **_METRIC_COLUMNS,
    **string_columns("mode", "resume_cursor"),
}
_RUN_COLUMNS = {
    **_RUN_KEY_COLUMNS,
    **string_columns("stage", "status", "error"),
    **_CHECKPOINT_COLUMNS,
    "retry_count": "int",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "entry_no": "bigint",
}
_AUDIT_COLUMNS = {
    "audit_id": "bigint",
    **_RUN_KEY_COLUMNS,
    **string_columns("event", "detail"),
    "created_at": "timestamp",
}
_DEAD_LETTER_COLUMNS = {
    "service": "string",
    "page_id": "bigint",
    "position": "int",
    **_RUN_KEY_COLUMNS,
    **string_columns("reason", "record"),
}

# Audit events emitted for a new run entry; ``was`` is the run's previous status.
_AUDIT_EVENTS_SQL = f"""posexplode(array(
    if(was = '{PENDING}', ('CREATED' AS event, object_name AS detail), NULL),
    if(was != '{RUNNING}' AND (was != status OR status = '{FAILED}'),
       ('STATUS_CHANGE' AS event, was || ' -> {RUNNING}.' AS detail), NULL),
    if(status = '{FAILED}', ('ERROR' AS event, error AS detail),
       ('CHECKPOINT' AS event, printf('%s: %d pages, %d rows', stage, pages, row_count) AS detail)),
    if(status != '{RUNNING}' AND (was != status OR status = '{FAILED}'),
       ('STATUS_CHANGE' AS event, '{RUNNING} -> ' || status || '.' AS detail), NULL)
)) AS (place, step)"""


def next_load_no(lake: Lake, table: Table) -> int:
    """Return the last load number committed to ``table`` plus one.

    A load that failed before committing reuses its number on retry and overwrites its own files.
    """
    if not lake.exists(table):
        return 1
    return (lake.versions(table).agg(F.max("load_no")).first()[0] or 0) + 1


def batch_name(load_no: int) -> str:
    return f"load-{load_no:06d}"


def format_error(error: Exception) -> str:
    """Return the exception's type and first line, omitting the stack trace that Spark appends."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


class Ledger:
    """Ingestion state for one service. Separate tables let services sync concurrently."""

    def __init__(self, lake: Lake, service: str):
        self.lake = lake
        self.service = service
        self.page_table = Table(
            f"{service}_pages", _PAGE_COLUMNS, ("page_id",), ("load_no",)
        )
        self.load_table = Table(f"{service}_loads", _LOAD_COLUMNS, tuple(_LOAD_COLUMNS))
        self.run_table = Table(f"{service}_runs", _RUN_COLUMNS, RUN_KEY, ("entry_no",))
        self.audit_table = Table(
            f"{service}_audit", _AUDIT_COLUMNS, tuple(_AUDIT_COLUMNS)
        )
        self.dead_letter_table = Table(
            f"{service}_dead_letters",
            _DEAD_LETTER_COLUMNS,
            key=("page_id", "position"),
            lineage={"fetched_at": "timestamp"},
        )
        self.tables = (
            *(self.page_table, self.load_table),
            *(self.run_table, self.audit_table, self.dead_letter_table),
        )

    def pages(self) -> DataFrame:
        """Return one row per landed fetch, including unreadable ones."""
        return self.lake.latest(self.page_table)

    def runs(self) -> DataFrame:
        """Return one row per run, tenant and object. Counts and cursor cover only loaded pages."""
        return self.lake.latest(self.run_table)

    def audit_entries(self) -> DataFrame:
        """Return the audit log. ``audit_id`` orders a run's entries that share a timestamp."""
        return self.lake.versions(self.audit_table)

    def dead_letters(self) -> DataFrame:
        """Return quarantined records, excluding those from pages that have since been refetched."""
        pages = self.pages()
        superseded = pages.join(get_latest_readable_fetches(pages), "page_id", "anti")
        dead_letters = self.lake.versions(self.dead_letter_table)
        return dead_letters.join(superseded, "page_id", "anti").select(
            *_DEAD_LETTER_COLUMNS
        )

    def next_load_no(self) -> int:
        return next_load_no(self.lake, self.page_table)

    def unread(self, pages: DataFrame, wholly: bool = False) -> DataFrame:
        """Return pages not yet landed. With ``wholly``, include those landed only with a cutoff."""
        if not self.lake.exists(self.page_table):
            return pages
        landed = self.lake.versions(self.page_table)
        landed = (landed.filter("since IS NULL") if wholly else landed).select(
            "page_id"
        )
        # Find the first new page from the ids alone to avoid scanning the bodies of older pages.
        min_new_id = (
            pages.select("page_id")
            .join(landed, "page_id", "anti")
            .agg(F.min("page_id"))
        )
        return pages.filter(F.col("page_id") >= min_new_id.first()[0]).join(
            landed, "page_id", "anti"
        )

    def open_loads(self) -> dict[int, list[str]]:
        """Return the names of objects landed but not yet loaded, by load number, oldest first."""
        landed = self.lake.versions(self.page_table).select(*_LOAD_COLUMNS).distinct()
        pending = landed.join(
            self.lake.versions(self.load_table), list(_LOAD_COLUMNS), "anti"
        )
        loads = defaultdict(list)
        for load_no, name in sorted(pending.collect()):
            loads[load_no].append(name)
        return loads

    def load_pages(self, load_no: int, names: Sequence[str]) -> DataFrame:
        """Return the pages landed by ``load_no`` for the named objects."""
        pages = self.lake.versions(self.page_table)
        return only(only(pages, "load_no", load_no), "object_name", names)

    def finish_load(self, load_no: int, names: Sequence[str]) -> None:
        """Checkpoint the affected runs and mark the load as finished for the named objects."""
        self.record_loaded(self._run_totals(load_no, names))
        finished = create_literal_df(
            self.lake.spark, _LOAD_COLUMNS, [(load_no, name) for name in names]
        )
        self.lake.append(self.load_table, finished, rebalance=False)

    def record_loaded(self, totals: DataFrame) -> None:
        """Save checkpoints. A run is complete once fully read (``is_read``) with no cursor left."""
        is_complete = F.col("is_read") & F.col("resume_cursor").isNull()
        self.record(
            totals.withColumn("stage", F.when(is_complete, COMPLETED).otherwise(LOADED))
        )

    def record(self, runs: DataFrame) -> None:
        """Save each run's ``stage`` and optional ``error``, and write the matching audit events.

        The checkpoint is saved in the same row; fields absent from ``runs`` keep their old values.
        """
        previous_state = self.runs().select(*RUN_KEY, F.struct("*").alias("before"))
        checkpoint = {
            n: n if n in runs.columns else f"before.{n}" for n in _CHECKPOINT_COLUMNS
        }
        for name in ("pages", "row_count", "dead_letters"):
            checkpoint[name] = f"coalesce({checkpoint[name]}, 0)"
        entries = (
            runs.join(previous_state, list(RUN_KEY), "left")
            .withColumn("updated_at", timestamp_literal(datetime.now(UTC)))
            .selectExpr(
                *(*RUN_KEY, "stage", "updated_at"),
                *(f"{expr} AS {name}" for name, expr in checkpoint.items()),
                "error" if "error" in runs.columns else "string(NULL) AS error",
                f"if(stage IN ('{LANDED}', '{LOADED}'), '{RUNNING}', stage) AS status",
                f"coalesce(before.status, '{PENDING}') AS was",
                f"coalesce(before.retry_count + int(before.status = '{FAILED}'), 0) AS retry_count",
                "coalesce(before.created_at, updated_at) AS created_at",
                "coalesce(before.entry_no, 0) + 1 AS entry_no",
            )
        )
        audit_events = entries.selectExpr("*", _AUDIT_EVENTS_SQL).filter(
            "step IS NOT NULL"
        )
        audit_events = audit_events.selectExpr(
            "4 * entry_no + place AS audit_id",
            *RUN_KEY,
            "step.*",
            "updated_at AS created_at",
        )
        writes = [(self.run_table, entries), (self.audit_table, audit_events)]
        with cached(entries):
            run_concurrently(
                self.lake.spark, [partial(self.lake.append, *write) for write in writes]
            )

    def record_failure(self, rows: DataFrame, error: Exception) -> None:
        """Mark the runs that ``rows`` belong to as FAILED with the given error."""
        failure_columns = {"stage": F.lit(FAILED), "error": F.lit(format_error(error))}
        self.record(rows.select(*RUN_KEY).distinct().withColumns(failure_columns))
        error.add_note(FAILURE_RECORDED_NOTE)

    @contextmanager
    def failures_of(self, rows: DataFrame) -> Iterator[None]:
        """Record any exception from the block against the runs in ``rows``, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.record_failure(rows, error)
            raise

    def audit(self, entities: DataFrame, event: str, detail: Column) -> None:
        """Write one audit entry per row of ``entities``, each a run, tenant or object."""
        audit_columns = {
            "event": F.lit(event),
            "detail": detail,
            "created_at": F.current_timestamp(),
        }
        self.lake.append(self.audit_table, entities.withColumns(audit_columns))

    def _run_totals(self, load_no: int, names: Sequence[str]) -> DataFrame:
        """Compute counts and cursors for a load's runs from each page's latest readable fetch."""
        pages = self.lake.versions(self.page_table).filter(F.col("load_no") <= load_no)
        pages = semi_join(pages, self.load_pages(load_no, names), RUN_KEY)
        fetch = F.struct("page_id", "load_no", "mode", "next_cursor", *_METRIC_COLUMNS)
        is_last_page = (F.col("load_no") == load_no) & (
            F.col("page_id") == F.col("last_page_id")
        )
        return (
            pages.groupBy(*RUN_KEY, "page_key")
            .agg(
                F.min("run_date").alias("run_date"),
                F.bool_or(is_last_page).alias("is_read"),
                F.max(F.when(F.col("readable"), fetch)).alias("final"),
            )
            .groupBy(*RUN_KEY)
            .agg(
                F.expr("min(run_date) AS run_date"),
                F.expr("bool_or(is_read) AS is_read"),
                F.expr("count(final) AS pages"),
                F.expr("sum(final.row_count) AS row_count"),
                F.expr("sum(final.dead_letters) AS dead_letters"),
                F.expr("max(final.max_updated_at) AS max_updated_at"),
                F.expr("max(final).mode AS mode"),
                F.expr("max(final).next_cursor AS resume_cursor"),
            )
        )
