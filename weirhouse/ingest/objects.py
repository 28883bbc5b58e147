"""Two-stage object sync: land the records from each page, then load the landed files.

Pages are processed in loads of bounded size. Landing commits by recording the pages in the ledger,
and loading commits by checkpointing the runs. An interrupted job retries only the current stage of
its current load. Retries are idempotent: they overwrite their own landed files, skip existing dead
letters, and append table rows that supersede their earlier copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.coercion import from_portable, portable_type, to_portable
from weirhouse.ingest.ledger import LANDED, Ledger, batch_name
from weirhouse.ingest.marks import WATERMARK_KEY
from weirhouse.model.datasets import TENANT, LandingArea, string_columns
from weirhouse.model.objects import (
    BULK,
    CRM,
    OBJECTS,
    SourceObject,
    merge_fields,
    get_objects_by_name,
    get_common_service,
)
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.shape import split_into_batches, only
from weirhouse.session import cached, materialize, run_concurrently, scratch_scope
from weirhouse.sources import records
from weirhouse.sources.records import RUN_KEY
from weirhouse.sources.runs import run_dates
from weirhouse.storage.lake import Lake

MISSING_KEY_REASON = "missing required field: id or organisation_id"


def _landing_area(
    service: str, file_format: str, **partition_columns: str
) -> LandingArea:
    fields = merge_fields(OBJECTS[service])
    columns = {
        **string_columns("id"),
        **{name: portable_type(field_type) for name, field_type in fields.items()},
        "run_id": "bigint",
        "ranks_as": "bigint",
        "page_id": "bigint",
        "position": "int",
        **partition_columns,
    }
    return LandingArea(service, columns, tuple(partition_columns), file_format)


LANDING = {
    BULK: _landing_area(
        BULK, "json", **string_columns("object_name", TENANT), run_date="date"
    ),
    CRM: _landing_area(
        CRM, "parquet", **string_columns(TENANT, "object_name"), year="int", month="int"
    ),
}


@dataclass(frozen=True)
class ReadOptions:
    """Options that control how a sync reads its pages."""

    lenient_times: bool = False
    """Whether to accept free-form timestamp formats."""
    cut_offs: DataFrame | None = None
    """The incremental cutoff (``since``) per tenant and object; older records are skipped."""
    least_rank: int | None = None
    """Lower bound on the page id used to rank record versions."""
    unfinished: DataFrame | None = None
    """Runs with known missing pages, which must not be marked complete."""


def _get_run_metadata(
    pages: DataFrame, runs: DataFrame | None, reading: ReadOptions
) -> DataFrame:
    """Return each run's landing partition date, last page id and cutoff."""
    run_metadata = run_dates(pages, RUN_KEY, runs, last_page_id=F.max("page_id"))
    if reading.unfinished is not None:
        incomplete_runs = reading.unfinished.select(
            *RUN_KEY, F.lit(True).alias("lacks_pages")
        )
        last_page_id = F.when(F.col("lacks_pages").isNull(), F.col("last_page_id"))
        run_metadata = join_dimension(
            run_metadata, incomplete_runs, RUN_KEY
        ).withColumn("last_page_id", last_page_id)
    if reading.cut_offs is None:
        return run_metadata.withColumn("since", F.lit(None).cast("timestamp"))
    return join_dimension(
        run_metadata, reading.cut_offs.select(*WATERMARK_KEY, "since"), WATERMARK_KEY
    )


def _rows_to_land(
    pages: DataFrame, objects: Sequence[SourceObject], reading: ReadOptions
) -> DataFrame:
    rows = records.parse_typed_rows(pages, objects, lenient_times=reading.lenient_times)
    if reading.cut_offs is not None:
        # A null position excludes the row as a record while still accounting for its page.
        position = F.expr(
            "CASE WHEN since IS NULL OR updated_at >= since THEN position END"
        )
        rows = rows.withColumn("position", position)
    return rows.withColumn(
        "ranks_as", F.greatest("ranks_as", F.lit(reading.least_rank))
    )


def summarize_pages(rows: DataFrame) -> DataFrame:
    """Summarize each fetch. Invalid records also advance the watermark to avoid endless rereads."""
    group_columns = ["page_id", *RUN_KEY, "page_key", "next_cursor", "mode", "readable"]
    group_columns += ["run_date", "since", "last_page_id"]
    updated_at = F.col("updated_at") if "updated_at" in rows.columns else F.lit(None)
    return rows.groupBy(*group_columns).agg(
        F.count_if(records.is_valid()).alias("row_count"),
        F.count_if(records.is_invalid()).alias("dead_letters"),
        F.max(updated_at.cast("timestamp")).alias("max_updated_at"),
    )


def quarantine(
    lake: Lake, objects: Sequence[SourceObject], rows: DataFrame, fetches: DataFrame
) -> None:
    """Idempotently dead-letter the invalid records from each page's latest readable fetch."""
    service = get_common_service(objects)
    dead_letters = (
        rows.filter(records.is_invalid())
        .join(records.get_latest_readable_fetches(fetches), "page_id", "semi")
        .withColumns(
            {
                "service": F.lit(service),
                "reason": F.lit(MISSING_KEY_REASON),
                "record": records.record_json(objects, TENANT),
            }
        )
    )
    lake.insert_new(Ledger(lake, service).dead_letter_table, dead_letters)


def _land(
    lake: Lake, objects: Sequence[SourceObject], rows: DataFrame, load_no: int
) -> None:
    """Land valid rows from :func:`_rows_to_land`, quarantine invalid ones and commit the pages."""
    service = get_common_service(objects)
    ledger = Ledger(lake, service)
    portable_columns = {
        name: to_portable(name, field_type)
        for name, field_type in merge_fields(objects).items()
    }
    # Drop unneeded page-level columns before caching, as they are repeated on every record.
    with cached(rows.drop("endpoint", "page_cursor", "page_no", TENANT)) as cached_rows:
        rows = cached_rows.withColumn(TENANT, F.col("org_id"))
        fetches = materialize(
            summarize_pages(rows).withColumn("load_no", F.lit(load_no))
        )
        valid_rows = rows.filter(records.is_valid()).withColumns(
            {
                **portable_columns,
                "year": F.year("run_date"),
                "month": F.month("run_date"),
            }
        )
        run_concurrently(
            lake.spark,
            [
                partial(lake.land, LANDING[service], batch_name(load_no), valid_rows),
                partial(quarantine, lake, objects, rows, fetches),
            ],
        )
    lake.append(ledger.page_table, fetches)
    runs = fetches.groupBy(*RUN_KEY).agg(F.min("run_date").alias("run_date"))
    ledger.record(runs.withColumn("stage", F.lit(LANDED)))


def _land_in_batches(
    lake: Lake,
    objects: Sequence[SourceObject],
    pending: DataFrame,
    runs: DataFrame | None,
    reading: ReadOptions,
) -> Iterator[int]:
    """Land pages in batches of ascending page id, yielding each load number once committed."""
    ledger = Ledger(lake, get_common_service(objects))
    # Materialized metadata has a known size, so it can be broadcast to avoid shuffling page bodies.
    run_metadata, batches = run_concurrently(
        lake.spark,
        [
            partial(materialize, _get_run_metadata(pending, runs, reading)),
            partial(list, split_into_batches(pending, "page_id", at_least=1)),
        ],
    )
    for load_no, pages in enumerate(batches, ledger.next_load_no()):
        rows = _rows_to_land(
            join_dimension(pages, run_metadata, RUN_KEY), objects, reading
        )
        with scratch_scope(), ledger.failures_of(pages):
            _land(lake, objects, rows, load_no)
        yield load_no


def _merge_landed(ledger: Ledger, failures: dict[str, Exception]) -> None:
    """Merge landed loads into the object tables. One object's failure does not block the others."""

    def merge_object(obj: SourceObject, landed: DataFrame, load_no: int) -> None:
        object_rows = cast_to_table_schema(obj, only(landed, "object_name", obj.name))
        try:
            ledger.lake.append(
                obj.table,
                object_rows.withColumn("load_no", F.lit(load_no)),
                rebalance=False,
            )
        except Exception as error:
            ledger.record_failure(ledger.load_pages(load_no, [obj.name]), error)
            failures[obj.name] = error

    for load_no, names in ledger.open_loads().items():
        landed = ledger.lake.landed(LANDING[ledger.service], batch_name(load_no))
        pending_objects = [
            obj
            for obj in get_objects_by_name(ledger.service, names)
            if obj.name not in failures
        ]
        run_concurrently(
            ledger.lake.spark,
            [partial(merge_object, obj, landed, load_no) for obj in pending_objects],
        )
        if merged_names := [name for name in names if name not in failures]:
            ledger.finish_load(load_no, merged_names)


def _raise_first_failure(failures: dict[str, Exception]) -> None:
    if failures:
        raise next(iter(failures.values()))


def cast_to_table_schema(obj: SourceObject, landed: DataFrame) -> DataFrame:
    """Cast one object's landed records to the column types of its table."""
    return landed.withColumns(
        {
            name: from_portable(name, field_type)
            for name, field_type in obj.fields.items()
        }
    )


def land_new_pages(
    lake: Lake,
    objects: Sequence[SourceObject],
    pages: DataFrame,
    runs: DataFrame | None = None,
) -> list[int]:
    """Land the objects' pages that are not yet in the ledger and return the load numbers."""
    pending = Ledger(lake, get_common_service(objects)).unread(
        records.filter_pages_by_object(pages, objects)
    )
    with scratch_scope():
        return list(_land_in_batches(lake, objects, pending, runs, ReadOptions()))


def load_landed(lake: Lake, service: str) -> None:
    """Merge all pending loads from the landing area into the object tables."""
    failures = {}
    _merge_landed(Ledger(lake, service), failures)
    _raise_first_failure(failures)


def sync_pending_pages(
    lake: Lake,
    objects: Sequence[SourceObject],
    pending: DataFrame,
    runs: DataFrame | None,
    reading: ReadOptions,
) -> None:
    """Finish any loads left by an earlier sync, then land and load the pending pages in batches.

    A failure marks the affected runs as FAILED in the ledger. If writing to one object's table
    fails, the error is raised only after all other objects are loaded.
    """
    ledger = Ledger(lake, get_common_service(objects))
    failures = {}
    if lake.exists(ledger.page_table):
        _merge_landed(ledger, failures)
    with scratch_scope():
        for _ in _land_in_batches(lake, objects, pending, runs, reading):
            _merge_landed(ledger, failures)
    _raise_first_failure(failures)


def sync_pages(
    lake: Lake,
    objects: Sequence[SourceObject],
    pages: DataFrame,
    runs: DataFrame | None = None,
    reading: ReadOptions = ReadOptions(),
) -> None:
    """Run :func:`sync_pending_pages` on the objects' pages that are not yet in the ledger."""
    pending = Ledger(lake, get_common_service(objects)).unread(
        records.filter_pages_by_object(pages, objects)
    )
    sync_pending_pages(lake, objects, pending, runs, reading)
