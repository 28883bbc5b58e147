"""CRM high watermarks, tracking the progress of completed runs per tenant and object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import ColumnOrName
from weirhouse.functions.times import subtract_seconds
from weirhouse.model.datasets import Table, string_columns
from weirhouse.model.objects import INCREMENTAL_OBJECTS, get_object_names
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.shape import only
from weirhouse.sources.records import RUN_KEY
from weirhouse.sources.runs import completed_runs
from weirhouse.storage.lake import Lake

# Lookback window before the watermark, so incremental syncs pick up late-committed changes.
OVERLAP_SECONDS = 60

FULL, INCREMENTAL = "full", "incremental"
# Actions an operator can request.
SYNC = "sync"
REFRESH = "full_refresh"
RESET = "reset_mark"
WATERMARK_KEY = ("org_id", "object_name")

# The watermark is part of the version, so no write can move it backwards. A reset writes a newer
# version with a null watermark.
WATERMARKS = Table(
    name="hubspot_marks",
    columns={
        **string_columns(*WATERMARK_KEY),
        "reset_at": "timestamp",
        "mark": "timestamp",
    },
    key=WATERMARK_KEY,
    version=("reset_at", "mark"),
)


def compute_run_watermarks(
    rows: DataFrame, updated_at_column: str, runs: DataFrame
) -> DataFrame:
    """Return the latest update time and the run's end time per completed run, tenant and object."""
    watermarks = rows.groupBy(*RUN_KEY).agg(F.max(updated_at_column).alias("mark"))
    return watermarks.filter("mark IS NOT NULL").join(completed_runs(runs), "run_id")


def incremental_cutoff(
    watermark: ColumnOrName, full_refresh: Column, overlap_seconds: int
) -> Column:
    """Return the incremental start time for a row's object, or null if it needs a full sync."""
    supports_incremental = F.col("object_name").isin(
        get_object_names(INCREMENTAL_OBJECTS)
    )
    return F.when(
        supports_incremental & ~full_refresh,
        subtract_seconds(watermark, overlap_seconds),
    )


def sync_mode(cutoff_column: str) -> Column:
    return F.when(F.col(cutoff_column).isNull(), FULL).otherwise(INCREMENTAL)


def get_current_watermarks(lake: Lake, table: Table = WATERMARKS) -> DataFrame:
    return lake.latest(table).filter("mark IS NOT NULL").select(*WATERMARK_KEY, "mark")


def reset_watermarks(
    lake: Lake, requests: DataFrame, table: Table = WATERMARKS
) -> None:
    """Clear the watermarks named in operators' reset ``requests``, as of the request time."""
    resets = only(requests, "action", RESET).groupBy(*WATERMARK_KEY)
    lake.insert_versions(table, resets.agg(F.max("requested_at").alias("reset_at")))


def advance_watermarks(
    lake: Lake, run_watermarks: DataFrame, table: Table = WATERMARKS
) -> None:
    """Advance to the :func:`compute_run_watermarks` of runs that ended after the last reset."""
    stored = lake.latest(table).selectExpr(
        *WATERMARK_KEY, "reset_at", "mark AS stored_mark"
    )
    updates = join_dimension(run_watermarks, stored, WATERMARK_KEY).filter(
        "(reset_at IS NULL OR ended_at > reset_at) AND (stored_mark IS NULL OR mark > stored_mark)"
    )
    lake.append(
        table,
        updates.groupBy(*WATERMARK_KEY, "reset_at").agg(F.max("mark").alias("mark")),
    )
