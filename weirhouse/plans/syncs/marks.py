"""CRM watermark jobs: list watermarks, plan incremental syncs and detect missed changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    format_iso_timestamp,
    micros_between,
    subtract_seconds,
)
from weirhouse.ingest import marks
from weirhouse.ingest.live import CHANNEL_WATERMARKS
from weirhouse.ingest.marks import WATERMARK_KEY, OVERLAP_SECONDS, REFRESH, RESET, SYNC
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import SYNC_REQUESTS, SYNC_RUNS
from weirhouse.model.objects import (
    CHAT,
    CRM,
    CRM_OBJECTS,
    INCREMENTAL_OBJECTS,
    get_object_names,
)
from weirhouse.operators.as_of import with_max_as_of
from weirhouse.operators.latest import first_per_key
from weirhouse.operators.ordered import (
    OrderedGroups,
    max_before,
    row_position,
    running_max,
    scan,
)
from weirhouse.operators.shape import only, union_all
from weirhouse.session import materialize
from weirhouse.settings import get_datetime_setting
from weirhouse.sources.raw import RawLogs, open_tables
from weirhouse.sources.records import (
    OBJECT_RECORD_KEY,
    RUN_KEY,
    is_valid,
    parse_typed_rows,
)
from weirhouse.storage.lake import Lake

# Tracks what has been fetched into the logs. Syncs start from separate watermarks, which track
# what has been loaded.
FETCHED_WATERMARKS = replace(marks.WATERMARKS, name="hubspot_fetched_marks")


def _completed_run_watermarks(raw: RawLogs) -> DataFrame:
    update_times = parse_typed_rows(raw.pages(CRM), CRM_OBJECTS, ["updated_at"])
    return marks.compute_run_watermarks(update_times, "updated_at", raw.read(SYNC_RUNS))


def crm_sync_marks(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store and return the watermark for each tenant and CRM object.

    A watermark is the latest modification time read by a run that completed after the last reset.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    marks.reset_watermarks(lake, raw.read(SYNC_REQUESTS), FETCHED_WATERMARKS)
    marks.advance_watermarks(lake, _completed_run_watermarks(raw), FETCHED_WATERMARKS)
    return marks.get_current_watermarks(lake, FETCHED_WATERMARKS).select(
        F.lit(CRM).alias("service"),
        *WATERMARK_KEY,
        F.col("mark").alias("high_water_mark"),
        format_iso_timestamp("mark").alias("high_water_text"),
    )


def stored_marks(
    spark: SparkSession, data_dir: str, *, tenant: str | None = None
) -> DataFrame:
    """List the stored watermarks that the next CRM sync and chat catch-up will start from."""
    lake = Lake(spark, data_dir)
    object_watermarks = marks.get_current_watermarks(lake).selectExpr(
        f"'{CRM}' AS service", "org_id", "object_name AS subject", "mark"
    )
    channel_watermarks = lake.latest(CHANNEL_WATERMARKS).selectExpr(
        f"'{CHAT}'", TENANT, "channel_id", "timestamp_seconds(mark)"
    )
    return only(object_watermarks.union(channel_watermarks), "org_id", tenant)


def plan_requests(
    requests: DataFrame, run_watermarks: DataFrame, overlap_seconds: int
) -> DataFrame:
    """Determine each sync request's mode and cutoff from the watermarks of completed runs."""
    # Break timestamp ties in this order: run completions, resets, sync requests.
    events = [
        run_watermarks.selectExpr(
            *WATERMARK_KEY, "ended_at AS at", "0 AS step", "run_id AS id", "mark"
        ),
        only(requests, "action", [RESET, SYNC, REFRESH]).selectExpr(
            *WATERMARK_KEY,
            "requested_at AS at",
            f"if(action = '{RESET}', 1, 2) AS step",
            "request_id AS id",
            "action",
        ),
    ]
    timeline = materialize(union_all(events))
    groups = OrderedGroups(timeline, WATERMARK_KEY, ["at", "step", "id"])
    timeline = groups.scan(
        timeline, reset_at=running_max(F.expr("if(step = 1, at, NULL)"))
    )
    # Compare reset_at first so that a reset supersedes all earlier watermarks.
    timeline = groups.scan(timeline, state=running_max(F.struct("reset_at", "mark")))

    cutoff = marks.incremental_cutoff(
        "state.mark", F.col("action") == REFRESH, overlap_seconds
    )
    is_known_object = F.col("object_name").isin(get_object_names(CRM_OBJECTS))
    return (
        timeline.filter("step = 2")
        .withColumn("since", cutoff)
        .withColumn(
            "mode",
            F.when(is_known_object, marks.sync_mode("since")).otherwise("refused"),
        )
        .selectExpr("id AS request_id", *WATERMARK_KEY, "mode", "since")
    )


def crm_sync_plan(
    spark: SparkSession, data_dir: str, *, overlap_seconds: int = OVERLAP_SECONDS
) -> DataFrame:
    """Choose 'full' or 'incremental' for each sync request from the watermarks at request time.

    Requests for unknown CRM objects are marked 'refused'.
    """
    raw = RawLogs(spark, data_dir)
    return plan_requests(
        raw.read(SYNC_REQUESTS), _completed_run_watermarks(raw), overlap_seconds
    )


def crm_modified_since(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime | None = None,
    overlap_seconds: int = OVERLAP_SECONDS,
) -> DataFrame:
    """Extract current CRM records modified since the watermark minus the overlap, oldest first."""
    mark = mark or get_datetime_setting(spark, "mark")
    current = open_tables(spark, data_dir).records(INCREMENTAL_OBJECTS, ["updated_at"])
    modified = current.filter(
        F.col("updated_at")
        >= subtract_seconds(timestamp_literal(mark), overlap_seconds)
    )
    modified = materialize(modified.select(*OBJECT_RECORD_KEY, "updated_at"))
    return scan(
        modified, ["object_name", TENANT], ["updated_at", "id"], position=row_position()
    )


def _running_top_two_watermarks(run_watermarks: DataFrame) -> DataFrame:
    """Return the highest watermark, its run id and the second highest as of each run's end."""
    groups = OrderedGroups(run_watermarks, WATERMARK_KEY, ["ended_at", "run_id"])
    current_run = F.struct("mark", "run_id")
    ranked = groups.scan(run_watermarks, ahead=max_before(current_run))
    second_candidate = F.when(F.col("ahead").isNotNull(), F.least("mark", "ahead.mark"))
    ranked = groups.scan(ranked, second=running_max(second_candidate))
    top_two = F.struct(F.greatest(current_run, "ahead").alias("first"), "second")
    return ranked.select(
        *WATERMARK_KEY, F.col("ended_at").alias("fetched_at"), top_two.alias("leaders")
    )


def find_missed_changes(
    pages: DataFrame, runs: DataFrame, overlap_seconds: int
) -> DataFrame:
    """Find late-arriving record versions.

    A version is late if, when first fetched, it was older than the other runs' watermark minus
    the overlap.
    """
    rows = parse_typed_rows(pages, INCREMENTAL_OBJECTS, ["updated_at"]).filter(
        "updated_at IS NOT NULL"
    )
    rows = materialize(
        rows.select(
            *RUN_KEY, TENANT, "id", "updated_at", "page_id", "position", "fetched_at"
        )
    )
    run_watermarks = materialize(marks.compute_run_watermarks(rows, "updated_at", runs))
    versions = first_per_key(
        rows.filter(is_valid()), [*OBJECT_RECORD_KEY, "updated_at"], ["page_id"]
    )
    versions = versions.withColumn("place", F.struct("page_id", "position"))
    with_watermarks = with_max_as_of(
        versions,
        _running_top_two_watermarks(run_watermarks),
        WATERMARK_KEY,
        "fetched_at",
        "place",
        "leaders",
    )
    watermark = F.expr(
        "if(leaders.first.run_id = run_id, leaders.second, leaders.first.mark)"
    )
    seconds_behind = micros_between("updated_at", "mark") / MICROS_PER_SECOND
    return (
        with_watermarks.select(
            *OBJECT_RECORD_KEY,
            "updated_at",
            "page_id",
            "run_id",
            watermark.alias("mark"),
        )
        .filter(F.col("updated_at") < subtract_seconds("mark", overlap_seconds))
        .withColumn("seconds_behind", seconds_behind)
    )


def crm_missed_changes(
    spark: SparkSession, data_dir: str, *, overlap_seconds: int = OVERLAP_SECONDS
) -> DataFrame:
    """Find late-arriving changes outside the overlap window, which incremental syncs would miss.

    ``seconds_behind`` is the minimum overlap that would have captured each change.
    """
    raw = RawLogs(spark, data_dir)
    return find_missed_changes(raw.pages(CRM), raw.read(SYNC_RUNS), overlap_seconds)
