"""Monitoring reports on the runs in a scheduler's run log or in a lake."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.documents import parse_json_object
from weirhouse.functions.text import null_to_empty
from weirhouse.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    subtract_seconds,
)
from weirhouse.model.chat import REALTIME
from weirhouse.model.objects import CHAT, CRM
from weirhouse.model.runs import COMPLETED, FAILED, LIVE_STATUSES, PENDING, RUNNING
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.ordered import compute_exact_medians, row_position, scan
from weirhouse.operators.shape import only
from weirhouse.plans.runs.logs import read_runs
from weirhouse.settings import get_datetime_setting
from weirhouse.sources.runs import run_tenant

HEARTBEAT_TIMEOUT_SECONDS = 30


def _duration_micros() -> Column:
    """Return the run duration, clamped to zero because worker clock skew can make it negative."""
    return F.greatest(micros_between("created_at", "updated_at"), F.lit(0))


def compute_run_statistics(runs: DataFrame) -> DataFrame:
    """Count runs and rows. The total is a global aggregate, so it exists even for an empty log."""
    metrics = F.count("*").alias("runs"), F.expr(
        "coalesce(sum(row_count), 0) AS rows_extracted"
    )
    total = runs.agg(
        F.lit("total").alias("dimension"), F.lit("all").alias("value"), *metrics
    )
    unpivoted = runs.unpivot("row_count", ["service", "status"], "dimension", "value")
    return total.union(unpivoted.groupBy("dimension", "value").agg(*metrics))


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and extracted rows overall, by service and by status."""
    return compute_run_statistics(read_runs(spark, data_dir))


def rank_runs_by_recency(runs: DataFrame) -> DataFrame:
    """Rank runs newest first within each service and add their duration, rounded to 0.01 s."""
    with_sort_keys = runs.withColumns(
        {"age": -F.unix_micros("created_at"), "tie": F.bitwise_not("run_id")}
    )
    seconds = F.round(_duration_micros(), -4) / MICROS_PER_SECOND
    return scan(
        with_sort_keys, ["service"], ["age", "tie"], position=row_position()
    ).select(
        *("run_id", "service", "object_name", "org_id", "status"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        *("retry_count", "error", "created_at"),
        seconds.alias("duration_seconds"),
        "position",
    )


def run_list(
    spark: SparkSession,
    data_dir: str,
    *,
    service: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """List each service's runs newest first, with durations; optionally filter by service or run."""
    runs = only(read_runs(spark, data_dir), "service", service)
    return only(rank_runs_by_recency(runs), "run_id", run_id)


def stream_owners(runs: DataFrame) -> DataFrame:
    """Return each tenant's latest real-time run that is neither completed nor cancelled."""
    stream_runs = runs.filter(
        (F.col("service") == CHAT) & (F.col("object_name") == REALTIME)
    )
    live_runs = only(stream_runs, "status", LIVE_STATUSES)
    latest_run = F.max(F.struct("created_at", "run_id", "status"))
    owners = live_runs.groupBy(run_tenant().alias("org_id")).agg(
        latest_run.alias("run"), F.count("*").alias("live_runs")
    )
    return owners.select(
        *("org_id", "run.run_id", "run.status", "run.created_at", "live_runs"),
        (F.col("run.status") == RUNNING).alias("ingesting"),
        (F.col("run.run_id") == live_runs.agg(latest_run["run_id"]).scalar()).alias(
            "newest_overall"
        ),
    )


def active_stream_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the run that owns each tenant's live chat stream, and whether it is ingesting."""
    return stream_owners(read_runs(spark, data_dir))


def find_orphaned_runs(
    runs: DataFrame, now: datetime, timeout_seconds: int
) -> DataFrame:
    """Find runs with no recent heartbeat. Pending runs get the same timeout to send their first."""
    cutoff = subtract_seconds(timestamp_literal(now), timeout_seconds)
    status = F.col("status")
    heartbeat_stale = F.col("heartbeat_at").isNull() | (F.col("heartbeat_at") < cutoff)
    heartbeat_expected = (status == RUNNING) | (
        (status == PENDING) & (F.col("created_at") < cutoff)
    )
    checkpoint = parse_json_object(
        "checkpoint", "resume_cursor string, since string, completed boolean"
    )
    return (
        runs.filter(heartbeat_stale & heartbeat_expected)
        .withColumns(
            {
                "org_id": run_tenant(),
                "saved": F.when(F.col("service") == CRM, checkpoint),
            }
        )
        .selectExpr(
            *("run_id", "service", "object_name", "org_id", "status", "owner"),
            f"""CASE WHEN control = 'cancel' THEN 'cancel'
                     WHEN control = 'pause' AND status = '{RUNNING}' THEN 'pause'
                     WHEN saved.completed THEN 'finalise'
                     ELSE 'resume' END AS action""",
            "saved.resume_cursor",
            "saved.since",
        )
    )


def crash_recovery_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    timeout_seconds: int = HEARTBEAT_TIMEOUT_SECONDS,
) -> DataFrame:
    """List the runs orphaned by crashed workers, with the recovery action for each.

    A cancel or pause requested before the crash is honoured. A run whose last page is already
    saved is finalised; any other resumes from its cursor with its original cutoff.
    """
    now = now or get_datetime_setting(
        spark, "now", default=datetime.now(UTC).isoformat()
    )
    return find_orphaned_runs(read_runs(spark, data_dir), now, timeout_seconds)


def compute_sync_health(runs: DataFrame) -> DataFrame:
    """Compute health metrics per service, tenant and object. The median duration is exact."""
    sync_key = ["service", "org_id", "object_name"]
    runs = runs.withColumns(
        {"org_id": run_tenant(), "object_name": null_to_empty("object_name")}
    )
    is_completed = F.col("status") == COMPLETED
    is_failed = F.col("status") == FAILED

    completed_runs = runs.filter(is_completed).withColumn("micros", _duration_micros())
    freshness = completed_runs.groupBy(*sync_key).agg(
        F.max("updated_at").alias("last_completed_at")
    )
    failed_since_success = is_failed & F.expr(
        "last_completed_at IS NULL OR updated_at > last_completed_at"
    )
    failure = F.when(is_failed, F.struct("updated_at", "run_id", "error"))
    totals = (
        join_dimension(runs, freshness, sync_key)
        .groupBy(*sync_key)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_completed).alias("completed_runs"),
            F.count_if(is_failed).alias("failed_runs"),
            F.sum("retry_count").alias("retries"),
            F.max("last_completed_at").alias("last_completed_at"),
            F.count_if(failed_since_success).alias("failures_since"),
            F.max(failure)["error"].alias("last_error"),
        )
    )
    median_durations = compute_exact_medians(
        completed_runs, sync_key, "micros", "run_id"
    ).select(*sync_key, (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"))
    return totals.join(median_durations, sync_key, "left")


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sync reliability, freshness and duration per service, tenant and object."""
    return compute_sync_health(read_runs(spark, data_dir))
