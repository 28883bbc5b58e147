"""Sync all three services and run integrity checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import all_non_empty
from weirhouse.ingest import live
from weirhouse.ingest.backfill import backfill
from weirhouse.ingest.directory import sync_directory
from weirhouse.ingest.objects import sync_pages
from weirhouse.model.chat import MESSAGE_KEY, MESSAGES
from weirhouse.model.datasets import TENANT
from weirhouse.model.logs import CHAT_CHANNELS, CHAT_HISTORY, CHAT_USERS
from weirhouse.model.objects import DEALS, OBJECTS, OPPORTUNITIES
from weirhouse.operators.shape import union_all
from weirhouse.plans.views.curated import CLIENT_VIEW, DEAL_VIEW, TIMELINE_VIEW
from weirhouse.session import materialize, run_concurrently
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import OBJECT_RECORD_KEY, get_valid_records
from weirhouse.sources.webhooks import classified
from weirhouse.storage.lake import Lake


def sync_all(lake: Lake, raw: RawLogs) -> None:
    """Load all object and chat tables concurrently."""
    run_concurrently(
        lake.spark,
        [
            *(
                partial(sync_pages, lake, OBJECTS[service], raw.pages(service))
                for service in OBJECTS
            ),
            partial(
                sync_directory, lake, raw.read(CHAT_USERS), raw.read(CHAT_CHANNELS)
            ),
            partial(backfill, lake, raw.read(CHAT_HISTORY)),
            partial(live.load_or_divert, lake, classified(raw.webhooks())),
        ],
    )


def _count_by_check(df: DataFrame, count_col: str, **checks: Column) -> DataFrame:
    """Count the rows matching each check's condition per tenant, as column ``count_col``."""
    counts = df.groupBy(TENANT).agg(
        *(F.count_if(cond).alias(name) for name, cond in checks.items())
    )
    return counts.unpivot(TENANT, list(checks), "check_name", count_col)


def _expected_record_counts(raw: RawLogs) -> DataFrame:
    """Compute expected record counts from the distinct keys in the raw pages."""
    keys = union_all(
        get_valid_records(raw.pages(service), objects, fields=[])
        .select(*OBJECT_RECORD_KEY)
        .distinct()
        for service, objects in OBJECTS.items()
    )
    is_deal, is_opportunity = (
        F.col("object_name") == obj.name for obj in (DEALS, OPPORTUNITIES)
    )
    return _count_by_check(
        keys,
        "expected",
        table_rows=F.lit(True),
        deal_rows=is_deal,
        deals_joined=is_deal,
        opportunities_kept=is_opportunity,
        opportunities_joined=is_opportunity,
    )


def _expected_message_counts(raw: RawLogs) -> DataFrame:
    messages = raw.versions(MESSAGES).select(*MESSAGE_KEY).distinct()
    match_all = F.lit(True)
    return _count_by_check(
        messages, "expected", timeline_rows=match_all, messages_joined=match_all
    )


def _actual_table_counts(lake: Lake) -> DataFrame:
    service_dfs = run_concurrently(
        lake.spark, [partial(lake.records, objects) for objects in OBJECTS.values()]
    )
    records = union_all(df.select(TENANT) for df in service_dfs)
    return _count_by_check(records, "actual", table_rows=F.lit(True))


def _actual_deal_view_counts(lake: Lake) -> DataFrame:
    is_joined = F.expr("company_name IS NOT NULL AND pipeline_label IS NOT NULL")
    return _count_by_check(
        DEAL_VIEW.publish(lake), "actual", deal_rows=F.lit(True), deals_joined=is_joined
    )


def _actual_client_view_counts(lake: Lake) -> DataFrame:
    clients = CLIENT_VIEW.publish(lake)
    opportunities = clients.groupBy(TENANT, "salesforce_opportunity_id").agg(
        F.count("hubspot_deal_id").alias("deals")
    )
    match_all = F.lit(True)
    has_deal = F.col("deals") > 0
    return _count_by_check(
        opportunities,
        "actual",
        opportunities_kept=match_all,
        opportunities_joined=has_deal,
    )


def _actual_timeline_counts(lake: Lake) -> DataFrame:
    match_all = F.lit(True)
    has_names = all_non_empty("channel_name", "user_name")
    return _count_by_check(
        TIMELINE_VIEW.publish(lake),
        "actual",
        timeline_rows=match_all,
        messages_joined=has_names,
    )


def verify(lake: Lake, raw: RawLogs) -> DataFrame:
    """Reconcile the lake's row counts against its raw logs, per tenant and check.

    Opening tables and publishing views leaves most cores idle, so all counts run concurrently.
    """

    def materialize_counts(count_fn: Callable[[], DataFrame]) -> DataFrame:
        return materialize(count_fn())

    count_fns = [
        *(
            partial(fn, lake)
            for fn in (
                _actual_client_view_counts,
                _actual_timeline_counts,
                _actual_deal_view_counts,
                _actual_table_counts,
            )
        ),
        *(
            partial(fn, raw)
            for fn in (_expected_record_counts, _expected_message_counts)
        ),
    ]
    return (
        union_all(
            run_concurrently(
                lake.spark, [partial(materialize_counts, fn) for fn in count_fns]
            )
        )
        .fillna(0)
        .groupBy(TENANT, "check_name")
        .agg(F.sum("expected").alias("expected"), F.sum("actual").alias("actual"))
        .filter("expected > 0")
        .withColumn("passed", F.expr("expected = actual"))
    )


def sync_all_and_verify(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Sync all three services, publish the curated views and check their integrity per tenant.

    A failed '_rows' or '_kept' check means that the load dropped or duplicated rows. A failed
    '_joined' check means that source records reference records that the source never sent.
    """
    lake = Lake(spark, lake_dir)
    raw = RawLogs(spark, data_dir)
    sync_all(lake, raw)
    return verify(lake, raw)
