"""Streams over CRM pages: a resumable sync and incrementally updated revenue per company."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.ingest.ledger import Ledger
from weirhouse.ingest.objects import sync_pages
from weirhouse.model.datasets import TENANT, Table, string_columns
from weirhouse.model.logs import CRM_PAGES
from weirhouse.model.objects import (
    COMPANIES,
    CRM,
    CRM_OBJECTS,
    DEALS,
    LOST,
    RECORD_KEY,
    WON,
)
from weirhouse.model.runs import COMPLETED
from weirhouse.operators.joins import semi_join
from weirhouse.operators.latest import latest
from weirhouse.operators.shape import only
from weirhouse.session import cached, materialize, run_concurrently, scratch_scope
from weirhouse.sources.raw import RawLogs
from weirhouse.sources.records import RUN_KEY, get_valid_records
from weirhouse.storage.lake import Lake
from weirhouse.streaming.runner import Stream

_COMPANY_KEY = [TENANT, "company_id"]

# A company with no remaining deals gets a tombstone row (deals = 0), which readers filter out.
COMPANY_REVENUE = Table(
    name="hubspot_company_revenue",
    columns={
        **string_columns(*_COMPANY_KEY, "company_name"),
        "deals": "bigint",
        "won_deals": "bigint",
        "won_amount": "double",
        "open_amount": "double",
    },
    key=tuple(_COMPANY_KEY),
    version=("batch_id",),
    lineage={"batch_id": "bigint"},
    is_state=True,
)


def crm_sync_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Ingest CRM pages as they arrive, without rereading or double counting after a restart.

    A run's cursor, counts and latest update time are saved together once its pages are landed and
    loaded. Returns these checkpoints. If a page was fetched twice, only the last fetch is counted.
    """
    lake = Lake(spark, lake_dir)
    stream = Stream(
        lake,
        "crm_sync",
        [CRM_PAGES],
        lambda pages, _: sync_pages(lake, CRM_OBJECTS, pages),
    )
    stream.run(RawLogs(spark, data_dir), follow)
    checkpoints = Ledger(lake, CRM).runs().filter("pages > 0")
    return checkpoints.select(
        *RUN_KEY,
        *(
            "mode",
            "pages",
            "row_count",
            "dead_letters",
            "max_updated_at",
            "resume_cursor",
        ),
        (F.col("stage") == COMPLETED).alias("completed"),
    )


def revenue_by_company(deals: DataFrame) -> DataFrame:
    is_won = F.col("stage").eqNullSafe(WON)
    is_open = ~is_won & ~F.col("stage").eqNullSafe(LOST)
    return deals.groupBy(*_COMPANY_KEY).agg(
        F.count("*").alias("deals"),
        F.count_if(is_won).alias("won_deals"),
        F.sum(F.when(is_won, F.col("amount"))).alias("won_amount"),
        F.sum(F.when(is_open, F.col("amount"))).alias("open_amount"),
    )


def refresh_revenue(lake: Lake, pages: DataFrame, batch_id: int) -> None:
    """Upsert a batch's deals and companies, then recompute revenue for the affected companies.

    A company is affected if it is in the batch or has ever owned one of the batch's deals. This
    removes a reassigned deal from its previous company's total, even when the batch is replayed.
    """
    with scratch_scope(), cached(
        get_valid_records(pages, [DEALS, COMPANIES])
    ) as records:
        updates = {
            obj: only(records, "object_name", obj.name) for obj in (DEALS, COMPANIES)
        }

        def upsert(table: Table, df: DataFrame) -> DataFrame:
            lake.append(table, df)
            return lake.versions_near(table, records)

        deals, companies = run_concurrently(
            lake.spark, [partial(upsert, obj.table, df) for obj, df in updates.items()]
        )
        deal_company_keys = semi_join(deals, updates[DEALS], RECORD_KEY).select(
            *_COMPANY_KEY
        )
        affected_keys = materialize(
            deal_company_keys.union(updates[COMPANIES].select(*RECORD_KEY))
            .dropna()
            .distinct()
        )

        candidate_deals = deals.join(affected_keys, _COMPANY_KEY, "semi")
        latest_deals = latest(
            semi_join(deals, candidate_deals, RECORD_KEY),
            RECORD_KEY,
            DEALS.table.version,
        )
        affected_companies = companies.withColumnRenamed("id", "company_id").join(
            affected_keys, _COMPANY_KEY, "semi"
        )
        affected_companies = latest(
            affected_companies, _COMPANY_KEY, COMPANIES.table.version
        )
        company_names = affected_companies.selectExpr(
            *_COMPANY_KEY, "name AS company_name"
        )
        totals = affected_keys.join(
            revenue_by_company(latest_deals), _COMPANY_KEY, "left"
        ).fillna(0)
        revenue = totals.join(company_names, _COMPANY_KEY, "left").withColumn(
            "batch_id", F.lit(batch_id)
        )
        lake.append(COMPANY_REVENUE, revenue)


def stream_company_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Update each company's open and won deal revenue as pages arrive, in any order."""
    lake = Lake(spark, lake_dir)
    stream = Stream(
        lake, "company_revenue", [CRM_PAGES], partial(refresh_revenue, lake)
    )
    stream.run(RawLogs(spark, data_dir), follow)
    return (
        lake.latest(COMPANY_REVENUE)
        .filter("deals > 0")
        .select(*COMPANY_REVENUE.columns)
    )
