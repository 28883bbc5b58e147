"""Curated views. Every join key includes the tenant, and unmatched lookups yield nulls."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.messages import message_kind
from weirhouse.model.chat import CHANNEL_KEY, CHAT_TABLES, MESSAGE_KEY, USER_KEY
from weirhouse.model.datasets import TENANT, Table
from weirhouse.model.objects import ACCOUNTS, COMPANIES, DEALS, OPPORTUNITIES, PIPELINES
from weirhouse.operators.joins import join_one_to_many, join_dimension
from weirhouse.sources.raw import Tables, open_tables


def deal_view(
    deals: DataFrame, companies: DataFrame, pipelines: DataFrame
) -> DataFrame:
    """Return exactly one row per deal, joined to its sales pipeline and company."""
    df = deals.selectExpr(
        "id AS deal_id",
        TENANT,
        "deal_name",
        "stage AS deal_stage",
        "amount AS deal_amount",
        "pipeline AS pipeline_id",
        "company_id",
        "updated_at AS deal_updated_at",
    )
    pipeline_dim = pipelines.selectExpr(
        TENANT,
        "id AS pipeline_id",
        "label AS pipeline_label",
        "active AS pipeline_active",
    )
    company_dim = companies.selectExpr(
        TENANT,
        *(f"{name} AS company_{name}" for name in ("id", "name", "industry", "domain")),
    )
    df = join_dimension(
        join_dimension(df, pipeline_dim, [TENANT, "pipeline_id"]),
        company_dim,
        [TENANT, "company_id"],
    )
    return df.select(
        *("deal_id", TENANT, "deal_name", "deal_stage", "deal_amount"),
        *pipeline_dim.columns[1:],
        *company_dim.columns[1:],
        "deal_updated_at",
    )


def client_view(
    opportunities: DataFrame,
    accounts: DataFrame,
    companies: DataFrame,
    deals: DataFrame,
) -> DataFrame:
    """Join each opportunity to its account and all deals of companies matching the account name."""
    df = opportunities.selectExpr(
        TENANT,
        "id AS salesforce_opportunity_id",
        "name AS opportunity_name",
        "stage_name AS salesforce_stage",
        "amount AS salesforce_amount",
        "probability AS salesforce_probability",
        "account_id AS salesforce_account_id",
    )
    account_dim = accounts.selectExpr(
        TENANT,
        "id AS salesforce_account_id",
        "name AS account_name",
        "industry AS account_industry",
        "lower(name) AS name_key",
    )
    companies_by_name = companies.selectExpr(
        TENANT, "lower(name) AS name_key", "id AS company_id"
    )
    crm_deals = deals.selectExpr(
        TENANT,
        "company_id",
        "id AS hubspot_deal_id",
        "deal_name AS hubspot_deal_name",
        "amount AS hubspot_amount",
        "stage AS hubspot_stage",
    )
    joined = join_dimension(df, account_dim, [TENANT, "salesforce_account_id"])
    joined = join_one_to_many(joined, companies_by_name, [TENANT, "name_key"])
    joined = join_one_to_many(joined, crm_deals, [TENANT, "company_id"])
    return joined.select(
        *df.columns[1:],
        "account_name",
        "account_industry",
        *crm_deals.columns[2:],
        TENANT,
    )


def with_user_name(df: DataFrame, users: DataFrame) -> DataFrame:
    return join_dimension(
        df, users.selectExpr(*USER_KEY, "real_name AS user_name"), USER_KEY
    )


def with_channel_name(df: DataFrame, channels: DataFrame) -> DataFrame:
    return join_dimension(
        df, channels.selectExpr(*CHANNEL_KEY, "name AS channel_name"), CHANNEL_KEY
    )


def _collect_per_message(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Collect ``value_col`` into a sorted array per message.

    Duplicate values are pre-aggregated into counts and expanded only in the final aggregation.
    """
    value_counts = df.groupBy(*MESSAGE_KEY, value_col).agg(
        F.count("*").cast("int").alias("times")
    )
    values = F.flatten(F.collect_list(F.array_repeat(value_col, F.col("times"))))
    return value_counts.groupBy(*MESSAGE_KEY).agg(
        F.sort_array(values).alias(output_col)
    )


def timeline_view(
    messages: DataFrame,
    channels: DataFrame,
    users: DataFrame,
    files: DataFrame,
    reactions: DataFrame,
) -> DataFrame:
    """Return exactly one row per message, with its channel and user names, files and reactions.

    Rows are sorted by ``message_ts`` descending, compared as a string.
    """
    # These joins reuse the partitioning from deduplicating messages to their latest version.
    df = messages.join(
        _collect_per_message(files, "file_name", "attached_files"),
        list(MESSAGE_KEY),
        "left",
    ).join(
        _collect_per_message(reactions, "emoji", "reactions"), list(MESSAGE_KEY), "left"
    )
    return (
        with_user_name(with_channel_name(df, channels), users)
        .select(
            *(
                TENANT,
                "message_id",
                "channel_id",
                "channel_name",
                "user_id",
                "user_name",
            ),
            *("text", "message_ts", "thread_ts"),
            message_kind("thread_ts").alias("message_kind"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("attached_files", "reactions")
            ),
            *("source", "processing_date", "inserted_at"),
        )
        .orderBy(F.desc("message_ts"), TENANT, "channel_id")
    )


def publish_latest(tables: Tables, table: Table) -> DataFrame:
    """Register a table's current rows as the temp view ``v_<table>_latest``."""
    df = tables.latest(table).select(*table.columns)
    df.createOrReplaceTempView(table.view_name)
    return df


@dataclass(frozen=True)
class CuratedView:
    """A view definition. ``build`` takes the current rows of each table in ``sources``, in order."""

    name: str
    description: str
    sources: tuple[Table, ...]
    build: Callable[..., DataFrame]

    def publish(self, tables: Tables) -> DataFrame:
        """Register the temp view. Publish it again to pick up rows loaded afterwards."""
        df = self.build(*(tables.latest(table) for table in self.sources))
        df.createOrReplaceTempView(self.name)
        return tables.spark.table(self.name)


DEAL_VIEW = CuratedView(
    "v_hubspot_deal_pipeline",
    "Every CRM deal with its company and the label of its sales process.",
    (DEALS.table, COMPANIES.table, PIPELINES.table),
    deal_view,
)
CLIENT_VIEW = CuratedView(
    "v_client_360_deals",
    "Every opportunity with its account and the CRM deals of companies of the same name.",
    (OPPORTUNITIES.table, ACCOUNTS.table, COMPANIES.table, DEALS.table),
    client_view,
)
TIMELINE_VIEW = CuratedView(
    "v_slack_compliance_timeline",
    "Every chat message with its channel, sender, attached files and reactions, newest first.",
    CHAT_TABLES,
    timeline_view,
)
VIEWS = (DEAL_VIEW, CLIENT_VIEW, TIMELINE_VIEW)


def deal_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of every CRM deal with its company and sales pipeline."""
    return DEAL_VIEW.publish(open_tables(spark, data_dir))


def client_360_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that links each opportunity to the CRM deals of the same client.

    Clients are matched by name, ignoring case. The grain is one row per opportunity, company and
    deal, so amounts repeat; ``client_360_account_totals`` sums them without double counting.
    """
    return CLIENT_VIEW.publish(open_tables(spark, data_dir))


def compliance_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the audit view of chat messages with channel and user names, files and reactions."""
    return TIMELINE_VIEW.publish(open_tables(spark, data_dir))
