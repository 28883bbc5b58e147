"""Per-account aggregations of related records.

Accounts and their child records are grouped by account id instead of being joined. This avoids
fan-out between record types and lets Spark aggregate very large accounts in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import (
    ACCOUNTS,
    ASSETS,
    BULK_CONTACTS,
    CASES,
    COMPANIES,
    CONTRACTS,
    DEALS,
    OPPORTUNITIES,
    SourceObject,
)
from weirhouse.operators.joins import join_dimension
from weirhouse.sources.raw import open_tables
from weirhouse.sources.records import is_object


def _roll_up(
    records: DataFrame, parent: SourceObject, foreign_key: str, *metrics: Column
) -> DataFrame:
    """Return each ``parent`` record's name with ``metrics`` aggregated over its child records."""
    group_key = (
        F.when(is_object(parent), F.col("id"))
        .otherwise(F.col(foreign_key))
        .alias(foreign_key)
    )
    parent_struct = F.max(F.when(is_object(parent), F.struct("name"))).alias("owner")
    aggregated = (
        records.groupBy(TENANT, group_key)
        .agg(parent_struct, *metrics)
        .filter("owner IS NOT NULL")
    )
    return aggregated.select(TENANT, foreign_key, "owner.name", *aggregated.columns[3:])


def account_totals(bulk_records: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Join account opportunity totals to company deal totals on tenant and lowercased name."""
    accounts = _roll_up(
        bulk_records,
        ACCOUNTS,
        "account_id",
        F.count_if(is_object(OPPORTUNITIES)).alias("opportunities"),
        F.sum("amount").alias("opportunity_amount"),
        F.expr("sum(amount * probability / 100) AS weighted_amount"),
    )
    companies = _roll_up(
        crm_records,
        COMPANIES,
        "company_id",
        F.count_if(is_object(DEALS)).alias("deals"),
        F.sum("amount").alias("deal_amount"),
    )
    name_key = F.lower("name").alias("name_key")
    totals_by_name = companies.groupBy(TENANT, name_key).agg(
        F.count("*").alias("companies"),
        F.sum("deals").alias("deals"),
        F.sum("deal_amount").alias("deal_amount"),
    )
    joined = join_dimension(
        accounts.select("*", name_key), totals_by_name, [TENANT, "name_key"]
    )
    return joined.drop("name_key").withColumnRenamed("name", "account_name").fillna(0)


def client_360_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each account's opportunities and name-matched CRM deals without double counting."""
    tables = open_tables(spark, data_dir)
    return account_totals(
        tables.records(
            [ACCOUNTS, OPPORTUNITIES], ["name", "account_id", "amount", "probability"]
        ),
        tables.records([COMPANIES, DEALS], ["name", "company_id", "amount"]),
    )


def service_summary(records: DataFrame) -> DataFrame:
    """Aggregate contact, case, contract and asset records per account."""
    is_open_case = is_object(CASES) & ~F.col("status").eqNullSafe("Closed")
    return _roll_up(
        records,
        ACCOUNTS,
        "account_id",
        F.count_if(is_object(BULK_CONTACTS)).alias("contacts"),
        F.count_if(is_object(CASES)).alias("cases"),
        F.count_if(is_open_case).alias("open_cases"),
        F.count_if(is_object(CONTRACTS)).alias("contracts"),
        F.expr("coalesce(sum(contract_term_months), 0) AS contract_months"),
        F.min("start_date").alias("first_contract_start"),
        F.count_if(is_object(ASSETS)).alias("assets"),
        F.max("install_date").alias("last_install"),
    ).withColumnRenamed("name", "account_name")


def account_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's contacts, support cases, contracts and installed assets."""
    records = open_tables(spark, data_dir).records(
        [ACCOUNTS, BULK_CONTACTS, CASES, CONTRACTS, ASSETS],
        [
            "name",
            "account_id",
            "status",
            "contract_term_months",
            "start_date",
            "install_date",
        ],
    )
    return service_summary(records)
