"""Rule-based matching of accounts to CRM companies, and of people across the two source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import email_domain, folded, web_domain
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import (
    ACCOUNTS,
    BULK_CONTACTS,
    COMPANIES,
    CRM_CONTACTS,
    LEADS,
)
from weirhouse.operators.joins import join_one_to_many, join_dimension
from weirhouse.operators.shape import union_all
from weirhouse.operators.similar import find_similar_texts
from weirhouse.session import materialize
from weirhouse.sources.raw import open_tables
from weirhouse.sources.records import is_object

MAX_EDIT_DISTANCE = 2
# Nearly all shorter names are within two edits of each other.
MIN_FUZZY_LENGTH = 5


def _prepare_client_names(accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Union account and company IDs and names, materialized for reuse by later steps."""
    inputs = (("account", accounts), ("company", companies))
    return materialize(
        union_all(
            df.selectExpr(TENANT, f"id AS {side}_id", "name", "lower(name) AS name_key")
            for side, df in inputs
        )
    )


def name_match_report(accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the name match status of each account.

    Records with the same name are counted rather than paired, so common names cause no fan-out.
    """
    clients = _prepare_client_names(accounts, companies)
    name_counts = clients.groupBy(TENANT, "name_key").agg(
        F.count("company_id").alias("companies"),
        F.count("account_id").alias("accounts"),
        F.min("company_id").alias("match_id"),
    )
    matched = join_dimension(
        clients.filter("account_id IS NOT NULL"), name_counts, [TENANT, "name_key"]
    )
    return matched.fillna(0).selectExpr(
        *(TENANT, "account_id", "name AS account_name", "companies", "accounts"),
        """CASE WHEN name IS NULL THEN 'no_name'
                WHEN companies = 0 THEN 'unmatched'
                WHEN companies = 1 AND accounts = 1 THEN 'unique'
                ELSE 'ambiguous' END AS match_status""",
        "if(match_status = 'unique', match_id, NULL) AS company_id",
    )


def account_name_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account has a unique, ambiguous or no name match in the client view."""
    tables = open_tables(spark, data_dir)
    return name_match_report(
        tables.latest(ACCOUNTS.table), tables.latest(COMPANIES.table)
    )


def account_domains(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one row per account and contact email ``domain``, with its contact count."""
    domains = (
        contacts.groupBy(
            TENANT,
            F.col("account_id").alias("id"),
            email_domain("email").alias("domain"),
        )
        .agg(F.count("*").alias("contacts"))
        .filter("domain IS NOT NULL")
    )
    return join_dimension(domains, accounts, [TENANT, "id"], "inner")


def domain_matches(
    accounts: DataFrame, contacts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return account-company pairs where a contact's email domain matches the company's domain."""
    company_domains = companies.select(
        TENANT,
        web_domain("domain").alias("domain"),
        F.col("id").alias("company_id"),
        F.col("name").alias("company_name"),
    )
    contact_domains = account_domains(accounts, contacts).select(
        TENANT, "domain", "id", "name", "contacts"
    )
    return join_one_to_many(
        contact_domains, company_domains, [TENANT, "domain"], "inner"
    ).selectExpr(
        *(TENANT, "id AS account_id", "company_id", "domain", "contacts"),
        "coalesce(lower(name) = lower(company_name), false) AS same_name",
    )


def client_match_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts to CRM companies by web domain, and flag pairs whose names also match."""
    tables = open_tables(spark, data_dir)
    return domain_matches(
        *(tables.latest(o.table) for o in (ACCOUNTS, BULK_CONTACTS, COMPANIES))
    )


def fuzzy_matches(
    accounts: DataFrame, companies: DataFrame, max_typos: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Pair accounts that have no exact name match with all companies within ``max_typos`` edits."""
    clients = _prepare_client_names(accounts, companies).withColumn(
        "text", folded("name")
    )
    clients = clients.filter(F.length("text") >= MIN_FUZZY_LENGTH)
    company_names = clients.filter("company_id IS NOT NULL")
    account_names = clients.filter("account_id IS NOT NULL")
    account_names = join_dimension(
        account_names,
        company_names.select(TENANT, "name_key").distinct(),
        [TENANT, "name_key"],
        "anti",
    )

    left = account_names.selectExpr(
        TENANT, "text AS left_text", "account_id", "name AS account_name"
    )
    right = company_names.selectExpr(
        TENANT, "text AS right_text", "company_id", "name AS company_name"
    )
    pairs = find_similar_texts(account_names, company_names, [TENANT], max_typos)
    for df, text_col in ((left, "left_text"), (right, "right_text")):
        pairs = join_one_to_many(pairs, df, [TENANT, text_col], "inner")
    return pairs.select(
        TENANT, "account_id", "company_id", "account_name", "company_name", "distance"
    )


def fuzzy_client_match(
    spark: SparkSession, data_dir: str, *, max_typos: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest companies for accounts that exact name matching misses due to whitespace or typos.

    Names are trimmed and lowercased before comparison. The search is exhaustive, so no qualifying
    pair is missed.
    """
    tables = open_tables(spark, data_dir)
    return fuzzy_matches(
        tables.latest(ACCOUNTS.table), tables.latest(COMPANIES.table), max_typos
    )


def people_by_email(bulk_people: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Return one row per tenant and email; ``bulk_people`` holds both contacts and leads."""
    crm_record = F.struct("updated_at", "id", "lifecycle_stage").alias("in_crm")
    people = union_all(
        [
            bulk_people.select(TENANT, "email", "object_name"),
            crm_contacts.select(TENANT, "email", crm_record),
        ]
    )
    return (
        people.filter(F.col("email").contains("@"))
        .groupBy(TENANT, folded("email").alias("email"))
        .agg(
            F.count_if(is_object(BULK_CONTACTS)).alias("bulk_contacts"),
            F.count_if(is_object(LEADS)).alias("bulk_leads"),
            F.count("in_crm").alias("crm_contacts"),
            F.expr("count(in_crm) > 0 AND count(object_name) > 0 AS in_both_systems"),
            F.max("in_crm")["lifecycle_stage"].alias("lifecycle_stage"),
        )
    )


def contact_cross_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match people across bulk contacts, bulk leads and CRM contacts by email address.

    Counts above one indicate duplicates. The lifecycle stage comes from the most recently updated
    CRM contact.
    """
    tables = open_tables(spark, data_dir)
    return people_by_email(
        tables.records([BULK_CONTACTS, LEADS], ["email"]),
        tables.latest(CRM_CONTACTS.table),
    )
