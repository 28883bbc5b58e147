"""Resolve client identities by clustering accounts and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import folded, non_empty, web_domain
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import ACCOUNTS, BULK_CONTACTS, COMPANIES
from weirhouse.operators.graphs import connected_components
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.shape import union_all
from weirhouse.plans.clients.matching import account_domains
from weirhouse.session import materialize
from weirhouse.sources.raw import open_tables

_ACCOUNT, _COMPANY = "account:", "company:"


def _member_identifiers(df: DataFrame, prefix: str, **identifiers: Column) -> DataFrame:
    """Unpivot identifier columns into one row per member and identifier type."""
    member = F.concat(F.lit(prefix), "id").alias("member")
    wide_df = df.select(
        TENANT, member, *(value.alias(kind) for kind, value in identifiers.items())
    )
    return wide_df.unpivot([TENANT, "member"], list(identifiers), "kind", "value")


def build_identity_clusters(
    accounts: DataFrame, contacts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each account and company with its cluster ID (smallest member) and member counts."""
    name = non_empty(folded("name"))
    identifiers = materialize(
        union_all(
            [
                _member_identifiers(accounts, _ACCOUNT, name=name),
                _member_identifiers(
                    account_domains(accounts, contacts),
                    _ACCOUNT,
                    domain=F.col("domain"),
                ),
                _member_identifiers(
                    companies, _COMPANY, name=name, domain=web_domain("domain")
                ),
            ]
        )
    )
    is_company = F.col("member").startswith(_COMPANY)

    # Link members that share a value to one anchor, not pairwise, to keep the edge count linear.
    # Only companies can anchor a domain, so an email provider's domain does not link accounts.
    join_keys = [TENANT, "kind", "value"]
    anchors = (
        identifiers.filter((F.col("kind") == "name") | is_company)
        .groupBy(*join_keys)
        .agg(F.min("member").alias("other"))
    )
    edges = join_dimension(identifiers, anchors, join_keys, "inner").withColumnRenamed(
        "member", "node"
    )
    labels = connected_components(edges, [TENANT]).withColumnRenamed("node", "member")

    members = join_dimension(
        identifiers.filter("kind = 'name'"), labels, [TENANT, "member"]
    )
    members = materialize(
        members.selectExpr(TENANT, "member", "coalesce(component, member) AS component")
    )
    clusters = members.groupBy(TENANT, "component").agg(
        F.min("member").alias("cluster_id"),
        F.count_if(~is_company).alias("accounts"),
        F.count_if(is_company).alias("companies"),
    )
    return join_dimension(members, clusters, [TENANT, "component"]).drop("component")


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts and CRM companies that are transitively linked by shared names or domains.

    An account's domains come from its contacts' email addresses. Clusters never span tenants.
    """
    tables = open_tables(spark, data_dir)
    return build_identity_clusters(
        *(tables.latest(obj.table) for obj in (ACCOUNTS, BULK_CONTACTS, COMPANIES))
    )
