"""Probabilistic record linkage between accounts and CRM companies.

Companies with identical match attributes are grouped, and accounts are scored against the groups.
A company belongs to up to three groups: by name, by domain and by both. A pair takes its score from
the group that matches the account on the most fields. Every pair sharing a name or domain is
therefore scored and counted in the model fit, without a join explosion on frequent names.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.text import folded, non_empty, web_domain
from weirhouse.model.datasets import TENANT, Table, string_columns
from weirhouse.model.logs import CLIENT_REVIEWS
from weirhouse.model.objects import ACCOUNTS, BULK_CONTACTS, COMPANIES
from weirhouse.operators.joins import semi_join, join_dimension
from weirhouse.operators.latest import latest
from weirhouse.operators.linkage import fit_linkage
from weirhouse.operators.shape import only, union_all
from weirhouse.operators.similar import find_similar_texts
from weirhouse.plans.clients.matching import (
    MAX_EDIT_DISTANCE,
    MIN_FUZZY_LENGTH,
    account_domains,
)
from weirhouse.session import materialize, run_concurrently
from weirhouse.sources.raw import RawLogs, open_tables
from weirhouse.storage.lake import Lake

logger = logging.getLogger(__name__)

MAX_LISTED = 100
"""Maximum size of a company group that is expanded into individual pairs."""

GROUP_MEMBERS = Table(
    "client_match_groups",
    string_columns(TENANT, "group_id", "company_id"),
    ("group_id", "company_id"),
)

# Initial m-probabilities for the fit: the probability of each agreement level given a true match.
_INITIAL_MATCH_PROBABILITIES = {
    "name_evidence": {"same": 0.7, "near": 0.1, "common": 0.1, "different": 0.1},
    "domain_evidence": {"same": 0.9, "different": 0.1},
    "industry_evidence": {"same": 0.9, "different": 0.1},
}

_ACCOUNT_KEY = [TENANT, "account_id"]
_PAIR_KEY = [*_ACCOUNT_KEY, "company_id"]
_ATTRIBUTES_SQL = (
    "struct(text IS NOT NULL AS has_name, {} AS has_domain, industry) AS {}"
)
# Agreement level of a field that does not match between an account ('ours') and a company ('theirs').
_DISAGREEMENT_SQL = "if(ours.has_{0} AND theirs.has_{0}, 'different', NULL)"


def _build_match_profiles(
    df: DataFrame, side: str, *extra_columns: Column
) -> DataFrame:
    return df.select(
        TENANT,
        F.col("id").alias(f"{side}_id"),
        F.col("name").alias(f"{side}_name"),
        non_empty(folded("name")).alias("text"),
        non_empty(folded("industry")).alias("industry"),
        *extra_columns,
    )


def _expand_wildcards(df: DataFrame, *names: str) -> DataFrame:
    """Explode each named column into its non-null value and the wildcard '', in all combinations."""
    for name in names:
        df = df.withColumn(name, F.explode(F.array_compact(F.array(name, F.lit("")))))
    return df


def _group_id(text: str = "text", domain: str = "domain") -> Column:
    return F.expr(
        f"sha2(to_json(struct({TENANT}, {text} AS text, {domain} AS domain, theirs)), 224)"
    )


def _group_memberships(companies: DataFrame) -> DataFrame:
    """Return one row per company and group; ``shares`` counts the group's non-wildcard keys."""
    memberships = _expand_wildcards(companies, "text", "domain").filter(
        "text != '' OR domain != ''"
    )
    shared_key_count = F.expr("int(text != '') + int(domain != '')")
    return memberships.withColumns(
        {"group_id": _group_id(), "shares": shared_key_count}
    )


def _find_similar_names(accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """Find inexact name matches within edit distance 2, or 1 if either name is short.

    The longer name must have more than two characters.
    """
    length = F.length("text")
    sides = accounts, companies
    long_names = (df.filter(length >= MIN_FUZZY_LENGTH) for df in sides)
    short_names = (df.filter(length <= MIN_FUZZY_LENGTH) for df in sides)
    similar = find_similar_texts(*long_names, [TENANT], MAX_EDIT_DISTANCE).union(
        find_similar_texts(*short_names, [TENANT], 1)
    )
    return similar.filter(
        "distance > 0 AND greatest(len(left_text), len(right_text)) > 2"
    ).distinct()


def _generate_candidates(
    accounts: DataFrame, domains: DataFrame, companies: DataFrame, members: DataFrame
) -> DataFrame:
    """Pair each account with the company groups that match on exact name, fuzzy name or domain."""
    similar_names = _find_similar_names(accounts, companies).withColumnRenamed(
        "right_text", "text"
    )
    fuzzy_matches = accounts.withColumnRenamed("text", "left_text").join(
        similar_names, [TENANT, "left_text"]
    )
    names = union_all([_expand_wildcards(accounts, "text"), fuzzy_matches]).select(
        *_ACCOUNT_KEY, "text"
    )
    blocking_keys = names.join(
        domains.union(accounts.select(*_ACCOUNT_KEY, F.lit(""))), _ACCOUNT_KEY
    )
    groups = members.groupBy(TENANT, "text", "domain", "theirs", "shares", "group_id")
    return blocking_keys.join(
        groups.agg(F.count("*").alias("size")), [TENANT, "text", "domain"]
    )


def _with_evidence(
    candidates: DataFrame, accounts: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add each field's agreement level and the number of ``pairs`` each candidate represents.

    A level is null if either side lacks the value. A match on a name shared by several accounts
    or several companies is weaker evidence, so it has its own level.
    """
    parent_group_ids = F.explode(
        F.array(_group_id(text="''"), _group_id(domain="''"))
    ).alias("group_id")
    overlap_counts = (
        candidates.filter("shares = 2")
        .select(*_ACCOUNT_KEY, parent_group_ids, "size")
        .groupBy(*_ACCOUNT_KEY, "group_id")
        .agg(F.sum("size").alias("spoken_for"))
    )
    names = (
        union_all([accounts, companies])
        .groupBy(TENANT, "text")
        .agg(F.expr("greatest(count(account_id), count(company_id)) > 1 AS is_common"))
    )
    account_profiles = join_dimension(
        accounts, names, [TENANT, "text"]
    ).withColumnRenamed("text", "our_text")
    joined = join_dimension(
        join_dimension(candidates, overlap_counts, [*_ACCOUNT_KEY, "group_id"]),
        account_profiles,
        _ACCOUNT_KEY,
    )
    return joined.selectExpr(
        *(*_ACCOUNT_KEY, "account_name", "group_id", "size", "shares"),
        f"""CASE WHEN text = '' THEN {_DISAGREEMENT_SQL.format("name")}
                 WHEN is_common THEN 'common'
                 ELSE if(text = our_text, 'same', 'near') END AS name_evidence""",
        f"if(domain = '', {_DISAGREEMENT_SQL.format('domain')}, 'same') AS domain_evidence",
        """CASE WHEN ours.industry = theirs.industry THEN 'same'
                WHEN ours.industry != theirs.industry THEN 'different' END AS industry_evidence""",
        "size - coalesce(spoken_for, 0) AS pairs",
    ).filter("pairs > 0")


def _count_non_candidate_pairs(
    accounts: DataFrame, companies: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Count same-tenant pairs sharing neither name nor domain, by evidence, without enumerating them.

    Pairs are counted at three nested levels: all, both industries known, and same industry. Each
    level's count is then subtracted from the enclosing level to avoid double counting.
    """

    def count_by_level(df: DataFrame, side: str) -> DataFrame:
        levels = "stack(3, 0, '', 1, nvl2(industry, '', NULL), 2, industry) AS (level, shared)"
        stacked = df.selectExpr(
            TENANT, f"struct({side}.has_name, {side}.has_domain) AS {side}", levels
        )
        return stacked.groupBy(TENANT, "level", "shared", side).agg(
            F.count("*").alias(f"n_{side}")
        )

    all_pair_counts = (
        count_by_level(accounts, "ours")
        .join(count_by_level(companies, "theirs"), [TENANT, "level", "shared"])
        .selectExpr("*", "double(n_ours) * n_theirs AS n")
        .selectExpr(
            *(
                f"{_DISAGREEMENT_SQL.format(field)} AS {field}_evidence"
                for field in ("name", "domain")
            ),
            """stack(2, get(array(NULL, 'different', 'same'), level), n,
                        get(array(NULL, 'different'), level - 1), -n * sign(level))
               AS (industry_evidence, pairs)""",
        )
    )
    negated_candidate_counts = comparisons.selectExpr(
        *(
            f"if({field}_evidence IS NULL, NULL, 'different')"
            for field in ("name", "domain")
        ),
        "industry_evidence",
        "-pairs",
    )
    return all_pair_counts.union(negated_candidate_counts)


def expand_pair_scores(group_scores: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group scores into pair scores, keeping the most specific group for each pair."""
    return latest(
        group_scores.join(members, [TENANT, "group_id"]), _PAIR_KEY, ["shares"]
    )


def score_matches(
    accounts: DataFrame,
    contacts: DataFrame,
    companies: DataFrame,
    max_listed: int = MAX_LISTED,
) -> tuple[DataFrame, DataFrame]:
    """Return the scores, flagging each account's best match, and the members of unexpanded groups."""
    company_profiles = _build_match_profiles(
        companies, "company", web_domain("domain").alias("domain")
    )
    inputs = [
        _build_match_profiles(accounts, "account"),
        account_domains(accounts, contacts).selectExpr(
            TENANT, "id AS account_id", "domain"
        ),
        company_profiles.selectExpr(
            "*", _ATTRIBUTES_SQL.format("domain IS NOT NULL", "theirs")
        ),
    ]
    spark = accounts.sparkSession
    accounts, domains, companies = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )
    domain_counts = domains.groupBy(*_ACCOUNT_KEY).agg(F.count("*").alias("domains"))
    accounts = join_dimension(accounts, domain_counts, _ACCOUNT_KEY)
    accounts = accounts.selectExpr(
        "*", _ATTRIBUTES_SQL.format("domains IS NOT NULL", "ours")
    )

    members = _group_memberships(companies)
    candidates = materialize(
        _generate_candidates(accounts, domains, companies, members)
    )
    comparisons = materialize(_with_evidence(candidates, accounts, companies))
    all_pair_counts = union_all(
        [comparisons, _count_non_candidate_pairs(accounts, companies, comparisons)]
    )
    model = fit_linkage(
        all_pair_counts,
        _INITIAL_MATCH_PROBABILITIES,
        expected_matches=comparisons.count() / 2,
    )
    group_scores = comparisons.withColumn("match_probability", model.probability())
    should_expand = comparisons.size <= max_listed

    members = members.select(TENANT, "group_id", "company_id", "company_name")
    pair_scores = expand_pair_scores(
        group_scores.filter(should_expand), members
    ).withColumn("pairs", F.lit(1))
    all_scores = materialize(
        union_all([pair_scores.drop("group_id"), group_scores.filter(~should_expand)])
    )
    sort_key = F.struct(
        -F.col("match_probability"), -F.col("shares"), "group_id", "company_id"
    )
    best_matches = all_scores.groupBy(*_ACCOUNT_KEY).agg(F.min(sort_key).alias("best"))
    scores = join_dimension(all_scores, best_matches, _ACCOUNT_KEY).select(
        *(
            *_PAIR_KEY,
            "account_name",
            "company_name",
            *_INITIAL_MATCH_PROBABILITIES,
            "match_probability",
        ),
        (sort_key == F.col("best")).alias("is_best"),
        *("group_id", "shares", "pairs"),
    )
    return scores, semi_join(members, all_scores, ["group_id"])


def review_agreement(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count manually reviewed pairs and how many the model links, by latest conclusive ``verdict``."""
    conclusive_reviews = only(
        reviews, "verdict", ["same", "different"]
    ).withColumnRenamed("org_id", TENANT)
    labeled_pairs = latest(conclusive_reviews, _PAIR_KEY, ["review_id"]).join(
        scores, _PAIR_KEY, "left"
    )
    linked_count = F.count_if(F.col("match_probability") > 0.5).alias("linked")
    return labeled_pairs.groupBy("verdict").agg(
        F.count("*").alias("reviewed"), linked_count
    )


def client_match_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    max_listed: int = MAX_LISTED,
) -> DataFrame:
    """Estimate match probabilities for account-company pairs from names, domains and industries.

    The model is unsupervised: agreement weights are learned from how agreement levels co-occur.
    Every pair sharing a name or domain is scored. A group of more than ``max_listed`` companies
    gets one row per account, with a ``group_id`` in place of a company; its members are stored in
    the lake. If manual reviews exist, the model's agreement with them is logged.
    """
    tables = open_tables(spark, data_dir)
    raw_logs = RawLogs(spark, data_dir)
    inputs = (tables.latest(obj.table) for obj in (ACCOUNTS, BULK_CONTACTS, COMPANIES))
    scores, members = score_matches(*inputs, max_listed)
    Lake(spark, lake_dir).rewrite(GROUP_MEMBERS, lambda _: members)
    if raw_logs.has(CLIENT_REVIEWS):
        for row in review_agreement(scores, raw_logs.read(CLIENT_REVIEWS)).collect():
            logger.info("of the pairs reviewed as %s, %d, the model links %d", *row)
    return scores
