"""Tests for model scores and cardinality estimates on synthetic data with known ground truth."""

from __future__ import annotations

import string
from collections import Counter
from random import Random

import pytest

from tests.builders import make_crm_page, make_crm_result, make_df
from tests.compare import collect_sorted_rows
from weirhouse.operators.linkage import fit_linkage
from weirhouse.plans.clients import match_model
from weirhouse.plans.clients.match_model import expand_pair_scores, score_matches
from weirhouse.plans.quality.profiles import estimate_distinct_keys
from weirhouse.plans.sales.win_scores import MODEL_QUALITY, deal_win_scores

WIN_RATES = {"Banking": 0.8, "Retail": 0.3, "Energy": 0.5, None: 0.6}
ACCOUNTS_SCHEMA = "organisation_id string, id string, name string, industry string"
CONTACTS_SCHEMA = "organisation_id string, account_id string, email string"
COMPANIES_SCHEMA = f"{ACCOUNTS_SCHEMA}, domain string"


def roc_auc(predictions):
    positives, negatives = (
        [score for score, outcome in predictions if outcome is label]
        for label in (True, False)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


def make_deal_logs(make_logs, flip_held_out=False):
    """Write logs of deals whose win probability depends only on the company's industry.

    Return the log directory and a mapping of deal ID to industry.
    """
    rng, deals, industries = Random(6), [], {}
    for deal_id in range(2000):
        industry = industries[str(deal_id)] = rng.choice(list(WIN_RATES))
        won = (rng.random() < WIN_RATES[industry]) != (
            flip_held_out and deal_id % 5 == 0
        )
        noise = {
            "amount": rng.choice(["", "-5", "90", "1e300"]),
            "pipeline": str(deal_id % 7),
        }
        stage = "closedwon" if won else "closedlost"
        deals.append(
            make_crm_result(str(deal_id), stage=stage, company_id=industry, **noise)
        )
    companies = [
        make_crm_result(name, industry=name, employee_count="-2147483648")
        for name in WIN_RATES
    ]
    pages = [
        make_crm_page(1, deals),
        make_crm_page(2, companies, object_name="Companies"),
    ]
    return make_logs(crm_pages=pages).folder, industries


def test_win_scores_reach_near_optimal_holdout_auc_without_label_leakage(
    spark, lake, make_logs
):
    log_dir, industries = make_deal_logs(make_logs)
    scores_df = deal_win_scores(spark, log_dir, lake_dir=lake.root)
    held_out = collect_sorted_rows(
        scores_df.filter("split = 'test'"), "deal_id", "win_probability", "won"
    )
    model_auc = roc_auc([(score, won) for _, score, won in held_out])
    optimal_auc = roc_auc(
        [(WIN_RATES[industries[deal_id]], won) for deal_id, _, won in held_out]
    )
    assert model_auc >= optimal_auc - 0.02
    assert collect_sorted_rows(lake.latest(MODEL_QUALITY), "auc") == [
        (pytest.approx(model_auc, abs=1e-12),)
    ]

    flipped_df = deal_win_scores(
        spark, make_deal_logs(make_logs, flip_held_out=True)[0]
    )
    assert collect_sorted_rows(
        flipped_df, "deal_id", "win_probability"
    ) == collect_sorted_rows(scores_df, "deal_id", "win_probability")


def test_win_probability_defaults_to_half_for_single_class_training_data(
    spark, make_logs
):
    deals = [
        make_crm_result("1", stage="closedwon"),
        make_crm_result("5", stage="closedlost"),
        make_crm_result("6"),
    ]
    scores_df = deal_win_scores(
        spark, make_logs(crm_pages=[make_crm_page(1, deals)]).folder
    )
    assert collect_sorted_rows(scores_df, "split", "win_probability") == [
        ("open", 0.5),
        ("test", 0.5),
        ("train", 0.5),
    ]


def test_unsupervised_match_model_beats_name_matching_on_precision_and_recall(spark):
    rng = Random(8)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    def add_noise(value, alternative):
        return rng.choice([value] * 8 + [alternative, None])

    accounts, contacts, companies = [], [], []
    for client_id in map(str, range(400)):
        name = rng.choice(
            [f"{random_word()} Ltd"] * 5 + [f"Common {rng.randrange(20) * 111}"]
        )
        industry = rng.choice("ABCDEFGH")
        domain = f"{random_word()}.example"
        name_variant = rng.choice(
            [name] * 4 + [name.upper() + " ", name[1:], f"{random_word()} Group"]
        )
        accounts.append(("t", client_id, name, industry))
        contacts.append(("t", client_id, add_noise(f"a@{domain}", "a@mail.example")))
        companies.append(
            (
                "t",
                client_id,
                name_variant,
                add_noise(industry, "A"),
                add_noise(domain, random_word()),
            )
        )

    inputs = (
        (ACCOUNTS_SCHEMA, accounts),
        (CONTACTS_SCHEMA, contacts),
        (COMPANIES_SCHEMA, companies[:350]),
    )
    scored_df, _ = score_matches(*(make_df(spark, *args) for args in inputs))
    model_pairs = collect_sorted_rows(
        scored_df.filter("is_best AND match_probability > 0.5"),
        "account_id",
        "company_id",
    )
    baseline_pairs = [
        (a[1], c[1])
        for a in accounts
        for c in companies[:350]
        if a[2].lower() == c[2].lower()
    ]
    model_correct, baseline_correct = (
        sum(a == c for a, c in pairs) for pairs in (model_pairs, baseline_pairs)
    )
    assert (
        model_correct / len(model_pairs) > 0.95 > baseline_correct / len(baseline_pairs)
    )
    assert model_correct / 350 > 0.88 > baseline_correct / 350


def test_same_name_candidates_are_scored_as_a_group_and_best_match_is_selected(spark):
    ids = [f"{i:03d}" for i in range(300)]
    scored_df, members_df = score_matches(
        make_df(spark, ACCOUNTS_SCHEMA, [("t", n, "Same Name", "Retail") for n in ids]),
        make_df(spark, CONTACTS_SCHEMA, [("t", n, f"a@{n}.example") for n in ids]),
        make_df(
            spark,
            COMPANIES_SCHEMA,
            [("t", n, "Same Name", "Retail", f"{n}.example") for n in ids],
        ),
    )
    assert collect_sorted_rows(
        scored_df.groupBy("domain_evidence", "pairs").count()
    ) == [
        ("different", 299, 300),
        ("same", 1, 300),
    ]
    assert (
        expand_pair_scores(
            scored_df.drop("company_id", "company_name"), members_df
        ).count()
        == 300 * 300
    )
    assert collect_sorted_rows(
        scored_df.filter("is_best"), "account_id", "company_id"
    ) == [(n, n) for n in ids]


def test_linkage_fit_receives_every_pair_with_correct_comparison_levels(
    spark, monkeypatch
):
    pair_counts = Counter()

    def fit_linkage_spy(pairs, expected, expected_matches):
        for *levels, count in collect_sorted_rows(pairs, *expected, "pairs"):
            pair_counts[tuple(levels)] += count
        return fit_linkage(pairs, expected, expected_matches)

    monkeypatch.setattr(match_model, "fit_linkage", fit_linkage_spy)
    companies = [
        ("Qux", "A", None),
        ("Qux", "A", None),
        ("Other", None, "x.example"),
        (None, "B", "y"),
    ]
    score_matches(
        make_df(
            spark, ACCOUNTS_SCHEMA, [("t", "1", "Qix", "A"), ("t", "2", "Zed", None)]
        ),
        make_df(spark, CONTACTS_SCHEMA, [("t", "1", "a@x.example")]),
        make_df(
            spark,
            COMPANIES_SCHEMA,
            [("t", str(n), *fields) for n, fields in enumerate(companies)],
        ),
    )
    assert {levels: count for levels, count in pair_counts.items() if count} == {
        ("near", None, "same"): 2,
        ("different", "same", None): 1,
        (None, "different", "different"): 1,
        ("different", None, None): 3,
        (None, None, None): 1,
    }


def test_distinct_key_estimate_is_accurate_and_independent_of_duplicates_and_partitioning(
    spark,
):
    unique_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'once' AS table_name", "id AS key"
    )
    duplicated_df = spark.range(900_000, numPartitions=7).selectExpr(
        "'thrice'", "id * 7 % 300000"
    )
    (estimate,) = {
        count
        for (count,) in collect_sorted_rows(
            estimate_distinct_keys(unique_df.union(duplicated_df)), "approx_keys"
        )
    }
    assert estimate == pytest.approx(300_000, rel=0.03)
