"""Tests for license detection, using synthetic license notices."""

from __future__ import annotations

import re

import pytest

from tests.compare import (
    assert_tables_equal,
    get_query_plan,
    collect_sorted_rows,
    run_statement,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from weirhouse.llm.license_rules import RULES, Rule
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.queries import license_report

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-or-later": [
        "apache-2",
        "gpl-2-or-later",
    ],
    "GNU Lesser General Public Licence, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License as published by the Free Software Foundation, "
    "either version 3 of the License, or (at your option) any later version": [
        "agpl-3-or-later"
    ],
    "See the GNU General Public License.": ["gpl"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Er kam mit dem Zug; the permit license lapsed; submit licensed work": [],
}


def make_matching_phrase(rule: Rule) -> str:
    """Build a phrase matching the rule by taking each first alternative and omitting optional parts."""
    text = (
        re.sub(r"\(\?!.*", "", rule.regex)
        .replace("[^ ]+", "word")
        .replace(".*", "word")
    )
    text = re.sub(r"\[(.)[^]]*]", r"\1", text)
    num_replacements = 1
    while num_replacements:
        text, num_replacements = re.subn(
            r"\(([^()|]*)[^()]*\)([?*]|{0,\d}|({1,\d}))?",
            lambda match: "" if match[2] and not match[3] else match[1],
            text,
        )
    return re.sub(r".\?|@", "", text)


def test_detects_most_specific_license(spark):
    licenses_df = scan_licenses(make_documents_df(spark, enumerate(NOTICES)))
    assert collect_sorted_rows(licenses_df, "doc_id", "labels") == list(
        enumerate(NOTICES.values())
    )
    assert all(
        (score > 0) == bool(labels)
        for labels, score in collect_sorted_rows(licenses_df, "labels", "score")
    )


def test_every_rule_passes_keyword_prefilter_and_matches_within_window(spark):
    examples = [make_matching_phrase(rule) for rule in RULES]
    licenses_df = scan_licenses(
        make_documents_df(spark, enumerate(f"so: {text}; end" for text in examples))
    )
    assert len(RULES) >= 250
    for rule_idx, matches in collect_sorted_rows(licenses_df, "doc_id", "matches"):
        spans = [
            (match["start"], match["stop"])
            for match in matches
            if match["rule"] == rule_idx
        ]
        assert spans == [(1, 1 + len(examples[rule_idx].split()))], RULES[rule_idx]


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        Rule("first", 1, 0.5, "@a b"),
        Rule("same", 1, 0.5, "a @b"),
        Rule("beside", 1, 0.6, "b @c"),
        Rule("around", 1, 0.7, "@x a b"),
        Rule("urgent", 2, 0.4, "c @d"),
    ]
    licenses_df = scan_licenses(
        make_documents_df(spark, enumerate(["a b", "a b c", "x a b", "a b c d"])), rules
    )
    assert collect_sorted_rows(licenses_df, "doc_id", "labels", "score") == [
        (0, ["first"], 0.5),
        (1, ["beside", "first"], 0.6),
        (2, ["around"], 0.7),
        (3, ["first", "urgent"], 0.5),
    ]
    with pytest.raises(ValueError, match="anchor"):
        Rule("adrift", 1, 0.5, "a b")


def test_base_labels_match_reference_sql_and_are_always_retained(
    spark, sample_dir, tmp_path
):
    edge_case_notices = [
        "UNDER_the\nMIT...license",
        "cc by ncé cc by nc",
        "under the mİt license",
        "cc by",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *edge_case_notices,
        "cc by nc, apache license version 2. " * 3000,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (str(tmp_path), sample_dir):
        report = license_report(spark, data_dir).toArrow()
        expected = run_statement("base_license_phrases", data_dir)
        assert_tables_equal(report.drop_columns(["labels", "score"]), expected)
        for row in report.to_pylist():
            assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}


def test_handles_duplicates_null_ids_and_empty_input_without_python_udfs_or_shuffle(
    spark,
):
    docs_df = make_documents_df(spark, [(1, "GPLv3"), (1, "GPLv3"), (None, None)])
    assert collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "n_words", "labels"
    ) == [
        (None, 0, []),
        (1, 1, ["gpl-3"]),
        (1, 1, ["gpl-3"]),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    range_docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(scan_licenses(range_docs_df), "simple")
    )
