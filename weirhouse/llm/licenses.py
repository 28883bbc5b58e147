"""Detect license notices with prioritized regex rules, using only Spark SQL expressions.

Each document is tokenized once. A keyword prefilter selects the few candidate rules, and each
candidate is evaluated only on a short window around each occurrence of its anchor word. The cost
is therefore nearly independent of the number of rules and linear in the text length, regardless of
how many notices the text contains. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.license_rules import RULES, WORDS_AFTER, WORDS_BEFORE, Rule
from weirhouse.llm.tables import id_column, sanitize_text

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for each document.

    Words are case-insensitive runs of digits, letters and non-ASCII characters. ``matches`` lists
    every rule match with its ``rule`` index, ``label``, ``priority``, ``confidence``, zero-based
    word offsets ``start`` and ``stop`` (exclusive), and ``kept`` flag. A match is suppressed by an
    overlapping match of higher priority, or by an equal-priority match that contains it; for
    identical spans, the earlier rule breaks the tie. ``labels`` holds the sorted, distinct labels
    of the kept matches, and ``score`` is their maximum confidence, or 0 if there are none.

    Reads only ``doc_id`` and the full ``text``. Null or empty text has no words and no matches.
    Duplicate rows and null ids are passed through. Empty input returns no rows.
    """
    # Replace the Kelvin sign, the only non-ASCII character that lowercases to an ASCII letter.
    lowered = F.lower(F.replace(sanitize_text(), F.lit("K"), F.lit("�")))
    words = F.array_remove(F.split(lowered, _SEPARATOR_PATTERN), "")
    findings = F.filter(
        "matches", lambda match: match["kept"] & match["label"].isNotNull()
    )
    return (
        documents.select(id_column(), words.alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            _bind(_find_matches(F.col("words"), rules), _resolve_overlaps).alias(
                "matches"
            ),
        )
        .withColumns(
            {
                "labels": F.sort_array(F.array_distinct(findings["label"])),
                "score": F.coalesce(F.array_max(findings["confidence"]), F.lit(0.0)),
            }
        )
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return one array of matches per matching anchor occurrence, in text order."""
    keywords = sorted({"licence", *(word for rule in rules for word in rule.keywords)})
    doc_keywords = F.transform(
        F.array_intersect(words, F.expr(_sql_array(keywords))),
        lambda word: F.when(word == "licence", "license").otherwise(word),
    )

    def prefilter_rules(found_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"], lambda word: F.array_contains(found_keywords, word)
            )

        return F.filter(_rule_table(rules), has_all_keywords)

    def apply_rules(candidate_rules: Column) -> Column:
        def position_if_anchor(word: Column, pos: Column) -> Column:
            return F.when(
                F.exists(candidate_rules, lambda rule: rule["anchor"] == word), pos
            )

        positions = F.array_compact(F.transform(words, position_if_anchor))
        by_anchor = F.transform(
            positions, lambda pos: _find_matches_at_anchor(words, pos, candidate_rules)
        )
        return F.when(
            F.size(candidate_rules) > 0,
            F.filter(by_anchor, lambda arr: F.size(arr) > 0),
        )

    return F.coalesce(
        _bind(_bind(doc_keywords, prefilter_rules), apply_rules), F.array()
    )


def _find_matches_at_anchor(words: Column, anchor_pos: Column, rules: Column) -> Column:
    """Match the rules anchored at ``anchor_pos`` against a window marking that word with ``@``."""

    def mark_anchor(pos: Column) -> Column:
        return F.concat(F.when(pos == anchor_pos, "@").otherwise(""), F.get(words, pos))

    def to_match(rule: Column, text: Column) -> Column:
        start = anchor_pos + 1 - F.size(F.split(F.substring_index(text, "@", 1), " "))
        fields = [
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ]
        span = [
            start.alias("start"),
            (start + F.size(F.split(text, " "))).alias("stop"),
        ]
        return F.when(text.isNotNull(), F.struct(*fields, *span))

    def search_window(window: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            return _bind(
                F.regexp_substr(window, rule["regex"]),
                lambda text: to_match(rule, text),
            )

        anchored_rules = F.filter(
            rules, lambda rule: rule["anchor"] == F.get(words, anchor_pos)
        )
        return F.array_compact(F.transform(anchored_rules, match_rule))

    window_positions = F.sequence(anchor_pos - WORDS_BEFORE, anchor_pos + WORDS_AFTER)
    return _bind(
        F.concat_ws(" ", F.transform(window_positions, mark_anchor)), search_window
    )


def _resolve_overlaps(by_anchor: Column) -> Column:
    """Flatten the matches and add a ``kept`` flag. Only matches at nearby anchors can overlap."""
    max_distance = WORDS_BEFORE + WORDS_AFTER

    def flag_matches(matches: Column, anchor_idx: Column) -> Column:
        last_idx = F.least(anchor_idx + max_distance, F.size(by_anchor) - 1)
        nearby_indices = F.sequence(
            F.greatest(anchor_idx - max_distance, F.lit(0)), last_idx
        )

        def add_kept_flag(match: Column) -> Column:
            def has_suppressing_match(idx: Column) -> Column:
                return F.exists(
                    F.get(by_anchor, idx), lambda other: _suppresses(other, match)
                )

            return match.withField(
                "kept", ~F.exists(nearby_indices, has_suppressing_match)
            )

        return F.transform(matches, add_kept_flag)

    return F.flatten(F.transform(by_anchor, flag_matches))


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["stop"]) & (match["start"] < other["stop"])
    contains = (other["start"] <= match["start"]) & (match["stop"] <= other["stop"])
    is_longer = other["stop"] - other["start"] > match["stop"] - match["start"]
    wins_tie = contains & (is_longer | (other["rule"] < match["rule"]))
    priority_diff = other["priority"] - match["priority"]
    return overlaps & ((priority_diff > 0) | (priority_diff == 0) & wins_tie)


def _rule_table(rules: Sequence[Rule]) -> Column:
    """Build a literal array of rule structs, with each regex constrained to word boundaries."""
    rows = (
        f"named_struct('rule', {rule_idx}, 'label', {_sql_string(rule.label)}, "
        f"'priority', {rule.priority}, 'confidence', {rule.confidence}D, "
        f"'anchor', {_sql_string(rule.anchor)}, 'keywords', {_sql_array(rule.keywords)}, "
        f"'regex', {_sql_string(f'(?<![^ ])(?:{rule.regex})(?![^ ])')})"
        for rule_idx, rule in enumerate(rules)
    )
    return F.expr(f"array({', '.join(rows)})")


def _sql_array(words: Sequence[str]) -> str:
    return f"array({', '.join(map(_sql_string, words))})"


def _sql_string(text: str | None) -> str:
    if text is None:
        return "string(NULL)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
