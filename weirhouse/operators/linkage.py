"""Unsupervised record linkage using the Fellegi-Sunter (1969) model, fitted by EM.

Each record pair has one agreement level per field, or null where a value is missing. The model
estimates the probability of each level among matches (m) and among non-matches (u).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weirhouse.functions.literals import typed_literal

LevelProbabilities = Mapping[str, Mapping[str, float]]
"""Probability or weight by field and agreement level, with the strongest level first."""

_ITERATIONS = 100


@dataclass(frozen=True)
class LinkageModel:
    """Prior log odds of a match, with additive match weights by field and agreement level."""

    prior: float
    weights: LevelProbabilities

    def probability(self) -> Column:
        """Compute a pair's match probability from agreement columns named after the fields."""
        log_odds = F.lit(self.prior)
        for field, weights in self.weights.items():
            weight = typed_literal(dict(weights), "map<string,double>")[F.col(field)]
            log_odds += F.coalesce(weight, F.lit(0))
        return 1 / (1 + F.exp(-log_odds))


def fit_linkage(
    pairs_df: DataFrame, m_prior: LevelProbabilities, expected_matches: float
) -> LinkageModel:
    """Fit the model to rows of agreement levels, weighted by the count in the ``pairs`` column.

    ``m_prior`` is the initial estimate of the level probabilities among matches. Spark aggregates
    the pairs to one count per agreement pattern, so EM iterates over only that small result.
    """
    patterns = (
        pairs_df.groupBy(*m_prior)
        .agg(F.sum("pairs").cast("double").alias("pairs"))
        .collect()
    )
    counts = [max(pattern["pairs"], 0.0) for pattern in patterns]
    uniform_prior = {
        field: dict.fromkeys(levels, 1 / len(levels))
        for field, levels in m_prior.items()
    }
    model = _build_model(
        m_prior,
        _estimate_level_probabilities(patterns, counts, uniform_prior),
        expected_matches,
        sum(counts),
    )
    for _ in range(_ITERATIONS):
        matches = [
            n * _match_probability(model, pattern)
            for pattern, n in zip(patterns, counts, strict=True)
        ]
        non_matches = [n - matched for n, matched in zip(counts, matches, strict=True)]
        m_probs = _estimate_level_probabilities(patterns, matches, m_prior)
        model = _build_model(
            m_probs,
            _estimate_level_probabilities(patterns, non_matches, uniform_prior),
            sum(matches),
            sum(non_matches),
        )
    return model


def _match_probability(model: LinkageModel, pattern: Row) -> float:
    match_weight = sum(
        weights.get(pattern[field], 0.0) for field, weights in model.weights.items()
    )
    return 1 / (1 + math.exp(-model.prior - match_weight))


def _estimate_level_probabilities(
    patterns: Sequence[Row], counts: Sequence[float], prior: LevelProbabilities
) -> LevelProbabilities:
    """Estimate level probabilities per field, ignoring nulls. The prior is weighted as one pair."""
    probabilities = {}
    for field, levels in prior.items():
        totals = dict(levels)
        for pattern, count in zip(patterns, counts, strict=True):
            if pattern[field] is not None:
                totals[pattern[field]] += count
        probabilities[field] = {
            level: count / sum(totals.values()) for level, count in totals.items()
        }
    return probabilities


def _build_model(
    m_probs: LevelProbabilities,
    u_probs: LevelProbabilities,
    matches: float,
    non_matches: float,
) -> LinkageModel:
    """Build a model from the m and u probabilities.

    Weights are floored at that of the field's weakest level, so agreement never lowers a score.
    """
    weights = {}
    for field, levels in m_probs.items():
        log_ratios = {
            level: math.log(m_prob / u_probs[field][level])
            for level, m_prob in levels.items()
        }
        min_weight = log_ratios[list(levels)[-1]]
        weights[field] = {
            level: max(ratio, min_weight) for level, ratio in log_ratios.items()
        }
    return LinkageModel(math.log((matches + 1) / (non_matches + 1)), weights)
