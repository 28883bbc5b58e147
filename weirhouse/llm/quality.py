"""Document quality classifier based on co-training (Blum and Mitchell, 1998).

Two logistic regressions use separate views of a document: word features and page metadata. Both
are first fitted on the labelled sample. In each round, each model pseudo-labels the unlabelled
documents it is confident about, and the other trains on those labels. Finally, both are calibrated
on held-out labelled rows and their predictions are ensembled.

All unlabelled documents are used without being shuffled or collected: each round is one pass that
aggregates the gradient and a curvature bound of the pseudo-label loss, a few thousand values in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import lists, to_padded_matrix, sigmoid
from weirhouse.llm.quality_views import (
    VIEW_DIMENSIONS,
    view_inputs,
    extract_view_features,
)
from weirhouse.llm.tables import id_column, sample_labels
from weirhouse.session import materialize, scratch_scope

_TEACHER_BY_VIEW = {"text": "page", "page": "text"}
# Hold out every fourth labelled row of each class for calibration.
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class ViewModel:
    """A logistic regression with a calibration slope and intercept."""

    weights: np.ndarray
    calibration: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            _with_intercept(_with_intercept(features) @ self.weights) @ self.calibration
        )


@dataclass(frozen=True)
class QualityModel:
    by_view: dict[str, ViewModel]
    pooling: np.ndarray
    """Ensemble weights for the views' calibrated logits, followed by an intercept."""
    pseudo_labels: tuple[dict[str, int], ...] = ()
    """Number of pseudo-labels each view received from the other, per round."""

    def scores(self) -> Column:
        """Return ``score``, ``text_score`` and ``page_score`` as a struct column.

        Each is a probability of good quality, computed from ``text``, ``source``, ``lang`` and
        ``n_chars``. Null strings are treated as empty, and a null ``n_chars`` defaults to the text
        length. Identical rows get identical scores.
        """

        @F.arrow_udf("score double, text_score double, page_score double")
        def score_quality(*columns: pa.Array) -> pa.Array:
            logits = [
                self.by_view[view].logits(features)
                for view, features in extract_view_features(*columns).items()
            ]
            ensemble_logits = _with_intercept(np.column_stack(logits)) @ self.pooling
            probs = [sigmoid(values).round(12) for values in (ensemble_logits, *logits)]
            return pa.StructArray.from_arrays(
                probs, ["score", "text_score", "page_score"]
            )

        return score_quality(*view_inputs())


@dataclass(frozen=True)
class _QuadraticPenalty:
    """Regularization term ``w' curvature w / 2 - pull' w`` for model weights ``w``."""

    curvature: np.ndarray
    pull: np.ndarray

    @classmethod
    def around(cls, prior_mean: np.ndarray, strength: float) -> _QuadraticPenalty:
        return cls(strength * np.eye(len(prior_mean)), strength * prior_mean)


@dataclass(frozen=True)
class _LabelledSample:
    features: dict[str, np.ndarray]
    labels: np.ndarray
    calibrates: np.ndarray


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    rounds: int = 3,
    confidence: float = 0.97,
    pseudo_weight: float = 0.25,
    penalty: float = 0.02,
) -> QualityModel:
    """Co-train a ``labels.quality`` classifier on labelled and unlabelled documents.

    Labels are joined on ``doc_id``. At most ``max_training_rows`` labelled documents are sampled
    by id hash; all other rows are treated as unlabelled. A view assigns a pseudo-label when its
    probability is at least ``confidence``. Each class's total pseudo-label weight is capped at
    ``pseudo_weight`` times that of its true labels, so they cannot dominate as the corpus grows.

    Rows with a null id or without a 0/1 label are unlabelled. Labelled rows with the same id count
    once. Other columns are ignored. With no labels or only one class, every row gets the same
    score, which is at least 0.5 unless all labels are negative.
    """
    with scratch_scope():
        features = materialize(
            documents.select(id_column(), _features_column().alias("views")).select(
                "doc_id", "views.*"
            )
        )
        labelled = sample_labels(labels, "quality", max_training_rows)
        sample = _collect_sample(features.join(labelled, "doc_id"))
        class_counts = np.bincount(sample.labels[~sample.calibrates], minlength=2)
        if not class_counts.all():
            return _constant_model(
                np.log((class_counts[1] + 1) / (class_counts[0] + 0.5))
            )

        unlabelled = features.join(labelled, "doc_id", "anti").select(*VIEW_DIMENSIONS)
        l2_penalties = {
            view: _QuadraticPenalty.around(np.zeros(n + 1), penalty)
            for view, n in VIEW_DIMENSIONS.items()
        }
        view_models = {
            view: _fit_view(sample, view, l2_penalties[view])
            for view in VIEW_DIMENSIONS
        }
        pseudo_label_counts = []
        for _ in range(rounds):
            stats_by_view = _exchange_pseudo_labels(unlabelled, view_models, confidence)
            pseudo_label_counts.append(
                {
                    view: round(stats[:, 0].sum())
                    for view, stats in stats_by_view.items()
                }
            )
            for view, stats in stats_by_view.items():
                combined_penalty = _add_pseudo_label_penalty(
                    l2_penalties[view], stats, pseudo_weight * class_counts
                )
                view_models[view] = _fit_view(sample, view, combined_penalty)

    calibration_mask = sample.calibrates
    view_logits = np.column_stack(
        [
            model.logits(sample.features[view][calibration_mask])
            for view, model in view_models.items()
        ]
    )
    equal_weight_prior = _QuadraticPenalty.around(np.array([0.5, 0.5, 0.0]), 1.0)
    return QualityModel(
        view_models,
        _fit_logistic_regression(
            view_logits, sample.labels[calibration_mask], equal_weight_prior
        ),
        tuple(pseudo_label_counts),
    )


def _features_column() -> Column:
    @F.arrow_udf("text array<float>, page array<float>")
    def extract_features(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(map(lists, extract_view_features(*columns).values())),
            list(VIEW_DIMENSIONS),
        )

    return extract_features(*view_inputs())


def _collect_sample(labelled: DataFrame) -> _LabelledSample:
    table = (
        labelled.groupBy("doc_id", "label")
        .agg(F.min(F.struct(*VIEW_DIMENSIONS)).alias("views"))
        .select("label", F.xxhash64("doc_id").alias("draw"), "views.*")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    labels = table["label"].to_numpy()
    rank_in_class = np.arange(len(labels)) - labels.searchsorted(labels)
    features = {
        view: to_padded_matrix(table[view].combine_chunks(), n)
        for view, n in VIEW_DIMENSIONS.items()
    }
    return _LabelledSample(
        features, labels, (rank_in_class + 1) % _CALIBRATION_STRIDE == 0
    )


def _constant_model(logit: float) -> QualityModel:
    view_models = {
        view: ViewModel(np.zeros(n + 1), np.array([0, logit]))
        for view, n in VIEW_DIMENSIONS.items()
    }
    return QualityModel(view_models, np.array([0.5, 0.5, 0.0]))


def _fit_view(
    sample: _LabelledSample, view: str, penalty: _QuadraticPenalty
) -> ViewModel:
    """Fit a view's model on the training rows and calibrate it on held-out rows (Platt, 1999)."""
    features = sample.features[view]
    labels = sample.labels
    calibration_mask = sample.calibrates
    weights = _fit_logistic_regression(
        features[~calibration_mask], labels[~calibration_mask], penalty
    )
    label_smoothing = 1 / (
        np.bincount(labels, minlength=2)[labels[calibration_mask]] + 2
    )
    raw_logits = _with_intercept(features[calibration_mask]) @ weights
    identity_prior = _QuadraticPenalty.around(np.array([1.0, 0.0]), 1.0)
    return ViewModel(
        weights,
        _fit_logistic_regression(
            raw_logits,
            np.abs(labels[calibration_mask] - label_smoothing),
            identity_prior,
        ),
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame, view_models: dict[str, ViewModel], confidence: float
) -> dict[str, np.ndarray]:
    """Aggregate pseudo-label counts and linear and quadratic loss terms per view and class."""

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_stats = {}
        for batch in batches:
            features = {
                view: to_padded_matrix(batch[view], n_features)
                for view, n_features in VIEW_DIMENSIONS.items()
            }
            for view, teacher in _TEACHER_BY_VIEW.items():
                positive_probs = sigmoid(view_models[teacher].logits(features[teacher]))
                class_stats = [
                    _log_loss_bound(
                        features[view][probs >= confidence],
                        label,
                        view_models[view].weights,
                    )
                    for label, probs in enumerate([1 - positive_probs, positive_probs])
                ]
                partition_stats[view] = partition_stats.get(view, 0) + np.concatenate(
                    class_stats
                )
        if partition_stats:
            yield pa.record_batch(
                [list(partition_stats), list(partition_stats.values())],
                ["view", "sums"],
            )

    totals = (
        unlabelled.mapInArrow(
            compute_partition_stats, "view string, sums array<double>"
        )
        .select("view", F.posexplode("sums"))
        .filter("col != 0")
        .groupBy("view", "pos")
        .agg(F.sum("col"))
    )
    stats_by_view = {
        view: np.zeros((2, 1 + (n + 1) * (n + 2)))
        for view, n in VIEW_DIMENSIONS.items()
    }
    for view, index, total in totals.collect():
        stats_by_view[view].flat[index] = total
    return stats_by_view


def _log_loss_bound(
    features: np.ndarray, label: int, weights: np.ndarray
) -> np.ndarray:
    """Compute a quadratic upper bound on the log loss that is tight at ``weights``.

    Uses the bound of Jaakkola and Jordan (2000). Minimizing it cannot increase the true loss.
    """
    design_matrix = _with_intercept(features)
    logits = design_matrix @ weights
    abs_logits = np.maximum(np.abs(logits), 1e-6)
    curvature = (
        design_matrix.T * (np.tanh(abs_logits / 2) / (2 * abs_logits))
    ) @ design_matrix
    linear_term = curvature @ weights - design_matrix.T @ (sigmoid(logits) - label)
    return np.concatenate([[len(design_matrix)], linear_term, curvature.ravel()])


def _add_pseudo_label_penalty(
    l2_penalty: _QuadraticPenalty, stats: np.ndarray, max_weights: np.ndarray
) -> _QuadraticPenalty:
    weighted_stats = (
        np.minimum(max_weights / np.maximum(stats[:, 0], 1), 1) @ stats[:, 1:]
    )
    linear_term, *curvature = weighted_stats.reshape(-1, len(l2_penalty.pull))
    return _QuadraticPenalty(
        l2_penalty.curvature + curvature, l2_penalty.pull + linear_term
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: _QuadraticPenalty
) -> np.ndarray:
    """Fit a regularized logistic regression using Newton's method with backtracking line search."""
    design_matrix = _with_intercept(features)

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        log_loss = np.logaddexp(0, logits).sum() - targets @ logits
        return log_loss + weights @ (penalty.curvature @ weights / 2 - penalty.pull)

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (probs - targets)
            + penalty.curvature @ weights
            - penalty.pull
        )
        step = np.linalg.solve(
            (design_matrix.T * (probs - probs**2)) @ design_matrix + penalty.curvature,
            gradient,
        )
        if gradient @ step < 1e-8:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
