"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a latent vector, and each pair of terms in a text adds the inner product
of their vectors to the logit. This lets the model learn that an insult is toxic alongside a mention
of a group and harmless elsewhere, which a linear model cannot express.

Terms are the words of the full text and their stems, which generalize to unseen inflections.
Features are binary, so a long text does not dilute a short attack. A frequently repeated term adds
a second feature, which distinguishes sustained use from an incidental mention in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.arrays import (
    WordSpans,
    concat_ranges,
    sigmoid,
    slice_by_bytes,
    count_owner_hashes,
)
from weirhouse.llm.tables import id_column, sample_labels, sanitize_text
from weirhouse.session import materialize, scratch_scope

_STEM_BYTES = (4, 5, 6, 7)
# G-test critical value for independence of term and label at p = 0.0001.
_MIN_G_STATISTIC = 15.1
# A term is flagged as repeated if a text repeats it at least once per this many words.
_WORDS_PER_REPEAT = 200
# Flipping this bit gives the hash of a repeated term. The hash filter does not read it.
_REPEATED_TERM_FLAG = np.uint64(1 << 40)
_HASH_FILTER_SIZE = 1 << 22

_TRAINING_STEPS = 500
_BATCH_ROWS = 2048
_LEARNING_RATE = 0.2
# Skip dropout for half the texts, since pairs grow faster than terms and inference has no dropout.
_DROPOUT_RATES = (0.0, 0.5)


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(
        self, text_idx: np.ndarray, term_idx: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logit and the sum of the latent factors for each text.

        The pairwise term is (square of the sum - sum of the squares) / 2, so it takes linear time.
        """
        factors = self.factors[term_idx]
        factor_sums = _sum_by_group(text_idx, factors, num_texts)
        unary_scores = self.weights[term_idx] - (factors**2).sum(axis=1) / 2
        return (
            self.bias
            + np.bincount(text_idx, unary_scores, num_texts)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    """Hashes of the model's terms, in ascending order."""
    machine: FactorizationMachine

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text is toxic, based only on the text column.

        Null and empty texts score like any text with no known terms. Identical texts score equally.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits, _ = self.machine.forward(
                *_lookup_terms(texts, self.vocabulary), len(texts)
            )
            return pa.array(sigmoid(logits))

        return toxicity(sanitize_text(text_col))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 30_000,
    max_terms: int = 4096,
    context_terms: int = 64,
    rank: int = 4,
    weight_penalty: float = 0.1,
    factor_penalty: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``documents.text``, joined on ``doc_id``.

    The model is fitted on at most ``max_training_rows`` labelled documents, sampled by id hash. Its
    vocabulary is the ``max_terms`` terms most associated with the label, plus the ``context_terms``
    most frequent ones, which may matter only in interactions. ``rank`` is the latent dimension; 0
    gives plain logistic regression. Relative to the summed loss, the factor penalty grows with the
    square root of the sample size, to avoid fitting spurious interactions in large samples.

    Rows are skipped unless they have an id and a label of 0 or 1. Examples are deduplicated by id,
    then by text and label. Other columns are ignored. With no labels or only one class, every text
    gets the same score, which is below 0.5 unless all examples were toxic.
    """
    with scratch_scope():
        examples = materialize(
            documents.select(id_column(), sanitize_text())
            .join(sample_labels(labels, "toxic", max_training_rows), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .select("label", "text")
            .distinct()
        )
        num_examples, num_toxic = examples.select(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        prior_logit = np.array(
            [math.log((num_toxic + 0.5) / (num_examples - num_toxic + 1))]
        )
        if num_toxic in (0, num_examples):
            constant_model = FactorizationMachine(
                prior_logit, np.empty(0), np.empty((0, rank))
            )
            return ToxicityModel(np.empty(0, np.uint64), constant_model)
        vocabulary = _build_vocabulary(
            examples, num_examples, num_toxic, max_terms, context_terms
        )
        encoded = _encode_examples(examples, vocabulary)

    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.05, (len(vocabulary), rank))
    model = FactorizationMachine(prior_logit, np.zeros(len(vocabulary)), factors)
    _train_with_adam(
        model,
        encoded,
        weight_penalty / num_examples,
        factor_penalty / math.sqrt(num_examples),
        rng,
    )
    return ToxicityModel(vocabulary, model)


def _extract_terms(
    texts: pa.Array, hash_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, term hash) pairs, optionally restricted by ``hash_filter``."""
    words = WordSpans.folded(texts)
    term_groups = [(words.owners, words.hashes()), *map(words.stems, _STEM_BYTES)]
    text_idx, hashes = map(np.concatenate, zip(*term_groups, strict=True))
    selected = (
        slice(None)
        if hash_filter is None
        else hash_filter[hashes & (_HASH_FILTER_SIZE - 1)]
    )
    text_idx, hashes, counts = count_owner_hashes(text_idx[selected], hashes[selected])
    is_repeated = (counts - 1) * _WORDS_PER_REPEAT >= words.counts[text_idx]
    return np.append(text_idx, text_idx[is_repeated]), np.append(
        hashes, hashes[is_repeated] ^ _REPEATED_TERM_FLAG
    )


def _lookup_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, vocabulary index) pairs in ascending order."""
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    hash_filter[vocabulary & (_HASH_FILTER_SIZE - 1)] = True
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int32))]
    for text_slice in slice_by_bytes(texts):
        text_idx, hashes = _extract_terms(texts[text_slice], hash_filter)
        term_idx = vocabulary.searchsorted(hashes)
        in_vocab = vocabulary.take(term_idx, mode="clip") == hashes
        text_idx, term_idx, _ = count_owner_hashes(
            text_idx[in_vocab], term_idx[in_vocab].astype(np.uint64)
        )
        chunks.append((text_idx + text_slice.start, term_idx.astype(np.int32)))
    text_idx, term_idx = map(np.concatenate, zip(*chunks, strict=True))
    return text_idx, term_idx


def _build_vocabulary(
    examples: DataFrame,
    num_examples: int,
    num_toxic: int,
    max_terms: int,
    context_terms: int,
) -> np.ndarray:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[text_slice]
            for batch in batches
            for text_slice in slice_by_bytes(batch["text"], 2 << 20)
        ):
            text_idx, hashes = _extract_terms(rows["text"])
            terms, inverse, doc_freq = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic_doc_freq = np.bincount(
                inverse, rows["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                [terms.view(np.int64), doc_freq, toxic_doc_freq], ["term", "n", "toxic"]
            )

    term_counts = materialize(
        examples.mapInArrow(count_terms, "term long, n long, toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter("n > 1")
    )
    g_stat = _g_statistic(F.col("n"), F.col("toxic"), num_examples, num_toxic)
    significant_terms = term_counts.filter(g_stat >= _MIN_G_STATISTIC).orderBy(
        g_stat.desc(), "term"
    )
    frequent_terms = term_counts.orderBy(F.desc("n"), "term")
    selected_terms = significant_terms.limit(max_terms).union(
        frequent_terms.limit(context_terms)
    )
    return np.unique(selected_terms.toArrow()["term"].to_numpy()).astype(np.uint64)


def _g_statistic(
    with_term: Column, toxic_with_term: Column, num_examples: int, num_toxic: int
) -> Column:
    """Compute the G-test (likelihood-ratio) statistic for independence of a term and the label."""
    toxic_rate = num_toxic / num_examples
    without_term = num_examples - with_term
    toxic_without_term = num_toxic - toxic_with_term
    cells = [
        (toxic_with_term, with_term * toxic_rate),
        (with_term - toxic_with_term, with_term * (1 - toxic_rate)),
        (toxic_without_term, without_term * toxic_rate),
        (without_term - toxic_without_term, without_term * (1 - toxic_rate)),
    ]
    return 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0) for n, expected in cells
    )


def _encode_examples(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect each example's ``label`` and ``terms``, sorted by content hash for determinism."""

    @F.arrow_udf("array<int>")
    def encode_terms(texts: pa.Array) -> pa.Array:
        text_idx, term_idx = _lookup_terms(texts, vocabulary)
        return pa.ListArray.from_arrays(
            text_idx.searchsorted(range(len(texts) + 1)), term_idx
        )

    sort_key = F.xxhash64("text", "label").alias("order")
    return (
        examples.select("label", encode_terms("text").alias("terms"), sort_key)
        .toArrow()
        .sort_by("order")
    )


def _train_with_adam(
    model: FactorizationMachine,
    examples: pa.Table,
    weight_penalty: float,
    factor_penalty: float,
    rng: np.random.Generator,
) -> None:
    """Minimize the log loss with Adam, using L1 regularization on weights and L2 on factors.

    A weight's penalty scales with the square root of its term's frequency, like its gradient noise.
    Each step applies term dropout, so rare insults are learned even alongside common ones.
    """
    term_lists = examples["terms"].combine_chunks()
    labels = examples["label"].to_numpy()
    all_terms = term_lists.flatten().to_numpy()
    lengths = term_lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    frequencies = np.bincount(all_terms, minlength=len(model.weights))
    weight_penalty = weight_penalty * np.sqrt(frequencies)
    parameters = model.bias, model.weights, model.factors
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.choice(
            len(labels), min(len(labels), _BATCH_ROWS), replace=False
        )
        text_idx = np.repeat(np.arange(len(batch_idx)), lengths[batch_idx])
        term_idx = all_terms[
            starts[batch_idx][text_idx] + concat_ranges(lengths[batch_idx])
        ]
        keep_mask = (
            rng.random(len(term_idx))
            >= rng.choice(_DROPOUT_RATES, len(batch_idx))[text_idx]
        )
        text_idx = text_idx[keep_mask]
        term_idx = term_idx[keep_mask]
        logits, factor_sums = model.forward(text_idx, term_idx, len(batch_idx))
        errors = (sigmoid(logits) - labels[batch_idx]) / len(batch_idx)
        weight_grad = np.bincount(term_idx, errors[text_idx], len(model.weights))
        factor_grad = _sum_by_group(
            term_idx, (errors[:, None] * factor_sums)[text_idx], len(model.weights)
        )
        gradients = (
            errors.sum(),
            weight_grad + weight_penalty * np.sign(model.weights),
            factor_grad + (factor_penalty - weight_grad[:, None]) * model.factors,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)


def _sum_by_group(
    group_idx: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros((num_groups, rows.shape[1]))
    for col_idx, column in enumerate(rows.T):
        sums[:, col_idx] = np.bincount(group_idx, column, num_groups)
    return sums
