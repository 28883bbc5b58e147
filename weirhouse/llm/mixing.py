"""Temperature-based data mixing: compute each source's token budget and training order.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of
1 preserves the corpus distribution and 0 weights all sources equally. Each source's documents are
hashed by id into blocks, and each epoch reads the blocks in its own permutation until the source's
token budget is exhausted. The plan has one row per source, so applying it does not shuffle the
documents unless there are too many sources to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.tables import id_column
from weirhouse.operators.joins import join_dimension
from weirhouse.session import materialize

# Cap each source at 2 ** 16 blocks to bound the size of the running-total window.
_MAX_BLOCK_BITS = 16


@dataclass(frozen=True)
class Mixture:
    exponent: float
    sources: DataFrame
    """One row per ``source`` with its ``tokens``, ``weight``, ``budget`` and final-epoch cutoff."""
    seed: int

    def apply(self, documents: DataFrame) -> DataFrame:
        """Emit each row once per epoch that samples it, adding ``weight``, ``epoch``, ``progress``.

        ``weight`` is the source weight. ``progress`` is the fraction of the source's planned blocks
        read so far; sorting by it interleaves the sources block by block. Existing columns with
        these names are replaced and all others are preserved. Sources not in the plan are dropped.
        """
        keyed_df = documents.select(
            F.struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        epoch, blocks = F.col("epoch"), F.col("blocks")
        step = epoch * blocks + _block_rank(epoch, self.seed)
        last_step = F.col("full_epochs") * blocks + F.col("last_rank")
        is_sampled = (step < last_step) | (step == last_step) & (
            F.col("draw") <= F.col("last_draw")
        )
        new_cols = {
            "weight": F.col("weight"),
            "epoch": epoch,
            "progress": (step + 0.5) / (last_step + 1),
        }
        input_cols = [
            F.col("row")[c].alias(c)
            for c in documents.columns
            if c.lower() not in new_cols
        ]
        return (
            join_dimension(keyed_df, self.sources, ["key"], "inner")
            .withColumn(
                "epoch",
                F.explode(F.sequence(F.lit(0), F.col("full_epochs").cast("int"))),
            )
            .filter(is_sampled)
            .select(
                *input_cols, *(value.alias(name) for name, value in new_cols.items())
            )
        )


def plan_mixture(
    doc_sizes: DataFrame,
    *,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget_share: float = 1.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> Mixture:
    """Plan source weights and sampling from ``doc_sizes`` (``doc_id``, ``source``, ``n_tokens``).

    The total budget is ``budget_share`` times the corpus token count. The exponent is the largest
    whose weights reach ``target_entropy``, normalized by the entropy of uniform weights. The
    ``max_epochs`` limit takes precedence if that exponent would repeat a source too often. Each
    source's budget is met to within half a document. ``doc_sizes`` is scanned three times, so
    materialize it if counting tokens is expensive.

    A null source is treated as a separate source. Null and negative counts are treated as 0, and
    sources without tokens get no weight and no rows. Rows with the same id (including null) within
    a source are all counted and are sampled or skipped together. Sources of equal size get equal
    weights. Other columns are ignored, and empty input returns an empty plan.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError("the budget must be positive and fit within max_epochs")
    n_tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("n_tokens")
    keyed_df = doc_sizes.select(_source_key(), _sampling_hash(seed), n_tokens)
    totals = materialize(
        keyed_df.groupBy("key")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    # Safe to collect for any number of sources: T tokens allow at most sqrt(2 T) distinct sizes.
    histogram = totals.groupBy("tokens").count().toArrow()
    tokens, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = solve_exponent(
        tokens, source_counts, target_entropy, max_epochs / budget_share
    )

    weight = F.pow("tokens", exponent) / max(
        float(source_counts @ tokens**exponent), 1.0
    )
    budget = F.round(weight * budget_share * float(source_counts @ tokens)).cast(
        "bigint"
    )
    block_bits = F.ceil(F.log2(F.ceil(F.col("tokens") / block_tokens)))
    budgets = totals.select(
        "*",
        F.when(F.col("key") != "", F.substr("key", F.lit(2))).alias("source"),
        weight.alias("weight"),
        F.least(budget, F.floor(F.col("tokens") * max_epochs)).alias("budget"),
        F.pow(2, F.least(block_bits, F.lit(_MAX_BLOCK_BITS)))
        .cast("bigint")
        .alias("blocks"),
    ).withColumn("full_epochs", F.expr("budget DIV tokens"))
    # If the budget ends on an epoch boundary, set the cutoff to the end of the preceding block.
    no_partial_epoch = F.col("last_rank").isNull()
    plan_df = budgets.join(
        _find_partial_epoch_cutoffs(keyed_df, budgets, seed), "key", "left"
    ).withColumns(
        {
            "last_rank": F.when(no_partial_epoch, -1).otherwise(F.col("last_rank")),
            "last_draw": F.when(no_partial_epoch, 2**63 - 1).otherwise(
                F.col("last_draw")
            ),
        }
    )
    return Mixture(exponent, materialize(plan_df.hint("rebalance")), seed)


def solve_exponent(
    tokens: np.ndarray,
    source_counts: np.ndarray,
    target_entropy: float,
    max_upsampling: float,
) -> float:
    """Solve for the exponent, given ``source_counts[i]`` sources of ``tokens[i]`` tokens each.

    No weight may exceed ``max_upsampling`` times its source's token share. Both the entropy and
    the smallest source's upsampling factor decrease as the exponent increases, so each bound is
    found by bisection.
    """
    if len(tokens) < 2:
        return 1.0
    shares = tokens / (source_counts @ tokens)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (source_counts @ shares**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_entropy * math.log(source_counts.sum())

    def meets_upsampling_cap(exponent: float) -> bool:
        return (compute_weights(exponent) / shares).max() <= max_upsampling

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(meets_upsampling_cap),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _find_partial_epoch_cutoffs(
    keyed_df: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the last block rank and sampling hash for each source whose budget ends mid-epoch.

    A running total over the source's blocks locates the cutoff block, and a second running total
    within that block locates the cutoff document.
    """
    block_keys = ["key", "last_rank"]
    ranked_df = join_dimension(keyed_df, budgets, ["key"], "inner").select(
        *keyed_df.columns,
        _block_rank(F.col("full_epochs"), seed).alias("last_rank"),
        (F.col("budget") % F.col("tokens")).alias("unspent"),
    )
    n_tokens = F.sum("n_tokens").alias("n_tokens")
    cutoff_blocks = (
        ranked_df.filter("unspent > 0")
        .groupBy(*block_keys, "unspent")
        .agg(n_tokens)
        .withColumn("unspent", _remaining_budget_before("last_rank"))
        .filter("unspent > 0 AND unspent <= n_tokens")
        .drop("n_tokens")
    )
    return (
        join_dimension(ranked_df.drop("unspent"), cutoff_blocks, block_keys, "inner")
        .groupBy(*block_keys, "unspent", "draw")
        .agg(n_tokens)
        .withColumn("fits", 2 * _remaining_budget_before("draw") >= F.col("n_tokens"))
        .groupBy(*block_keys)
        .agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("last_draw"))
    )


def _remaining_budget_before(order_col: str) -> Column:
    running_total = F.sum("n_tokens").over(Window.partitionBy("key").orderBy(order_col))
    return F.col("unspent") - running_total + F.col("n_tokens")


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_column()).alias("draw")


def _block_rank(epoch: Column, seed: int) -> Column:
    """Return the position of a row's block in the epoch's read order.

    The block count is a power of two, so any odd multiplier yields a permutation.
    """
    stride, shift = (
        F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "key", epoch.cast("bigint")), "blocks"
        )
        for salt in ("stride", "shift")
    )
    return F.pmod((2 * stride + 1) * F.pmod("draw", "blocks") + shift, "blocks")
