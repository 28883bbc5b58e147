"""Training, scoring and evaluation of the deal win probability model."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import TENANT, Table
from weirhouse.model.objects import COMPANIES, DEALS, LOST, WON
from weirhouse.operators.joins import join_dimension
from weirhouse.operators.ordered import running_sum, scan
from weirhouse.session import materialize
from weirhouse.sources.raw import open_tables
from weirhouse.storage.lake import Lake

logger = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    name="deal_win_model_quality",
    columns={
        "scored_at": "timestamp",
        "won": "bigint",
        "lost": "bigint",
        "auc": "double",
    },
    key=("scored_at",),
)

_NUMERIC_FEATURES = ("log_amount", "no_amount", "log_employees", "no_employees")
_CATEGORICAL_FEATURES = (("industry",), (TENANT, "pipeline"))
# Cap each category effect: it is a single Newton step, which overshoots for very rare outcomes.
_MAX_EFFECT = 4.0
_TRAIN_FILTER = "split = 'train'"
_MAX_ITERATIONS = 100


def labelled_deals(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each deal's label, split and features. IDs ending in 0 or 5 are held out."""
    company_features = companies.selectExpr(
        TENANT, "id AS company_id", "industry", "employee_count"
    )
    return join_dimension(deals, company_features, [TENANT, "company_id"]).selectExpr(
        TENANT,
        "id AS deal_id",
        f"CASE stage WHEN '{WON}' THEN true WHEN '{LOST}' THEN false END AS won",
        """CASE WHEN won IS NULL THEN 'open'
                WHEN right(id, 1) IN ('0', '5') THEN 'test'
                ELSE 'train' END AS split""",
        "coalesce(industry, '') AS industry",
        "coalesce(pipeline, '') AS pipeline",
        "coalesce(log1p(abs(amount)), 0) AS log_amount",
        "double(amount IS NULL) AS no_amount",
        "coalesce(log1p(abs(double(employee_count))), 0) AS log_employees",
        "double(employee_count IS NULL) AS no_employees",
    )


def _add_category_effect(deals: DataFrame, category_key: Sequence[str]) -> DataFrame:
    """Add a per-category effect to ``log_odds``, estimated from the training residuals.

    Effects are shrunk using the estimated between-category variance (empirical Bayes), so rare
    categories and uninformative features have little impact on scores. The effects stay in a
    DataFrame, so this scales to any number of tenants and categories.
    """
    residuals = (
        deals.filter(_TRAIN_FILTER)
        .withColumn("expected", _sigmoid(F.col("log_odds")))
        .groupBy(*category_key)
        .agg(
            F.expr("sum(double(won) - expected) AS surplus"),
            F.expr("sum(expected * (1 - expected)) AS weight"),
        )
    )
    variance_expr = F.expr(
        "greatest(sum(surplus * surplus / weight - 1) / sum(weight), 0)"
    )
    prior_variance = residuals.select(variance_expr).scalar()
    newton_step = (
        F.col("surplus") * prior_variance / (F.col("weight") * prior_variance + 1)
    )
    effect = F.tanh(newton_step / _MAX_EFFECT) * _MAX_EFFECT
    with_effect = join_dimension(
        deals, residuals.select(*category_key, effect.alias("effect")), category_key
    )
    return with_effect.withColumn(
        "log_odds", F.expr("log_odds + coalesce(effect, 0)")
    ).drop("effect")


def _fit_numeric_features(train_df: DataFrame, row_count: int) -> Column:
    """Fit a logistic regression on the numeric features and return its ``log_odds`` contribution."""
    features_df = VectorAssembler(
        inputCols=list(_NUMERIC_FEATURES), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="log_odds",
        regParam=1 / row_count,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(features_df.withColumn("label", F.col("won").cast("double")))
    if model.summary.numIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the win model did not converge in {_MAX_ITERATIONS} iterations"
        )
    weights = model.coefficients.toArray().tolist()
    terms = (
        F.col(name) * weight
        for name, weight in zip(_NUMERIC_FEATURES, weights, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def win_scores(labelled_df: DataFrame) -> DataFrame:
    """Fit on the 'train' split and score all rows; scores are 0.5 if it lacks either class."""
    deals = materialize(labelled_df)
    log_odds = F.lit(0.0)
    train_count, won_count = (
        deals.filter(_TRAIN_FILTER).agg(F.count("*"), F.count_if("won")).first()
    )
    if 0 < won_count < train_count:
        deals = deals.withColumn(
            "log_odds", F.lit(math.log(won_count / (train_count - won_count)))
        )
        for category_key in _CATEGORICAL_FEATURES:
            deals = materialize(_add_category_effect(deals, category_key))
        log_odds = F.col("log_odds") + _fit_numeric_features(
            deals.filter(_TRAIN_FILTER), train_count
        )
    probability = F.round(_sigmoid(log_odds), 6).alias("win_probability")
    return deals.select(TENANT, "deal_id", "split", "won", probability)


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the won and lost counts of the 'test' split."""
    counts_by_score = materialize(
        scores.filter("split = 'test'")
        .groupBy("split", "win_probability")
        .agg(F.count_if("won").alias("won"), F.count_if(~F.col("won")).alias("lost"))
    )
    ranked = scan(
        counts_by_score, ["split"], ["win_probability"], lost_so_far=running_sum("lost")
    )
    ranked = ranked.withColumn(
        "pairs_in_order", F.expr("won * (lost_so_far - lost / 2)")
    )
    return ranked.selectExpr(
        "try_divide(sum(pairs_in_order), double(sum(won)) * sum(lost)) AS auc",
        "coalesce(sum(won), 0) AS won",
        "coalesce(sum(lost), 0) AS lost",
    )


def deal_win_scores(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Train on closed deals and predict each deal's win probability.

    The features are the amount, the sales pipeline and the company's industry and size. Metrics
    on the holdout set, which is never used for training, are logged and stored in the lake.
    """
    tables = open_tables(spark, data_dir)
    labelled_df = labelled_deals(
        tables.latest(DEALS.table), tables.latest(COMPANIES.table)
    )
    scores = win_scores(labelled_df)

    metrics = materialize(
        evaluate_holdout(scores).withColumn("scored_at", F.current_timestamp())
    )
    Lake(spark, lake_dir).append(MODEL_QUALITY, metrics)
    auc, won, lost = metrics.select("auc", "won", "lost").first()
    logger.info(
        "area under the ROC curve on %d won and %d lost test deals: %s", won, lost, auc
    )
    return scores
