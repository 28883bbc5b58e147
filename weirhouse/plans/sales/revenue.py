"""Revenue aggregation and line item reconciliation for current deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import DEALS, LINE_ITEMS, PIPELINES
from weirhouse.operators.joins import join_dimension
from weirhouse.sources.raw import open_tables

# Amounts agree if they differ by at most half a cent.
TOLERANCE = 0.005


def stage_revenue(deals: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Aggregate deal counts and revenue by tenant, pipeline and stage.

    Deals are aggregated before the label lookup, so only the totals are joined.
    """
    totals = deals.groupBy(
        TENANT,
        F.expr("coalesce(pipeline, '') AS pipeline_id"),
        F.expr("coalesce(stage, '') AS deal_stage"),
    ).agg(
        F.count("*").alias("deals"),
        F.count("amount").alias("priced_deals"),
        F.expr("coalesce(sum(amount), 0) AS total_amount"),
        F.avg("amount").alias("mean_amount"),
    )
    labels = pipelines.selectExpr(
        TENANT, "id AS pipeline_id", "label AS pipeline_label"
    )
    return join_dimension(totals, labels, [TENANT, "pipeline_id"]).select(
        *(TENANT, "pipeline_id", "deal_stage", "pipeline_label"),
        *("deals", "priced_deals", "total_amount", "mean_amount"),
    )


def deal_stage_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deal counts and revenue per tenant, sales pipeline and stage ('' where unknown)."""
    tables = open_tables(spark, data_dir)
    return stage_revenue(tables.latest(DEALS.table), tables.latest(PIPELINES.table))


def reconcile_line_items(
    deals: DataFrame, line_items: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per deal with its line item count, total and validation results."""
    amount_diff = F.abs(F.col("amount") - F.col("quantity") * F.col("unit_price"))
    line_item_stats = line_items.groupBy(TENANT, "deal_id").agg(
        F.count("*").alias("line_items"),
        F.sum("amount").alias("line_total"),
        F.count_if(amount_diff.isNull()).alias("incomplete_lines"),
        F.count_if(amount_diff > tolerance).alias("inconsistent_lines"),
    )
    return (
        deals.selectExpr(TENANT, "id AS deal_id", "amount AS deal_amount")
        .join(line_item_stats, [TENANT, "deal_id"], "left")
        .fillna(0, ["line_items", "incomplete_lines", "inconsistent_lines"])
        .withColumn(
            "amounts_agree", F.expr("abs(deal_amount - line_total)") <= tolerance
        )
    )


def deal_line_item_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Reconcile deal amounts with line items, counting lines where amount != quantity * unit price."""
    tables = open_tables(spark, data_dir)
    return reconcile_line_items(
        tables.latest(DEALS.table), tables.latest(LINE_ITEMS.table), tolerance
    )
