"""Marts: risk tiers, the seller scorecard, the Pareto curve and category exposure."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.config import DEFAULT_THRESHOLDS, ELIGIBLE_MIN_ORDERS, TIER_ORDER, RiskThresholds
from tierlens.functions.exact import pct, ratio, units
from tierlens.functions.joins import attach_groups, attach_totals
from tierlens.functions.ranking import asc, desc, global_rank, running_totals
from tierlens.operators.sellers import METRIC_COLUMNS

SCORECARD_COLUMNS = (*METRIC_COLUMNS, "risk_tier", "revenue_share_pct", "revenue_at_risk", "risk_rank")


def _dec(value: Decimal | float) -> Column:
    value = Decimal(str(value))
    return F.lit(value).cast(f"decimal(5,{max(2, -value.as_tuple().exponent)})")


def tier_expr(t: RiskThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Risk tier of a seller-metrics row, first match wins; a NULL score passes no score test."""
    score = F.col("avg_review_score")
    late = F.col("late_delivery_rate")
    high = (score < _dec(t.high_score)) | ((late > _dec(t.dual_late)) & (score < _dec(t.dual_score)))
    medium = (late > _dec(t.medium_late)) | (score < _dec(t.medium_score))
    return (
        F.when(F.col("delivered_orders") < F.lit(t.min_orders), F.lit("WATCH"))
        .when(F.coalesce(high, F.lit(False)), F.lit("HIGH"))
        .when(F.coalesce(medium, F.lit(False)), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def risk_tier(metrics: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Seller metrics plus ``risk_tier``."""
    return metrics.withColumn("risk_tier", tier_expr(thresholds))


def tier_order_expr(col: str = "risk_tier") -> Column:
    """Position of a tier in risk-rank order (HIGH 1, MEDIUM 2, WATCH 3, LOW 4)."""
    expr = F.when(F.col(col) == TIER_ORDER[0], F.lit(1))
    for i, tier in enumerate(TIER_ORDER[1:], start=2):
        expr = expr.when(F.col(col) == tier, F.lit(i))
    return expr.otherwise(F.lit(len(TIER_ORDER)))


def revenue_at_risk_expr() -> Column:
    return F.when(F.col("risk_tier") == "HIGH", F.col("total_revenue")).cast("decimal(22,2)")


def revenue_exposure(tiered: DataFrame) -> DataFrame:
    """Tiered sellers plus their share of all value (2 places) and value at risk (HIGH only).

    The total is a one-row aggregate attached to every seller; the share is NULL when it is 0.
    """
    totals = tiered.agg(F.sum(units(F.col("total_revenue"), 2)).alias("_all_cents"))
    return attach_totals(tiered, totals).select(
        *tiered.columns,
        pct(units(F.col("total_revenue"), 2), F.col("_all_cents"), 2, 5).alias("revenue_share_pct"),
        revenue_at_risk_expr().alias("revenue_at_risk"),
    )


RISK_ORDER = (
    asc("_tier_order"),
    asc("avg_review_score", nulls_last=True),
    desc("late_delivery_rate"),
    desc("total_revenue"),
)


def risk_rank(tiered: DataFrame, materialized: bool = False) -> DataFrame:
    """Tiered sellers plus the global ``risk_rank``: 1 + sellers strictly ahead, full ties shared.

    Order: tier (HIGH, MEDIUM, WATCH, LOW), score ascending with NULL last, late rate descending,
    value descending. Computed with a range-partitioned prefix count, never on one partition.
    """
    keyed = tiered.withColumn("_tier_order", tier_order_expr())
    ranked = global_rank(keyed, RISK_ORDER, "risk_rank", materialized=materialized)
    return ranked.select(*tiered.columns, F.col("risk_rank").cast("bigint").alias("risk_rank"))


def seller_risk_scorecard(
    metrics: DataFrame,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    metrics_materialized: bool = False,
) -> DataFrame:
    """Seller metrics with tier, share of all value, value at risk and the global risk rank.

    Composes ``risk_tier``, ``revenue_exposure`` and ``risk_rank``. The tiered metrics are
    checkpointed once unless ``metrics_materialized`` says the input already reads stored data.
    """
    tiered = risk_tier(metrics, thresholds)
    if not metrics_materialized:
        tiered = tiered.checkpoint(eager=True)
    exposed = revenue_exposure(tiered)
    return risk_rank(exposed, materialized=True).select(*SCORECARD_COLUMNS)


def revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Pareto curve: value rank (ties share), running value share and share of sellers reached.

    The running sum follows value descending then seller_id ascending; both percentages are NULL
    when the total value is 0.
    """
    base = metrics.select("seller_id", "total_revenue", units(F.col("total_revenue"), 2).alias("_cents"))
    base = base.withColumn("_one", F.lit(1).cast("bigint"))
    run = running_totals(
        base, [desc("total_revenue"), asc("seller_id")], {"_cum_cents": "_cents", "_position": "_one"}
    ).select("seller_id", "total_revenue", "_cents", "_cum_cents", "_position")
    # Gapped rank: the running position of the first seller of each value tie group.
    firsts = run.groupBy("total_revenue").agg(F.min("_position").alias("revenue_rank"))
    ranked = attach_groups(run, firsts, "total_revenue")
    totals = run.agg(F.sum("_cents").alias("_all_cents"), F.count(F.lit(1)).alias("_sellers"))
    out = attach_totals(ranked, totals)
    has_value = F.col("_all_cents") != 0
    return out.select(
        "seller_id",
        F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        pct(F.col("_cum_cents"), F.col("_all_cents"), 2, 5).alias("cumulative_revenue_pct"),
        F.when(has_value, pct(F.col("revenue_rank"), F.col("_sellers"), 2, 5)).alias("cumulative_seller_pct"),
    )


def seller_category_revenue(facts: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Attributed order value per (category, seller), labelled with the seller's lifetime tier.

    Facts are summed per (category, seller) before the join, so a seller holding a large share of
    the orders reaches the seller-keyed join as a few rows, one per category.
    """
    per_pair = facts.where(F.col("seller_id").isNotNull()).groupBy("product_category_en", "seller_id").agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue")
    )
    tiers = scorecard.select("seller_id", "risk_tier")
    return per_pair.join(tiers, "seller_id").select(
        F.col("product_category_en").alias("category_en"), "risk_tier", "seller_id", "total_revenue"
    )


def category_risk(seller_categories: DataFrame) -> DataFrame:
    """Sellers and value per (category, tier), the category total, and the tier's share of it.

    The input has one row per (category, seller), so a row count is the distinct seller count.
    Shares use the exact sums; the two value columns are rounded to whole units afterwards.
    """
    pairs = seller_categories.groupBy("category_en", "risk_tier").agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum(units(F.col("total_revenue"), 2)).alias("_cents"),
    )
    # At most one row per tier in each category partition, so this window is never skewed.
    category_cents = F.sum("_cents").over(Window.partitionBy("category_en"))
    return pairs.select(
        "category_en",
        "risk_tier",
        F.col("seller_count").cast("bigint").alias("seller_count"),
        ratio(F.col("_cents"), F.lit(100), 0, 22).alias("total_revenue"),
        ratio(category_cents, F.lit(100), 0, 22).alias("category_total_revenue"),
        pct(F.col("_cents"), category_cents, 2, 5).alias("pct_of_category_revenue"),
    )


def seller_correlation(metrics: DataFrame, min_orders: int = ELIGIBLE_MIN_ORDERS) -> DataFrame:
    """Sellers with at least ``min_orders`` delivered orders and both metrics present."""
    return metrics.where(
        (F.col("delivered_orders") >= F.lit(min_orders))
        & F.col("avg_review_score").isNotNull()
        & F.col("late_delivery_rate").isNotNull()
    ).select("seller_id", "late_delivery_rate", "avg_review_score")
