"""Validation checks. Each returns a small DataFrame of measurements, so it runs at any data size."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.exact import ratio, units
from tierlens.functions.joins import attach_totals


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def check_row_counts(
    relations: dict[str, DataFrame], orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Row counts of the staging and intermediate relations beside the counts they should match.

    stg_reviews: distinct reviewed orders; stg_orders: raw orders with status exactly
    'delivered' (the gap is delivered orders without a delivery time); order_facts: stg_orders.
    """
    expected = {
        "stg_reviews": reviews.agg(F.count_distinct("order_id").cast("bigint").alias("e")),
        "stg_orders": orders.where(F.col("order_status") == "delivered").agg(
            F.count(F.lit(1)).cast("bigint").alias("e")
        ),
        "order_facts": _count(relations["stg_orders"]).withColumnRenamed("n", "e"),
    }
    order = ("stg_orders", "stg_order_items", "stg_products", "stg_reviews", "stg_sellers", "order_facts", "seller_metrics")
    parts = []
    for name in order:
        counted = _count(relations[name])
        if name in expected:
            counted = attach_totals(counted, expected[name])
        else:
            counted = counted.withColumn("e", F.lit(None).cast("bigint"))
        parts.append(counted.select(F.lit(name).alias("relation"), F.col("n").alias("row_count"), F.col("e").alias("expected_count")))
    return _union(parts)


def check_value_ranges(stg_items: DataFrame, metrics: DataFrame) -> DataFrame:
    """Line value extremes, and extremes and unrounded mean of the seller score, as doubles."""
    lines = stg_items.agg(
        F.min("total_item_revenue").cast("double").alias("min_value"),
        F.max("total_item_revenue").cast("double").alias("max_value"),
    ).select(F.lit("total_item_revenue").alias("column_name"), "min_value", "max_value", F.lit(None).cast("double").alias("avg_value"))
    scores = metrics.agg(
        F.min("avg_review_score").cast("double").alias("min_value"),
        F.max("avg_review_score").cast("double").alias("max_value"),
        F.try_divide(
            F.sum(units(F.col("avg_review_score"), 2)).cast("double"),
            F.count("avg_review_score").cast("double") * F.lit(100.0),
        ).alias("avg_value"),
    ).select(F.lit("avg_review_score").alias("column_name"), "min_value", "max_value", "avg_value")
    return lines.unionByName(scores)


def check_median_late_rate(metrics: DataFrame) -> DataFrame:
    """Continuous median of the late rate over every seller, unrounded (computed in 1/10000 units)."""
    return metrics.agg(
        (F.percentile(units(F.col("late_delivery_rate"), 4).cast("double"), F.lit(0.5)) / F.lit(10000.0)).alias(
            "median_late_rate"
        )
    )


def check_grain(relations: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows against distinct non-NULL keys per relation; ``surplus`` is the difference."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys")).select(
            F.lit(name).alias("relation"),
            F.col("row_count").cast("bigint"),
            F.col("distinct_keys").cast("bigint"),
            (F.col("row_count") - F.col("distinct_keys")).cast("bigint").alias("surplus"),
        )
        for name, df, key in relations
    ]
    return _union(parts)


def check_same_day_not_late(facts: DataFrame) -> DataFrame:
    """Orders delivered on the estimated day, by late flag; only false should appear."""
    return (
        facts.where(F.col("delivery_days_vs_estimate") == F.lit(0))
        .groupBy("is_late")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    )


def _whole_units(total) -> F.Column:
    return ratio(total, F.lit(100), 0, 22)


def check_revenue_reconciliation(
    scorecard: DataFrame, concentration: DataFrame, category_risk: DataFrame, metrics: DataFrame, facts: DataFrame
) -> DataFrame:
    """Mart value against its source, both rounded to whole units.

    The category mart sums its already-rounded rows, so it may differ by up to half a unit per row.
    """
    source_sellers = metrics.agg(_whole_units(F.sum(units(F.col("total_revenue"), 2))).alias("source_revenue"))
    source_facts = facts.agg(_whole_units(F.sum(units(F.col("total_revenue"), 2))).alias("source_revenue"))

    def mart(name: str, df: DataFrame, source: DataFrame) -> DataFrame:
        total = df.agg(_whole_units(F.sum(units(F.col("total_revenue"), 2))).alias("mart_revenue"))
        return attach_totals(total, source).select(
            F.lit(name).alias("relation"), "mart_revenue", "source_revenue"
        )

    return _union(
        [
            mart("seller_risk_scorecard", scorecard, source_sellers),
            mart("revenue_concentration", concentration, source_sellers),
            mart("category_risk", category_risk, source_facts),
        ]
    )


def check_completeness(
    stg_products: DataFrame, scorecard: DataFrame, concentration: DataFrame, category_risk: DataFrame
) -> DataFrame:
    """Rows with missing or placeholder values in the product dimension and the marts."""
    checks = [
        ("unknown_products", stg_products, F.col("product_category_en") == "Unknown"),
        ("missing_tiers", scorecard, F.col("risk_tier").isNull()),
        (
            "pareto_nulls",
            concentration,
            F.col("total_revenue").isNull()
            | F.col("cumulative_revenue_pct").isNull()
            | F.col("cumulative_seller_pct").isNull(),
        ),
        ("empty_categories", category_risk, F.col("category_en").isNull() | (F.trim(F.col("category_en")) == "")),
    ]
    return _union(
        [
            df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias("bad_rows")).select(
                F.lit(name).alias("check_type"), "bad_rows"
            )
            for name, df, cond in checks
        ]
    )


def check_share_total(scorecard: DataFrame) -> DataFrame:
    """Sum of the rounded seller value shares; need not be exactly 100."""
    return scorecard.agg(F.sum("revenue_share_pct").cast("decimal(22,2)").alias("total_share"))


def check_category_shares(category_risk: DataFrame, tol: Decimal | float = Decimal("0.01")) -> DataFrame:
    """Number of categories whose tier percentages miss 100 by more than ``tol``."""
    sums = category_risk.groupBy("category_en").agg(F.sum("pct_of_category_revenue").alias("_s"))
    miss = F.abs(F.col("_s") - F.lit(100)) > F.lit(Decimal(str(tol)))
    return sums.agg(F.count_if(F.coalesce(miss, F.lit(False))).cast("bigint").alias("invalid_categories"))


def check_pareto_completion(concentration: DataFrame) -> DataFrame:
    """End points of the cumulative value and seller curves."""
    return concentration.agg(
        F.max("cumulative_revenue_pct").alias("max_revenue_pct"),
        F.max("cumulative_seller_pct").alias("max_seller_pct"),
    )


def tier_distribution(scorecard: DataFrame) -> DataFrame:
    """Sellers per tier and their percentage of all sellers (1 place).

    The total is a window over the per-tier counts, which hold at most one row per tier.
    """
    counts = scorecard.groupBy("risk_tier").agg(F.count(F.lit(1)).cast("bigint").alias("sellers"))
    everyone = F.sum("sellers").over(Window.partitionBy())
    return counts.select(
        "risk_tier", "sellers", ratio(F.col("sellers") * F.lit(100), everyone, 1, 4).alias("pct")
    ).orderBy(F.col("sellers").desc(), F.col("risk_tier"))
