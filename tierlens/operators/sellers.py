"""Seller-grain roll-ups: participation counts, delivered performance, and the combined metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.exact import ratio, units
from tierlens.functions.joins import dealt

CANCELED = "canceled"

METRIC_COLUMNS = (
    "seller_id",
    "all_orders",
    "delivered_orders",
    "cancellation_rate",
    "late_delivery_count",
    "late_delivery_rate",
    "avg_review_score",
    "low_rating_pct",
    "total_revenue",
)


def seller_order_pairs(stg_items: DataFrame, orders: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct (order, seller) pairs of lines whose order exists, with a canceled flag.

    The join on order_id hash-partitions both sides by order; the distinct step then groups by
    (order_id, seller_id) inside those partitions, so it needs no second shuffle, and repeated
    lines collapse before any seller-keyed exchange (a large seller never meets one task unsplit).
    parts: see ``parts_for``.
    """
    lines = stg_items.select("order_id", "seller_id")
    if parts:
        lines = dealt(lines, "order_id", parts)
    status = orders.select("order_id", (F.col("order_status") == CANCELED).alias("_canceled"))
    return lines.join(status, "order_id").groupBy("order_id", "seller_id").agg(
        F.max("_canceled").alias("is_canceled")
    )


def seller_order_counts(stg_items: DataFrame, orders: DataFrame, parts: int | None = None) -> DataFrame:
    """Per seller: distinct orders of any status it has a line in, and how many are canceled."""
    return seller_order_pairs(stg_items, orders, parts).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(F.col("is_canceled")).alias("cancelled_orders"),
    )


def approx_seller_order_counts(stg_items: DataFrame, orders: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Estimated distinct and canceled order counts per seller, by sketches.

    Lines join their order's status, then each seller's sketches are built map-side and merged, so no
    exchange ever carries distinct (order, seller) pairs. A sketch holds few orders exactly and grows up to
    2**registers_log2 registers, which give a standard error of 0.8 % with the default.
    """
    canceled = F.when(F.col("order_status") == CANCELED, F.col("order_id"))
    joined = stg_items.select("order_id", "seller_id").join(orders.select("order_id", "order_status"), "order_id")
    estimate = lambda ids: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(ids, F.lit(registers_log2))), F.lit(0)).cast("bigint")
    return joined.groupBy("seller_id").agg(estimate(F.col("order_id")).alias("all_orders"), estimate(canceled).alias("cancelled_orders"))


def seller_performance(facts: DataFrame, *extra: Column) -> DataFrame:
    """Per primary seller of the facts: delivered and late orders, score and low-rating sums, value.

    Sums are kept exact (score in hundredths) so that the means can be rounded once, half up.
    A NULL seller (orders without lines) forms its own group and drops out at the metrics join.
    extra: further aggregates.
    """
    return facts.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_late")).alias("late_delivery_count"),
        F.sum(units(F.col("avg_review_score"), 2)).alias("_score_hundredths"),
        F.count("avg_review_score").alias("_scored_orders"),
        F.count_if(F.col("avg_review_score") <= F.lit(2)).alias("_low_rated"),
        F.sum("total_revenue").alias("_revenue"),
        *extra,
    )


def seller_metrics(counts: DataFrame, performance: DataFrame) -> DataFrame:
    """One row per seller with a line on a known order.

    Rates are fractions to 4 places (0 on an empty denominator); the score is the mean of order
    scores to 2 places; low_rating_pct counts unreviewed orders in its denominator and is NULL
    without delivered orders; value is 0 when the seller was never primary.
    """
    return metrics_from_totals(counts.join(performance, "seller_id", "left"))


TOTAL_COLUMNS = (
    "all_orders",
    "cancelled_orders",
    "delivered_orders",
    "late_delivery_count",
    "_score_hundredths",
    "_scored_orders",
    "_low_rated",
    "_revenue",
)


def metrics_from_totals(m: DataFrame) -> DataFrame:
    """Seller metrics from per-seller totals (the columns of ``TOTAL_COLUMNS``, NULL read as 0)."""
    delivered = F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("late_delivery_count"), F.lit(0)).cast("bigint")
    zero_rate = F.lit(0).cast("decimal(5,4)")
    return m.select(
        "seller_id",
        F.col("all_orders").cast("bigint").alias("all_orders"),
        delivered.alias("delivered_orders"),
        F.coalesce(ratio(F.col("cancelled_orders"), F.col("all_orders"), 4, 5), zero_rate).alias("cancellation_rate"),
        late.alias("late_delivery_count"),
        F.coalesce(ratio(late, delivered, 4, 5), zero_rate).alias("late_delivery_rate"),
        ratio(F.col("_score_hundredths"), F.col("_scored_orders") * F.lit(100), 2, 3).alias("avg_review_score"),
        ratio(F.col("_low_rated"), delivered, 4, 5).alias("low_rating_pct"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
    )
