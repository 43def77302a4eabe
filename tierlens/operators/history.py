"""Risk tiers as they stood at earlier times, without recomputing the model for each of them.

Month ends. Restricting the data to orders purchased up to month M leaves each included order's facts
unchanged, because an order's lines and reviews travel with it. So the scorecard as of M is a
running sum, per seller, of monthly contributions: participation (distinct orders with a line of
the seller) and delivered performance (orders, late orders, score sums) by purchase month. Each
seller gets one row per month from its first month on, and a window over that seller's months
(at most one row per month, however large the seller) accumulates the sums.

Moments of sale. What is known about a seller changes with every order, delivery and review. Each of
them adds to the seller's sums on the day it happens, and a sale sees the sums of the days before. All
meet as one row per seller and day, so no sale is joined with the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.config import DEFAULT_THRESHOLDS, RiskThresholds
from tierlens.functions.exact import ratio, units
from tierlens.functions.joins import attach_totals, dealt
from tierlens.operators.facts import late_flag, order_item_summary
from tierlens.operators.marts import tier_expr
from tierlens.operators.staging import month_start

HISTORY_COLUMNS = (
    "as_of_month",
    "seller_id",
    "delivered_orders",
    "late_delivery_rate",
    "avg_review_score",
    "risk_tier",
    "previous_tier",
)


def _tier_inputs() -> list[Column]:
    """What tiers are decided by, from the orders _d, late ones _l, score hundredths _h and scored orders _s."""
    return [
        F.col("_d").cast("bigint").alias("delivered_orders"),
        F.coalesce(ratio(F.col("_l"), F.col("_d"), 4, 5), F.lit(0).cast("decimal(5,4)")).alias("late_delivery_rate"),
        ratio(F.col("_h"), F.col("_s") * F.lit(100), 2, 3).alias("avg_review_score"),
    ]


def seller_tier_history(
    orders: DataFrame,
    stg_items: DataFrame,
    facts: DataFrame,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Each seller's tier as of every month end from the first to the last month of the facts.

    ``orders`` is the raw order table (any status), ``facts`` the order facts (only
    seller_id, order_year_month, is_late and avg_review_score are read).
    """
    span = facts.agg(F.min("order_year_month").alias("_first"), F.max("order_year_month").alias("_last"))

    # Participation: one row per (order, seller), counted in the order's purchase month; orders
    # placed before the first month count from the first month on.
    placed = orders.select("order_id", month_start("order_purchase_timestamp").alias("_placed"))
    pairs = (
        stg_items.select("order_id", "seller_id")
        .join(placed, "order_id")
        .groupBy("order_id", "seller_id")
        .agg(F.min("_placed").alias("_placed"))
    )
    pairs = attach_totals(pairs, span).select(
        "seller_id", F.greatest(F.col("_placed"), F.col("_first")).alias("month"), "_last"
    ).where(F.col("month") <= F.col("_last"))
    joins = pairs.groupBy("seller_id").agg(F.min("month").alias("_from"), F.max("_last").alias("_to"))
    grid = joins.select(
        "seller_id", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )

    delivered = (
        facts.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", F.col("order_year_month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("_d"),
            F.count_if(F.col("is_late")).alias("_l"),
            F.sum(units(F.col("avg_review_score"), 2)).alias("_h"),
            F.count("avg_review_score").alias("_s"),
        )
    )
    monthly = grid.join(delivered, ["seller_id", "month"], "left")
    upto = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = monthly.select(
        "seller_id",
        "month",
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("_d", "_l", "_h", "_s")],
    )
    metrics = cum.select(F.col("month").alias("as_of_month"), "seller_id", *_tier_inputs())
    tiered = metrics.withColumn("risk_tier", tier_expr(thresholds))
    before = Window.partitionBy("seller_id").orderBy("as_of_month")
    return tiered.select(*HISTORY_COLUMNS[:-1], F.lag("risk_tier").over(before).alias("previous_tier"))


def _score_changes(reviews: DataFrame, parts: int | None) -> DataFrame:
    """How an order's mean score (_h, in hundredths) and its being scored (_s) change on days with answers."""
    answers = reviews.select("order_id", "review_answer_timestamp", "review_score")
    daily = dealt(answers, "order_id", parts).groupBy("order_id", F.to_date("review_answer_timestamp").alias("_answered")).agg(
        F.sum("review_score").alias("_sum"), F.count("review_score").alias("_n")
    )
    order = Window.partitionBy("order_id").orderBy("_answered")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean = ratio(F.sum("_sum").over(upto), F.sum("_n").over(upto), 2, 3)
    state = daily.select("order_id", "_answered", F.coalesce(units(mean, 2), F.lit(0)).cast("bigint").alias("_h"), mean.isNotNull().cast("bigint").alias("_s"))
    return state.select("order_id", "_answered", *[(F.col(c) - F.lag(c, 1, 0).over(order)).alias(c) for c in ("_h", "_s")])


def value_by_tier_at_sale(
    orders: DataFrame,
    stg_orders: DataFrame,
    stg_items: DataFrame,
    reviews: DataFrame,
    tiered: DataFrame,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    parts: int | None = None,
) -> DataFrame:
    """Orders and value per purchase month, the seller's tier when the order was placed, and its tier today.

    The tier at sale uses only what happened before the day of purchase: orders placed, deliveries made and
    reviews answered. It is NULL for sellers that had no order yet. ``tiered`` has today's tiers.
    parts: the number of partitions for work by order and by seller (see ``parts_for``).
    """
    placed = F.to_date("order_purchase_timestamp")
    sold = stg_orders.select(
        "order_id",
        placed.alias("_placed"),
        F.greatest(placed, F.to_date("order_delivered_customer_date")).alias("_known"),
        F.coalesce(late_flag(), F.lit(False)).cast("bigint").alias("_l"),
    ).join(order_item_summary(stg_items, parts=parts).where(F.col("seller_id").isNotNull()), "order_id")
    listed = dealt(stg_items.select("order_id", "seller_id"), "order_id", parts).distinct().join(orders.select("order_id", placed.alias("_day")), "order_id")
    scores = _score_changes(reviews, parts).join(sold.select("order_id", "seller_id", "_known"), "order_id")
    one = F.lit(1).cast("bigint")
    sums = (
        listed.groupBy("seller_id", "_day").agg(F.count(F.lit(1)).alias("_orders")),
        sold.groupBy("seller_id", F.col("_known").alias("_day")).agg(F.sum(one).alias("_d"), F.sum("_l").alias("_l")),
        scores.groupBy("seller_id", F.greatest("_known", "_answered").alias("_day")).agg(F.sum("_h").alias("_h"), F.sum("_s").alias("_s")),
        sold.groupBy("seller_id", F.col("_placed").alias("_day")).agg(F.sum(one).alias("orders"), F.sum("total_revenue").alias("total_revenue")),
    )
    days = sums[0]
    for part in sums[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    known = ("_orders", "_d", "_l", "_h", "_s")
    # Each of them has at most one row per seller and day, so no seller is large here.
    days = dealt(days, "seller_id", parts).groupBy("seller_id", "_day").agg(*[F.sum(c).alias(c) for c in (*known, "orders", "total_revenue")])
    before = Window.partitionBy("seller_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    then = days.select("seller_id", "_day", "orders", "total_revenue", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in known])
    sales = then.where("orders > 0").select("*", *_tier_inputs()).withColumn("tier_at_sale", F.when(F.col("_orders") > 0, tier_expr(thresholds)))
    return (
        sales.join(tiered.select("seller_id", "risk_tier"), "seller_id")
        .groupBy(F.trunc("_day", "month").alias("order_year_month"), "tier_at_sale", "risk_tier")
        .agg(F.sum("orders").alias("orders"), F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"))
    )
