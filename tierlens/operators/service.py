"""Where lateness comes from and what it costs: regions, hand-overs, overdue orders, buyers, payments.

Order rows collapse to the grain of the answer before they meet seller rows or a window, so neither a
seller with a third of all orders nor the orders without a known buyer end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.exact import ratio, units
from tierlens.functions.joins import attach_groups, attach_totals
from tierlens.functions.ranking import asc, running_totals
from tierlens.operators.facts import order_item_summary

#: A month is late when more than one in this many of the seller's orders came late.
LATE_MONTH_ONE_IN = 10


def _review_sums() -> list[Column]:
    return [F.sum(units(F.col("avg_review_score"), 2)).alias("_score"), F.count("avg_review_score").alias("_scored")]


def _mean_review() -> Column:
    return ratio(F.sum("_score"), F.sum("_scored") * F.lit(100), 2, 3).alias("avg_review_score")


def customer_region_service(facts: DataFrame) -> DataFrame:
    """On-time rate and mean review per customer region, next to the rate expected of its sellers.

    Each order is expected to be on time as often as its seller is in all regions together. A region
    well below its expected rate is slow whoever sells there. Orders without a known customer form the
    NULL region; orders without a seller count for everything but the expectation.
    """
    pairs = facts.groupBy("customer_state", "seller_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.count_if("is_late").alias("_late"), *_review_sums()
    )
    seller = Window.partitionBy("seller_id")
    on_time = F.sum(F.col("_orders") - F.col("_late")).over(seller) / F.sum("_orders").over(seller)
    expected = pairs.withColumn("_expected", F.when(F.col("seller_id").isNotNull(), on_time * F.col("_orders")))
    return expected.groupBy("customer_state").agg(
        F.sum("_orders").alias("orders"),
        ratio(F.sum("_orders") - F.sum("_late"), F.sum("_orders"), 4, 5).alias("on_time_rate"),
        _mean_review(),
        (F.sum("_expected") / F.sum(F.when(F.col("seller_id").isNotNull(), F.col("_orders")))).alias("expected_on_time_rate"),
    )


def payment_value_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order's value and what was paid for it, flagging orders that were paid too little.

    Lines and payments that were sent twice (equal in every column) count once; missing amounts and
    orders without lines or payments count as zero.
    """

    def per_order(rows: DataFrame, amount: Column, name: str) -> DataFrame:
        # One shuffle on the order serves both the removal of copies and the sum.
        return rows.repartition("order_id").distinct().groupBy("order_id").agg(F.sum(amount).alias(name))

    amount = lambda name: F.coalesce(F.col(name), F.lit(0))
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(22,2)")
    sums = (
        orders.select("order_id")
        .join(per_order(items, amount("price") + amount("freight_value"), "_value"), "order_id", "left")
        .join(per_order(payments, amount("payment_value"), "_paid"), "order_id", "left")
        .select("order_id", money(F.col("_value")).alias("order_value"), money(F.col("_paid")).alias("paid_value"))
    )
    difference = (F.col("paid_value") - F.col("order_value")).cast("decimal(22,2)")
    return sums.withColumn("difference", difference).withColumn("is_underpaid", F.col("difference") < 0)


def repeat_buyer_rate(facts: DataFrame, stg_orders: DataFrame, customers: DataFrame, tiered: DataFrame) -> DataFrame:
    """Per seller tier, its buyers and how many of them have several delivered orders, in any tier.

    A buyer is a person (customer_unique_id), who may have many customer records. Orders without a
    known buyer count for the tier's mean review only.
    """
    people = stg_orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    labelled = (
        facts.select("order_id", "seller_id", "avg_review_score")
        .join(people.select("order_id", "customer_unique_id"), "order_id", "left")
        .join(tiered.select("seller_id", "risk_tier"), "seller_id", "left")
    )
    # At most one row per buyer and tier, so the window below never holds more than a few rows.
    buyers = labelled.groupBy("customer_unique_id", "risk_tier").agg(F.count(F.lit(1)).alias("_orders"), *_review_sums())
    everywhere = F.sum("_orders").over(Window.partitionBy("customer_unique_id"))
    again = F.col("customer_unique_id").isNotNull() & (F.col("_everywhere") >= 2)
    return (
        buyers.withColumn("_everywhere", everywhere)
        .where(F.col("risk_tier").isNotNull())
        .groupBy("risk_tier")
        .agg(
            F.count("customer_unique_id").alias("buyers"),
            F.count_if(again).alias("repeat_buyers"),
            ratio(F.count_if(again), F.count("customer_unique_id"), 4, 5).alias("repeat_buyer_rate"),
            _mean_review(),
        )
    )


def seller_tier_transitions(history: DataFrame) -> DataFrame:
    """Sellers per month, previous tier and tier; a seller's first month has no previous tier."""
    return history.groupBy("as_of_month", "previous_tier", "risk_tier").agg(F.count(F.lit(1)).alias("sellers"))


def overdue_orders(orders: DataFrame, stg_items: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Orders past their promised date on ``as_of`` that had not arrived by then, with seller and value.

    as_of: by default the day of the latest purchase. Canceled orders are left out, and so are those
    marked delivered without a delivery time. Dates are compared, not times of day.
    """
    if as_of is None:
        dated = attach_totals(orders, orders.agg(F.to_date(F.max("order_purchase_timestamp")).alias("_as_of")))
    else:
        dated = orders.withColumn("_as_of", F.lit(as_of))
    promised, delivered = F.to_date("order_estimated_delivery_date"), F.to_date("order_delivered_customer_date")
    # An unknown status is neither canceled nor delivered.
    status = F.coalesce("order_status", F.lit(""))
    untimed = (status == "delivered") & delivered.isNull()
    overdue = dated.where(
        (F.to_date("order_purchase_timestamp") <= F.col("_as_of"))
        & (promised < F.col("_as_of"))
        & (delivered.isNull() | (delivered > F.col("_as_of")))
        & (status != "canceled")
        & ~untimed
    ).select("order_id", "order_status", F.datediff("_as_of", promised).alias("days_overdue"))
    return overdue.join(order_item_summary(stg_items), "order_id", "left").select(
        "order_id", "seller_id", "order_status", "days_overdue", F.col("total_revenue").alias("order_value")
    )


def late_handover_by_seller(stg_orders: DataFrame, stg_items: DataFrame, late: Column) -> DataFrame:
    """Per seller, late deliveries and how many of them the seller handed to the carrier too late.

    late: the lateness rule, as a condition on a staged order. A hand-over is late on a day after the
    latest shipping limit of the seller's own lines in the order; without a carrier date it is unknown.
    """
    limits = stg_items.groupBy("order_id", "seller_id").agg(F.to_date(F.max("shipping_limit_date")).alias("_limit"))
    handed = F.to_date("order_delivered_carrier_date")
    return (
        stg_orders.where(late)
        .select("order_id", handed.alias("_handed"))
        .join(order_item_summary(stg_items).select("order_id", "seller_id"), "order_id")
        .where(F.col("seller_id").isNotNull())
        .join(limits, ["order_id", "seller_id"])
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("late_deliveries"),
            F.count_if(F.col("_handed") > F.col("_limit")).alias("late_handovers"),
            F.count_if(F.col("_handed").isNull()).alias("unknown_handovers"),
        )
    )


def escalation_candidates(facts: DataFrame, tiered: DataFrame) -> DataFrame:
    """MEDIUM sellers whose latest months were all late, with the length of that run.

    Only months with orders count. How long a run must be to act on it is left to the reader.
    """
    monthly = (
        facts.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", F.col("order_year_month").alias("_month"))
        .agg((F.count_if("is_late") * F.lit(LATE_MONTH_ONE_IN) > F.count(F.lit(1))).alias("_late"))
    )
    last_good = F.max(F.when(~F.col("_late"), F.col("_month"))).over(Window.partitionBy("seller_id"))
    runs = (
        monthly.withColumn("_last_good", last_good)
        .where(F.col("_last_good").isNull() | (F.col("_month") > F.col("_last_good")))
        .groupBy("seller_id")
        .agg(F.min("_month").alias("since_month"), F.max("_month").alias("last_month"), F.count(F.lit(1)).alias("late_months"))
    )
    medium = tiered.where(F.col("risk_tier") == "MEDIUM").select("seller_id", "total_revenue")
    return runs.join(medium, "seller_id").select("seller_id", "since_month", "last_month", "late_months", "total_revenue")


def seller_lateness_shift(stg_orders: DataFrame, stg_items: DataFrame, late: Column, min_orders: int = 10) -> DataFrame:
    """The order after which each seller's deliveries came late more often, and how likely that is by luck.

    Orders are taken in the sequence of their purchase. Before the chosen point, late orders fall furthest
    behind an even spread over the whole sequence. Sellers with fewer than ``min_orders`` orders, with none or
    all of them late, or without a worse time are left out. late: the lateness rule, as a condition on a
    staged order; unknown lateness counts as punctual.

    The running sums go over all sellers' orders at once, so a large seller's sequence is cut over many tasks.
    """
    lateness = F.coalesce(late, F.lit(False)).cast("bigint").alias("_late")
    sold = stg_orders.select("order_id", "order_purchase_timestamp", lateness, F.lit(1).cast("bigint").alias("_one")).join(
        order_item_summary(stg_items).where(F.col("seller_id").isNotNull()).select("order_id", "seller_id"), "order_id"
    )
    order = [asc("seller_id"), asc("order_purchase_timestamp"), asc("order_id")]
    run = running_totals(sold, order, {"_n_upto": "_one", "_l_upto": "_late"})
    # Sums up to, but without, each order; a seller's first order has what all sellers before it have.
    run = run.select("seller_id", "order_purchase_timestamp", "_late", (F.col("_n_upto") - 1).alias("_k"), (F.col("_l_upto") - F.col("_late")).alias("_lk"))
    whole = run.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_late").alias("_l"), F.min("_k").alias("_k0"), F.min("_lk").alias("_l0")
    )
    n, total = F.col("_n"), F.col("_l")
    rows = attach_groups(run, whole.where((n >= min_orders) & (total > 0) & (total < n)), "seller_id")
    k, lk = F.col("_k") - F.col("_k0"), F.col("_lk") - F.col("_l0")
    # Of equal gaps the earliest one wins. The last order before the shift is followed by the row at hand.
    split = F.struct((k * total - n * lk).alias("gap"), (-k).alias("k"), lk.alias("lk"), F.to_date("order_purchase_timestamp").alias("since"))
    best = rows.groupBy("seller_id").agg(F.max(split).alias("_best"), F.first("_n").alias("_n"), F.first("_l").alias("_l")).where("_best.gap > 0")
    before, late_before = -F.col("_best.k"), F.col("_best.lk")
    gap = F.col("_best.gap").cast("double")
    return best.select(
        "seller_id",
        before.alias("orders_before"),
        F.col("_best.since").alias("late_since"),
        ratio(late_before, before, 4, 5).alias("late_rate_before"),
        ratio(total - late_before, n - before, 4, 5).alias("late_rate_after"),
        F.exp(-2 * gap * gap / (n.cast("double") * total * (n - total))).alias("chance"),
    )
