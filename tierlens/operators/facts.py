"""Order attribution and the order-grain fact table.

All item-level work for an order (its value, its primary seller and that seller's primary
category) happens after a single shuffle of the lines on ``order_id``: the per-(order, seller,
category) and per-(order, seller) aggregates and the per-order pick all reuse that partitioning.
The picks are ``min`` over a struct whose field order encodes the ranking, so no window sort is
needed to keep one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.joins import dealt

FACT_COLUMNS = (
    "order_id",
    "seller_id",
    "order_year_month",
    "total_revenue",
    "avg_review_score",
    "delivery_days_total",
    "delivery_days_vs_estimate",
    "is_late",
    "product_category_en",
    "customer_state",
)


def _order_lines(stg_items: DataFrame, stg_products: DataFrame | None, parts: int | None) -> DataFrame:
    lines = stg_items.select("order_id", "seller_id", "product_id", "total_item_revenue")
    if stg_products is not None:
        lines = lines.join(stg_products, "product_id", "left")
    return dealt(lines, "order_id", parts)


def _first_by(*fields: Column) -> Column:
    """The smallest struct of ``fields``: the first row under the ordering the fields spell out."""
    return F.min(F.struct(*fields))


def order_item_summary(stg_items: DataFrame, stg_products: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Per order found in the lines: whole-order value, primary seller, and (with products) category.

    Primary seller: largest summed line value, ties to the smallest seller_id (binary order).
    Primary category: among the primary seller's lines only, the category with the largest summed
    value, ties to the smallest name, NULL (a line whose product is unknown) after every name.
    Columns: order_id, seller_id, seller_revenue, total_revenue, and product_category_en when
    products are given. parts: see ``parts_for``; what is joined by order takes the same number.
    """
    lines = _order_lines(stg_items, stg_products, parts)
    with_category = stg_products is not None
    if with_category:
        per_category = lines.groupBy("order_id", "seller_id", "product_category_en").agg(
            F.sum("total_item_revenue").alias("_cat_value")
        )
        per_seller = per_category.groupBy("order_id", "seller_id").agg(
            F.sum("_cat_value").alias("seller_revenue"),
            _first_by(
                (-F.col("_cat_value")).alias("v"),
                F.col("product_category_en").isNull().alias("n"),
                F.col("product_category_en").alias("c"),
            ).alias("_top_cat"),
        )
        category = [F.col("_top_cat.c").alias("c")]
    else:
        per_seller = lines.groupBy("order_id", "seller_id").agg(
            F.sum("total_item_revenue").alias("seller_revenue")
        )
        category = []
    per_order = per_seller.groupBy("order_id").agg(
        F.sum("seller_revenue").cast("decimal(12,2)").alias("total_revenue"),
        _first_by(
            (-F.col("seller_revenue")).alias("v"),
            F.col("seller_id").isNull().alias("n"),
            F.col("seller_id").alias("s"),
            F.col("seller_revenue").alias("r"),
            *category,
        ).alias("_top"),
    )
    cols = [
        "order_id",
        F.col("_top.s").alias("seller_id"),
        F.col("_top.r").cast("decimal(22,2)").alias("seller_revenue"),
        "total_revenue",
    ]
    if with_category:
        cols.append(F.col("_top.c").alias("product_category_en"))
    return per_order.select(*cols)


def primary_seller(stg_items: DataFrame) -> DataFrame:
    """One row per order in the lines: the seller with the largest line value and that value."""
    return order_item_summary(stg_items).select("order_id", "seller_id", "seller_revenue")


def primary_category(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """One row per order in the lines: primary seller and that seller's top category in the order."""
    return order_item_summary(stg_items, stg_products).select("order_id", "seller_id", "product_category_en")


def late_flag(lateness: str = "date") -> Column:
    """Lateness rule. 'date': delivered on a later calendar day than estimated (the default).

    'timestamp': delivery timestamp after the estimated timestamp, which flags deliveries made on
    the estimated day after midnight; kept to measure the effect of the rule.
    """
    if lateness == "date":
        return F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    if lateness == "timestamp":
        return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    raise ValueError(f"unknown lateness rule {lateness!r}")


def delivery_columns(lateness: str = "date") -> list[Column]:
    """Calendar-day delivery measures of a staged order row."""
    delivered = F.to_date("order_delivered_customer_date")
    return [
        F.datediff(delivered, F.to_date("order_purchase_timestamp")).cast("decimal(8,1)").alias("delivery_days_total"),
        F.datediff(F.to_date("order_estimated_delivery_date"), delivered)
        .cast("decimal(8,1)")
        .alias("delivery_days_vs_estimate"),
        late_flag(lateness).alias("is_late"),
    ]


def delivery_metrics(stg_orders: DataFrame, lateness: str = "date") -> DataFrame:
    """Per delivered order: days purchase to delivery, days early against the estimate, late flag."""
    return stg_orders.select("order_id", *delivery_columns(lateness))


def order_facts(
    stg_orders: DataFrame,
    summary: DataFrame,
    stg_reviews: DataFrame,
    customers: DataFrame | None = None,
    lateness: str = "date",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per delivered order with its attribution, value, review, delivery and region.

    The primary seller and category receive the whole order's value. Every enrichment is a left
    join, so an order with no lines, review or customer row keeps NULLs. ``summary`` comes from
    ``order_item_summary``; without products it has no category and the column is NULL. Without
    ``customers`` the region column is NULL (seller roll-ups do not need it). extra: further columns
    of a staged order to keep.
    """
    orders = stg_orders
    if customers is not None:
        orders = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    else:
        orders = orders.withColumn("customer_state", F.lit(None).cast("string"))
    if "product_category_en" not in summary.columns:
        summary = summary.withColumn("product_category_en", F.lit(None).cast("string"))
    facts = orders.join(summary.drop("seller_revenue"), "order_id", "left").join(
        stg_reviews.select("order_id", "avg_review_score"), "order_id", "left"
    )
    return facts.select(
        "order_id",
        "seller_id",
        "order_year_month",
        "total_revenue",
        "avg_review_score",
        *delivery_columns(lateness),
        "product_category_en",
        "customer_state",
        *extra,
    )
