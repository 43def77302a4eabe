"""Staging: typed, cleaned projections of the raw tables, one function per relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.exact import ratio

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def month_start(ts_col: str):
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(F.col(ts_col)), "month")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders (status exactly 'delivered') with a delivery time, plus the purchase month.

    The equality and not-null tests reach the Parquet scan as pushed filters.
    """
    return orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        "customer_id",
        *ORDER_TIMESTAMPS,
        month_start("order_purchase_timestamp").alias("order_year_month"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Every order line, unfiltered, with its value: price plus freight, a NULL amount read as 0."""
    value = (F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))).cast(
        "decimal(12,2)"
    )
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        value.alias("total_item_revenue"),
    )


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with its English category, else its own category name, else 'Unknown'.

    Matching is exact on the native name. The lookup is a plain file scan, so the planner's size
    threshold (``spark.sql.autoBroadcastJoinThreshold``, from the file's measured size) decides
    whether to broadcast it, and a sort-merge join takes over beyond it.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("_native"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(lookup, F.col("product_category_name") == F.col("_native"), "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit("Unknown")).alias(
            "product_category_en"
        ),
    )


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: mean non-null score (2 places, half up) and the row count."""
    return reviews.groupBy("order_id").agg(
        ratio(F.sum("review_score"), F.count("review_score"), 2, 3).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension, values untouched."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
