"""Input audits: key completeness, NULL gaps, and the quartiles behind the tier thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.config import ELIGIBLE_MIN_ORDERS
from tierlens.functions.exact import pct, round_scaled_double, units

# (label, raw table, audited column). For items, payments and reviews the audited column is the
# order id, which legitimately repeats.
AUDITED_KEYS = (
    ("customers", "customers", "customer_id"),
    ("orders", "shop_orders", "order_id"),
    ("order_items", "order_items", "order_id"),
    ("order_payments", "order_payments", "order_id"),
    ("order_reviews", "order_reviews", "order_id"),
    ("products", "products", "product_id"),
    ("sellers", "sellers", "seller_id"),
)

# (label, raw table, column) of the NULL audit; the label separator is space, em dash, space.
AUDITED_NULLS = (
    ("orders — order_delivered_customer_date", "shop_orders", "order_delivered_customer_date"),
    ("orders — order_approved_at", "shop_orders", "order_approved_at"),
    ("products — product_category_name", "products", "product_category_name"),
)

QUARTILES = (0.25, 0.5, 0.75)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per audited table: all rows, rows with a non-NULL key, and distinct non-NULL keys."""
    parts = [
        tables[table]
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(key).alias("non_null_pk"),
            F.count_distinct(key).alias("unique_pk"),
        )
        .select(
            F.lit(label).alias("table_name"),
            F.col("total_rows").cast("bigint"),
            F.col("non_null_pk").cast("bigint"),
            F.col("unique_pk").cast("bigint"),
        )
        for label, table, key in AUDITED_KEYS
    ]
    return _union(parts)


def audit_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and percentage (2 places) of the delivery time, approval time and category.

    Each table is scanned once: its columns are counted in one aggregate, then unpivoted.
    """
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for label, table, col in AUDITED_NULLS:
        by_table.setdefault(table, []).append((label, col))
    for table, cols in by_table.items():
        agg = tables[table].agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, (_, c) in enumerate(cols)],
        )
        rows = F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                    for i, (label, _) in enumerate(cols)
                ]
            )
        )
        parts.append(agg.select("_n", rows))
    return _union(parts).select(
        "column_name",
        F.col("_n").cast("bigint").alias("total_rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        pct(F.col("null_count"), F.col("_n"), 2, 5).alias("null_pct"),
    )


def _eligible(metrics: DataFrame, min_orders: int) -> DataFrame:
    return metrics.where(F.col("delivered_orders") >= F.lit(min_orders))


def threshold_percentiles(metrics: DataFrame, min_orders: int = ELIGIBLE_MIN_ORDERS) -> DataFrame:
    """Exact interpolated quartiles of score (2 places) and late rate (4) among established sellers.

    The values are scaled to integer units before the exact ``percentile`` aggregate, whose buffer
    holds one entry per distinct value (at most a few thousand for these short decimals), and the
    interpolated results are rounded half up.
    """
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    agg = _eligible(metrics, min_orders).agg(
        F.percentile(units(F.col("avg_review_score"), 2).cast("double"), qs).alias("_r"),
        F.percentile(units(F.col("late_delivery_rate"), 4).cast("double"), qs).alias("_l"),
    )
    names = ("p25", "p50", "p75")
    return agg.select(
        *[round_scaled_double(F.col("_r")[i], 2, 5).alias(f"{n}_review") for i, n in enumerate(names)],
        *[round_scaled_double(F.col("_l")[i], 4, 5).alias(f"{n}_late") for i, n in enumerate(names)],
    )


def approx_threshold_percentiles(
    metrics: DataFrame, min_orders: int = ELIGIBLE_MIN_ORDERS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles with mergeable quantile sketches (``percentile_approx``).

    Each returned value belongs to the population and its rank is within ``1/accuracy`` of the
    population size of the exact rank, far inside a 1% tolerance.
    """
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    agg = _eligible(metrics, min_orders).agg(
        F.percentile_approx("avg_review_score", qs, accuracy).alias("_r"),
        F.percentile_approx("late_delivery_rate", qs, accuracy).alias("_l"),
    )
    names = ("p25", "p50", "p75")
    return agg.select(
        *[F.col("_r")[i].cast("decimal(5,2)").alias(f"{n}_review") for i, n in enumerate(names)],
        *[F.col("_l")[i].cast("decimal(5,4)").alias(f"{n}_late") for i, n in enumerate(names)],
    )
