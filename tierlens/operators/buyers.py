"""Different buyers over any range of months, from one small sketch per month.

A buyer who orders in several months must count once, so monthly numbers cannot be added up. Sketches
can be merged: their union counts what their months have between them. Its error does not grow with
the number of buyers or months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.joins import attach_totals

#: 2**14 registers a sketch: a standard error of 0.8 % in at most 16 KB.
REGISTERS_LOG2 = 14


def monthly_buyers(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """A sketch of the buyers of each month from the first to the last one with orders.

    ``buyers`` is NULL for months without a known buyer.
    """
    people = customers.select("customer_id", "customer_unique_id")
    sketches = (
        stg_orders.select("customer_id", F.col("order_year_month").alias("month"))
        .join(people, "customer_id", "left")
        .groupBy("month")
        .agg(F.hll_sketch_agg("customer_unique_id", F.lit(REGISTERS_LOG2)).alias("buyers"), F.count("customer_unique_id").alias("_known"))
    )
    span = stg_orders.agg(F.min("order_year_month").alias("_from"), F.max("order_year_month").alias("_to")).where(F.col("_from").isNotNull())
    months = span.select(F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(sketches, "month", "left").select("month", F.when(F.col("_known") > 0, F.col("buyers")).alias("buyers"))


def buyers_between(monthly: DataFrame) -> DataFrame:
    """Different buyers for each pair of first and last month, from the sketches of ``monthly_buyers`` alone.

    Each first month adds one month after the other to its union, so a pair costs one merge. There are
    only as many rows in such a series as there are months.
    """
    first = attach_totals(monthly, monthly.agg(F.min("month").alias("_first")))
    started = first.select("month", "buyers", F.explode(F.sequence("_first", "month", F.expr("INTERVAL 1 MONTH"))).alias("start_month"))
    upto = Window.partitionBy("start_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = started.select("start_month", F.col("month").alias("end_month"), F.hll_union_agg("buyers", F.lit(False)).over(upto).alias("_union"))
    return merged.select("start_month", "end_month", F.coalesce(F.hll_sketch_estimate("_union"), F.lit(0)).cast("bigint").alias("buyers"))

