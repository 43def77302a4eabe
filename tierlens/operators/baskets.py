"""Products that are often bought in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOUGHT_TOGETHER = "products array<string>, orders bigint, lift double"


def products_bought_together(stg_orders: DataFrame, stg_items: DataFrame, min_orders: int = 3, one_in: int = 100_000) -> DataFrame:
    """Every set of two or more products that at least ``min_orders`` orders, and one in ``one_in``, have in common.

    Returns the products in ascending order, how many orders hold all of them, and lift: that number by the
    one to expect if products were bought independently. Lines that repeat a product count once. Sets may have
    any size; they are found by frequent-pattern growth, which deals the orders out by their products.
    """
    baskets = (
        stg_items.select("order_id", "product_id")
        .join(stg_orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
        .select("items")
        .checkpoint(eager=True)
    )
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], BOUGHT_TOGETHER)
    least = max(min_orders, -(-total // one_in))
    # The support is a share. Half an order less keeps rounding from asking for one order more.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets.checkpoint(eager=True)
    share = found.where(F.size("items") == 1).select(F.col("items")[0].alias("_product"), (F.col("freq") / F.lit(total)).alias("_share"))
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("orders"))
    return (
        sets.select("*", F.explode("products").alias("_product"))
        .join(share, "_product")
        .groupBy("products", "orders")
        .agg(F.product("_share").alias("_chance"))
        .select("products", "orders", (F.col("orders") / (F.lit(float(total)) * F.col("_chance"))).alias("lift"))
    )
