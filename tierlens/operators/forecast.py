"""Forecast which orders will arrive late, from what is known when they are placed.

Late orders come from sellers (and regions, and kinds of goods) that were late before, so an order is
described by their track records, next to its promise, size and way. A track record has one entry per month, and an
order only looks at months before its own. So the orders that a model learns from are described exactly
as new ones will be, and none looks at its own outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.joins import attach_totals
from tierlens.functions.ranking import asc, running_totals
from tierlens.operators.facts import order_item_summary

#: Keys that have a track record, and how many average orders count along with their own.
RECORDS = {"seller_id": 20, "customer_state": 200, "category": 200}
FEATURES = (
    "seller_late_odds",
    "seller_orders",
    "region_late_odds",
    "category_late_odds",
    "promised_days",
    "hand_over_days",
    "lines",
    "order_value",
    "other_region",
)
#: Probabilities are rounded to this many places, beyond which they depend on the order of summation.
PLACES = 6


def orders_as_placed(tables: dict[str, DataFrame], stg_items: DataFrame) -> DataFrame:
    """Every order with what is known on placing it: its promise, customer region, seller and lines.

    Reads no status and no time of approval, hand-over or delivery.
    """
    lines = stg_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.max("shipping_limit_date").alias("_limit"))
    products = tables["products"].select("product_id", F.col("product_category_name").alias("product_category_en"))
    summary = order_item_summary(stg_items, products).select(
        "order_id", "seller_id", F.col("product_category_en").alias("category"), F.col("total_revenue").alias("order_value")
    )
    placed, promised = F.to_date("order_purchase_timestamp"), F.to_date("order_estimated_delivery_date")
    return (
        tables["shop_orders"]
        .select("order_id", "customer_id", placed.alias("placed"), F.datediff(promised, placed).alias("promised_days"))
        .join(tables["customers"].select("customer_id", "customer_state"), "customer_id", "left")
        .join(summary, "order_id", "left")
        .join(lines, "order_id", "left")
        .join(tables["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            "order_id",
            "placed",
            "seller_id",
            "customer_state",
            "category",
            "promised_days",
            F.datediff("_limit", "placed").alias("hand_over_days"),
            "lines",
            "order_value",
            (F.col("customer_state") != F.col("seller_state")).cast("int").alias("other_region"),
        )
    )


def outcomes(stg_orders: DataFrame, late: Column, cutoff: dt.date) -> DataFrame:
    """order_id, delivery month and lateness (1 or 0) of orders placed and delivered before ``cutoff``."""
    delivered = F.to_date("order_delivered_customer_date")
    known = (delivered < F.lit(cutoff)) & (F.to_date("order_purchase_timestamp") < F.lit(cutoff)) & late.isNotNull()
    return stg_orders.where(known).select("order_id", F.trunc(delivered, "month").alias("month"), late.cast("int").alias("late"))


def track_records(learned: DataFrame) -> DataFrame:
    """One row per seller, region and category: kind, key and an entry of orders and late ones per month.

    A further row of kind ``all`` sums up everybody. learned: orders as placed with their outcomes.
    """
    count = [F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late")]
    monthly = learned.select(F.lit("all").alias("kind"), F.lit("").alias("key"), "month", "late").groupBy("kind", "key", "month").agg(*count)
    for kind in RECORDS:
        own = learned.where(F.col(kind).isNotNull()).select(F.lit(kind).alias("kind"), F.col(kind).alias("key"), "month", "late")
        monthly = monthly.unionByName(own.groupBy("kind", "key", "month").agg(*count))
    return monthly.groupBy("kind", "key").agg(F.array_sort(F.collect_list(F.struct("month", "orders", "late"))).alias("months"))


def _sum(months: Column, field: str, before: Column | None = None) -> Column:
    seen = months if before is None else F.filter(months, lambda m: m["month"] < before)
    return F.coalesce(F.aggregate(seen, F.lit(0).cast("bigint"), lambda total, m: total + m[field]), F.lit(0))


def described(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Orders as placed, with the numbers of FEATURES; none is NULL."""
    whole = records.where("kind = 'all'").agg(F.first("months").alias("_all"))
    # Half an order of each kind keeps the share between 0 and 1.
    share = (_sum(F.col("_all"), "late") + 0.5) / (_sum(F.col("_all"), "orders") + 1)
    rows = attach_totals(orders, whole).withColumn("_share", share)
    month = F.trunc("placed", "month")
    for kind, average in RECORDS.items():
        own = records.where(F.col("kind") == kind).select(F.col("key").alias(kind), F.col("months").alias("_months"))
        late, total = (_sum(F.col("_months"), field, month) for field in ("late", "orders"))
        rate = (late + average * F.col("_share")) / (total + average)
        rows = rows.join(own, kind, "left").withColumn(f"_{kind}_odds", F.ln(rate / (1 - rate))).withColumn(f"_{kind}_orders", total).drop("_months")
    number = lambda column: F.coalesce(column.cast("double"), F.lit(0.0))
    features = (
        F.col("_seller_id_odds"),
        F.log1p("_seller_id_orders"),
        F.col("_customer_state_odds"),
        F.col("_category_odds"),
        number(F.col("promised_days")),
        number(F.col("hand_over_days")),
        number(F.col("lines")),
        F.log1p(F.greatest(number(F.col("order_value")), F.lit(0.0))),
        number(F.col("other_region")),
    )
    return rows.select("order_id", *[f.alias(name) for f, name in zip(features, FEATURES, strict=True)])


@dataclass(frozen=True)
class LateForecast:
    """A trained model and the track records that it looks at."""

    model: PipelineModel
    records: DataFrame

    def score(self, orders: DataFrame) -> DataFrame:
        """order_id and late_probability of orders as placed; never NULL, also for unknown sellers."""
        late = vector_to_array("probability")[1]
        return self.model.transform(described(orders, self.records)).select("order_id", F.round(late, PLACES).alias("late_probability"))


def learn_lateness(orders: DataFrame, known: DataFrame) -> LateForecast:
    """Train on orders as placed whose outcomes are known (see ``outcomes``)."""
    learned = orders.join(known, "order_id").checkpoint(eager=True)
    records = track_records(learned).checkpoint(eager=True)
    rows = described(learned, records).join(learned.select("order_id", "late"), "order_id").select(*FEATURES, "late", F.lit(1.0).alias("weight_of_row"))
    # One punctual and one late order without any features, so that both kinds exist however few orders there are.
    both = orders.sparkSession.range(2).select(*[F.lit(0.0).alias(f) for f in FEATURES], F.col("id").cast("int").alias("late"), F.lit(0.01).alias("weight_of_row"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="late", weightCol="weight_of_row", regParam=1e-3, maxIter=200, tol=1e-10)
    return LateForecast(Pipeline(stages=[assembler, regression]).fit(rows.unionByName(both)), records)


def forecast_quality(scored: DataFrame, delivered: DataFrame, records: DataFrame) -> DataFrame:
    """One row on how good the probabilities were, once it is known what became of the orders.

    orders and late_orders with a known outcome; squared_error, the mean squared error of the probability,
    next to constant_error, that of always answering the late share that was learned from; and ranking,
    the share of pairs of a late and a punctual order in which the late one has the higher probability, ties
    counting half. delivered: order_id and is_late.
    """
    known = scored.join(delivered.where("is_late is not null").select("order_id", F.col("is_late").cast("int").alias("_late")), "order_id")
    by_score = known.groupBy("late_probability").agg(F.sum("_late").alias("_l"), F.sum(1 - F.col("_late")).alias("_p")).checkpoint(eager=True)
    ranked = running_totals(by_score, [asc("late_probability")], {"_upto": "_p"})
    p = F.col("late_probability")
    share = records.where("kind = 'all'").agg(F.first("months").alias("_all")).select((_sum(F.col("_all"), "late") / F.nullif(_sum(F.col("_all"), "orders"), F.lit(0))).alias("_share"))
    error = lambda guess: F.sum(F.col("_l") * (1 - guess) ** 2 + F.col("_p") * guess**2) / F.sum(F.col("_l") + F.col("_p"))
    return attach_totals(ranked, share).agg(
        F.coalesce(F.sum(F.col("_l") + F.col("_p")), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("_l"), F.lit(0)).alias("late_orders"),
        error(p).alias("squared_error"),
        error(F.col("_share")).alias("constant_error"),
        (F.sum(F.col("_l") * (F.col("_upto") - F.col("_p") / 2)) / F.nullif(F.sum("_l") * F.sum("_p"), F.lit(0))).alias("ranking"),
    )
