"""The forecast of late deliveries: how good it is, what it may not look at, and that it can be kept."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import item, order, table
from pyspark.sql import functions as F

from tierlens.operators.forecast import described, forecast_quality, orders_as_placed, track_records
from tierlens.operators.staging import stg_order_items
from tierlens.plans import forecasts
from tierlens.sources import snapshot
from tierlens.sources.tables import load_tables

CUTOFF = dt.date(2018, 6, 1)


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    """Tables, the folder of a forecast and its probabilities."""
    tables, root = load_tables(spark, f"{data_root}/sf0.1"), str(tmp_path_factory.mktemp("forecast"))
    return tables, root, forecasts.late_delivery_forecast(tables, CUTOFF, root)


def test_late_orders_stand_out(spark, trained):
    tables, root, scores = trained
    placed = tables["shop_orders"].where(F.to_date("order_purchase_timestamp") >= F.lit(CUTOFF))
    got = scores.agg(F.count("*"), F.count_distinct("order_id"), F.min("late_probability"), F.max("late_probability")).first()
    assert got[0] == got[1] == placed.count() and 0 <= got[2] < got[3] <= 1
    assert scores.where("late_probability is null").count() == 0
    quality = snapshot.read_published(spark, root, "quality").first()
    assert quality.late_orders > 500 and quality.ranking > 0.6 and quality.squared_error < quality.constant_error


def test_what_becomes_of_scored_orders_changes_nothing(spark, trained, tmp_path):
    tables, _, scores = trained
    new = F.to_date("order_purchase_timestamp") >= F.lit(CUTOFF)
    orders = tables["shop_orders"]
    changed = orders.select(
        *[
            F.when(new, value.cast(orders.schema[name].dataType)).otherwise(F.col(name)).alias(name) if value is not None else name
            for name in orders.columns
            for value in [{"order_status": F.lit("delivered"), "order_approved_at": F.lit(None), "order_delivered_carrier_date": F.lit(None), "order_delivered_customer_date": F.lit("2017-03-01 10:00:00")}.get(name)]
        ]
    )
    again = forecasts.late_delivery_forecast({**tables, "shop_orders": changed}, CUTOFF, str(tmp_path))
    both = scores.join(again.withColumnRenamed("late_probability", "again"), "order_id")
    assert both.count() == scores.count()
    assert both.agg(F.max(F.abs(F.col("late_probability") - F.col("again")))).first()[0] < 2e-6


def test_kept_forecast_scores_later_orders(spark, trained):
    tables, root, scores = trained
    new = {
        **tables,
        "shop_orders": tables["shop_orders"].where(F.to_date("order_purchase_timestamp") >= F.lit(CUTOFF)).limit(50).union(
            table(spark, "shop_orders", [order("new", "nobody", "created", "2019-01-05 10:00:00", None, None), order("other", "nobody", "created", "2019-01-05 10:00:00", None, "2019-01-20 00:00:00")])
        ),
        "order_items": tables["order_items"].union(table(spark, "order_items", [item("other", 1, "new seller", "no product", None, None)])),
    }
    got = {r[0]: r[1] for r in forecasts.load_forecast(spark, root).score(orders_as_placed(new, stg_order_items(new["order_items"]))).collect()}
    known = {r[0]: r[1] for r in scores.where(F.col("order_id").isin(list(got))).collect()}
    assert len(got) == 52 and len(known) == 50
    assert all(abs(got[i] - known[i]) < 2e-6 for i in known) and 0 < got["new"] < 1 and 0 < got["other"] < 1


def test_records_only_show_months_before_the_order(spark):
    rows = [("a", dt.date(2018, 1, 1), 1), ("b", dt.date(2018, 2, 1), 0), ("c", dt.date(2018, 2, 1), 1)]
    learned = spark.createDataFrame(rows, "order_id string, month date, late int").select("*", F.lit("s").alias("seller_id"), F.lit(None).cast("string").alias("customer_state"), F.lit("toys").alias("category"))
    records = track_records(learned)
    assert {(r.kind, r.key): [tuple(m)[1:] for m in r.months] for r in records.collect()} == {k: [(1, 1), (2, 1)] for k in [("all", ""), ("seller_id", "s"), ("category", "toys")]}
    # One order is seen from February on, three from March on.
    asked = spark.createDataFrame([(str(m), dt.date(2018, m, 15)) for m in (1, 2, 3)], "order_id string, placed date").selectExpr(
        "*", "'s' seller_id", "'x' customer_state", "'toys' category", "1 promised_days", "1 hand_over_days", "1 lines", "1 order_value", "0 other_region"
    )
    got = {r.order_id: round(2.718281828459045**r.seller_orders - 1, 6) for r in described(asked, records).collect()}
    assert got == {"1": 0, "2": 1, "3": 3}


def test_quality_by_hand(spark):
    scored = spark.createDataFrame([("a", 0.8), ("b", 0.5), ("c", 0.5), ("d", 0.1), ("e", 0.9)], "order_id string, late_probability double")
    delivered = spark.createDataFrame([("a", True), ("b", True), ("c", False), ("d", False), ("e", None)], "order_id string, is_late boolean")
    records = spark.createDataFrame([("all", "", [(dt.date(2018, 1, 1), 4, 1)])], "kind string, key string, months array<struct<month date, orders long, late long>>")
    got = forecast_quality(scored, delivered, records).first()
    assert (got.orders, got.late_orders) == (4, 2)
    assert got.squared_error == pytest.approx((0.04 + 0.25 + 0.25 + 0.01) / 4) and got.constant_error == pytest.approx((2 * 0.75**2 + 2 * 0.25**2) / 4)
    # a beats c and d, b ties with c and beats d.
    assert got.ranking == pytest.approx(3.5 / 4)


def test_nothing_to_learn_from_gives_even_odds(spark, tmp_path, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    got = forecasts.late_delivery_forecast(tables, dt.date(2010, 1, 1), os.path.join(tmp_path, "x"))
    assert got.count() == tables["shop_orders"].count() and {r[0] for r in got.select("late_probability").distinct().collect()} == {0.5}
