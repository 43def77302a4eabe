"""Alerts for made-up orders whose events arrive over several runs of the query."""

from __future__ import annotations

import datetime as dt

from builders import item, table

from tierlens.operators.staging import stg_order_items
from tierlens.streaming.overdue_alerts import EVENTS, GROUPS, alerts_with_seller, overdue_alerts, start_overdue_alerts


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2018, 1, day, hour)


def placed(order, day, promised):
    return order, at(day), promised and at(promised).date(), None


def arrived(order, day, hour=12):
    return order, at(day, hour), None, at(day).date()


def test_one_alert_on_the_day_after_the_promise(spark, tmp_path):
    items = stg_order_items(table(spark, "order_items", [item("never", 1, "s1", "p", 5, 1)]))
    runs = [
        # The clock reaches the 8th. "early" arrives before it is placed.
        ([placed("never", 1, 5), placed("late", 1, 7), placed("same day", 2, 7), placed("open", 2, 20), placed("settled", 2, None)], {}),
        ([arrived("early", 3), placed("early", 4, 6), arrived("same day", 7, 23), placed("clock", 8, 30)], {"never": 6, "late": 8}),
        # A delivery withdraws no alert, and none is repeated. A promise may have passed when the order is placed.
        ([arrived("late", 9), placed("stale", 9, 3), placed("in one run", 9, 10), arrived("in one run", 12)], {"stale": 4, "in one run": 11}),
        ([arrived("in one run", 12), arrived("never", 20)], {}),
        ([arrived("open", 21, 0)], {"open": 21}),
    ]
    known = {}
    for k, (events, new) in enumerate(runs):
        spark.createDataFrame(events, EVENTS).write.parquet(f"{tmp_path}/events/{k}")
        start_overdue_alerts(spark, f"{tmp_path}/events/*", f"{tmp_path}/alerts", f"{tmp_path}/checkpoint").awaitTermination()
        known |= new
        found = alerts_with_seller(spark, f"{tmp_path}/alerts", items).collect()
        assert sorted((r.order_id, r.alert_date.day) for r in found) == sorted(known.items()), k
    assert {r.order_id: r.seller_id for r in found if r.seller_id} == {"never": "s1"}


def test_orders_share_their_state(spark, tmp_path):
    # Made up for the test: every second order is never delivered.
    orders = [x for k in range(3000) for x in (placed(f"o{k}", 1, 5), arrived(f"o{k}", 4))[: 1 + k % 2]]
    spark.createDataFrame([*orders, placed("clock", 8, 30)], EVENTS).write.parquet(f"{tmp_path}/events")
    found = overdue_alerts(spark.readStream.schema(EVENTS).parquet(f"{tmp_path}/events")).writeStream.format("memory").queryName("shared_state")
    query = found.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r.order_id for r in spark.table("shared_state").collect()} == {f"o{k}" for k in range(0, 3000, 2)}
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= GROUPS
