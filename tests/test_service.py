"""Service reports on a few made-up orders, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from builders import item, money, order, table

from tierlens.operators import service
from tierlens.operators.staging import stg_order_items

FACTS = "order_id string, seller_id string, order_year_month date, is_late boolean, avg_review_score decimal(3,2), customer_state string"


def month(m: int) -> dt.date:
    return dt.date(2018, m, 1)


def test_region_is_compared_with_its_sellers_everywhere(spark):
    rows = [
        ("o1", "s1", month(1), True, D("2.00"), "SP"),
        ("o2", "s1", month(1), False, None, "RJ"),
        ("o3", "s1", month(1), None, D("4.01"), "SP"),
        ("o4", None, month(1), True, None, "SP"),
        ("o5", None, month(1), False, None, None),
    ]
    got = {r[0]: tuple(r[1:4]) + (r[4] and round(r[4], 9),) for r in service.customer_region_service(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {
        "SP": (3, D("0.3333"), D("3.01"), round(2 / 3, 9)),
        "RJ": (1, D("1.0000"), None, round(2 / 3, 9)),
        None: (1, D("1.0000"), None, None),
    }


def test_lines_and_payments_sent_twice_count_once(spark):
    orders = table(spark, "shop_orders", [order(o, "c", "created", None, None, None) for o in ("o1", "o2", "o3")])
    line = item("o1", 1, "s", "p", 10, None)
    items = table(spark, "order_items", [line, line, item("o1", 2, "s", "p", 10, 1), item("unknown", 1, "s", "p", 5, 5)])
    paid = ("o1", 1, "card", 1, money(20))
    payments = table(spark, "order_payments", [paid, paid, ("o2", 1, "voucher", 1, money(3))])
    got = {r[0]: tuple(r[1:]) for r in service.payment_value_reconciliation(orders, items, payments).collect()}
    assert got == {"o1": (21, 20, -1, True), "o2": (0, 3, 3, False), "o3": (0, 0, 0, False)}


def test_run_of_late_months_skips_empty_ones_and_ends_at_a_good_one(spark):
    def orders(seller, m, late, punctual):
        return [("o", seller, month(m), i < late, None, None) for i in range(late + punctual)]

    rows = orders("run", 1, 1, 9) + orders("run", 2, 2, 9) + orders("run", 5, 1, 0)  # exactly 10 % in January
    rows += orders("mended", 1, 5, 0) + orders("mended", 2, 0, 5) + orders("low", 1, 5, 0)
    tiers = spark.createDataFrame([("run", "MEDIUM", D(7)), ("mended", "MEDIUM", D(7)), ("low", "LOW", D(7))], "seller_id string, risk_tier string, total_revenue decimal(22,2)")
    got = service.escalation_candidates(spark.createDataFrame(rows, FACTS), tiers).collect()
    assert [tuple(r) for r in got] == [("run", month(2), month(5), 2, D("7.00"))]


def test_overdue_on_a_chosen_day(spark):
    day = lambda status, delivered, estimated, oid: order(oid, "c", status, "2018-01-01 10:00:00", delivered, estimated)
    orders = table(
        spark,
        "shop_orders",
        [
            day("shipped", None, "2018-01-10 00:00:00", "open"),
            day("delivered", "2018-01-13 01:00:00", "2018-01-11 00:00:00", "came later"),
            day("delivered", "2018-01-12 23:00:00", "2018-01-11 00:00:00", "came that day"),
            day("delivered", None, "2018-01-10 00:00:00", "untimed"),
            day("canceled", None, "2018-01-10 00:00:00", "canceled"),
            day("shipped", None, "2018-01-12 00:00:00", "due that day"),
            day("shipped", None, None, "no promise"),
            day(None, None, "2018-01-10 00:00:00", "unknown"),
        ],
    )
    lines = stg_order_items(table(spark, "order_items", [item("open", 1, "s1", "p", 5, 1), item("open", 2, "s2", "p", 3, 1)]))
    got = {r[0]: tuple(r[1:]) for r in service.overdue_orders(orders, lines, dt.date(2018, 1, 12)).collect()}
    assert got == {"open": ("s1", "shipped", 2, D("10.00")), "came later": (None, "delivered", 1, None), "unknown": (None, None, 2, None)}
