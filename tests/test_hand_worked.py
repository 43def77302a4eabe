"""A five-order pipeline worked out by hand: attribution ties, NULL handling and the scorecard."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from builders import item, order, tables

from tierlens.plans.model import RiskModel


@pytest.fixture(scope="module")
def model(spark):
    # Made-up orders: o1 splits 70/70 between two sellers, o2 ties two categories at 30,
    # o3 is canceled, o4 has no delivery time, o5 has no lines and an unknown customer.
    orders = [
        order("o1", "c1", "delivered", "2018-03-01 10:00:00", "2018-03-10 18:00:00", "2018-03-10 00:00:00"),
        order("o2", "c1", "delivered", "2018-03-31 23:00:00", "2018-04-12 01:00:00", "2018-04-10 00:00:00"),
        order("o3", "c1", "canceled", "2018-04-01 09:00:00", None, "2018-04-20 00:00:00"),
        order("o4", "c1", "delivered", "2018-04-01 09:00:00", None, "2018-04-20 00:00:00"),
        order("o5", "c9", "delivered", "2018-04-02 09:00:00", "2018-04-05 09:00:00", None),
    ]
    items = [
        item("o1", 1, "s1", "p1", 60, 10),
        item("o1", 2, "s2", "p2", 40, 5),
        item("o1", 3, "s2", "p2", 20, 5),
        item("o2", 1, "s1", "p2", 30, None),
        item("o2", 2, "s1", "p3", 25, 5),
        item("o3", 1, "s1", "p1", 10, 0),
        item("o4", 1, "s3", "p1", 5, 0),
    ]
    reviews = [("o1", 5), ("o1", 4), ("o1", 4), ("o3", 1)]
    products = [("p1", "alfa"), ("p2", "beta"), ("p3", None)]
    translation = [("alfa", "alpha")]
    customers = [("c1", "SP")]
    return RiskModel(tables(spark, orders, items, reviews, products, translation, customers))


def test_order_facts(model):
    rows = {r.order_id: r for r in model.order_facts.collect()}
    assert set(rows) == {"o1", "o2", "o5"}
    o1, o2, o5 = rows["o1"], rows["o2"], rows["o5"]
    assert (o1.seller_id, o1.total_revenue, o1.avg_review_score) == ("s1", D("140.00"), D("4.33"))
    assert (o1.delivery_days_total, o1.delivery_days_vs_estimate, o1.is_late) == (D("9.0"), D("0.0"), False)
    assert (o1.product_category_en, o1.customer_state, o1.order_year_month) == ("alpha", "SP", dt.date(2018, 3, 1))
    assert (o2.seller_id, o2.total_revenue, o2.avg_review_score) == ("s1", D("60.00"), None)
    assert (o2.delivery_days_total, o2.delivery_days_vs_estimate, o2.is_late) == (D("12.0"), D("-2.0"), True)
    assert o2.product_category_en == "Unknown"
    assert o2.order_year_month == dt.date(2018, 3, 1)
    assert (o5.seller_id, o5.total_revenue, o5.is_late, o5.delivery_days_vs_estimate) == (None, None, None, None)
    assert o5.delivery_days_total == D("3.0")
    assert (o5.product_category_en, o5.customer_state) == (None, None)


def test_scorecard(model):
    rows = {r.seller_id: r for r in model.seller_risk_scorecard.collect()}
    assert set(rows) == {"s1", "s2", "s3"}
    s1, s2, s3 = rows["s1"], rows["s2"], rows["s3"]
    assert (s1.all_orders, s1.delivered_orders, s1.cancellation_rate) == (3, 2, D("0.3333"))
    assert (s1.late_delivery_count, s1.late_delivery_rate, s1.avg_review_score) == (1, D("0.5000"), D("4.33"))
    assert (s1.low_rating_pct, s1.total_revenue, s1.revenue_share_pct, s1.risk_rank) == (
        D("0.0000"),
        D("200.00"),
        D("100.00"),
        1,
    )
    for s in (s2, s3):
        assert (s.all_orders, s.delivered_orders, s.cancellation_rate, s.late_delivery_rate) == (1, 0, D("0"), D("0"))
        assert (s.avg_review_score, s.low_rating_pct, s.total_revenue, s.revenue_share_pct) == (
            None,
            None,
            D("0.00"),
            D("0.00"),
        )
        assert s.risk_rank == 2
    assert {r.risk_tier for r in rows.values()} == {"WATCH"}
    assert all(r.revenue_at_risk is None for r in rows.values())


def test_primary_category_tie_prefers_names_in_binary_order(model):
    from tierlens.operators import facts as fx

    rows = {r.order_id: r for r in fx.primary_category(model.stg_order_items, model.stg_products).collect()}
    assert rows["o2"].product_category_en == "Unknown"
    assert rows["o1"].seller_id == "s1"
