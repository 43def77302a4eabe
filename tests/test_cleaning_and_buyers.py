"""Rows set aside, and buyers of any period, on made-up rows and against exact counts."""

from __future__ import annotations

import datetime as dt

import oracle
import pytest
from builders import order, table
from pyspark.sql import functions as F

from tierlens.operators import buyers
from tierlens.plans import jobs, refresh
from tierlens.sources import snapshot


@pytest.mark.parametrize("folder", ["odd"])
def test_rebuild_writes_everything_and_cleaning_twice_changes_nothing(spark, data_root, tmp_path, folder):
    first = jobs.cleaned_scorecard_rebuild(spark, f"{data_root}/{folder}", str(tmp_path / "a"))
    read = lambda name: snapshot.read_published(spark, str(tmp_path / "a"), name)
    raw = jobs._with_whole_reviews(spark, f"{data_root}/{folder}").tables
    for name in refresh.SIFTED:
        aside = read(f"{name}_set_aside")
        assert read(name).count() + aside.agg(F.sum("copies")).first()[0] == raw[name].count()
        assert {r[0] for r in aside.select("reason").distinct().collect()} <= {"repeated", "unknown order"}
    assert read("seller_risk_scorecard").count() == first.count()
    cleaned = {**raw, **{name: read(name) for name in ("shop_orders", *refresh.SIFTED)}}
    again = refresh.cleaned_scorecard_rebuild(cleaned, str(tmp_path / "b"))
    assert again.where("not (risk_tier <=> clean_risk_tier) or total_revenue != clean_total_revenue").count() == 0
    assert again.select("seller_id", "clean_risk_tier", "clean_total_revenue").exceptAll(first.select("seller_id", "clean_risk_tier", "clean_total_revenue")).count() == 0


EXACT_BUYERS = """
WITH sold AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, customer_unique_id AS buyer
    FROM shop_orders LEFT JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold)
SELECT a.month, b.month, count(DISTINCT buyer)
FROM months a JOIN months b ON a.month <= b.month LEFT JOIN sold s ON s.month BETWEEN a.month AND b.month
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_buyers_of_every_period(spark, data_root, tmp_path, folder):
    exact = {r[:2]: r[2] for r in oracle.duck(f"{data_root}/{folder}").execute(EXACT_BUYERS).fetchall()}
    got = {(r.start_month, r.end_month): r.buyers for r in jobs.buyers_for_any_period(spark, f"{data_root}/{folder}", str(tmp_path)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_months_without_buyers_and_no_orders_at_all(spark):
    month = lambda m: dt.date(2018, m, 1)
    orders = spark.createDataFrame([("a", month(1)), ("a", month(1)), ("b", month(4)), ("x", month(2))], "customer_id string, order_year_month date")
    people = spark.createDataFrame([("a", "p"), ("b", "p")], "customer_id string, customer_unique_id string")
    got = {(r.start_month.month, r.end_month.month): r.buyers for r in buyers.buyers_between(buyers.monthly_buyers(orders, people)).collect()}
    assert got == {(s, e): int(s == 1 or e == 4) for s in range(1, 5) for e in range(s, 5)}
    assert buyers.buyers_between(buyers.monthly_buyers(orders.limit(0), people)).count() == 0
