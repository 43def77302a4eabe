"""Job parameters with other values than the defaults, and data without any delivered order."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from builders import order, tables

from tierlens.config import RiskThresholds
from tierlens.operators import checks, marts, reports
from tierlens.plans import jobs, refresh
from tierlens.plans.model import RiskModel
from tierlens.sources import snapshot


def pareto(spark):
    rows = [("a", 50, 50, 25), ("b", 30, 80, 50), ("c", 15, 95, 75), ("d", 5, 100, 100)]
    return spark.createDataFrame(
        [(s, D(v), D(c), D(p)) for s, v, c, p in rows],
        "seller_id string, total_revenue decimal(22,2), cumulative_revenue_pct decimal(5,2), cumulative_seller_pct decimal(5,2)",
    )


def test_targets_and_top_share(spark):
    got = reports.pareto_thresholds(pareto(spark), (30, 95)).collect()
    assert {(r.target_pct, r.sellers, r.seller_pct) for r in got} == {(30, 1, D("25.00")), (95, 3, D("75.00"))}
    tiers = spark.createDataFrame([("a", "HIGH"), ("b", "LOW"), ("c", "LOW"), ("d", "LOW")], "seller_id string, risk_tier string")
    got = reports.top_pareto_by_tier(pareto(spark), tiers, 75).collect()
    assert {(r.risk_tier, r.sellers, r.gmv) for r in got} == {("HIGH", 1, D("50.00")), ("LOW", 2, D("45.00"))}


def test_score_bins(spark):
    scores = spark.createDataFrame([(D("4.49"),), (D("4.50"),), (D("4.74"),), (None,)], "avg_review_score decimal(3,2)")
    assert {(r.bin_start, r.sellers) for r in reports.review_score_distribution(scores, 0.25).collect()} == {(D("4.25"), 1), (D("4.50"), 2)}
    for width in (0.125, 0.005, 0, -1):
        with pytest.raises(ValueError):
            reports.review_score_distribution(scores, width)


def test_limits(spark):
    sellers = spark.createDataFrame([("a", D("0.15"), D("4.5")), ("b", D("0.10"), D("4.5")), ("c", D("0.5"), D("4.2"))], "seller_id string, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)")
    assert [r.seller_id for r in reports.late_but_well_reviewed(sellers, 0.1, 4.2).collect()] == ["a"]
    shares = spark.createDataFrame([("x", D("99.95")), ("y", D("100.00"))], "category_en string, pct_of_category_revenue decimal(5,2)")
    assert [checks.check_category_shares(shares, tol).first()[0] for tol in (0.01, 0.1)] == [1, 0]


def test_float_thresholds(spark):
    sellers = spark.createDataFrame([("a", 5, D("0.2"), D("4.0")), ("b", 5, D("0.0"), D("4.0"))], "seller_id string, delivered_orders int, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)")
    tiers = marts.risk_tier(sellers, RiskThresholds(min_orders=5, high_score=3.0, dual_late=0.15, dual_score=4.5, medium_late=0.1, medium_score=3.8))
    assert {r.seller_id: r.risk_tier for r in tiers.collect()} == {"a": "HIGH", "b": "LOW"}


def test_no_delivered_order(spark, scratch):
    raw = tables(spark, [order("o1", "c1", "created", "2018-03-01 10:00:00", None, None)], [], [], [], [], [("c1", "SP")])
    counts = {r.relation: r.row_count for r in refresh.publish_report_marts(RiskModel(raw), scratch).collect()}
    assert set(counts.values()) == {0}


def test_published_relations_equal_the_model(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    model = RiskModel.from_dir(spark, folder)
    refresh.publish_report_marts(model, scratch)
    for name in ("seller_risk_scorecard", "category_risk", "seller_correlation"):
        published = snapshot.read_published(spark, scratch, name)
        assert sorted(published.collect(), key=str) == sorted(getattr(jobs, name)(spark, folder).collect(), key=str)


def test_seller_figures_read_neither_products_nor_customers(spark, data_root):
    facts = RiskModel.from_dir(spark, f"{data_root}/sf0.001").seller_facts
    files = " ".join(facts.inputFiles())
    assert "order_items" in files and "products" not in files and "customers" not in files
