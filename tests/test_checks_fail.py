"""Each check reports the defect it guards against when given corrupted input (made up here)."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from tierlens.operators import checks


def test_grain_reports_duplicate_keys(spark):
    df = spark.createDataFrame([("o1",), ("o1",), ("o2",)], "order_id string")
    row = checks.check_grain([("order_facts", df, "order_id")]).first()
    assert (row.row_count, row.distinct_keys, row.surplus) == (3, 2, 1)


def test_same_day_check_reports_late_flag(spark):
    facts = spark.createDataFrame(
        [(D("0.0"), True), (D("0.0"), False), (D("1.0"), True)], "delivery_days_vs_estimate decimal(8,1), is_late boolean"
    )
    got = {r.is_late: r.orders for r in checks.check_same_day_not_late(facts).collect()}
    assert got == {True: 1, False: 1}


def test_category_share_check_counts_misses(spark):
    df = spark.createDataFrame(
        [("a", D("60.00")), ("a", D("40.00")), ("b", D("60.00")), ("b", D("30.00")), (None, D("99.98"))],
        "category_en string, pct_of_category_revenue decimal(5,2)",
    )
    assert checks.check_category_shares(df).first().invalid_categories == 2


def test_completeness_counts_placeholders(spark):
    products = spark.createDataFrame([("p1", "Unknown"), ("p2", "x")], "product_id string, product_category_en string")
    scorecard = spark.createDataFrame([("s1", None), ("s2", "LOW")], "seller_id string, risk_tier string")
    pareto = spark.createDataFrame(
        [("s1", D("1.00"), None, D("50.00"))],
        "seller_id string, total_revenue decimal(22,2), cumulative_revenue_pct decimal(5,2), cumulative_seller_pct decimal(5,2)",
    )
    cats = spark.createDataFrame([("  ",), (None,), ("ok",)], "category_en string")
    got = {r.check_type: r.bad_rows for r in checks.check_completeness(products, scorecard, pareto, cats).collect()}
    assert got == {"unknown_products": 1, "missing_tiers": 1, "pareto_nulls": 1, "empty_categories": 2}


def test_row_counts_show_lost_and_repeated_rows(spark):
    relation = lambda n: spark.range(n).select(F.col("id").cast("string").alias("order_id"))
    found = {"stg_orders": 3, "stg_order_items": 1, "stg_products": 0, "stg_reviews": 3, "stg_sellers": 1, "order_facts": 4, "seller_metrics": 1}
    orders = spark.createDataFrame([("delivered",)] * 5 + [("canceled",)], "order_status string")
    reviews = spark.createDataFrame([("a",), ("a",), ("b",)], "order_id string")
    got = {r.relation: (r.row_count, r.expected_count) for r in checks.check_row_counts({k: relation(n) for k, n in found.items()}, orders, reviews).collect()}
    assert got["stg_orders"] == (3, 5) and got["stg_reviews"] == (3, 2) and got["order_facts"] == (4, 3)
    assert got["stg_products"] == (0, None)


SELLER_VALUES = "seller_id string, total_revenue decimal(22,2)"


def test_ranges_show_impossible_values(spark):
    items = spark.createDataFrame([(D("-5.00"),), (D("9.00"),)], "total_item_revenue decimal(12,2)")
    metrics = spark.createDataFrame([(D("0.50"),), (D("4.50"),), (None,)], "avg_review_score decimal(3,2)")
    got = {r.column_name: tuple(r)[1:] for r in checks.check_value_ranges(items, metrics).collect()}
    assert got == {"total_item_revenue": (-5.0, 9.0, None), "avg_review_score": (0.5, 4.5, 2.5)}


def test_median_shows_that_most_sellers_are_late(spark):
    rates = spark.createDataFrame([(D("0.0000"),), (D("0.9000"),), (D("1.0000"),), (D("0.9500"),)], "late_delivery_rate decimal(5,4)")
    assert checks.check_median_late_rate(rates).first().median_late_rate == 0.925


def test_reconciliation_shows_value_missing_from_a_mart(spark):
    whole = spark.createDataFrame([("a", D("10.40")), ("b", D("5.00"))], SELLER_VALUES)
    got = checks.check_revenue_reconciliation(whole.where("seller_id = 'a'"), whole, whole.union(whole), whole, whole).collect()
    assert {r.relation: (r.mart_revenue, r.source_revenue) for r in got} == {"seller_risk_scorecard": (10, 15), "revenue_concentration": (15, 15), "category_risk": (31, 15)}


def test_shares_and_curves_show_where_they_end(spark):
    shares = spark.createDataFrame([(D("60.00"),), (D("25.00"),)], "revenue_share_pct decimal(5,2)")
    assert checks.check_share_total(shares).first().total_share == 85
    curve = spark.createDataFrame([(D("40.00"), D("50.00")), (D("97.00"), D("99.00"))], "cumulative_revenue_pct decimal(5,2), cumulative_seller_pct decimal(5,2)")
    assert tuple(checks.check_pareto_completion(curve).first()) == (97, 99)


def test_distribution_shows_sellers_without_a_tier(spark):
    tiers = spark.createDataFrame([("LOW",), ("LOW",), (None,)], "risk_tier string")
    assert {tuple(r) for r in checks.tier_distribution(tiers).collect()} == {("LOW", 2, D("66.7")), (None, 1, D("33.3"))}
