"""Half-up rounding, tier boundaries and the rounding traps that decide tiers."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tierlens.config import RiskThresholds
from tierlens.functions.exact import pct, ratio
from tierlens.operators import audit, marts, sellers


@pytest.mark.parametrize(
    "n, d, s, expected",
    [
        (1, 3, 4, D("0.3333")),
        (2, 3, 4, D("0.6667")),
        (1, 8, 2, D("0.13")),
        (5, 2, 0, D("3")),
        (201, 200, 2, D("1.01")),
        (-1, 8, 2, D("-0.13")),
        (7, 0, 2, None),
    ],
)
def test_ratio_half_away_from_zero(spark, n, d, s, expected):
    out = spark.range(1).select(ratio(F.lit(n), F.lit(d), s, 10).alias("r")).first().r
    assert out == expected


def test_pct_null_on_zero_total(spark):
    assert spark.range(1).select(pct(F.lit(5), F.lit(0)).alias("p")).first().p is None


def _metrics(spark, rows):
    return spark.createDataFrame(
        rows, "seller_id string, delivered_orders bigint, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)"
    )


BOUNDARIES = [
    (9, "1.0000", "1.00", "WATCH"),
    (10, "0.0000", "2.99", "HIGH"),
    (10, "0.0000", "3.00", "MEDIUM"),
    (10, "0.3000", "3.49", "MEDIUM"),
    (10, "0.3001", "3.49", "HIGH"),
    (10, "0.3001", "3.50", "MEDIUM"),
    (10, "0.0000", "3.79", "MEDIUM"),
    (10, "0.1000", "3.80", "LOW"),
    (10, "0.1001", "5.00", "MEDIUM"),
    (10, "0.5000", None, "MEDIUM"),
    (10, "0.0000", None, "LOW"),
]


def test_tier_boundaries(spark):
    rows = [(f"s{i}", n, D(late), None if score is None else D(score)) for i, (n, late, score, _) in enumerate(BOUNDARIES)]
    got = {r.seller_id: r.risk_tier for r in marts.risk_tier(_metrics(spark, rows)).collect()}
    assert [got[f"s{i}"] for i in range(len(BOUNDARIES))] == [b[3] for b in BOUNDARIES]


def test_custom_thresholds_move_tiers(spark):
    rows = [("a", 10, D("0.0500"), D("3.90"))]
    strict = RiskThresholds(medium_score=D("4.00"))
    assert marts.risk_tier(_metrics(spark, rows), strict).first().risk_tier == "MEDIUM"
    assert marts.risk_tier(_metrics(spark, rows)).first().risk_tier == "LOW"


def test_double_rounding_keeps_seller_high(spark):
    # 10,000 orders at 3.00 and 10,001 at 2.99: the true mean 2.99499975 rounds to 2.99.
    facts = spark.range(20001).select(
        F.lit("s").alias("seller_id"),
        F.lit(False).alias("is_late"),
        F.when(F.col("id") < 10000, F.lit(D("3.00"))).otherwise(F.lit(D("2.99"))).cast("decimal(3,2)").alias(
            "avg_review_score"
        ),
        F.lit(D("1.00")).cast("decimal(12,2)").alias("total_revenue"),
    )
    counts = spark.createDataFrame([("s", 20001, 0)], "seller_id string, all_orders bigint, cancelled_orders bigint")
    m = sellers.seller_metrics(counts, sellers.seller_performance(facts))
    row = marts.risk_tier(m).first()
    assert row.avg_review_score == D("2.99")
    assert row.risk_tier == "HIGH"


def test_low_rating_denominator_counts_unreviewed(spark):
    facts = spark.createDataFrame(
        [("s", False, D("2.00"), D("1.00")), ("s", False, D("5.00"), D("1.00")), ("s", None, None, D("1.00")), ("s", None, None, D("1.00"))],
        "seller_id string, is_late boolean, avg_review_score decimal(3,2), total_revenue decimal(12,2)",
    )
    counts = spark.createDataFrame([("s", 4, 0)], "seller_id string, all_orders bigint, cancelled_orders bigint")
    row = sellers.seller_metrics(counts, sellers.seller_performance(facts)).first()
    assert (row.avg_review_score, row.low_rating_pct, row.late_delivery_rate) == (D("3.50"), D("0.2500"), D("0.0000"))


def test_percentile_interpolation_rounds_half_up(spark):
    m = spark.createDataFrame(
        [(f"s{i}", 10, D("0.0000"), D(v)) for i, v in enumerate(["1.00", "2.00", "2.01", "5.00"])],
        "seller_id string, delivered_orders bigint, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)",
    )
    row = audit.threshold_percentiles(m).first()
    assert (row.p25_review, row.p50_review, row.p75_review) == (D("1.75"), D("2.01"), D("2.76"))


def test_percentiles_null_on_empty_population(spark):
    m = spark.createDataFrame(
        [("s", 3, D("0.0000"), D("4.00"))],
        "seller_id string, delivered_orders bigint, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)",
    )
    row = audit.threshold_percentiles(m).first()
    assert all(v is None for v in row)
