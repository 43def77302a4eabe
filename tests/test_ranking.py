"""Distributed orderings against brute force on data with heavy ties."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierlens.functions.ranking import asc, dense_rank_global, desc, global_rank, running_totals
from tierlens.operators import marts, reports


def _tied_rows(n=400, seed=7):
    rnd = random.Random(seed)
    return [(f"id{i:04d}", rnd.choice([0, 0, 0, 1, 2, 3]), rnd.choice([None, 1, 2, 2, 3]), rnd.randint(0, 5)) for i in range(n)]


def test_global_rank_equals_plain_window(spark):
    df = spark.createDataFrame(_tied_rows(), "id string, a int, b int, c int")
    order = [asc("a"), asc("b", nulls_last=True), desc("c")]
    got = {r.id: r.rk for r in global_rank(df, order, "rk", partitions=5).collect()}
    w = Window.orderBy(F.col("a").asc(), F.col("b").asc_nulls_last(), F.col("c").desc())
    want = {r.id: r.rk for r in df.select("id", F.rank().over(w).alias("rk")).collect()}
    assert got == want


def test_running_totals_equal_cumulative_sum(spark):
    rows = [(f"id{i:04d}", v) for i, v in enumerate(random.Random(3).choices(range(0, 50), k=300))]
    df = spark.createDataFrame(rows, "id string, v long")
    ranged = running_totals(df, [desc("v"), asc("id")], {"cum": "v"}, partitions=4)
    got = {r.id: r.cum for r in ranged.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, want = 0, {}
    for rid, v in ordered:
        total += v
        want[rid] = total
    assert got == want


def test_dense_rank_has_no_gaps(spark):
    df = spark.createDataFrame([("a", D(3)), ("b", D(1)), ("c", D(3)), ("d", D(7)), ("e", None)], "id string, v decimal(3,2)")
    got = {r.id: r.dr for r in dense_rank_global(df, "v", "dr").collect()}
    assert got == {"a": 2, "b": 1, "c": 2, "d": 3, "e": None}
    with pytest.raises(TypeError):
        dense_rank_global(df.withColumn("v", F.col("v").cast("long")), "v", "dr")


def test_pareto_ties(spark):
    values = [50, 20, 20, 10, 0, 0]
    m = spark.createDataFrame(
        [(f"s{i}", D(v).quantize(D("0.01"))) for i, v in enumerate(values)], "seller_id string, total_revenue decimal(22,2)"
    )
    rows = sorted(marts.revenue_concentration(m).collect(), key=lambda r: r.seller_id)
    assert [r.revenue_rank for r in rows] == [1, 2, 2, 4, 5, 5]
    assert [float(r.cumulative_revenue_pct) for r in rows] == [50, 70, 90, 100, 100, 100]
    assert [float(r.cumulative_seller_pct) for r in rows] == [16.67, 33.33, 33.33, 66.67, 83.33, 83.33]


def test_pareto_zero_total_gives_nulls(spark):
    m = spark.createDataFrame([("a", D("0.00")), ("b", D("0.00"))], "seller_id string, total_revenue decimal(22,2)")
    rows = marts.revenue_concentration(m).collect()
    assert all(r.cumulative_revenue_pct is None and r.cumulative_seller_pct is None for r in rows)


def _eligible(spark, late, score):
    return spark.createDataFrame(
        [(f"s{i}", D(str(a)).quantize(D("0.0001")), D(str(b)).quantize(D("0.01"))) for i, (a, b) in enumerate(zip(late, score))],
        "seller_id string, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)",
    )


def test_spearman_uses_dense_ranks(spark):
    df = _eligible(spark, [0, 0, 0, 0.1, 0.2], [5, 4.5, 4, 3.5, 3])
    row = reports.spearman_correlation(reports.correlation_ranks(df)).first()
    assert row.n == 5
    assert round(row.spearman_r, 4) == -0.8839


def test_spearman_null_on_constant_column(spark):
    df = _eligible(spark, [0.1, 0.1, 0.1], [5, 4, 3])
    assert reports.spearman_correlation(reports.correlation_ranks(df)).first().spearman_r is None


def test_sellers_of_equal_value_are_split_over_tasks(spark):
    """Three quarters of the sellers have no value; their join with the rank must not be one task."""
    metrics = spark.range(40_000).select(
        F.col("id").cast("string").alias("seller_id"), F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0).cast("decimal(22,2)").alias("total_revenue")
    )
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = marts.revenue_concentration(metrics)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    assert {r.revenue_rank for r in rows if r.total_revenue == 0} == {10_000} and len(rows) == 40_000
