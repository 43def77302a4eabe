"""Plan shape and determinism: no Python UDFs, pushed filters, stable results under repartitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from tierlens.plans import jobs
from tierlens.plans.model import RiskModel


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def model(spark, data_root):
    return RiskModel.from_dir(spark, f"{data_root}/sf0.01")


def test_no_python_udf_in_core_relations(model):
    for name, df in model.relations().items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_status_filter_reaches_the_scan(model):
    plan = _plan(model.stg_orders)
    assert "EqualTo(order_status,delivered)" in plan
    assert "IsNotNull(order_delivered_customer_date)" in plan


def test_scan_reads_only_needed_columns(model):
    plan = _plan(model.stg_reviews)
    assert "ReadSchema: struct<order_id:string,review_score:int>" in plan


def test_scorecard_is_stable_under_partition_count(spark, data_root):
    def rows():
        return sorted(tuple(r) for r in jobs.seller_risk_scorecard(spark, f"{data_root}/sf0.01").collect())

    base = rows()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert rows() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_tier_history_last_month_matches_scorecard(spark, data_root):
    d = f"{data_root}/sf0.01"
    hist = jobs.seller_tier_history(spark, d)
    last = hist.agg({"as_of_month": "max"}).first()[0]
    got = {r.seller_id: (r.delivered_orders, r.late_delivery_rate, r.avg_review_score, r.risk_tier) for r in hist.where(hist.as_of_month == last).collect()}
    card = {
        r.seller_id: (r.delivered_orders, r.late_delivery_rate, r.avg_review_score, r.risk_tier)
        for r in jobs.seller_risk_scorecard(spark, d).collect()
    }
    assert got == card


def test_approximations_stay_within_their_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.seller_id: r for r in jobs.seller_metrics(spark, d).collect()}
    approx = {r.seller_id: r for r in jobs.approx_seller_order_counts(spark, d).collect()}
    assert set(exact) == set(approx)
    for s, a in approx.items():
        assert abs(a.all_orders - exact[s].all_orders) <= max(1, 0.05 * exact[s].all_orders)
        canceled = round(exact[s].cancellation_rate * exact[s].all_orders)
        assert abs(a.cancelled_orders - canceled) <= max(1, 0.05 * canceled)
    metrics = [r for r in exact.values() if r.delivered_orders >= 10]
    q = jobs.approx_threshold_percentiles(spark, d).first()
    for column, quartiles in (("avg_review_score", (q.p25_review, q.p50_review, q.p75_review)), ("late_delivery_rate", (q.p25_late, q.p50_late, q.p75_late))):
        values = sorted(r[column] for r in metrics if r[column] is not None)
        n = len(values)
        for p, v in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert values[max(0, int((p - 0.01) * (n - 1)) - 1)] <= v <= values[min(n - 1, int((p + 0.01) * (n - 1)) + 1)]


def test_rows_of_other_keys_are_dropped_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from tierlens.functions.joins import rows_of_keys

    rows = spark.range(20_000).select(F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"), "id")
    keys = rows.where("id % 40 = 0").select("order_id")
    for few in (0, 1000):
        found = rows_of_keys(rows, keys, "order_id", 500, few)
        assert found.columns == rows.columns
        assert sorted(r.id for r in found.collect()) == list(range(0, 20_000, 40))
    plan = rows_of_keys(rows, keys, "order_id", 500, 0)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert ["bit_get" in line for line in joins] == [False, True], plan


def test_filter_by_many_keys_keeps_whole_keys_without_a_shuffle(spark):
    from pyspark.sql import functions as F

    from tierlens.functions.joins import key_filter

    rows = spark.range(20_000).select(F.concat(F.lit("o"), (F.col("id") % 4000).cast("string")).alias("order_id"), "id")
    rows = rows.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("order_id"), "id"))
    keys = rows.where("id % 40 = 0").select("order_id")
    wanted = {r.order_id for r in keys.collect()} - {None}
    for few in (0, 1000):
        kept = key_filter(keys, "order_id", 501, few)(rows)
        assert kept.columns == rows.columns
        found = {r.order_id: r["count"] for r in kept.groupBy("order_id").count().collect()}
        assert wanted <= set(found) and None not in found and set(found.values()) == {5}
        assert len(found) <= (len(wanted) if few else 1000)
        assert "hashpartitioning" not in _plan(kept)


def test_tasks_of_large_tables_get_bounded_parts(spark):
    from builders import item, table

    from tierlens.functions.joins import parts_for
    from tierlens.operators.facts import order_item_summary
    from tierlens.operators.staging import stg_order_items

    assert parts_for(spark.range(1000)) is None
    assert parts_for(spark.range(1000), 10) == 100
    assert parts_for(spark.range(1000), 100) == max(10, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lines = stg_order_items(table(spark, "order_items", [item(f"o{i}", 1, "s1", "p1", 5, 1) for i in range(50)]))
    dealt = order_item_summary(lines, parts=20)
    assert dealt.rdd.getNumPartitions() == 20
    assert sorted(dealt.collect()) == sorted(order_item_summary(lines).collect())
