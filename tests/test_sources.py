"""Readers, views and snapshots: fixed types by name, byte-order marks, atomic publishing."""

from __future__ import annotations

import os

import pytest

from tierlens.plans import jobs, refresh
from tierlens.plans.model import RiskModel
from tierlens.sources import snapshot, tables, views
from tierlens.sources.snapshot import Output


def _write(path: str, data: bytes) -> None:
    with open(path, "wb") as f:
        f.write(data)


def test_lookup_csv_with_byte_order_mark_and_no_final_newline(spark, scratch):
    path = os.path.join(scratch, "lookup.csv")
    # Made-up category names; the file starts with a UTF-8 byte-order mark and has no final newline.
    _write(path, "﻿product_category_name,product_category_name_english\r\nbeleza,beauty\r\nesporte lazer ,sports_leisure".encode())
    df = tables.read_category_translation(spark, path, "csv")
    assert df.columns == ["product_category_name", "product_category_name_english"]
    assert sorted(tuple(r) for r in df.collect()) == [("beleza", "beauty"), ("esporte lazer ", "sports_leisure")]


def test_csv_selects_by_header_and_casts(spark, scratch):
    path = os.path.join(scratch, "items.csv")
    _write(
        path,
        b"extra,seller_id,order_id,order_item_id,product_id,shipping_limit_date,price,freight_value\n"
        b"x,s1,o1,1,p1,2018-01-02 10:00:00,10.50,\n",
    )
    row = tables.read_table(spark, path, "order_items", "csv").first()
    assert row.order_id == "o1" and row.order_item_id == 1 and str(row.price) == "10.50"
    assert row.freight_value is None


def test_missing_column_fails(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    _write(path, b"seller_id,seller_city\ns1,x\n")
    with pytest.raises(tables.MissingColumnError):
        tables.read_table(spark, path, "sellers", "csv")


def test_load_raw_tables_counts_rows_as_read(spark, data_root):
    got = {r.table_name: r.row_count for r in jobs.load_raw_tables(spark, f"{data_root}/sf0.001").collect()}
    assert set(got) == set(tables.RAW_TABLES)
    assert got["order_items"] == spark.read.parquet(f"{data_root}/sf0.001/order_items.parquet").count()


def test_register_views_replaces_definitions(spark, data_root):
    model = RiskModel.from_dir(spark, f"{data_root}/sf0.001")
    names = views.register_views(model.relations())
    views.register_views(model.relations())
    assert len(names) == 11
    assert spark.sql("SELECT COUNT(*) AS n FROM seller_risk_scorecard").first().n == model.seller_risk_scorecard.count()


def test_snapshot_survives_a_stopped_run(spark, scratch):
    root = os.path.join(scratch, "snap")
    first = snapshot.publish(spark, root, {"t": Output(spark.range(3))})
    assert {r.relation: r.row_count for r in first.collect()} == {"t": 3}
    # A run that wrote its relation but stopped before committing is never visible.
    snapshot.write_relation(snapshot.run_path(root, snapshot.new_run_id(), "t"), Output(spark.range(7)))
    assert snapshot.read_published(spark, root, "t").count() == 3
    snapshot.publish(spark, root, {"t": Output(spark.range(5))})
    assert snapshot.read_published(spark, root, "t").count() == 5


def test_publish_report_marts_writes_partitioned_facts(spark, data_root, scratch):
    root = os.path.join(scratch, "report")
    model = RiskModel.from_dir(spark, f"{data_root}/sf0.001")
    counts = {r.relation: r.row_count for r in refresh.publish_report_marts(model, root).collect()}
    assert set(counts) == set(refresh.REPORT_RELATIONS)
    run = snapshot.current_run(spark, root)
    facts_dir = snapshot.run_path(root, run, "order_facts")
    assert any(name.startswith("order_year_month=") for name in os.listdir(facts_dir))
    fresh = RiskModel.from_dir(spark, f"{data_root}/sf0.001")
    assert counts["order_facts"] == fresh.order_facts.count()
    assert counts["seller_risk_scorecard"] == fresh.seller_risk_scorecard.count()


def test_daily_refresh_publishes_every_result(spark, data_root, scratch):
    root = os.path.join(scratch, "daily")
    counts = {r.relation: r.row_count for r in refresh.daily_risk_refresh(spark, f"{data_root}/sf0.001", root).collect()}
    assert counts["audit_keys"] == 7 and counts["check_grain"] == 4 and counts["check_row_counts"] == 7
    assert set(refresh.REPORT_RELATIONS) <= set(counts)
