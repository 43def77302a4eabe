"""Whole-run jobs: publish the report snapshot, the daily refresh, and the rebuild on cleaned tables.

All write into a new versioned snapshot (see ``tierlens.sources.snapshot``) and commit it only
when every relation is written. The order facts are written first and read back, and the seller
metrics are checkpointed, so every downstream relation starts from materialised data instead of
re-running the item-level work once per output.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators import audit, checks, cleaning, marts
from tierlens.plans.model import RiskModel
from tierlens.sources import snapshot
from tierlens.sources.snapshot import Output
from tierlens.sources.tables import load_tables

REPORT_RELATIONS = ("seller_risk_scorecard", "revenue_concentration", "category_risk", "seller_correlation", "order_facts")

# Result writes submitted at once; Spark runs jobs from several threads side by side.
CONCURRENT_WRITES = 4


def _write_all(root: str, run_id: str, outputs: Mapping[str, Output]) -> None:
    """Write every output of a run, several jobs at a time; any failure raises before the commit."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(snapshot.write_relation, snapshot.run_path(root, run_id, name), out)
            for name, out in outputs.items()
        ]
        for f in futures:
            f.result()


def _write_facts_first(model: RiskModel, root: str, run_id: str) -> None:
    path = snapshot.run_path(root, run_id, "order_facts")
    snapshot.write_relation(path, Output(model.order_facts_plan, ("order_year_month",)))
    written = snapshot.read_back(path, model.order_facts_plan)
    model.pin("order_facts", written)
    model.pin("seller_facts", written)


def publish_report_marts(model: RiskModel, root: str) -> DataFrame:
    """Write the four marts and the order facts (partitioned by purchase month) as one snapshot."""
    spark = model.order_facts_plan.sparkSession
    run_id = snapshot.new_run_id()
    _write_facts_first(model, root, run_id)
    rels = model.relations()
    _write_all(root, run_id, {name: Output(rels[name]) for name in REPORT_RELATIONS[:-1]})
    snapshot.commit(spark, root, run_id, list(REPORT_RELATIONS))
    return snapshot.published_counts(root, run_id, {name: rels[name] for name in REPORT_RELATIONS})


def refresh_outputs(model: RiskModel) -> dict[str, DataFrame]:
    """Audit and check results of a refresh, by job name (the report relations come separately)."""
    m = model
    t = m.tables
    return {
        "audit_keys": audit.audit_keys(t),
        "audit_nulls": audit.audit_nulls(t),
        "threshold_percentiles": audit.threshold_percentiles(m.seller_metrics),
        "check_row_counts": checks.check_row_counts(m.relations(), t["shop_orders"], t["order_reviews"]),
        "check_value_ranges": checks.check_value_ranges(m.stg_order_items, m.seller_metrics),
        "check_median_late_rate": checks.check_median_late_rate(m.seller_metrics),
        "check_grain": checks.check_grain(
            [
                ("order_facts", m.order_facts, "order_id"),
                ("seller_risk_scorecard", m.seller_risk_scorecard, "seller_id"),
                ("revenue_concentration", m.revenue_concentration, "seller_id"),
                ("category_risk", m.category_risk, "category_en"),
            ]
        ),
        "check_same_day_not_late": checks.check_same_day_not_late(m.order_facts),
        "check_revenue_reconciliation": checks.check_revenue_reconciliation(
            m.seller_risk_scorecard, m.revenue_concentration, m.category_risk, m.seller_metrics, m.order_facts
        ),
        "check_completeness": checks.check_completeness(
            m.stg_products, m.seller_risk_scorecard, m.revenue_concentration, m.category_risk
        ),
        "check_share_total": checks.check_share_total(m.seller_risk_scorecard),
        "check_category_shares": checks.check_category_shares(m.category_risk),
        "check_pareto_completion": checks.check_pareto_completion(m.revenue_concentration),
        "tier_distribution": checks.tier_distribution(m.seller_risk_scorecard),
    }


def daily_risk_refresh(spark: SparkSession, data_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw files, build every relation, audit, check and publish one complete snapshot."""
    model = RiskModel(load_tables(spark, data_dir, fmt))
    run_id = snapshot.new_run_id()
    _write_facts_first(model, root, run_id)
    rels = model.relations()
    # The three ranked marts feed several checks; materialise each once.
    for name in ("seller_risk_scorecard", "revenue_concentration", "category_risk"):
        model.pin(name, rels[name].checkpoint(eager=True))
    rels = model.relations()
    outputs = {name: Output(df) for name, df in refresh_outputs(model).items()}
    outputs.update({name: Output(rels[name]) for name in REPORT_RELATIONS[:-1]})
    _write_all(root, run_id, outputs)
    names = [*outputs, "order_facts"]
    snapshot.commit(spark, root, run_id, names)
    return snapshot.published_counts(root, run_id, {**{n: out.df for n, out in outputs.items()}, "order_facts": model.order_facts})


#: Tables that are cleaned by rows.
SIFTED = ("order_items", "order_reviews")


def cleaned_scorecard_rebuild(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Rebuild the scorecard without faulty rows, and show each seller's tier and value before and after.

    One snapshot holds the cleaned shop_orders, order_items and order_reviews, the rows set aside from the
    latter two (order_items_set_aside and order_reviews_set_aside, each row with its reason), and the
    scorecard of the cleaned tables. The raw tables stay as they are.
    """
    spark = tables["shop_orders"].sparkSession
    run_id = snapshot.new_run_id()
    cleaned, aside = {"shop_orders": cleaning.clean_orders(tables["shop_orders"])}, {}
    for name in SIFTED:
        counted = cleaning.count_copies(tables[name], tables["shop_orders"]).checkpoint(eager=True)
        cleaned[name], aside[f"{name}_set_aside"] = cleaning.kept_rows(counted), cleaning.rows_set_aside(counted)
    _write_all(root, run_id, {name: Output(df) for name, df in {**cleaned, **aside}.items()})
    written = {name: snapshot.read_back(snapshot.run_path(root, run_id, name), df) for name, df in cleaned.items()}
    scorecard = RiskModel({**tables, **written}).seller_risk_scorecard
    path = snapshot.run_path(root, run_id, "seller_risk_scorecard")
    snapshot.write_relation(path, Output(scorecard))
    snapshot.commit(spark, root, run_id, [*cleaned, *aside, "seller_risk_scorecard"])
    after = snapshot.read_back(path, scorecard).select(
        "seller_id", F.col("risk_tier").alias("clean_risk_tier"), F.col("total_revenue").alias("clean_total_revenue")
    )
    before = marts.risk_tier(RiskModel(dict(tables)).seller_metrics)
    return before.join(after, "seller_id", "left").select("seller_id", "risk_tier", "clean_risk_tier", "total_revenue", "clean_total_revenue")
