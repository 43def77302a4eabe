"""One job per query: each takes a SparkSession and the folder holding the raw tables.

The jobs read the raw Parquet files by name (see ``tierlens.sources.tables``), build the relation
model lazily and return the requested DataFrame without collecting it. Parameters default to the
report's standard settings; the underlying operators take them explicitly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.config import DEFAULT_THRESHOLDS, RiskThresholds
from tierlens.functions.joins import parts_for
from tierlens.operators import audit, baskets, buyers, checks, complaints, confidence, history, influence, marts, replacements, reports, sellers, service
from tierlens.operators import facts as fx
from tierlens.plans.model import RiskModel
from tierlens.plans import forecasts, refresh
from tierlens.sources import snapshot
from tierlens.sources.snapshot import Output
from tierlens.sources import tables as src
from tierlens.sources import views

# Default slicer of the period KPIs: the report's stated scope, January 2017 to August 2018.
PERIOD_START = dt.date(2017, 1, 1)
PERIOD_END = dt.date(2018, 8, 1)

# The forecast learns from deliveries before this day and scores the orders placed since.
FORECAST_CUTOFF = dt.date(2018, 6, 1)


def _model(spark: SparkSession, data_dir: str, **kwargs) -> RiskModel:
    return RiskModel.from_dir(spark, data_dir, **kwargs)


def _shared(spark: SparkSession, data_dir: str, **kwargs) -> RiskModel:
    """A model whose order facts are materialised once, for outputs reading facts and metrics."""
    return _model(spark, data_dir, **kwargs).share_facts()


def _with_whole_reviews(spark: SparkSession, data_dir: str) -> RiskModel:
    """A model whose reviews keep all their columns."""
    reviews = src.read_table(spark, src.table_path(data_dir, "order_reviews"), "order_reviews", columns=src.WHOLE_REVIEWS)
    return RiskModel({**src.load_tables(spark, data_dir), "order_reviews": reviews})


# Sources


def load_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Row counts of the eight raw tables read with fixed names and types."""
    return src.table_row_counts(src.load_tables(spark, data_dir, fmt))


def read_category_translation(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The category lookup, native name to English name, values unchanged."""
    return src.read_category_translation(spark, src.table_path(data_dir, "product_category_translation", fmt), fmt)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eleven relations as temporary views; report each view's row count."""
    names = views.register_views(_shared(spark, data_dir).relations())
    return views.view_row_counts(spark, names)


def publish_report_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the report snapshot; by default under the session's shared checkpoint folder."""
    root = root or snapshot.session_output_root(spark, "report_marts")
    return refresh.publish_report_marts(_model(spark, data_dir), root)


def daily_risk_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole daily refresh; by default under the session's shared checkpoint folder."""
    root = root or snapshot.session_output_root(spark, "daily_refresh")
    return refresh.daily_risk_refresh(spark, data_dir, root)


def cleaned_scorecard_rebuild(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each seller's tier and value as they are and without faulty rows, which are set aside."""
    root = root or snapshot.session_output_root(spark, "cleaned_scorecard")
    return refresh.cleaned_scorecard_rebuild(_with_whole_reviews(spark, data_dir).tables, root)


# Staging


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).stg_order_items


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).stg_products


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).stg_reviews


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).stg_sellers


# Order grain


def primary_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.primary_seller(_model(spark, data_dir).stg_order_items)


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return fx.primary_category(m.stg_order_items, m.stg_products)


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.delivery_metrics(_model(spark, data_dir).stg_orders)


def order_facts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the order facts, publish them partitioned by purchase month, and read them back.

    By default the snapshot goes under the session's shared checkpoint folder.
    """
    root = root or snapshot.session_output_root(spark, "order_facts")
    facts = _model(spark, data_dir).order_facts_plan
    run_id = snapshot.new_run_id()
    snapshot.publish(spark, root, {"order_facts": Output(facts, ("order_year_month",))}, run_id)
    return snapshot.read_back(snapshot.run_path(root, run_id, "order_facts"), facts)


# Seller grain and marts


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).seller_metrics


def approx_seller_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return sellers.approx_seller_order_counts(m.stg_order_items, m.tables["shop_orders"])


def seller_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).seller_risk_scorecard


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).revenue_concentration


def seller_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(spark, data_dir).seller_category_revenue


def category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shared(spark, data_dir).category_risk


def seller_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).seller_correlation


# Audits


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_keys(_model(spark, data_dir).tables)


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_nulls(_model(spark, data_dir).tables)


def threshold_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.threshold_percentiles(_model(spark, data_dir).seller_metrics)


def approx_threshold_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_threshold_percentiles(_model(spark, data_dir).seller_metrics)


# Checks


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return checks.check_row_counts(m.base_relations(), m.tables["shop_orders"], m.tables["order_reviews"])


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return checks.check_value_ranges(m.stg_order_items, m.seller_metrics)


def check_median_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_median_late_rate(_model(spark, data_dir).seller_metrics)


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return checks.check_grain(
        [
            ("order_facts", m.order_facts, "order_id"),
            ("seller_risk_scorecard", m.seller_risk_scorecard, "seller_id"),
            ("revenue_concentration", m.revenue_concentration, "seller_id"),
            ("category_risk", m.category_risk, "category_en"),
        ]
    )


def check_same_day_not_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_same_day_not_late(fx.delivery_metrics(_model(spark, data_dir).stg_orders))


def check_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return checks.check_revenue_reconciliation(
        m.seller_risk_scorecard, m.revenue_concentration, m.category_risk, m.seller_metrics, m.order_facts
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return checks.check_completeness(m.stg_products, m.seller_risk_scorecard, m.revenue_concentration, m.category_risk)


def check_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_share_total(_model(spark, data_dir).seller_risk_scorecard)


def check_category_shares(spark: SparkSession, data_dir: str, tol: Decimal | float = Decimal("0.01")) -> DataFrame:
    return checks.check_category_shares(_shared(spark, data_dir).category_risk, tol)


def check_pareto_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_pareto_completion(_model(spark, data_dir).revenue_concentration)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.tier_distribution(_model(spark, data_dir).seller_risk_scorecard)


# Reports


def correlation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlation_ranks(_model(spark, data_dir).seller_correlation)


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spearman_correlation(reports.correlation_ranks(_model(spark, data_dir).seller_correlation))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _shared(spark, data_dir)
    return reports.platform_kpis(m.seller_facts, m.seller_risk_scorecard)


def platform_kpis_for_period(
    spark: SparkSession, data_dir: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    m = _shared(spark, data_dir)
    return reports.platform_kpis_for_period(m.seller_facts, m.seller_risk_scorecard, start, end)


def calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.calendar_dates(_model(spark, data_dir).stg_orders)


def monthly_value_trend(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.monthly_value_trend(_model(spark, data_dir).seller_facts, start, end)


def value_by_tier(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    m = _shared(spark, data_dir)
    tiers = marts.risk_tier(m.seller_metrics, m.thresholds)
    return reports.value_by_tier(m.seller_facts, tiers, start, end)


def review_score_distribution(spark: SparkSession, data_dir: str, width: Decimal | float = Decimal("0.5")) -> DataFrame:
    return reports.review_score_distribution(_model(spark, data_dir).seller_metrics, width)


def late_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rate_distribution(_model(spark, data_dir).seller_metrics)


def pareto_thresholds(spark: SparkSession, data_dir: str, targets: Sequence[int] = (50, 80)) -> DataFrame:
    return reports.pareto_thresholds(_model(spark, data_dir).revenue_concentration, targets)


def top_pareto_by_tier(spark: SparkSession, data_dir: str, top_pct: int | Decimal = 20) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.top_pareto_by_tier(m.revenue_concentration, marts.risk_tier(m.seller_metrics, m.thresholds), top_pct)


def top_sellers(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    m = _model(spark, data_dir)
    return reports.top_sellers(marts.risk_tier(m.seller_metrics, m.thresholds), k)


def review_by_late_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_by_late_band(_model(spark, data_dir).seller_correlation)


def late_but_well_reviewed(
    spark: SparkSession, data_dir: str, late: Decimal | float = Decimal("0.20"), score: Decimal | float = Decimal("4.0")
) -> DataFrame:
    return reports.late_but_well_reviewed(_model(spark, data_dir).seller_correlation, late, score)


def category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_exposure(_shared(spark, data_dir).category_risk)


def category_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_tier_matrix(_shared(spark, data_dir).category_risk)


def seller_scatter(spark: SparkSession, data_dir: str, categories: tuple[str, ...] = ()) -> DataFrame:
    m = _shared(spark, data_dir)
    tiers = marts.risk_tier(m.seller_metrics, m.thresholds)
    return reports.seller_scatter(tiers, m.order_facts, categories)


def high_risk_sellers(spark: SparkSession, data_dir: str, categories: tuple[str, ...] = ()) -> DataFrame:
    m = _shared(spark, data_dir)
    return reports.high_risk_sellers(m.seller_risk_scorecard, m.order_facts, categories, m.thresholds)


def risk_tier_what_if(
    spark: SparkSession, data_dir: str, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    return reports.risk_tier_what_if(_model(spark, data_dir).seller_metrics, thresholds)


def lateness_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes when deliveries are late by date instead of by time; both are counted in one pass."""
    m = _model(spark, data_dir)
    by_time = fx.late_flag("timestamp").alias("_late_by_time")
    facts = fx.order_facts(m.stg_orders, fx.order_item_summary(m.stg_order_items), m.stg_reviews, extra=[by_time])
    performance = sellers.seller_performance(
        facts,
        F.count_if("_late_by_time").alias("_late_by_time"),
        F.count_if(F.col("_late_by_time") & ~F.coalesce(F.col("is_late"), F.lit(False))).alias("_misflagged"),
    ).checkpoint(eager=True)
    misflagged = performance.agg(F.coalesce(F.sum("_misflagged"), F.lit(0)).cast("bigint").alias("misflagged_orders"))
    totals = m.seller_order_counts.join(performance, "seller_id", "left").checkpoint(eager=True)
    tiered = [
        marts.risk_tier(sellers.metrics_from_totals(x), m.thresholds)
        for x in (totals, totals.withColumn("late_delivery_count", F.col("_late_by_time")))
    ]
    return reports.lateness_rule_impact(misflagged, *tiered)


def seller_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return history.seller_tier_history(m.tables["shop_orders"], m.stg_order_items, m.seller_facts, m.thresholds)


def seller_region_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH-tier exposure per seller region."""
    m = _model(spark, data_dir)
    return reports.seller_region_exposure(marts.risk_tier(m.seller_metrics, m.thresholds), m.stg_sellers)


# Service quality, buyers and payments


def customer_region_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate and mean review per customer region, next to what its sellers lead one to expect."""
    m = _model(spark, data_dir)
    return service.customer_region_service(
        fx.order_facts(m.stg_orders, fx.order_item_summary(m.stg_order_items), m.stg_reviews, m.tables["customers"])
    )


def payment_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was paid for each order against its value."""
    t = _model(spark, data_dir).tables
    return service.payment_value_reconciliation(t["shop_orders"], t["order_items"], t["order_payments"])


def repeat_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with several delivered orders, per seller tier."""
    m = _model(spark, data_dir).share_seller_facts()
    tiers = marts.risk_tier(m.seller_metrics, m.thresholds)
    return service.repeat_buyer_rate(m.seller_facts, m.stg_orders, m.tables["customers"], tiers)


def seller_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sellers move between risk tiers each month, and how many stay."""
    return service.seller_tier_transitions(seller_tier_history(spark, data_dir))


def overdue_orders(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Orders past their promised date and not delivered by ``as_of``, the latest purchase day by default."""
    m = _model(spark, data_dir)
    return service.overdue_orders(m.tables["shop_orders"], m.stg_order_items, as_of)


def late_handover_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a seller's late deliveries began with a late hand-over to the carrier."""
    m = _model(spark, data_dir)
    return service.late_handover_by_seller(m.stg_orders, m.stg_order_items, fx.late_flag(m.lateness))


def escalation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """MEDIUM sellers that have been late month after month up to their latest one."""
    m = _model(spark, data_dir).share_seller_facts()
    return service.escalation_candidates(m.seller_facts, marts.risk_tier(m.seller_metrics, m.thresholds))


def value_by_tier_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value sold per month, by the tier sellers had when the buyer ordered and by their tier today."""
    m = _with_whole_reviews(spark, data_dir)
    m.parts = parts_for(m.tables["order_items"])
    tiers = marts.risk_tier(m.seller_metrics, m.thresholds)
    return history.value_by_tier_at_sale(
        m.tables["shop_orders"], m.stg_orders, m.stg_order_items, m.tables["order_reviews"], tiers, m.thresholds, m.parts
    )


def buyers_for_any_period(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Different buyers for every range of months, answered from stored monthly summaries."""
    root = root or snapshot.session_output_root(spark, "monthly_buyers")
    m = _model(spark, data_dir)
    snapshot.publish(spark, root, {"monthly_buyers": Output(buyers.monthly_buyers(m.stg_orders, m.tables["customers"]))})
    return buyers.buyers_between(snapshot.read_published(spark, root, "monthly_buyers"))


def late_delivery_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF, root: str | None = None) -> DataFrame:
    """The probability that each order placed since ``cutoff`` arrives late, by a model that is kept."""
    root = root or snapshot.session_output_root(spark, "late_forecast")
    return forecasts.late_delivery_forecast(_model(spark, data_dir).tables, cutoff, root)


def seller_lateness_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each seller turned late: the point in its orders after which late deliveries became more frequent."""
    m = _model(spark, data_dir)
    return service.seller_lateness_shift(m.stg_orders, m.stg_order_items, fx.late_flag(m.lateness))


def correlation_confidence(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The rank correlation of lateness and reviews with a 95% interval from resampled sellers."""
    eligible = _model(spark, data_dir).seller_correlation
    return confidence.correlation_confidence(eligible, reports.spearman_correlation(reports.correlation_ranks(eligible)), seed)


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 3, one_in: int = 100_000) -> DataFrame:
    """Sets of products that buyers often take in one order."""
    m = _model(spark, data_dir)
    return baskets.products_bought_together(m.stg_orders, m.stg_order_items, min_orders, one_in)


def replacement_sellers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each HIGH seller, the LOW sellers best able to take over its sales."""
    m = _shared(spark, data_dir)
    return replacements.replacement_sellers(m.seller_category_revenue, m.seller_metrics, k)


def late_review_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars that a late delivery costs per category, sellers compared with themselves."""
    m = _model(spark, data_dir)
    return complaints.late_review_penalty(fx.order_facts(m.stg_orders, m.item_summary, m.stg_reviews, lateness=m.lateness))


def low_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set low reviews apart from the others."""
    return complaints.low_review_words(_with_whole_reviews(spark, data_dir).tables["order_reviews"])


def shared_buyer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each seller matters to the others' custom, by the buyers they share."""
    m = _model(spark, data_dir)
    buyers_of = m.stg_orders.join(m.tables["customers"], "customer_id").select("order_id", F.col("customer_unique_id").alias("buyer"))
    return influence.shared_buyer_ranking(buyers_of.join(fx.primary_seller(m.stg_order_items), "order_id"))
