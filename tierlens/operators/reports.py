"""Dashboard measures as table-producing jobs: KPIs, trends, distributions, Pareto and exposure views.

Order-grain inputs are always aggregated to seller or month grain before any join, so a seller
holding a large share of the orders never skews a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.config import DEFAULT_THRESHOLDS, LATE_BAND_EDGES, RiskThresholds
from tierlens.functions.exact import INT38, pct, ratio, units
from tierlens.functions.joins import attach_totals
from tierlens.functions.ranking import dense_rank_global, desc, global_rank
from tierlens.operators.marts import revenue_at_risk_expr, tier_expr

Month = dt.date | str | None


# Ranks and correlation


def correlation_ranks(eligible: DataFrame) -> DataFrame:
    """Ascending dense ranks of score and late rate over the eligible sellers."""
    ranked = dense_rank_global(eligible, "avg_review_score", "rank_review_score")
    ranked = dense_rank_global(ranked, "late_delivery_rate", "rank_late_delivery")
    return ranked.select("seller_id", "late_delivery_rate", "avg_review_score", "rank_review_score", "rank_late_delivery")


def spearman_correlation(ranks: DataFrame) -> DataFrame:
    """Pearson correlation of the two dense-rank columns; NULL when n < 2 or a column is constant.

    The sums are exact integers; only the final quotient is a double.
    """
    x = F.col("rank_review_score").cast(INT38)
    y = F.col("rank_late_delivery").cast(INT38)
    s = ranks.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
    )
    n = F.col("n").cast(INT38)
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    defined = (F.col("n") >= 2) & (vx != 0) & (vy != 0)
    r = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    return s.select(F.col("n").cast("bigint").alias("n"), F.when(defined, r).alias("spearman_r"))


# Headline figures


def _month(value: Month) -> Column:
    return F.lit(value).cast("date")


def in_months(start: Month, end: Month) -> Column:
    """Purchase-month filter, inclusive; an open end is unbounded."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_year_month") >= _month(start))
    if end is not None:
        cond = cond & (F.col("order_year_month") <= _month(end))
    return cond


def _order_kpis(facts: DataFrame) -> DataFrame:
    agg = facts.agg(
        F.sum(units(F.col("total_revenue"), 2)).alias("_gmv_cents"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(units(F.col("avg_review_score"), 2)).alias("_score_h"),
        F.count("avg_review_score").alias("_scored"),
        F.count_if(~F.coalesce(F.col("is_late"), F.lit(False))).alias("_on_time"),
    )
    return agg.select(
        (F.coalesce(F.col("_gmv_cents"), F.lit(0)) / F.lit(100)).cast("decimal(22,2)").alias("gmv"),
        F.col("orders").cast("bigint").alias("orders"),
        ratio(F.col("_score_h"), F.col("_scored") * F.lit(100), 2, 3).alias("avg_review_score"),
        ratio(F.col("_on_time"), F.col("orders"), 4, 5).alias("on_time_rate"),
    )


def _seller_kpis(scorecard: DataFrame) -> DataFrame:
    agg = scorecard.agg(
        F.count(F.lit(1)).alias("sellers"),
        F.count_if(F.col("risk_tier") == "HIGH").alias("high_risk_sellers"),
        F.sum(units(F.col("revenue_at_risk"), 2)).alias("_var_cents"),
        F.sum(units(F.col("total_revenue"), 2)).alias("_all_cents"),
    )
    var_cents = F.coalesce(F.col("_var_cents"), F.lit(0))
    return agg.select(
        F.col("sellers").cast("bigint").alias("sellers"),
        F.col("high_risk_sellers").cast("bigint").alias("high_risk_sellers"),
        (var_cents / F.lit(100)).cast("decimal(22,2)").alias("value_at_risk"),
        pct(var_cents, F.col("_all_cents"), 2, 5).alias("value_at_risk_pct"),
    )


KPI_COLUMNS = (
    "gmv",
    "orders",
    "sellers",
    "avg_review_score",
    "on_time_rate",
    "high_risk_sellers",
    "value_at_risk",
    "value_at_risk_pct",
)


def platform_kpis(facts: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Headline figures: value, delivered orders, sellers, mean review, on-time rate, HIGH exposure."""
    return attach_totals(_order_kpis(facts), _seller_kpis(scorecard)).select(*KPI_COLUMNS)


def platform_kpis_for_period(facts: DataFrame, scorecard: DataFrame, start: Month, end: Month) -> DataFrame:
    """Headline figures with the order measures sliced to purchase months [start, end].

    Seller count, HIGH count and value at risk ignore the slice: a tier is a lifetime profile.
    """
    return platform_kpis(facts.where(in_months(start, end)), scorecard)


# Calendar and trend


def calendar_dates(facts: DataFrame) -> DataFrame:
    """One row per day from the first to the last month holding facts, gaps included."""
    span = facts.agg(F.min("order_year_month").alias("_lo"), F.max("order_year_month").alias("_hi"))
    days = span.select(F.explode(F.sequence(F.col("_lo"), F.last_day(F.col("_hi")), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.trunc("date", "month").alias("year_month"),
    )


def _months(facts: DataFrame) -> DataFrame:
    span = facts.agg(F.min("order_year_month").alias("_lo"), F.max("order_year_month").alias("_hi"))
    return span.select(F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias("order_year_month"))


def monthly_value_trend(facts: DataFrame, start: Month = None, end: Month = None) -> DataFrame:
    """Delivered orders and value per purchase month in range; months without facts show zeros.

    The month list spans the facts (one row per calendar month), so the per-month aggregate it
    joins is bounded by the number of months.
    """
    per_month = facts.groupBy("order_year_month").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_revenue").alias("_gmv")
    )
    months = _months(facts).where(in_months(start, end))
    joined = months.join(F.broadcast(per_month), "order_year_month", "left")
    return joined.select(
        "order_year_month",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_gmv"), F.lit(0)).cast("decimal(22,2)").alias("gmv"),
    )


def value_by_tier(facts: DataFrame, scorecard: DataFrame, start: Month = None, end: Month = None) -> DataFrame:
    """Value and mean value per seller for each lifetime tier, over facts in the month range."""
    per_seller = (
        facts.where(in_months(start, end) & F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum(units(F.col("total_revenue"), 2)).alias("_cents"))
    )
    tiers = scorecard.select("seller_id", "risk_tier")
    per_tier = per_seller.join(tiers, "seller_id").groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("_cents").alias("_cents")
    )
    everything = F.sum("_cents").over(Window.partitionBy())
    return per_tier.select(
        "risk_tier",
        F.col("sellers").cast("bigint").alias("sellers"),
        (F.coalesce(F.col("_cents"), F.lit(0)) / F.lit(100)).cast("decimal(22,2)").alias("gmv"),
        pct(F.col("_cents"), everything, 2, 5).alias("gmv_pct"),
        ratio(F.col("_cents"), F.col("sellers") * F.lit(100), 2, 22).alias("avg_gmv_per_seller"),
    )


# Distributions


def review_score_distribution(metrics: DataFrame, width: Decimal | float = Decimal("0.5")) -> DataFrame:
    """Histogram of non-NULL seller scores; a bin starts at the largest multiple of width not above."""
    hundredths = Decimal(str(width)) * 100
    w = int(hundredths)
    if w != hundredths or w <= 0:
        raise ValueError(f"width must be a positive whole number of hundredths, not {width}")
    h = units(F.col("avg_review_score"), 2)
    start = ((h - h % F.lit(w)) / F.lit(100)).cast("decimal(3,2)")
    return (
        metrics.where(F.col("avg_review_score").isNotNull())
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("sellers"))
    )


def band_labels(edges: Sequence[Decimal] = LATE_BAND_EDGES) -> list[str]:
    """Band names for upper-inclusive edges: '0.00-0.05', ..., then '>last'."""
    lows = [Decimal("0.00"), *edges[:-1]]
    return [f"{lo:.2f}-{hi:.2f}" for lo, hi in zip(lows, edges)] + [f">{edges[-1]:.2f}"]


def late_band(edges: Sequence[Decimal] = LATE_BAND_EDGES, col: str = "late_delivery_rate") -> Column:
    labels = band_labels(edges)
    expr = F.when(F.col(col) <= F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:]):
        expr = expr.when(F.col(col) <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def late_rate_distribution(metrics: DataFrame, edges: Sequence[Decimal] = LATE_BAND_EDGES) -> DataFrame:
    """Sellers per late band among sellers with a delivered order; every band appears."""
    counts = (
        metrics.where(F.col("delivered_orders") >= F.lit(1))
        .groupBy(late_band(edges).alias("late_band"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    bands = metrics.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(b) for b in band_labels(edges)])).alias("late_band")
    )
    return bands.join(F.broadcast(counts), "late_band", "left").select(
        "late_band", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("sellers")
    )


def review_by_late_band(eligible: DataFrame, edges: Sequence[Decimal] = LATE_BAND_EDGES) -> DataFrame:
    """Unweighted mean seller score per late band among eligible sellers."""
    return (
        eligible.groupBy(late_band(edges).alias("late_band"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(units(F.col("avg_review_score"), 2)).alias("_h"),
            F.count("avg_review_score").alias("_scored"),
        )
        .select(
            "late_band",
            F.col("_n").cast("bigint").alias("sellers"),
            ratio(F.col("_h"), F.col("_scored") * F.lit(100), 2, 3).alias("avg_review_score"),
        )
    )


def late_but_well_reviewed(
    eligible: DataFrame, late: Decimal | float = Decimal("0.20"), score: Decimal | float = Decimal("4.0")
) -> DataFrame:
    """Eligible sellers strictly above both limits: often late yet well reviewed."""
    return eligible.where(
        (F.col("late_delivery_rate") > F.lit(Decimal(str(late))))
        & (F.col("avg_review_score") > F.lit(Decimal(str(score))))
    )


# Pareto views


def pareto_thresholds(concentration: DataFrame, targets: Sequence[int] = (50, 80)) -> DataFrame:
    """Fewest top sellers whose published running share reaches each target; NULL without value."""
    agg = concentration.agg(
        F.count(F.lit(1)).alias("_sellers"),
        F.max("cumulative_revenue_pct").alias("_max"),
        *[F.count_if(F.col("cumulative_revenue_pct") < F.lit(t)).alias(f"_below_{i}") for i, t in enumerate(targets)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(int(t)).alias("target_pct"), (F.col(f"_below_{i}") + F.lit(1)).alias("_k"))
                for i, t in enumerate(targets)
            ]
        )
    )
    out = agg.select("_sellers", "_max", rows)
    known = F.col("_max").isNotNull()
    return out.select(
        F.col("target_pct").cast("int"),
        F.when(known, F.col("_k")).cast("bigint").alias("sellers"),
        F.when(known, pct(F.col("_k"), F.col("_sellers"), 2, 5)).alias("seller_pct"),
    )


def top_pareto_by_tier(concentration: DataFrame, scorecard: DataFrame, top_pct: int | Decimal = 20) -> DataFrame:
    """Tier mix and value of the sellers within the top ``top_pct`` percent of the seller curve."""
    top = concentration.where(F.col("cumulative_seller_pct") <= F.lit(Decimal(str(top_pct)))).select(
        "seller_id", "total_revenue"
    )
    return (
        top.join(scorecard.select("seller_id", "risk_tier"), "seller_id")
        .groupBy("risk_tier")
        .agg(F.count(F.lit(1)).cast("bigint").alias("sellers"), F.sum("total_revenue").cast("decimal(22,2)").alias("gmv"))
    )


def top_sellers(scorecard: DataFrame, k: int = 2) -> DataFrame:
    """The k highest-value sellers, seller_id breaking ties, with their tiers (a top-k report)."""
    order = [F.col("total_revenue").desc(), F.col("seller_id").asc()]
    top = scorecard.select("seller_id", "total_revenue", "risk_tier").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "seller_id",
        "total_revenue",
        "risk_tier",
    )


# Category views


def category_exposure(category_risk: DataFrame) -> DataFrame:
    """Named categories ranked by their HIGH share and by their HIGH value (ties share a rank).

    The per-category rows are checkpointed once and both ranks read that stored copy.
    """
    high = F.col("risk_tier") == "HIGH"
    named = category_risk.where(F.col("category_en").isNotNull() & (F.col("category_en") != "Unknown"))
    per_cat = named.groupBy("category_en").agg(
        F.coalesce(F.max(F.when(high, F.col("total_revenue"))), F.lit(0)).cast("decimal(22,0)").alias("value_at_risk"),
        F.coalesce(F.max(F.when(high, F.col("pct_of_category_revenue"))), F.lit(0)).cast("decimal(5,2)").alias("high_pct"),
    )
    per_cat = per_cat.checkpoint(eager=True)
    ranked = global_rank(per_cat, [desc("high_pct")], "rank_by_pct", materialized=True)
    ranked = global_rank(ranked, [desc("value_at_risk")], "rank_by_value", materialized=True)
    return ranked.select(
        "category_en",
        "value_at_risk",
        "high_pct",
        F.col("rank_by_pct").cast("bigint"),
        F.col("rank_by_value").cast("bigint"),
    )


MATRIX_TIERS = ("HIGH", "MEDIUM", "LOW", "WATCH")


def category_tier_matrix(category_risk: DataFrame) -> DataFrame:
    """One row per category, one percentage column per tier, 0.00 where the pair has no row."""
    aggs = []
    for tier in MATRIX_TIERS:
        is_tier = F.col("risk_tier") == tier
        present = F.max(is_tier)
        value = F.max(F.when(is_tier, F.col("pct_of_category_revenue")))
        aggs.append(F.when(present, value).otherwise(F.lit(0)).cast("decimal(5,2)").alias(tier.lower()))
    return category_risk.groupBy("category_en").agg(*aggs)


def _sellers_in(facts: DataFrame, categories: Iterable[str]) -> DataFrame:
    wanted = list(categories)
    f = facts.where(F.col("seller_id").isNotNull())
    if wanted:
        f = f.where(F.col("product_category_en").isin(wanted))
    return f.select("seller_id").distinct()


def seller_scatter(scorecard: DataFrame, facts: DataFrame, categories: Iterable[str] = ()) -> DataFrame:
    """Non-WATCH sellers with a fact row in the chosen categories (all when empty); lifetime metrics."""
    chosen = scorecard.where(F.col("risk_tier") != "WATCH").join(_sellers_in(facts, categories), "seller_id", "left_semi")
    return chosen.select("seller_id", "late_delivery_rate", "avg_review_score", "total_revenue", "risk_tier")


def high_risk_sellers(
    scorecard: DataFrame,
    facts: DataFrame,
    categories: Iterable[str] = (),
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """HIGH sellers under the category filter, flagging those that fail both dual limits."""
    chosen = scorecard.where(F.col("risk_tier") == "HIGH").join(_sellers_in(facts, categories), "seller_id", "left_semi")
    dual = (F.col("late_delivery_rate") > F.lit(thresholds.dual_late)) & (
        F.col("avg_review_score") < F.lit(thresholds.dual_score)
    )
    return chosen.select("*", F.coalesce(dual, F.lit(False)).alias("dual_failure")).orderBy("risk_rank", "seller_id")


# What-if and rule comparisons


def risk_tier_what_if(metrics: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Every seller re-tiered under caller-chosen thresholds, with its value at risk."""
    tiered = metrics.withColumn("risk_tier", tier_expr(thresholds))
    return tiered.select(
        "seller_id",
        "delivered_orders",
        "late_delivery_rate",
        "avg_review_score",
        "risk_tier",
        revenue_at_risk_expr().alias("revenue_at_risk"),
    )


def high_exposure(tiered: DataFrame) -> DataFrame:
    """HIGH seller count and their summed value (0 when none) of a tiered seller table."""
    agg = tiered.agg(
        F.count_if(F.col("risk_tier") == "HIGH").alias("_high"),
        F.sum(F.when(F.col("risk_tier") == "HIGH", units(F.col("total_revenue"), 2))).alias("_cents"),
    )
    return agg.select(
        F.col("_high").cast("bigint").alias("high"),
        (F.coalesce(F.col("_cents"), F.lit(0)) / F.lit(100)).cast("decimal(22,2)").alias("value"),
    )


def lateness_rule_impact(misflagged: DataFrame, tiered_by_date: DataFrame, tiered_by_timestamp: DataFrame) -> DataFrame:
    """Flags, HIGH sellers and value at risk under timestamp lateness (before) and date lateness (after).

    misflagged: one row with misflagged_orders, the delivered orders whose delivery timestamp is after
    the estimated timestamp but not on a later calendar day.
    """
    before = high_exposure(tiered_by_timestamp).select(
        F.col("high").alias("high_before"), F.col("value").alias("value_at_risk_before")
    )
    after = high_exposure(tiered_by_date).select(
        F.col("high").alias("high_after"), F.col("value").alias("value_at_risk_after")
    )
    out = attach_totals(attach_totals(misflagged, before), after)
    return out.select("misflagged_orders", "high_before", "high_after", "value_at_risk_before", "value_at_risk_after")


def seller_region_exposure(tiered: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Sellers, HIGH sellers, value and value at risk per seller region (seller_state).

    Both inputs are seller grain with unique seller ids, so the join multiplies nothing; a seller
    without a dimension row falls in the NULL region. The share is 2 places, NULL on zero value.
    """
    high = F.col("risk_tier") == "HIGH"
    joined = tiered.select("seller_id", "risk_tier", "total_revenue").join(
        stg_sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    agg = joined.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.count_if(high).alias("high_risk_sellers"),
        F.sum(units(F.col("total_revenue"), 2)).alias("_cents"),
        F.sum(F.when(high, units(F.col("total_revenue"), 2))).alias("_risk_cents"),
    )
    risk = F.coalesce(F.col("_risk_cents"), F.lit(0))
    return agg.select(
        "seller_state",
        F.col("sellers").cast("bigint").alias("sellers"),
        F.col("high_risk_sellers").cast("bigint").alias("high_risk_sellers"),
        (F.col("_cents") / F.lit(100)).cast("decimal(22,2)").alias("total_revenue"),
        (risk / F.lit(100)).cast("decimal(22,2)").alias("value_at_risk"),
        pct(risk, F.col("_cents"), 2, 5).alias("value_at_risk_pct"),
    )
