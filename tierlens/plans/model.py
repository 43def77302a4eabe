"""The relation model: every staging, intermediate and mart relation, built lazily from raw tables.

Each property is a DataFrame whose plan starts at the raw scans, so Catalyst sees the whole chain
(pushing filters and pruning columns into the scans). The seller metrics are checkpointed when
first read, because every mart reads them more than once; ``share_facts`` does the same for the
order facts when an output reads them too. Checkpointing also cuts the lineage, so a lost executor
recomputes from there. Nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierlens.config import DEFAULT_THRESHOLDS, RiskThresholds
from tierlens.operators import facts as fx
from tierlens.operators import marts, sellers, staging
from tierlens.sources.snapshot import stored
from tierlens.sources.tables import load_tables


class RiskModel:
    """All relations of the seller-risk model over one set of raw tables.

    ``tables`` maps raw table names (shop_orders, order_items, order_reviews, order_payments,
    products, product_category_translation, sellers, customers) to typed DataFrames, as returned
    by ``load_tables``. ``lateness`` selects the late-delivery rule ('date' or 'timestamp').
    ``parts`` is the number of partitions for work by order (see ``parts_for``).
    """

    def __init__(
        self,
        tables: dict[str, DataFrame],
        thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
        lateness: str = "date",
        parts: int | None = None,
    ):
        self.tables = tables
        self.thresholds = thresholds
        self.lateness = lateness
        self.parts = parts

    def pin(self, name: str, df: DataFrame) -> None:
        """Replace relation ``name`` with ``df`` (typically a written or checkpointed copy).

        Relations read after the call build on the pinned copy; pin before reading dependents.
        """
        self.__dict__[name] = df

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet", **kwargs) -> RiskModel:
        return cls(load_tables(spark, data_dir, fmt), **kwargs)

    # Staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.tables["shop_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.tables["order_items"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.tables["products"], self.tables["product_category_translation"])

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.tables["order_reviews"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.tables["sellers"])

    # Order grain
    @cached_property
    def item_summary(self) -> DataFrame:
        """Per order: value, primary seller and primary category."""
        return fx.order_item_summary(self.stg_order_items, self.stg_products, self.parts)

    @cached_property
    def order_facts_plan(self) -> DataFrame:
        """The order facts as a lazy plan from the raw scans."""
        return fx.order_facts(
            self.stg_orders, self.item_summary, self.stg_reviews, self.tables["customers"], self.lateness
        )

    @cached_property
    def order_facts(self) -> DataFrame:
        """The order facts (lazy unless ``share_facts`` materialised them)."""
        return self.order_facts_plan

    def share_facts(self) -> RiskModel:
        """Store the order facts once, by columns, for outputs that read them besides the seller metrics.

        Without it such an output would run the item and order work twice: once inside the
        seller-metrics checkpoint and once for its own fact branch. Call before reading relations.
        """
        self.pin("order_facts", stored(self.order_facts_plan, "shared_facts"))
        self.pin("seller_facts", self.order_facts)
        return self

    def share_seller_facts(self) -> RiskModel:
        """As ``share_facts``, for outputs that need neither category nor region."""
        self.pin("seller_facts", stored(self.seller_facts, "shared_facts"))
        return self

    @cached_property
    def seller_facts(self) -> DataFrame:
        """Order facts without category and region, which no seller figure needs.

        They are built without reading products or customers; once the full facts are stored
        (``share_facts``), those are read instead.
        """
        return fx.order_facts(self.stg_orders, fx.order_item_summary(self.stg_order_items, parts=self.parts), self.stg_reviews, lateness=self.lateness)

    # Seller grain
    @cached_property
    def seller_order_counts(self) -> DataFrame:
        return sellers.seller_order_counts(self.stg_order_items, self.tables["shop_orders"], self.parts)

    @cached_property
    def seller_metrics(self) -> DataFrame:
        """Seller metrics, checkpointed: every mart and most reports read them more than once.

        Materialising the seller-grain table in the shared checkpoint folder runs the item and
        order work once per model and cuts the lineage there.
        """
        metrics = sellers.seller_metrics(self.seller_order_counts, sellers.seller_performance(self.seller_facts))
        return metrics.checkpoint(eager=True)

    # Marts
    @cached_property
    def seller_risk_scorecard(self) -> DataFrame:
        return marts.seller_risk_scorecard(self.seller_metrics, self.thresholds, metrics_materialized=True)

    @cached_property
    def revenue_concentration(self) -> DataFrame:
        return marts.revenue_concentration(self.seller_metrics)

    @cached_property
    def seller_category_revenue(self) -> DataFrame:
        tiers = marts.risk_tier(self.seller_metrics, self.thresholds)
        return marts.seller_category_revenue(self.order_facts, tiers)

    @cached_property
    def category_risk(self) -> DataFrame:
        return marts.category_risk(self.seller_category_revenue)

    @cached_property
    def seller_correlation(self) -> DataFrame:
        return marts.seller_correlation(self.seller_metrics)

    def base_relations(self) -> dict[str, DataFrame]:
        """The staging and intermediate relations, without starting work on the marts."""
        return {
            "stg_reviews": self.stg_reviews,
            "stg_orders": self.stg_orders,
            "stg_order_items": self.stg_order_items,
            "stg_products": self.stg_products,
            "stg_sellers": self.stg_sellers,
            "order_facts": self.order_facts,
            "seller_metrics": self.seller_metrics,
        }

    def relations(self) -> dict[str, DataFrame]:
        """The eleven named relations exposed for ad-hoc SQL."""
        return {
            **self.base_relations(),
            "seller_risk_scorecard": self.seller_risk_scorecard,
            "revenue_concentration": self.revenue_concentration,
            "category_risk": self.category_risk,
            "seller_correlation": self.seller_correlation,
        }
