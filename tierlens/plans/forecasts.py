"""Train, keep, check and use the forecast of late deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.operators.facts import delivery_metrics, late_flag
from tierlens.operators.forecast import LateForecast, forecast_quality, learn_lateness, orders_as_placed, outcomes
from tierlens.operators.staging import stg_order_items, stg_orders
from tierlens.sources import snapshot
from tierlens.sources.snapshot import Output


def load_forecast(spark: SparkSession, root: str) -> LateForecast:
    """The newest forecast kept under ``root``, for scoring later orders."""
    run_id = snapshot.current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no forecast under {root}")
    return LateForecast(PipelineModel.load(snapshot.run_path(root, run_id, "model")), snapshot.read_published(spark, root, "track_records"))


def late_delivery_forecast(tables: dict[str, DataFrame], cutoff: dt.date, root: str) -> DataFrame:
    """Learn from orders delivered before ``cutoff``; the late probability of every order placed since.

    The model, its track records, the probabilities and their quality (``forecast_quality``) are kept as one
    snapshot under ``root``. What happened to the scored orders only enters the quality.
    """
    spark = tables["shop_orders"].sparkSession
    delivered = stg_orders(tables["shop_orders"])
    placed = orders_as_placed(tables, stg_order_items(tables["order_items"]))
    forecast = learn_lateness(placed, outcomes(delivered, late_flag(), cutoff))
    run_id = snapshot.new_run_id()
    forecast.model.save(snapshot.run_path(root, run_id, "model"))
    scores = forecast.score(placed.where(F.col("placed") >= F.lit(cutoff)))
    path = snapshot.run_path(root, run_id, "late_probabilities")
    snapshot.write_relation(path, Output(scores))
    kept = snapshot.read_back(path, scores)
    for name, df in (("track_records", forecast.records), ("quality", forecast_quality(kept, delivery_metrics(delivered), forecast.records))):
        snapshot.write_relation(snapshot.run_path(root, run_id, name), Output(df))
    snapshot.commit(spark, root, run_id, ["model", "late_probabilities", "track_records", "quality"])
    return kept
