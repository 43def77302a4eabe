"""Alert once for every order whose promised date has passed without a delivery, on the day it passes.

Each order waits in the query's state until it is delivered or its promise runs out. Orders share the state in
groups, so that all of a group are followed in one step. Time is that of the events, not of the machine: the clock is the latest day that any event has reached. A delivery may arrive
before its order. State and output belong to one checkpoint, so a stop and restart neither loses nor
repeats an alert.

Only days count. They are handled as midnights in UTC, so that no time zone moves them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tierlens.operators.facts import primary_seller

#: An order placed (with the promised date, or NULL if nobody needs to be alerted) or a delivery.
EVENTS = "order_id string, happened timestamp_ntz, promised date, delivered date"
ALERTS = "order_id string, alert_date date"
DAY_MS = 86_400_000
#: Groups of orders that share a state. A checkpoint belongs to one number of groups.
GROUPS = 256


def _days(date: Column) -> Column:
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def follow_orders(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new events of a group of orders, or the end of a promise; yields the alerts that are due.

    For each order, the state has the promised and the delivery day, where known, and whether the alert is out.
    An order is dropped as soon as both days are known.
    """
    parts = [] if state.hasTimedOut else [x.reindex(columns=["order_id", "promised", "delivered", "alerted"]) for x in batches]
    if state.exists:
        parts.insert(0, pd.read_feather(io.BytesIO(state.get[0])))
    orders = pd.concat(parts).astype({"promised": float, "delivered": float, "alerted": float}).groupby("order_id", dropna=False, sort=False).last()
    promised, delivered, alerted = orders["promised"], orders["delivered"], orders["alerted"] > 0
    # The watermark is a day behind the clock, so that events of the clock's own day are not too late.
    passed = (promised - 1) * DAY_MS < state.getCurrentWatermarkMs()
    due = passed.where(delivered.isna(), delivered > promised)
    new = promised[due & ~alerted]
    if len(new):
        yield pd.DataFrame({"order_id": new.index, "alerted": (new + 1).astype(int)})
    orders["alerted"] = (alerted | due).astype(float)
    orders = orders[promised.isna() | delivered.isna()]
    if orders.empty:
        state.remove()
        return
    kept = io.BytesIO()
    orders.reset_index().to_feather(kept)
    state.update((kept.getvalue(),))
    waiting = orders["promised"][orders["alerted"] == 0].min()
    if pd.notna(waiting):
        state.setTimeoutTimestamp((int(waiting) - 1) * DAY_MS)


def overdue_alerts(events: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Stream of alerts (order_id, alert_date) for a stream of EVENTS that arrive in the order of their days.

    alert_date is the day after the promised one. Events of days before the previous batch's last one are
    ignored.
    """
    day = F.timestamp_seconds(_days(F.to_date("happened")) * 86_400)
    waiting = (
        events.select("order_id", day.alias("day"), _days(F.col("promised")).alias("promised"), _days(F.col("delivered")).alias("delivered"))
        .withWatermark("day", "1 day")
        .where("promised is not null or delivered is not null")
    )
    found = waiting.withColumn("group", F.pmod(F.xxhash64("order_id"), F.lit(groups))).groupBy("group").applyInPandasWithState(
        follow_orders, "order_id string, alerted int", "orders binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("order_id", F.date_from_unix_date("alerted").alias("alert_date"))


def start_overdue_alerts(spark: SparkSession, events: str, alerts: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that reads Parquet files of EVENTS from one folder and writes alerts to another.

    With ``available_now`` it takes what is there and stops; otherwise it keeps polling.
    """
    writer = overdue_alerts(spark.readStream.schema(EVENTS).parquet(events)).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", alerts).option("checkpointLocation", checkpoint).queryName("tierlens_overdue_alerts")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def alerts_with_seller(spark: SparkSession, alerts: str, stg_items: DataFrame) -> DataFrame:
    """The alerts written so far, with the seller to turn to; NULL for orders without lines."""
    return (
        spark.read.schema(ALERTS).parquet(alerts).join(primary_seller(stg_items).select("order_id", "seller_id"), "order_id", "left").select("order_id", "seller_id", "alert_date")
    )
