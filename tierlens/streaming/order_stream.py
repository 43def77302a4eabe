"""Order facts and the seller scorecard maintained from streams of orders, lines and reviews.

The three inputs are file streams read in arrival order. They are unioned into one envelope
stream (one nullable struct per input), so a single query sees every micro-batch whole.
``foreachBatch`` applies each micro-batch to an ``IncrementalRefresh`` store under the
micro-batch id. After a stop, Structured Streaming replays an unfinished micro-batch from its
checkpoint with the same rows, and the store skips any micro-batch it has already committed, so no
row is lost or counted twice. Late lines and reviews revise the facts of their orders, because the
store recomputes every order a micro-batch touches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens.plans.incremental import IncrementalRefresh
from tierlens.sources.tables import RAW_COLUMNS

STREAMED = {"orders": "shop_orders", "items": "order_items", "reviews": "order_reviews"}


def _struct_type(table: str) -> str:
    return "struct<" + ", ".join(f"{c}: {t}" for c, t in RAW_COLUMNS[table]) + ">"


def order_event_stream(
    spark: SparkSession, folders: Mapping[str, str], files_per_trigger: int | None = None
) -> DataFrame:
    """Envelope stream over the order, line and review folders (keys 'orders', 'items', 'reviews').

    Each folder holds Parquet files of its raw table; files are taken oldest first,
    at most ``files_per_trigger`` per source and micro-batch if it is given.
    """
    parts = []
    for kind, table in STREAMED.items():
        schema = ", ".join(f"{c} {t}" for c, t in RAW_COLUMNS[table])
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        rows = reader.parquet(folders[kind])
        cols = [F.col(c) for c, _ in RAW_COLUMNS[table]]
        envelope = [F.lit(kind).alias("kind")]
        for other, other_table in STREAMED.items():
            if other == kind:
                envelope.append(F.struct(*cols).alias(other))
            else:
                envelope.append(F.lit(None).cast(_struct_type(other_table)).alias(other))
        parts.append(rows.select(*envelope))
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    return stream


def apply_micro_batch(store: IncrementalRefresh, batch: DataFrame, batch_id: int, stream: str) -> None:
    """Split one envelope micro-batch by input and apply it to the store, once per stream and id."""
    def of(kind: str) -> DataFrame:
        return batch.where(F.col("kind") == kind).select(f"{kind}.*")

    store.apply(f"micro-{stream}-{batch_id:012d}", of("orders"), of("items"), of("reviews"))


def start_order_facts_stream(
    spark: SparkSession,
    folders: Mapping[str, str],
    store: IncrementalRefresh,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that keeps ``store``'s facts and scorecard current.

    With ``available_now`` the query processes the files present at start, in micro-batches,
    and stops; otherwise it keeps polling the folders. The checkpoint remembers which files were applied: with
    a new one over the same folders, use a new store as well, or every row is applied a second time.
    """
    # Micro-batches are numbered from 0 for each checkpoint, so its location is part of their name.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    writer = (
        order_event_stream(spark, folders, files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: apply_micro_batch(store, df, bid, stream))
        .option("checkpointLocation", checkpoint)
        .queryName("tierlens_order_facts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
