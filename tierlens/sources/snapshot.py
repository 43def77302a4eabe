"""Versioned report snapshots that are replaced only when complete.

Layout under a snapshot root::

    runs/<run_id>/<relation>/        Parquet, one folder per relation
    _published/<run_id>/             a one-row commit marker (run_id, published_at)

A run writes every relation into its own new ``runs/<run_id>`` folder and, only after all
writes succeeded, writes its commit marker. Readers resolve the newest committed marker, so a run
that fails or is stopped midway leaves the previous snapshot current, and rerunning produces a
new complete copy. Nothing is ever deleted: folders of unfinished runs are simply never
referenced, and retention of old runs is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Output:
    """A relation to publish, optionally partitioned on disk by some columns."""

    df: DataFrame
    partition_by: Sequence[str] = ()


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str, relation: str | None = None) -> str:
    base = f"{root.rstrip('/')}/runs/{run_id}"
    return base if relation is None else f"{base}/{relation}"


def write_relation(path: str, out: Output) -> None:
    """Write one relation to a folder of this run; the folder is new, so nothing is overwritten.

    Rows of one partition value are brought together first, so that it gets few files; adaptive
    execution splits large values.
    """
    df = out.df.hint("rebalance", *out.partition_by) if out.partition_by else out.df
    writer = df.write.mode("errorifexists").format("parquet")
    if out.partition_by:
        writer = writer.partitionBy(*out.partition_by)
    writer.save(path)


def commit(spark: SparkSession, root: str, run_id: str, relations: Sequence[str]) -> None:
    """Publish a run by writing its marker; Spark's job commit makes the marker appear whole."""
    marker = spark.range(1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("published_at"),
        F.lit(",".join(relations)).alias("relations"),
    )
    marker.coalesce(1).write.mode("errorifexists").format("json").save(f"{root.rstrip('/')}/_published/{run_id}")


def current_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run id under ``root``, or None before the first publish."""
    markers = f"{root.rstrip('/')}/_published"
    try:
        df = (
            spark.read.schema("run_id string, published_at timestamp_ntz, relations string")
            .option("recursiveFileLookup", True)
            .json(markers)
        )
        latest = df.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return latest[0]["run_id"] if latest else None


def read_published(spark: SparkSession, root: str, relation: str) -> DataFrame:
    """Read one relation of the current snapshot."""
    run_id = current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(run_path(root, run_id, relation))


def read_back(path: str, written: DataFrame) -> DataFrame:
    """Read what ``written`` was written to; its schema is known, so a relation without rows can be read, too."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*written.columns)


def publish(spark: SparkSession, root: str, outputs: Mapping[str, Output], run_id: str | None = None) -> DataFrame:
    """Write ``outputs`` as one new snapshot and commit it; return rows written per relation.

    The counts are read back from the written files, so they describe exactly what was published.
    """
    run_id = run_id or new_run_id()
    for name, out in outputs.items():
        write_relation(run_path(root, run_id, name), out)
    commit(spark, root, run_id, list(outputs))
    return published_counts(root, run_id, {name: out.df for name, out in outputs.items()})


def published_counts(root: str, run_id: str, relations: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        read_back(run_path(root, run_id, name), df)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("relation"), "row_count")
        for name, df in relations.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it from there.

    As a checkpoint it cuts the lineage, but readers only load the columns and rows that they need.
    """
    path = f"{session_output_root(df.sparkSession, name)}/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return read_back(path, df)


def session_output_root(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder instead")
    return f"{base.rstrip('/')}/tierlens/{name}"
