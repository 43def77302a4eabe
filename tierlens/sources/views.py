"""Expose relations by name for ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_views(relations: Mapping[str, DataFrame]) -> list[str]:
    """Register each relation as a temporary view under its name, replacing older definitions."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)


def view_row_counts(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """One row per view: ``view_name`` and the number of rows a query of that name returns."""
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
