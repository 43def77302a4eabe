"""Global orderings computed without a single-partition window.

Rows are range-partitioned on the sort key, each range is summed locally, and the per-range totals
(one row per range, so bounded by the partition count) are prefix-summed and broadcast back as offsets.

The range bounds come from sampling, so the partitioned data is checkpointed to the session's
checkpoint folder before the range ids are used twice; that also cuts the lineage, so a lost
executor never re-samples different bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_RANGE = "_range_id"


@dataclass(frozen=True)
class SortKey:
    """One column of a sort order, with its direction and NULL placement."""

    column: str
    ascending: bool = True
    nulls_last: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()
        return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()


def asc(column: str, nulls_last: bool = False) -> SortKey:
    return SortKey(column, True, nulls_last)


def desc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, False, nulls_last)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    order: Sequence[SortKey],
    sums: Mapping[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums over a global order.

    ``sums`` maps each output column to the numeric column it accumulates. The order should be
    total (unique keys); rows tied on every key get an arbitrary but consistent order.
    """
    exprs = [k.expr() for k in order]
    ranged = (
        df.repartitionByRange(_partitions(df, partitions), *exprs)
        .sortWithinPartitions(*exprs)
        .withColumn(_RANGE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_range = ranged.groupBy(_RANGE).agg(*[F.sum(src).alias(out) for out, src in sums.items()])
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _RANGE, *[F.coalesce(F.sum(out).over(before), F.lit(0)).alias(f"{out}__offset") for out in sums]
    )
    upto = Window.partitionBy(_RANGE).orderBy(*exprs).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(src).over(upto).alias(f"{out}__local") for out, src in sums.items()])
    joined = local.join(F.broadcast(offsets), _RANGE)
    return joined.select(
        *df.columns,
        *[(F.col(f"{out}__local") + F.col(f"{out}__offset")).alias(out) for out in sums],
    )


def global_rank(
    df: DataFrame,
    order: Sequence[SortKey],
    rank_col: str,
    partitions: int | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Gapped rank: 1 + the number of rows strictly ahead in ``order``; full ties share a rank.

    The input is checkpointed first (unless ``materialized`` says it already reads stored data),
    so its upstream plan runs once although it is read twice.
    Ties are collapsed (one row per distinct key with its multiplicity), so a key held by a large
    share of the rows costs one row in the ordering step. The ranks are joined back on the key
    with NULL-safe equality; adaptive execution splits a skewed key in that join.
    """
    cols = [k.column for k in order]
    if not materialized:
        df = df.checkpoint(eager=True)
    keys = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = running_totals(keys, order, {"_upto": "_ties"}, partitions)
    ranked = ranked.select(
        *[F.col(c).alias(f"_rk_{c}") for c in cols],
        (F.col("_upto") - F.col("_ties") + F.lit(1)).alias(rank_col),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_rk_{c}")) for c in cols]
    return df.join(ranked, cond, "left").drop(*[f"_rk_{c}" for c in cols])


# A decimal of this many digits has at most 100,000 distinct values from zero up.
DENSE_DIGITS = 5


def dense_rank_global(df: DataFrame, column: str, rank_col: str, ascending: bool = True) -> DataFrame:
    """Dense rank of a non-negative short decimal ``column``: 1 + distinct smaller values; NULL stays NULL.

    The type bounds the number of distinct values, so they are numbered in one window and broadcast
    back. Wider types, which have no such bound, are refused.
    """
    kind = df.schema[column].dataType
    if not isinstance(kind, DecimalType) or kind.precision > DENSE_DIGITS:
        raise TypeError(f"{column} must be a decimal of at most {DENSE_DIGITS} digits, not {kind.simpleString()}")
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = values.select(
        F.col(column).alias("_dv"),
        F.row_number().over(Window.orderBy(SortKey(column, ascending).expr())).cast("bigint").alias(rank_col),
    )
    return df.join(F.broadcast(ranked), F.col(column) == F.col("_dv"), "left").drop("_dv")
