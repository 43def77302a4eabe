"""Join helpers that broadcast only what has a fixed size, and keep large groups splittable."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (``df.agg(...)`` without grouping), which always has
    exactly one row, so the broadcast is bounded and every row of ``df`` matches exactly once on
    the constant key.
    """
    keyed = totals.withColumn("_one_row", F.lit(1))
    return df.withColumn("_one_row", F.lit(1)).join(F.broadcast(keyed), "_one_row").drop("_one_row")


def attach_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Append the other columns of ``groups``, which has one row per ``key``, to the rows of that key.

    Where ``groups`` was aggregated by the key, a plain join would reuse that shuffle, and adaptive
    execution could not split a key that holds a large share of ``df``. Joining on a wrapped key gives both
    sides a shuffle of their own. NULL keys match; rows without a group are dropped.
    """
    keyed = groups.select(F.struct(key).alias("_group"), *[c for c in groups.columns if c != key])
    return df.withColumn("_group", F.struct(key)).join(keyed, "_group").drop("_group")


#: About so many rows of a large table are joined and aggregated in one task.
ROWS_PER_TASK = 200_000


def parts_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """The number of partitions in which each task gets a bounded part of ``df``; None for a small one.

    Adaptive execution merges partitions by their compressed size, so that the memory of a task grows with
    the table. It leaves partitions alone whose number is given.
    """
    parts = -(-df.count() // rows_per_task)
    return None if parts <= 8 else max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, key: str, parts: int | None) -> DataFrame:
    """``df`` with the rows of each key in one partition of ``parts``, or of as many as Spark chooses."""
    return df.repartition(parts, key) if parts else df.repartition(key)


#: Up to so many keys are broadcast themselves.
FEW_KEYS = 100_000
#: A bitmap of keys has at most so many words of 64 bits, whatever the number of keys.
MOST_WORDS = 1 << 20


def _slot(key: str, count: int) -> Column:
    """The place of a key in a bitmap for ``count`` keys."""
    return F.pmod(F.xxhash64(key), F.lit(64 * (min(count // 4, MOST_WORDS) + 1)))


def _marks(keys: DataFrame, key: str, count: int) -> DataFrame:
    """The bitmap of ``keys``, a row per word."""
    word, bit = F.shiftright("_slot", 6).alias("_word"), F.expr("int(_slot % 64)").alias("_bit")
    slots = keys.select(_slot(key, count).alias("_slot")).select(word, bit)
    return slots.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))


def _marked(df: DataFrame, marks: DataFrame, key: str, count: int) -> DataFrame:
    """The rows of ``df`` whose key has its bit in the bitmap."""
    word, bit = F.shiftright("_slot", 6).alias("_word"), F.expr("int(_slot % 64)").alias("_bit")
    placed = df.withColumn("_slot", _slot(key, count)).select(*df.columns, word, bit)
    return placed.join(F.broadcast(marks), "_word").where("bit_get(_bits, _bit) = 1").select(*df.columns)


def likely_rows_of_keys(df: DataFrame, keys: DataFrame, key: str, count: int) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``keys``, which has ``count`` rows, and a few others.

    For a join with ``keys`` that would shuffle all of a large ``df``. The broadcast bitmap has a bounded size.
    """
    return _marked(df, _marks(keys, key, count), key, count)


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str, count: int, few: int = FEW_KEYS) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``keys``, which has ``count`` rows.

    For a large ``df`` of which few rows match: a broadcast bitmap of hashed keys drops most of the others, so
    that they aren't shuffled for the exact join after it.
    """
    if count <= few:
        return df.join(F.broadcast(keys), key, "left_semi")
    # Not a semi-join: the optimizer would move that below the bitmap.
    return _marked(df, _marks(keys, key, count), key, count).join(keys.distinct(), key).select(*df.columns)


def key_filter(keys: DataFrame, key: str, count: int, few: int = FEW_KEYS) -> Callable[[DataFrame], DataFrame]:
    """A filter that keeps the rows of all ``keys`` (at most ``count``), and those of some other keys if they are many.

    It shuffles no row that it filters. For each key it keeps either all rows or none, in every DataFrame alike,
    so whatever is worked out per key from its results is whole. Rows without a key are dropped. What it
    compares with is checkpointed, and has a bounded size.
    """
    known = keys.where(F.col(key).isNotNull())
    if count <= few:
        some = known.distinct().checkpoint()
        return lambda df: df.join(F.broadcast(some), key, "left_semi")
    marks = _marks(known, key, count).checkpoint()
    return lambda df: _marked(df.where(F.col(key).isNotNull()), marks, key, count)
