"""Sellers that could take over the sales of those to be delisted.

The HIGH sellers are queries against all LOW sellers. Both are dealt out into blocks, each pair of blocks is
one task's work, and only the best few of each block travel on. So no pair of sellers is ever a row, and a
category that most sellers share is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.exact import units

#: Sellers in a block.
BLOCK = 16_384
#: Cells of the table of covered values that a task holds at a time.
CELLS = 1 << 22

FOUND = "seller_id string, replacement_seller_id string, covered bigint, score double, late double"


def _profiles(values: DataFrame, tier: str) -> DataFrame:
    """Each seller of a tier with its value per category, in cents."""
    value = F.struct("category_en", units(F.col("total_revenue"), 2).cast("bigint").alias("cents"))
    return values.where(F.col("risk_tier") == tier).groupBy("seller_id").agg(F.collect_list(value).alias("profile"))


def _by_category(profiles: pd.Series) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The places of the sellers in each category, ascending, and their values there."""
    found: dict[str, tuple[list[int], list[int]]] = {}
    for place, profile in enumerate(profiles):
        for value in profile:
            places, cents = found.setdefault(value["category_en"], ([], []))
            places.append(place)
            cents.append(value["cents"])
    return {c: (np.array(places), np.array(cents, np.int64)) for c, (places, cents) in found.items()}


def covered_values(leaving: pd.Series, staying: pd.Series) -> Iterator[np.ndarray]:
    """For each leaving profile, the value that each staying one covers of it, a part of the table at a time."""
    theirs = _by_category(staying)
    rows = max(1, CELLS // max(1, len(staying)))
    for first in range(0, len(leaving), rows):
        part = leaving.iloc[first : first + rows]
        covered = np.zeros((len(part), len(staying)), np.int64)
        for category, (places, cents) in _by_category(part).items():
            if category in theirs:
                others, values = theirs[category]
                covered[np.ix_(places, others)] += np.minimum.outer(cents, values)
        yield covered


def best_places(covered: np.ndarray, k: int) -> np.ndarray:
    """The places of the k largest values above 0; of equal ones the first."""
    k = min(k, len(covered))
    least = max(1, np.partition(covered, -k)[-k]) if k else 1
    above = np.flatnonzero(covered > least)
    return np.concatenate([above, np.flatnonzero(covered == least)[: k - len(above)]])


def replacement_sellers(seller_categories: DataFrame, metrics: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """For each HIGH seller, the k LOW sellers that already sell most of what it sells.

    seller_categories: value per category and seller with the seller's tier; metrics: their scores and late
    rates. In each category a LOW seller covers a HIGH one's value up to its own. Of equal cover, the better
    score comes first (unknown last), then the lower late rate, then the smaller seller_id. Unnamed categories
    don't count, and a seller without cover is no replacement. The search is exact; its work grows with HIGH
    sellers times LOW sellers of their categories.
    """
    named = seller_categories.where((F.col("category_en") != "Unknown") & (F.col("total_revenue") > 0))
    rates = metrics.select("seller_id", F.col("avg_review_score").cast("double").alias("score"), F.col("late_delivery_rate").cast("double").alias("late"))
    leaving = _profiles(named, "HIGH").checkpoint(eager=True)
    staying = _profiles(named, "LOW").join(rates, "seller_id").checkpoint(eager=True)
    parts = {name: -(-df.count() // block) or 1 for name, df in (("leaving", leaving), ("staying", staying))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each seller in its own block, once for every block of the other side."""
        mine: Column = F.pmod(F.xxhash64("seller_id"), F.lit(parts[own])).alias(own)
        return df.select("*", mine, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts[other] - 1).cast("bigint"))).alias(other))

    def search(queries: pd.DataFrame, sellers: pd.DataFrame) -> pd.DataFrame:
        # The best to take of equal cover come first. Python compares text as UTF-8 would.
        sellers = sellers.sort_values(["score", "late", "seller_id"], ascending=[False, True, True], na_position="last", ignore_index=True)
        found, rows = [], iter(queries["seller_id"])
        for table in covered_values(queries["profile"], sellers["profile"]):
            for covered in table:
                places = best_places(covered, k)
                best = sellers.loc[places, ["seller_id", "score", "late"]].rename(columns={"seller_id": "replacement_seller_id"})
                found.append(best.assign(seller_id=next(rows), covered=covered[places]))
        columns = ["seller_id", "replacement_seller_id", "covered", "score", "late"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    blocks = [dealt(leaving, "leaving", "staying"), dealt(staying, "staying", "leaving")]
    found = blocks[0].groupBy("leaving", "staying").cogroup(blocks[1].groupBy("leaving", "staying")).applyInPandas(search, FOUND)
    order = [F.desc("covered"), F.desc_nulls_last("score"), F.asc("late"), F.asc("replacement_seller_id")]
    ranked = found.withColumn("replacement_rank", F.row_number().over(Window.partitionBy("seller_id").orderBy(*order)))
    covered = (F.col("covered").cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("covered_revenue")
    return ranked.where(F.col("replacement_rank") <= k).select("seller_id", "replacement_rank", "replacement_seller_id", covered)
