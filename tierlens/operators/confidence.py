"""How sure a rank correlation is: an interval from resampled sellers.

Sellers with the same late rate and score are alike, so a resample is a draw of how often each pair of
values occurs. The types of the two columns bound the number of pairs, whatever the number of sellers.
Each task draws some of the resamples; a resample depends on the seed and its number only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.joins import attach_totals

RESAMPLES = 4000


def dense_rank_correlation(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> float:
    """Correlation of dense ranks where pair i of value places x[i], y[i] occurs counts[i] times; NaN if one is constant."""
    seen = counts > 0
    x, y, counts = x[seen], y[seen], counts[seen].astype(float)
    ranks = [np.cumsum(np.bincount(v) > 0)[v].astype(float) for v in (x, y)]
    x, y = (r - np.average(r, weights=counts) for r in ranks)
    spread = (counts * x * x).sum() * (counts * y * y).sum()
    return float((counts * x * y).sum() / np.sqrt(spread)) if spread > 1e-9 else float("nan")


def correlation_confidence(eligible: DataFrame, correlation: DataFrame, seed: int = 1, resamples: int = RESAMPLES) -> DataFrame:
    """n and spearman_r of ``correlation`` with ``low`` and ``high``, between which 95% of the resamples lie.

    eligible: the sellers with late_delivery_rate, decimal(5,4), and avg_review_score, decimal(3,2). Resamples
    in which a rank is constant have no coefficient and are left out. Both bounds are NULL without a spearman_r.
    """
    spark = eligible.sparkSession
    # At most 10,001 rates times 1,000 scores, by the types; each is a few bytes.
    pairs = eligible.groupBy("late_delivery_rate", "avg_review_score").count().orderBy("late_delivery_rate", "avg_review_score").toPandas()
    x, y = (np.unique(pairs[c].astype(float), return_inverse=True)[1] for c in ("late_delivery_rate", "avg_review_score"))
    shared = spark.sparkContext.broadcast((x, y, pairs["count"].to_numpy(np.int64)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, y, counts = shared.value
        for batch in batches:
            found = [dense_rank_correlation(x, y, np.random.default_rng([seed, i]).multinomial(counts.sum(), counts / counts.sum())) for i in batch["id"]]
            yield pd.DataFrame({"r": found})

    drawn = spark.range(resamples if len(pairs) else 0).mapInPandas(draw, "r double").where("not isnan(r)")
    bounds = drawn.agg(F.percentile("r", F.array(F.lit(0.025), F.lit(0.975))).alias("_bounds"))
    bound = lambda i: F.when(F.col("spearman_r").isNotNull(), F.col("_bounds")[i])
    return attach_totals(correlation, bounds).select("n", "spearman_r", bound(0).alias("low"), bound(1).alias("high"))
