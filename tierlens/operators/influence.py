"""Which sellers matter most to the others' custom: a ranking over the buyers they share.

A link between two sellers weighs as many as the buyers they share. The links are never listed: what a buyer
passes on to one of its sellers is the sum over all of its sellers without that one's own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKING = "seller_id string, shared_buyers bigint, influence double"


def shared_buyer_ranking(visits: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Influence of each seller that shares a buyer with another one, and how many buyers it shares.

    visits: seller_id and buyer of each order; orders that lack one of them, and repeated ones, change nothing.
    A seller hands ``damping`` of its influence to those it is linked to, by the links' weights; the rest is
    spread evenly. Influence adds up to 1.

    Plain repetition would need some 50 steps. As the links go both ways, each step can also use the one before
    it (Chebyshev's semi-iteration), which takes about 15. Steps end when no influence changes by more than the
    share ``tolerance``; a further step would change it by about half as much.
    """
    met = visits.select("buyer", "seller_id").where("buyer is not null and seller_id is not null").distinct()
    others = (F.count(F.lit(1)).over(Window.partitionBy("buyer")) - 1).alias("others")
    shared = met.select("*", others).where("others > 0").checkpoint(eager=True)
    weights = shared.groupBy("seller_id").agg(F.count(F.lit(1)).alias("shared_buyers"), F.sum("others").alias("weight")).checkpoint(eager=True)
    sellers, total = weights.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not sellers:
        return visits.sparkSession.createDataFrame([], RANKING)

    start = F.col("weight") / F.lit(float(total))
    state = weights.select("*", start.alias("influence"), start.alias("before"))
    even = (1 - damping) / sellers
    # The first step is a plain one: nothing comes before it.
    factor, following, change = 1.0, 2.0, 1.0
    while change > tolerance:
        part = state.select("seller_id", (F.col("influence") / F.col("weight")).alias("part"))
        passed = (F.sum("part").over(Window.partitionBy("buyer")) - F.col("part")).alias("passed")
        received = shared.join(part, "seller_id").select("seller_id", passed).groupBy("seller_id").agg(F.sum("passed").alias("received"))
        plain = F.lit(even) + F.lit(damping) * F.col("received")
        state = (
            state.join(received, "seller_id")
            .select("seller_id", "shared_buyers", "weight", (F.lit(factor) * (plain - F.col("before")) + F.col("before")).alias("influence"), F.col("influence").alias("before"))
            .checkpoint(eager=True)
        )
        # No seller has less than its even part in the end.
        change = state.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.greatest("influence", F.lit(even)))).first()[0]
        factor = following = 4 / (4 - damping**2 * following)
    return state.select("seller_id", "shared_buyers", "influence")
