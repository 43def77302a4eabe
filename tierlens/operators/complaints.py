"""What buyers complain about, and what lateness costs in stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.exact import units
from tierlens.functions.joins import attach_totals

#: A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def low_review_words(reviews: DataFrame, low: int = 2) -> DataFrame:
    """Words of review titles and messages, with the log odds of finding them in low reviews.

    Reviews with a score of at most ``low`` are low. A word counts once per review, whatever its case;
    accents tell words apart. Rows that are equal in every column are one review; those without a score or
    without a word are none. Half a review is added to each count, so words of one side only have finite odds.
    """
    texts = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(texts, F.lit(WORD), F.lit(0)), F.lower))
    is_low = F.col("review_score") <= low
    counts = (
        reviews.where(F.col("review_score").isNotNull())
        .distinct()
        .select(is_low.alias("_low"), words.alias("_words"))
        .where(F.size("_words") > 0)
        # The NULL at the end of each review's words counts the reviews themselves.
        .select("_low", F.explode(F.concat("_words", F.array(F.lit(None).cast("string")))).alias("word"))
        .groupBy("word")
        .agg(F.count_if("_low").alias("low_reviews"), F.count_if(~F.col("_low")).alias("other_reviews"))
        .checkpoint(eager=True)
    )
    totals = counts.where("word is null").agg(F.sum("low_reviews").alias("_all_low"), F.sum("other_reviews").alias("_all_other"))

    def log_odds(part: str, whole: str):
        return F.log((F.col(part) + 0.5) / (F.col(whole) - F.col(part) + 0.5))

    return attach_totals(counts.where("word is not null"), totals).select(
        "word", "low_reviews", "other_reviews", F.round(log_odds("low_reviews", "_all_low") - log_odds("other_reviews", "_all_other"), 6).alias("log_odds")
    )


def late_review_penalty(facts: DataFrame) -> DataFrame:
    """Per category, the stars that a late delivery costs, each seller compared with itself only.

    Only sellers with late and punctual reviewed orders in the category count. Their differences are averaged
    with the weight l * p / (l + p) for l late and p punctual orders, the inverse of a difference's variance.
    raw_difference takes all their orders together, so it also shows which sellers are late more often.
    """
    score, late = units(F.col("avg_review_score"), 2).cast("bigint"), F.col("is_late")
    pairs = (
        facts.where(F.col("seller_id").isNotNull() & late.isNotNull() & score.isNotNull())
        .groupBy(F.col("product_category_en").alias("category_en"), "seller_id")
        .agg(
            F.count_if(late).alias("_l"),
            F.count_if(~late).alias("_p"),
            F.sum(F.when(late, score)).alias("_late_score"),
            F.sum(F.when(~late, score)).alias("_punctual_score"),
        )
        .where("_l > 0 and _p > 0")
    )
    n_late, punctual = F.col("_l"), F.col("_p")
    # The weight times the difference of the means, with one division.
    weighted = (F.col("_punctual_score") * n_late - F.col("_late_score") * punctual) / (n_late + punctual)
    mean = lambda total, orders: F.sum(total) / F.sum(orders)
    return pairs.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum(n_late).alias("late_orders"),
        F.round(F.sum(weighted) / F.sum(n_late * punctual / (n_late + punctual)) / 100, 6).alias("stars_lost"),
        F.round((mean("_punctual_score", "_p") - mean("_late_score", "_l")) / 100, 6).alias("raw_difference"),
    )
