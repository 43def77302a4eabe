"""Document quality learned from preferences.

The Bradley-Terry model says how likely one document is preferred to another: by the logistic function
of the difference of their scores. Every labelled good document is preferred to every labelled bad one;
scores are learned from all such pairs within blocks of documents, by the loss on differences of their
features, and the blocks' models are averaged. The score above which a document passes is a quantile of the
scores that this one model gives to all labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.joins import likely_rows_of_keys
from tierlens.llm.features import descend, feature_rows, ngram_features

#: About so many labelled documents are ranked together.
BLOCK = 4000
#: Scores are shifted so that the quantile lies here.
THRESHOLD = 0.3


def quality_features(text: bytes) -> np.ndarray:
    """Byte n-grams, and how short, how varied and how repetitive the text's words are."""
    words = text.split()
    n = max(1, len(words))
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    style = [1 / np.sqrt(1 + len(words)), len(set(words)) / n, np.sqrt(again / n)]
    return np.append(ngram_features(text), np.array(style, np.float32))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        shift = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip((features @ self.weights - self.cut).astype(float) + shift, -500, 500)))


def doubts(scores: np.ndarray, good: np.ndarray, points: int = 256) -> np.ndarray:
    """How unsure the scores are of each document, on average over all documents of the other kind.

    That is the logistic function of how far a bad document is ahead of a good one. Both kinds are spread over
    evenly spaced points, so that only the points are compared with each other.
    """
    at = np.linspace(scores.min(), max(scores.max(), scores.min() + 1e-6), points)
    place = np.clip((scores - at[0]) / (at[1] - at[0]), 0, points - 1)
    left = np.minimum(place.astype(int), points - 2)

    def spread(kind: np.ndarray) -> np.ndarray:
        part = place[kind] - left[kind]
        return (np.bincount(left[kind], 1 - part, points) + np.bincount(left[kind] + 1, part, points)) / kind.sum()

    ahead = 1 / (1 + np.exp(at[:, None] - at[None]))  # of a bad document at each column over a good one at each row
    return np.where(good, np.interp(scores, at, ahead @ spread(~good)), np.interp(scores, at, spread(good) @ ahead))


def fit_ranking(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The weights that minimise the loss of all pairs of a good and a bad document."""
    share = np.where(good, 1 / good.sum(), -1 / (~good).sum())

    def slope(w: np.ndarray) -> np.ndarray:
        pull = share * doubts((features @ w).astype(float), good)
        return (1e-6 * w - pull.astype(np.float32) @ features).astype(np.float32)

    return descend(slope, np.zeros(features.shape[1], np.float32), 400, 2.0)


def learn_quality(labelled: DataFrame, block: int = BLOCK, valued: Callable[[Column], DataFrame] | None = None) -> QualityModel:
    """Train on all rows of text and quality (1 is good, 0 is bad).

    valued: gives the same rows with a number worked out from their text in place of it, if that can be had
    without moving the texts again.

    The rows are dealt to blocks by a hash of all their columns, each block ranks its own, and the weights are the
    mean of theirs. Texts of a rare kind go to several blocks, so that each has some of both. The cut is found
    afterwards, over all rows, each counted once: as many of them lie above it as are good. Without both kinds of
    rows nothing can be ranked, and every document scores alike.
    """
    known = labelled.where(F.col("quality").isin(0, 1)).withColumn("good", F.col("quality") == 1)
    found = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    if len(found) < 2:
        return QualityModel(np.zeros(len(quality_features(b"")), np.float32), 1.0 if False in found else 0.0)
    blocks = -(-sum(found.values()) // block)
    rare = min(found, key=found.get)
    times = min(blocks, -(-blocks * block // (8 * found[rare])))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["good", "text"])
        good = rows["good"].to_numpy(bool)
        if good.all() or not good.any():
            return pd.DataFrame({"model": []})
        features = np.empty((len(rows), len(quality_features(b""))), np.float32)
        for i, text in enumerate(rows["text"]):
            features[i] = quality_features(text.encode())
        return pd.DataFrame({"model": [fit_ranking(features, good)]})

    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("good") == rare, times - 1).otherwise(0)))
    place = F.pmod(F.xxhash64(*labelled.columns) + F.col("turn"), F.lit(blocks))
    dealt = known.withColumn("turn", turn).select(F.coalesce("text", F.lit("")).alias("text"), "good", place.alias("block"))
    models = dealt.repartition(blocks, "block").groupBy("block").applyInPandas(fit, "model array<double>")
    mean = models.select(F.posexplode("model")).groupBy("pos").agg(F.avg("col").alias("mean")).orderBy("pos").collect()
    weights = np.array([r["mean"] for r in mean], np.float32)
    # Rounded scores are few, however many rows there are.
    place = F.round(_valued(F.col("text"), lambda x: x @ weights), 4)
    rated = valued(place) if valued else labelled.withColumn("text", place)
    places = rated.where(F.col("quality").isin(0, 1)).groupBy(F.col("text").alias("place")).count()
    share = found[True] / sum(found.values())
    return QualityModel(weights, places.agg(F.percentile("place", 1 - share, F.col("count"))).first()[0])


def _valued(text: Column, value: Callable[[np.ndarray], np.ndarray]) -> Column:
    """A number for each text, worked out from the features of many; null counts as empty."""

    @F.pandas_udf("double")
    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [value(x) for x in feature_rows(((x or "").encode() for x in texts), quality_features)]
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return values(text.cast("string"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of a text, 0 to 1, higher for better; null counts as empty."""
    return _valued(text, model.scores)


def rank_documents(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from labelled rows that aren't held out; doc_id, held_out, score and predicted of every row.

    labels: doc_id and quality. held_out: a condition on doc_id; null counts as not held out. predicted
    is 1 from the threshold on. Repeated rows and rows without a doc_id are scored like others.
    """
    apart = F.coalesce(held_out, F.lit(False))
    model = _learned_from(documents, labels, ~apart)
    scored = documents.select("doc_id", apart.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_documents(documents: DataFrame, labels: DataFrame, usable: Column, text: Column | None = None) -> DataFrame:
    """doc_id, text and quality of all documents with a label that ``usable``, a condition on doc_id, lets through.

    text: what to return as the text, worked out before documents are shuffled.
    """
    known = labels.select("doc_id", "quality").where(usable & F.col("quality").isin(0, 1))
    # Most documents without a label are dropped before the join, which shuffles the texts.
    likely = likely_rows_of_keys(documents.select("doc_id", "text"), known.select("doc_id"), "doc_id", known.count())
    # Labels grow with the documents, so they are never broadcast.
    return likely.select("doc_id", (F.col("text") if text is None else text).alias("text")).join(known.distinct().hint("merge"), "doc_id")


def _learned_from(documents: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    return learn_quality(labelled_documents(documents, labels, usable), valued=lambda value: labelled_documents(documents, labels, usable, value))


def good_documents(documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """The documents, with all their columns, that score at least the threshold.

    examples: the labelled documents to learn from, where ``documents`` no longer holds bad ones. A null text
    is scored as an empty one; repeated rows are scored alike, so all of them stay or go.
    """
    source = documents if examples is None else examples
    model = _learned_from(source, labels, F.lit(True))
    return documents.where(quality_score(F.col("text"), model) >= THRESHOLD)
