"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One linear classifier on byte n-grams learns each bit. A
text gets the language whose codeword costs its predictions the least loss, so a few wrong bits are
corrected, and a text between two codewords is reported as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.llm.features import BUCKETS, descend, feature_rows, ngram_features, one_in, training_sample

#: About so many rows are learned from, spread evenly over the languages.
SAMPLE = 3000
UNKNOWN = "und"
#: Digits of any script, fractions and circled numbers are no letters.
LETTER = regex.compile(r"\p{L}")
#: Below this difference between the two likeliest languages a text is ambiguous.
MARGIN = 0.2


def codewords(languages: int) -> np.ndarray:
    """A codeword for each language: all two-way splits of up to six languages, random ones of more."""
    if languages <= 6:
        splits = range(1, 1 << (languages - 1))
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(languages)], np.float32).reshape(languages, -1)
    rng = np.random.default_rng(0)
    return rng.choice(np.array([-1, 1], np.float32), (languages, 12 * int(np.ceil(np.log2(languages)))))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    words: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """For each text and language, from the loss of the bit predictions against the codeword."""
        bits = features @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -bits[:, None, :] * self.words[None]).sum(axis=2)
        p = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return p / p.sum(axis=1, keepdims=True)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on rows of doc_id, text and lang; those without a text or language are left out.

    sample: learn from about so many rows, chosen by their ids and evenly over the languages.
    """
    known = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros((BUCKETS + 1, 0), np.float32))
    rarity = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, n * len(counts) // sample)))
    features, labels = training_sample(known.where(one_in(F.element_at(rarity, F.col("lang")))).select(F.lower("text").alias("text"), F.col("lang").alias("label")), ngram_features)
    languages = sorted(set(labels))
    words = codewords(len(languages))
    wanted = words[[languages.index(x) for x in labels]]
    inputs = np.hstack([features, np.ones((len(features), 1), np.float32)])
    slope = lambda w: -(inputs.T @ (wanted / (1 + np.exp(wanted * (inputs @ w))))) / len(inputs) + 1e-6 * w
    return LanguageModel(languages, words, descend(slope, np.zeros((BUCKETS + 1, words.shape[1]), np.float32), 300, 2.0).astype(np.float32))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score (0 to 1) and ambiguous for a text.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text if there was
    nothing to learn from.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = np.array([bool(model.languages and x is not None and LETTER.search(x)) for x in texts], bool)
            found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "ambiguous": ~known}, index=range(len(texts)))
            if known.any():
                p = np.concatenate([model.probabilities(x) for x in feature_rows(x.lower().encode() for x in texts[known])])
                ranked = np.sort(p, axis=1)
                found.loc[known, "lang_pred"] = np.array(model.languages, object)[p.argmax(axis=1)]
                found.loc[known, "score"] = ranked[:, -1].astype(float)
                found.loc[known, "ambiguous"] = ranked[:, -1] - (ranked[:, -2] if p.shape[1] > 1 else 0) < MARGIN
            yield found

    return predict(text.cast("string"))


def identify_languages(documents: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """Learn from the rows that aren't held out; doc_id, held_out and the prediction of every row.

    held_out: a condition on documents; null counts as not held out. Only text and lang are learned
    from, only text is predicted from. Repeated rows and rows without a doc_id are predicted like others.
    """
    apart = F.coalesce(held_out, F.lit(False))
    model = learn_languages(documents.where(~apart & F.col("doc_id").isNotNull()), sample)
    return documents.select("doc_id", apart.alias("held_out"), language_of(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
