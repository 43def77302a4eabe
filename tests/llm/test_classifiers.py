"""Learned predictions: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tierlens.llm.jobs import document_languages, document_quality
from tierlens.llm.language import LanguageModel, codewords, identify_languages
from tierlens.llm.quality_ranker import doubts, good_documents, labelled_documents, learn_quality, quality_features, rank_documents


def test_languages_of_held_out_documents(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(known, "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97
    assert 0 <= right[1] <= right[2] <= 1


def test_quality_of_held_out_documents(spark, data_root):
    found = document_quality(spark, f"{data_root}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    right = found.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert {r[0] for r in right} == {0, 1}
    assert min(r[1] for r in right) > 0.9


def test_codewords_differ(spark):
    for n in (1, 2, 4, 6, 7, 40):
        words = codewords(n)
        assert len({tuple(w) for w in words}) == n or n == 1
        assert n < 4 or min((a != b).sum() for i, a in enumerate(words) for b in words[:i]) >= 4


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", None), (5, "123 !?", "de"), (6, "½ ² ① Ⅷ ٣ _", "en"), (None, "the", "en"), (1, "the cat and the dog", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(documents, F.lit(False)).collect()]
    assert sorted(got, key=str) == sorted([(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "und"), (None, "en")], key=str)
    assert {r.lang_pred for r in identify_languages(documents, F.lit(True)).collect()} == {"und"}
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (None, 1), (3, None), (77, 1)], "doc_id long, quality int")
    ranked = rank_documents(documents, labels, F.lit(False)).collect()
    assert len(ranked) == 8 and all(0 <= r.score <= 1 for r in ranked)
    assert {r.doc_id: r.predicted for r in ranked if r.doc_id in (1, 2)} == {1: 1, 2: 0}
    assert rank_documents(documents, labels.limit(0), F.lit(False)).count() == 8
    assert good_documents(documents, labels).columns == documents.columns
    assert identify_languages(documents.limit(0), F.lit(False)).count() == rank_documents(documents.limit(0), labels, F.lit(False)).count() == 0


def test_codewords_are_decoded_by_their_loss():
    # One feature for each bit, so that features are the bits' predictions.
    words = codewords(4)
    model = LanguageModel(list("abcd"), words, np.vstack([np.eye(7), np.zeros(7)]))
    rng = np.random.default_rng(3)
    bits = rng.normal(0, 3, (50, 7))
    got = model.probabilities(bits)
    for p, text in zip(got, bits):
        loss = [sum(math.log1p(math.exp(-b * w)) for b, w in zip(text, word)) for word in words]
        assert np.allclose(p, [math.exp(-x) / sum(math.exp(-y) for y in loss) for x in loss])
    # A wrong bit of seven is corrected.
    for i, word in enumerate(words):
        for bit in range(7):
            assert model.probabilities(np.where(np.arange(7) == bit, -word, word)[None]).argmax() == i


def test_ranking_minimises_the_loss_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    words = np.array("river stone buy now cheap light number click tree free".split())
    # Made up for the test: bad texts lean to the words of advertisements, but share all words.
    lean = np.array([3, 3, 1, 1, 1, 3, 3, 1, 3, 1])
    rows = [(" ".join(rng.choice(words, 8, p=x / x.sum())), quality) for quality, x in ((1, lean), (0, 4 - lean)) for _ in range(12)]
    model = learn_quality(spark.createDataFrame(rows, "text string, quality int"))
    features = np.stack([quality_features(text.encode()) for text, _ in rows]).astype(float)
    differences = (features[:12, None] - features[None, 12:]).reshape(144, -1)
    loss = lambda w: np.logaddexp(0, -differences @ w).mean()
    w = np.zeros(features.shape[1])
    for _ in range(20_000):
        w += differences.T @ (1 / (1 + np.exp(differences @ w))) / 144
    assert loss(model.weights) < 0.5 * loss(0 * w)
    learned, plain = features @ model.weights, features @ w
    assert np.corrcoef(learned, plain)[0, 1] > 0.97
    assert abs(model.cut - np.quantile(learned, 0.5)) < 1e-3


def test_quality_is_learned_from_every_labelled_text(spark):
    # Made up for the test: each bad text has a word of its own, and there are few bad ones.
    odd = ["".join(chr(97 + (i * 7 + j * j) % 26) for j in range(3, 9)) + "#" * 3 for i in range(6)]
    rows = [(f"a calm river runs by stone number {i}", 1) for i in range(300)] + [(x, 0) for x in odd]
    model = learn_quality(spark.createDataFrame(rows, "text string, quality int"), block=64)
    scores = model.scores(np.stack([quality_features(text.encode()) for text, _ in rows]))
    assert scores[:300].min() > scores[300:].max()
    # One text more, far beyond a block's size, changes the model.
    more = learn_quality(spark.createDataFrame([*rows, ("0123456789", 1)], "text string, quality int"), block=64)
    digits = quality_features(b"0123456789")
    assert digits @ more.weights - more.cut > digits @ model.weights - model.cut


def test_the_cut_is_a_quantile_of_all_labelled_texts(spark):
    # Made up for the test: few bad texts, which several blocks share.
    rows = [(f"a calm river runs by stone number {i}", 1) for i in range(300)] + [(f"buy now {i} cheap cheap", 0) for i in range(6)]
    model = learn_quality(spark.createDataFrame(rows, "text string, quality int"), block=64)
    scores = np.stack([quality_features(text.encode()) for text, _ in rows]) @ model.weights
    assert abs(model.cut - np.quantile(scores, 6 / 306)) < 1e-3


def test_doubts_are_means_over_all_pairs():
    rng = np.random.default_rng(1)
    scores, good = rng.normal(0, 3, 200), rng.random(200) < 0.7
    ahead = 1 / (1 + np.exp(scores[good][:, None] - scores[~good][None]))
    found = doubts(scores, good)
    assert np.allclose(found[good], ahead.mean(axis=1), atol=1e-3)
    assert np.allclose(found[~good], ahead.mean(axis=0), atol=1e-3)


def test_no_labelled_document_is_left_out(spark):
    documents = spark.range(12_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    assert labelled_documents(documents, labels, F.col("doc_id") >= 1000).count() == 11_000


def test_texts_without_a_label_are_dropped_before_the_shuffle(spark):
    documents = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10).alias("text"))
    labels = spark.range(0, 8000, 40).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    labelled = labelled_documents(documents, labels, F.lit(True))
    assert sorted(r.doc_id for r in labelled.collect()) == list(range(0, 4000, 40))
    plan = labelled._jdf.queryExecution().optimizedPlan().toString()
    assert ["bit_get" in line for line in plan.splitlines() if "Join " in line] == [False, True], plan
    # What is worked out from a text travels in its place.
    sizes = labelled_documents(documents, labels, F.lit(True), F.length("text"))
    assert {r.text for r in sizes.collect()} == {10}
