"""Replacement sellers against all pairs; words of low reviews and the price of lateness worked out by hand."""

from __future__ import annotations

import math
import random
from decimal import Decimal as D

import numpy as np
import pytest

from tierlens.operators import complaints, replacements

VALUES = "category_en string, risk_tier string, seller_id string, total_revenue decimal(22,2)"
METRICS = "seller_id string, avg_review_score decimal(3,2), late_delivery_rate decimal(5,4)"


def plain_replacements(values, metrics, k):
    sold, tier = {}, {}
    for category, t, seller, value in values:
        tier[seller] = t
        if category not in (None, "Unknown"):
            sold.setdefault(seller, {})[category] = value
    found = set()
    for high in (s for s in sold if tier[s] == "HIGH"):
        covers = []
        for low in (s for s in sold if tier[s] == "LOW"):
            covered = sum(min(v, sold[low].get(c, 0)) for c, v in sold[high].items())
            score, late = metrics[low]
            if covered > 0:
                covers.append((-covered, score is None, -(score or 0), late, low, covered))
        found |= {(high, i + 1, x[4], x[5]) for i, x in enumerate(sorted(covers)[:k])}
    return found


@pytest.mark.parametrize(("k", "block", "cells"), [(3, 8, 20), (5, 1000, 1 << 20), (200, 30, 1000)])
def test_replacements_equal_comparing_all_pairs(spark, monkeypatch, k, block, cells):
    monkeypatch.setattr(replacements, "CELLS", cells)
    rng = random.Random(k)
    sellers = {f"s{i}": rng.choice(["HIGH", "LOW", "LOW", "WATCH"]) for i in range(90)} | {"é": "LOW", "z": "LOW"}
    values = [
        (c, tier, s, D(rng.choice([0, 10, 10, 25, 400])))
        for s, tier in sellers.items()
        for c in rng.sample(["toys", "Toys", "garden", "books", "Unknown", None], rng.randint(1, 4))
    ]
    metrics = {s: (rng.choice([None, D("4.50"), D("3.10")]), rng.choice([D("0.0000"), D("0.0500")])) for s in sellers}
    rates = spark.createDataFrame([(s, *m) for s, m in metrics.items()], METRICS)
    got = replacements.replacement_sellers(spark.createDataFrame(values, VALUES), rates, k, block).collect()
    expected = plain_replacements(values, metrics, k)
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_without_low_sellers_nobody_is_replaced(spark):
    values = spark.createDataFrame([("toys", "HIGH", "a", D(5))], VALUES)
    assert replacements.replacement_sellers(values, spark.createDataFrame([("a", None, D(0))], METRICS)).count() == 0


def test_best_places_take_the_first_of_equal_values():
    assert sorted(replacements.best_places(np.array([5, 9, 5, 0, 5]), 3)) == [0, 1, 2]
    assert sorted(replacements.best_places(np.array([0, 0, 2]), 3)) == [2]
    assert len(replacements.best_places(np.array([], np.int64), 3)) == 0


def review(n, score, title, message):
    return (f"r{n}", f"o{n}", score, title, message, None, None)


def test_words_of_low_reviews(spark):
    # Made up for the test.
    rows = [
        review(1, 1, "Late", "late, LATE and bróken"),
        review(1, 1, "Late", "late, LATE and bróken"),
        review(2, 2, None, "l8 laté"),
        review(3, 5, "good", None),
        review(4, 4, "", "late and good"),
        review(5, None, "late", "late"),
        review(6, 1, "!!", "12 ́"),
        review(7, 1, None, None),
    ]
    schema = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, a timestamp_ntz, b timestamp_ntz"
    reviews = spark.createDataFrame(rows, schema)
    got = {r.word: (r.low_reviews, r.other_reviews, r.log_odds) for r in complaints.low_review_words(reviews).collect()}
    odds = lambda a, b: round(math.log((a + 0.5) / (2 - a + 0.5)) - math.log((b + 0.5) / (2 - b + 0.5)), 6)
    counts = {"late": (1, 1), "and": (1, 1), "bróken": (1, 0), "l": (1, 0), "laté": (1, 0), "good": (0, 2)}
    assert got == {w: (a, b, pytest.approx(odds(a, b))) for w, (a, b) in counts.items()}
    assert complaints.low_review_words(reviews.limit(0)).count() == 0


FACTS = "product_category_en string, seller_id string, is_late boolean, avg_review_score decimal(3,2)"


def test_each_seller_is_compared_with_itself(spark):
    rows = [
        # a: 2 late orders at 2.5, 1 punctual at 4: 1.5 stars, weight 2/3. b: 1 and 1 order, 1 star, weight 1/2.
        ("toys", "a", True, D(2)), ("toys", "a", True, D(3)), ("toys", "a", False, D(4)),
        ("toys", "b", True, D(4)), ("toys", "b", False, D(5)),
        # Never late, never punctual there, or with something unknown.
        ("toys", "c", False, D(1)), ("toys", "d", True, D(1)), ("books", "a", True, D(1)),
        ("toys", "b", None, D(1)), ("toys", "b", True, None), ("toys", None, True, D(1)), ("toys", None, False, D(5)),
        (None, "e", True, D(3)), (None, "e", False, D(3)),
    ]
    got = {r.category_en: tuple(r)[1:] for r in complaints.late_review_penalty(spark.createDataFrame(rows, FACTS)).collect()}
    assert got == {"toys": (2, 3, pytest.approx(round((1.5 * 2 / 3 + 1 / 2) / (2 / 3 + 1 / 2), 6)), 1.5), None: (1, 1, 0.0, 0.0)}
    raised = [(c, s, late, score + D("0.25") if s == "a" and score else score) for c, s, late, score in rows]
    again = {r.category_en: r.stars_lost for r in complaints.late_review_penalty(spark.createDataFrame(raised, FACTS)).collect()}
    assert again == {c: pytest.approx(v[2]) for c, v in got.items()}
