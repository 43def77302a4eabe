"""Products bought together, against counting all sets of made-up baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tierlens.operators.baskets import products_bought_together


def expected_sets(baskets, least):
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    share = lambda p: counts[p,] / len(baskets)
    return {s: (n, n / (len(baskets) * np.prod([share(p) for p in s]))) for s, n in counts.items() if len(s) > 1 and n >= least}


@pytest.mark.parametrize(("one_in", "least"), [(100_000, 3), (25, 8)])
def test_sets_of_products_equal_counting_all_of_them(spark, one_in, least):
    rng = random.Random(9)
    baskets = [set(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randint(1, 5))) for _ in range(200)]
    rows = [(f"o{i}", p) for i, b in enumerate(baskets) for p in b] * 2 + [("undelivered", p) for p in "abc"]
    orders = spark.createDataFrame([(f"o{i}",) for i in range(200)] + [("empty",)], "order_id string")
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {tuple(r.products): (r.orders, r.lift) for r in products_bought_together(orders, lines, 3, one_in).collect()}
    expected = expected_sets(baskets, least)
    assert set(got) == set(expected)
    assert all(got[s] == (n, pytest.approx(lift)) for s, (n, lift) in expected.items())
    assert products_bought_together(orders, lines.limit(0)).count() == 0
