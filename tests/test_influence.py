"""The ranking of sellers by shared buyers, against solving its equations over all links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tierlens.operators.influence import shared_buyer_ranking


def solved(visits):
    """Shared buyers and influence of each linked seller, with the table of all links."""
    bought = {}
    for seller, buyer in visits:
        if seller and buyer:
            bought.setdefault(buyer, set()).add(seller)
    groups = [g for g in bought.values() if len(g) > 1]
    sellers = sorted(set().union(*groups))
    met = np.array([[s in g for s in sellers] for g in groups], float)
    links = met.T @ met
    np.fill_diagonal(links, 0)
    n = len(sellers)
    influence = np.linalg.solve(np.eye(n) - 0.85 * links / links.sum(axis=0), np.full(n, 0.15 / n))
    return {s: (met[:, i].sum(), influence[i]) for i, s in enumerate(sellers)}


@pytest.mark.parametrize("shape", ["random", "hub", "pairs"])
def test_ranking_solves_its_equations(spark, shape):
    rng = random.Random(5)
    if shape == "random":
        visits = [(f"s{int(40 * rng.random() ** 2)}", f"b{rng.randint(0, 120)}") for _ in range(300)] * 2
    elif shape == "hub":
        visits = [(s, f"b{i}") for i in range(60) for s in ("hub", f"s{i}")]
    else:
        # A chain beside a pair of its own: links without odd cycles make plain steps swing.
        visits = [(f"s{i + j}", f"b{i}") for i in range(12) for j in (0, 1)] + [("x", "p"), ("y", "p")]
    visits += [("alone", "b-alone"), (None, "b1"), ("s1", None), ("s2", None)]
    rows = shared_buyer_ranking(spark.createDataFrame(visits, "seller_id string, buyer string")).collect()
    expected = solved(visits)
    assert len(rows) == len(expected)
    assert {r.seller_id: (r.shared_buyers, r.influence) for r in rows} == {s: (b, pytest.approx(x, rel=5e-4)) for s, (b, x) in expected.items()}
    assert sum(r.influence for r in rows) == pytest.approx(1, rel=5e-4)


def test_without_shared_buyers_there_is_no_ranking(spark):
    assert shared_buyer_ranking(spark.createDataFrame([("a", "x"), ("b", "y")], "seller_id string, buyer string")).count() == 0
