"""The interval of the rank correlation, against drawing sellers one by one."""

from __future__ import annotations

from decimal import Decimal as D

import numpy as np
import pytest

from tierlens.operators import reports
from tierlens.operators.confidence import correlation_confidence, dense_rank_correlation

SELLERS = "seller_id string, late_delivery_rate decimal(5,4), avg_review_score decimal(3,2)"


def sellers(spark, values, parts=3):
    rows = [(str(i), D(int(x)).scaleb(-4), D(int(y)).scaleb(-2)) for i, (x, y) in enumerate(values)]
    return spark.createDataFrame(rows, SELLERS).repartition(parts)


def confidence(eligible, **kwargs):
    return tuple(correlation_confidence(eligible, reports.spearman_correlation(reports.correlation_ranks(eligible)), **kwargs).first())


def plain(x, y):
    ranks = [np.unique(v, return_inverse=True)[1] for v in (x, y)]
    return np.corrcoef(*ranks)[0, 1] if all(len(set(r)) > 1 for r in ranks) else np.nan


def test_interval_equals_plain_resampling(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 40, 120) * 100
    values = np.stack([x, np.clip(450 - x // 20 + rng.integers(-90, 50, 120), 100, 500)], axis=1)
    n, r, low, high = confidence(sellers(spark, values))
    assert (n, r) == (120, pytest.approx(plain(*values.T)))
    drawn = [plain(*values[rng.integers(0, 120, 120)].T) for _ in range(20_000)]
    assert np.nanquantile(drawn, 0.01) < low < np.nanquantile(drawn, 0.04)
    assert np.nanquantile(drawn, 0.96) < high < np.nanquantile(drawn, 0.99)
    assert confidence(sellers(spark, values, 7)) == (n, pytest.approx(r), low, high)
    assert confidence(sellers(spark, values), seed=2)[2:] != (low, high)


def test_without_a_correlation_there_is_no_interval(spark):
    assert confidence(sellers(spark, [(100, 400), (100, 300)]))[1:] == (None, None, None)
    assert confidence(sellers(spark, [(1, 2)]).limit(0)) == (0, None, None, None)


def test_ranks_are_dense_among_the_values_drawn():
    x, y = np.array([0, 1, 2, 3]), np.array([3, 2, 1, 0])
    assert dense_rank_correlation(x, y, np.array([2, 0, 0, 1])) == pytest.approx(-1)
    assert np.isnan(dense_rank_correlation(x, y, np.array([0, 3, 0, 0])))
