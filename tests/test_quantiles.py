"""Exact quantiles against sorting; approximate quantiles within their rank bound."""

from __future__ import annotations

import math
import random

import pytest

from riverlake.operators.quantiles import approx_quantiles, exact_quantiles


def _inverse_cdf(values, q):
    s = sorted(values)
    k = max(1, math.ceil(round(q * len(s), 9)))
    return s[k - 1]


@pytest.mark.parametrize("n,distinct", [(1, 1), (10, 10), (1000, 7), (5000, 5000), (20000, 300)])
def test_exact_quantiles_match_sorting(spark, n, distinct):
    rnd = random.Random(n)
    pool = [round(rnd.uniform(-999, 50), 3) for _ in range(distinct)]
    values = [rnd.choice(pool) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got, count = exact_quantiles(df, "v", [0.9, 0.7, 0.5, 0.0001, 1.0], per_range=10)
    assert count == n
    assert got == [_inverse_cdf(values, q) for q in (0.9, 0.7, 0.5, 0.0001, 1.0)]


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.9, 0.7]) == ([None, None], 0)


def test_approx_quantiles_stay_within_rank_error(spark):
    values = list(range(1, 1001))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    (high, medium), n = approx_quantiles(df, "v", [0.9, 0.7], 0.1)
    assert n == 1000
    s = sorted(values)
    for q, got in ((0.9, high), (0.7, medium)):
        ranks = [i + 1 for i, v in enumerate(s) if v == got]
        assert any(abs(r - math.ceil(q * n)) <= 0.1 * n for r in ranks)


def test_exact_quantiles_cut_finer_when_values_are_many(spark):
    rnd = random.Random(1)
    values = [rnd.random() for _ in range(5000)] + [0.5] * 100
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got, n = exact_quantiles(df, "v", [0.9, 0.7], per_range=100)
    assert n == len(values) and got == [_inverse_cdf(values, 0.9), _inverse_cdf(values, 0.7)]
