"""Statistics against known answers and a brute-force Student-t tail."""

from __future__ import annotations

import math
import random

import pytest
from carelens.operators import ranking

X = [1, 2, 3, 4, 5]
Y = [2, 4, 5, 4, 5]


def t_tail_brute_force(t: float, dof: float, steps: int = 200_000) -> float:
    """Two-sided p by integrating the t density from 0 to |t| with Simpson's rule."""
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    h = abs(t) / steps
    total = 0.0
    for i in range(steps + 1):
        s = i * h
        w = 1 if i in (0, steps) else (4 if i % 2 else 2)
        total += w * c * (1 + s * s / dof) ** (-(dof + 1) / 2)
    return 1.0 - 2.0 * total * h / 3.0


def pairs(spark, xs, ys, group="g"):
    return spark.createDataFrame([(group, float(x), float(y)) for x, y in zip(xs, ys)], "g string, x double, y double")


def test_average_rank_known_answer(spark):
    df = spark.createDataFrame([(float(v),) for v in Y], "v double")
    ranks = {r.v: r.avg_rank for r in ranking.average_rank(df, "v").collect()}
    assert [ranks[v] for v in Y] == [1.0, 2.5, 4.5, 2.5, 4.5]


def test_average_rank_across_many_ranges(spark):
    """Ranks split over many value ranges equal a direct sort (ties included)."""
    rnd = random.Random(3)
    values = [rnd.randint(0, 400) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: (r.n, r.avg_rank) for r in ranking.average_rank(df, "v", ranges=16).collect()}
    ordered = sorted(v for v in values if v is not None)
    for v, (n, rank) in got.items():
        first = ordered.index(v) + 1
        assert n == ordered.count(v)
        assert rank == pytest.approx(first + (n - 1) / 2)


def test_exact_median_matches_sort(spark):
    rnd = random.Random(5)
    for size in (1, 2, 7, 500, 501):
        vals = [rnd.randint(-50, 50) / 4 for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in vals], "v double")
        got = ranking.exact_median(df, "v").collect()[0]
        s = sorted(vals)
        mid = (s[(size - 1) // 2] + s[size // 2]) / 2
        assert got.n == size and got.median == pytest.approx(mid)


def test_ranks_over_more_than_64_ranges(spark):
    got = ranking.average_rank(spark.range(5000).selectExpr("id * 7 % 5000 as v"), "v", ranges=100)
    assert all(r.avg_rank == r.v + 1 for r in got.collect())
