"""Facilities listed under several ids: the join on near texts against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from carelens.operators.near_texts import near_texts
from carelens.plans.registry import facility_matches


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rnd: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        k = rnd.randint(0, len(text))
        text = text[:k] + rnd.choice(["", "東", "𠮷", "a"]) + text[k + rnd.randint(0, 1) :]
    return text or "a"


@pytest.mark.parametrize("large", [1000, 3])
def test_near_texts_equal_a_comparison_of_all_pairs(spark, large):
    rnd = random.Random(5)
    names = ["".join(rnd.choices("東西南北𠮷a", k=n)) for n in (1, 2, 3, 6, 17, 30, 31, 32, 33, 34, 35, 90, 400)]
    rows = {(_edited(rnd, rnd.choice(names), rnd.randint(0, 3)), _edited(rnd, rnd.choice(["中山路1號", "北街", names[9]]), rnd.randint(0, 2))) for _ in range(350)}
    rows = [(k, *texts) for k, texts in enumerate(sorted(rows))]
    expected = set()
    for (i, n1, a1), (j, n2, a2) in combinations(rows, 2):
        if abs(len(n1) - len(n2)) <= 2 and _distance(a1, a2) <= 2 and _distance(n1, n2) <= 2:
            expected.add((i, j, _distance(n1, n2) + _distance(a1, a2)))
    found = near_texts(spark.createDataFrame(rows, "id long, name string, address string").repartition(4), "id", "name", "address", large).collect()
    assert len(expected) > 300 and len(found) == len(expected) and {tuple(r) for r in found} == expected
