"""Whitened embeddings agree with a plain eigendecomposition and with exact integer sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from carelens.llm import jobs
from carelens.llm.spectrum import Spectrum, leading_eigenpairs
from carelens.llm.whitening import whitened_components


def _matrices():
    random = np.random.default_rng(3)
    low_rank = random.normal(size=(200, 3)) @ random.normal(size=(3, 12))
    yield np.cov(random.normal(size=(300, 40)).T)
    yield np.cov(low_rank.T)
    yield np.diag([5.0, 5, 5, 1, 1, 0])
    yield np.diag([1.0, 1 + 1e-14, 1 + 1e-9, 0.5])
    yield np.eye(3) * 1e-20
    yield np.ones((4, 4))


@pytest.mark.parametrize("matrix", list(_matrices()))
def test_eigenpairs_equal_a_full_decomposition(matrix):
    values, vectors = leading_eigenpairs(matrix, 32)
    every = np.linalg.eigvalsh(matrix)[::-1]
    size = every[0]
    assert len(values) == min(32, int((every > 1e-12 * size).sum()))
    np.testing.assert_allclose(values, every[: len(values)], atol=1e-14 * size, rtol=0)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13 * size)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_counts_of_eigenvalues_above_a_shift():
    spectrum = Spectrum(np.diag([3.0, 1.0, 1.0, -2.0]))
    assert [spectrum.above(x) for x in (-3, 0, 0.99, 1.01, 2.9, 3.1)] == [4, 3, 3, 1, 1, 0]


def test_no_variance_gives_no_eigenpairs():
    values, vectors = leading_eigenpairs(np.zeros((4, 4)), 32)
    assert len(values) == 0 and vectors.shape == (4, 0)


def test_job_agrees_with_plain_arithmetic(spark, scratch_dir):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(700, 5)) @ random.normal(size=(5, 40)) + 0.1 * random.normal(size=(700, 40))).astype(np.float32)
    odd = [(1000, None), (1001, []), (1002, [math.nan] * 40), (1003, [None] + [0.5] * 39), (1004, [math.inf] * 40), (1005, [0.5] * 39)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, scratch_dir).toPandas()
    assert len(found) == 700 * 32 and set(found["vec_id"]) == set(range(700)) and set(found["n"]) == {700}

    steps = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    exact = {k: int(sum((700 * int(x) - int(s)) ** 2 for x, s in zip(row, steps.sum(0)))) for k, row in enumerate(steps)}
    assert dict(zip(found["vec_id"], found["deviation"])) == exact

    centred = steps - steps.mean(0)
    matrix = centred.T @ centred / 700
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ axes / np.sqrt(values)
    expected *= np.sign((table * expected).sum(0))
    np.testing.assert_allclose(table, expected, atol=1e-7)
    explained = found.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(explained, values / np.trace(matrix), rtol=1e-10)
    assert 0 <= found["identity_error"].iloc[0] < 1e-9 and found["identity_error"].nunique() == 1


def test_exact_deviations_beyond_64_bits(spark):
    rows = [(k, [float(k) * 1e12, 1.0]) for k in range(4)]
    found = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    steps = [(int(64e12) * k, 64) for k in range(4)]
    assert {r["vec_id"]: int(r["deviation"]) for r in found.collect()} == {k: (4 * x - sum(s for s, _ in steps)) ** 2 for k, (x, _) in enumerate(steps)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5])], [(1, [0.5]), (2, [0.5])]])
def test_nothing_to_whiten(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_repeated_ids_and_clashing_columns(spark):
    rows = [(1, [0.0, 1.0], "a", 1), (1, [1.0, 0.0], "b", 2), (None, [3.0, 0.0], "c", 3)]
    found = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string, n int")).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
