"""Whitening against numpy's own decomposition, and the solver on awkward matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm.bidiagonal import bidiagonalise, right_directions, squared_singular_values
from tessera.llm.embedding_whitening import whitening_report

SCHEMA = "vec_id long, embedding array<float>, label int, place int, n string"


def report(spark, vectors, components=32):
    rows = [(i, vector, 0, 1, "n") for i, vector in vectors]
    return whitening_report(spark.createDataFrame(rows, SCHEMA).repartition(5), components).collect()


def test_components_match_the_covariance(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((700, 9)) @ rng.standard_normal((9, 9)) + 3).astype(np.float32)
    good[:, 4] = 0.5  # a dimension in which nothing differs
    good[7] = good[6]
    vectors = [(i, row.tolist()) for i, row in enumerate(good)] + [
        (0, good[0].tolist()), (900, None), (901, []), (902, [1.0] * 8), (903, [None] + [1.0] * 8), (904, [math.nan] * 9), (905, [math.inf] * 9)]
    rows = report(spark, vectors, components=5)
    steps = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 1_000_000
    count, centred = len(steps), steps - steps.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    order = np.argsort(-values)[:5]
    want = centred @ directions[:, order] / np.sqrt(values[order])
    exact = ((count * steps - steps.sum(0)) ** 2).sum(1)
    assert len(rows) == count * 5 and {row.n for row in rows} == {count} and {row.vec_id for row in rows} == set(range(700))
    signs = {row.component: np.sign(row.whitened / want[3, row.component - 1]) for row in rows if row.vec_id == 3}
    for row in rows:
        assert row.deviation == exact[row.vec_id] and row.identity_error < 1e-9
        assert row.whitened == pytest.approx(signs[row.component] * want[row.vec_id, row.component - 1], abs=1e-8)
        assert row.explained == pytest.approx(values[order[row.component - 1]] / values.sum(), rel=1e-9)


def test_tables_without_components(spark):
    assert report(spark, []) == report(spark, [(1, None), (2, [])]) == report(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []


def test_huge_entries_stay_exact(spark):
    rows = report(spark, [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [2.0**40, 1.0])])
    assert {row.vec_id for row in rows} == {1, 2, 3} and all(row.deviation is None for row in rows)
    small = report(spark, [(1, [2.0**20]), (2, [0.0])])
    assert {row.deviation for row in small} == {(2**26) ** 2} and {abs(round(row.whitened, 9)) for row in small} == {1.0}


@pytest.mark.parametrize("matrix", [
    np.eye(20), np.diag([3.0, 3, 3, 2, 2, 1, 1, 0, 0]), np.eye(20) * 5 + 1, np.array([[3.0]]),
    np.triu(np.random.default_rng(2).standard_normal((40, 40))), np.triu(np.full((30, 30), -0.3), 1) + np.eye(30),
    np.diag(10.0 ** -np.arange(12)), np.diag(10.0 ** np.arange(-11, 1)) + np.diag(np.full(11, 1e-3), 1),
], ids=range(8))
def test_singular_values_and_directions(matrix):
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    want = np.linalg.svd(matrix, compute_uv=False)
    values = values[want > 1e-13 * want[0]]
    assert np.sqrt(values) == pytest.approx(want[:len(values)], rel=1e-9)
    scaled = matrix @ right @ right_directions(diagonal, above, values) / np.sqrt(values)
    # Rounding in the largest direction is as good as the smallest can be.
    assert np.abs(scaled.T @ scaled - np.eye(len(values))).max() < 1e-11 + 1e-14 * want[0] / np.sqrt(values[-1])
