"""Whitening against dense linear algebra.  All vectors here are made up for the tests."""

import numpy as np
import pytest

from tabspark.llm.whitening import GRID, SHIFT, leading_components, whiten


def _product(rng, n, rank):
    a = rng.standard_normal((n, rank))
    return a @ a.T


@pytest.mark.parametrize("kind", ["full", "low rank", "repeated", "blocks", "close pairs", "one", "zero"])
def test_components_solve_the_eigenproblem(kind):
    rng = np.random.default_rng(1)
    wilkinson = np.diag(np.abs(np.arange(-10, 11.0))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    matrix = {"full": _product(rng, 48, 90), "low rank": _product(rng, 30, 4), "repeated": np.diag([5.0] * 9 + [2.0] * 20),
              "blocks": np.kron(np.eye(6), _product(rng, 7, 9)), "close pairs": wilkinson, "one": np.eye(1) * 3,
              "zero": np.zeros((4, 4))}[kind]
    count = min(16, len(matrix))
    values, vectors = leading_components(matrix, count)
    size = max(np.abs(matrix).max(), 1)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:count]).max() < 1e-13 * size * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 12)) * np.arange(1, 13) + 40
    rows = [(i, list(map(float, v)), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 12, 1), (903, [float("nan")] * 12, 1), (904, [float("inf")] * 12, 1), (905, [1.0], 1)]
    schema = "vec_id long, embedding array<double>, component int"
    found = whiten(spark.createDataFrame(rows + odd + rows[:1], schema).repartition(4), components=5).toPandas()
    x = np.floor(GRID * np.vstack([vectors, vectors[:1]])).astype(int) + SHIFT
    n, sums = len(x), x.sum(0)
    covariance = np.cov(x.T, bias=True)
    values, parts = np.linalg.eigh(covariance)
    want = np.abs((x - sums / n) @ parts[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))
    assert set(found.vec_id) == set(range(300)) and len(found) == 5 * n and set(found.n) == {n}
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.abs(np.abs(table.to_numpy()) - want[:300]).max() < 1e-8
    deviation = found.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index()
    assert list(map(int, deviation)) == ((n * x - sums) ** 2).sum(1)[:300].tolist()
    share = found.drop_duplicates("component").set_index("component").explained.sort_index()
    assert np.allclose(share, values[::-1][:5] / values.sum(), rtol=1e-10)
    assert found.identity_error.max() < 1e-9


def test_equal_vectors_have_no_components_with_variance(spark):
    rows = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")).collect()
    assert len(rows) == 6 and {(r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(0, None, 0.0, None)}


def test_no_rows(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
