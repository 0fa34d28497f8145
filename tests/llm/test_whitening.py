"""Whitening against numpy's eigenvectors, also far from the origin, for dependent
dimensions and for unusable rows."""

import numpy as np
import pytest

from orderwatch.llm import whitening

VECTORS = "id long, vector array<double>"


def whitened(spark, rows, count=8):
    df = whitening.usable(spark.createDataFrame(rows, VECTORS))
    found = whitening.fit(df, count)
    return found, whitening.whiten(df, found)


@pytest.mark.parametrize("offset", [0.0, 1e5])
def test_components_equal_numpy(spark, offset):
    chance = np.random.default_rng(1)
    points = np.floor(chance.normal(size=(3000, 12)) * np.arange(20, 260, 20) @ np.linalg.qr(chance.normal(size=(12, 12)))[0]) + offset
    odd = [(-1, None), (-2, []), (-3, [1.0, None]), (-4, [float("nan")] * 12), (-5, [float("inf")] * 12), (-6, [1.0, 2.0])]
    found, rows = whitened(spark, [*enumerate(points.tolist()), *odd])
    values, vectors = np.linalg.eigh(np.cov(points.T, bias=True))
    assert found.n == 3000
    np.testing.assert_allclose(found.variances, values[::-1][:8], rtol=1e-9)
    np.testing.assert_allclose(found.explained, (values[::-1] / values.sum())[:8], rtol=1e-9)
    np.testing.assert_allclose(np.abs((found.components * vectors.T[::-1][:8]).sum(1)), 1, atol=1e-12)
    assert whitening.identity_error(rows) < 1e-9
    one = rows.where("id = 7").first().whitened
    np.testing.assert_allclose(one, (points[7] - points.mean(0)) @ found.components.T / np.sqrt(found.variances), rtol=1e-9, atol=1e-9)


def test_dependent_and_constant_dimensions(spark):
    chance = np.random.default_rng(2)
    free = chance.normal(size=(500, 2))
    points = np.column_stack([free, free.sum(1), np.full(500, 7.0), np.zeros(500)])
    found, rows = whitened(spark, [*enumerate(points.tolist())])
    assert len(found.variances) == 2
    assert whitening.identity_error(rows) < 1e-9


def test_too_little_to_whiten(spark):
    for rows in ([(1, [1.0, 2.0])] * 3, [(1, None)]):
        found, out = whitened(spark, rows)
        assert len(found.variances) == 0
        assert [r.whitened for r in out.collect()] == [[]] * (3 if found.n else 0)


def test_sums_of_many_tasks_take_one_python_step(spark):
    vectors = spark.range(0, 1000, 1, 50).selectExpr("array(cast(id as double), 1D) AS vector")
    totals = whitening.row_totals(vectors, "vector", lambda rows: rows.T @ rows)
    assert totals._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r["row"]: r["sums"] for r in totals.collect()} == {0: [332833500.0, 499500.0], 1: [499500.0, 1000.0]}
