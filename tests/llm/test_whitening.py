"""Whitened embeddings against a full decomposition of the covariance matrix."""

import numpy as np
import pytest

from velostat.llm.eigen import leading_eigenpairs
from velostat.llm.whitening import squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_equals_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 40)) * np.linspace(0.5, 2, 40)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "again")]
    odd = [(900, None, "x"), (901, [None] * 40, "x"), (902, [float("nan")] * 40, "x"), (903, [float("inf")] * 40, "x"),
           (904, [1.0], "short"), (905, [], "empty")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=12).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in rows], dtype=float)) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = ((x - sums / n) @ axes / np.sqrt(values))[:, :12]
    assert len(got) == 401 * 12 and set(got.n) == {n} and got.identity_error.max() < 1e-12
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id", kind="stable")
        column = want[np.argsort([i for i, _, _ in rows], kind="stable"), component - 1]
        sign = np.sign(column[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * column, atol=1e-9)
        assert part.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-12)
    deviations = {i: int(d) for i, d in zip([i for i, _, _ in rows], np.square(n * x - sums).sum(axis=1))}
    assert dict(zip(got.vec_id, got.deviation)) == deviations


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "y")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_large_deviations_stay_exact():
    x = np.array([[3_000_000_000, 1], [1, 2]])
    assert squared_deviations(x, 1, np.array([0, 0])) == [9_000_000_000_000_000_001, 5]
    assert squared_deviations(x, 10, np.array([0, 0])) == [None, 500]


@pytest.mark.parametrize("size,wanted", [(1, 1), (6, 6), (150, 10)])
def test_eigenpairs(size, wanted):
    rng = np.random.default_rng(size)
    half = rng.normal(size=(size, size))
    matrix = half @ half.T
    values, vectors = leading_eigenpairs(lambda columns: matrix @ columns, size, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10 * values[0]
