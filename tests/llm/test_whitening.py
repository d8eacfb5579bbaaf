"""Whitening against NumPy's own eigenvectors and exact whole-number sums."""

import numpy as np
import pytest

from xrayflow.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, whole string, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in vectors], SCHEMA)


def usable(vectors, width):
    return [(i, v) for i, v in vectors if v and len(v) == width and all(c is not None and np.isfinite(c) for c in v)]


def check(spark, vectors, width, components):
    df = table(spark, vectors)
    model = fit_whitening(df, components=components)
    kept = usable(vectors, width)
    x = np.array([np.floor(64 * np.float32(v).astype(float)) + 1_000_000 for _, v in kept])
    n = len(x)
    y = x - x.mean(0)
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(components, int((values > 1e-9 * values[0]).sum()))
    assert model.n == n and len(model.variances) == k
    assert np.allclose(model.variances, values[:k], rtol=1e-9) and np.isclose(model.total, values.sum(), rtol=1e-9)
    assert model.identity_error < 1e-6
    signs = np.sign((axes[:, :k] * model.vectors).sum(0))
    got = whiten(df, model).collect()
    assert sorted(r.vec_id or -1 for r in got) == sorted(i or -1 for i, _ in kept)
    white = {tuple(np.round(row, 6)): w for row, w in zip(np.float32([v for _, v in kept]), y @ axes[:, :k] / np.sqrt(values[:k]) * signs)}
    sums = [int(s) for s in x.sum(0)]
    for r in got:
        assert np.allclose(r.whitened, white[tuple(np.round(np.float32(r.embedding), 6))], atol=1e-6)
        whole = [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in r.embedding]
        assert int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(whole, sums))


def test_leading_components_with_odd_rows(spark):
    rnd = np.random.default_rng(5)
    vectors = [(i, (rnd.standard_normal(40) * np.linspace(2, 0.5, 40)).tolist()) for i in range(600)]
    odd = [(None, vectors[0][1]), (7, vectors[7][1]), (900, None), (901, []), (902, [1.0]), (903, [float("nan")] * 40),
           (904, [float("inf")] + [0.0] * 39), (905, [None] + [0.0] * 39)]
    check(spark, vectors + odd, 40, 8)


def test_fewer_directions_than_components(spark):
    rnd = np.random.default_rng(6)
    spread = rnd.integers(-3, 4, (50, 2)) @ rnd.integers(-2, 3, (2, 30))
    check(spark, list(enumerate(spread.astype(float).tolist())), 30, 5)


@pytest.mark.parametrize("vectors", [[(1, [0.5, 2.0])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_vectors_without_variance(spark, vectors):
    df = table(spark, vectors)
    assert [(list(r.whitened), int(r.deviation)) for r in whiten(df, fit_whitening(df)).collect()] == [([], 0)] * len(vectors)


def test_no_vectors(spark):
    assert fit_whitening(table(spark, [])) is None and fit_whitening(table(spark, [(1, None)])) is None
