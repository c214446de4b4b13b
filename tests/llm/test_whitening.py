"""Whitening against the eigenvectors of a plain solver, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tandem.llm import whitening as W


def covariance(kind: str, dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    x = rng.normal(size=(3 * dim + 2, dim)) * np.exp(2 * rng.normal(size=dim))
    if kind == "few vectors":
        x = x[: dim // 2 + 1]
    if kind == "one direction":
        x = np.repeat(x[:, :1], dim, axis=1)
    return 3 * np.eye(dim) if kind == "equal" else np.cov(x.T, bias=True).reshape(dim, dim)


@pytest.mark.parametrize("dim", [1, 2, 5, 40, 64])
@pytest.mark.parametrize("kind", ["any", "few vectors", "one direction", "equal"])
def test_components_are_eigenvectors(kind, dim):
    matrix = covariance(kind, dim)
    want = np.linalg.eigvalsh(matrix)[::-1]
    for shift in np.linspace(0.1, 0.9, 4) * want[0] * 1.01:
        assert W.count_above(matrix, shift) == (want > shift).sum()
    values, vectors = W.leading_components(matrix, 8)
    assert len(values) == min(8, (want > 1e-12 * want[0]).sum())
    assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-13 * want[0])
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-13 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


@pytest.mark.parametrize("kind", ["float", "long"])
def test_whitened_vectors_have_unit_covariance(spark, kind):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(300, 12)) * np.arange(1, 13) * 50 + 100_000
    data = data.astype("f4" if kind == "float" else "i8")
    rows = [(i, row.tolist()) for i, row in enumerate(data)]
    odd = [(900, None), (901, [None] * 12), (902, []), (903, data[0, :5].tolist()), (904, data[3].tolist())]
    if kind == "float":
        odd.append((905, [float("nan")] * 12))
    vectors = spark.createDataFrame(rows + odd, f"vec_id long, embedding array<{kind}>").repartition(5)
    fitted = W.fit(vectors, components=4)
    used = np.vstack([data, data[3:4]]).astype(float)
    assert fitted.moments.n == len(used)
    centred = used - used.mean(axis=0)
    values, plain = np.linalg.eigh(centred.T @ centred / len(used))
    want = np.abs(centred @ plain[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    found = {r[0]: r[1] for r in vectors.select("vec_id", fitted.whitened()("embedding")).collect()}
    assert np.allclose(np.abs([found[i] for i in [*range(300), 904]]), want, atol=1e-6)
    assert all(found[i] is None for i in (900, 901, 902, 903))
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    assert fitted.identity_error(vectors, "embedding") < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fitted = W.fit(vectors)
    assert len(fitted.values) == 0 and fitted.moments.n == len(rows)
    assert all(r[0] == [] for r in vectors.select(fitted.whitened()("embedding")).collect())
