"""Whitened vectors against the laws of whitening, and the exact spectrum against known ones."""

import math
import random

import numpy as np
import pytest

from colscrub.llm.spectrum import characteristic_polynomial, largest_components, positive_roots
from colscrub.llm.whitening import exact_products, whiten, whitened_embeddings


def integers(rows):
    return np.array([[int(x) for x in row] for row in rows], dtype=object)


def test_polynomial_and_roots():
    assert characteristic_polynomial(integers([[2, 1, 0], [1, 2, 0], [0, 0, 7]])) == [-21, 31, -11, 1]
    # (x - 3)^2 (x - 10^20) x
    roots, shift = positive_roots(characteristic_polynomial(integers(np.diag([3, 10**20, 0, 3]))), 4)
    assert [(round(r / 2**shift), m) for r, m in roots] == [(10**20, 1), (3, 2)]
    assert [r / 2**shift for r, _ in roots] == [1e20, 3.0]


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1], [10**12, 10**12 - 1, 4, 1, 0], [0, 0, 0], [7]])
def test_components_of_known_spectra(values):
    d = len(values)
    turn = np.linalg.qr(np.random.default_rng(d).normal(size=(d, d)))[0]
    scale = 10**30
    exact = integers([[int(x * scale) for x in row] for row in turn.tolist()])
    matrix = exact.T.dot(np.diag([int(v) for v in values]).astype(object)).dot(exact) // scale  # eigenvalues times 10**30
    matrix = (matrix + matrix.T) // 2 + integers(np.eye(d)) * 10**15  # positive in spite of rounding
    shares, axes = largest_components(matrix, d)
    wanted = sorted(values, reverse=True)
    assert np.allclose(np.array(shares) * sum(values), wanted, atol=1e-9 * max(values[0], 1)) if any(values) else len(shares) == d
    assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)
    if any(values):
        plain = matrix.astype(float) / scale
        assert np.allclose(axes @ plain @ axes.T, np.diag(wanted), atol=1e-9 * max(wanted))


def test_exact_products():
    rows = np.array([[2**31 - 1, -(2**31) + 1, 5], [7, 2**30 + 3, -(2**31) + 1]] * 50, dtype=np.int64)
    assert (exact_products(rows) == rows.T.astype(object).dot(rows.astype(object))).all()


def check(rows, vectors, components):
    """``rows`` are those of ``whiten`` for ``vectors`` by id."""
    ids = sorted(vectors)
    x = np.array([[math.floor(64 * c) for c in vectors[i]] for i in ids])
    n = len(ids)
    found = {(r.vec_id, r.component): r for r in rows}
    k = max(c for _, c in found)
    assert len(found) == len(rows) == n * k and k <= components
    w = np.array([[found[i, c].whitened for c in range(1, k + 1)] for i in ids])
    assert np.abs(w.T @ w / n - np.eye(k)).max() < 1e-9 and rows[0].identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose([found[ids[0], c].explained for c in range(1, k + 1)], values[:k] / values.sum())
    exact = x.astype(object)
    for i, row in zip(ids, n * exact - exact.sum(axis=0), strict=True):
        assert found[i, 1].deviation == (row * row).sum() and found[i, 1].n == n


def test_small_tables(spark):
    draw = random.Random(4)
    vectors = {i: [draw.gauss(0, 1 + k) for k in range(5)] + [1.5] for i in range(200)}
    # Unusable vectors, made up for the test.
    odd = [(900, None), (901, []), (902, [1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [None] * 6)]
    schema = "vec_id long, embedding array<double>, n string"
    df = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], schema).repartition(3)
    check(whiten(df, ["vec_id", "n"]).collect(), vectors, 32)  # the constant entry gives no component
    check(whiten(df, ["vec_id"], components=2).collect(), vectors, 2)
    assert whiten(df.limit(0), ["vec_id"]).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, schema)
    assert whiten(same, ["vec_id"]).count() == 0
    large = spark.createDataFrame([(1, [1e30, 0.0], "x"), (2, [-1e30, 0.5], "x")], schema)
    assert {(r.component, round(abs(r.whitened), 9), r.deviation) for r in whiten(large, []).collect()} == {(1, 1.0, None)}


def test_embeddings(spark, small):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    check(whitened_embeddings(spark, small).collect(), vectors, 32)
