"""Whitened embeddings against numpy's eigenvalues, with odd rows and equal eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, `a.b` map<string,int>, embedding array<float>"


@pytest.mark.parametrize("seed", range(12))
def test_leading_eigenpairs(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 40))
    turned, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = np.repeat(rng.random(size), 1 + seed % 3)[:size]  # with equal ones among them
    matrix = turned @ np.diag(values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 32)
    assert np.allclose(found, np.sort(values)[::-1][:32], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)


def test_counts_tell_eigenvalues_apart():
    diagonal, side = whitening.tridiagonal(np.diag([3.0, 1.0, 2.0, 2.0]))
    assert whitening.count_above(diagonal, side, np.array([0.5, 1.5, 2.5, 3.5])).tolist() == [4, 3, 1, 0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    good = rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6))
    good[:, 5] = 7.0  # without variance
    good[50:90] = good[50]  # repeated rows
    odd = [None, [], [1.0], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, {"x": 1}, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate([*good, *odd])]
    kept, fitted = whitening.fit(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4)
    out = whitening.with_whitened(kept, "embedding", fitted)
    assert out.columns == ["vec_id", "a.b", "embedding", "whitened"]
    found = {r["vec_id"]: r["whitened"] for r in out.collect()}
    assert sorted(found) == list(range(200)) and fitted.n == 200
    z = np.array([found[i] for i in range(200)])
    assert np.abs(z.T @ z / 200 - np.eye(4)).max() < 1e-5
    assert whitening.identity_error(out) < 1e-9
    expected = np.linalg.eigvalsh(np.cov(good.astype(np.float32).T, bias=True))[::-1]
    assert np.allclose(fitted.values, expected[:4]) and np.isclose(fitted.trace, expected.sum())
    assert len(whitening.fit(kept, components=32)[1].values) == 5


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, None, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    kept, fitted = whitening.fit(spark.createDataFrame(rows, SCHEMA))
    out = whitening.with_whitened(kept, "embedding", fitted)
    assert [r["whitened"] for r in out.collect()] == [[]] * fitted.n
    assert whitening.identity_error(out) == 0


def test_query_keeps_exact_distances(spark, small_dir):
    rows = whitening.whitened_embeddings(spark, small_dir).toPandas()
    given = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas()
    x = np.floor(64 * np.stack(given["embedding"]).astype(float)).astype(np.int64) + 1_000_000
    exact = dict(zip(given["vec_id"], ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1), strict=True))
    assert len(rows) == 32 * len(x)
    assert {k: set(g) for k, g in rows.groupby("vec_id")["deviation"]} == {k: {v} for k, v in exact.items()}
    share = rows.groupby("component")["explained"].first().to_numpy()
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(share, values[:32] / values.sum())
