"""Whitening against a covariance and its eigenvectors, computed whole."""

from __future__ import annotations

import numpy as np
import pytest

from lakecensus.llm import queries, whitening


def factor(x):
    return np.linalg.qr(np.vstack([x, np.zeros((x.shape[1],) * 2)]), "r")


RNG = np.random.default_rng(5)
MATRICES = {
    "noise": RNG.normal(size=(300, 40)),
    "stretched": RNG.normal(size=(300, 30)) * np.logspace(0, 6, 30),
    "equal values": np.diag([3.0, 3, 3, 2, 2, 1, 1, 0, 0]),
    "almost equal values": np.diag(np.repeat([1.0, 2, 3, 4], 10) + 1e-9 * np.arange(40)) @ np.linalg.qr(RNG.normal(size=(40, 40)))[0],
    "fewer rows than columns": RNG.normal(size=(4, 20)),
    "one direction": np.outer(RNG.normal(size=50), np.ones(6)),
    "one column": RNG.normal(size=(9, 1)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    x = MATRICES[name]
    main, upper, turn = whitening.bidiagonal(factor(x))
    squares = np.array(whitening.squared_singular_values(main, upper))
    true = np.zeros(x.shape[1])
    true[:min(x.shape)] = np.linalg.svd(x, compute_uv=False)
    assert np.allclose(np.sqrt(squares), true, rtol=1e-12, atol=1e-13 * true[0])
    strong = squares[squares > 1e-20 * squares[0]][:16]
    axes = turn @ whitening.directions(main, upper, list(strong))
    assert np.abs(axes.T @ axes - np.eye(len(strong))).max() < 1e-11
    assert np.abs(x.T @ (x @ axes) - axes * strong).max() < 1e-12 * squares[0]


def test_whole_table(spark, location):
    table = spark.read.parquet(f"{location}/embeddings.parquet").collect()
    known = {r["vec_id"]: np.floor(64 * np.array(r["embedding"], float)).astype(int) + 1_000_000 for r in table
             if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    fitted = np.unique(np.array(list(known.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    rows = queries.whitened_embeddings(spark, location).collect()
    found = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(rows) == len(found) == 16 * len(known)
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-10
    own = np.array([[found[v, c]["whitened"] for c in range(1, 17)] for v in known])
    true = np.array([(x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16]) for x in known.values()])
    assert np.abs(own - true * np.sign((own * true).sum(axis=0))).max() < 1e-8
    for vec_id, x in known.items():
        assert found[vec_id, 1]["deviation"] == int(((n * x - sums) ** 2).sum())
        assert abs(found[vec_id, 16]["explained"] - values[15] / values.sum()) < 1e-10


@pytest.mark.parametrize("rows", [[], [([5, 5],)] * 3])
def test_without_variance_there_is_no_whitening(spark, rows):
    assert whitening.fit(spark.createDataFrame(rows, "x array<long>"), 16) == (None, None)


def test_one_direction_has_one_component(spark):
    rows = [([i, 2 * i],) for i in [1, 2, 2, 3]] + [(None,), ([],), ([1, 2, 3],)]  # the last three don't count
    found, error = whitening.fit(spark.createDataFrame(rows, "x array<long>"), 16)
    assert found.rows == 3 and len(found.variances) == 1 and error < 1e-12
    # A deviation beyond a long is null.
    far = spark.createDataFrame([(1, [2, 4], "kept"), (2, [1 << 40, 0], None), (3, None, None), (4, [1], None)], "vec_id long, x array<long>, whitened string")
    assert {r["vec_id"]: r["deviation"] for r in whitening.with_whitened(far, "x", found).collect()} == {1: 0, 2: None}
