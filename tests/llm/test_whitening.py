"""Whitened vectors against exact sums in plain Python and numpy's eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftkit.llm.jobs import whiten
from driftkit.llm.whitening import cross_products, fit_whitening


def test_bit_planes_give_exact_products():
    values = np.random.default_rng(2).integers(-(2**40), 2**40, (131, 5))
    exact = values.astype(object).T @ values.astype(object)
    assert (np.triu(cross_products(values)) == np.triu(exact)).all()


def test_whitened_values(spark):
    rng = np.random.default_rng(5)
    plain = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))).tolist()
    unusable = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*plain, plain[0], *unusable])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("own"))
    found = whiten(table.repartition(7), components=4).collect()

    x = np.floor(np.array([*plain, plain[0]]) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in range(n) for c in range(1, 5)}
    for r in found:
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_tables_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.deviation, r.whitened) for r in whiten(same).collect()} == {(0, None)}
    assert fit_whitening(same.filter("false")) is None
    assert whiten(same.filter("false")).collect() == []
