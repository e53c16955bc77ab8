"""Whitening against a plain decomposition of all vectors in memory."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfinder.llm.whitening import fit_whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def _table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def _vectors(count=400, width=12, smallest=1.0):
    rng = np.random.default_rng(4)
    turn, _ = np.linalg.qr(rng.standard_normal((width, width)))
    return rng.standard_normal((count, width)) * np.geomspace(50, smallest, width) @ turn + 1e5


@pytest.mark.parametrize("smallest", [1.0, 1e-4])
def test_equals_plain_decomposition(spark, smallest):
    vectors = _vectors(smallest=smallest)
    table = _table(spark, [*vectors, None, [], [1.0] * 3, [None] * 12, [float("nan")] * 12])
    model = fit_whitening(table.repartition(5), components=9)
    centred = vectors - vectors.mean(0)
    _, spread, turned = np.linalg.svd(centred, full_matrices=False)
    assert model.count == 400 and model.identity_error < 1e-6
    np.testing.assert_allclose(model.variances, spread[:9] ** 2 / 400, rtol=1e-6)
    np.testing.assert_allclose(model.explained, (spread ** 2 / (spread ** 2).sum())[:9], rtol=1e-6)
    np.testing.assert_allclose(np.abs((model.directions * turned[:9].T).sum(0)), 1, atol=1e-9)
    rows = table.select("vec_id", model.apply(F.col("embedding")).alias("out")).collect()
    got = {r["vec_id"]: r["out"] for r in rows}
    want = centred @ turned[:9].T / (spread[:9] / 20)
    np.testing.assert_allclose(np.abs(np.array([got[i] for i in range(400)])), np.abs(want), atol=1e-5)
    assert [got[i] for i in range(400, 405)] == [None] * 5


def test_directions_without_variance_give_no_component(spark):
    base = _vectors(60, 4)
    vectors = np.c_[base, base[:, 0] + base[:, 1], np.full(60, 7.0)]
    model = fit_whitening(_table(spark, np.r_[vectors, vectors[:3]]))
    assert model.directions.shape == (6, 4) and model.identity_error < 1e-8
    for few in (vectors[:1], vectors[[0, 0, 0]], []):
        model = fit_whitening(_table(spark, few))
        assert (model.count, len(model.variances)) == (len(few), 0)
        assert all(not r[0] for r in _table(spark, few).select(model.apply(F.col("embedding"))).collect())


def test_whole_numbers_are_summed_exactly(spark):
    vectors = np.random.default_rng(1).integers(10 ** 9, 10 ** 10, (50, 3))
    assert fit_whitening(_table(spark, vectors)).sums.tolist() == vectors.sum(0).tolist()
