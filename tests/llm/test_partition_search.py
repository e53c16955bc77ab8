"""Neighbour search: recall against all pairs, ties, and vectors that take no part."""

from __future__ import annotations

import numpy as np

from shopfinder.llm import partition_search
from shopfinder.llm.partition_search import balanced_parts, nearest, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.standard_normal((3000, 16))).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(5001, None, 0), (5002, [0.0] * 16, 0), (5003, [float("nan")] * 16, 0), (5004, [None] * 16, 0),
             (5020, [1.0], 0), (None, [1.0] * 16, 0)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 3000, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(abs(r["score"] - exact[q, r["vec_id"]]) < 1e-9 and r["vec_id"] != q for r in own)
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 20 * 150
    assert {r["query_id"] for r in found} == set(range(0, 3000, 20))


def test_parts_are_balanced():
    vectors = np.random.default_rng(0).standard_normal((640, 8))
    sizes = np.bincount(balanced_parts(neighbour_graph(vectors, 10), 8))
    assert sizes.tolist() == [80] * 8


def test_copies_and_few_vectors(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(30)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), "vec_id = 3").orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [i for i in range(22) if i != 3][:20]
    found = nearest(spark.createDataFrame(rows[:3], SCHEMA), "vec_id = 0").collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2]
    assert nearest(spark.createDataFrame([], SCHEMA), "true").collect() == []
    assert nearest(spark.createDataFrame(rows[:1], SCHEMA), "true").collect() == []


def test_parts_dealt_over_several_shares(spark, monkeypatch):
    monkeypatch.setattr(partition_search, "BLOCK", 8)
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((6, 12))[rng.integers(0, 6, 900)] * 3 + rng.standard_normal((900, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in partition_search.nearest(table, "vec_id % 9 = 0", 5).collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    score = vectors[::9] @ vectors.T
    score[np.arange(100), np.arange(0, 900, 9)] = -np.inf
    want = np.argsort(-score, axis=1)[:, :5]
    assert np.mean([len(set(found[9 * i]) & set(w)) / 5 for i, w in enumerate(want)]) >= 0.9


def test_recall_on_the_given_tables(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    found = {(r["query_id"], r["vec_id"]) for r in partition_search.neighbours_of_twentieth(spark, medium_dir).collect()}
    asked = np.flatnonzero(ids % 20 == 0)
    score = vectors[asked] @ vectors.T
    score[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-score, axis=1)[:, :20]
    assert np.mean([(ids[q], ids[v]) in found for q, own in zip(asked, near) for v in own]) >= 0.9
