"""Sharding: sizes, gapless slots, shares by weight, and movement only where weights change."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shopfinder.llm.sharding import even_tree, place_documents, shard_of, with_shard
from tests.llm.rows import documents


def test_columns_and_slots(spark):
    texts = ["a", None, "", "é" * 5000, (1, "a"), (None, "b"), *(f"text {i}" for i in range(300))]
    tree = even_tree(16)
    rows = place_documents(documents(spark, texts, extra="shard"), tree,
                           with_shard(tree, 16)).collect()
    plain = [(t[1] if isinstance(t, tuple) else t or "").encode() for t in texts]
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted(
        (len(t) + 1, zlib.crc32(t)) for t in plain)
    slots = defaultdict(list)
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 16)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_share_out_keys_and_confine_movement(spark):
    keys = spark.range(40_000)
    old = {"a": (1.0, {"x": (1.0, 0)}), "b": (3.0, {"x": (1.0, 1), "y": (2.0, 2)})}
    new = {"a": (1.0, {"x": (1.0, 0)}), "b": (3.0, {"x": (2.0, 1), "y": (2.0, 2)})}
    rows = keys.select(shard_of(F.col("id"), old).alias("a"),
                       shard_of(F.col("id"), new).alias("b")).collect()
    counts = Counter(r["a"] for r in rows)
    assert all(abs(counts[s] / 40_000 - p) < 0.01 for s, p in ((0, 0.25), (1, 0.25), (2, 0.5)))
    # Only the second region's weights changed, and its first rack grew.
    assert {(r["a"], r["b"]) for r in rows if r["a"] != r["b"]} == {(2, 1)}


def test_empty_table(spark):
    tree = even_tree(4)
    assert place_documents(documents(spark, []), tree, tree).collect() == []
