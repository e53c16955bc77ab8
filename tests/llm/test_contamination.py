"""Decontamination: passages are found whole, in part, with replaced words, and nowhere else."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from shopfinder.llm.contamination import benchmark_overlaps, overlap, seed_shapes, seeds
from tests.llm.rows import documents


def test_planted_passages(spark):
    rng = random.Random(4)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(n) for n in (14, 30, 60, 6, 3)]
    edited = list(items[1])
    for at in (4, 11, 18, 25):
        edited[at] = "other"
    texts = [" ".join(text(200) + body + text(200)) for body in (
        items[0], edited, items[2][:25], items[3], items[4], [], items[1][:5])]
    texts += [" ".join(items[0]).upper() + "!", None, "", " ".join(items[0])]
    benchmark = spark.createDataFrame(
        [(i, " ".join(t), "x") for i, t in enumerate(items)] + [(9, " ".join(items[0]), "x"),
                                                              (10, None, "x"), (11, "", "x")],
        "item_id long, text string, region string")
    found = benchmark_overlaps(documents(spark, texts, extra="region"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [
        (1, 0), (2, 1), (3, 2), (4, 3), (8, 0), (11, 0)]
    best = {r["doc_id"]: r for r in found}
    # The last four words weigh no more than the replaced one before them.
    assert (best[2]["matches"], best[2]["words"], best[2]["first_word"]) == (22, 25, 200)
    assert best[3]["matches"] >= 25


def test_a_fifth_replaced_anywhere():
    for n in (5, 7, 9, 10, 14, 15, 20):
        passage = np.arange(1, n + 1, dtype=np.uint64)
        shapes = seed_shapes([n] if n < 10 else [])
        own = [seeds(passage, shape, i) for i, shape in enumerate(shapes)]
        for places in combinations(range(n), n // 5):
            edited = passage.copy()
            edited[list(places)] = 0
            assert any((seeds(edited, shape, i) == own[i]).any() for i, shape in enumerate(shapes))
            text = np.r_[np.zeros(30, np.uint64), edited, np.zeros(30, np.uint64)]
            assert overlap(text, passage, 30)[0] >= min(10, n - n // 5), places


def test_passages_with_replaced_words(spark):
    rng = random.Random(5)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    items = [[rng.choice(words) for _ in range(n)] for n in (15, 20, 150, 7)]
    texts = []
    for item in items:
        edited = [w if at % 5 != 2 else "other" for at, w in enumerate(item)]
        texts.append(" ".join(["before"] * 90 + edited + ["after"] * 90))
        texts.append(" ".join(["before"] * 90 + [w if at % 3 else "other" for at, w in enumerate(item)]))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                      "item_id long, text string")
    found = benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["matches"]) for r in found) == [
        (1, 0, 12), (3, 1, 16), (5, 2, 120), (7, 3, 6)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six seven")], none.schema)
    assert benchmark_overlaps(documents(spark, ["one two three four five six"]), none).collect() == []
    assert benchmark_overlaps(documents(spark, []), some).collect() == []
