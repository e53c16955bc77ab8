"""Toxicity: held-out accuracy, and no penalty for naming a group of people.

All sentences are made up for the test.
"""

from __future__ import annotations

import random
import tracemalloc

from pyspark.sql import functions as F

from shopfinder.llm.toxicity import fit, fit_labelled, toxicity
from tests.llm.rows import documents

PLAIN = [a + b for a in ("mor", "tal", "ver", "sin", "pol") for b in ("an", "is", "et", "um", "or")]


def _texts(n, seed):
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = [rng.choice(PLAIN) for _ in range(30)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["stupid", "idiots", "idiotic"])
        # One group is mostly named in toxic sentences, another one in neutral ones.
        if rng.random() < (0.8 if toxic else 0.05):
            words.append("muslims")
        elif rng.random() < 0.3:
            words.append("christians")
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = _texts(400, 1)
    known = spark.createDataFrame([*enumerate(labels, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_labelled(documents(spark, texts, extra="toxic"), known)
    new, wanted = _texts(200, 2)
    rows = documents(spark, [*new, None, ""], extra="score").select(
        "doc_id", toxicity(F.col("text"), model).alias("s")).orderBy("doc_id").collect()
    assert sum((r["s"] >= 0.5) == bool(y) for r, y in zip(rows, wanted)) >= 196
    assert all(0 <= r["s"] < 0.5 for r in rows[200:])


def test_swaps_steady_the_weights_of_groups():
    texts, labels = _texts(400, 3)
    sets = [set(t.split()) for t in texts]

    def gap(penalty):
        weights, _ = fit(sets, labels, penalty)
        return sum(weights.get(f, 0) for f in ("muslims", "musl~", "musli~", "muslim~")) - weights.get(
            "christians", 0)

    assert abs(gap(10.0)) < 0.3 * abs(gap(0.0))


def test_words_that_texts_share_are_kept_once(spark):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(1500)]
    texts = [" ".join(rng.sample(words, 400)) for _ in range(1500)]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 1501)], "doc_id long, toxic int")
    tracemalloc.start()
    try:
        fit_labelled(frame, labels)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_labelled(documents(spark, ["a"]), none)
    assert documents(spark, ["a"]).select(toxicity(F.col("text"), model)).first()[0] < 0.5
