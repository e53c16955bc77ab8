"""Quality scores: held-out accuracy, the pairwise fit and odd labels.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from shopfinder.llm.quality import GOOD, MEASURES, fit, fit_labelled, graded_documents, measures, quality
from tests.llm.rows import documents


def _texts(count, seed):
    """``(text, good)``: sentences, or the same words shouted, doubled or mixed with signs."""
    rng = random.Random(seed)
    words = [a + b for a in ("nor", "sou", "riv", "sto", "gre", "a") for b in ("th", "er", "ne", "en", "ly")]
    for _ in range(count):
        own = rng.choices(words, k=rng.randint(8, 120))
        text = " ".join(own).capitalize() + "."
        good = rng.random() < 0.7
        if not good:
            text = rng.choice([text.upper(), " ".join(w for w in own for _ in (0, 1)),
                               " ".join(w + rng.choice("$%&#*") * 3 for w in own)])
        yield text, int(good)


def test_texts_that_were_not_learned_from(spark):
    rows = list(_texts(600, 1))
    frame = documents(spark, [text for text, _ in rows] + [None, "", "word " * 200_000], extra="quality")
    labels = [(i, good) for i, (_, good) in enumerate(rows[:400], 1)]
    labels += [(5, None), (None, 1), (99_999, 0), (601, 1), (7, 3)]
    model = fit_labelled(frame, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r[0]: r[1] for r in frame.select("doc_id", quality(frame["text"], model)).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= GOOD) == good for i, (_, good) in enumerate(rows[400:], 401))
    assert right >= 196
    assert scores[601] == scores[602]


def test_good_texts_win_their_pairs():
    rng = np.random.default_rng(2)
    values = rng.standard_normal((500, len(MEASURES)))
    good = (values[:, 3] - values[:, 5] > 0.5).astype(int)
    scores = fit(values, good, pairs=20_000).scores(values)
    won = scores[good == 1][:, None] > scores[good == 0]
    assert won.mean() > 0.97
    # As many texts lie below the cut as are poor.
    assert abs((scores < GOOD).sum() - (good == 0).sum()) <= 10


def test_every_labelled_text_counts(spark):
    """Labels that tell little: the cut still leaves as many texts below it as are poor in all."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh 123$", k=rng.randint(40, 400))) for _ in range(7000)]
    frame = documents(spark, texts)
    labels = [(i, int(rng.random() < 0.85)) for i in range(1, len(texts) + 1)]
    model = fit_labelled(frame, spark.createDataFrame(labels, "doc_id long, quality int"))
    below = frame.where(quality(frame["text"], model) < GOOD).count()
    assert abs(below - sum(good == 0 for _, good in labels)) <= 70


def test_labels_of_one_class_or_none(spark):
    frame = documents(spark, ["Some words.", None, "MORE"])
    for labels, likely in (([(1, 1)], True), ([(1, 0), (3, 0)], False), ([], False)):
        model = fit_labelled(frame, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in frame.select(quality(frame["text"], model)).collect()]
        assert len(set(scores)) == 1 and (scores[0] >= GOOD) == likely


def test_measures_of_a_text():
    found = dict(zip(MEASURES, measures("Ab cd cd 12 $\nAb cd cd 12 $\n")))
    assert found["letters"] == 12 / 18 and found["upper"] == 2 / 12 and found["digits"] == 4 / 18
    assert found["symbols"] == 2 / 18 and found["repeated words"] == 0.2 and found["repeated lines"] == 0.5
    assert not any(measures(""))


def test_report_on_the_given_tables(spark, small_dir):
    out = graded_documents(spark, small_dir)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    row = out.join(labels, "doc_id").selectExpr("avg(int(quality = predicted))").first()
    assert row[0] > 0.95
    assert out.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
