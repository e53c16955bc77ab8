"""Language models: probabilities sum to one, and held-out texts get their language."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shopfinder.llm.common import stored
from shopfinder.llm.languages import _text_entropies, runs, train, with_language
from tests.llm.rows import SCHEMA

SYLLABLES = {"aa": ["ka", "to", "mi", "Ré"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["дом", "ка", "ло"]}


def _documents(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(12))
        rows.append((i, text, lang, "s", 0))
    return spark.createDataFrame([*rows, (n, None, "aa", "s", 0), (n + 1, "12 !", None, "s", 0),
                                  (n + 2, "", "bb", "s", 0)], SCHEMA)


def test_held_out_languages(spark):
    models = train(_documents(spark, 150, 1))
    found = with_language(stored(_documents(spark, 80, 2), "texts"), models)
    rows = sorted(found.collect(), key=lambda r: r["doc_id"])
    assert len(models.slices) == 1
    assert all(r["found"]["lang"] == r["lang"] and r["found"]["accepted"] for r in rows[:80])
    assert [tuple(r["found"]) for r in rows[80:]] == [("und", 0.0, False)] * 3


def test_slices_change_nothing(spark):
    texts = stored(_documents(spark, 40, 3), "texts")
    whole, cut = train(texts), train(texts, slice_runs=60)
    assert len(cut.slices) > 3
    assert np.allclose(whole.usual, cut.usual)
    one, other = ({r["doc_id"]: r["found"] for r in with_language(texts, m).collect()}
                  for m in (whole, cut))
    assert one.keys() == other.keys()
    assert all(one[d]["lang"] == other[d]["lang"] and abs(one[d]["score"] - other[d]["score"]) < 1e-6
               for d in one)


def test_rare_languages_and_copies_are_calibrated(spark):
    number = F.col("id")
    lang = F.when(number < 4, "rare").when(number < 5000, "copied").otherwise("common")
    text = F.concat(F.lit("text "), F.when(lang == "copied", number % 50).otherwise(number).cast("string"))
    documents = spark.range(30_000).select(lang.alias("lang"), text.alias("text"))
    models = train(documents)
    measured = _text_entropies(documents, models.languages, models.slices).select("lang", "_hash").toPandas()
    assert not measured.duplicated().any()
    assert measured["lang"].value_counts().to_dict() == {"common": 25_000, "copied": 50, "rare": 4}
    assert np.isfinite(models.usual).all()


def test_probabilities_sum_to_one(spark):
    texts = ["abra cadabra", "a bad cab", ""]
    documents = spark.createDataFrame([(i, t, "x", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    model = train(documents).slices[0].value
    key, sizes = runs(texts)
    assert sizes.sum() == len(key)
    symbols = model.keys[0]
    for context in np.unique(key >> np.uint64(16))[:20]:
        total = np.exp(model.log_probabilities(context << np.uint64(16) | symbols)).sum()
        assert abs(total - 1) < 1e-3


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert train(none) is None
    assert with_language(none, None).collect() == []
