"""The corpus pipeline's stages on a few made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shopfinder.llm.common import stored
from tests.llm.rows import SCHEMA

WORDS = [a + b for a in ("nor", "sou", "riv", "sto", "gre", "lan") for b in ("th", "er", "ne", "en", "ly", "ding")]


@pytest.fixture()
def corpus(spark, tmp_path):
    """``(folder, texts)``: tables with toxic texts, copies, a benchmark passage and an address."""
    rng = random.Random(4)
    text = lambda n=40: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = {i: text() for i in range(1, 121)}
    for i in range(1, 31):
        texts[i] = f"{text(20)} nastyword vilephrase {text(20)}"
    passage = text(30)
    texts |= {200: texts[100], 201: texts[100], 202: f"{text()} {passage} {text()}",
              203: f"{text()} jo@made.example {text()}", 204: None, 205: "", 206: text(9000)}
    rows = [(i, t, "en", "s", len(t or ""), "r", "d") for i, t in texts.items()]
    tables = {"documents": (rows, SCHEMA + ", _row string, _doc string"),
              "labels": ([(i, 1, int(i <= 30)) for i in range(1, 121)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (own, schema) in tables.items():
        spark.createDataFrame(own, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), texts


def test_stages_take_effect_and_keep_the_rest(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, set(texts)
    gone = [set(range(1, 31)), {200, 201, 205}, {202}, set()]
    for (name, stage), expected in zip(corpus_pipeline.STAGES[:-1], gone):
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        rows = {r["doc_id"]: r for r in docs.collect()}
        if name == "near duplicates":
            # Which copy of a text stays depends on the order of the rows in their file.
            assert len(rows.keys() & {100, 200, 201}) == 1 and len(rows.keys() & {204, 205}) == 1
            assert left - rows.keys() <= {100, 200, 201, 204, 205}
        else:
            assert left - rows.keys() == expected, name
        left = set(rows)
    assert "jo@" not in rows[203]["text"] and "[EMAIL]" in rows[203]["text"]
    assert all(rows[i]["text"] == texts[i] for i in left - {203})
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == left


def test_no_documents(spark, corpus):
    folder, _ = corpus
    docs = stored(spark.read.parquet(f"{folder}/documents.parquet").limit(0), "none")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
