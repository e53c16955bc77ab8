"""Token files: an exact round trip, running starts, and access to single documents."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfinder.llm.token_files import read_tokens, write_tokens
from shopfinder.llm.tokens import WordCachedEncoder, default_tokenizer
from tests.llm.rows import documents

ODD = ["...", "a.,b ,. x", "it's. 'S don't", "ΑΣ ΟΣ.", "<|endoftext|>. <|ENDOFTEXT|>", "İstanbul, İ.",
       "é É. ́x", "a b.　c, d\td.\r\n e", "1,000. 2.", "x_y. _, a_", " . , ..", "日本語. 日本,",
       "a​b. c,", "\x1c. a\x1c", "a.\n", " ", "", "wo" * 5000]


def test_words_encode_as_whole_texts_do():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoder = WordCachedEncoder(default_tokenizer())
    for _ in range(2):
        for text, ids in zip(ODD, encoder.encode(ODD)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(
                text, add_special_tokens=False).ids, ascii(text)


def test_round_trip(spark, tmp_path):
    path = os.path.join(tmp_path, "tokens")
    texts = [*ODD, None, *(f"document {i} of many words" for i in range(200)), (3, "again"), (None, "x")]
    frame = documents(spark, texts, extra="start").repartition(3)
    write_tokens(frame, path, default_tokenizer())
    rows = read_tokens(spark, path).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sorted((r["doc_id"] or 0, tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1])
                  for r in frame.collect())
    assert sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == want
    at = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
    ids = [r["doc_id"] or -1 for r in sorted(rows, key=lambda r: r["start"])]
    assert ids == sorted(ids)
    one = read_tokens(spark, path, [3, 100]).select("doc_id", "start").collect()
    assert sorted(one) == sorted((r["doc_id"], r["start"]) for r in rows if r["doc_id"] in (3, 100))


def test_no_documents(spark, tmp_path):
    path = os.path.join(tmp_path, "tokens")
    write_tokens(documents(spark, []), path, default_tokenizer())
    assert read_tokens(spark, path).agg(F.count("*")).first()[0] == 0
