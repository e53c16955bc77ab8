"""Packing: every id lies in one place, sequences have no gaps, and little is padded."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopfinder.llm.packing import pack, packed_documents, plan_packs
from shopfinder.llm.tokens import default_tokenizer
from tests.llm.rows import documents

ODD = ["one two three", None, "", "x" * 9000, "it's\ta  tab,\nand café é <|endoftext|> ΑΣ ΟΣ.",
       "word " * 10_000, "one two three", (1, "a repeated doc_id"), (None, "no doc_id")]


def _whole(texts, end):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def _no_gaps(rows, most):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= most
    return len(sequences)


def test_every_id_has_one_place(spark):
    rows = packed_documents(documents(spark, ODD, extra="start"), default_tokenizer()).collect()
    texts = [t[1] if isinstance(t, tuple) else t for t in ODD]
    expected = []
    for ids in _whole(texts, 2):
        for at in range(0, len(ids), 4096):
            part = np.array(ids[at:at + 4096], "<u4")
            expected.append((at, len(part), zlib.crc32(part.tobytes()), len(ids)))
    assert sorted((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"])
                  for r in rows) == sorted(expected)
    _no_gaps(rows, 4096)


@pytest.mark.parametrize("lengths", [
    [1] * 5000, [4096] * 3, [2049] * 10 + [2047] * 10, list(range(1, 4097)),
    random.Random(3).choices(range(1, 901), k=4000)])
def test_plan_fills_sequences(spark, tmp_path, lengths):
    path = os.path.join(tmp_path, "pieces")
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    frame.repartition(5).write.parquet(path)
    rows = pack(spark.read.parquet(path)).collect()
    assert len(rows) == len(lengths)
    used = _no_gaps(rows, 4096)
    assert used <= sum(lengths) / 4096 * 1.03 + 1


def test_plan_of_nothing(spark):
    assert plan_packs({}, 4096) == []
    assert packed_documents(documents(spark, []), default_tokenizer()).collect() == []
