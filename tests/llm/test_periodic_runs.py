"""Periodic runs against a search of every period by brute force.  The texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopfinder.llm.periodic_runs import CHUNK_WORDS, find_runs, periodic_runs
from tests.llm.rows import documents


def plain_runs(words):
    """Every maximal stretch of each period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words)
                    if not any(s + p <= i < s + n for s, n, p in runs))


def repeating(rng, letters, most):
    """Words with some repeated passages, nested and broken ones among them."""
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        if words:
            at = rng.randrange(len(words))
            piece = words[at:at + rng.randint(1, most)]
            words[at:at] = piece * rng.randint(1, 6) + piece[:rng.randint(0, len(piece))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = "odd"
    return words


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", [f"w{i}" for i in range(500)]])
def test_equals_brute_force(letters):
    rng = random.Random(len(letters))
    seen = set()
    for _ in range(400):
        words = repeating(rng, letters, 90)
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        want = plain_runs(words)
        assert find_runs(np.array([number[w] for w in words], np.int64)) == want, words
        seen |= {p for _, _, p in want}
    assert min(seen) <= 2 and max(seen) > 40


def test_texts_side_by_side(spark):
    rng = random.Random(5)
    letters = [f"w{i}" for i in range(300)]
    split = [repeating(rng, letters, 60) for _ in range(80)]
    texts = [" ".join(words) for words in split]
    texts += [None, "", " \t\n ", "no break here", "la " * (CHUNK_WORDS + 5), texts[0], "a\x0bb\x0cc " * 9]
    rows = documents(spark, texts, extra="runs").select("doc_id", periodic_runs("text").alias("found")).collect()
    for row, text in zip(sorted(rows), texts):
        words = (text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ")
        words = [w for w in words.split(" ") if w]
        if len(words) > 10_000:
            assert [tuple(r) for r in row["found"]["runs"]] == [(0, len(words), 1)]
            assert row["found"]["collapsed"] == "la"
            continue
        want = plain_runs(words)
        assert [tuple(r) for r in row["found"]["runs"]] == want, text
        assert row["found"]["collapsed"] == plain_collapsed(words, want)


def test_no_documents(spark):
    assert documents(spark, []).select(periodic_runs("text")).collect() == []
