"""SimHash groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from shopfinder.llm.components import connected_components
from shopfinder.llm.simhash import bucket_links, near_duplicate_groups, near_links
from tests.llm.rows import documents


def _print(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(prints, radius):
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    label[i] = min(label[i], label[j])
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "stulnm" for b in ("É", "an", "Or", " x")]
    texts = ["", None, "One", "one", "TWO words", " "]
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([2, 3, 40, 400]))]
        texts.append(" ".join(text))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append("\t".join(text))
    rows = near_duplicate_groups(documents(spark, texts, extra="fp")).collect()
    prints = [_print(t) for t in texts]
    want = _components(prints, 2)
    assert len(set(want)) < len(set(prints))
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in rows} == {
        i + 1: (p, want[i] + 1) for i, p in enumerate(prints)}


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(7)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for p in list(prints):
        for _ in range(8):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | (rng.random() < 0.3) << 5
            prints.append(p)
    prints = sorted(set(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_links(spark.createDataFrame(signed, "fp long")).collect()
    index = {p[0]: i for i, p in enumerate(signed)}
    label = list(range(len(prints)))
    for _ in label:
        for a, b in links:
            i, j = index[a], index[b]
            assert (prints[i] ^ prints[j]).bit_count() <= 64
            label[i] = label[j] = min(label[i], label[j])
    assert label == _components(prints, 2)


def test_bucket_links_over_several_words_and_keys():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(0, 5, 700))
    prints = np.unique(rng.integers(0, 1 << 12, 3000))[:700].astype(np.uint64)
    rng.shuffle(prints)
    a, b = bucket_links(keys, prints, 1)
    of = {int(p): int(k) for p, k in zip(prints, keys)}
    assert all(of[int(x)] == of[int(y)] for x, y in zip(a, b))
    for key in range(5):
        own = [int(p) for p in prints[keys == key]]
        groups = len(set(_components(own, 1)))
        assert len(own) - groups == sum(of[int(x)] == key for x in a)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, None)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in rows} == (
        {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)})


def test_empty_and_repeated_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    rows = near_duplicate_groups(documents(spark, [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"),
                                                   (None, "q r s t u")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [
        (0, 0), (0, 3), (3, 3), (3, 3)]
