"""Near-duplicate groups of documents by SimHash and bit-sliced comparison.

Documents of one fingerprint are collapsed first, so copies cost nothing more.  Distinct
fingerprints are dealt into buckets that agree on all but ``radius`` of ``BLOCKS`` blocks of
bits; two fingerprints within the radius share such a bucket, and a bucket can't hold more
distinct fingerprints than its free bits allow (65,536 at radius 2).  In a bucket, fingerprints
are stored as vertical bit planes: one operation on a 64-bit word moves 64 distances on, in
carry-save counters, and a word is dropped once all its distances exceed the radius.

A bucket returns the links that keep its groups connected, never all pairs.  Groups are then
joined up over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import read_table, stored
from shopfinder.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BLOCKS = 8
#: Bit-plane words compared at once; bounds a task's memory.
TILE_WORDS = 1 << 16
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority bits of the text's shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        rows = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text (A-Z lower-cased, words between ASCII white space, repeats kept).

    A text of fewer words than a shingle is one shingle; a null text or one without words has
    fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.coalesce(text.cast("binary"), F.lit(b"")))


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gives linked rows the smallest label that links reach."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]


def bucket_links(keys: np.ndarray, prints: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal keys (which stand together) that keep near rows connected."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    shared = np.repeat(sizes > 1, sizes)
    prints, ends = prints[shared], np.cumsum(sizes[sizes > 1])
    if not len(prints):
        return prints, prints
    ends = np.repeat(ends, sizes[sizes > 1])
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -len(bits) % 64), (0, 0)))
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    planes = np.ascontiguousarray(planes).view("<u8")
    rows = np.arange(len(prints))
    first = (rows + 1) // 64
    words = np.where(ends - 1 > rows, (ends - 1) // 64 - first + 1, 0)
    upto = np.r_[0, np.cumsum(words)]
    labels = rows.copy()
    at = 0
    while at < len(rows):
        # At least one row at a time: a bucket's bound keeps even that small.
        to = max(at + 1, int(np.searchsorted(upto, upto[at] + TILE_WORDS, "right")) - 1)
        row = np.repeat(rows[at:to], words[at:to])
        word = np.arange(len(row)) - (upto[row] - upto[at]) + first[row]
        row, word, near = _near(planes, prints, row, word, radius)
        found = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, bit = np.nonzero(found)
        left, right = row[pair], word[pair] * 64 + bit
        inside = (right > left) & (right < ends[left])
        labels = _merge(labels, left[inside], right[inside])
        at = to
    linked = labels != rows
    return prints[linked], prints[labels[linked]]


def _near(planes: np.ndarray, prints: np.ndarray, row: np.ndarray, word: np.ndarray,
          radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, plane words and, as set bits, the word's members within the radius of the row."""
    digits = (radius + 1).bit_length()
    # Counters start so high that passing the radius carries out of the highest digit.
    start = (1 << digits) - 1 - radius
    counts = [np.full(len(row), FULL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = np.zeros(len(row), np.uint64)
    for bit in range(64):
        own = (prints[row] >> np.uint64(bit) & np.uint64(1)) * FULL
        carry = planes[bit][word] ^ own
        for d in range(digits):
            counts[d], carry = counts[d] ^ carry, counts[d] & carry
        over |= carry
        if bit % 8 == 7:
            alive = over != FULL
            if not alive.all():
                row, word, over = row[alive], word[alive], over[alive]
                counts = [c[alive] for c in counts]
    return row, word, ~over


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints (distinct, column ``fp``) within radius."""
    width = 64 // BLOCKS
    masks = []
    for free in combinations(range(BLOCKS), radius):
        mask = sum(((1 << width) - 1) << width * b for b in range(BLOCKS) if b not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select("fp", F.explode(F.array(*(
        F.struct(F.lit(n).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("kept"))
        for n, m in enumerate(masks)))).alias("k")).select("k.mask", "k.kept", "fp")
    placed = keyed.repartition("mask", "kept").sortWithinPartitions("mask", "kept")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] = tuple(np.zeros(0, np.int64) for _ in range(3))

        def links(mask, kept, fp):
            group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (kept[1:] != kept[:-1])])
            a, b = bucket_links(group, fp.astype(np.int64).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            rows = tuple(np.concatenate(x) for x in zip(held, new))
            last = (rows[0] == rows[0][-1:]) & (rows[1] == rows[1][-1:])
            cut = len(last) - int(last[::-1].cumprod().sum())
            if cut:
                yield links(*(x[:cut] for x in rows))
            held = tuple(x[cut:] for x in rows)
        if len(held[0]):
            yield links(*held)

    return placed.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE, key: str = "doc_id") -> DataFrame:
    """``(key, fp, component_id)``: the smallest key linked to each document, itself included.

    Reads the key and ``text`` alone.  Texts without words share fingerprint 0 and are linked
    like any others.  A null key never becomes a component_id unless its group has no other.
    """
    hashed = stored(documents.select(key, fingerprints(F.col("text"), shingle_words).alias("fp")),
                    "fingerprints")
    groups = stored(hashed.groupBy("fp").agg(F.min(key).alias("least")), "distinct-prints")
    links = near_links(groups.select("fp"), radius)
    parts = connected_components(links)
    linked = groups.join(parts, groups["fp"] == parts["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = linked.join(least, "root").select("fp", "component_id")
    return hashed.join(named, "fp").select(key, "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         "component_id")
