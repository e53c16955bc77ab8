"""Finds passages of a benchmark in training documents, substitutions allowed, by spaced seeds.

A seed hashes the words of a window that a fixed mask selects and ignores the others, so it
still matches when ignored words were replaced.  Documents first check their seeds against a
fixed-size bitmap of the benchmark's; the few that pass are joined on the exact hash.  Each hit
sets one alignment of the passage to the text, and the words around it are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import FILTER_BITS, filter_words, read_table, slot_of, stored

WORD = re.compile(r"\w+")
#: Masks that compare six words each.  Wherever 2 of 10 or 3 of 15 words are replaced, one of them
#: still fits.  Longer passages can be cut into pieces of these lengths, so a passage of ten or more
#: words with at most a fifth of them replaced always has a seed that matches.
MASKS = ("1101111", "11101101", "110101011", "1000011111", "11110011")
SPAN = 10
#: Passages of fewer words say too little.
MIN_PASSAGE_WORDS = 5
#: Words that the seeds of passages shorter than ``SPAN`` compare at least.
SHORT_SEED_WORDS = 4
#: Matching words that make an overlap, or four fifths of a shorter passage.
MIN_MATCHES = 10
#: A replaced word costs as much as so many matching ones earn: parts of a passage match in more
#: than 4 of 5 words.
MISMATCH_COST = 4
#: Words kept on each side of a run of hits, or the longest passage's if that has more.
REACH = 64


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, lower-cased, and the end of each text's."""
    words = [WORD.findall(t.lower()) for t in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64,
                       int(ends[-1]) if len(ends) else 0), ends


def seed_shapes(short_lengths: list[int]) -> list[tuple[int, list[int]]]:
    """``(span, compared positions)`` of the masks, then of whole passages of the given lengths.

    Each shape of a short passage leaves out some neighbouring words, and together they leave out
    every word once, so one of them fits whichever word was replaced.
    """
    return [(len(m), [i for i, c in enumerate(m) if c == "1"]) for m in MASKS] + [
        (n, [i for i in range(n) if not at <= i < at + n - SHORT_SEED_WORDS])
        for n in sorted(short_lengths) for at in range(0, n, n - SHORT_SEED_WORDS)]


def seeds(words: np.ndarray, shape: tuple[int, list[int]], number: int) -> np.ndarray:
    """The seed at every position where the whole window fits."""
    span, kept = shape
    n = max(0, len(words) - span + 1)
    value = np.full(n, number + 1, np.uint64)
    for at in kept:
        value = (value ^ words[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def passage_table(benchmark: DataFrame) -> DataFrame:
    """One row per distinct passage text: its smallest item_id and its word hashes."""

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_hashes([t])[0].tobytes() for t in texts], dtype=object)

    return (benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
            .select("item_id", hashed("text").alias("passage"))
            .where(F.octet_length("passage") >= 8 * MIN_PASSAGE_WORDS)
            .withColumn("passage_id", F.xxhash64("passage")))


def passage_seeds(passages: DataFrame, shapes: list[tuple[int, list[int]]]) -> DataFrame:
    """``(passage_id, at, seed)`` of every window of every passage."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for key, passage in zip(rows["passage_id"], rows["passage"]):
                words = np.frombuffer(passage, np.uint64)
                for number, shape in enumerate(shapes):
                    if number < len(MASKS) or shape[0] == len(words):
                        found = seeds(words, shape, number)
                        yield pd.DataFrame({"passage_id": key, "at": np.arange(len(found)),
                                            "seed": found.view(np.int64)})

    return passages.select("passage_id", "passage").mapInPandas(
        windows, "passage_id long, at long, seed long")


def suspect_regions(documents: DataFrame, key: str, shapes: list[tuple[int, list[int]]],
                    bitmap: list[int], reach: int) -> DataFrame:
    """Stretches of the documents whose seeds may be the benchmark's, with those seeds.

    They hold ``reach`` more words on each side, as far as the document goes.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        np.array(bitmap, np.int64).view(np.uint64))
    low, bits = np.uint64(63), np.uint64(FILTER_BITS - 1)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, made = shared.value, TaskContext.get().partitionId() << 36

        def listed(slots: np.ndarray) -> np.ndarray:
            return known[slots >> np.uint64(6)] >> (slots & low) & np.uint64(1) == 1

        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                words, ends = word_hashes([t or "" for t in part.column(1).to_pylist()])
                found = []
                for number, shape in enumerate(shapes):
                    value = seeds(words, shape, number)
                    at = np.flatnonzero(listed(value & bits))
                    at = at[listed(value[at] >> np.uint64(24) & bits)]
                    doc = np.searchsorted(ends, at, "right")
                    whole = at + shape[0] <= ends[doc]
                    found.append((at[whole], value[at[whole]].view(np.int64), doc[whole]))
                at, value, doc = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                at, value, doc = at[order], value[order], doc[order]
                new = np.flatnonzero((np.diff(at, prepend=-1 << 40) > reach)
                                     | (np.diff(doc, prepend=-1) > 0))
                rows = []
                for a, b in zip(new, [*new[1:], len(at)]):
                    begin = int(ends[doc[a] - 1]) if doc[a] else 0
                    left = max(begin, int(at[a]) - reach)
                    right = min(int(ends[doc[a]]), int(at[b - 1]) + SPAN + reach)
                    made += 1
                    rows.append((part.column(0)[int(doc[a])].as_py(), made, left - begin,
                                 words[left:right].tobytes(), value[a:b], at[a:b] - left))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), (
                            pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                            pa.list_(pa.int64()), pa.list_(pa.int64())))],
                        names=["key", "region", "first_word", "words", "seeds", "places"])

    return documents.select(F.col(key).cast("long"), "text").mapInArrow(
        regions, "key long, region long, first_word long, words binary, seeds array<long>,"
                 " places array<long>")


def overlap(words: np.ndarray, passage: np.ndarray, shift: int) -> tuple[int, int, int]:
    """``(matches, words, first place)`` of the best stretch at one alignment of the two.

    If that stretch is too short, but four fifths of the whole passage's words are equal, the
    whole alignment counts.
    """
    first, last = max(0, -shift), min(len(passage), len(words) - shift)
    same = passage[first:last] == words[first + shift:last + shift]
    total = np.r_[0, np.cumsum(np.where(same, 1, -MISMATCH_COST))]
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    begin = int(total[:end + 1].argmin())
    if same[begin:end].sum() < MIN_MATCHES and 5 * same.sum() >= 4 * len(passage):
        begin, end = 0, len(same)
    return int(same[begin:end].sum()), end - begin, first + shift + begin


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame,
                       key: str = "doc_id") -> DataFrame:
    """One row per document and benchmark passage that it holds, replaced words allowed.

    Columns: the document's ``key`` (a long), ``item_id``, ``matches`` (equal words), ``words``
    (length of the overlap) and ``first_word`` (its place in the document).  Reads the key and
    ``text``, and ``item_id`` and ``text`` of the benchmark.  Null, empty and very short texts
    hold and are no passages; items of equal text count as the one with the smallest item_id;
    documents of one key are reported as one.
    """
    passages = stored(passage_table(benchmark), "passages")
    length = (F.octet_length("passage") / 8).cast("int")
    short, longest = passages.agg(F.collect_set(F.when(length < SPAN, length)), F.max(length)).first()
    shapes = seed_shapes(short)
    own = stored(passage_seeds(passages, shapes), "passage-seeds")
    slots = own.select(F.explode(F.array(slot_of(F.col("seed")),
                                         slot_of(F.shiftright("seed", 24)))).alias("slot"))
    regions = stored(suspect_regions(documents, key, shapes, filter_words(slots, "slot"),
                                     max(REACH, longest or 0)), "suspect-regions")
    hits = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    aligned = (hits.select("region", F.col("hit.seeds").alias("seed"), F.col("hit.places"))
               .join(own, "seed")
               .select("region", "passage_id", (F.col("places") - F.col("at")).alias("shift"))
               .distinct())

    @F.pandas_udf("matches long, words long, place long")
    def compared(words: pd.Series, passage: pd.Series, shift: pd.Series) -> pd.DataFrame:
        rows = [overlap(np.frombuffer(w, np.uint64), np.frombuffer(p, np.uint64), s)
                for w, p, s in zip(words, passage, shift)]
        return pd.DataFrame(rows, columns=["matches", "words", "place"])

    needed = F.least(F.lit(MIN_MATCHES), F.ceil(F.octet_length("passage") / 8 * 0.8))
    return (aligned.join(regions.drop("seeds", "places"), "region").join(passages, "passage_id")
            .withColumn("found", compared("words", "passage", "shift"))
            .where(F.col("found.matches") >= needed)
            .groupBy(F.col("key").alias(key), "item_id")
            .agg(F.max(F.struct("found.matches", "found.words",
                                (F.col("first_word") + F.col("found.place")).alias("first_word")))
                 .alias("best"))
            .select(key, "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passages."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))
