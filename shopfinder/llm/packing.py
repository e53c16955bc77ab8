"""Packs documents into fixed-length training sequences by shortest-pack-first over lengths.

Documents are cut into pieces of at most one sequence.  Only the histogram of piece lengths
reaches the driver (one count per length, so never more than ``max_tokens`` rows).  Lengths are
placed longest first, each into the packs that are shortest so far, and whole groups of equal
packs are extended at once.  The resulting plan says which ranks of each length go to which
sequences; pieces are numbered within their length and look their place up by that rank.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import number_within, read_table, stored
from shopfinder.llm.tokens import default_tokenizer, tokenized

MAX_TOKENS = 4096
END_ID = 2


def plan_packs(counts: dict[int, int],
               max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, packs, first sequence, offset)`` of every run of placements.

    From its first rank on, a run gives one piece to each of its packs in turn, then a second
    to each behind the first, and so on, up to the next run of the same length.
    """
    groups: dict[int, list[tuple[int, tuple]]] = {}
    totals: list[int] = []

    def add(total: int, packs: int, parts: tuple) -> None:
        if not packs:
            return
        if total not in groups:
            groups[total] = []
            heapq.heappush(totals, total)
        groups[total].append((packs, parts))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and totals and totals[0] + length <= max_tokens:
            total = totals[0]
            packs, parts = groups[total].pop()
            if not groups[total]:
                del groups[total]
                heapq.heappop(totals)
            # Equal packs take pieces together until they are no longer the shortest.
            until = totals[0] if totals else max_tokens
            times = min((max_tokens - total) // length, (until - total) // length + 1,
                        max(1, left // packs))
            used = min(packs, left // times)
            left -= used * times
            add(total + times * length, used, (*parts, (length, times)))
            add(total, packs - used, parts)
        most = max_tokens // length
        add(most * length, left // most, ((length, most),))
        if left % most:
            add(left % most * length, 1, ((length, left % most),))

    runs, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for total in sorted(groups, reverse=True):
        for packs, parts in groups[total]:
            offset = 0
            for length, times in parts:
                runs.append((length, ranks[length], packs, sequence, offset))
                ranks[length] += packs * times
                offset += length * times
            sequence += packs
    return runs


def cut(documents: DataFrame, ids: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: the input's columns, ``start``, ``length`` and ``doc_tokens``.

    ``ids`` names the binary column of 32-bit ids; it holds the piece's own ids afterwards.
    """
    tokens = (F.octet_length(F.col(ids)) / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1,
                        F.lit(max_tokens).cast("long"))
    return (documents.withColumn("doc_tokens", tokens).where("doc_tokens > 0")
            .withColumn("start", F.explode(starts))
            .withColumn("length", F.least(F.col("doc_tokens") - F.col("start"),
                                          F.lit(max_tokens)).cast("long"))
            .withColumn(ids, F.substring(F.col(ids), (F.col("start") * 4 + 1).cast("int"),
                                         (F.col("length") * 4).cast("int"))))


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length``.

    Sequences are numbered from 0 without gaps and filled from offset 0 without gaps.  An empty
    table gives no rows; equal pieces are placed like any others.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan_packs(counts, max_tokens)) or [(0, 0, 1, 0, 0)]
    lengths, ranks, packs, sequences, offsets = (np.array(x, np.int64) for x in zip(*runs))
    keys = lengths << 44 | ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, length << 44 | rank, "right") - 1
        turn, pack_at = np.divmod(rank - ranks[at], packs[at])
        return pd.DataFrame({"sequence_id": sequences[at] + pack_at,
                             "offset": offsets[at] + turn * length})

    return (number_within(pieces, ["length"], "_rank")
            .withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(documents: DataFrame, tokenizer_path: str,
                     max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Places every id of every document: one row per piece with its ids' checksum.

    Reads ``doc_id`` and ``text`` alone.  A null or empty text is one piece holding the end id.
    """
    pieces = cut(tokenized(documents, tokenizer_path, end_id), "ids", max_tokens).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "pieces"), max_tokens)


def packed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
