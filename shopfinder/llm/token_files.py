"""Token-id files: short documents compressed one by one with a shared zstandard dictionary.

A file set is a Parquet table of blocks, in ascending doc_id order.  A block holds up to
``BLOCK_DOCUMENTS`` compressed documents end to end, with an index of their doc_ids, token
counts and ends, the hash of the dictionary they need, and the number of ids before them in
their partition.  One document can be read without unpacking its neighbours, and any store
that Spark writes to can hold the files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfinder.llm.common import read_table
from shopfinder.llm.tokens import TEXTS, default_tokenizer, shared_encoder, tokenized
from shopfinder.session import work_path

END_ID = 1
#: Documents whose ids the dictionary is fitted on, and ids taken from each at most.  Only the
#: dictionary depends on them: every document is compressed whole.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_IDS = 8192
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 4 << 20

BLOCKS = pa.schema([
    ("partition", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()),
    ("last_doc", pa.int64()), ("ids_before", pa.int64()), ("ids", pa.int64()),
    ("dictionary", pa.string()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("frames", pa.binary())])
BLOCKS_SQL = ("partition int, block int, first_doc long, last_doc long, ids_before long, ids long,"
              " dictionary string, width int, doc_ids array<long>, n_tokens array<long>,"
              " ends array<long>, frames binary")


def train_dictionary(documents: DataFrame, tokenizer_path: str, width: int) -> bytes:
    """A zstandard dictionary of serialized id arrays; empty if there are too few to learn from."""
    share = int((1 << 20) * min(1.0, DICTIONARY_DOCUMENTS / max(1, documents.count())))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share)
    rows = (tokenized(chosen.limit(2 * DICTIONARY_DOCUMENTS), tokenizer_path, END_ID)
            .select(F.substring("ids", 1, 4 * DICTIONARY_IDS).alias("ids")).collect())
    samples = [np.frombuffer(r["ids"], "<u4").astype(f"<u{width}").tobytes() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes, level: int = 0) -> dict:
    """The dictionary as an argument; digested once for all documents if a level is given."""
    if not data:
        return {}
    dictionary = zstandard.ZstdCompressionDict(data)
    if level:
        dictionary.precompute_compress(level=level)
    return {"dict_data": dictionary}


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str,
                 end_id: int = END_ID) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, to a new file set at ``path``.

    Reads ``doc_id`` and ``text`` alone.  A null or empty text has the end id alone; rows with
    one doc_id follow each other, those without a doc_id come first.
    """
    from tokenizers import Tokenizer

    documents = documents.select("doc_id", "text")
    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    data = train_dictionary(documents, tokenizer_path, width)
    name = hashlib.sha256(data).hexdigest()
    end = int(end_id).to_bytes(4, "little")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        packer = zstandard.ZstdCompressor(level=LEVEL, **_dictionary(data, LEVEL))
        partition, before, block = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, frames = [], [], []

        def full() -> pa.RecordBatch:
            known = [d for d in doc_ids if d is not None]
            row = {"partition": partition, "block": block, "first_doc": min(known, default=None),
                   "last_doc": max(known, default=None), "ids_before": before,
                   "ids": sum(counts), "dictionary": name, "width": width, "doc_ids": doc_ids,
                   "n_tokens": counts, "ends": np.cumsum([len(f) for f in frames]),
                   "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids = np.frombuffer(ids + end, "<u4").astype(f"<u{width}")
                    doc_ids.append(doc_id)
                    counts.append(len(ids))
                    frames.append(packer.compress(ids.tobytes()))
                if len(frames) >= BLOCK_DOCUMENTS or sum(map(len, frames)) >= BLOCK_BYTES:
                    yield full()
                    before, block = before + sum(counts), block + 1
                    doc_ids, counts, frames = [], [], []
        if frames:
            yield full()

    order = [F.col("doc_id"), F.xxhash64("text")]
    blocks = (documents.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(compress, BLOCKS_SQL))
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    spark = documents.sparkSession
    spark.createDataFrame([(name, data)], "dictionary string, data binary").write.parquet(
        f"{path}/dictionary")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents, or of the given doc_ids alone.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian 32-bit integers.
    For given doc_ids, other blocks are skipped by their range and other documents by the index.
    """
    dictionaries = {r["dictionary"]: r["data"]
                    for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS_SQL).parquet(f"{path}/blocks")
    # One row per written partition, so this window and its broadcast stay small.
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = blocks.groupBy("partition").agg(F.sum("ids").alias("ids")).select(
        "partition", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        blocks = blocks.where(f"first_doc <= {max(wanted, default=0)}"
                              f" and last_doc >= {min(wanted, default=0)}")

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(**_dictionary(data))
                   for name, data in dictionaries.items()}
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                starts = row["start"] + np.cumsum([0, *row["n_tokens"]])
                begins = [0, *row["ends"]]
                frames, reader = memoryview(row["frames"]), readers[row["dictionary"]]
                kept = [i for i, d in enumerate(row["doc_ids"]) if wanted is None or d in wanted]
                ids = [np.frombuffer(reader.decompress(frames[begins[i]:begins[i + 1]]),
                                     f"<u{row['width']}").astype("<u4").tobytes() for i in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][i] for i in kept], pa.int64()),
                     pa.array(starts[kept], pa.int64()),
                     pa.array([row["n_tokens"][i] for i in kept], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(partitions), "partition")
            .select((F.col("before") + F.col("ids_before")).alias("start"), "dictionary", "width",
                    "doc_ids", "n_tokens", "ends", "frames")
            .mapInArrow(decompress, "doc_id long, start long, n_tokens long, ids binary"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents and reads them back, with a checksum of each document's."""
    path = work_path(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                           F.crc32("ids").alias("ids_crc32"))
