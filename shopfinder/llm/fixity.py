"""WARC archives of web pages, and an audit that finds where two copies of one differ.

Every record is compressed on its own, so damage to one leaves the others readable.
Every record is hashed.  Records whose offsets lie in one range of bytes make a leaf of the
file's hash tree; sixteen neighbouring ranges make a node one level up, to the root of the file.
Copies are compared from the roots down, and only below nodes that differ.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfinder.llm.common import stored

#: Pages per file at most, so that a file is read by one task in bounded memory.
FILE_RECORDS = 1000
#: Bytes of a leaf's range, and bits by which ranges grow from level to level.
LEAF_BITS = 15
LEVEL_BITS = 4
LEVELS = 6
#: What a compressed record starts with; a zero byte, which unpackers skip, stands between two.
RECORD = re.compile(rb"(?:\A|(?<=\0))\x1f\x8b\x08\0{5}")
PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def warc_record(url: Column, page_id: Column, body: Column) -> Column:
    """A resource record.  Nulls are empty."""
    body, url = F.coalesce(body, F.lit("")), F.coalesce(url, F.lit(""))
    page_id = F.coalesce(page_id.cast("string"), F.lit("none"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Record-ID: <urn:page:"),
        page_id, F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(url, "[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes ``page_id``, ``url`` and ``html`` of all pages as WARC files of gzipped records."""

    @F.pandas_udf("binary")
    def packed(records: pd.Series) -> pd.Series:
        return pd.Series([gzip.compress(r.encode("utf-8", "replace"), mtime=0) for r in records], dtype=object)

    records = packed(warc_record(F.col("url"), F.col("page_id"), F.col("html")))
    # The text writer passes bytes on as they are.
    (pages.select(records.cast("string").alias("value")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def unpacked(data: bytes) -> Iterator[tuple[int, int, int | None, bytes]]:
    """``(offset, length, page_id, digest)`` of every record of a file, in order.

    A record that can't be unpacked to its end gets the digest of its packed bytes, and its page
    number if its first part can be read.
    """
    starts = sorted({0, *(m.start() for m in RECORD.finditer(data))}) if data else []
    for start, end in zip(starts, [*starts[1:], len(data)]):
        reader, content = zlib.decompressobj(31), []
        try:
            for at in range(start, end, 1 << 10):
                content.append(reader.decompress(data[at:min(end, at + (1 << 10))]))
                if reader.eof:
                    break
        except zlib.error:
            pass
        content = b"".join(content)
        page = PAGE.search(content[:1000])
        # Bytes behind a whole record, but for the separator, are damage too.
        whole = reader.eof and end - at - (1 << 10) <= 0 and not reader.unused_data.strip(b"\0")
        digest = hashlib.sha256(content if whole else b"damaged" + data[start:end]).digest()
        yield start, end - start, int(page[1]) if page else None, digest


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, offset, length, page_id, digest)`` of every record of an archive.

    ``file`` is the file's number in the archive, the same in each copy.  Offsets and lengths count
    the file's bytes.  Damaged records are listed as well, see :func:`unpacked`.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = re.search(r"part-(\d+)-.*?(?:-c(\d+))?\.[^/]*$", name)
                rows = [(f"{part[1]}-{part[2] or 0}", *r) for r in unpacked(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (
                        pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["file", "offset", "length", "page_id", "digest"])

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("path", "content").mapInArrow(
                parse, "file string, offset long, length long, page_id long, digest binary"))


def hash_tree(records: DataFrame) -> DataFrame:
    """``(level, file, node, hash)``: leaves have level 0, roots level ``LEVELS``."""
    def hashed(rows: DataFrame, level: int, node: Column, item: Column) -> DataFrame:
        return rows.groupBy("file", node.alias("node")).agg(F.sha2(F.concat_ws(
            ",", F.transform(F.array_sort(F.collect_list(item)), lambda x: x.cast("string"))), 256)
            .alias("hash")).select(F.lit(level).alias("level"), "file", "node", "hash")

    level = hashed(records, 0, F.shiftright("offset", LEAF_BITS),
                   F.struct("offset", "length", F.hex("digest")))
    tree = level
    for n in range(1, LEVELS + 1):
        node = F.shiftright("node", LEVEL_BITS) if n < LEVELS else F.lit(0).cast("long")
        level = hashed(level, n, node, F.struct("node", "hash"))
        tree = tree.unionByName(level)
    return tree


def audit(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """One row per record that is damaged, missing or new in the replica.

    Columns: ``file``, ``offset`` (in the original, or else in the replica), ``page_id``, ``status``,
    ``length`` and ``replica_length``.  Equal archives and empty ones give no rows.  Records that only
    moved because one before them changed its length are sound, and repeated pages are matched one
    to one.  A replica's record that can't be read is damaged if its page number or its place tells
    which one it was, and otherwise new, with a null ``page_id``.
    """
    records = [stored(read_records(spark, path), "records") for path in (original, replica)]
    trees = [stored(hash_tree(r), "hash-tree") for r in records]
    suspects = None
    for level in range(LEVELS, -1, -1):
        a, b = (t.where(F.col("level") == level).select("file", "node", F.col("hash").alias(name))
                for t, name in zip(trees, ("one", "two")))
        if suspects is not None:
            parent = F.shiftright("node", LEVEL_BITS) if level < LEVELS - 1 else F.lit(0).cast("long")
            a, b = (x.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi")
                    .drop("parent") for x in (a, b))
        differing = a.join(b, ["file", "node"], "full").where(~F.col("one").eqNullSafe(F.col("two")))
        suspects = stored(differing.select("file", F.col("node").alias("parent")), "differing")
    one, two = (r.withColumn("parent", F.shiftright("offset", LEAF_BITS))
                .join(suspects, ["file", "parent"], "left_semi").drop("parent") for r in records)
    here = one.select("file", "offset", F.col("page_id").alias("_page"))
    two = (two.join(here, ["file", "offset"], "left")
           .withColumn("page_id", F.coalesce("page_id", "_page")).drop("_page"))

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.withColumn("turn", F.row_number().over(Window.partitionBy("file", *keys).orderBy("offset")))

    def same(a: DataFrame, b: DataFrame, *keys: str) -> Column:
        return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in ("file", *keys, "turn")])

    one, two = (stored(numbered(rows, "page_id", "digest"), "suspects") for rows in (one, two))
    by_content = ("page_id", "digest")
    left = numbered(one.join(two, same(one, two, *by_content), "left_anti"), "page_id")
    right = numbered(two.join(one, same(two, one, *by_content), "left_anti"), "page_id").select(
        "file", "page_id", "turn", F.col("offset").alias("_offset"), F.col("length").alias("replica_length"))
    return (left.join(right, ["file", "page_id", "turn"], "full").select(
        "file", F.coalesce("offset", "_offset").alias("offset"), "page_id",
        F.when(F.col("_offset").isNull(), "missing").when(F.col("offset").isNull(), "new")
        .otherwise("damaged").alias("status"), "length", "replica_length"))
