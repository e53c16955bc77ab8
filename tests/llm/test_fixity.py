"""WARC archives: exact records, and an audit that finds damage made for the test."""

from __future__ import annotations

import gzip
import hashlib
import os
import shutil

from shopfinder.llm.fixity import audit, read_records, write_archive

SCHEMA = "page_id long, url string, html string, file string"


def _pages(n):
    rows = [(i, f"http://site.example/{i}", f"<p>page {i}</p>\r\n\r\n" * (i % 50 + 1), "x") for i in range(n)]
    return rows + [(n, None, None, "x"), (n + 1, "u", "é" * 90_000, "x"), (None, "u", "no page_id", "x")]


def _archives(spark, tmp_path, *tables):
    paths = [os.path.join(tmp_path, f"archive{i}") for i in range(len(tables))]
    for path, own in zip(paths, tables):
        write_archive(spark.createDataFrame(own, SCHEMA).coalesce(1), path)
    return paths


def _file(path):
    return next(os.path.join(path, name) for name in os.listdir(path) if name.startswith("part-"))


def _found(spark, *paths):
    return sorted((r["page_id"], r["status"]) for r in audit(spark, *paths).collect())


def test_audit_finds_changed_missing_and_new_records(spark, tmp_path):
    rows = _pages(300) + _pages(2)[:2]
    changed = list(rows)
    changed[7] = (7, rows[7][1], rows[7][2].replace("page", "pagE", 1), "x")
    changed[250] = (250, rows[250][1], "short", "x")
    changed[100:101] = [(900, "new", "new page", "x")]
    first, same, other = _archives(spark, tmp_path, rows, rows, changed)
    assert _found(spark, first, same) == []
    assert _found(spark, first, other) == [(7, "damaged"), (100, "missing"), (250, "damaged"), (900, "new")]


def test_damaged_files(spark, tmp_path):
    """One replica has a byte flipped in two records, the other is cut short."""
    first, = _archives(spark, tmp_path, _pages(300))
    flipped, cut = (os.path.join(tmp_path, name) for name in ("flipped", "cut"))
    for path in (flipped, cut):
        # Copied without the checksum that the local file system keeps beside it.
        os.mkdir(path)
        shutil.copy(_file(first), path)
    records = {r["page_id"]: r for r in read_records(spark, first).collect()}
    with open(_file(flipped), "r+b") as file:
        for page, place in ((20, records[20]["length"] // 2), (40, 1)):
            file.seek(records[page]["offset"] + place)
            byte = file.read(1)[0]
            file.seek(-1, 1)
            file.write(bytes([byte ^ 4]))
    # The start of page 40 can't be told from the end of page 39 any more.
    assert _found(spark, first, flipped) == [(20, "damaged"), (39, "damaged"), (40, "missing")]
    os.truncate(_file(cut), records[290]["offset"] + records[290]["length"] - 9)
    found = {(r["page_id"], r["status"]) for r in audit(spark, first, cut).collect()}
    assert found == {(290, "damaged"), *((i, "missing") for i in (*range(291, 302), None))}


def test_records_hold_their_bytes(spark, tmp_path):
    path, = _archives(spark, tmp_path, _pages(3))
    with open(_file(path), "rb") as file:
        data = file.read()
    rows = read_records(spark, path).orderBy("offset").collect()
    record = (b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Record-ID: <urn:page:0>"
              b"\r\nWARC-Target-URI: http://site.example/0\r\nContent-Type: text/html\r\nContent-Length: 17\r\n\r\n"
              b"<p>page 0</p>\r\n\r\n\r\n\r\n")
    parts = [gzip.decompress(data[r["offset"]:r["offset"] + r["length"]]) for r in rows]
    assert parts[0] == record and len(parts) == 6
    assert [r["digest"] for r in rows] == [hashlib.sha256(p).digest() for p in parts]
    # Unpackers read the whole file as one archive.
    assert gzip.decompress(data) == b"".join(parts)


def test_empty_archives(spark, tmp_path):
    path = os.path.join(tmp_path, "a")
    write_archive(spark.createDataFrame([], SCHEMA), path)
    assert audit(spark, path, path).collect() == []
