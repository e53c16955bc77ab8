"""Streams over split files, stopped and restarted, against the batch results."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopfinder.operators.readings import train_readings
from shopfinder.plans import locators
from shopfinder.sources.scans import BEHAVIOR_TABLE, QUERIES_TABLE, load_tables, table_path
from shopfinder.streaming import locate_stream, readings_stream


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Writes the table's rows, in a fixed shuffled order, as ``parts`` files (not yet listed)."""
    table = pq.read_table(source)
    order = np.random.default_rng(7).permutation(table.num_rows)
    table = table.take(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"staged-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _publish(paths: list[str], source: str) -> None:
    for path in paths:
        os.rename(path, os.path.join(source, os.path.basename(path).replace("staged", "part")))


@pytest.fixture()
def folders(scratch):
    out = {name: os.path.join(scratch, name) for name in ("staging", "source", "sink", "state")}
    for name in ("staging", "source"):
        os.makedirs(out[name])
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_readings_stream_is_exactly_once_across_restart(spark, odd_dir, folders):
    staged = _split(table_path(odd_dir, BEHAVIOR_TABLE), folders["staging"], 4)
    source = os.path.join(folders["source"], "*.parquet")
    _publish(staged[:2], folders["source"])
    first = readings_stream.start_readings_ingest(
        spark, source, folders["sink"], folders["state"], max_files_per_trigger=1)
    first.awaitTermination()
    _publish(staged[2:], folders["source"])
    for _ in range(2):
        again = readings_stream.start_readings_ingest(
            spark, source, folders["sink"], folders["state"], max_files_per_trigger=1)
        again.awaitTermination()
    behavior, _, _ = load_tables(spark, odd_dir)
    got = readings_stream.read_readings_table(spark, folders["sink"])
    assert _rows(got) == _rows(train_readings(behavior))


@pytest.mark.parametrize("method, locate", [("cooccurrence", locators.locate_cooccurrence),
                                            ("likelihood", locators.locate_likelihood)])
def test_locate_stream_pools_lines_across_batches(spark, odd_dir, folders, method, locate):
    behavior, queries, _ = load_tables(spark, odd_dir)
    staged = _split(table_path(odd_dir, QUERIES_TABLE), folders["staging"], 4)
    source = os.path.join(folders["source"], "*.parquet")
    profile = os.path.join(folders["state"], "profile")
    checkpoint = os.path.join(folders["state"], "checkpoint")
    _publish(staged[:1], folders["source"])
    first = locate_stream.start_locate_stream(
        spark, behavior, source, folders["sink"], checkpoint, profile, method,
        max_files_per_trigger=1)
    first.awaitTermination()
    _publish(staged[1:], folders["source"])
    for _ in range(2):
        again = locate_stream.start_locate_stream(
            spark, behavior, source, folders["sink"], checkpoint, profile, method,
            max_files_per_trigger=1)
        again.awaitTermination()
    batches = {r[0] for r in spark.read.parquet(folders["sink"]).select("batch_id").distinct()
               .collect()}
    assert len(batches) == 4
    got = locate_stream.read_answers(spark, folders["sink"])
    assert _rows(got) == _rows(locate(behavior, queries))


def _merges(sink: str) -> list[str]:
    folder = os.path.join(sink, locate_stream.MERGED_FOLDER)
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def test_merged_answers_stay_current_while_the_stream_goes_on(spark, odd_dir, folders):
    behavior, queries, _ = load_tables(spark, odd_dir)
    staged = _split(table_path(odd_dir, QUERIES_TABLE), folders["staging"], 5)
    sink = folders["sink"]

    def run(paths, **options):
        _publish(paths, folders["source"])
        locate_stream.start_locate_stream(
            spark, behavior, os.path.join(folders["source"], "*.parquet"), sink,
            os.path.join(folders["state"], "checkpoint"), os.path.join(folders["state"], "profile"),
            max_files_per_trigger=1, **options).awaitTermination()

    run(staged[:2])
    before = _rows(locate_stream.read_answers(spark, sink))
    assert locate_stream.compact_answers(spark, sink)
    assert _rows(locate_stream.read_answers(spark, sink)) == before
    assert not locate_stream.compact_answers(spark, sink) and len(_merges(sink)) == 1

    # A merge that broke off: rows are there, the marker that ends a write isn't.
    broken = os.path.join(sink, locate_stream.MERGED_FOLDER, "99-broken")
    spark.createDataFrame([(1, "s_none", 5, 99)], "row_id long, shop_id string, score long, batch_id int"
                          ).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert _rows(locate_stream.read_answers(spark, sink)) == before

    run(staged[2:], compact_every=4)
    assert [name.split("-")[0] for name in _merges(sink)] == ["1", "3", "99"]
    expected = _rows(locators.locate_cooccurrence(behavior, queries))
    assert _rows(locate_stream.read_answers(spark, sink)) == expected
    assert locate_stream.compact_answers(spark, sink)
    current = locate_stream.read_answers(spark, sink)
    assert _rows(current) == expected
    # Only the newest merge is read: one stored row for each row_id.
    assert {os.path.basename(os.path.dirname(f)).split("-")[0] for f in current.inputFiles()} == {"4"}


def test_reading_answers_before_the_first_batch_fails_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError):
        locate_stream.read_answers(spark, scratch)
