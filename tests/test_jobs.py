"""Jobs over paths: their written files, and CSV inputs with and without a header line."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopfinder.plans import jobs, locators
from shopfinder.sources.scans import (
    BEHAVIOR_TABLE, QUERIES_TABLE, SHOPS_TABLE, load_tables, table_path,
)


def _paths(folder):
    return [table_path(folder, t) for t in (BEHAVIOR_TABLE, QUERIES_TABLE, SHOPS_TABLE)]


def _lines(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def plan_text(df) -> str:
    """The formatted physical plan of ``df`` as text."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("header", [True, False])
def test_locate_job_reads_csv_like_parquet(spark, small_dir, scratch, header):
    b_path, q_path, _ = _paths(small_dir)
    csv = []
    for src in (b_path, q_path):
        dest = os.path.join(scratch, os.path.basename(src).replace(".parquet", ".csv"))
        pq.read_table(src).to_pandas().to_csv(dest, index=False, header=header)
        csv.append(dest)
    got = jobs.locate_job(spark, csv[0], csv[1], os.path.join(scratch, "out"), "cooccurrence",
                          fmt="csv", header=header)
    b, q, _ = load_tables(spark, small_dir)
    assert _rows(got) == _rows(locators.locate_cooccurrence(b, q))
    lines = _lines(spark, os.path.join(scratch, "out", "predictions"))
    assert len(lines) == got.count()
    assert all(line.count(",") == 1 for line in lines)


def test_prediction_files(spark, odd_dir, scratch):
    b_path, q_path, _ = _paths(odd_dir)
    out = os.path.join(scratch, "connected")
    answers = jobs.locate_job(spark, b_path, q_path, out, "connected", unknown="unknown")
    text = spark.read.text(os.path.join(out, "predictions"))
    ordered = [r["value"] for r in text.collect()]
    keys = [line.split(",")[0] for line in ordered]
    assert keys == sorted(keys)
    unknown = answers.where("shop_id IS NULL").count()
    assert unknown > 0
    assert sum(line.endswith(",unknown") for line in ordered) == unknown
    out = os.path.join(scratch, "point")
    jobs.locate_job(spark, b_path, q_path, out, "point_knn")
    first = spark.read.text(os.path.join(out, "predictions")).first()["value"]
    assert first == "row_id,shop_id"


def test_split_and_signal_tables(spark, odd_dir, scratch):
    b_path, q_path, s_path = _paths(odd_dir)
    out = os.path.join(scratch, "split")
    enriched = jobs.split_by_mall_job(spark, b_path, q_path, s_path, out)
    by_mall = spark.read.parquet(os.path.join(out, "behavior_by_mall"))
    listed = enriched.where("mall_id IS NOT NULL")
    assert _rows(by_mall.select(*enriched.columns)) == _rows(listed)
    assert listed.count() < enriched.count()
    queries_by_mall = spark.read.parquet(os.path.join(out, "queries_by_mall"))
    assert queries_by_mall.where("mall_id IS NULL").count() == 0
    assert spark.read.parquet(os.path.join(out, "malls")).count() > 0
    out = os.path.join(scratch, "signals")
    vectors = jobs.mall_signal_matrix_job(spark, b_path, q_path, s_path, out)
    vocab = spark.read.parquet(os.path.join(out, "vocabulary"))
    mall = sorted(r["mall_id"] for r in vocab.select("mall_id").distinct().collect())[0]
    width = vocab.where(vocab.mall_id == mall).count()
    wide = spark.read.parquet(os.path.join(out, "wide", "train", f"mall_id={mall}"))
    assert wide.columns == ["day", "shop_id", "longitude", "latitude"] + [
        f"wifi_{i}" for i in range(width)]
    assert wide.count() == vectors.where((vectors.mall_id == mall)
                                         & (vectors.kind == "train")).count()
    queries = spark.read.parquet(os.path.join(out, "wide", "query", f"mall_id={mall}"))
    assert queries.columns[:3] == ["row_id", "longitude", "latitude"]


def test_encode_reduce_classify(spark, small_dir, scratch, capsys):
    b_path, q_path, _ = _paths(small_dir)
    out = os.path.join(scratch, "encoded")
    encoded = jobs.sparse_encode_job(spark, b_path, q_path, out)
    n = spark.read.parquet(os.path.join(out, "ap_dictionary")).count()
    train_lines = _lines(spark, os.path.join(out, "train"))
    assert len(train_lines) == encoded.where("kind = 'train'").count()
    loaded = spark.read.format("libsvm").option("numFeatures", str(n)).load(os.path.join(out, "train"))
    assert loaded.count() == len(train_lines)
    projected = jobs.svd_reduce_job(spark, os.path.join(out, "train"), 4,
                                    os.path.join(scratch, "svd"), features=n)
    assert projected.count() == len(train_lines)
    assert all(len(r["features"]) == 4 for r in projected.collect())
    written = _lines(spark, os.path.join(scratch, "svd", "vectors"))
    assert len(written) == len(train_lines) and not any("#" in line for line in written)
    error, tree_text = jobs.tree_holdout_job(spark, os.path.join(out, "train"), 5, 32, "gini")
    row = error.first()
    assert 0 <= row["error"] <= 1 and row["n_test"] > 0
    printed = capsys.readouterr().out
    assert "test error" in printed and "If (feature" in tree_text
