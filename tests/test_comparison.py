"""Locators side by side, and the choice of one per mall.  The scans and malls are made up."""

from __future__ import annotations

import os

from shopfinder.plans import jobs
from shopfinder.schemas import BEHAVIOR, QUERIES
from shopfinder.sources import scans as io


def test_mall_ids_of_digits_stay_text(spark, scratch):
    stamp = "2017-08-01 10:00"
    scans = [(1, "u", "s1", stamp, 1.0, 2.0, "b1|-50|true;b2|-71\n|false"), (2, "u", "s2", stamp, 1.0, 2.0, "b1|-60|false")]
    asked = [(9, "u", "007", stamp + "\n", 1.0, 2.0, "b1|-40|false;b2|-70|false")]
    paths = [os.path.join(scratch, f"{name}.parquet") for name in ("scans", "asked", "shops")]
    for path, rows, schema in zip(paths, (scans, asked, [("s1", "007"), ("s2", "7")]),
                                  (BEHAVIOR, QUERIES, "shop_id string, mall_id string")):
        spark.createDataFrame(rows, schema).write.parquet(path)
    rows = jobs.mall_signal_matrix_job(spark, *paths, os.path.join(scratch, "out")).collect()
    found = {(r["kind"], r["id"]): (r["mall_id"], r["signals"]) for r in rows}
    # A signal with a line feed behind it is no number.
    assert found == {("train", 1): ("007", [-50.0, -100.0]), ("train", 2): ("7", []), ("query", 9): ("007", [-40.0, -70.0])}
    jobs.split_by_mall_job(spark, *paths, os.path.join(scratch, "split"))
    own = io.read_mall(spark, os.path.join(scratch, "split", "behavior_by_mall"), "007").collect()
    assert [(r["scan_id"], r["mall_id"]) for r in own] == [(1, "007")]
    typed = io.with_parsed(io.read_queries(spark, paths[1])).first()
    assert typed["ts"] is None and typed["readings"][1]["rssi"] == -70
