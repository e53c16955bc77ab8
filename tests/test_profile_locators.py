"""Profile locators against brute-force DuckDB searches over every (query, shop) pair."""

from __future__ import annotations

import re

import pytest

from shopfinder.plans import locators
from shopfinder.sources.scans import load_tables
from shopfinder.sqlcheck import statement
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request, spark, odd_dir, small_dir):
    folder = odd_dir if request.param == "odd" else small_dir
    return folder, load_tables(spark, folder)


def test_cooccurrence(tables):
    folder, (b, q, _) = tables
    assert_same(locators.locate_cooccurrence(b, q), folder,
                statement("plans/locate_cooccurrence.sql"))


def test_likelihood(tables):
    folder, (b, q, _) = tables
    assert_same(locators.locate_likelihood(b, q), folder,
                statement("plans/locate_likelihood.sql"))


def test_fractions_of_very_large_shops(spark):
    from pyspark.sql import functions as F

    from shopfinder.functions.ordering import fraction_digits
    big = 40_000_000_000_000_000
    rows = spark.createDataFrame([(1, big), (1, big - 1), (2, 2 * big)], "num long, den long").select(
        F.array(*fraction_digits(F.col("num"), F.col("den"))).alias("d")).collect()
    assert rows[0]["d"] == rows[2]["d"]


# Six shops hear access point x; the profile and the queries are made up for the test.
PROFILE = [(f"s{i}", "x", 5 - i % 3, 10 + i, 2) for i in range(6)] + [("s4", "y", 6, 14, 2)]


def test_shops_of_one_access_point_may_fill_several_lists(spark, monkeypatch):
    monkeypatch.setattr(locators, "LISTED_SHOPS", 2)
    profile = spark.createDataFrame(PROFILE, "shop_id string, bssid string, n long, total long, width long")
    asked = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, "z")], "row_id long, bssid string")
    got = sorted(tuple(r) for r in locators.match_shops(asked, profile).collect())
    assert got == sorted((row, shop, n, total, width) for row, heard in ((1, "xy"), (2, "x"))
                         for shop, ap, n, total, width in PROFILE if ap in heard)
