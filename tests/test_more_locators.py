"""Rank, connected-network and neighbour locators against brute-force DuckDB searches."""

from __future__ import annotations

import pytest

from shopfinder.plans import locators
from shopfinder.sources.scans import load_tables
from shopfinder.sqlcheck import statement
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request, spark, odd_dir, small_dir):
    folder = odd_dir if request.param == "odd" else small_dir
    return folder, load_tables(spark, folder)


@pytest.fixture(scope="module")
def small_tables(spark, small_dir):
    return small_dir, load_tables(spark, small_dir)


def test_rank_literal(tables):
    folder, (b, q, _) = tables
    assert_same(locators.locate_rank(b, q), folder, statement("plans/locate_rank.sql"))


def test_connected_literal(tables):
    folder, (b, q, _) = tables
    assert_same(locators.locate_connected(b, q), folder, statement("plans/locate_connected.sql"))


def test_set_knn(small_tables):
    folder, (b, q, _) = small_tables
    assert_same(locators.locate_set_knn(b, q), folder, statement("plans/locate_set_knn.sql"))


def test_point_knn(tables):
    folder, (b, q, _) = tables
    assert_same(locators.locate_point_knn(b, q), folder, statement("plans/locate_point_knn.sql"))


def test_weighted_point_knn(tables):
    folder, (b, q, _) = tables
    assert_same(locators.locate_weighted_point_knn(b, q), folder,
                statement("plans/locate_weighted_point_knn.sql"))


def test_bad_k(small_tables):
    _, (b, q, _) = small_tables
    with pytest.raises(ValueError):
        locators.locate_set_knn(b, q, 0)
