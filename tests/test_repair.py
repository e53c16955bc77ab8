"""Cleaning, mall filling and accuracy reports against plain Python over the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from shopfinder.plans import  repair
from shopfinder.sources.scans import BEHAVIOR_TABLE, QUERIES_TABLE, load_tables, table_path


def _aps(wifi):
    return {piece.split("|")[0] for piece in (wifi or "").split(";") if piece.count("|") == 2}


def test_clean_and_quarantined_rows_are_all_distinct_rows(spark, odd_dir, scratch):
    paths = [table_path(odd_dir, t) for t in (BEHAVIOR_TABLE, QUERIES_TABLE)]
    repair.clean_scans_job(spark, *paths, f"{scratch}/first")
    tables = load_tables(spark, odd_dir)
    for source, raw in zip(("train", "query"), tables):
        clean = spark.read.parquet(f"{scratch}/first/{source}/clean")
        damaged = spark.read.parquet(f"{scratch}/first/{source}/quarantine")
        parts = [tuple(r) for r in clean.unionByName(damaged.drop("problems")).collect()]
        assert Counter(parts) == Counter({tuple(r) for r in raw.collect()})
        assert all(r["wifi_infos"] and r["longitude"] is not None for r in clean.collect())
        assert damaged.where("size(problems) = 0").count() == 0 < damaged.count()
    again = repair.clean_scans_job(spark, f"{scratch}/first/train/clean", f"{scratch}/first/query/clean",
                                   f"{scratch}/second", fmt="parquet")
    assert again.where("size(problems) > 0").count() == 0


def test_missing_malls_are_found_by_shared_access_points(spark, odd_dir):
    behavior, queries, shops = load_tables(spark, odd_dir)
    mall_of = {r["shop_id"]: r["mall_id"] for r in shops.collect()}
    heard, of_mall, malls = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in behavior.collect():
        aps = _aps(r["wifi_infos"])
        if r["shop_id"] in mall_of:
            of_mall[mall_of[r["shop_id"]]] |= aps
        else:
            heard["shop", r["shop_id"]] |= aps
    for r in queries.collect():
        heard["query", str(r["row_id"])] |= _aps(r["wifi_infos"])
        malls["query", str(r["row_id"])].add(r["mall_id"])
    expected = set()
    for subject, aps in heard.items():
        if malls[subject] <= {None}:
            n, mall = min((-len(aps & known), mall) for mall, known in of_mall.items())
            expected.add((*subject, mall if n else None, -n))
    got = [tuple(r) for r in repair.find_malls(behavior, queries, shops).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
