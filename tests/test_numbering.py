"""Places within a group stay right when the group is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopfinder.operators.numbering import number_in_order


def test_large_group_is_numbered_across_tasks(spark):
    rows = [("big", (i * 7919) % 500, f"b{i}") for i in range(3000)] + [("small", 5, "x"), ("small", 1, "y")]
    table = spark.createDataFrame(rows, "shop string, level int, name string")
    found = number_in_order(table, "shop", [F.col("level").desc(), F.col("name")], "place").collect()
    wanted = {}
    for shop in ("big", "small"):
        own = sorted((-level, name) for s, level, name in rows if s == shop)
        wanted |= {(shop, name): place for place, (_, name) in enumerate(own, 1)}
    assert {(r["shop"], r["name"]): r["place"] for r in found} == wanted


def test_empty_table(spark):
    none = spark.createDataFrame([], "shop string, level int")
    assert number_in_order(none, "shop", [F.col("level")], "place").collect() == []
