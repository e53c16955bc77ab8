"""Access-point sets of queries, shops and scans, in long and array form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfinder.functions.wifi import distinct_bssids


def query_aps(query: DataFrame) -> DataFrame:
    """``(row_id, bssid, q_size)``: distinct APs of each row_id, its lines pooled.

    One shuffle on ``row_id`` serves both the de-duplication and the set size.
    """
    distinct = (query.select(F.col("id").alias("row_id"), "bssid")
                .repartition("row_id").dropDuplicates(["row_id", "bssid"]))
    return distinct.withColumn("q_size", F.count(F.lit(1)).over(Window.partitionBy("row_id")))


def row_ids(queries: DataFrame) -> DataFrame:
    """Distinct ``row_id`` values of the query table."""
    return queries.select("row_id").distinct()


def query_ap_sets(queries: DataFrame, query: DataFrame) -> DataFrame:
    """``(row_id, aps, n_aps)``: sorted distinct APs per row_id; empty when it has none."""
    sets = (query.select(F.col("id").alias("row_id"), "bssid")
            .groupBy("row_id").agg(F.array_sort(F.collect_set("bssid")).alias("aps")))
    out = row_ids(queries).join(sets, "row_id", "left")
    aps = F.coalesce(F.col("aps"), F.array().cast("array<string>"))
    return out.select("row_id", aps.alias("aps"), F.size(aps).cast("long").alias("n_aps"))


def shop_scan_sets(behavior: DataFrame) -> DataFrame:
    """``(scan_id, shop_id, aps, n_aps)`` per labelled row, computed in the row itself."""
    aps = distinct_bssids(F.col("wifi_infos"))
    return behavior.select("scan_id", "shop_id", aps.alias("aps"),
                           F.size(aps).cast("long").alias("n_aps"))


def connected_pairs(readings: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key, bssid)`` of connected readings."""
    return readings.where(F.col("connected")).select(F.col(key), "bssid").distinct()


def connected_ap_sets(train: DataFrame, query: DataFrame) -> DataFrame:
    """``(side, key, aps, n_aps)``: connected AP sets of shops and of query row_ids."""
    shops = (train.where(F.col("connected")).groupBy("shop_id")
             .agg(F.array_sort(F.collect_set("bssid")).alias("aps"))
             .select(F.lit("shop").alias("side"), F.col("shop_id").alias("key"), "aps"))
    rows = (query.where(F.col("connected")).groupBy("id")
            .agg(F.array_sort(F.collect_set("bssid")).alias("aps"))
            .select(F.lit("query").alias("side"), F.col("id").cast("string").alias("key"), "aps"))
    both = shops.unionByName(rows)
    return both.withColumn("n_aps", F.size("aps").cast("long"))
