"""Per-shop Wi-Fi profiles built from the labelled readings.

All are ``groupBy`` aggregates over the long readings table, so Spark combines map-side
before the shuffle: a hot shop's millions of readings collapse to one row per access point
before they leave the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfinder.operators.numbering import number_in_order


def count_profile(train: DataFrame) -> DataFrame:
    """``(shop_id, bssid, n)``: readings of each AP in each shop, repeats counted."""
    return train.groupBy("shop_id", "bssid").agg(F.count(F.lit(1)).alias("n"))


def shop_totals(profile: DataFrame) -> DataFrame:
    """``(shop_id, total, width)``: all readings N(s) and distinct APs |W(s)| of each shop."""
    return profile.groupBy("shop_id").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("width"))


def shop_profiles(train: DataFrame) -> DataFrame:
    """``(shop_id, bssid, n, share, mean_rssi, connected)`` per shop and AP."""
    prof = train.groupBy("shop_id", "bssid").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rssi").alias("mean_rssi"),
        F.bool_or("connected").alias("connected"),
    )
    # Totals are joined back, so that no task holds a whole shop's profile.
    totals = train.groupBy("shop_id").agg(F.count(F.lit(1)).alias("_total"))
    return prof.join(totals, "shop_id").select(
        "shop_id", "bssid", "n", (F.col("n") / F.col("_total")).alias("share"), "mean_rssi",
        "connected")


def signal_profile(train: DataFrame) -> DataFrame:
    """``(shop_id, bssid, mean_rssi)`` over readings with a signal."""
    return (train.where(F.col("rssi").isNotNull())
            .groupBy("shop_id", "bssid").agg(F.avg("rssi").alias("mean_rssi")))


def weakest_first(profile: DataFrame) -> DataFrame:
    """Adds ``rank``: the AP's place in its shop by mean signal, weakest first."""
    return number_in_order(profile, "shop_id", [F.col("mean_rssi"), F.col("bssid")], "rank")


def strongest_first(profile: DataFrame) -> DataFrame:
    """Adds ``rank_desc``: the AP's place in its shop by mean signal, strongest first."""
    return number_in_order(profile, "shop_id", [F.col("mean_rssi").desc(), F.col("bssid")], "rank_desc")


def shop_ap_ranks(train: DataFrame) -> DataFrame:
    """``(shop_id, bssid, mean_rssi, rank, rank_desc)``: weakest-first and strongest-first ranks."""
    return strongest_first(weakest_first(signal_profile(train)))


def profiled_shops(train: DataFrame, with_signal: bool = False) -> DataFrame:
    """Distinct shops with at least one reading (with a non-null signal if asked)."""
    df = train.where(F.col("rssi").isNotNull()) if with_signal else train
    return df.select("shop_id").distinct()
