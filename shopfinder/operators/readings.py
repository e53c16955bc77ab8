"""The long readings table: one row per Wi-Fi reading of every scan, repeats kept.

``(source, id, shop_id, pos, bssid, rssi, connected)`` - ``source`` is ``train`` for labelled
scans (``id`` = ``scan_id``) and ``query`` for query scans (``id`` = ``row_id``, no shop).
It is a narrow ``Generate`` over each scan, so it pipelines with the scan and with whatever
aggregate follows; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfinder.functions.wifi import parse_readings
from shopfinder.schemas import QUERY, READING_COLUMNS, TRAIN


def _explode(df: DataFrame, source: str, id_col: str, shop: F.Column) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("id"),
        shop.alias("shop_id"),
        F.inline(parse_readings(F.col("wifi_infos"))),
    ).select(*READING_COLUMNS)


def train_readings(behavior: DataFrame) -> DataFrame:
    """Readings of labelled scans."""
    return _explode(behavior, TRAIN, "scan_id", F.col("shop_id"))


def query_readings(queries: DataFrame) -> DataFrame:
    """Readings of query scans; ``shop_id`` is null."""
    return _explode(queries, QUERY, "row_id", F.lit(None).cast("string"))


def explode_readings(behavior: DataFrame, queries: DataFrame) -> DataFrame:
    """Readings of both scan tables in one long table."""
    return train_readings(behavior).unionByName(query_readings(queries))


def connected_only(readings: DataFrame) -> DataFrame:
    """Readings flagged exactly ``true``; other spellings and missing flags are not connected."""
    return readings.where(F.col("connected"))
