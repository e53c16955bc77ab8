"""Declared schemas of the three raw tables and of the parsed readings."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType,
)

BEHAVIOR = StructType([
    StructField("scan_id", LongType()),
    StructField("user_id", StringType()),
    StructField("shop_id", StringType()),
    StructField("time_stamp", StringType()),
    StructField("longitude", DoubleType()),
    StructField("latitude", DoubleType()),
    StructField("wifi_infos", StringType()),
])

QUERIES = StructType([
    StructField("row_id", LongType()),
    StructField("user_id", StringType()),
    StructField("mall_id", StringType()),
    StructField("time_stamp", StringType()),
    StructField("longitude", DoubleType()),
    StructField("latitude", DoubleType()),
    StructField("wifi_infos", StringType()),
])

SHOPS = StructType([
    StructField("shop_id", StringType()),
    StructField("category_id", StringType()),
    StructField("longitude", DoubleType()),
    StructField("latitude", DoubleType()),
    StructField("price", IntegerType()),
    StructField("mall_id", StringType()),
])

READING = StructType([
    StructField("pos", IntegerType()),
    StructField("bssid", StringType()),
    StructField("rssi", DoubleType()),
    StructField("connected", BooleanType()),
])

READINGS = ArrayType(READING)

# Column order of the long readings table shared by every locator and feature builder.
READING_COLUMNS = ["source", "id", "shop_id", "pos", "bssid", "rssi", "connected"]

# Source labels of the long readings table.
TRAIN = "train"
QUERY = "query"
