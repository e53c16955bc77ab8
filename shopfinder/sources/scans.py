"""Typed readers of the three raw tables.

Scan tables are read with a declared schema, never inferred, from Parquet or from CSV with
or without a header line.  A field that does not fit its type becomes null instead of
failing the read (CSV ``PERMISSIVE`` mode).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopfinder import schemas
from shopfinder.functions.timefmt import parse_stamp
from shopfinder.functions.wifi import parse_readings

BEHAVIOR_TABLE = "user_shop_behavior"
QUERIES_TABLE = "evaluation_public"
SHOPS_TABLE = "shop_info"


def _read(spark: SparkSession, path: str, schema, fmt: str, header: bool) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", str(header).lower())
                .option("mode", "PERMISSIVE")
                .option("emptyValue", "")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}")


def guess_format(path: str) -> str:
    """``parquet`` for ``*.parquet`` paths, else ``csv``."""
    return "parquet" if path.rstrip("/").endswith(".parquet") else "csv"


def read_behavior(spark: SparkSession, path: str, fmt: str | None = None,
                  header: bool = True) -> DataFrame:
    """Labelled scans ``(scan_id, user_id, shop_id, time_stamp, longitude, latitude, wifi_infos)``."""
    return _read(spark, path, schemas.BEHAVIOR, fmt or guess_format(path), header)


def read_queries(spark: SparkSession, path: str, fmt: str | None = None,
                 header: bool = True) -> DataFrame:
    """Query scans ``(row_id, user_id, mall_id, time_stamp, longitude, latitude, wifi_infos)``."""
    return _read(spark, path, schemas.QUERIES, fmt or guess_format(path), header)


def read_shops(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Shop dimension reduced to ``(shop_id, mall_id)``, columns chosen by name.

    CSV needs a header line; its columns may come in any order.
    """
    fmt = fmt or guess_format(path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        header_names = spark.read.option("header", "true").csv(path).columns
        declared = {f.name: f for f in schemas.SHOPS.fields}
        schema = StructType([declared.get(n, StructField(n, StringType())) for n in header_names])
        df = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return df.select(F.col("shop_id").cast("string"), F.col("mall_id").cast("string"))


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_by_mall(spark: SparkSession, path: str) -> DataFrame:
    """A table written partitioned by ``mall_id``, whose ids stay text even if they are digits only."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([
        StructField(f.name, StringType()) if f.name == "mall_id" else f for f in found])).parquet(path)


def read_mall(spark: SparkSession, path: str, mall: str) -> DataFrame:
    """Rows of one mall from a table written partitioned by ``mall_id``.

    The filter is on the partition column, so only that mall's folder is listed and read.
    """
    return read_by_mall(spark, path).where(F.col("mall_id") == F.lit(mall))


def table_files(data_dir: str, name: str) -> str:
    """Glob of a named table's Parquet files in a data folder, as a stream source needs.

    A file stream lists a folder or a glob, never a single file; the glob also matches
    later files of the same table, such as ``user_shop_behavior-2.parquet``.
    """
    return os.path.join(data_dir, f"{name}*.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(behavior, queries, shops)`` from a folder holding the three Parquet tables."""
    return (read_behavior(spark, table_path(data_dir, BEHAVIOR_TABLE), "parquet"),
            read_queries(spark, table_path(data_dir, QUERIES_TABLE), "parquet"),
            read_shops(spark, table_path(data_dir, SHOPS_TABLE), "parquet"))


def with_parsed(df: DataFrame) -> DataFrame:
    """Adds ``ts`` (parsed stamp) and ``readings`` (parsed Wi-Fi list) to a scan table."""
    return df.withColumn("ts", parse_stamp(F.col("time_stamp"))).withColumn(
        "readings", parse_readings(F.col("wifi_infos")))


def ingest(spark: SparkSession, path: str, kind: str, output: str | None = None,
           fmt: str | None = None, header: bool = True) -> DataFrame:
    """Typed scan table with ``ts`` and ``readings``; written as Parquet when ``output`` is set."""
    reader = read_behavior if kind == "behavior" else read_queries
    df = with_parsed(reader(spark, path, fmt, header))
    cols = [c for c in df.columns if c not in ("ts", "readings")]
    ordered = cols[:4] + ["ts"] + cols[4:] + ["readings"]
    df = df.select(*ordered)
    if output:
        df.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return df
