"""Jobs that repair raw scans: damaged or repeated lines set apart, missing malls filled in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.operators.readings import query_readings, train_readings
from shopfinder.plans.reports import input_checks
from shopfinder.sources import scans as io

# Rules whose breach puts a row in quarantine, in the order in which they are listed.
DAMAGES = ["bad_time", "bad_token", "flag_case", "null_coordinates", "null_wifi", "padded_bssid"]


def clean_scans_job(spark: SparkSession, behavior_path: str, queries_path: str, output: str,
                    fmt: str | None = None, header: bool = True) -> DataFrame:
    """Parts the distinct rows of both scan tables into clean and damaged ones.

    Writes ``<output>/<train|query>/clean`` with the columns as they are, and ``quarantine``
    beside it with each row's ``problems``.  Returns ``(source, id, problems)`` of all rows.
    """
    checks = input_checks()
    broken = F.filter(F.array(*[F.when(checks[name], F.lit(name)) for name in DAMAGES]),
                      lambda name: name.isNotNull())
    results = []
    for source, key, rows in (("train", "scan_id", io.read_behavior(spark, behavior_path, fmt, header)),
                              ("query", "row_id", io.read_queries(spark, queries_path, fmt, header))):
        checked_path = os.path.join(output, source, "checked")
        rows.distinct().withColumn("problems", broken).write.mode("overwrite").parquet(checked_path)
        checked = spark.read.parquet(checked_path)
        clean = F.size("problems") == 0
        checked.where(clean).drop("problems").write.mode("overwrite").parquet(
            os.path.join(output, source, "clean"))
        checked.where(~clean).write.mode("overwrite").parquet(
            os.path.join(output, source, "quarantine"))
        results.append(checked.select(F.lit(source).alias("source"), F.col(key).alias("id"), "problems"))
    return results[0].unionByName(results[1])


def find_malls(behavior: DataFrame, queries: DataFrame, shops: DataFrame) -> DataFrame:
    """``(kind, id, mall_id, n_shared)`` for unlisted shops and for row_ids without a mall.

    The mall that shares most access points wins, ties to the smallest; none shared gives null.
    """
    listed = shops.where(F.col("mall_id").isNotNull()).select("shop_id", "mall_id")
    train = train_readings(behavior).select("shop_id", "bssid").distinct()
    mall_aps = train.join(listed, "shop_id").select("mall_id", "bssid").distinct()
    lost_shops = behavior.select("shop_id").distinct().join(shops, "shop_id", "left_anti")
    lost_rows = queries.groupBy("row_id").agg(F.max("mall_id").alias("m")).where("m IS NULL")
    subjects = lost_shops.select(F.lit("shop").alias("kind"), F.col("shop_id").alias("id")).unionByName(
        lost_rows.select(F.lit("query").alias("kind"), F.col("row_id").cast("string").alias("id")))
    heard = train.select(F.lit("shop").alias("kind"), F.col("shop_id").alias("id"), "bssid").unionByName(
        query_readings(queries).select(F.lit("query").alias("kind"), F.col("id").cast("string").alias("id"),
                                       "bssid").distinct())
    shared = (heard.join(subjects, ["kind", "id"], "left_semi").join(mall_aps, "bssid")
              .groupBy("kind", "id", "mall_id").agg(F.count(F.lit(1)).alias("n")))
    best = shared.groupBy("kind", "id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "mall_id")).alias("b"))
    return subjects.join(best, ["kind", "id"], "left").select(
        "kind", "id", F.col("b.mall_id").alias("mall_id"),
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("n_shared"))


def fill_malls_job(spark: SparkSession, behavior_path: str, queries_path: str, shops_path: str,
                   output: str, fmt: str | None = None, header: bool = True) -> DataFrame:
    """Finds missing malls and writes ``shops`` (listed and found) and ``queries`` with them."""
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    shops = io.read_shops(spark, shops_path)
    found_path = os.path.join(output, "found")
    find_malls(behavior, queries, shops).write.mode("overwrite").parquet(found_path)
    found = spark.read.parquet(found_path)
    shops.select("shop_id", "mall_id").unionByName(
        found.where("kind = 'shop'").select(F.col("id").alias("shop_id"), "mall_id")).write.mode(
        "overwrite").parquet(os.path.join(output, "shops"))
    malls = found.where("kind = 'query'").select(F.col("id").cast("long").alias("row_id"),
                                                 F.col("mall_id").alias("_found"))
    (queries.join(malls, "row_id", "left").withColumn("mall_id", F.coalesce("mall_id", "_found"))
     .select(*queries.columns).write.mode("overwrite").parquet(os.path.join(output, "queries")))
    return found
