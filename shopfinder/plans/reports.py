"""Data-set reports: sizes, daily counts, input-rule violations, AP census.

Each report is one or two aggregations over the raw tables with map-side combine; no
report collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfinder.functions.timefmt import STAMP_PATTERN, parse_stamp, stamp_date
from shopfinder.functions.wifi import RSSI_PATTERN, parse_readings
from shopfinder.operators.malls import attach_mall
from shopfinder.operators.readings import explode_readings, query_readings, train_readings


def all_aps(behavior: DataFrame, queries: DataFrame) -> DataFrame:
    """``(bssid, in_train, in_query)`` for every AP of either scan table."""
    return explode_readings(behavior, queries).groupBy("bssid").agg(
        F.bool_or(F.col("source") == "train").alias("in_train"),
        F.bool_or(F.col("source") == "query").alias("in_query"))


def _metric(name: str, value: Column, df: DataFrame) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(
        F.lit(name).alias("metric"), F.lit(None).cast("string").alias("mall_id"), "value")


def dataset_counts(behavior: DataFrame, queries: DataFrame, shops: DataFrame) -> DataFrame:
    """``(metric, mall_id, value)``: row, AP, shop and mall counts, and rows per mall."""
    train = train_readings(behavior).select("bssid")
    query = query_readings(queries).select("bssid")
    one = F.count(F.lit(1))
    parts = [
        _metric("train_rows", one, behavior),
        _metric("query_rows", one, queries),
        _metric("query_row_ids", F.count_distinct("row_id"), queries),
        _metric("train_aps", F.count_distinct("bssid"), train),
        _metric("query_aps", F.count_distinct("bssid"), query),
        _metric("all_aps", F.count_distinct("bssid"), train.unionByName(query)),
        _metric("shops", F.count_distinct("shop_id"), behavior),
        _metric("malls", F.count_distinct("mall_id"), shops),
    ]
    malls = shops.select("mall_id").where(F.col("mall_id").isNotNull()).distinct()
    train_in = (behavior.join(shops.select("shop_id", "mall_id"), "shop_id")
                .groupBy("mall_id").agg(one.alias("n")))
    query_in = queries.groupBy("mall_id").agg(one.alias("n"))
    for name, counts in (("train_rows_in_mall", train_in), ("query_rows_in_mall", query_in)):
        parts.append(malls.join(counts, "mall_id", "left").select(
            F.lit(name).alias("metric"), "mall_id",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_scan_counts(behavior: DataFrame, queries: DataFrame, shops: DataFrame) -> DataFrame:
    """``(mall_id, day, n_scans, n_queries)`` per mall and stamped calendar day."""
    train = (attach_mall(behavior, shops)
             .select("mall_id", stamp_date(F.col("time_stamp")).alias("day"),
                     F.lit(1).alias("s"), F.lit(0).alias("q")))
    query = queries.select("mall_id", stamp_date(F.col("time_stamp")).alias("day"),
                           F.lit(0).alias("s"), F.lit(1).alias("q"))
    return (train.unionByName(query).groupBy("mall_id", "day")
            .agg(F.sum("s").cast("long").alias("n_scans"),
                 F.sum("q").cast("long").alias("n_queries")))


# Checks of scan_quality_report, in report order.
QUALITY_CHECKS = ["rows", "null_wifi", "trailing_separator", "bad_token", "flag_case",
                  "padded_bssid", "repeated_ap", "bad_time", "null_coordinates", "repeat_row",
                  "repeat_key"]


def input_checks() -> dict[str, Column]:
    """Per input rule, whether a scan row breaks it; null counts as no."""
    wifi = F.col("wifi_infos")
    pieces = F.filter(F.split(wifi, ";"), lambda p: p != F.lit(""))
    fields = F.transform(pieces, lambda p: F.split(p, r"\|"))
    firsts = F.transform(fields, lambda f: F.get(f, 0))
    return {
        "null_wifi": wifi.isNull() | (wifi == ""),
        "trailing_separator": wifi.endswith(";"),
        "bad_token": F.exists(fields, lambda f: (F.size(f) != 3) | ~F.coalesce(
            F.regexp_like(F.get(f, 1), F.lit(RSSI_PATTERN)), F.lit(False))),
        "flag_case": F.exists(fields, lambda f: (F.size(f) == 3)
                              & ~F.get(f, 2).isin("true", "false")),
        "padded_bssid": F.exists(firsts, lambda b: F.regexp_like(b, F.lit(r"^\s|\s$"))),
        "repeated_ap": F.size(firsts) != F.size(F.array_distinct(firsts)),
        "bad_time": F.col("time_stamp").isNull()
        | ~F.coalesce(F.regexp_like(F.col("time_stamp"), F.lit(STAMP_PATTERN)), F.lit(False))
        | parse_stamp(F.col("time_stamp")).isNull(),
        "null_coordinates": F.col("longitude").isNull() | F.col("latitude").isNull(),
    }


def _quality(df: DataFrame, table: str, key: str) -> DataFrame:
    checks = input_checks()
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(F.coalesce(c, F.lit(False)).cast("int")).cast("long").alias(name)
             for name, c in checks.items()]
    aggs += [F.count_distinct(F.struct(*df.columns)).alias("_distinct_rows"),
             F.count_distinct(F.col(key)).alias("_distinct_keys")]
    totals = df.agg(*aggs)
    totals = (totals.withColumn("repeat_row", F.col("rows") - F.col("_distinct_rows"))
              .withColumn("repeat_key", F.col("rows") - F.col("_distinct_keys")))
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"),
                                           F.coalesce(F.col(c), F.lit(0)).cast("long")
                                           .alias("n_rows")) for c in QUALITY_CHECKS]))
    return totals.select(stacked.alias("c")).select(
        F.lit(table).alias("table_name"), "c.check", "c.n_rows")


def scan_quality_report(behavior: DataFrame, queries: DataFrame) -> DataFrame:
    """``(table_name, check, n_rows)``: rows of each scan table breaking each input rule."""
    return _quality(behavior, "user_shop_behavior", "scan_id").unionByName(
        _quality(queries, "evaluation_public", "row_id"))


def approx_distinct_aps_by_mall(behavior: DataFrame, shops: DataFrame,
                                rsd: float = 0.01) -> DataFrame:
    """``(mall_id, n_aps_approx, n_scans)``: HyperLogLog++ estimate of APs heard per mall.

    ``rsd`` is the relative standard deviation of the estimate (1% keeps every mall well
    inside a 5% error).
    """
    located = behavior.join(shops.select("shop_id", "mall_id"), "shop_id")
    aps = (located.select("mall_id", F.inline(parse_readings(F.col("wifi_infos"))))
           .groupBy("mall_id").agg(F.approx_count_distinct("bssid", rsd).cast("double")
                                   .alias("n_aps_approx")))
    scans = located.groupBy("mall_id").agg(F.count(F.lit(1)).alias("n_scans"))
    return aps.join(scans, "mall_id").select("mall_id", "n_aps_approx", "n_scans")
