"""Streaming locators: query scans arrive as files, answers are upserted.

Plan:

* The shop profile (reading counts and totals) is built once from the static labelled scans and written as a
  table, so micro-batches join a stored table instead of re-reading every labelled scan.
* Query lines are reduced to their distinct APs and pooled per ``row_id`` by a streaming
  aggregate (``collect_set`` in ``update`` mode).  Its state lives in the checkpointed state
  store, so a ``row_id`` whose lines arrive in different batches is scored on all of them,
  and an exact repeat line leaves the pooled set unchanged.
* Each micro-batch carries only the ``row_id`` values it touched, with their complete pooled
  set.  ``foreachBatch`` scores just those against the profile with the batch operators and
  writes the answers under ``batch_id=<n>``.  A batch that is run again after a failure
  overwrites its own folder with the same rows, so writes are idempotent.
* The sink is read as an upsert: per ``row_id`` the answer of the highest batch wins.
* Compaction merges the answers of all finished batches into one table, so that reading them stays
  cheap on a long stream.  Readers start from the newest finished merge and add only later batches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder import schemas
from shopfinder.functions.wifi import distinct_bssids
from shopfinder.operators import profiles
from shopfinder.operators.readings import train_readings
from shopfinder.plans.locators import match_shops, pick_likeliest, pick_max
from shopfinder.streaming.readings_stream import scan_stream

BATCH_COLUMN = "batch_id"
# Folder of merged answers inside the sink.  Spark's readers pass over names with this first letter.
MERGED_FOLDER = "_merged"


def write_profile(behavior: DataFrame, path: str) -> DataFrame:
    """Writes ``(shop_id, bssid, n, total, width)`` per shop and AP and returns it read back."""
    counts = profiles.count_profile(train_readings(behavior))
    counts.join(profiles.shop_totals(counts), "shop_id").write.mode("overwrite").parquet(path)
    return behavior.sparkSession.read.parquet(path)


def _most_readings(matched: DataFrame) -> DataFrame:
    return pick_max(matched.groupBy("row_id", "shop_id").agg(F.sum("n").alias("score")), "score")


# How a batch's matched readings become winners, and the type of their score.
SCORES = {"cooccurrence": (_most_readings, "long"), "likelihood": (pick_likeliest, "double")}


def score_pooled(pooled: DataFrame, profile: DataFrame, fallback_shop: str | None,
                 method: str = "cooccurrence") -> DataFrame:
    """``(row_id, shop_id, score)`` for rows ``(row_id, aps)`` of complete pooled AP sets."""
    pick, score_type = SCORES[method]
    asked = pooled.select("row_id", F.size("aps").alias("q_size"), F.explode("aps").alias("bssid"))
    winners = pick(match_shops(asked, profile))
    return (pooled.select("row_id").join(winners, "row_id", "left")
            .select("row_id", F.coalesce(F.col("shop_id"), F.lit(fallback_shop)).alias("shop_id"),
                    F.coalesce(F.col("score"), F.lit(0).cast(score_type)).alias("score")))


def start_locate_stream(spark: SparkSession, behavior: DataFrame, source: str, output: str,
                        checkpoint: str, profile_path: str, method: str = "cooccurrence",
                        fmt: str = "parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True, compact_every: int | None = None):
    """Starts the stream that upserts ``method``'s answers (see ``SCORES``) of arriving query scans.

    With ``compact_every`` the stored answers are merged after every so many batches.  An output
    folder belongs to one checkpoint folder, whose batch numbers order its answers.
    """
    profile = write_profile(behavior, profile_path)
    fallback = profile.agg(F.min("shop_id")).first()[0]
    lines = scan_stream(spark, source, schemas.QUERIES, fmt, max_files_per_trigger)
    pooled = (lines.select("row_id", F.explode_outer(distinct_bssids(F.col("wifi_infos")))
                           .alias("bssid"))
              .groupBy("row_id").agg(F.collect_set("bssid").alias("aps")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice; kept, its stateful aggregate runs once.
        batch.persist()
        try:
            score_pooled(batch, profile, fallback, method).write.mode("overwrite").parquet(
                os.path.join(output, f"{BATCH_COLUMN}={batch_id}"))
        finally:
            batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_answers(spark, output)

    writer = (pooled.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match ``pattern`` and whose write ended, as their marker file shows."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    files = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return [f.getPath().getParent().getName() for f in files or []]


def _stored_answers(spark: SparkSession, output: str) -> tuple[DataFrame | None, DataFrame | None, int]:
    """``(merged, later, last)``: the newest merge, the batches after it, and the last batch of both."""
    merges = {int(name.split("-")[0]): name
              for name in _finished(spark, os.path.join(output, MERGED_FOLDER, "*"))}
    last = max(merges, default=-1)
    merged = spark.read.parquet(os.path.join(output, MERGED_FOLDER, merges[last])) if merges else None
    batches = [int(name.split("=")[1]) for name in _finished(spark, os.path.join(output, f"{BATCH_COLUMN}=*"))]
    new = [n for n in batches if n > last]
    if not new:
        return merged, None, last
    later = spark.read.option("basePath", output).parquet(
        *[os.path.join(output, f"{BATCH_COLUMN}={n}") for n in new])
    return merged, later, max(new)


def _latest(merged: DataFrame | None, later: DataFrame) -> DataFrame:
    """``(row_id, shop_id, score, batch_id)``: the answer of each ``row_id``'s last batch."""
    written = later if merged is None else merged.unionByName(later)
    return written.groupBy("row_id").agg(
        F.max_by(F.struct("shop_id", "score"), F.col(BATCH_COLUMN)).alias("a"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN)).select("row_id", "a.shop_id", "a.score", BATCH_COLUMN)


def compact_answers(spark: SparkSession, output: str) -> bool:
    """Merges all finished batches into one table with one row per ``row_id``; false if none is new.

    Each merge gets a folder of its own, named after the last batch in it, and counts only once its
    marker file is there.  Readers therefore see the answers before or after it, a merge that breaks
    off is passed over and can be repeated, and the stream may go on meanwhile.  Folders that a merge
    replaces are no longer read; they stay, for readers that started earlier.
    """
    merged, later, last = _stored_answers(spark, output)
    if later is None:
        return False
    _latest(merged, later).write.parquet(
        os.path.join(output, MERGED_FOLDER, f"{last}-{uuid.uuid4().hex}"))
    return True


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Current answers ``(row_id, shop_id, score)``: per ``row_id`` the row of the latest finished batch."""
    merged, later, _ = _stored_answers(spark, output)
    if merged is None and later is None:
        raise FileNotFoundError(f"no batch has been answered in {output}")
    current = merged if later is None else _latest(merged, later)
    return current.select("row_id", "shop_id", "score")
