"""Streaming ingest: labelled scans arrive as files and their readings are appended once.

The scan files are read with the declared schema (a stream never infers one), each micro-
batch is exploded into readings with the same narrow ``Generate`` as the batch table, and the
rows go to a Parquet file sink.  The sink's own commit log under ``<output>/_spark_metadata``
together with the offsets in the checkpoint make the append exactly once: a batch that was
written but not yet committed is written again under the same batch id and only one copy is
listed, so a restart never adds or loses readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfinder import schemas
from shopfinder.operators.readings import train_readings


def scan_stream(spark: SparkSession, source: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, header: bool = True) -> DataFrame:
    """A stream of scan rows from the files under ``source`` (a folder, file or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.parquet(source)
    if fmt == "csv":
        return reader.option("header", str(header).lower()).option("mode", "PERMISSIVE").csv(source)
    raise ValueError(f"unknown format {fmt!r}")


def start_readings_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                          fmt: str = "parquet", max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Starts the stream that appends the readings of new scan files to ``output``.

    With ``available_now`` the query processes every file present at start, in batches of
    at most ``max_files_per_trigger`` files, and then stops; otherwise it keeps polling.
    """
    scans = scan_stream(spark, source, schemas.BEHAVIOR, fmt, max_files_per_trigger)
    writer = (train_readings(scans).writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_readings_table(spark: SparkSession, output: str) -> DataFrame:
    """The committed readings of the sink (files of unfinished batches are not listed)."""
    return spark.read.parquet(output)
