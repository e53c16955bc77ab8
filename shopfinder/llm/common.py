"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfinder.session import work_path

#: Bits of the fixed-size filter that screens rows before an exact join (2 MB of bits).
FILTER_BITS = 1 << 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    The copy outlives lost executors and is computed once however often it is used.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(table: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Numbers the rows of every key from 0, without gaps, in column ``name``.

    ``table`` must be read straight from files (see :func:`stored`), so that each scan of it
    is split alike.  Rows are numbered within one key of one split and moved up by the counts
    of the splits before it, so a key that holds most rows is still shared out over tasks.
    """
    placed = (table.withColumn("_split", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy(*keys).orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (placed.groupBy(*keys, "_split").agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, "_split",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    own = Window.partitionBy(*keys, "_split").orderBy("_row")
    return (placed.withColumn("_own", F.row_number().over(own) - 1)
            .join(before, [*keys, "_split"])
            .withColumn(name, (F.col("_before") + F.col("_own")).cast("long"))
            .drop("_split", "_row", "_before", "_own"))


def slot_of(hashed: Column, bits: int = FILTER_BITS) -> Column:
    """The filter bit of a 64-bit hash."""
    return F.pmod(hashed, F.lit(bits)).cast("long")


def filter_words(slots: DataFrame, slot: str, bits: int = FILTER_BITS) -> list[int]:
    """A bitmap of the given slots as ``bits / 64`` signed longs.

    Bits are combined on the executors: the driver gets at most ``bits / 64`` rows, whatever
    the number of slots.
    """
    rows = (slots.groupBy(F.shiftright(F.col(slot), 6).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{slot}` & 63 as int))")).alias("bits"))
            .collect())
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["bits"]
    return words


def spare_name(table: DataFrame, wished: str) -> str:
    """``wished``, lengthened until no column of ``table`` has that name in any case."""
    taken = {name.lower() for name in table.columns}
    while wished.lower() in taken:
        wished += "_"
    return wished


def with_row_ids(table: DataFrame, name: str = "_row") -> DataFrame:
    """Adds a number that tells rows apart, even repeated ones.

    ``table`` must be read straight from files: each scan of it then numbers the rows alike.
    """
    return table.withColumn(name, F.monotonically_increasing_id())
