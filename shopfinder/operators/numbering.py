"""Row numbers within groups, for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfinder.session import checkpoint_root


def number_in_order(table: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: each row's place in its group from 1, by ``order``, which must leave no ties.

    Rows are dealt by range of group and order, so a large group is spread over many tasks.  Each
    task's rows of a group are counted, and the counts of the tasks before it move its rows up.
    """
    checkpoint_root(table.sparkSession)
    keys = [F.col(group), *order]
    frozen = table.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()
    placed = frozen.withColumns({"_part": F.spark_partition_id(),
                                 "_at": F.monotonically_increasing_id()})
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
             .select(group, "_part",
                     (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (placed.join(shift, [group, "_part"])
            .select(*table.columns, (F.col("_at") + F.col("_shift")).cast("long").alias(name)))
