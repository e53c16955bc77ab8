"""Connected components of a graph given as links, by alternating star contractions.

Each round points every node at the smallest node next to it, first among its larger and then
among its smaller neighbours.  Links become stars around their component's smallest node after
a number of rounds that grows with the logarithm of the largest component.  A node's neighbours
are only ever reduced to their minimum, so a node with very many links needs no large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfinder.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction of links ``(a, b)`` with ``a > b``."""
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), "least")
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), "least").unionByName(least)
    return moved.where("a != least").select("a", F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its smallest node.

    ``links`` has two long columns ``a`` and ``b``.  Repeats, both directions and links of a
    node to itself are allowed; links with a null end are ignored.
    """
    now = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        new = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state or not new[0]:
            break
        state = new
        now = stored(_star(_star(now, larger=True), larger=False), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
