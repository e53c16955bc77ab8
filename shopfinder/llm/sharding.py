"""Places documents on shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a pseudo-random number from the document's key and the child's
name; the smallest draw, divided by the child's weight, wins.  A child's chance is in proportion
to its weight, and a document's draws for the other children never change.  So when a weight
changes, documents move only into or out of that subtree.  A shard added as a region of its
own takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import number_within, read_table, stored

#: A tree maps a child's name to ``(weight, subtree)``; a leaf has its shard number instead.
Tree = dict[str, tuple[float, "Tree | int"]]


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Tree:
    """``shards`` equal shards dealt over ``racks`` racks in each of ``regions`` regions."""
    tree: dict = {}
    for shard in range(shards):
        region, rack = f"region{shard % regions}", f"rack{shard // regions % racks}"
        tree.setdefault(region, {}).setdefault(rack, {})[f"shard{shard}"] = (1.0, shard)
    return {r: (float(sum(len(s) for s in of.values())),
                {k: (float(len(s)), s) for k, s in of.items()}) for r, of in tree.items()}


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region that holds nothing else."""
    return {**tree, f"region-of-{shard}": (weight, {"rack0": (weight, {
        f"shard{shard}": (weight, shard)})})}


def _draw(key: Column, path: str, weight: float) -> Column:
    """An exponential variable of rate ``weight``, fixed by the key and the child's path."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    return -F.log((bits.cast("double") + 0.5) / F.lit(float(1 << 53))) / F.lit(weight)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard number that the key's draws lead to.  A null key is a key like any other."""
    known = F.coalesce(key.cast("string"), F.lit("\0null"))
    return _descend(known, tree, path)


def _descend(key: Column, tree: Tree, path: str) -> Column:
    children = {f"{path}/{name}": child for name, child in tree.items() if child[0] > 0}
    at = {p: F.lit(below).cast("int") if isinstance(below, int) else _descend(key, below, p)
          for p, (_, below) in children.items()}
    if len(at) == 1:
        return next(iter(at.values()))
    draws = {p: _draw(key, p, weight) for p, (weight, _) in children.items()}
    nearest = F.least(*draws.values())
    chosen = None
    for p, draw in draws.items():
        chosen = (F.when(draw == nearest, at[p]) if chosen is None
                  else chosen.when(draw == nearest, at[p]))
    return chosen


def place_documents(documents: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Shard, slot and the shard under a grown tree, for every document.

    Reads ``doc_id`` and ``text`` alone.  A null text has size 1 and the checksum of no bytes.
    Repeated doc_ids share a shard and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return number_within(stored(placed, "shards"), ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on 16 equal shards, and where they would be with a 17th."""
    tree = even_tree(16)
    return place_documents(read_table(spark, data_dir, "documents"), tree, with_shard(tree, 16))
