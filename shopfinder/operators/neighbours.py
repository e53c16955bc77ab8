"""Exact search of the labelled scans nearest by coordinates, and votes among neighbours.

Coordinate distance (Euclidean on raw degrees)
----------------------------------------------
A multi-level grid with cell side ``BASE * 4**j``.  Candidate counts per 3x3 block of cells
are aggregated once; each query picks the finest level whose block around it holds at least
k candidates.  Searching that block finds the exact answer when the k-th distance is within
one cell side; the rest search the next coarser level, where it is guaranteed (the k-th
distance is below ``2*sqrt(2)`` fine cells, under one coarse cell).  Candidates at one
position are first cut to the k smallest ``scan_id`` there, which no query can look past,
so a hot spot never floods a block.  Work per query is bounded by local density, not by the
table size.  Candidates, each query's level and the first search are written once, because
later steps read them several times.

Repeated identical labelled rows count as separate candidates (adjacent ranks, same
``scan_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfinder.session import work_path

# Finest grid cell side in degrees (about a metre) and the number of grid levels; the top
# level's cells are wider than the globe, so its block holds every candidate.
GRID_BASE = 1e-5
GRID_LEVELS = 14
# Safety margin of the "k-th distance within one cell side" test, for rounding in floor().
GRID_MARGIN = 1e-9

QUERY_LINE_ORDER = ["wifi_infos", "longitude", "latitude", "user_id", "mall_id", "time_stamp"]


def check_k(k: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, not {k!r}")


def one_line_per_row(queries: DataFrame) -> DataFrame:
    """One query line per row_id: the smallest by wifi_infos, coordinates, then the rest.

    Nulls sort first and text compares in binary order; a plain ``min`` of a struct, so it
    combines map-side.
    """
    best = F.min(F.struct(*[F.col(c) for c in QUERY_LINE_ORDER])).alias("line")
    return queries.groupBy("row_id").agg(best).select(
        "row_id", "line.user_id", "line.mall_id", "line.time_stamp", "line.longitude",
        "line.latitude", "line.wifi_infos")


def counted(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Distinct rows of ``key_cols`` with ``copies``: how many input rows they stand for."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("copies"))


def _expand_copies(df: DataFrame, k: int) -> DataFrame:
    """One row per copy, at most k: no more than k copies can rank among k neighbours."""
    times = F.least(F.col("copies"), F.lit(k)).cast("int")
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).drop(
        "_copy", "copies")


def top_k(pairs: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Rows ranked 1..k per row_id as ``nbr_rank``, copies expanded first."""
    ranked = _expand_copies(pairs, k)
    w = Window.partitionBy("row_id").orderBy(*order)
    return ranked.withColumn("nbr_rank", F.row_number().over(w)).where(F.col("nbr_rank") <= k)


# ---------------------------------------------------------------------- coordinate distance

def _written(table: DataFrame, name: str) -> DataFrame:
    """``table`` computed once, kept under the checkpoint folder and read back."""
    path = work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _cell(v: Column, level: Column) -> Column:
    return F.floor(v / (F.lit(GRID_BASE) * F.pow(F.lit(4.0), level))).cast("long")


def _side(level: Column) -> Column:
    return F.lit(GRID_BASE) * F.pow(F.lit(4.0), level)


def _point_pairs(q: DataFrame, cand: DataFrame, part: list[str]) -> DataFrame:
    """Query x candidates in the 3x3 block around the query at the query's ``level``."""
    offs = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    q_cells = (q.withColumn("dx", F.explode(offs)).withColumn("dy", F.explode(offs))
               .select("row_id", "qx", "qy", "level", *part,
                       (_cell(F.col("qx"), F.col("level")) + F.col("dx")).alias("cx"),
                       (_cell(F.col("qy"), F.col("level")) + F.col("dy")).alias("cy")))
    levels = [r[0] for r in q.select("level").distinct().collect()]
    c_cells = (cand.withColumn("level", F.explode(F.array(*[F.lit(int(j)) for j in levels])))
               .select("scan_id", "shop_id", "copies", "x", "y", "level", *part,
                       _cell(F.col("x"), F.col("level")).alias("cx"),
                       _cell(F.col("y"), F.col("level")).alias("cy")))
    pairs = q_cells.join(c_cells, ["level", "cx", "cy", *part])
    d2 = (F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2
    return pairs.select("row_id", "level", "scan_id", "shop_id", "copies", d2.alias("d2"))


def point_neighbours(behavior: DataFrame, queries: DataFrame, k: int = 1,
                     shops: DataFrame | None = None) -> DataFrame:
    """``(row_id, nbr_rank, scan_id, shop_id, distance)`` by raw-degree Euclidean distance.

    Order is by squared distance, then ``scan_id``.  With ``shops`` only labelled scans of
    the query line's mall are candidates.
    """
    check_k(k)
    in_mall = shops is not None
    part = ["mall_id"] if in_mall else []
    lines = one_line_per_row(queries)
    q = lines.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "row_id", F.col("longitude").alias("qx"), F.col("latitude").alias("qy"), "mall_id")
    if in_mall:
        q = q.where(F.col("mall_id").isNotNull())
    else:
        q = q.drop("mall_id")

    cand = behavior.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if in_mall:
        cand = cand.join(shops.select("shop_id", "mall_id"), "shop_id")
    cand = counted(cand.select("scan_id", "shop_id", F.col("longitude").alias("x"),
                                     F.col("latitude").alias("y"), *part),
                         ["scan_id", "shop_id", "x", "y", *part])
    # No query sees past the k smallest scan_ids at one position (a top-k window, which
    # Spark limits map-side, so a crowded position never reaches one task whole).
    at_pos = Window.partitionBy("x", "y", *part).orderBy("scan_id")
    cand = cand.withColumn("_r", F.row_number().over(at_pos)).where(F.col("_r") <= k).drop("_r")
    cand = _written(cand, "point-candidates")

    # Candidates per cell and per 3x3 block of cells, at every level.
    all_levels = F.sequence(F.lit(0), F.lit(GRID_LEVELS - 1))
    cells = (cand.withColumn("level", F.explode(all_levels))
             .select("level", *part, _cell(F.col("x"), F.col("level")).alias("cx"),
                     _cell(F.col("y"), F.col("level")).alias("cy"), F.col("copies"))
             .groupBy("level", *part, "cx", "cy").agg(F.sum("copies").alias("n")))
    offs = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    blocks = (cells.withColumn("dx", F.explode(offs)).withColumn("dy", F.explode(offs))
              .select("level", *part, (F.col("cx") + F.col("dx")).alias("cx"),
                      (F.col("cy") + F.col("dy")).alias("cy"), "n")
              .groupBy("level", *part, "cx", "cy").agg(F.sum("n").alias("block")))
    q_lv = (q.withColumn("level", F.explode(all_levels))
            .withColumn("cx", _cell(F.col("qx"), F.col("level")))
            .withColumn("cy", _cell(F.col("qy"), F.col("level"))))
    reach = (q_lv.join(blocks, ["level", *part, "cx", "cy"], "left")
             .groupBy("row_id").agg(F.min(F.when(F.col("block") >= k, F.col("level")))
                                    .alias("level"),
                                    F.max(F.when(F.col("level") == GRID_LEVELS - 1,
                                                 F.col("block"))).alias("all")))
    top_level = GRID_LEVELS - 1
    q1 = (q.join(reach, "row_id")
          .where(F.col("all").isNotNull())
          .select("row_id", "qx", "qy", *part,
                  F.coalesce(F.col("level"), F.lit(top_level)).alias("level")))
    q1 = _written(q1, "point-levels")
    order = [F.col("d2"), F.col("scan_id")]

    first = _written(top_k(_point_pairs(q1, cand, part), k, order), "first-points")
    kth = first.groupBy("row_id").agg(F.max("d2").alias("kth"), F.count(F.lit(1)).alias("got"),
                                      F.first("level").alias("level"))
    done_ids = kth.where(
        (F.col("level") == top_level)
        | ((F.col("got") >= k)
           & (F.sqrt(F.col("kth")) <= _side(F.col("level")) * (1 - GRID_MARGIN))))
    done = first.join(done_ids.select("row_id"), "row_id", "left_semi")
    retry = (q1.join(done_ids.select("row_id"), "row_id", "left_anti")
             .withColumn("level", F.least(F.col("level") + 1, F.lit(top_level))))
    second = top_k(_point_pairs(retry, cand, part), k, order)
    both = done.unionByName(second)
    return both.select("row_id", F.col("nbr_rank").cast("int"), "scan_id", "shop_id",
                       F.sqrt("d2").alias("distance"), "d2")


# ----------------------------------------------------------------------------------- votes

def majority_vote(neighbours: DataFrame, by: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """``(by..., shop_id, score)``: the shop with most neighbours, ties to the smallest."""
    counts = neighbours.groupBy(*by, "shop_id").agg(F.count(F.lit(1)).alias("votes"))
    top = counts.groupBy(*by).agg(F.min(F.struct((-F.col("votes")).alias("neg"),
                                                 "shop_id")).alias("b"))
    return top.select(*by, F.col("b.shop_id").alias("shop_id"), (-F.col("b.neg")).alias("score"))


def weighted_vote(neighbours: DataFrame, tol: float = 1e-9,
                  by: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Inverse-distance vote; when some neighbour is at distance 0 only those vote, weight 1."""
    w_row = Window.partitionBy(*by)
    has_zero = F.max((F.col("d2") == 0).cast("int")).over(w_row) == 1
    weight = F.when(has_zero, F.when(F.col("d2") == 0, F.lit(1.0))).otherwise(
        1.0 / F.col("distance"))
    votes = (neighbours.withColumn("weight", weight).where(F.col("weight").isNotNull())
             .groupBy(*by, "shop_id").agg(F.sum("weight").alias("total")))
    top = votes.withColumn("top", F.max("total").over(w_row))
    near = top.where(F.abs(F.col("top") - F.col("total"))
                     <= F.lit(tol) * F.greatest(F.abs(F.col("top")), F.abs(F.col("total"))))
    best = near.groupBy(*by).agg(F.min(F.struct("shop_id", "total")).alias("b"))
    return best.select(*by, F.col("b.shop_id").alias("shop_id"), F.col("b.total").alias("score"))
