"""Profile locators: score every (query, shop) pair that shares an access point, keep the best.

Every score here is 0 for a shop sharing no AP with the query, so only pairs produced by an
equi-join on ``bssid`` need scoring; the all-pairs nested loop is never formed.  Queries
without a positive score fall back to a fixed answer, found by a scalar subquery.

Shuffle plan (all locators): readings are aggregated on their group keys with map-side
combine; the query side is de-duplicated on ``row_id``; the join on ``bssid`` is a shuffle
join that adaptive execution may turn into a broadcast (the shop side is small per AP) or
split when one AP is hot.  An AP's shops go through that join and the one repartition by
``row_id`` as lists, and become a row per pair only behind it, so that the per-pair sum, the
per-query pick and the final join with all row_ids reuse one partitioning of little data.

Result of every locator: ``(row_id, shop_id, score)``, one row per distinct ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfinder.functions.ordering import best, best_fraction, int_div, within_relative
from shopfinder.operators import profiles, sets
from shopfinder.operators.readings import query_readings, train_readings

# Shops of an access point that travel in one list.
LISTED_SHOPS = 1000

LITERAL = "literal"
CORRECTED = "corrected"


def _check_mode(mode: str) -> None:
    if mode not in (LITERAL, CORRECTED):
        raise ValueError(f"mode must be {LITERAL!r} or {CORRECTED!r}, not {mode!r}")


def _by_row(pairs: DataFrame) -> DataFrame:
    return pairs.repartition("row_id")


def match_shops(asked: DataFrame, profile: DataFrame, on: tuple[str, ...] = ("bssid",)) -> DataFrame:
    """Joins queries' access points with the shops that know them, all rows of a ``row_id`` in one task.

    ``asked`` has ``row_id`` and ``profile`` has ``shop_id``; both have the columns ``on``, which the
    result leaves out.
    """
    place = F.row_number().over(Window.partitionBy(*on).orderBy("shop_id"))
    columns = [c for c in profile.columns if c not in on]
    lists = (profile.withColumn("_list", F.floor(place / LISTED_SHOPS)).groupBy(*on, "_list")
             .agg(F.collect_list(F.struct(*columns)).alias("_shops"))
             # An array per column takes less room than an array of structs.
             .select(*on, *[F.col("_shops")[c].alias(c) for c in columns]))
    kept = [c for c in asked.columns if c not in on]
    return (asked.join(lists, list(on)).select(*kept, *columns).repartition("row_id")
            .select(*kept, F.inline(F.arrays_zip(*columns))))


def answer_all(queries: DataFrame, winners: DataFrame, fallback_shop: Column | None,
               fallback_score: Column) -> DataFrame:
    """One row per distinct row_id: the winner, else the fallback shop and score."""
    rows = sets.row_ids(queries)
    out = rows.join(winners, "row_id", "left")
    shop = F.col("shop_id")
    if fallback_shop is not None:
        shop = F.coalesce(shop, fallback_shop)
    return out.select("row_id", shop.alias("shop_id"),
                      F.coalesce(F.col("score"), fallback_score).alias("score"))


def pick_max(pairs: DataFrame, score: str) -> DataFrame:
    """Highest ``score`` per row_id, ties to the smallest shop_id."""
    top = pairs.groupBy("row_id").agg(best(F.col(score), F.col("shop_id")).alias("b"))
    return top.select("row_id", F.col("b.shop_id").alias("shop_id"),
                      (-F.col("b.neg")).alias("score"))


def _pick_max_tolerant(pairs: DataFrame, score: str, tol: float = 1e-9) -> DataFrame:
    """Highest real ``score`` per row_id; scores within relative ``tol`` of it tie."""
    w = Window.partitionBy("row_id")
    near = (pairs.withColumn("top", F.max(score).over(w))
            .where(within_relative(F.col(score), F.col("top"), tol)))
    top = near.groupBy("row_id").agg(F.min(F.struct("shop_id", score)).alias("b"))
    return top.select("row_id", F.col("b.shop_id").alias("shop_id"),
                      F.col(f"b.{score}").alias("score"))


def cooccurrence_pairs(behavior: DataFrame, queries: DataFrame) -> DataFrame:
    """``(row_id, shop_id, shared, cooccurrence)`` for pairs sharing at least one AP."""
    prof = profiles.count_profile(train_readings(behavior))
    qa = sets.query_aps(query_readings(queries))
    return match_shops(qa.drop("q_size"), prof).groupBy("row_id", "shop_id").agg(
        F.count(F.lit(1)).alias("shared"), F.sum("n").alias("cooccurrence"))


def _query_malls(queries: DataFrame) -> DataFrame:
    """``(row_id, q_mall)``: the smallest non-null mall_id among a row_id's lines."""
    return queries.groupBy("row_id").agg(F.min("mall_id").alias("q_mall"))


def _match_in_mall(qa: DataFrame, prof: DataFrame, queries: DataFrame,
                   shops: DataFrame) -> DataFrame:
    """Query APs joined to profiles of shops in the query's own mall only."""
    prof_m = prof.join(shops.select("shop_id", F.col("mall_id").alias("q_mall")), "shop_id")
    qa_m = qa.join(_query_malls(queries), "row_id")
    return match_shops(qa_m, prof_m, ("bssid", "q_mall"))


def _mall_fallback(queries: DataFrame, prof: DataFrame, shops: DataFrame) -> DataFrame:
    """``(row_id, fb_shop)``: the smallest profiled shop of each query's mall."""
    smallest = (prof.select("shop_id").distinct()
                .join(shops.select("shop_id", F.col("mall_id").alias("q_mall")), "shop_id")
                .groupBy("q_mall").agg(F.min("shop_id").alias("fb_shop")))
    return _query_malls(queries).join(smallest, "q_mall").select("row_id", "fb_shop")


def _answer_in_mall(queries: DataFrame, winners: DataFrame, fallback: DataFrame,
                    zero: Column, none: Column) -> DataFrame:
    out = sets.row_ids(queries).join(winners, "row_id", "left").join(fallback, "row_id", "left")
    shop = F.coalesce(F.col("shop_id"), F.col("fb_shop"))
    score = F.when(F.col("shop_id").isNotNull(), F.col("score")) \
        .when(F.col("fb_shop").isNotNull(), zero).otherwise(none)
    return out.select("row_id", shop.alias("shop_id"), score.alias("score"))


def locate_cooccurrence(behavior: DataFrame, queries: DataFrame,
                        shops: DataFrame | None = None) -> DataFrame:
    """Shop maximising the sum of its reading counts n(s,b) over the query's distinct APs.

    With ``shops`` only shops of the query's own mall compete; a query without a mall, or
    whose mall has no profiled shop, gets a null shop.
    """
    train = train_readings(behavior)
    prof = profiles.count_profile(train)
    qa = sets.query_aps(query_readings(queries)).drop("q_size")
    matched = match_shops(qa, prof) if shops is None else _match_in_mall(qa, prof, queries, shops)
    pairs = matched.groupBy("row_id", "shop_id").agg(F.sum("n").alias("score"))
    winners = pick_max(pairs, "score")
    zero = F.lit(0).cast("long")
    if shops is None:
        fallback = prof.agg(F.min("shop_id")).scalar()
        return answer_all(queries, winners, fallback, zero)
    return _answer_in_mall(queries, winners, _mall_fallback(queries, prof, shops), zero, zero)


def shop_pairs(matched: DataFrame) -> DataFrame:
    """``(row_id, shop_id, n, q_size, total, width)`` per pair, from a row per AP that it shares."""
    return matched.groupBy("row_id", "shop_id").agg(
        F.sum("n").alias("n"), F.first("q_size").alias("q_size"), F.first("total").alias("total"),
        F.first("width").alias("width"))


def _share_den() -> Column:
    return F.col("total") * F.least(F.col("q_size"), F.col("width"))


def leading_pairs(pairs: DataFrame, by_count: bool = True) -> DataFrame:
    """Pairs whose rounded share score is next to the row_id's highest, or whose count is the highest."""
    row = Window.partitionBy("row_id")
    scored = pairs.withColumn("_share", F.col("n") / _share_den()).withColumns(
        {"_top": F.max("_share").over(row)} | ({"_most": F.max("n").over(row)} if by_count else {}))
    leads = within_relative(F.col("_share"), F.col("_top"))
    return scored.where(leads | (F.col("n") == F.col("_most")) if by_count else leads).select(*pairs.columns)


def pick_likeliest(matched: DataFrame) -> DataFrame:
    """Best shop per row_id by the normalised share score.

    ``matched`` has a row per AP that a query and a shop share: ``(row_id, shop_id, n, q_size,
    total, width)``.  Only shops whose rounded score is next to the highest are compared exactly.
    """
    near = leading_pairs(shop_pairs(matched), by_count=False)
    top = near.groupBy("row_id").agg(best_fraction(F.col("n"), _share_den(), F.col("shop_id")).alias("b"))
    return top.select("row_id", F.col("b.shop_id").alias("shop_id"),
                      (F.col("b.num") / F.col("b.den")).alias("score"))


def locate_likelihood(behavior: DataFrame, queries: DataFrame,
                      shops: DataFrame | None = None) -> DataFrame:
    """Shop maximising ``sum n(s,b) / (N(s) * min(|Q|, |W(s)|))``, compared as exact fractions.

    With ``shops`` only shops of the query's own mall compete.
    """
    train = train_readings(behavior)
    prof = profiles.count_profile(train)
    totals = profiles.shop_totals(prof)
    prof_t = prof.join(totals, "shop_id")
    qa = sets.query_aps(query_readings(queries))
    matched = match_shops(qa, prof_t) if shops is None else _match_in_mall(qa, prof_t, queries, shops)
    winners = pick_likeliest(matched)
    if shops is None:
        fallback = prof.agg(F.min("shop_id")).scalar()
        return answer_all(queries, winners, fallback, F.lit(0.0))
    return _answer_in_mall(queries, winners, _mall_fallback(queries, prof, shops),
                           F.lit(0.0), F.lit(None).cast("double"))


def _rank_terms(behavior: DataFrame, queries: DataFrame, mode: str) -> DataFrame:
    """``(row_id, shop_id, h, rank)`` for every AP of a query list that the shop knows."""
    train = train_readings(behavior).where(F.col("rssi").isNotNull())
    profile = profiles.signal_profile(train)
    if mode == LITERAL:
        shop_side = profiles.weakest_first(profile)
    else:
        shop_side = profiles.strongest_first(profile).withColumnRenamed("rank_desc", "rank")
    shop_side = shop_side.select("shop_id", "bssid", "rank")
    q = query_readings(queries).where(F.col("rssi").isNotNull())
    agg = F.sum("rssi") if mode == LITERAL else F.avg("rssi")
    q_sig = (q.select(F.col("id").alias("row_id"), "bssid", "rssi").repartition("row_id")
             .groupBy("row_id", "bssid").agg(agg.alias("sig")))
    order = F.col("sig").asc() if mode == LITERAL else F.col("sig").desc()
    q_list = q_sig.withColumn(
        "qpos", F.row_number().over(Window.partitionBy("row_id").orderBy(order, F.col("bssid"))))
    matched = match_shops(q_list.drop("sig"), shop_side)
    h = F.row_number().over(Window.partitionBy("row_id", "shop_id").orderBy("qpos"))
    return matched.withColumn("h", h.cast("long"))


def locate_rank(behavior: DataFrame, queries: DataFrame, mode: str = LITERAL) -> DataFrame:
    """Signal-rank locator.

    ``literal``: shop APs weakest first, query APs by summed signal ascending, each hit adds
    ``h div rank``.  ``corrected``: strongest first, mean signal, each hit adds ``h / rank``.
    """
    _check_mode(mode)
    terms = _rank_terms(behavior, queries, mode)
    if mode == LITERAL:
        term = int_div(F.col("h"), F.col("rank"))
        pairs = terms.groupBy("row_id", "shop_id").agg(F.sum(term).alias("score"))
        winners = pick_max(pairs.where(F.col("score") > 0), "score")
        zero = F.lit(0).cast("long")
    else:
        term = F.col("h") / F.col("rank")
        pairs = terms.groupBy("row_id", "shop_id").agg(F.sum(term).alias("score"))
        winners = _pick_max_tolerant(pairs.where(F.col("score") > 0), "score")
        zero = F.lit(0.0)
    signal_shops = profiles.profiled_shops(
        train_readings(behavior), with_signal=True).agg(F.min("shop_id")).scalar()
    return answer_all(queries, winners, signal_shops, zero)


def connected_overlap(behavior: DataFrame, queries: DataFrame) -> DataFrame:
    """``(row_id, shop_id, overlap)`` for pairs whose connected AP sets intersect."""
    cs = sets.connected_pairs(train_readings(behavior), "shop_id")
    cr = sets.connected_pairs(query_readings(queries).withColumnRenamed("id", "row_id"), "row_id")
    matched = _by_row(cr.join(cs, "bssid").select("row_id", "shop_id"))
    return matched.groupBy("row_id", "shop_id").agg(F.count(F.lit(1)).alias("overlap"))


def locate_connected(behavior: DataFrame, queries: DataFrame, mode: str = LITERAL) -> DataFrame:
    """Connected-network locator; ``shop_id`` null means unknown.

    ``literal`` takes the lowest overlap over all shops that have a connected AP, so the
    answer is known only when the query shares a connected AP with every one of them.
    ``corrected`` takes the highest overlap.
    """
    _check_mode(mode)
    pairs = connected_overlap(behavior, queries)
    if mode == CORRECTED:
        winners = pick_max(pairs, "overlap")
    else:
        competing = (sets.connected_pairs(train_readings(behavior), "shop_id")
                     .select("shop_id").distinct().agg(F.count(F.lit(1))).scalar())
        low = pairs.groupBy("row_id").agg(
            F.count(F.lit(1)).alias("matched"),
            F.min(F.struct("overlap", "shop_id")).alias("b"))
        winners = (low.where(F.col("matched") == competing)
                   .select("row_id", F.col("b.shop_id").alias("shop_id"),
                           F.col("b.overlap").alias("score")))
    return answer_all(queries, winners, None, F.lit(0).cast("long"))


def queries_without_connection(queries: DataFrame) -> DataFrame:
    """Distinct row_ids none of whose lines has a connected reading."""
    connected = query_readings(queries).where(F.col("connected")).select(
        F.col("id").alias("row_id"))
    return sets.row_ids(queries).join(connected, "row_id", "left_anti")


def locate_set_knn(behavior: DataFrame, queries: DataFrame, k: int = 3,
                   shops: DataFrame | None = None) -> DataFrame:
    """Majority vote of the k labelled scans nearest by AP set difference.

    With ``shops`` the search stays inside the query line's mall.
    """
    from shopfinder.operators.neighbours import majority_vote
    from shopfinder.operators.set_search import set_neighbours
    winners = majority_vote(set_neighbours(behavior, queries, k, shops))
    return answer_all(queries, winners, None, F.lit(0).cast("long"))


def locate_point_knn(behavior: DataFrame, queries: DataFrame, k: int = 1,
                     shops: DataFrame | None = None) -> DataFrame:
    """Majority vote of the k labelled scans nearest in raw longitude/latitude."""
    from shopfinder.operators.neighbours import majority_vote, point_neighbours
    winners = majority_vote(point_neighbours(behavior, queries, k, shops))
    return answer_all(queries, winners, None, F.lit(0).cast("long"))


def locate_weighted_point_knn(behavior: DataFrame, queries: DataFrame, k: int = 20,
                              shops: DataFrame | None = None) -> DataFrame:
    """Inverse-distance-weighted vote of the k nearest labelled scans in raw coordinates."""
    from shopfinder.operators.neighbours import point_neighbours, weighted_vote
    winners = weighted_vote(point_neighbours(behavior, queries, k, shops))
    return answer_all(queries, winners, None, F.lit(None).cast("double"))
