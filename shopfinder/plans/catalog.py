"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the three raw tables as Parquet (``user_shop_behavior``,
``evaluation_public``, ``shop_info``).  Every query reads whole tables; parameters take
their documented defaults.  Queries that keep intermediate tables or models write them
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfinder.operators import dictionary, encode, malls, neighbours, profiles, set_search, sets
from shopfinder.operators.readings import (
    connected_only, explode_readings, query_readings, train_readings,
)
from shopfinder.plans import comparison, evaluation, history, jobs, locators, mall_trees, repair, reports
from shopfinder.session import work_path
from shopfinder.sources import scans as io
from shopfinder.sources import sparse

# Default parameters of the model queries.
SVD_K = 10
TREE_DEPTH = 10
DEEPEST_TREE = 20
TREE_BINS = 32
TREE_IMPURITY = "gini"
HOLDOUT_FRACTION = 0.3
HOLDOUT_SEED = 42


def _tables(spark: SparkSession, data_dir: str):
    return io.load_tables(spark, data_dir)


# ------------------------------------------------------------------------ ingest and parse

def typed_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the labelled scans with parsed time stamp and readings as Parquet; returns them."""
    return io.ingest(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE), "behavior",
                     work_path(spark, "behavior"), fmt="parquet")


def typed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the query scans with parsed time stamp and readings as Parquet; returns them."""
    return io.ingest(spark, io.table_path(data_dir, io.QUERIES_TABLE), "queries",
                     work_path(spark, "queries"), fmt="parquet")


def typed_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the shop dimension, reduced to shop and mall, as Parquet; returns the written table."""
    path = work_path(spark, "shops")
    io.read_shops(spark, io.table_path(data_dir, io.SHOPS_TABLE), "parquet").write.parquet(path)
    return spark.read.parquet(path)


def readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of both scan tables."""
    b, q, _ = _tables(spark, data_dir)
    return explode_readings(b, q)


def connected_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flagged exactly ``true``."""
    b, q, _ = _tables(spark, data_dir)
    return connected_only(explode_readings(b, q))


def signal_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan row, a map from AP to the signal of its last reading."""
    b, q, _ = _tables(spark, data_dir)
    train = b.select(F.lit("train").alias("source"), F.col("scan_id").alias("id"), "wifi_infos")
    query = q.select(F.lit("query").alias("source"), F.col("row_id").alias("id"), "wifi_infos")
    return malls.with_signal_map(train.unionByName(query), "wifi_infos", "signals").drop(
        "wifi_infos")


# ---------------------------------------------------------------------- profiles and sets

def shop_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    b, _, _ = _tables(spark, data_dir)
    return profiles.shop_profiles(train_readings(b))


def shop_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    b, _, _ = _tables(spark, data_dir)
    return profiles.shop_ap_ranks(train_readings(b))


def query_signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and AP: reading count, summed and mean signal, lines pooled."""
    _, q, _ = _tables(spark, data_dir)
    return (query_readings(q).groupBy(F.col("id").alias("row_id"), "bssid")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rssi").alias("rssi_sum"),
                 F.avg("rssi").alias("rssi_mean")))


def query_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and AP: summed/mean signal and both rank orders (null signals dropped)."""
    _, q, _ = _tables(spark, data_dir)
    sig = (query_readings(q).where(F.col("rssi").isNotNull())
           .groupBy(F.col("id").alias("row_id"), "bssid")
           .agg(F.sum("rssi").alias("rssi_sum"), F.avg("rssi").alias("rssi_mean")))
    w = Window.partitionBy("row_id")
    return sig.select(
        "row_id", "bssid", "rssi_sum", "rssi_mean",
        F.row_number().over(w.orderBy(F.col("rssi_sum").asc(), F.col("bssid")))
        .cast("long").alias("rank"),
        F.row_number().over(w.orderBy(F.col("rssi_mean").desc(), F.col("bssid")))
        .cast("long").alias("rank_desc"))


def query_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    _, q, _ = _tables(spark, data_dir)
    return sets.query_ap_sets(q, query_readings(q))


def connected_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return sets.connected_ap_sets(train_readings(b), query_readings(q))


def scan_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    b, _, _ = _tables(spark, data_dir)
    return sets.shop_scan_sets(b)


def kept_query_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    _, q, _ = _tables(spark, data_dir)
    return neighbours.one_line_per_row(q)


def unconnected_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    _, q, _ = _tables(spark, data_dir)
    return locators.queries_without_connection(q)


def query_shop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return locators.cooccurrence_pairs(b, q)


def connected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return locators.connected_overlap(b, q)


# --------------------------------------------------------------------------------- locators

def cooccurrence_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cooccurrence locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-cooccurrence"), "cooccurrence", k=None)


def likelihood_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-likelihood"), "likelihood", k=None)


def rank_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-rank"), "rank", k=None)


def corrected_rank_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return locators.locate_rank(b, q, locators.CORRECTED)


def connected_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-connected"), "connected", k=None)


def corrected_connected_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return locators.locate_connected(b, q, locators.CORRECTED)


def set_knn_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set_knn locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-set-knn"), "set_knn", k=3)


def point_knn_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point_knn locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-point-knn"), "point_knn", k=1)


def weighted_point_knn_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted_point_knn locating job: predictions written, answers returned."""
    return jobs.locate_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                           io.table_path(data_dir, io.QUERIES_TABLE),
                           work_path(spark, "locate-weighted-point-knn"), "weighted_point_knn", k=20)


def in_mall_cooccurrence_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, s = _tables(spark, data_dir)
    return locators.locate_cooccurrence(b, q, shops=s)


def in_mall_likelihood_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, s = _tables(spark, data_dir)
    return locators.locate_likelihood(b, q, shops=s)


def in_mall_set_knn_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, s = _tables(spark, data_dir)
    return locators.locate_set_knn(b, q, 3, shops=s)


def in_mall_point_knn_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, s = _tables(spark, data_dir)
    return locators.locate_point_knn(b, q, 1, shops=s)


def set_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return set_search.set_neighbours(b, q, 3)


def point_neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return neighbours.point_neighbours(b, q, 20).drop("d2")


def side_by_side_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All locators' shops per row_id and how many distinct shops they name."""
    b, q, _ = _tables(spark, data_dir)
    return comparison.side_by_side(b, q)


def locator_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every locator on the fixed 30% holdout of the labelled scans."""
    b, _, s = _tables(spark, data_dir)
    return comparison.accuracy(comparison.holdout_hits(b, s))


def locator_accuracy_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of every locator per shop, beside the best that any locator reaches there."""
    b, _, s = _tables(spark, data_dir)
    return comparison.accuracy_by_shop(comparison.holdout_hits(b, s))


def best_locator_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The choosing job: each mall's queries located by the locator that does best there."""
    return comparison.best_per_mall_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                        io.table_path(data_dir, io.QUERIES_TABLE),
                                        io.table_path(data_dir, io.SHOPS_TABLE),
                                        work_path(spark, "best-per-mall"))


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's labelled scans the profile locators find from earlier days only."""
    behavior, _, _ = _tables(spark, data_dir)
    return jobs.store(history.backtest_by_day(behavior), work_path(spark, "backtest"))


def answers_after_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updating job: every query's answer before and after the latest day's scans were taken in."""
    behavior, queries, _ = _tables(spark, data_dir)
    return history.latest_day_job(behavior, queries, work_path(spark, "growing-profiles"))


def mall_tree_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree-per-mall job: held-out scans and queries with the shop their mall's tree predicts."""
    return mall_trees.mall_tree_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                    io.table_path(data_dir, io.QUERIES_TABLE),
                                    io.table_path(data_dir, io.SHOPS_TABLE),
                                    work_path(spark, "mall-trees"))


def point_accuracy_by_k(spark: SparkSession, data_dir: str, most: int = 20) -> DataFrame:
    """Holdout accuracy of the coordinate locators for every k up to ``most``, from one search."""
    b, _, s = _tables(spark, data_dir)
    labelled, test = evaluation.fixed_holdout(b, s)
    truth = test.select("row_id", F.col("shop_id").alias("true_shop")).distinct()
    path = work_path(spark, "point-neighbours")
    neighbours.point_neighbours(labelled, test.drop("shop_id"), most).write.parquet(path)
    return evaluation.accuracy_by_k(spark.read.parquet(path), truth, most)


def cooccurrence_accuracy_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence accuracy on the fixed holdout, per mall of the test scans' shops."""
    b, _, s = _tables(spark, data_dir)
    labelled, test = evaluation.fixed_holdout(b, s)
    truth = test.select("row_id", "mall_id", F.col("shop_id").alias("true_shop")).distinct()
    answers = locators.locate_cooccurrence(labelled, test.drop("shop_id"))
    return evaluation.accuracy(answers, truth, ["mall_id"]).select(
        "mall_id", "n", "correct", "accuracy")


def holdout_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    b, _, _ = _tables(spark, data_dir)
    return evaluation.holdout_split(b, HOLDOUT_FRACTION, HOLDOUT_SEED)


# ------------------------------------------------------------------------------- reports

def ap_census(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return reports.all_aps(b, q)


def data_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, s = _tables(spark, data_dir)
    return reports.dataset_counts(b, q, s)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, s = _tables(spark, data_dir)
    return reports.daily_scan_counts(b, q, s)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b, q, _ = _tables(spark, data_dir)
    return reports.scan_quality_report(b, q)


def estimated_aps_by_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    b, _, s = _tables(spark, data_dir)
    return reports.approx_distinct_aps_by_mall(b, s)


def scans_with_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: clean and damaged scans written apart, every row's problems returned."""
    return repair.clean_scans_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                  io.table_path(data_dir, io.QUERIES_TABLE),
                                  work_path(spark, "clean-scans"))


def found_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mall-filling job: malls of unlisted shops and of queries sent without one."""
    return repair.fill_malls_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                 io.table_path(data_dir, io.QUERIES_TABLE),
                                 io.table_path(data_dir, io.SHOPS_TABLE),
                                 work_path(spark, "fill-malls"))


# ------------------------------------------------------------------------ mall features

def scans_with_malls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The by-mall split job: enriched scans written with the mall list and by-mall tables."""
    return jobs.split_by_mall_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                  io.table_path(data_dir, io.QUERIES_TABLE),
                                  io.table_path(data_dir, io.SHOPS_TABLE),
                                  work_path(spark, "split-by-mall"))


def rows_of_listed_malls(spark: SparkSession, data_dir: str,
                         mall_ids: list[str] | None = None) -> DataFrame:
    """Rows of the given malls; by default of every mall the shop table lists."""
    b, q, s = _tables(spark, data_dir)
    chosen = malls.mall_list(s) if mall_ids is None else malls.mall_table(spark, mall_ids)
    return malls.in_malls(b, q, s, chosen)


def mall_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary job: every mall's shared APs saved as a table."""
    return jobs.mall_vocabulary_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                    io.table_path(data_dir, io.QUERIES_TABLE),
                                    io.table_path(data_dir, io.SHOPS_TABLE),
                                    work_path(spark, "mall-vocabulary"))


def mapped_access_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job that estimates where each access point stands."""
    return jobs.map_access_points_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                      io.table_path(data_dir, io.QUERIES_TABLE),
                                      work_path(spark, "access-points"))


def mall_signal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal-matrix job: vectors and per-mall wide tables written."""
    return jobs.mall_signal_matrix_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                       io.table_path(data_dir, io.QUERIES_TABLE),
                                       io.table_path(data_dir, io.SHOPS_TABLE),
                                       work_path(spark, "signal-matrix"))


def busiest_mall_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide labelled-scan table of the mall with most labelled rows."""
    b, q, s = _tables(spark, data_dir)
    vocab = malls.mall_vocabulary(b, q, s)
    vectors = malls.signal_vectors(b, q, s, vocab)
    busiest = (malls.attach_mall(b, s).where(F.col("mall_id").isNotNull())
               .groupBy("mall_id").count()
               .orderBy(F.col("count").desc(), F.col("mall_id")).first())
    if busiest is None:
        return malls.wide_signal_table(vectors.limit(0), 0)
    mall = busiest["mall_id"]
    width = vocab.where(F.col("mall_id") == mall).count()
    return malls.wide_signal_table(vectors.where(F.col("mall_id") == mall), width)


# ---------------------------------------------------------------------- sparse features

def shop_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop dictionary, saved as a table and read back."""
    b, _, _ = _tables(spark, data_dir)
    path = work_path(spark, "shop-dictionary")
    dictionary.save_dictionary(dictionary.shop_dictionary(b), path)
    return dictionary.load_dictionary(spark, path)


def ap_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-point dictionary of both scan tables, saved as a table and read back."""
    b, q, _ = _tables(spark, data_dir)
    path = work_path(spark, "ap-dictionary")
    dictionary.save_dictionary(dictionary.ap_dictionary(b, q), path)
    return dictionary.load_dictionary(spark, path)


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse encoding job: dictionaries saved, scans and queries written as text."""
    return jobs.sparse_encode_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                                  io.table_path(data_dir, io.QUERIES_TABLE),
                                  work_path(spark, "sparse-encode"))


def encode_queries_with_saved_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries encoded with a dictionary of labelled-scan APs, saved and read back."""
    b, q, _ = _tables(spark, data_dir)
    path = work_path(spark, "ap-dictionary")
    dictionary.save_dictionary(dictionary.ap_dictionary(b), path)
    saved = dictionary.load_dictionary(spark, path)
    return encode.presence_indices(q.select("row_id", "wifi_infos"), saved).select(
        "row_id", "indices", "n_unknown")


# --------------------------------------------------------------------------------- models

class _Encoded:
    """Output of the sparse encoding job: its text file of labelled scans, rows and dictionaries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        out = work_path(spark, "sparse-encode")
        jobs.sparse_encode_job(spark, io.table_path(data_dir, io.BEHAVIOR_TABLE),
                               io.table_path(data_dir, io.QUERIES_TABLE), out)
        self.file, self.rows_path = f"{out}/train", f"{out}/encoded"
        self.shops = dictionary.load_dictionary(spark, f"{out}/shop_dictionary")
        self.aps = dictionary.load_dictionary(spark, f"{out}/ap_dictionary")
        self.features = self.aps.count()
        self.rows = sparse.with_ids(sparse.read_sparse(spark, self.file), spark.read.parquet(
            self.rows_path).where(F.col("kind") == "train"))

    def named(self, df: DataFrame, number: str, name: str) -> DataFrame:
        """``df`` with the shop that a column numbers, as column ``name``."""
        shops = self.shops.select(F.col("idx").alias(number), F.col("shop_id").alias(name))
        return df.withColumn(number, F.col(number).cast("long")).join(shops, number, "left").drop(number)


def _fitted_svd(spark: SparkSession, encoded: _Encoded, k: int):
    from shopfinder.models import svd
    vectors = sparse.read_vectors(spark, encoded.file, encoded.features)
    return svd.fit_svd(vectors, encoded.features, min(k, encoded.features))


def singular_values(spark: SparkSession, data_dir: str, k: int = SVD_K) -> DataFrame:
    model = _fitted_svd(spark, _Encoded(spark, data_dir), k)
    data = [(i + 1, float(s)) for i, s in enumerate(model.s)]
    return spark.createDataFrame(data, "i int, sigma double")


def reduced_scans(spark: SparkSession, data_dir: str, k: int = SVD_K) -> DataFrame:
    """The SVD job over the encoding job's training file: projected rows written as text."""
    encoded = _Encoded(spark, data_dir)
    return jobs.svd_reduce_job(spark, encoded.file, k, work_path(spark, "svd-reduce"),
                               encoded.features, encoded.rows_path)


def projected_queries(spark: SparkSession, data_dir: str, k: int = SVD_K) -> DataFrame:
    from shopfinder.models import svd
    encoded = _Encoded(spark, data_dir)
    queries = spark.read.parquet(encoded.rows_path).where(F.col("kind") == "query")
    return svd.project(queries.select("id", "indices"), _fitted_svd(spark, encoded, k), ["id"]) \
        .select("id", "features")


def _tree_run(spark: SparkSession, data_dir: str):
    """The encoded scans, a tree trained on one side of them, and the rows of the other side."""
    from shopfinder.models import presence_tree, tree
    encoded = _Encoded(spark, data_dir)
    train, test = tree.split_rows(encoded.rows, HOLDOUT_FRACTION, HOLDOUT_SEED, "id")
    return encoded, presence_tree.train_presence_tree(train, TREE_DEPTH, TREE_IMPURITY), test


def tree_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree job over the encoding job's training file: holdout error of the tree."""
    encoded = _Encoded(spark, data_dir)
    error, _ = jobs.tree_holdout_job(spark, encoded.file, TREE_DEPTH, TREE_BINS, TREE_IMPURITY,
                                     HOLDOUT_FRACTION, HOLDOUT_SEED, encoded.rows_path)
    return error


def tree_error_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of one presence tree cut after every depth, on the fixed holdout and on its own rows."""
    from shopfinder.models import presence_tree
    rows = _Encoded(spark, data_dir).rows
    test = evaluation.is_fixed_test(F.col("id"))
    path = work_path(spark, "deep-tree")
    presence_tree.save_tree(presence_tree.train_presence_tree(
        rows.where(~test), DEEPEST_TREE, TREE_IMPURITY), path)
    nodes = presence_tree.load_tree(spark, path)
    return presence_tree.error_by_depth(nodes, rows.where(test), rows.where(~test), DEEPEST_TREE)


def tree_holdout_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's shop for every held-out scan, beside its true shop."""
    from shopfinder.models.presence_tree import predict_presence
    encoded, nodes, test = _tree_run(spark, data_dir)
    scored = predict_presence(nodes, test).select(
        F.col("id").alias("scan_id"), F.col("label").alias("_true"), "predicted_label")
    scored = encoded.named(encoded.named(scored, "_true", "label"), "predicted_label", "predicted")
    return scored.select("scan_id", "label", "predicted")


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned tree's nodes: their split's access point, or the shop that a leaf predicts."""
    encoded, nodes, _ = _tree_run(spark, data_dir)
    aps = encoded.aps.select(F.col("idx").alias("feature"), "bssid")
    named = encoded.named(nodes.join(aps, "feature", "left"), "prediction", "shop_id")
    return named.select("node", "level", F.col("feature").isNull().alias("is_leaf"), "bssid",
                        "shop_id", "n", "impurity", "gain")


def reloaded_tree_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the trained tree and of its saved copy loaded in a new session."""
    from shopfinder.models import presence_tree
    encoded, nodes, test = _tree_run(spark, data_dir)
    tree_path, first_path, again_path = (
        work_path(spark, name) for name in ("tree", "tree-answers", "reloaded-tree-answers"))
    presence_tree.save_tree(nodes, tree_path)
    first = presence_tree.predict_presence(nodes, test).select(
        F.col("id").alias("scan_id"), "indices", "predicted_label")
    encoded.named(first, "predicted_label", "predicted").write.parquet(first_path)
    other = spark.newSession()
    loaded = presence_tree.load_tree(other, tree_path)
    presence_tree.predict_presence(loaded, other.read.parquet(first_path)).select(
        "scan_id", "predicted", "predicted_label").write.parquet(again_path)
    return encoded.named(spark.read.parquet(again_path), "predicted_label", "reloaded").select(
        "scan_id", "predicted", "reloaded")


def reduced_tree_holdout_error(spark: SparkSession, data_dir: str, k: int = SVD_K) -> DataFrame:
    """Holdout error of a tree trained on the SVD job's reduced scans."""
    from pyspark.ml.functions import array_to_vector

    from shopfinder.models import tree
    encoded = _Encoded(spark, data_dir)
    reduced = jobs.svd_reduce_job(spark, encoded.file, k, work_path(spark, "svd-reduce"),
                                  encoded.features, encoded.rows_path)
    train, test = tree.split_rows(reduced.withColumn("features", array_to_vector("features")),
                                  HOLDOUT_FRACTION, HOLDOUT_SEED, "id")
    fitted = tree.train_tree(train, encoded.shops.count(), TREE_DEPTH, TREE_BINS, TREE_IMPURITY)
    return tree.holdout_error(tree.predict(fitted, test)).select(
        F.lit(min(k, encoded.features)).alias("k"), "n_test", "n_wrong", "error")


def tree_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree trained on all labelled scans; predicted shop of every query row_id."""
    from shopfinder.models import presence_tree
    encoded = _Encoded(spark, data_dir)
    nodes = presence_tree.train_presence_tree(encoded.rows, TREE_DEPTH, TREE_IMPURITY)
    lines = neighbours.one_line_per_row(_tables(spark, data_dir)[1])
    queries = encode.presence_indices(lines.select("row_id", "wifi_infos"), encoded.aps)
    scored = presence_tree.predict_presence(nodes, queries)
    return encoded.named(scored, "predicted_label", "shop_id").select("row_id", "shop_id")


# ------------------------------------------------------------------------------ streams

def streamed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled scans read as a stream and their readings appended to a new sink table."""
    from shopfinder.streaming import readings_stream
    output = work_path(spark, "stream-readings")
    query = readings_stream.start_readings_ingest(
        spark, io.table_files(data_dir, io.BEHAVIOR_TABLE), output,
        work_path(spark, "stream-readings-checkpoint"))
    query.awaitTermination()
    return readings_stream.read_readings_table(spark, output)


def _streamed_answers(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    from shopfinder.streaming import locate_stream
    b, _, _ = _tables(spark, data_dir)
    output = work_path(spark, "stream-answers")
    query = locate_stream.start_locate_stream(
        spark, b, io.table_files(data_dir, io.QUERIES_TABLE), output,
        work_path(spark, "stream-answers-checkpoint"), work_path(spark, "stream-profile"), method)
    query.awaitTermination()
    return locate_stream.read_answers(spark, output)


def streamed_cooccurrence_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query scans read as a stream and located by co-occurrence, answers upserted."""
    return _streamed_answers(spark, data_dir, "cooccurrence")


def streamed_likelihood_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query scans read as a stream and located by the normalised share score, answers upserted."""
    return _streamed_answers(spark, data_dir, "likelihood")


def compacted_stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query scans that arrive in two deliveries of several files, with the stored answers merged on the way.

    The stream merges its answers after every third batch, is started again for the second delivery,
    and a last merge leaves one stored answer per ``row_id``.
    """
    from shopfinder.streaming import locate_stream
    b, q, _ = _tables(spark, data_dir)
    arrivals, output = work_path(spark, "arriving-queries"), work_path(spark, "merged-answers")
    state, profile = work_path(spark, "merged-answers-checkpoint"), work_path(spark, "stream-profile")
    delivery = F.pmod(F.xxhash64(*q.columns), F.lit(2))
    for number in range(2):
        q.where(delivery == number).repartition(2).write.mode("append").parquet(arrivals)
        locate_stream.start_locate_stream(
            spark, b, arrivals, output, state, profile, max_files_per_trigger=1,
            compact_every=3).awaitTermination()
    locate_stream.compact_answers(spark, output)
    return locate_stream.read_answers(spark, output)
