"""Batch jobs: read raw inputs from paths, compute, write outputs, return the result table.

Each job takes its input locations and an output folder, reads the scan tables with their
declared schemas (Parquet, or CSV with or without a header), and replaces earlier output.
The result is written once as Parquet under the output folder and every text file is made
from that stored table, so the work is not repeated per file and a lost executor only costs
the stage it was running.  The returned DataFrame reads the stored table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.operators import dictionary, encode, malls, positions
from shopfinder.plans import locators
from shopfinder.sources import scans as io
from shopfinder.sources import sparse

# Locators by name, each taking (behavior, queries, k) and returning (row_id, shop_id, score).
LOCATORS: dict[str, Callable[[DataFrame, DataFrame, int | None], DataFrame]] = {
    "cooccurrence": lambda b, q, k: locators.locate_cooccurrence(b, q),
    "likelihood": lambda b, q, k: locators.locate_likelihood(b, q),
    "rank": lambda b, q, k: locators.locate_rank(b, q, locators.LITERAL),
    "rank_corrected": lambda b, q, k: locators.locate_rank(b, q, locators.CORRECTED),
    "connected": lambda b, q, k: locators.locate_connected(b, q, locators.LITERAL),
    "connected_corrected": lambda b, q, k: locators.locate_connected(b, q, locators.CORRECTED),
    "set_knn": lambda b, q, k: locators.locate_set_knn(b, q, k or 3),
    "point_knn": lambda b, q, k: locators.locate_point_knn(b, q, k or 1),
    "weighted_point_knn": lambda b, q, k: locators.locate_weighted_point_knn(b, q, k or 20),
}

# Answer files: a header line for the coordinate locators, row_id order as text for the
# connected-network locator, plain lines otherwise.
WITH_HEADER = {"point_knn", "weighted_point_knn"}
SORTED_AS_TEXT = {"connected", "connected_corrected"}

# Concurrent per-mall writes of the wide signal tables.
MALL_WRITERS = 8


def _by_mall(df: DataFrame) -> DataFrame:
    """Rows of a mall side by side; adaptive execution splits a large mall by its measured size."""
    return df.hint("rebalance", F.col("mall_id"))


def store(df: DataFrame, path: str) -> DataFrame:
    """Writes a table, replacing earlier output, and reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_predictions(answers: DataFrame, path: str, header: bool = False,
                      sort_as_text: bool = False, unknown: str = "") -> None:
    """Writes ``row_id,shop_id`` lines; a null shop is written as ``unknown``.

    ``sort_as_text`` orders the lines by row_id compared as text (``10`` before ``2``), with
    a range-partitioned global sort whose part files concatenate in order.
    """
    out = answers.select(F.col("row_id").cast("string").alias("row_id"),
                         F.coalesce(F.col("shop_id"), F.lit(unknown)).alias("shop_id"))
    if sort_as_text:
        out = out.orderBy("row_id")
    (out.write.mode("overwrite").option("header", str(header).lower())
     .option("emptyValue", "").option("quoteAll", "false").csv(path))


def locate_job(spark: SparkSession, behavior_path: str, queries_path: str, output: str,
               method: str = "cooccurrence", k: int | None = None, fmt: str | None = None,
               header: bool = True, unknown: str = "") -> DataFrame:
    """Locates every query scan with ``method`` and writes ``<output>/predictions``.

    ``fmt`` is ``parquet`` or ``csv`` (guessed from the path when omitted); ``header`` says
    whether CSV inputs start with a header line.  Answers are kept in ``<output>/answers``.
    """
    if method not in LOCATORS:
        raise ValueError(f"unknown locator {method!r}; choose from {sorted(LOCATORS)}")
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    answers = store(LOCATORS[method](behavior, queries, k), os.path.join(output, "answers"))
    write_predictions(answers, os.path.join(output, "predictions"), header=method in WITH_HEADER,
                      sort_as_text=method in SORTED_AS_TEXT, unknown=unknown)
    return answers


def split_by_mall_job(spark: SparkSession, behavior_path: str, queries_path: str,
                      shops_path: str, output: str, fmt: str | None = None,
                      header: bool = True) -> DataFrame:
    """Attaches malls to labelled scans and writes the tables split by mall.

    Writes ``behavior_with_mall`` (the enriched table), ``malls`` (the distinct mall list),
    and ``behavior_by_mall`` / ``queries_by_mall`` partitioned by ``mall_id`` so that a
    per-mall read prunes to its folder.  Rows whose mall is null or unlisted go to no split.
    """
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    shops = io.read_shops(spark, shops_path)
    enriched = store(malls.attach_mall(behavior, shops), os.path.join(output, "behavior_with_mall"))
    listed = store(malls.mall_list(shops), os.path.join(output, "malls"))
    (_by_mall(enriched.join(listed, "mall_id", "left_semi")).write.mode("overwrite").partitionBy("mall_id")
     .parquet(os.path.join(output, "behavior_by_mall")))
    (_by_mall(queries.join(listed, "mall_id", "left_semi")).write.mode("overwrite").partitionBy("mall_id")
     .parquet(os.path.join(output, "queries_by_mall")))
    return enriched


def mall_vocabulary_job(spark: SparkSession, behavior_path: str, queries_path: str,
                        shops_path: str, output: str, fmt: str | None = None,
                        header: bool = True) -> DataFrame:
    """Saves every mall's shared vocabulary ``(mall_id, bssid, idx)`` as a reusable table."""
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    shops = io.read_shops(spark, shops_path)
    return store(malls.mall_vocabulary(behavior, queries, shops), output)


def map_access_points_job(spark: SparkSession, behavior_path: str, queries_path: str, output: str,
                          fmt: str | None = None, header: bool = True) -> DataFrame:
    """Saves the estimated position of every access point heard in either scan table."""
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    return store(positions.access_point_positions(behavior, queries), output)


def mall_signal_matrix_job(spark: SparkSession, behavior_path: str, queries_path: str,
                           shops_path: str, output: str, fmt: str | None = None,
                           header: bool = True) -> DataFrame:
    """Writes dense signal vectors, then one wide scan table and one wide query table per mall.

    ``<output>/vectors`` holds every scan's vector, partitioned by mall; ``<output>/wide/
    <kind>/mall_id=<m>`` holds mall m's wide table with columns ``wifi_0..`` as wide as its
    vocabulary.  Each wide write reads only its mall's partition of the vectors, and a few
    of them run at once.
    """
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    shops = io.read_shops(spark, shops_path)
    vocab = store(malls.mall_vocabulary(behavior, queries, shops),
                   os.path.join(output, "vocabulary"))
    vectors_path = os.path.join(output, "vectors")
    (_by_mall(malls.signal_vectors(behavior, queries, shops, vocab)).write
     .mode("overwrite").partitionBy("mall_id").parquet(vectors_path))
    vectors = io.read_by_mall(spark, vectors_path)
    sizes = vocab.groupBy("mall_id").agg(F.count(F.lit(1)).alias("width"))
    widths = {r["mall_id"]: r["width"] or 0
              for r in malls.mall_list(shops).join(sizes, "mall_id", "left").collect()}

    def write_mall(mall: str) -> None:
        one = vectors.where(F.col("mall_id") == mall)
        for kind in ("train", "query"):
            (malls.wide_signal_table(one, widths[mall], kind).write.mode("overwrite")
             .parquet(os.path.join(output, "wide", kind, f"mall_id={mall}")))

    with ThreadPoolExecutor(max_workers=MALL_WRITERS) as pool:
        list(pool.map(write_mall, sorted(widths)))
    return vectors.select("kind", "id", "mall_id", "day", "shop_id", "longitude", "latitude",
                          "signals")


def sparse_encode_job(spark: SparkSession, behavior_path: str, queries_path: str, output: str,
                      fmt: str | None = None, header: bool = True) -> DataFrame:
    """Numbers shops and APs, saves both dictionaries, writes scans and queries as sparse text.

    Writes ``shop_dictionary``, ``ap_dictionary``, ``train`` (label = shop number) and
    ``query`` (label = row_id) under ``output``; returns ``(kind, id, label, indices)``.
    """
    behavior = io.read_behavior(spark, behavior_path, fmt, header)
    queries = io.read_queries(spark, queries_path, fmt, header)
    shop_dict = store(dictionary.shop_dictionary(behavior), os.path.join(output, "shop_dictionary"))
    ap_dict = store(dictionary.ap_dictionary(behavior, queries),
                     os.path.join(output, "ap_dictionary"))
    encoded = store(encode.encode_scans(behavior, queries, shop_dict, ap_dict),
                     os.path.join(output, "encoded"))
    for kind in ("train", "query"):
        sparse.write_sparse(encoded.where(F.col("kind") == kind), os.path.join(output, kind))
    return encoded


def svd_reduce_job(spark: SparkSession, input_path: str, k: int, output: str,
                   features: int | None = None, rows_path: str | None = None) -> DataFrame:
    """Reads presence-vector text, fits a rank-k SVD, writes the projected rows as text.

    ``features`` defaults to the largest index in the file.  ``rows_path`` names the table that
    the file was written from, for its row ids; without it, lines are numbered.  Returns ``(id,
    label, features)`` with ``features`` the k projected values.
    """
    from shopfinder.models import svd
    lines = sparse.read_sparse(spark, input_path)
    n = features or sparse.num_features(lines)
    model = svd.fit_svd(sparse.read_vectors(spark, input_path, n), n, min(k, n))
    rows = sparse.with_ids(lines, _rows_behind(spark, rows_path))
    projected = store(svd.project(rows, model, ["id", "label"]).select("id", "label", "features"),
                       os.path.join(output, "projected"))
    sparse.write_values(projected, os.path.join(output, "vectors"))
    return projected


def _rows_behind(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The labelled rows of an ``encoded`` table, if one is given."""
    return None if path is None else spark.read.parquet(path).where(F.col("kind") == "train")


def tree_holdout_job(spark: SparkSession, input_path: str, max_depth: int = 10,
                     max_bins: int = 32, impurity: str = "gini", test_fraction: float = 0.3,
                     seed: int = 42, rows_path: str | None = None,
                     show: bool = True) -> tuple[DataFrame, str]:
    """Trains a tree on presence-vector text with a holdout; prints the error and the tree.

    Presence takes two bins, so any ``max_bins`` from 2 gives the same tree.  ``rows_path`` is as
    for :func:`svd_reduce_job`.  Returns ``(n_test, n_wrong, error)`` and the tree's text.
    """
    from shopfinder.models import presence_tree, tree
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    rows = sparse.with_ids(sparse.read_sparse(spark, input_path), _rows_behind(spark, rows_path))
    train, test = tree.split_rows(rows, test_fraction, seed, "id")
    nodes = presence_tree.train_presence_tree(train, max_depth, impurity)
    error = tree.holdout_error(presence_tree.predict_presence(nodes, test))
    text = presence_tree.tree_text(nodes)
    if show:
        row = error.first()
        print(f"test error = {row['error']} ({row['n_wrong']} of {row['n_test']})")
        print(text)
    return error, text
