"""Nearest neighbours by inner product over learned partitions.

A graph of nearest neighbours over a bounded sample of vectors is cut into parts of equal size,
so that few neighbours are separated.  A small network then learns to tell from a vector which
parts hold its neighbours.  It puts every vector into its most probable part, and it sends a query to
as many parts as held-out sample queries needed for the wished recall.  In those parts, all
vectors are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfinder.llm.common import read_table, stored

#: Vectors that the graph and the network are fitted on.  Every vector is indexed.
SAMPLED_VECTORS = 6000
PARTS = 16
GRAPH_NEIGHBOURS = 10
HIDDEN = 64
EPOCHS = 40
#: Recall that sample queries must reach; the rest of the data differs a little from the sample.
WISHED_RECALL = 0.97
NEIGHBOURS = 20
#: Vectors compared at once, of the table and of the queries.
BLOCK = 4096
QUERY_BLOCK = 1024


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each vector's ``k`` others of largest inner product."""
    found = []
    for at in range(0, len(vectors), 1024):
        score = vectors[at:at + 1024] @ vectors.T
        score[np.arange(len(score)), at + np.arange(len(score))] = -np.inf
        found.append(np.argpartition(-score, min(k, len(vectors) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Cuts the graph into ``parts`` (a power of two) equal parts, halving it again and again.

    Each half is cut at the median of a slow mode of diffusion over the links: well-linked nodes
    have like values there, so the cut goes through few links.
    """
    label = np.zeros(len(graph), np.int64)
    rng = np.random.default_rng(0)
    for _ in range(parts.bit_length() - 1):
        for part in range(int(label.max()), -1, -1):
            own = np.flatnonzero(label == part)
            place = np.full(len(graph), -1)
            place[own] = np.arange(len(own))
            near = place[graph[own]]
            a, b = np.repeat(np.arange(len(own)), near.shape[1]), near.ravel()
            a, b = a[b >= 0], b[b >= 0]
            a, b = np.r_[a, b], np.r_[b, a]
            degree = np.maximum(1, np.bincount(a, minlength=len(own)))
            value = rng.standard_normal(len(own))
            for _ in range(60):
                value = (value + np.bincount(a, value[b], len(own)) / degree) / 2
                value -= np.average(value, weights=degree)
                value /= np.abs(value).max() + 1e-12
            upper = np.zeros(len(own), bool)
            upper[np.argsort(value, kind="stable")[len(own) // 2:]] = True
            label[own] = 2 * part + upper
    return label


class Router:
    """A network with one hidden layer that gives the parts' probabilities for vectors."""

    def __init__(self, vectors: np.ndarray, share: np.ndarray):
        """``share``: for each vector, the share of its neighbours in each part."""
        rng = np.random.default_rng(1)
        sizes = (vectors.shape[1], HIDDEN, share.shape[1])
        self.layers = [rng.standard_normal((a + 1, b)) * (2 / a) ** 0.5
                       for a, b in zip(sizes, sizes[1:])]
        first, second = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(vectors))
            for at in range(0, len(order), 256):
                rows, step = order[at:at + 256], step + 1
                x = np.c_[vectors[rows], np.ones(len(rows))]
                hidden = np.c_[np.maximum(0, x @ self.layers[0]), np.ones(len(rows))]
                error = (self._softmax(hidden @ self.layers[1]) - share[rows]) / len(rows)
                back = (error @ self.layers[1][:-1].T) * (hidden[:, :-1] > 0)
                for i, slope in enumerate((x.T @ back, hidden.T @ error)):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                    self.layers[i] -= 0.003 * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each vector, most probable first."""
        one = np.ones((len(vectors), 1))
        hidden = np.maximum(0, np.c_[vectors, one] @ self.layers[0])
        return np.argsort(-(np.c_[hidden, one] @ self.layers[1]), axis=1, kind="stable")


def fit_router(sample: np.ndarray) -> tuple[Router, int]:
    """The network, and the number of parts in which to search."""
    parts = min(PARTS, 1 << max(0, (len(sample) // 32).bit_length() - 1))
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    label = balanced_parts(graph, parts)
    held_out = np.arange(len(sample)) % 8 == 0
    near = label[graph]
    share = np.stack([(near == p).mean(1) for p in range(parts)], axis=1)
    router = Router(sample[~held_out], share[~held_out])
    ranked = router.ranked(sample)
    placed = ranked[:, 0]
    wanted = neighbour_graph(sample, NEIGHBOURS)[held_out]
    turn = np.argsort(ranked[held_out], axis=1)
    turns = np.take_along_axis(turn, placed[wanted], axis=1)
    recall = [(turns < n).mean() for n in range(1, parts + 1)]
    return router, next((n for n, r in enumerate(recall, 1) if r >= WISHED_RECALL), parts)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def nearest(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest other vectors found.

    ``vectors`` has ``vec_id`` and ``embedding``; the SQL condition ``is_query`` picks the queries.
    Vectors that are null, zero, without an id, of another length than most, or hold null or
    non-finite components take no part.  Ties go to the smaller vec_id.  Rows of one vec_id are one
    vector, which is no neighbour of its own.
    """
    clean = vectors.select("vec_id", "embedding").where(
        "vec_id is not null and embedding is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    counts = clean.groupBy(F.size("embedding").alias("width")).count().orderBy(
        F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if counts is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, total = counts
    clean = clean.where(F.size("embedding") == width)
    rows = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_VECTORS).collect()
    sample = np.array([r["embedding"] for r in rows], float)
    router, probes = fit_router(sample)

    @F.pandas_udf("array<int>")
    def ranked(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(np.stack(embeddings).astype(float)).astype(np.int32)))

    placed = stored(clean.withColumn("parts", F.slice(ranked("embedding"), 1, probes)), "placed")

    def packed(rows: DataFrame, size: int) -> DataFrame:
        """Vectors of one part side by side: a few rows of ids and of one matrix each."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part = batch.column(0).to_numpy()
                for own in np.unique(part):
                    at = np.flatnonzero(part == own)
                    for i in range(0, len(at), size):
                        some = batch.take(pa.array(at[i:i + size]))
                        yield pa.RecordBatch.from_arrays([
                            pa.array([own], pa.int32()),
                            pa.array([some.column(1).to_numpy().tobytes()], pa.binary()),
                            pa.array([_matrix(some.column(2), width).tobytes()], pa.binary())],
                            names=["part", "ids", "matrix"])

        return rows.mapInArrow(pack, "part int, ids binary, matrix binary")

    # A part is dealt over as many tasks as its size asks for if all parts were equal; a larger part has
    # more blocks in each.  So the number of tasks that compare grows with the table, and every block of
    # queries visits all shares of its part.
    shares = max(1, total // (PARTS * BLOCK))
    salt = F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    share = (F.col("parts")[0] * shares + salt).cast("int")
    base = placed.select(share.alias("part"), "vec_id", "embedding")
    blocks = packed(base.repartition("part").sortWithinPartitions("part"), BLOCK)
    asked = placed.where(is_query).select(F.explode("parts").alias("part"), "vec_id", "embedding")
    queries = packed(asked.repartition("part", salt).sortWithinPartitions("part"), QUERY_BLOCK)
    every = F.explode(F.sequence(F.col("part") * shares, (F.col("part") + 1) * shares - 1))
    pairs = queries.select(every.alias("part"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries")) \
        .join(blocks, "part").select("query_ids", "queries", "ids", "matrix")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                query_ids, asked, ids, held = (np.frombuffer(c[i].as_buffer(), t) for c, t in zip(
                    batch.columns, (np.int64, float, np.int64, float)))
                score = asked.reshape(-1, width) @ held.reshape(-1, width).T
                score[query_ids[:, None] == ids] = -np.inf
                least = (np.partition(score, -k, axis=1)[:, -k] if len(ids) > k
                         else np.full(len(score), -np.inf))
                row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
                order = np.lexsort((ids[column], -score[row, column], row))
                row, column = row[order], column[order]
                first = np.searchsorted(row, row, "left")
                top = np.arange(len(row)) - first < k
                row, column = row[top], column[top]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row]), pa.array(ids[column]), pa.array(score[row, column])],
                    names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(compare, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_twentieth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
