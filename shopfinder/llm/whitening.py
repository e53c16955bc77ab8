"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The centred vectors are orthogonalised by repeated Cholesky factorisation.  Every pass sums
the Gram matrix of the vectors on the executors, factors it, and solves the triangular system
for the next pass.  The first factorisation is shifted, so that it succeeds for badly
conditioned vectors too, and the passes after it remove what the shift left.  The product of
the factors is a small matrix with the singular values of all vectors, and its decomposition
gives the components without the loss of precision of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Groups in which the matrices of all tasks are added up before the driver adds the rest.
SUM_GROUPS = 64
MOST_PASSES = 8
#: How close to orthogonal the passes bring the vectors.
ORTHOGONAL = 1e-11
#: Directions with less than this share of the largest spread hold only rounding errors.
LEAST_SPREAD = 1e-9


@dataclass(frozen=True)
class Whitening:
    """Components fitted on all vectors.

    ``sums`` has each dimension's sum over ``count`` vectors, exact for whole numbers below
    2 ** 53.  ``directions`` has a unit column for each component, ``explained`` its share of the
    total variance.  ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """The whitened components of a vector as an array; null for unusable vectors."""
        mean = self.sums / max(1, self.count)
        scaled = self.directions / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def projected(vectors: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(vectors), dtype=object)
            known = vectors.notna().to_numpy()
            if known.any():
                rows = (np.stack(vectors[known]).astype(float) - mean) @ scaled
                out[known] = pd.Series(list(rows), index=out.index[known])
            return out

        return projected(F.when(usable(vector) & (F.size(vector) == len(self.sums)), vector))


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _summed(vectors: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``term`` over all blocks of rows; ``vectors`` has one column of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                own = term(rows.astype(float).reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            group = TaskContext.get().partitionId() % SUM_GROUPS
            yield pa.RecordBatch.from_arrays(
                [pa.array([group], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                names=["part", "total"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["total"])
        return pd.DataFrame({"total": [total.tobytes()]})

    merged = vectors.mapInArrow(add, "part int, total binary").groupBy("part").applyInPandas(
        merge, "total binary").collect()
    return sum(np.frombuffer(r["total"]) for r in merged)


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper triangular factor of a Gram matrix, shifted if wished or needed."""
    shift = 11 * len(gram) * (len(gram) + 1) * np.finfo(float).eps * max(np.trace(gram), 1e-300)
    step = shift if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + step * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            step = max(shift, 100 * step)


def fit_whitening(vectors: DataFrame, column: str = "embedding",
                  components: int = COMPONENTS) -> Whitening:
    """Fits up to ``components`` components on every usable vector of ``column``.

    Vectors that are null or empty, hold null or non-finite entries, or differ in length from most
    others take no part; repeated ones count each time.  Directions without variance give no
    component, so equal vectors, a single one or none give no components at all.
    """
    rows = vectors.select(F.col(column).alias("vector")).where(usable(F.col("vector")))
    most = rows.groupBy(F.size("vector").alias("width")).count().orderBy(
        F.desc("count"), "width").first()
    if most is None:
        none = np.zeros(0)
        return Whitening(0, none, np.zeros((0, 0)), none, none, 0.0)
    width, count = most
    rows = rows.where(F.size("vector") == width)
    sums = _summed(rows, width, lambda x: x.sum(0))
    mean = sums / count

    def gram(change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def own(x: np.ndarray) -> np.ndarray:
            moved = np.c_[change(x - mean), np.ones(len(x))]
            return (moved.T @ moved).ravel()
        both = _summed(rows, width, own)
        return both.reshape(int(len(both) ** 0.5), -1)

    factor = np.eye(width)
    now = gram(lambda x: x)[:-1, :-1]
    for step in range(MOST_PASSES):
        factor = _factor(now, shifted=step == 0) @ factor
        now = gram(lambda x, f=factor: np.linalg.solve(f.T, x.T).T)[:-1, :-1]
        spread = np.linalg.eigvalsh(now)
        if np.all((np.abs(spread - 1) < ORTHOGONAL) | (spread < ORTHOGONAL)):
            break
    # What is left between the last vectors and orthogonal ones goes into the factor as well.
    left, turn = np.linalg.eigh(now)
    _, spread, turned = np.linalg.svd((np.sqrt(np.maximum(left, 0)) * turn).T @ factor)
    rounding = 8 * np.finfo(float).eps * np.abs(mean).max() * (width * count) ** 0.5
    kept = min(components, int((spread > max(rounding, LEAST_SPREAD * spread[0])).sum()))
    variances = spread[:kept] ** 2 / count
    directions = turned[:kept].T
    if not kept:
        return Whitening(count, sums, directions, variances, variances, 0.0)
    checked = gram(lambda x: x @ (directions / np.sqrt(variances))) / count
    covariance = checked[:-1, :-1] - np.outer(checked[-1, :-1], checked[-1, :-1])
    return Whitening(count, sums, directions, variances, variances / (spread ** 2 / count).sum(),
                     float(np.abs(covariance - np.eye(kept)).max()))
