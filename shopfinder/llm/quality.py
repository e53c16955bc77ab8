"""Quality scores learned from preferences between pairs of texts.

A text is described by the make-up of its characters, words and lines.  The score is fitted so
that each good labelled text wins against each poor one: the chance that it does is a logistic
function of the two scores' difference.  Texts count as good from the quantile of scores on that
leaves as many below as there are poor texts.

No pair is ever formed.  The chance depends on nothing but the two scores, so it is enough to know
what the texts of each class add up to at every level of the score.  Tasks add up their own texts,
and only these sums reach the driver, however many texts are labelled.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import read_table, stored

#: Pairs of score levels that the fit tells apart; each stands for all pairs of texts at these levels.
PAIRS = 1 << 16
#: Levels at which texts are counted to find the score that parts good from poor.
CUT_LEVELS = 1 << 16
#: Steps at which each measure's effect may change, taken from the values of each class.
STEPS = 8
QUANTILES = [i / (STEPS + 1) for i in range(1, STEPS + 1)]
#: Score of a text at the quantile that parts good texts from poor ones.
GOOD = 0.7
KINDS = ("upper", "lower", "letter", "digit", "space", "stop", "symbol")
MEASURES = ("letters", "upper", "digits", "stops", "symbols", "repeated words", "distinct words",
            "most frequent word", "word length", "words", "repeated lines", "line length")


@cache
def _kinds() -> np.ndarray:
    """The kind of each character of the basic plane; all others count as symbols."""
    def kind(char: str) -> str:
        category = unicodedata.category(char)
        if char.isspace():
            return "space"
        if category in ("Lu", "Lt"):
            return "upper"
        if category == "Ll":
            return "lower"
        if category[0] in "LM":
            return "letter"
        return "digit" if category[0] == "N" else "stop" if char in ".,;:?'\"()-" else "symbol"

    return np.array([KINDS.index(kind(chr(i))) for i in range(1 << 16)], np.int8)


def measures(text: str) -> list[float]:
    """The values of ``MEASURES`` for a whole text; an empty one has zeros."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = _kinds()[np.minimum(codes, 0xFFFF)]
    count = dict(zip(KINDS, np.bincount(kinds, minlength=len(KINDS)).tolist()))
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    seen = max(1, len(codes) - count["space"])
    letters = count["upper"] + count["lower"] + count["letter"]
    n = max(1, len(words))
    common = Counter(words)
    return [letters / seen, count["upper"] / max(1, letters), count["digit"] / seen,
            count["stop"] / seen, count["symbol"] / seen,
            sum(map(str.__eq__, words, words[1:])) / n,
            # Long texts repeat more words by nature.
            len(common) / n ** 0.75, max(common.values(), default=0) / n,
            (len(codes) - count["space"]) / n, np.log1p(len(words)),
            (len(lines) - len(set(lines))) / max(1, len(lines)), np.log1p(len(text) / max(1, len(lines)))]


@dataclass(frozen=True)
class QualityModel:
    """What a text gains at each step of each measure, and the score that parts good from poor."""

    steps: np.ndarray
    gains: np.ndarray
    cut: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of rows of measures; good texts have at least ``GOOD``."""
        raw = _above(values, self.steps) @ self.gains - self.cut + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def _above(values: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each row, which steps its measures lie above."""
    return (values[:, :, None] > steps).reshape(len(values), steps.size).astype(float)


# Adds up what a function makes of the measures and labels of texts, over all labelled texts.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _levels(gains: np.ndarray, levels: int) -> np.ndarray:
    """Bounds of equal levels that hold every score that the gains can add up to."""
    reached = np.cumsum(gains.reshape(len(MEASURES), -1), axis=1)
    low, high = np.minimum(reached.min(axis=1), 0).sum(), np.maximum(reached.max(axis=1), 0).sum()
    return np.linspace(low - 1e-6, high + 1e-6, levels + 1)


def _newton_step(total: Total, steps: np.ndarray, gains: np.ndarray, levels: int) -> np.ndarray:
    """The change of the gains that the losses of good texts, over all pairs, call for."""
    bounds = _levels(gains, levels)

    def placed(values: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = _above(values, steps)
        return x, good * levels + np.searchsorted(bounds, x @ gains) - 1

    def sums(values: np.ndarray, good: np.ndarray) -> np.ndarray:
        x, place = placed(values, good)
        out = np.zeros((2 * levels, 1 + steps.size))
        np.add.at(out, place, np.c_[np.ones(len(x)), x])
        return out

    found = total(sums)
    count, x = found[:, 0], found[:, 1:]
    score = x @ gains / np.maximum(count, 1)
    poor, good = slice(levels), slice(levels, None)
    share = np.r_[count[poor] / count[poor].sum(), count[good] / count[good].sum()]
    mean = x / np.maximum(count, 1)[:, None]
    lost = 1 / (1 + np.exp(np.clip(score[good][:, None] - score[poor], -40, 40)))
    lost_pairs = share[good][:, None] * lost * share[poor]
    close_pairs = lost_pairs * (1 - lost)
    slope = lost_pairs.sum(axis=1) @ mean[good] - lost_pairs.sum(axis=0) @ mean[poor] - 1e-3 * gains
    weight = np.r_[close_pairs.sum(axis=0), close_pairs.sum(axis=1)] / np.maximum(count, 1)

    def squares(values: np.ndarray, good: np.ndarray) -> np.ndarray:
        x, place = placed(values, good)
        return (x * weight[place][:, None]).T @ x

    across = mean[good].T @ close_pairs @ mean[poor]
    return np.linalg.solve(total(squares) - across - across.T + 1e-3 * np.eye(len(gains)), slope)


def _fitted(total: Total, quantiles: list[np.ndarray], counts: list[int], pairs: int) -> QualityModel:
    """Fits gains at the steps that the quantiles give; ``counts`` has the poor and the good texts."""
    steps = np.sort(np.concatenate([np.zeros((0, len(MEASURES))), *quantiles]).T, axis=1)
    gains = np.zeros(steps.size)
    if not all(counts):
        base = np.log(GOOD / (1 - GOOD))
        return QualityModel(steps, gains, base - 3 if counts[1] else base + 3)
    for _ in range(25):
        change = _newton_step(total, steps, gains, isqrt(pairs))
        gains = gains + change
        if np.abs(change).max() < 1e-2:
            break
    bounds = _levels(gains, CUT_LEVELS)
    below = np.cumsum(total(lambda values, good: np.histogram(_above(values, steps) @ gains, bounds)[0]))
    last, following = (np.searchsorted(below, counts[0], side) for side in ("left", "right"))
    return QualityModel(steps, gains, float(bounds[last + 1] + bounds[following]) / 2)


def fit(values: np.ndarray, good: np.ndarray, pairs: int = PAIRS) -> QualityModel:
    """Fits gains on rows of measures, labelled 1 or 0.

    With one label alone there are no pairs: every text then gets the same score, 0.95 or 0.05.
    """
    classes = [values[good == label] for label in (0, 1)]
    return _fitted(lambda work: work(values, good),
                   [np.quantile(own, QUANTILES, axis=0) for own in classes if len(own)],
                   [len(own) for own in classes], pairs)


def fit_labelled(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored).  Texts are measured where
    they are read; only their measures are shuffled.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("quality").cast("int").alias("good"))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts], dtype=object)

    # Copies of a text would count as many preferences.
    rows = stored(documents.select("doc_id", measured(F.coalesce("text", F.lit(""))).alias("values"))
                  .join(known, "doc_id").select("good", "values").distinct(), "measures")

    def total(work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (work(b["values"].flatten().to_numpy().reshape(-1, len(MEASURES)), b["good"].to_numpy())
                     for b in batches if b.num_rows)
            out = sum(parts, np.zeros(()))
            if out.ndim:
                yield pa.record_batch({"shape": [list(out.shape)], "sums": [out.tobytes()]})

        found = rows.mapInArrow(added, "shape array<long>, sums binary").toLocalIterator()
        return sum(np.frombuffer(r["sums"]).reshape(r["shape"]) for r in found)

    spread = [F.percentile_approx(F.col("values")[i], QUANTILES, 10_000) for i in range(len(MEASURES))]
    classes = {r["good"]: r for r in rows.groupBy("good").agg(
        F.count(F.lit(1)).alias("texts"), F.array(*spread).alias("quantiles")).collect()}
    return _fitted(total, [np.array(classes[label]["quantiles"]).T for label in sorted(classes)],
                   [classes[label]["texts"] if label in classes else 0 for label in (0, 1)], PAIRS)


def quality(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([measures(t) for t in texts], float).reshape(-1, len(MEASURES))
            yield pd.Series(model.scores(values))

    return scored(F.coalesce(text, F.lit("")))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a quarter of them, chosen by doc_id, is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_labelled(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))
