"""Toxicity scores from a linear classifier that is held steady under swaps of identity terms.

The classifier looks at the words of a text and their beginnings.  It is fitted on a bounded
sample of labelled texts.  For each sampled text that names a group of people, the fit also sees
the text with another group's name in its place, and pays for every difference between the two
scores.  So a group that is often named in toxic texts does not become a sign of toxicity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import read_table

WORD = re.compile(r"\w+")
#: Labelled texts of each class that the classifier is fitted on at most.
SAMPLED_TEXTS = 2500
#: Features kept at most: those whose shares in the two classes lie apart most clearly.
FEATURES = 3000
#: Texts that a feature must occur in.
LEAST_TEXTS = 4
BEGINNINGS = (4, 5, 6, 7, 8)
SWAP_PENALTY = 10.0
#: Terms that name groups of people and can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros"),
)


def word_features(word: str) -> list[str]:
    """The word itself, and its first letters marked as a beginning."""
    return [word, *(word[:n] + "~" for n in BEGINNINGS if len(word) > n)]


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...]) -> list[set[str]]:
    """The words with each identity term they hold replaced by each other one of its group."""
    return [words - {term} | {other} for group in terms for term in group if term in words
            for other in group if other != term]


def _sparse(sets: list[Collection[str]], index: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = [], []
    for row, words in enumerate(sets):
        own = {index[f] for w in words for f in word_features(w) if f in index}
        rows += [row] * len(own)
        columns += own
    return np.array(rows, np.int64), np.array(columns, np.int64)


def fit(texts: list[Collection[str]], toxic: list[int], penalty: float = SWAP_PENALTY,
        terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> tuple[dict[str, float], float]:
    """``(weight by feature, bias)`` of a logistic model over the distinct words of texts.

    Without texts of both classes there are no weights and the bias gives the known class's share.
    """
    y = np.array(toxic, float)
    if len(set(toxic)) < 2:
        return {}, 3.0 if toxic and toxic[0] else -3.0
    counts = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        counts[label].update({f for w in words for f in word_features(w)})
    total = [len(y) - y.sum(), y.sum()]

    def evidence(feature: str) -> float:
        """Log-likelihood ratio of the feature's two shares against one common share."""
        both = (counts[0][feature] + counts[1][feature]) / len(y)
        return sum(n * np.log(n / (t * p)) for c, t in zip(counts, total)
                   for n, p in ((c[feature], both), (t - c[feature], 1 - both)) if n)

    common = {f: evidence(f) for f in counts[0].keys() | counts[1].keys()
              if counts[0][f] + counts[1][f] >= LEAST_TEXTS}
    # Among so many features, chance alone sets about one apart by the logarithm of their number.
    chosen = sorted((f for f in common if common[f] > np.log(len(common)) + 1),
                    key=lambda f: (-common[f], f))[:FEATURES]
    named = {term for group in terms for term in group}
    index = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *sorted(named)]))}

    rows, columns = _sparse(texts, index)
    pairs = [(words, other) for words in map(set, texts) for other in swapped(words, terms)]
    before, after = (_sparse([p[i] for p in pairs], index) for i in (0, 1))
    weights, bias, n = np.zeros(len(index)), 0.0, len(index)
    balance = np.where(y == 1, 0.5 / total[1], 0.5 / total[0])
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, 301):
        score = np.bincount(rows, weights[columns], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) * balance
        slope = np.bincount(columns, error[rows], n) + 1e-4 * weights
        if pairs:
            moved = (np.bincount(after[0], weights[after[1]], len(pairs))
                     - np.bincount(before[0], weights[before[1]], len(pairs)))
            moved *= penalty / len(pairs)
            slope += (np.bincount(after[1], moved[after[0]], n)
                      - np.bincount(before[1], moved[before[0]], n))
        slope = np.r_[slope, error.sum()]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        change = 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}, float(bias)


def fit_labelled(documents: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Fits on up to ``SAMPLED_TEXTS`` labelled documents of each class, chosen by a hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  The sample's few
    doc_ids are sent to the documents, which are never shuffled.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"))
    sampled = None
    for value in (0, 1):
        some = known.where(F.col("toxic") == value).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_TEXTS)
        sampled = some if sampled is None else sampled.unionByName(some)

    @F.pandas_udf("string")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([" ".join(sorted(set(WORD.findall(t.lower())))) for t in texts],
                         dtype=object)

    rows = (documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
            .select("doc_id", "toxic", distinct_words(F.coalesce("text", F.lit(""))).alias("words"))
            .collect())
    # Copies of a text would make its words look more telling than they are.
    texts = sorted({(r["words"], r["toxic"]) for r in rows})
    del rows
    # Texts share most words, so each word is kept once.
    return fit([tuple(map(intern, words.split())) for words, _ in texts], [toxic for _, toxic in texts])


def toxicity(text: Column, model: tuple[dict[str, float], float]) -> Column:
    """Score from 0 to 1 of each whole text; a null or empty text has the model's base score."""
    weights, bias = model

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            scores = []
            for text in texts:
                words = set(WORD.findall(text.lower()))
                if len(known) > 600_000:
                    known.clear()
                for w in words:
                    if w not in known:
                        known[w] = tuple(f for f in word_features(w) if f in weights)
                features = set().union(*map(known.__getitem__, words))
                scores.append(bias + sum(map(weights.__getitem__, sorted(features))))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(scores, float), -40, 40))))

    return scored(F.coalesce(text, F.lit("")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by doc_id, is never learned from."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_labelled(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
