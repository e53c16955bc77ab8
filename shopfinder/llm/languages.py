"""Language of a text from interpolated Kneser-Ney models over characters.

Runs of ``ORDER`` characters are counted over all texts of known language.  Shorter runs count
in how many different contexts they occur.  The models of all languages share sorted arrays of
64-bit keys: a run of characters is its own key, 16 bits each, and a row beside the key holds
every language's log-probability.  A text gets the language with the lowest cross-entropy per
character.  It is marked as rejected if that is far above what texts of the language have.

Every run that occurs is in the models, which therefore grow with the corpus.  They are cut into
slices by the character before the last one: all that a run's probability depends on, but for a
table of single characters, then lies in its own slice.  A task holds one slice and adds up the
probabilities of that slice's runs; the sums of a text over all slices give its cross-entropy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfinder.llm.common import read_table, stored, with_row_ids

#: Characters per run.
ORDER = 4
#: Runs of all languages in one slice of the models, which is what a task holds in memory.  Only a
#: character that comes before the last one in more runs than that has a larger slice, of its own.
SLICE_RUNS = 1 << 21
#: A text is rejected this many deviations above its language's usual cross-entropy.
REJECTED_DEVIATIONS = 6.0
#: How fast the score nears 1 with the lead over the second language, in nats per character.
SHARPNESS = 8.0
#: Characters handled at once.
CHUNK = 1 << 21
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point: 0 if it isn't a letter, else its number within 16 bits."""
    table = np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32)
    return (table & 0xFFFF).astype(np.uint64) | (table > 0xFFFF)


def runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs that end at each letter or word end, and each text's number of them."""
    codes = np.frombuffer("".join(f"\0{t}\0" for t in texts).lower().encode("utf-32-le"), "<u4")
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    letters = _letters()[codes]
    kept = (letters > 0) | np.r_[True, letters[:-1] > 0]
    kept[np.r_[0, ends[:-1]]] = True
    upto = np.cumsum(kept)[ends - 1]
    letters = letters[kept]
    key = letters.copy()
    for back in range(1, ORDER):
        key[back:] |= letters[:-back] << np.uint64(16 * back)
    # A text starts with a word end, so runs never mix the words of two texts for long; those
    # that reach over the start of a text lose what lies before it.
    starts = np.r_[0, upto[:-1]]
    for at in range(ORDER - 1):
        own = starts + at
        own = own[own < np.r_[starts[1:], len(key)]]
        key[own] &= np.uint64((1 << 16 * (at + 1)) - 1)
    return key, np.diff(np.r_[0, upto])


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``CHUNK`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_runs(documents: DataFrame) -> DataFrame:
    """``(lang, run, n)`` over all texts of known language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                for group in _chunks(texts.tolist()):
                    found, n = np.unique(runs(group)[0], return_counts=True)
                    if lang in totals:
                        found = np.r_[totals[lang][0], found]
                        n = np.r_[totals[lang][1], n]
                        found, at = np.unique(found, return_inverse=True)
                        n = np.bincount(at, n).astype(np.int64)
                    totals[lang] = found, n
        for lang, (found, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.view(np.int64)),
                 pa.array(n.astype(np.int64))], names=["lang", "run", "n"])

    parts = documents.where("text is not null and lang is not null").select("lang", "text")
    return (parts.mapInArrow(counted, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


@dataclass
class Totals:
    """What every slice needs to know of the whole corpus.

    ``letters`` has for each language the single characters and in how many contexts they occur;
    ``discounts`` has what is taken off the counts of runs, by language and length.
    """

    letters: dict[str, tuple[np.ndarray, np.ndarray]]
    discounts: dict[tuple[str, int], float]


def corpus_totals(counts: DataFrame) -> Totals:
    """Totals of a table of counted runs; at most 65,536 characters a language."""
    level, spread = counts.select("lang", "run", "n"), None
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            shorter = F.col("run").bitwiseAND(F.lit((1 << 16 * order) - 1))
            level = level.groupBy("lang", shorter.alias("run")).agg(F.count(F.lit(1)).alias("n"))
        rare = level.groupBy("lang").agg(
            F.count_if(F.col("n") == 1).alias("ones"), F.count_if(F.col("n") == 2).alias("twos")
        ).withColumn("order", F.lit(order))
        spread = rare if spread is None else spread.unionByName(rare)
    discounts = {(r["lang"], r["order"]):
                 max(0.1, r["ones"] / (r["ones"] + 2 * r["twos"])) if r["ones"] else 0.1
                 for r in spread.collect()}
    return Totals({lang: _sorted(own) for lang, own in level.toPandas().groupby("lang")}, discounts)


class Slice:
    """Log-probabilities, for all languages at once, of runs with certain characters before the last."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], first: int, end: int,
                 totals: Totals):
        """``counts`` has each language's runs whose character before the last is in the range."""
        self.languages = sorted(totals.letters)
        self.first, self.end = first, end
        self.keys: list[np.ndarray] = []
        self.logs: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.backoffs: list[np.ndarray] = []
        levels = {}
        for lang in self.languages:
            run, n = counts.get(lang, (np.zeros(0, np.uint64), np.zeros(0)))
            own = [(run, n.astype(float))]
            for order in range(ORDER - 1, 1, -1):
                mask = np.uint64((1 << 16 * order) - 1)
                shorter, contexts = np.unique(own[0][0] & mask, return_counts=True)
                own.insert(0, (shorter, contexts.astype(float)))
            levels[lang] = [totals.letters[lang], *own]
        symbols = max([2, *(len(run) for run, _ in totals.letters.values())])
        below = np.full((1, len(self.languages)), 1 / symbols)
        for order in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([levels[x][order - 1][0] for x in self.languages]))
            contexts = np.unique(keys >> np.uint64(16))
            shares = np.zeros((len(keys), len(self.languages)))
            left = np.ones((len(contexts), len(self.languages)))
            for column, lang in enumerate(self.languages):
                run, n = levels[lang][order - 1]
                discount = totals.discounts[lang, order]
                at = np.searchsorted(contexts, run >> np.uint64(16))
                total = np.bincount(at, n, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                seen = total > 0
                left[seen, column] = discount * kinds[seen] / total[seen]
                shares[np.searchsorted(keys, run), column] = (n - discount) / total[at]
            if order > 1:
                suffix = keys & np.uint64((1 << 16 * (order - 1)) - 1)
                lower = below[np.searchsorted(self.keys[-1], suffix)]
            else:
                lower = below
            below = shares + left[np.searchsorted(contexts, keys >> np.uint64(16))] * lower
            self.keys.append(keys)
            self.logs.append(np.log(below).astype(np.float32))
            self.contexts.append(contexts)
            self.backoffs.append(np.log(left).astype(np.float32))
        self.nothing = np.float32(-np.log(symbols) - 5)

    def log_probabilities(self, run: np.ndarray) -> np.ndarray:
        """One row per run and a column per language."""
        result = np.zeros((len(run), len(self.languages)), np.float32)
        open_rows = np.arange(len(run))
        for order in range(ORDER, 0, -1):
            key = run[open_rows] & np.uint64((1 << 16 * order) - 1)
            at = np.minimum(np.searchsorted(self.keys[order - 1], key), len(self.keys[order - 1]) - 1)
            found = self.keys[order - 1][at] == key
            result[open_rows[found]] += self.logs[order - 1][at[found]]
            open_rows, key = open_rows[~found], key[~found] >> np.uint64(16)
            if not len(open_rows):
                return result
            contexts = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(contexts, key), len(contexts) - 1)
            known = contexts[at] == key
            result[open_rows[known]] += self.backoffs[order - 1][at[known]]
        result[open_rows] += self.nothing
        return result

    def sums(self, texts: list[str]) -> np.ndarray:
        """A row per text: each language's summed log-probability, and the number of runs summed."""
        found = [np.zeros((0, len(self.languages) + 1))]
        for group in _chunks(texts):
            run, sizes = runs(group)
            previous = run >> np.uint64(16) & np.uint64(0xFFFF)
            own = (previous >= self.first) & (previous < self.end)
            text = np.repeat(np.arange(len(group)), sizes)[own]
            run = run[own]
            sums = np.zeros((len(group), len(self.languages) + 1))
            sums[:, -1] = np.bincount(text, minlength=len(group))
            for at in range(0, len(run), CHUNK):
                logs = self.log_probabilities(run[at:at + CHUNK]).astype(np.float64)
                part = text[at:at + CHUNK]
                first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                sums[part[first], :-1] += np.add.reduceat(logs, first)
            found.append(sums)
        return np.concatenate(found)


@dataclass
class Models:
    """The languages, a broadcast of each slice, and each language's usual cross-entropy and spread."""

    languages: list[str]
    slices: list[Broadcast]
    usual: np.ndarray


def train(documents: DataFrame, slice_runs: int = SLICE_RUNS) -> Models | None:
    """Models of every language in ``lang``, from the counts of all texts; None without any."""
    counts = stored(count_runs(documents), "runs")
    previous = F.shiftrightunsigned("run", 16).bitwiseAND(F.lit(0xFFFF))
    sizes = counts.groupBy(previous.alias("previous")).count().orderBy("previous").collect()
    if not sizes:
        return None
    totals = corpus_totals(counts)
    # A slice is a range of characters; together they cover all, also those never seen.
    starts, size = [0], 0
    for row in sizes:
        if size and size + row["count"] > slice_runs:
            starts.append(row["previous"])
            size = 0
        size += row["count"]
    slices = []
    for first, end in zip(starts, [*starts[1:], 1 << 16]):
        rows = counts.where((previous >= first) & (previous < end)).toPandas()
        own = Slice({lang: _sorted(r) for lang, r in rows.groupby("lang")}, first, end, totals)
        slices.append(documents.sparkSession.sparkContext.broadcast(own))
    languages = sorted(totals.letters)
    return Models(languages, slices, _usual_entropies(documents, languages, slices))


def _text_entropies(documents: DataFrame, languages: list[str], slices: list[Broadcast]) -> DataFrame:
    """``(lang, _hash, entropy)``: each different text of known language, judged by that language's model."""
    rows = with_row_ids(documents.where(F.col("lang").isin(languages)).withColumn("_hash", F.xxhash64("text")))
    column = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int")
    parts = reduce(DataFrame.unionByName, (
        _slice_sums(rows, s, ["lang", "_hash"]).select(
            "_row", "lang", "_hash", F.element_at("sums", column).alias("log"), F.element_at("sums", -1).alias("runs"))
        for s in slices))
    texts = parts.groupBy("_row", "lang", "_hash").agg(
        (-F.sum("log") / F.greatest(F.sum("runs"), F.lit(1.0))).alias("entropy"))
    return texts.groupBy("lang", "_hash").agg(F.min("entropy").alias("entropy"))


def _usual_entropies(documents: DataFrame, languages: list[str], slices: list[Broadcast]) -> np.ndarray:
    """Mean and spread of the cross-entropies of each language; infinite with fewer than two texts."""
    found = (_text_entropies(documents, languages, slices).groupBy("lang")
             .agg(F.avg("entropy"), F.stddev_pop("entropy") + 0.05, F.count(F.lit(1))).collect())
    usual = np.full((2, len(languages)), np.inf)
    for lang, mean, spread, n in found:
        if n > 1:
            usual[:, languages.index(lang)] = mean, spread
    return usual


def _sorted(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    run, n = rows["run"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(run)
    return run[order], n[order]


def _slice_sums(documents: DataFrame, model: Broadcast, others: Sequence[str] = ()) -> DataFrame:
    """``(_row, others..., sums)`` of every text that has letters, for one slice of the models."""

    @F.pandas_udf("array<double>")
    def summed(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.value.sums(texts.tolist())), dtype=object)

    return documents.where(F.col("text").rlike(r"\p{L}")).select(
        "_row", *others, summed("text").alias("sums"))


def with_language(documents: DataFrame, models: Models | None) -> DataFrame:
    """Adds ``found``, a ``struct(lang, score, accepted)`` of each whole text.

    ``documents`` must be read straight from files and have ``text``.  A null text, one without
    letters, and any text when nothing was learned are ``und`` with score 0.  Equally likely
    languages go to the first by name.  Repeated rows are judged one by one.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(False).alias("accepted"))
    if models is None:
        return documents.withColumn("found", unknown)
    rows = with_row_ids(documents)
    parts = reduce(DataFrame.unionByName, (_slice_sums(rows, s) for s in models.slices))
    n = len(models.languages)
    sums = parts.groupBy("_row").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(n + 1)))
                                     .alias("sums"))

    @F.pandas_udf("lang string, score double, accepted boolean")
    def judged(sums: pd.Series) -> pd.DataFrame:
        sums = np.array(sums.tolist(), float).reshape(-1, n + 1)
        entropy = -sums[:, :-1] / np.maximum(1, sums[:, -1:])
        best, least = entropy.argmin(1), entropy.min(1)
        usual, spread = norms[:, best]
        most = usual + REJECTED_DEVIATIONS * np.where(np.isfinite(spread), spread, 0)
        return pd.DataFrame({
            "lang": np.array(languages, object)[best],
            "score": 1 / np.exp(-SHARPNESS * (entropy - least[:, None])).sum(1),
            "accepted": ~np.isfinite(usual) | (least <= most)})

    languages, norms = models.languages, models.usual
    return (rows.join(sums.select("_row", judged("sums").alias("found")), "_row", "left")
            .withColumn("found", F.coalesce("found", unknown)).drop("_row"))


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a quarter of them, chosen by doc_id, is never learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                          F.lit(False))
    found = with_language(documents.select("doc_id", "text"), train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.accepted")
