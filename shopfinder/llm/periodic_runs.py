"""Finds stretches of a text in which the same words repeat with a fixed period.

A run is a stretch of consecutive words in which words one period apart are equal, that holds
at least three periods and 24 words, and that no neighbouring word extends.  Short periods are
found by comparing the text with itself at every lag.  For longer ones, phrases are hashed at
several scales and only those with the least hash of their window are kept.  Inside a run, the
windows of two neighbouring periods are alike, so they keep the same phrase one period apart.
Each such pair is grown, word by word, to the whole run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Periods up to this one are found by direct comparison at every lag.
SHORT_PERIOD = 8
#: Words searched together; a longer text is searched alone.
CHUNK_WORDS = 1 << 17
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_539_415_821)

RUNS = "array<struct<start:long,length:long,period:long>>"


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo the prime for i below ``count``."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        step = np.uint64(pow(base, len(out), PRIME))
        out = np.concatenate([out, out * step % np.uint64(PRIME)])
    return out[:count]


class _PhraseHashes:
    """Hashes of all phrases of any one length, from running sums."""

    def __init__(self, words: np.ndarray):
        self.prime, self.tables = np.uint64(PRIME), []
        for base in BASES:
            powers = _powers(base, len(words) + 1)
            # Scattered first, so that small word numbers don't give small hashes.
            scattered = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(base) % self.prime
            sums = np.cumsum(scattered * powers[:-1] % self.prime)
            self.tables.append((powers, np.r_[np.uint64(0), sums]))

    def of_length(self, size: int) -> np.ndarray:
        whole = np.uint64(0)
        for powers, sums in self.tables:
            # Phrases are brought to one power of the base, so that equal ones have equal hashes.
            own = (sums[size:] - sums[:-size]) % self.prime * powers[::-1][:len(sums) - size] % self.prime
            whole = whole << np.uint64(31) | own
        return whole


def _over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least hash of a window of ``width`` places."""
    least = _over_windows(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    return np.flatnonzero(hashes == _over_windows(np.r_[edge, least, edge], width, np.maximum))


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, going by ``step``, equal those ``lag`` further right."""
    done, block = 0, 64
    while True:
        here = at + step * done
        size = min(block, len(words) - lag - here if step > 0 else here + 1)
        if size <= 0:
            return done
        low = here if step > 0 else here - size + 1
        other = np.flatnonzero(words[low:low + size] != words[low + lag:low + lag + size])
        if len(other):
            return done + int(other[0] if step > 0 else size - 1 - other[-1])
        done, block = done + size, 2 * block


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """``(shortest period, phrase length, window width)`` of each scale.

    The phrase is as long as the scale's longest period, so that it occurs once a period.  The
    windows of two neighbouring periods fit into any run of three.
    """
    below = SHORT_PERIOD
    while LEAST_PERIODS * (below + 1) <= longest:
        size = below * 3 // 2
        yield below + 1, size, 2 * below + 3 - size
        below = size


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, by start and period.

    ``longest`` bounds the length of a run, if known.
    """
    longest = len(words) if longest is None else longest
    periods: dict[tuple[int, int], int] = {}

    def add(start: int, length: int, period: int) -> None:
        # A stretch repeats at multiples of its period as well; the smallest one counts.
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            periods[start, length] = min(period, periods.get((start, length), period))

    for lag in range(1, min(SHORT_PERIOD, longest // LEAST_PERIODS) + 1):
        breaks = np.r_[-1, np.flatnonzero(words[lag:] != words[:-lag]), len(words) - lag]
        gaps = np.diff(breaks) - 1
        for i in np.flatnonzero(gaps + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag)):
            add(int(breaks[i]) + 1, int(gaps[i]) + lag, lag)

    hashes = _PhraseHashes(words) if longest >= LEAST_PERIODS * (SHORT_PERIOD + 1) else None
    for shortest, size, width in _scales(longest):
        phrases = hashes.of_length(size)
        at = _minimizers(phrases, width)
        order = np.argsort(phrases[at], kind="stable")
        at, kept = at[order], phrases[at][order]
        lags = np.diff(at)
        seeds = np.flatnonzero((kept[1:] == kept[:-1]) & (lags >= shortest) & (lags <= size))
        reached: dict[int, int] = {}
        for place, lag in sorted(zip(at[seeds].tolist(), lags[seeds].tolist())):
            if place < reached.get(lag, 0):
                continue
            start = place - _matching(words, place - 1, lag, -1)
            length = place - start + _matching(words, place, lag, 1) + lag
            reached[lag] = start + length - lag
            add(start, length, lag)
    return sorted((start, length, period) for (start, length), period in periods.items())


def kept_words(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """True for words that stay when each run is cut to its first period."""
    change = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def _search(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs and collapsed text of each text of a group, searched side by side."""
    numbers: dict[str, int] = {}
    split = [WORD.findall(text) for text in texts]
    # A number of its own between two texts keeps runs inside them.
    joined = [numbers.setdefault(w, len(numbers)) for i, words in enumerate(split)
              for w in (*words, i)]
    starts = np.cumsum([0, *(len(words) + 1 for words in split)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(np.array(joined, np.int64), max(map(len, split))):
        own = int(np.searchsorted(starts, start, "right")) - 1
        runs[own].append((start - int(starts[own]), length, period))
    for words, own in zip(split, runs):
        if own:
            words = [words[i] for i in np.flatnonzero(kept_words(len(words), own))]
        yield own, " ".join(words)


def periodic_runs(text: Column) -> Column:
    """``struct<runs, collapsed>`` of each whole text.

    Words are what stands between ASCII white space, numbered from 0.  ``runs`` lists start,
    length and smallest period, by start and then period.  ``collapsed`` is the text without the
    words that only repeat a run's first period, joined by single spaces.  A null or empty text
    has no runs and collapses to an empty one.  Memory grows with the longest single text.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, group, size = [], [], 0
            for value in batch:
                if group and size + len(value) // 4 > CHUNK_WORDS:
                    found += _search(group)
                    group, size = [], 0
                group.append(value)
                size += len(value) // 4
            found += _search(group) if group else []
            yield pd.DataFrame({
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs]
                         for runs, _ in found],
                "collapsed": [text for _, text in found]})

    return searched(F.coalesce(text, F.lit("")))
