"""Passages that repeat one phrase over and over, found by internal pattern matching.

A run is a stretch of words with smallest period q that repeats at least
``MIN_REPEATS`` times and cannot be extended.  All texts of a batch are searched
together as one sequence of numbers, in which different texts share none:

1. Ranks of all stretches of 1, 2, 4, ... words are refined until every suffix has
   its place in the suffix array.
2. The sequence is cut into blocks of each of these lengths.  A block's occurrences
   are a range of the suffix array; a wavelet tree over the array finds the next
   one on either side.  A run with period q covers a block of q to 2q words whose
   next occurrence on one side lies exactly q words away, so the distances within a
   block's length are the candidate periods.
3. The ranks tell how far the text keeps such a period to both sides.  Stretches
   long enough are runs; of several periods of one stretch the smallest counts.

Defined cases: words are separated by ASCII white space and compared exactly.  A
NULL or empty text has no runs.  A task holds ``BATCH_WORDS`` words at a time,
or one text if that is longer; texts are never cut.  Rows are judged one by one,
with or without doc_id and however often they repeat.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
BATCH_WORDS = 65_536
RUNS = "n_words int, runs array<struct<start: int, length: int, period: int>>, collapsed string"


def stretch_ranks(codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all stretches of 1, 2, 4, ... numbers, and the suffix array.

    The rank of a stretch is the place of its first occurrence in the suffix
    array.  Each round sorts only those that are still alike.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    opens = np.append(True, np.diff(codes[order]) != 0)
    place = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    rank = np.full(2 * n, -1, dtype=np.int32)
    rank[order] = place
    ranks, step = [rank[:n]], 1
    while len(alike := np.flatnonzero(~(opens & np.append(opens[1:], True)))):
        members = order[alike]
        key = place[alike] * (n + 1) + rank[np.minimum(members + step, n)] + 1
        within = np.argsort(key, kind="stable")
        order[alike], key = members[within], key[within]
        opens[alike] = np.append(True, np.diff(key) != 0)
        place[alike] = np.maximum.accumulate(np.where(opens[alike], alike, 0))
        rank = rank.copy()
        rank[order[alike]] = place[alike]
        ranks.append(rank[:n])
        step *= 2
    return ranks, order


class WaveletTree:
    """Counts and orders the values within any range of a sequence, one level per bit."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            high = values >> bit & 1 == 1
            zeros = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values in places ``low`` to ``high`` are smaller than ``than``."""
        count = np.zeros(len(low), dtype=np.int32)
        for bit, zeros in self.levels:
            a, b, up = zeros[low], zeros[high], than >> bit & 1 == 1
            count += np.where(up, b - a, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest value, from 0, in places ``low`` to ``high``."""
        value = np.zeros(len(low), dtype=np.int32)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            up = n >= b - a
            n = np.where(up, n - (b - a), n)
            value |= up.astype(np.int32) << bit
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return value


def _candidates(ranks: list[np.ndarray], suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose distance may be the period of a run around them."""
    n, asked = len(suffixes), []
    for level, rank in enumerate(ranks):
        blocks = np.arange(0, n, 1 << level, dtype=np.int32)
        low = rank[blocks]
        high = low + np.bincount(rank, minlength=n)[low].astype(np.int32)
        often = high - low > 1
        asked.append(np.stack([blocks, low, high, np.full(len(blocks), 1 << level, dtype=np.int32)])[:, often])
    blocks, low, high, reach = np.concatenate(asked, axis=1)
    tree = WaveletTree(suffixes.astype(np.int32))
    own = tree.smaller(low, high, blocks)
    pairs = []
    for side in (-1, 1):
        inside = (own + side >= 0) & (own + side < high - low)
        other = tree.nth(low[inside], high[inside], own[inside] + side)
        near = np.abs(other - blocks[inside]) <= reach[inside]
        pairs.append(np.stack([np.minimum(other, blocks[inside]), np.maximum(other, blocks[inside])])[:, near])
    a, b = np.concatenate(pairs, axis=1).astype(np.int64)
    return np.divmod(np.unique(a * n + b), n)


def _shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many equal numbers follow (or precede) the places ``a`` and ``b``, ``a`` being smaller."""
    n, total = len(ranks[0]), np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(ranks))):
        i, j = (a + total, b + total) if forward else (a - total - (1 << level), b - total - (1 << level))
        ok = (j < n) & (i >= 0)
        equal = ok & (ranks[level][np.where(ok, i, 0)] == ranks[level][np.where(ok, j, 0)])
        total += equal.astype(np.int64) << level
    return total


def find_runs(codes: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """``start, length, period`` of all runs in a sequence of numbers, by start and period."""
    if len(codes) < min_words:
        return np.zeros((0, 3), dtype=np.int64)
    ranks, suffixes = stretch_ranks(codes)
    a, b = _candidates(ranks, suffixes)
    start = a - _shared(ranks, a, b, forward=False)
    length = b + _shared(ranks, a, b, forward=True) - start
    runs = np.stack([start, length, b - a], axis=1)[length >= np.maximum(min_words, min_repeats * (b - a))]
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts: list[list[bytes]], min_repeats: int, min_words: int) -> list[tuple[int, list, str]]:
    """Runs of every text, and the text with one copy left of each repeated phrase."""
    ends = np.cumsum([len(words) for words in texts])
    codes, size = [], 0
    for words in texts:
        known = dict(zip(dict.fromkeys(words), range(size, size + len(words))))
        codes += map(known.__getitem__, words)
        size += len(words)
    runs = find_runs(np.array(codes, dtype=np.int64), min_repeats, min_words)
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends)).tolist()
    rows = []
    for words, end, a, b in zip(texts, ends.tolist(), bounds, bounds[1:]):
        found = [(start - end + len(words), length, period) for start, length, period in runs[a:b].tolist()]
        kept = np.ones(len(words) if found else 0, dtype=bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        left = [words[i] for i in np.flatnonzero(kept)] if found else words
        rows.append((len(words), found, b" ".join(left).decode()))
    return rows


def periodic_runs(text: Column | str, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> Column:
    """Struct of ``n_words``, the ``runs`` by start and period, and the ``collapsed`` text.

    In the collapsed text a run keeps its first period, and words are separated
    by single spaces.
    """

    @F.pandas_udf(RUNS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for t in batch:
                words = (t or "").encode().split()
                if waiting and size + len(words) > BATCH_WORDS:
                    rows += _describe(waiting, min_repeats, min_words)
                    waiting, size = [], 0
                waiting.append(words)
                size += len(words)
            rows += _describe(waiting, min_repeats, min_words)
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return of(text)
