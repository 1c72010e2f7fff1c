"""Benchmark questions and answers that stand in documents.

Every ``WINDOW`` consecutive words of an item form a pattern; an item with fewer
words is one pattern.  One Aho-Corasick automaton over the patterns reads each
text once, and what it finds is mapped back to offsets in the original text.
Case and punctuation do not matter.

An automaton holds about ``MAX_CHARS`` characters of items.  A larger benchmark
is searched block by block, and the findings of each document are put together.

Defined cases: a NULL or empty text has no words and no findings, and an item
without words is never found.  Texts are read whole, whatever their length.
Repeated rows are judged alike, rows without doc_id like any other.  Rows of items
that share an item_id count as one item; one without item_id is named ``null``.
An empty benchmark finds nothing.  Further columns of either table are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.benchmark_items import item_blocks, plain_words
from tidewatch.llm.repeated_passages import merged

WINDOW = 10
MAX_CHARS = 2_000_000
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SPANS = "array<struct<start: int, end: int>>"
FOUND = f"n_words long, words {SPANS}, passages {SPANS}, items array<string>"


class Patterns:
    """The patterns of a block of items, as sequences of word numbers in one automaton."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, words in items:
            name = "null" if item_id is None else str(item_id)
            coded = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            for k in range(max(1, len(coded) - window + 1)):
                owners.setdefault(coded[k:k + window], set()).add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, names in owners.items():
            self.automaton.add_word(pattern, (len(pattern), names))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> tuple[int, list, list, list[str]]:
        """Number of words, runs of words that belong to items, where they stand in the text, and the items."""
        words = plain_words(text)
        if not self.numbers or not words:
            return len(words), [], [], []
        number = self.numbers.get
        hits, names = [], set()
        for last, (length, owners) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            hits.append({"start": last + 1 - length, "end": last + 1})
            names |= owners
        runs = merged(hits)
        places = [m.span() for m in WORD.finditer(text)] if runs else []
        return len(words), runs, [(places[a][0], places[b - 1][1]) for a, b in runs], sorted(names)


def _search(docs: DataFrame, items: list, window: int) -> DataFrame:
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = Patterns(items, window)
        for texts in batches:
            yield pd.DataFrame(map(patterns.search, texts), columns=["n_words", "words", "passages", "items"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), found("text").alias("f")).select(
        "doc_id", "version", "f.*")


def _merge(spans: pd.Series) -> pd.Series:
    return spans.map(merged)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_chars: int = MAX_CHARS) -> DataFrame:
    """``doc_id, n_words, words, passages, items`` of every document.

    ``words`` are runs of word numbers that belong to an item and ``passages`` the
    same runs as character offsets in the text, ends excluded; ``items`` are the
    ids found, sorted as text.
    """
    blocks = [_search(docs, block, window) for block in item_blocks(items, max_chars)]
    columns = ["doc_id", "n_words", "words", "passages", "items"]
    if len(blocks) == 1:
        return blocks[0].select(*columns)
    together, merge = lambda name: F.flatten(F.collect_list(name)), F.pandas_udf(_merge, SPANS)
    found = (reduce(DataFrame.union, blocks).groupBy("doc_id", "version")
             .agg(F.first("n_words").alias("n_words"), together("words").alias("words"),
                  together("passages").alias("passages"),
                  F.array_sort(F.array_distinct(together("items"))).alias("items"))
             .withColumns({name: merge(name) for name in ("words", "passages")})
             .withColumnsRenamed({"doc_id": "id", "version": "v"}))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"))
    return rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (F.col("version") == F.col("v"))).select(*columns)
