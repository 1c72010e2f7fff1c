"""Ranked lexical search: the documents that best match each benchmark item.

A document scores, for each term of the item, the term's weight times a
saturated, length-adjusted count of its occurrences; all in whole numbers, so
scores do not depend on the order of addition.

1. The counts of all search terms are taken from each document once and stored.
2. They give the number of documents with each term, and the terms' weights.
3. Each task takes its documents in blocks and the items one by one, term at a
   time, the rarest first.  A term adds to the documents' accumulators.  Once the
   terms still to come cannot lift a new document to the k-th partial score, no
   more accumulators are created; those that exist are updated to the end, so
   their scores are exact.  The k-th score of earlier blocks counts as well.
4. The best of each task meet in a ranking by item.

Tasks hold one block of documents and at most k results an item; a benchmark of
more than ``MAX_CHARS`` characters is searched in blocks of items.

Defined cases: a NULL or empty text has no terms and is never found, nor does an
item without terms find anything.  Texts are read whole, whatever their length.
Equal scores are ordered by doc_id, documents without one last.  Repeated rows are
documents of their own, and each row of the items gets a ranking of its own.
Further columns of either table are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.benchmark_items import item_blocks, plain_words
from tidewatch.llm.tables import stored

TOP = 20
MAX_CHARS = 2_000_000
COUNTS = "doc_id long, n long, terms binary, counts binary"
BEST = "item int, doc_id long, score long"
# Stands for a missing doc_id inside the search, where it sorts last.
NO_ID = (1 << 63) - 1


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number, and the search terms among them with their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                if words:
                    found = [(numbers[w], c) for w, c in Counter(words).items() if w in numbers]
                    pairs = np.array(found, dtype=np.int32).reshape(-1, 2)
                    rows.append((doc_id, len(words), pairs[:, 0].tobytes(), pairs[:, 1].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(count, COUNTS)


def _documents_with(counts: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each search term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch["terms"]), dtype=np.int32), minlength=n_terms)
        yield pd.DataFrame({"term": np.flatnonzero(df), "df": df[df > 0]})

    found = counts.select("terms").mapInPandas(count, "term int, df long").groupBy("term").agg(F.sum("df").alias("df"))
    df = np.zeros(n_terms, dtype=np.int64)
    for r in found.collect():
        df[r["term"]] = r["df"]
    return df


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Block:
    """Postings of the search terms in a block of documents."""

    def __init__(self, batch: pd.DataFrame, n_terms: int, n_docs: int, n_words: int):
        self.ids = batch["doc_id"].to_numpy()
        term = np.frombuffer(b"".join(batch["terms"]), dtype=np.int32)
        count = np.frombuffer(b"".join(batch["counts"]), dtype=np.int32).astype(np.int64)
        doc = np.repeat(np.arange(len(batch)), batch["terms"].map(len) // 4)
        length = 100 - 25 + 25 * batch["n"].to_numpy() * n_docs // n_words
        gain = 1_000_000_000 * count // (1000 * count + 12 * length[doc])
        order = np.argsort(term, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))

    def search(self, query: list[tuple[int, int]], k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` documents that score at least ``reached``.

        ``query`` holds terms and their weights, rarest first.
        """
        found = [(self.doc[a:b], weight * self.gain[a:b]) for term, weight in query
                 if (a := self.bounds[term]) < (b := self.bounds[term + 1])]
        to_come = sum(int(gains.max()) for _, gains in found)
        scores, accepting = np.zeros(len(self.ids), dtype=np.int64), True
        for docs, gains in found:
            accepting = accepting and to_come >= reached
            if not accepting:
                known = scores[docs] > 0
                docs, gains = docs[known], gains[known]
            scores[docs] += gains
            to_come -= int(gains.max(initial=0)) if accepting else 0
            if len(docs) >= k:
                reached = max(reached, int(np.partition(scores[docs], -k)[-k]))
        good = np.flatnonzero(scores >= max(reached, 1))
        return _top(scores[good], self.ids[good], k)


def _rank(counts: DataFrame, queries: list[list[tuple[int, int]]], n_terms: int, n_docs: int, n_words: int,
          k: int) -> DataFrame:
    """Best documents of each task for each query."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            block = Block(batch, n_terms, n_docs, n_words)
            for i, query in enumerate(queries):
                scores, ids = best[i]
                found = block.search(query, k, int(scores[-1]) if len(scores) == k else 0)
                best[i] = _top(np.concatenate([scores, found[0]]), np.concatenate([ids, found[1]]), k)
        for i, (scores, ids) in enumerate(best):
            yield pd.DataFrame({"item": i, "doc_id": ids, "score": scores})

    return counts.mapInPandas(rank, BEST)


def _search_block(docs: DataFrame, items: list[tuple[object, list[bytes]]], id_type: str, k: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    asked = [Counter(numbers.setdefault(w, len(numbers)) for w in words) for _, words in items]
    counts = stored(_term_counts(docs, numbers), "ranked_search")
    n_docs, n_words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _documents_with(counts, len(numbers))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()]
    queries = [[(t, c * weight[t]) for t, c in sorted(terms.items(), key=lambda x: df[x[0]]) if df[t] and weight[t]]
               for terms in asked]
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)],
                                              f"item int, item_id {id_type}")
    return _rank(counts, queries, len(numbers), n_docs, n_words, k).join(names, "item")


def search(docs: DataFrame, items: DataFrame, k: int = TOP, max_chars: int = MAX_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item, those that score 0 excluded."""
    id_type = items.schema["item_id"].dataType.simpleString()
    found = reduce(DataFrame.union, (_search_block(docs, block, id_type, k).withColumn("block", F.lit(n))
                                     for n, block in enumerate(item_blocks(items, max_chars))))
    by_score = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
