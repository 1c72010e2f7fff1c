"""Benchmark items in documents, and ranked search, against plain versions; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tidewatch.llm import decontamination, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEM_SCHEMA = "item_id long, text string, n_words int, score string"
VOCABULARY = [f"w{i}" for i in range(30)] + ["über", "Ñandú", "Straße", "x y"]


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def corpus(seed):
    draw = random.Random(seed)
    prose = lambda n: " ".join(draw.choices(VOCABULARY, k=n))
    items = [prose(25), prose(12), prose(4), "one", "", None, "?!", prose(10), prose(25)]
    texts = [f"{prose(40)}, {items[draw.randrange(9)]}. {prose(9)}" for _ in range(40)]
    texts += [None, "", " - ", "ONE", items[0].upper(), items[0].replace(" ", " - "), items[0][:-4], texts[0], texts[0]]
    return texts, items


@pytest.mark.parametrize("max_chars", [10**6, 60], ids=["one automaton", "several"])
def test_items_found_as_by_comparing_all_windows(spark, docs_of, max_chars):
    texts, items = corpus(1)
    ids = [*range(len(texts) - 3), None, 7, 7]
    asked = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(items)], ITEM_SCHEMA)
    windows = [(str(i), w[k:k + 10]) for i, t in enumerate(items) if (w := words(t)) for k in range(max(1, len(w) - 9))]
    expected = []
    for doc_id, text in zip(ids, texts):
        own, hit, names = words(text), set(), set()
        for name, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(name)
        expected.append((doc_id, len(own), sorted(hit), sorted(names)))
    rows = decontamination.find_items(docs_of(texts, ids), asked, max_chars=max_chars).collect()
    got = [(r["doc_id"], r["n_words"], [i for a, b in r["words"] for i in range(a, b)], r["items"]) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(e[2] for e in expected)
    by_id = dict(zip(ids, texts))
    for r in rows:
        if r["doc_id"] not in (None, 7):
            found = [words(by_id[r["doc_id"]][a:b]) for a, b in r["passages"]]
            assert found == [words(by_id[r["doc_id"]])[a:b] for a, b in r["words"]]


def plain_ranking(ids, texts, item, k):
    counts = [Counter(words(t)) for t in texts]
    n_docs, n_words = sum(map(bool, counts)), sum(c.total() for c in counts)
    scores = []
    for doc_id, c in zip(ids, counts):
        score = 0
        for term in words(item):
            if c[term]:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in x for x in counts) + 1)))
                length = 75 + 25 * c.total() * n_docs // n_words
                score += weight * (10**9 * c[term] // (1000 * c[term] + 12 * length))
        scores.append((-score, doc_id is None, doc_id))
    return [(d, -s) for s, _, d in sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k] if s]


@pytest.mark.parametrize("max_chars", [10**6, 60], ids=["one block", "several"])
def test_search_equals_scoring_every_document(spark, docs_of, max_chars):
    texts, items = corpus(2)
    ids = [*range(len(texts) - 3), None, 7, 7]
    asked = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(items)], ITEM_SCHEMA)
    spread = docs_of(texts, ids).repartition(3)
    rows = ranked_search.search(spread, asked, k=5, max_chars=max_chars).orderBy("item_id", "rank").collect()
    for i, item in enumerate(items):
        mine = [r for r in rows if r["item_id"] == i]
        assert [(r["doc_id"], r["score"]) for r in mine] == plain_ranking(ids, texts, item, 5)
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_a_block_with_few_accumulators_still_finds_the_best():
    import numpy as np
    import pandas as pd
    draw = np.random.default_rng(3)
    terms = [np.flatnonzero(draw.random(40) < 1 / (1 + np.arange(40))).astype(np.int32) for _ in range(500)]
    batch = pd.DataFrame({"doc_id": range(500), "n": [len(t) + 5 for t in terms], "terms": [t.tobytes() for t in terms],
                          "counts": [draw.integers(1, 4, len(t)).astype(np.int32).tobytes() for t in terms]})
    block = ranked_search.Block(batch, 40, 500, int(batch["n"].sum()))
    df = np.bincount(np.concatenate(terms), minlength=40)
    query = sorted(((t, int(1000 * np.log(1001 / (2 * df[t] + 1)))) for t in range(2, 40)), key=lambda x: df[x[0]])
    full = np.zeros(500, dtype=np.int64)
    for term, weight in query:
        at = slice(block.bounds[term], block.bounds[term + 1])
        full[block.doc[at]] += weight * block.gain[at]
    best = sorted(zip((-full).tolist(), range(500)))[:20]
    for reached in (0, -best[-1][0]):
        scores, ids = block.search(query, 20, reached)
        assert list(zip((-scores).tolist(), ids.tolist())) == best


def test_empty_tables(spark, docs_of):
    none, one = spark.createDataFrame([], ITEM_SCHEMA), spark.createDataFrame([(1, "a b", 0, "")], ITEM_SCHEMA)
    docs = docs_of(["a b"])
    assert [r["items"] for r in decontamination.find_items(docs, none).collect()] == [[]]
    assert ranked_search.search(docs, none).count() == 0
    assert decontamination.find_items(docs.limit(0), one).count() == ranked_search.search(docs.limit(0), one).count() == 0
