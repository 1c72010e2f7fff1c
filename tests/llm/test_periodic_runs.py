"""Repeated phrases against a search of every period; all texts are made up for the tests."""

import random

import numpy as np

from tidewatch.llm import periodic_runs


def runs_of(words):
    """``(start, length, period)`` of all runs, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def phrases(draw, size):
    words = []
    while len(words) < size:
        phrase = draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(1, 9))
        words += phrase * draw.choice([1, 1, 2, 4, 6]) + phrase[:draw.randint(0, 3)]
    return words


def test_runs_of_texts_searched_together(docs_of):
    draw = random.Random(4)
    words = [phrases(draw, draw.randint(1, 120)) for _ in range(300)] + [["a"] * 6, ["a"] * 5, ["é", "b"] * 4, []]
    texts = [draw.choice([" ", "\n\t", "  "]).join(w) for w in words] + [None, " \n"]
    rows = docs_of(texts, [None, 1, 1, *range(3, len(texts))]).repartition(3).select(
        "text", periodic_runs.periodic_runs("text").alias("r")).select("text", "r.*").collect()
    assert len(rows) == len(texts) and any(r["runs"] for r in rows)
    for r in rows:
        own = (r["text"] or "").split()
        expected = runs_of(own)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == expected and r["n_words"] == len(own)
        assert r["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in dropped)


def test_batches_do_not_change_runs():
    draw = random.Random(5)
    texts = [[w.encode() for w in phrases(draw, 200)] for _ in range(20)]
    together = periodic_runs._describe(texts, 4, 6)
    assert together == [periodic_runs._describe([t], 4, 6)[0] for t in texts]


def test_wavelet_tree_counts_and_orders_ranges():
    values = np.random.default_rng(6).permutation(300)
    tree = periodic_runs.WaveletTree(values)
    low, high = np.array([0, 10, 299, 7]), np.array([300, 200, 300, 8])
    assert tree.smaller(low, high, np.array([150, 40, 5, 300])).tolist() == [
        int((values[a:b] < x).sum()) for a, b, x in zip(low, high, [150, 40, 5, 300])]
    assert tree.nth(low, high, np.array([17, 99, 0, 0])).tolist() == [
        int(np.sort(values[a:b])[k]) for a, b, k in zip(low, high, [17, 99, 0, 0])]


def test_a_very_long_periodic_text(docs_of):
    text = "lead in " + "to be or not " * 50_000
    row = docs_of([text]).select(periodic_runs.periodic_runs("text").alias("r")).first()["r"]
    assert [tuple(x) for x in row["runs"]] == [(2, 200_000, 4)] and row["collapsed"] == "lead in to be or not"
