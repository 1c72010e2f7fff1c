"""Exact copies, near copies and repeated passages against brute force; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest
import xxhash

from tidewatch.llm import exact_copies, near_copies, repeated_passages, skew
from tidewatch.llm.components import components
from tidewatch.llm.suffixes import repeated_around

WORDS = [f"w{i}" for i in range(200)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.mark.parametrize("hot_rows", [1, 1000])  # 1: every repeated key is spread
def test_exact_copies_keep_the_smallest_id(docs_of, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
    long = "x" * 300
    texts = ["a  b", "a\tb", "a b", "A b", None, "", " ", long + "1", long + "2", long + "1", "a b"]
    docs = docs_of(texts, ids=[5, 3, 9, 1, 4, 2, 8, 10, 11, 12, 9])
    digests = docs.select("doc_id", exact_copies.text_digest("text").alias("text_sha256"))
    rows = exact_copies.mark_copies(digests, exact_copies.copy_groups(docs)).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    ids = [5, 3, 9, 1, 4, 2, 8, 10, 11, 12, 9]
    expected = set()
    for i, t in zip(ids, plain):
        same = [j for j, u in zip(ids, plain) if u == t]
        expected.add((i, min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest()))
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == expected
    kept = exact_copies.drop_copies(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 8, 10, 11] and kept.columns == docs.columns


def test_simhash_groups_match_all_pairs(docs_of, monkeypatch):
    monkeypatch.setattr(near_copies, "MAX_BUCKET", 3)  # so that both ways of linking take part
    monkeypatch.setattr(skew, "HOT_ROWS", 1)
    texts = [None, "", "one", "One"]
    for family in range(6):
        words = prose(family, 400)
        for k in range(12):
            changed = list(words)
            changed[k * 17] = "edited"
            texts.append(" ".join(changed).upper() if k % 2 else " ".join(changed))
    prints = [near_copies.simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    rows = {r["doc_id"]: r for r in near_copies.group_near_copies(docs_of(texts)).collect()}
    assert [rows[i + 1]["component_id"] for i in range(len(texts))] == [g + 1 for g in group]
    assert rows[1]["fp"] == 0 and len(set(group)) < len(texts)
    kept = near_copies.drop_near_copies(docs_of(texts)).collect()
    assert {r["doc_id"] for r in kept} == {g + 1 for g in group}


def test_rows_without_id_are_dropped_only_as_copies(docs_of):
    texts = ["same text", "same text", "same text", "unique", "twice", "twice"]
    docs = docs_of(texts, ids=[1, 2, None, None, None, None])
    expected = [("same text", 1), ("twice", None), ("unique", None)]
    for kept in (exact_copies.drop_copies(docs), near_copies.drop_near_copies(docs)):
        assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == expected and kept.columns == docs.columns
    sizes = {r["keep_id"]: r["group_size"] for r in exact_copies.copy_groups(docs).collect()}
    assert sizes == {1: 3, None: 2}


def test_near_copies_without_id_join_their_group(docs_of):
    words = prose(5, 400)
    texts = [" ".join(words), " ".join([*words[:200], "edited", *words[201:]])]
    a, b = map(near_copies.simhash, texts)
    assert 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    for ids in ([3, None], [None, 3]):
        docs = docs_of(texts, ids=ids)
        assert {r["component_id"] for r in near_copies.group_near_copies(docs).collect()} == {3}
        assert [r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()] == [3]
    assert near_copies.drop_near_copies(docs_of(texts, ids=[None, None])).count() == 1


def test_rows_that_repeat_an_id_are_judged_one_by_one(docs_of):
    texts = ["same text", "same text", "copied", "copied", "unique"]
    docs = docs_of(texts, ids=[1, 1, 2, 3, 3])
    for kept in (exact_copies.drop_copies(docs), near_copies.drop_near_copies(docs)):
        assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [("copied", 2), ("same text", 1), ("unique", 3)]


def test_fingerprint_bits_follow_the_majority_of_hashes():
    words = "the quick brown fox jumps".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert near_copies.simhash("The QUICK\tbrown  fox jumps") & (1 << 64) - 1 == expected


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(50, 60)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 50 for i in [*range(50, 60), 100]}}


def test_reach_of_repeated_passages_matches_all_pairs():
    def shared(a, b):
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    rng = random.Random(3)
    for _ in range(500):
        lefts = [rng.randint(0, 6) for _ in range(rng.randint(2, 9))]
        draw = lambda n: bytes(rng.choices(b"ab", k=n))
        contexts = [draw(n) + b"XY" + draw(rng.randint(0, 6)) for n in lefts]
        expected = []
        for i, c in enumerate(contexts):
            pairs = [(shared(c[:lefts[i]][::-1], d[:lefts[j]][::-1]), shared(c[lefts[i]:], d[lefts[j]:]))
                     for j, d in enumerate(contexts) if j != i]
            long = [p for p in pairs if sum(p) >= 7] or [(0, 0)]
            expected.append((max(p[0] for p in long), max(p[1] for p in long)))
        assert repeated_around(contexts, lefts, 7) == expected


def test_repeated_bytes_match_counting_every_window(docs_of, monkeypatch):
    passage, other = " ".join(prose(1, 130)), " ".join(prose(2, 90)) + "é"
    texts = [" ".join(prose(10 + k, 60)) + passage + " ".join(prose(40 + k, 60)) for k in range(6)]
    texts += [other * 3, "ab" * 900, None, "", "short", passage[:399], passage[5:410], " ".join(prose(9, 500))]
    texts += [texts[-1]]
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, d in enumerate(data):
        for s in range(len(d) - 399):
            places.setdefault(d[s:s + 400], []).append((i, s))
    gone = [set() for _ in data]
    for found in places.values():
        for i, s in found if len(found) > 1 else ():
            gone[i].update(range(s, s + 400))
    for max_group, hot_rows in ((25_000, 1000), (1, 1)):  # the second time, all that repeats is spread
        monkeypatch.setattr(skew, "HOT_ROWS", hot_rows)
        rows = {r["doc_id"]: r for r in repeated_passages.remove_repeated_text(docs_of(texts), max_group).collect()}
        for i, d in enumerate(data):
            runs = sum(k - 1 not in gone[i] for k in gone[i])
            kept = bytes(b for k, b in enumerate(d) if k not in gone[i])
            assert tuple(rows[i + 1]) == (i + 1, len(d), len(gone[i]), runs, kept)


def test_repeated_text_is_removed_from_rows_without_id(docs_of):
    passage = " ".join(prose(1, 130))
    around = [(" ".join(prose(10 + k, 60)) + "ABC"[k], "XYZ"[k] + " ".join(prose(40 + k, 60))) for k in range(3)]
    texts = [a + passage + b for a, b in around]
    twice = " ".join(prose(9, 200))
    for max_group in (25_000, 1):
        docs = docs_of([*texts, twice, twice, None], ids=[1, None, None, None, None, None])
        rows = repeated_passages.remove_repeated_text(docs, max_group).collect()
        assert sorted(bytes(r["kept"]).decode() for r in rows) == sorted(["", "", "", *(a + b for a, b in around)])
        rows = repeated_passages.remove_repeated_text(docs_of(texts[:2], ids=[1, None]), max_group).collect()
        assert {r["doc_id"]: bytes(r["kept"]).decode() for r in rows} == {1: "".join(around[0]), None: "".join(around[1])}


def test_empty_tables(docs_of):
    docs = docs_of([])
    assert exact_copies.drop_copies(docs).count() == 0
    assert near_copies.drop_near_copies(docs).count() == 0
    assert repeated_passages.remove_repeated_text(docs).count() == 0
