"""Columns that the corpus jobs return, against plain Python; all texts, labels and personal data are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from tidewatch.llm import personal_data, queries

DRAW = random.Random(21)
WORDS = ["".join(DRAW.choices("abcdefghij", k=7)) for _ in range(400)]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


LONG, ITEM = prose(70), prose(14)
TEXTS = [None, "", " \n\t", "one", "one two", "One\tTWO", "one  two", "É é", *(prose(60) for _ in range(8)),
         f"{prose(30)} {LONG} {prose(20)}", f"{LONG} {prose(40)}", f"{prose(9)} {LONG}{LONG}", LONG, LONG.upper(),
         f"{prose(20)} {ITEM.upper()}, {prose(5)}", ITEM[:ITEM.rindex(" ")], "short item here", "a short. item? no"]
TEXTS += [TEXTS[8], TEXTS[8].replace(" ", "\n"), TEXTS[9] + " more"]
ITEMS = [("b", ITEM), ("a", "Short item"), ("c", None), ("d", prose(12)), ("e", "")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    (spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS, 1)], "doc_id long, text string, source string")
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(1, len(TEXTS) + 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_of(frame):
    rows = {r["doc_id"]: r.asDict() for r in frame.collect()}
    assert sorted(rows) == list(range(1, len(TEXTS) + 1))
    return rows


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_exact_copies_keep_the_smallest_id(spark, root):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, r in rows_of(queries.exact_copy_groups(spark, root)).items():
        same = [k for k, t in enumerate(plain, 1) if t == plain[i - 1]]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (
            same[0], len(same), same[0] == i, sha(plain[i - 1]))


def test_near_copies_link_by_fingerprint(spark, root):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        parts = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(1, len(TEXTS) + 1))
    for _ in TEXTS:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    for i, r in rows_of(queries.near_copy_groups(spark, root)).items():
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[i - 1]:016x}", group[i - 1])


def test_repeated_text_is_every_window_found_twice(spark, root):
    data = [(t or "").encode() for t in TEXTS]
    often = Counter(d[k:k + 400] for d in data for k in range(len(d) - 399))
    for i, r in rows_of(queries.repeated_text(spark, root)).items():
        d = data[i - 1]
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if often[d[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (
            len(d), sum(gone), len(re.findall(b"\1+", gone)), sha(kept))


def test_benchmark_leaks_count_hit_words_and_items(spark, root):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in ITEMS:
        words = split(text)
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    leaks = 0
    for i, r in rows_of(queries.benchmark_leaks(spark, root)).items():
        words = split(TEXTS[i - 1])
        found = [(k, w) for w in windows for k in range(len(words) - len(w) + 1) if tuple(words[k:k + len(w)]) == w]
        hit = {k + j for k, w in found for j in range(len(w))}
        items = sorted({item for _, w in found for item in windows[w]})
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (
            len(words), len(hit), len(items), sha(",".join(items)), bool(hit))
        leaks += bool(hit)
    assert leaks == 4


@pytest.mark.parametrize("job,limit", [(queries.toxic_documents, 0.5), (queries.document_quality, 0.3)])
def test_scores_name_held_out_documents(spark, root, job, limit):
    for i, r in rows_of(job(spark, root)).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= limit)


def test_personal_data_is_written_by_kind_and_place(spark, tmp_path):
    text = "é 10.0.0.1 or ann@example.org, +1 202 555 0101, bob@example.org"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())
    spans = "email:14:29,email:48:63,ip:2:10,phone:31:46"
    assert one[1:] == (2, 1, 0, 1, sha(spans), spans)
    assert two[1:] == (0, 0, 0, 0, sha(""), "")


@pytest.mark.xfail(reason="phone numbers without separators are missed where most plain numbers count other things")
def test_learned_spans_reach_nine_in_ten(docs_of):
    digits = lambda n: "".join(DRAW.choices("23456789", k=n))
    personal = [(3, "call ", lambda: f"({digits(3)}) 555-{digits(4)}"), (3, "my number is ", lambda: f"{digits(3)}-555-{digits(4)}"),
                (3, "fax ", lambda: f"{digits(3)}.555.{digits(4)}"), (3, "phone ", lambda: f"{digits(3)}555{digits(4)}"),
                (0, "write to ", lambda: f"josé.{digits(2)}@example.com"), (0, "from ", lambda: f"müller{digits(3)}@example.de"),
                (1, "server ", lambda: f"2001:db8::{digits(4)}"), (1, "we saw ", lambda: f"fe80::{digits(3)}:{digits(2)}")]
    other = [lambda: f"on 2024-05-1{digits(1)}", lambda: f"batch {digits(8)}", lambda: f"see a@b{digits(1)}", lambda: "std::sort and a::b",
             lambda: f"at 12:30:2{digits(1)}", lambda: f"isbn 978-3-16-{digits(6)}-0", lambda: f"grew to {digits(10)} grains"]
    texts, truth = [], set()
    for i in range(1, 1201):
        text = prose(6) + " "
        if i % 2:
            kind, cue, make = DRAW.choice(personal)
            value = make()
            text += cue
            truth.add((i, kind, len(text), len(text) + len(value)))
            text += value
        else:
            text += DRAW.choice(other)()
        texts.append(f"{text} {prose(3)}")
    found = {(r["doc_id"], *s) for r in personal_data.personal_spans(docs_of(texts)).collect()
             for s in r["all"] if s not in r["base"]}
    right = len(found & truth)
    assert right / len(truth) >= 0.9, Counter((texts[t[0] - 1][t[2]:t[3]][:5], t[1]) for t in truth - found).most_common(5)
    assert right / len(found) >= 0.9, Counter(texts[t[0] - 1][t[2]:t[3]] for t in found - truth).most_common(5)
