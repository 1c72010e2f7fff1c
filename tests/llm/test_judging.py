"""Toxicity, quality, host rules and personal data; texts, labels and personal data are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewatch.llm import host_rules, passage_quality, personal_data, toxicity

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(300)]


def sentence(rng, extra=""):
    return " ".join([*rng.choices(WORDS, k=8), extra]).strip() + ". "


def labelled(spark, docs_of, texts, column, values):
    labels = spark.createDataFrame([(i, v) for i, v in enumerate(values, 1)], f"doc_id long, {column} int")
    return docs_of(texts), labels


def test_toxicity_is_learned_from_document_labels(spark, docs_of):
    rng = random.Random(1)
    toxic = [int(i % 3 == 0) for i in range(300)]
    texts = ["".join(sentence(rng) for _ in range(5)) + (sentence(rng, rng.choice(["vilest", "scummy"])) if t else "")
             for t in toxic]
    docs, labels = labelled(spark, docs_of, texts, "toxic", toxic)
    model = toxicity.fit_toxicity(docs, labels)
    odd = docs_of([*texts, None, "", sentence(rng)])
    rows = sorted(odd.select("doc_id", "text", toxicity.toxicity("text", model).alias("r")).collect())
    assert [int(r["r"]["score"] >= 0.5) for r in rows] == [*toxic, 0, 0, 0]
    for r in rows:
        assert all(re.search("vilest|scummy", r["text"][s["start"]:s["end"]]) for s in r["r"]["offending"])
    none = toxicity.fit_toxicity(docs.limit(0), labels)
    assert none.assess("vilest") == (0.0, [])


def test_quality_is_learned_and_filters(spark, docs_of):
    rng = random.Random(2)
    good = [int(i % 4 > 0) for i in range(240)]
    texts = ["".join(sentence(rng) if g else sentence(rng).upper().replace(" ", "!! ") for _ in range(20 + i))
             for i, g in enumerate(good)]
    docs, labels = labelled(spark, docs_of, texts, "quality", good)
    kept = passage_quality.drop_poor(docs, labels)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, g in enumerate(good, 1) if g]
    assert kept.columns == docs.columns
    assert passage_quality.drop_poor(docs_of([None, ""]), labels).count() == 2  # nothing to learn from keeps all


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    x, doc, y = rng.normal(size=(9, 11)), np.array([0, 0, 0, 1, 1, 2, 2, 2, 2]), np.array([1.0, 0, 1])
    model = passage_quality.train_quality(x, doc, y, hidden=4, steps=3)

    def loss():
        p = model.forward(x, doc, 3)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, grad in passage_quality._gradients(model, x, doc, y).items():
        place = tuple(0 for _ in grad.shape)
        before = model.layers[name][place]
        model.layers[name][place] = before + 1e-5
        up = loss()
        model.layers[name][place] = before - 1e-5
        down = loss()
        model.layers[name][place] = before
        assert grad[place] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_rule_counts_match_plain_counting(docs_of):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one two", "a b c a b c a", "x\n x\nx\n\n\nx\r", "é|é #1 <b> &", "a b c d a b c " * 40]
    texts += [" ".join(rng.choices("pqrs", k=90)) for _ in range(20)]
    rows = {r["doc_id"]: r for r in host_rules.judge_documents(docs_of(texts)).collect()}
    for i, text in enumerate(texts, 1):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                    len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                r["base_failed"]) == expected
        assert r["kept"] == (not r["base_failed"])


def test_bad_hosts_lose_their_good_documents(docs_of):
    good = " ".join(WORDS[:80])
    hosts = ["bad"] * 40 + ["fine"] * 40 + ["tiny", None]
    texts = [good if i == 0 else "few words" for i in range(40)] + [good] * 40 + ["few words", good]
    rows = {r["doc_id"]: r for r in host_rules.judge_documents(docs_of(texts, sources=hosts)).collect()}
    assert not rows[1]["kept"] and not rows[1]["base_failed"]
    assert all(rows[i]["kept"] for i in [*range(41, 81), 82])
    assert rows[81]["failure_rate"] < 1  # one document says little about its host
    assert host_rules.judge_documents(docs_of([])).count() == 0


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_base_spans_match_the_plain_patterns():
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        total = sum(d * (1 + k % 2) - 9 * (k % 2 and d > 4) for k, d in enumerate(map(int, reversed(digits))))
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    rng = random.Random(6)
    pieces = ["ann@x.org", "@", ".", "+", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "+1 (202) 555-0101", " ", "-",
              "a", "7", "é", "b@c", "1.2.3.4.5", "0001.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        expected = [(k, *m.span()) for k, (kind, p) in enumerate(BASE.items()) for m in re.finditer(p, text)
                    if valid(kind, m[0])]
        assert personal_data.base_spans(text) == expected, text


def test_learned_spans_add_to_the_base_and_are_masked(docs_of):
    texts = [f"please write a mail to josé.{i}@example.com or call (202) 555-01{i:02d} now" for i in range(10, 60)]
    texts += [f"order 2024-05-{i} of 1234567 parts, see a@b" for i in range(10, 28)] + [None, "", "ann@example.org"]
    docs = docs_of(texts)
    rows = {r["doc_id"]: r for r in personal_data.personal_spans(docs).collect()}
    for r in rows.values():
        assert {tuple(s) for s in r["base"]} <= {tuple(s) for s in r["all"]}
    assert texts[0][slice(*[s for s in rows[1]["all"] if s["kind"] == 3][0][1:])] == "(202) 555-0110"
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "please write a mail to <email> or call <phone> now"
    assert masked[51] == texts[50] and masked[69] is None and masked[70] == "" and masked[71] == "<email>"
    assert personal_data.personal_spans(docs_of([])).count() == 0


def test_plain_phone_numbers_and_ipv6_addresses_are_found(docs_of):
    # All numbers and addresses are made up for the test.
    texts = [f"please call 20255501{i} today" for i in range(10, 40)]
    texts += [f"the server 2001:db8::8a2e:{i}:7334 is down" for i in range(10, 40)]
    texts += [f"we counted 48201937{i} grains at 12:30:{i} with a::b and x :: y" for i in range(10, 60)]
    texts += ["ping fe80::1: no answer from ::ffff:10.0.0.1."]
    masked = [r["text"] for r in sorted(personal_data.mask_personal_data(docs_of(texts)).collect())]
    assert set(masked[:30]) == {"please call <phone> today"}
    assert set(masked[30:60]) == {"the server <ip> is down"}
    assert masked[60:110] == texts[60:110]
    assert masked[110] == "ping <ip>: no answer from <ip>."


def test_endless_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "@" * 300_000, "1." * 150_000, "+1 " * 100_000, "a@" * 100_000, "1:" * 150_000,
                 " ::1" * 70_000):
        personal_data.find_spans(text)
