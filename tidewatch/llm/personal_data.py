"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns (the base) settle the clear cases.  Looser candidates, such as
an address with accented letters, an IPv6 address, a card number with a wrong
check digit or a phone number without country code, are settled by weak supervision: labelers
vote on each candidate (its format, a gazetteer of known forms, the words and
signs before it), expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeler is, and a final classifier, trained on the
resulting probabilities, decides from votes and shape.  Base spans always stay.

Texts are read once; only candidates are stored.  The votes and shape of a
candidate form a small code, so training needs only the count of each code
(at most ``N_CODES`` per kind), however large the corpus.

Defined cases: a NULL or empty text has no spans.  Offsets count code points, end
exclusive.  Repeated rows get equal results.  Patterns are linear in the length
of the text, also for endless runs of digits or letters.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started with the run.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE_EMAIL = re.compile(r"[^\s@<>()\[\]\",;:]{1,64}@[^\s@<>()\[\]\",;:]{1,255}")
TRAILING = ".!?'#$%&*|"
LOOSE_NUMBER = re.compile(r"(?<![\w.+])[0-9(](?:[\x20().-]{0,2}[0-9]){6,18}(?![\w])")
LOOSE_IP = re.compile(r"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{0,4}:(?:[0-9A-Fa-f]{0,4}:){1,7}"
                      r"(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{0,4})(?![0-9A-Za-z:])")
# Global, private, link-local and multicast addresses, the loopback address and mapped IPv4 addresses.
IP_STARTS = re.compile(r"(?:[23][0-9a-f]{3}|f[cdf][0-9a-f]{2}|fe[89ab][0-9a-f]):|::1$|::ffff:", re.IGNORECASE)
# Phone numbers written without separators: ten digits by the North American plan, or a national number after 0.
PLAIN_PHONE = re.compile(r"1?[2-9][0-9]{2}[2-9][0-9]{6}|0[1-9][0-9]{8,9}")
CUES = {"email": ("mail", "contact", "@", "write"), "ip": ("ip", "host", "server", "address"),
        "card": ("card", "visa", "credit", "payment", "pay"), "phone": ("phone", "tel", "call", "fax", "mobile", "+")}
# Common top-level domains, and first digits of payment cards by length.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu"}
CARD_STARTS = {16: "23456", 15: "3", 14: "3", 13: "4", 19: "46"}
CUE_CHARS = 24
N_LABELERS = 3
# Each labeler votes 0 (no), 1 (yes) or 2 (abstains); shape has two flags.
N_CODES = 3 ** N_LABELERS * 4

SPAN = "array<struct<kind: int, start: int, end: int, code: int>>"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    """Leftmost addresses, found from their @ signs."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = len(text[done:at].rstrip(LOCAL_PART)) + done
        domain = DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every strict match, by kind and position."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, s, e) for s, e in _emails(text)]
    if "." in text:
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
        found += [(1, *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text)
              if 16 <= m.end() - m.start() and 16 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def _votes(kind: int, text: str, start: int, end: int) -> int:
    """Code of a candidate: the votes of format, gazetteer and context, and two flags of its shape."""
    span, before = text[start:end], text[max(0, start - CUE_CHARS):start].lower()
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        domain = span.rpartition("@")[2]
        form = int("." in domain and all(domain.split(".")))
        listed = int(domain.rpartition(".")[2].lower() in DOMAINS)
        shape = (any(c.isdigit() for c in span), span.isascii())
    elif kind == 1:
        form = int(bool(digits))  # letters alone, as in a::b, are more often program code
        listed = int(bool(IP_STARTS.match(span)))
        shape = ("::" in span, span.count(":") > 2)
    elif kind == 2:
        form = int(_luhn(digits))
        listed = int(digits[0] in CARD_STARTS.get(len(digits), ""))
        shape = (len(digits) == 16, span.isdigit())
    else:
        grouped = re.fullmatch(r"\(?[0-9]{2,4}\)?[\x20.-]{1,2}[0-9]{3,4}[\x20.-]?[0-9]{3,4}", span)
        form = 2 if span.isdigit() else int(bool(grouped))
        listed = int(bool(PLAIN_PHONE.fullmatch(span))) if span.isdigit() else 2 if len(digits) > 8 else 0
        shape = (len(digits) == 10, not span.isdigit())
    # Digits alone may count anything, so without a cue they speak against a phone number.
    context = 1 if any(cue in before for cue in CUES[KINDS[kind]]) else 0 if kind == 3 and span.isdigit() else 2
    return (form + 3 * listed + 9 * context) * 4 + 2 * shape[0] + shape[1]


def _ipv6(text: str):
    """Every well-formed IPv6 address but the empty one, ``::``."""
    for m in LOOSE_IP.finditer(text):
        found = m[0][:-1] if m[0][-1] == ":" != m[0][-2] else m[0]
        try:
            ipaddress.IPv6Address(found)
        except ValueError:
            continue
        if found != "::":
            yield m.start(), m.start() + len(found)


def find_spans(text: str | None) -> list[tuple[int, int, int, int]]:
    """Base spans (code -1) and the candidates that do not touch a base span of another kind."""
    if not text:
        return []
    base = base_spans(text)
    loose = [(0, m.start(), m.start() + len(m[0].rstrip(TRAILING)))
             for m in LOOSE_EMAIL.finditer(text)] if "@" in text else []
    for m in LOOSE_NUMBER.finditer(text):
        n = sum(map(str.isdigit, m[0]))
        loose.append((2 if n >= 13 else 3, *m.span()))
    if text.count(":") > 1:
        loose += [(1, *span) for span in _ipv6(text)]
    loose.sort(key=lambda x: x[1])
    taken, found, k = sorted((s, e, kind) for kind, s, e in base), [(*b, -1) for b in base], 0
    for kind, start, end in loose:
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        near = k
        while near < len(taken) and taken[near][0] < end and taken[near][2] == kind < 2 and taken[near][0] > start:
            near += 1  # a wider address may contain a strict one that starts later
        if near == len(taken) or taken[near][0] >= end:
            found.append((kind, start, end, _votes(kind, text, start, end)))
    return sorted(found)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all base spans and candidates of each document."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "code"), s)) for s in find_spans(t)])

    return docs.select("doc_id", spans("text").alias("spans"))


def fit_spans(found: DataFrame, rounds: int = 50) -> np.ndarray:
    """Whether to accept each (kind, code), learned from the votes on all candidates of ``found``.

    Expectation-maximisation treats each labeler as right at an unknown rate per
    class; a logistic classifier on votes and shape then fits its probabilities.
    """
    counts = np.zeros((len(KINDS), N_CODES))
    for r in (found.select(F.explode("spans").alias("s")).where("s.code >= 0")
              .groupBy("s.kind", "s.code").count().collect()):
        counts[r["kind"], r["code"]] = r["count"]
    code = np.arange(N_CODES)
    votes = np.stack([code // 4 // 3 ** i % 3 for i in range(N_LABELERS)])
    shape = np.stack([code % 4 // 2, code % 2])
    features = np.vstack([np.ones(N_CODES), *(votes == 1), *(votes == 0), *shape]).T
    accept = np.zeros((len(KINDS), N_CODES), dtype=bool)
    for kind, n in enumerate(counts):
        if not n.sum():
            continue
        truth = 1 / (1 + np.exp(-((votes == 1).sum(0) - 1.5 * (votes == 0).sum(0))))
        for _ in range(rounds):
            share = (n @ truth + 1) / (n.sum() + 2)
            odds = np.log(share / (1 - share))
            for vote in votes:
                rate = lambda w: (np.bincount(vote, n * w, 3) + 1) / (n @ w + 3)
                odds = odds + np.log(rate(truth) / rate(1 - truth))[vote]
            truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        weights = np.zeros(features.shape[1])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-features @ weights))
            pull = features.T @ (n * (truth - p)) - 0.1 * weights
            curve = (features.T * (n * p * (1 - p))) @ features + 0.1 * np.eye(len(weights))
            weights += np.clip(np.linalg.solve(curve, pull), -2, 2)
        accept[kind] = features @ weights > 0
    return accept


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``base`` spans and ``all`` spans found, as arrays of (kind, start, end)."""
    found = stored(candidates(docs), "personal_data")
    yes = [int(k * N_CODES + c) for k, c in np.argwhere(fit_spans(found))]
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    learned = lambda s: F.array_contains(F.array(*map(F.lit, yes)), s["kind"] * N_CODES + s["code"]) if yes else F.lit(False)
    pick = lambda test: F.transform(F.filter("spans", test), place)
    return found.select("doc_id", pick(lambda s: s["code"] < 0).alias("base"),
                        pick(lambda s: (s["code"] < 0) | learned(s)).alias("all"))


def written(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def mask(text: str | None, spans) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or spans is None or not len(spans):
        return text
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done:s["start"]], f"<{KINDS[s['kind']]}>"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; other columns are unchanged.

    The accepted codes are learned from all documents first; the texts are then
    masked where they are read, so no text is shuffled.
    """
    found = stored(candidates(docs), "personal_data")
    accept = fit_spans(found)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def of(text):
            spans = [{"kind": k, "start": s, "end": e} for k, s, e, c in find_spans(text) if c < 0 or accept[k, c]]
            return mask(text, spans)
        return texts.map(of)

    return docs.withColumn("text", masked("text"))
