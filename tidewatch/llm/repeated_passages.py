"""Removal of passages that occur more than once in the corpus.

A byte goes if a string of ``SPAN`` bytes that covers it also starts anywhere
else, in the same document or another.  Texts are compared as UTF-8 bytes.

1. Anchors: in every stretch of ``SPAN`` bytes the ``GRAM``-byte piece with the
   smallest hash is an anchor.  Equal stretches have equal anchors at the same
   place, so repeated passages always meet under an anchor (about one in 100
   bytes).
2. Contexts: all that a stretch around the anchor can contain.  Equal contexts
   are counted before they are shuffled; a context that occurs twice is
   repeated whole, however many copies exist.
3. Single contexts under a shared anchor are cut from their documents and
   suffix-sorted group by group (:mod:`tidewatch.llm.suffixes`), which shows how
   far the longest repeated passages reach.  An anchor with more than
   ``MAX_GROUP`` contexts is not sorted in one task; its stretches are counted by
   content instead, with the same result.
4. The spans go back to their documents, where they are merged and cut out.
   The most frequent contexts and stretches are spread over many tasks.

Defined cases: a NULL text is empty.  Texts shorter than ``SPAN`` bytes lose
nothing.  Repeated rows are copies of each other and lose all their text if it
is long enough.  Rows without doc_id are compared like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.skew import frequent_keys, spread_join
from tidewatch.llm.suffixes import BASE, powers, repeated_around
from tidewatch.llm.tables import stored

SPAN = 400
GRAM = 150
LEFT = SPAN - GRAM
MAX_GROUP = 25_000
_SEGMENT = 1 << 20
_CHUNK = 10_000
_INVERSE = pow(BASE, -1, 1 << 64)
ANCHORS = "doc_id long, version long, at int, anchor long, context long, before int, after int"
CUT = "doc_id long, version long, anchor long, context long, size long, at int, before int, bytes binary"
STRETCHES = "array<struct<lead: int, content: binary>>"
KEPT = "n_bytes long, n_removed long, n_spans long, kept binary"
REACH = "anchor long, context long, before int, after int"


def _sliding(values: np.ndarray, width: int, op: np.ufunc, fill: int) -> np.ndarray:
    """``op`` over every ``width`` neighbouring values, in linear time."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, fill, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = op.accumulate(blocks, axis=1).ravel()
    back = op.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return op(back[:n], ahead[width - 1:width - 1 + n])


def _segment_anchors(data: np.ndarray) -> np.ndarray:
    """Offsets of the anchors of all stretches of ``SPAN`` bytes in ``data``."""
    n = len(data)
    power = powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power, dtype=np.uint64, out=sums[1:])
    inverse = np.full(n - GRAM + 1, _INVERSE, dtype=np.uint64)
    inverse[0] = 1
    grams = (sums[GRAM:] - sums[:-GRAM]) * np.multiply.accumulate(inverse)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least = _sliding(grams, LEFT + 1, np.minimum, (1 << 64) - 1)
    around = np.concatenate([np.zeros(LEFT, np.uint64), least, np.zeros(LEFT, np.uint64)])
    return np.flatnonzero(_sliding(around, LEFT + 1, np.maximum, 0) == grams)


def anchors_of(data: bytes) -> list[int]:
    """Offsets of all anchors of a text; long texts are taken in overlapping segments."""
    if len(data) < SPAN:
        return []
    codes = np.frombuffer(data, dtype=np.uint8)
    starts = range(0, len(data) - SPAN + 1, _SEGMENT)
    return np.unique(np.concatenate([s + _segment_anchors(codes[s:s + _SEGMENT + SPAN - 1]) for s in starts])).tolist()


def _signed(data: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(data), "little", signed=True)


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size."""
    columns = [c.split()[0] for c in schema.split(", ")]
    while chunk := list(islice(rows, _CHUNK)):
        yield pd.DataFrame(chunk, columns=columns)


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        for batch in batches:
            for doc_id, version, text in zip(batch["doc_id"].astype("object"), batch["version"], batch["text"]):
                data = text.encode()
                for p in anchors_of(data):
                    before, after = min(p, LEFT), min(len(data) - p, SPAN)
                    yield (doc_id, version, p, _signed(data[p:p + GRAM]),
                           _signed(b"%d " % before + data[p - before:p + after]), before, after)

    return _frames(rows(), ANCHORS)


def _cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted contexts of each text."""

    def rows():
        for batch in batches:
            for doc_id, version, text, wanted in zip(batch["doc_id"].astype("object"), batch["version"],
                                                     batch["text"], batch["wanted"]):
                data = text.encode()
                for w in wanted:
                    yield (doc_id, version, w["anchor"], w["context"], w["size"], w["at"], w["before"],
                           data[w["at"] - w["before"]:w["at"] + w["after"]])

    return _frames(rows(), CUT)


def _sorted_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reach of every context; rows come ordered by anchor."""

    def rows():
        contexts = (r for batch in batches for r in zip(batch["anchor"], batch["context"], batch["before"], batch["bytes"]))
        for anchor, group in groupby(contexts, key=itemgetter(0)):
            # Rows with the same text bring the same contexts; one of each is enough.
            found = {name: (bytes(data), before) for _, name, before, data in group}
            texts, befores = map(list, zip(*found.values()))
            for name, (before, after) in zip(found, repeated_around(texts, befores, SPAN)):
                if after:
                    yield anchor, name, before, after

    return _frames(rows(), REACH)


def _stretches(contexts: pd.Series, befores: pd.Series) -> pd.Series:
    """Digest of every stretch of ``SPAN`` bytes around an anchor, and how far before the anchor it starts."""
    return pd.Series([[{"lead": before - s, "content": xxhash.xxh3_128_digest(c[s:s + SPAN])}
                       for s in range(min(len(c) - SPAN, before) + 1)] for c, before in zip(contexts, befores)])


def _counted_groups(contexts: DataFrame) -> DataFrame:
    """Reach of every context, from the number of places where each of its stretches starts."""
    found = contexts.select("anchor", "context", "doc_id", "version", "at",
                            F.explode(F.pandas_udf(_stretches, STRETCHES)("bytes", "before")).alias("s"))
    place = F.xxhash64("doc_id", "version", F.col("at") - F.col("s.lead"))
    content = F.col("s.content").alias("content")
    repeated = stored(found.groupBy(content).agg(F.min(place).alias("a"), F.max(place).alias("b"),
                                                 F.count(F.lit(1)).alias("n"))
                      .where("a != b").select("content", "n"), "repeated_text")
    return (spread_join(found.select("anchor", "context", "s.lead", content), repeated.select("content"), ["content"],
                        frequent_keys(repeated, ["content"]), "left_semi")
            .groupBy("anchor", "context")
            .agg(F.max("lead").alias("before"), (SPAN - F.min("lead")).cast("int").alias("after")))


def repeated_spans(texts: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """``doc_id, version, spans``: byte ranges that are repeated, for each document that has any.

    ``texts`` has ``doc_id``, ``text`` and ``version``, a hash of the text that
    tells rows with the same doc_id apart; none of them is NULL.
    """
    anchors = stored(texts.mapInPandas(_anchor_rows, ANCHORS), "repeated_text")
    place = ("doc_id", "version", "at", "before", "after")
    contexts = stored(anchors.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in place)), "repeated_text")
    whole = contexts.where("n > 1").select("anchor", "context", "before", "after")
    unsettled = (contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("fewest"))
                 .where("size > 1 and fewest = 1").select("anchor", "size"))
    wanted = (contexts.join(unsettled, "anchor").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("anchor", "context", "size", "at", "before", "after")).alias("wanted")))
    cut = stored(texts.join(wanted, ["doc_id", "version"]).mapInPandas(_cut_contexts, CUT), "repeated_text")
    sorted_reach = (cut.where(F.col("size") <= max_group).repartition("anchor").sortWithinPartitions("anchor")
                    .mapInPandas(_sorted_groups, REACH))
    reach = (whole.where(F.col("before") + F.col("after") >= SPAN).union(sorted_reach)
             .union(_counted_groups(cut.where(F.col("size") > max_group)))
             .groupBy("anchor", "context").agg(F.max("before").alias("before"), F.max("after").alias("after")))
    keys = ["anchor", "context"]
    found = spread_join(anchors.select("doc_id", "version", "at", *keys), reach, keys, frequent_keys(contexts, keys))
    return (found.groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct((F.col("at") - F.col("before")).alias("start"),
                                         (F.col("at") + F.col("after")).alias("end"))).alias("spans")))


def merged(spans) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans``, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        data, runs = text.encode(), merged(found)
        kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(data)]))
        rows.append((len(data), len(data) - len(kept), len(runs), kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the ``kept`` bytes of every document."""
    text = F.coalesce("text", F.lit(""))
    # Missing ids count as 0 here: rows that then share id and version have equal text, so equal spans.
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("owner"), F.xxhash64(text).alias("version"),
                        text.alias("text"))
    spans = repeated_spans(texts.select(F.col("owner").alias("doc_id"), "version", "text"), max_group)
    return (texts.join(spans.withColumnRenamed("doc_id", "owner"), ["owner", "version"], "left")
            .select("doc_id", F.pandas_udf(_remove, KEPT)("text", "spans").alias("r")).select("doc_id", "r.*"))
