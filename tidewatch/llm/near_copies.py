"""Near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
hashes of the text's word shingles.  Two texts are linked when their
fingerprints differ in at most two bits, and linked texts form groups.

Equal fingerprints are merged first.  The rest are split into four blocks of 16
bits: two fingerprints within two bits share at least two blocks, so they meet
under one of six block pairs, where their Hamming distance is verified.  A
block pair shared by more than ``MAX_BUCKET`` fingerprints is not compared
pairwise: there each fingerprint is joined with all values one bit away from
it, and two that share such a value are within two bits of each other.  That
finds the same links with work in proportion to the fingerprints.

Defined cases: ASCII letters are compared in lower case.  A text with fewer
words than a shingle is one shingle; a NULL or empty text has fingerprint zero,
linked like any other.  Repeated rows are copies.  Rows without doc_id are grouped
like any other; a group is named by its smallest doc_id, or NULL if no row has one.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import components
from tidewatch.llm.skew import frequent_keys, spread_join
from tidewatch.llm.tables import numbered, stored

SEED = 42
MAX_BUCKET = 64
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a text, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, shingles)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), _CHUNK):
        part = hashes[k:k + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash column (long) of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle_words)).astype("int64")

    return of(text)


def _block_pairs() -> Column:
    """The six keys of a fingerprint: which two of its four blocks, and their 32 bits."""
    block = [F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    return F.array(*(F.struct(F.lit(n).alias("pair"), (block[i] * 65536 + block[j]).alias("bits"))
                     for n, (i, j) in enumerate(combinations(range(4), 2))))


def links(prints: DataFrame) -> DataFrame:
    """``a, b``: distinct fingerprints at most two bits apart, enough of them to connect every group.

    ``prints`` has one row per fingerprint ``fp``.
    """
    keyed = prints.select("fp", F.explode(_block_pairs()).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, "key"), "near_copies")

    small = shared.where(F.col("n") <= MAX_BUCKET)
    pairs = (small.alias("x").join(small.alias("y"), "key")
             .where((F.col("x.fp") < F.col("y.fp"))
                    & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= 2))
             .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))

    dense = shared.where(F.col("n") > MAX_BUCKET).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    near = dense.select("fp", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("value"))
    hub = near.groupBy("value").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return pairs.union(near.join(hub, "value").select(F.col("fp").alias("a"), "b")).where("a != b").distinct()


def _first_rows(rows: DataFrame) -> DataFrame:
    """``fp, first``: the row that stays of each fingerprint's group, as a struct with ``doc_id`` and ``row``.

    ``rows`` has ``row, doc_id, fp``.  The smallest doc_id comes first, rows without one last.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    prints = stored(rows.groupBy("fp").agg(F.min(order).alias("first")), "near_copies")
    linked = components(links(prints.select("fp"))).withColumnRenamed("node", "fp").join(prints, "fp")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    return (prints.join(linked.join(heads, "component").select("fp", "head"), "fp", "left")
            .select("fp", F.coalesce("head", "first").alias("first")))


def group_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp, component_id``: the fingerprint of each row and the smallest doc_id of its group."""
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                              fingerprint("text", shingle_words).alias("fp")), "near_copies")
    hot = frequent_keys(rows.groupBy("fp").agg(F.count(F.lit(1)).alias("n")), ["fp"])
    return spread_join(rows, _first_rows(rows), ["fp"], hot, "left").select(
        "doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each group, with all its columns: that with the smallest doc_id."""
    rows = numbered(docs, "near_copies")
    prints = stored(rows.select("row", "doc.doc_id", fingerprint("doc.text", shingle_words).alias("fp")), "near_copies")
    first = _first_rows(prints).select("first.row").distinct()
    dropped = prints.select("row").join(first, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
