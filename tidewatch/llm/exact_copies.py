"""Exact copies of documents, found by ever finer comparison.

Texts are equal when they are identical after each run of white space becomes
one space.  Documents are first grouped by the length of that text, then by a
hash of its first ``PREFIX_CHARS`` characters; only documents that still share
both with another one are read again for the SHA-256 of their whole text.
Groups are aggregated before they are shuffled, so a text that fills a third
of the corpus is one row per task, and rows that look up a frequent group are
spread over many tasks.

Defined cases: a NULL text counts as empty, and empty texts are copies of each
other.  Of each group the row with the smallest doc_id stays; a row without
doc_id stays only if no row of its group has one.  Columns beside doc_id and text
are passed through and may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.skew import frequent_keys, spread_join
from tidewatch.llm.tables import numbered, stored

PREFIX_CHARS = 256


def plain_text(text: Column | str) -> Column:
    """The text with every run of white space replaced by one space.

    Single spaces are already in place, so only other runs are rewritten.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the plain text in UTF-8, as lower-case hex."""
    return F.sha2(plain_text(text), 256)


def _sharing(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that share ``keys`` with another one."""
    sizes = stored(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "exact_copies")
    return spread_join(rows, sizes.select(*keys), keys, frequent_keys(sizes, keys), "left_semi")


def _alike(rows: DataFrame) -> DataFrame:
    """The rows that share both ``length`` and ``prefix`` with another one."""
    return _sharing(_sharing(rows, ["length"]), ["length", "prefix"])


def _size() -> list[Column]:
    text = plain_text("text")
    return [F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix")]


def copy_groups(docs: DataFrame) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of every text that occurs more than once.

    ``keep_id`` is NULL if no row with the text has a doc_id.
    """
    alike = _alike(stored(docs.select("doc_id", *_size()), "exact_copies"))
    read_again = docs.select("doc_id", "text").join(alike, docs["doc_id"].eqNullSafe(alike["doc_id"]), "left_semi")
    groups = (read_again.groupBy(text_digest("text").alias("text_sha256"))
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    return stored(groups, "exact_copies")


def mark_copies(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to rows of ``doc_id, text_sha256``.

    ``kept`` tells whether a row has the doc_id that stays, so rows that repeat it are all marked.
    """
    hot = frequent_keys(groups.withColumnRenamed("group_size", "n"), ["text_sha256"])
    return spread_join(digests, groups, ["text_sha256"], hot, "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns.

    Rows are numbered, so each is judged by itself whether or not its doc_id is
    missing or repeated.
    """
    rows = numbered(docs, "exact_copies")
    sizes = rows.select("row", F.col("doc.text").alias("text")).select("row", *_size())
    alike = _alike(stored(sizes, "exact_copies"))
    digests = stored(rows.join(alike.select("row"), "row", "left_semi")
                     .select("row", "doc.doc_id", text_digest("doc.text").alias("text_sha256")), "exact_copies")
    first = digests.groupBy("text_sha256").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    dropped = digests.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
