"""Quality rules per document, and a verdict on each host from the failures of its documents.

A document fails its own rules when it has fewer than ``MIN_WORDS`` words or
when more than half of its words lie in three-word runs that the text repeats.
Failures are then counted per host (the ``source`` column).  Rates of small
hosts are unreliable, so each rate is shrunk towards the corpus: a beta prior
is fitted to the spread of the host rates, and a host is rejected when the
posterior mean of its failure rate exceeds ``MAX_HOST_FAILURES``.  Documents of
rejected hosts are dropped even if they pass their own rules.

Everything runs as built-in column functions; texts are read once and whole.

Defined cases: a NULL text has no words and fails.  A document without host is
judged by its own rules alone.  Repeated rows count each time.  An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_HOST_FAILURES = 0.5


def _within(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word runs that occur twice or more in ``words``.

    Runs are sorted by hash, so equal runs are neighbours; the start positions
    of repeated runs are sorted again, and each adds the words that the next
    start does not cover.  That keeps very long texts at n log n.
    """
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    runs = F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))

    def repeated(sorted_runs: Column) -> Column:
        same = lambda i, x: F.coalesce(F.get(sorted_runs, i)["run"] == x["run"], F.lit(False))
        hits = F.filter(sorted_runs, lambda x, i: same(i - 1, x) | same(i + 1, x))
        return F.sort_array(F.transform(hits, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        added = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) < 3, 0).otherwise(
        _within(F.sort_array(runs), lambda r: _within(repeated(r), covered)))


def rule_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts that the document rules look at."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text"),
                        F.when(F.btrim(text, F.lit(SPACES)) == "", F.array().cast("array<string>"))
                        .otherwise(F.split(F.btrim(text, F.lit(SPACES)), GAP)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return split.select(
        "doc_id", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _within(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``source``, its ``failure_rate`` shrunk towards the corpus, and whether the host ``host_failed``.

    The prior Beta(m * k, (1 - m) * k) matches the mean m and the variance of
    the host rates beyond what sampling explains (method of moments).
    """
    hosts = (judged.where(F.col("source").isNotNull()).groupBy("source")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    m, spread, noise = (hosts.agg(
        F.sum("failed") / F.sum("n"), F.var_pop(rate), F.avg(F.lit(1.0) / F.col("n"))).first())
    m = 0.0 if m is None else float(m)
    between = max((spread or 0.0) - m * (1 - m) * (noise or 0.0), 1e-4)
    k = max(m * (1 - m) / between - 1, 1.0)
    shrunk = (F.col("failed") + m * k) / (F.col("n") + k)
    return hosts.select("source", shrunk.alias("failure_rate"), (shrunk > MAX_HOST_FAILURES).alias("host_failed"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it fails its own rules, its host's rate, and the verdict."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = stored(rule_counts(docs).withColumn("base_failed", failed), "host_rules")
    kept = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return judged.join(host_verdicts(judged), "source", "left").select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "failure_rate", kept.alias("kept"))
