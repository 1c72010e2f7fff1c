"""Corpus jobs over a data root: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    byte_bpe,
    decontamination,
    exact_copies,
    host_rules,
    near_copies,
    packing,
    passage_quality,
    personal_data,
    ranked_search,
    repeated_passages,
    token_matrices,
    toxicity,
)
from tidewatch.llm.tables import fold_of, read_corpus


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and how many of its sentences are to blame."""
    docs = read_corpus(spark, root)
    model = toxicity.fit_toxicity(docs, read_corpus(spark, root, "labels"))
    return (docs.select("doc_id", toxicity.toxicity("text", model).alias("found"))
            .select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.offending"))


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document and the verdict on it, given its host."""
    return host_rules.judge_documents(read_corpus(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_corpus(spark, root)
    model = passage_quality.fit_quality(docs, read_corpus(spark, root, "labels"))
    return (docs.select("doc_id", passage_quality.quality("text", model).alias("score"))
            .select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
                    (F.col("score") >= passage_quality.KEEP_SCORE).cast("int").alias("predicted")))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the digest of its text."""
    docs = read_corpus(spark, root)
    digests = docs.select("doc_id", exact_copies.text_digest("text").alias("text_sha256"))
    return exact_copies.mark_copies(digests, exact_copies.copy_groups(docs))


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_corpus(spark, root).select("doc_id", byte_bpe.round_trip("text", folder).alias("r")).select(
        "doc_id", "r.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near copies."""
    return near_copies.group_near_copies(read_corpus(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data by kind in every document, and where it stands."""
    found = personal_data.personal_spans(read_corpus(spark, root))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)),
                        F.sha2(personal_data.written("base"), 256).alias("base_sha256"),
                        personal_data.written("all").alias("spans"))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(read_corpus(spark, root), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    return repeated_passages.remove_repeated_text(read_corpus(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_token_matrices(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as rows of 1024 token ids, with segment lengths and positions."""
    return token_matrices.token_matrices(read_corpus(spark, root), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    found = decontamination.find_items(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
    n_hit = F.aggregate("words", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("words") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents most like each benchmark item, by its terms."""
    return ranked_search.search(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
