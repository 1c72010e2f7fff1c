"""Prepare a corpus for training: drop poor documents and copies, mask personal data, pack tokens.

Each stage takes ``(spark, docs, root)`` and works on all documents the previous
one kept; its result is stored before the next stage reads it.  All stages but
the last return the columns of ``documents``; the last returns the place of
every piece of every document in the packed sequences.  A stage on an empty
table returns an empty table, and NULL texts pass as empty ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import exact_copies, near_copies, packing, passage_quality, personal_data
from tidewatch.llm.tables import read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels under ``root``, accepts."""
    return passage_quality.drop_poor(docs, read_corpus(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens packed into sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline_{name}")
    return docs
