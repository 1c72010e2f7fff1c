"""Reading the corpus tables, storing intermediate results and drawing labelled samples."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import new_workspace
from tidewatch.sources.tables import table_path

FOLDS = 5


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Table ``name`` under a data root."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on executors that
    may be lost, and rows numbered in ``df`` keep their numbers.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str, *more: Column) -> DataFrame:
    """``doc``, all columns of a row, with a ``row`` of its own and the columns ``more``.

    ``row`` is the same whenever the result is read.  Rows of files are named by file
    and place, so their texts are not stored again; others are numbered and stored.
    """
    doc = F.struct("*").alias("doc")
    try:
        return docs.select(doc, F.struct("_metadata.file_path", "_metadata.row_index").alias("row"), *more)
    except AnalysisException as missing:
        if not missing.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
    return stored(docs.select(doc, F.struct(F.monotonically_increasing_id()).alias("row"), *more), job)


def fold_of(doc_id: Column) -> Column:
    """Fold 0 to 4 of a document, by the CRC-32 of its id as text; fold 0 is held out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def training_texts(docs: DataFrame, labels: DataFrame, target: str, max_documents: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_documents`` labelled documents outside the held-out fold.

    The sample is taken by a hash of the id, so it is the same on every run.
    Its ids (16 bytes a row, at most ``max_documents``) are broadcast to the
    scan of the texts.  A document with several labels takes the largest.
    """
    chosen = (labels.where((fold_of(F.col("doc_id")) != 0) & F.col(target).isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(target).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
