"""Prepare labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from session_signals.llm.texts import select_id_and_text
from session_signals.operators.skew import join_by_id
from session_signals.sources.scratch import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 in ``label_col``.

    Labels are deduplicated. Null ids, other label values and ids with conflicting labels are
    dropped. ``max_documents`` samples that many ids deterministically, regardless of partitioning.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .drop("highest")
    )
    if max_documents is not None:
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        valid_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "raw_id")
    valid_labels = materialize(
        valid_labels.select(col("doc_id").cast("long").alias("raw_id"), "label")
    )
    return join_by_id(texts, valid_labels).withColumnRenamed("raw_id", "doc_id")
