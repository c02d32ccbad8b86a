"""Fold assignment and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, xxhash64


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, with their `text` and `label` (0 or 1).

    Null ids and null labels are dropped. For duplicate ids, the maximum label and the first text
    in binary order are used.
    """
    sampled_labels = (
        labels.where(isnotnull(label_column))
        .groupBy("doc_id")
        .agg((F.max(col(label_column).cast("int")) > 0).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
