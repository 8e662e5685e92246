"""Labelled documents to learn from, and the folds kept from learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold_number: int) -> Column:
    """Whether a document's fold, the CRC-32 of its id as text, is the one kept from learning."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold_number, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(text, <label>)`` of about ``most`` labelled documents at the most, picked by a hash of their ids.

    Labels other than 0 and 1 and rows without a doc_id are left out; equal texts count once,
    with the higher label.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
    share = min(1.0, most / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    picked = docs.select("doc_id", "text").join(labels.where(draw < share), "doc_id")
    return picked.groupBy("text").agg(F.max(label).alias(label))
