"""Picks labelled documents for training and keeps the rest for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """The evaluation fold of a row: crc32 of its key as text, modulo ``folds``; a null key has none."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, keep: Column, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``max_rows`` labelled documents, picked by a hash of their id.

    ``keep`` is a condition on ``doc_id`` that leaves the evaluation rows out.
    The picked ids are a bounded set, so they are broadcast to the scan of the texts.
    """
    picked = (labels.select("doc_id", F.col(label).cast("double").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & keep)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
