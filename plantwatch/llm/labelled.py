"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels (``y``: 0 or 1) of at most ``max_rows`` labelled documents, picked by a hash of ``doc_id``.

    Rows without a ``doc_id`` or label are left out. The picked labels are at
    most ``max_rows`` narrow rows, so they are broadcast to the documents.
    """
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(max_rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "y")
