"""Whole-number vectors as bit slices: one bitmap over the rows for every binary digit of every dimension."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_DIGITS = 24  # products of two entries, summed over a batch, then fit 64 bits


def quantised(table: DataFrame, factor: int = 256) -> DataFrame:
    """``id, x`` of ``(vec_id, embedding)``: every component times ``factor``, rounded down.

    Left out are rows without an id and vectors that are null or empty or hold
    a null or non-finite component. Repeated rows stay.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & finite & (F.size(vector) > 0))
            .select(F.col("vec_id").cast("long").alias("id"), F.transform(vector, lambda c: F.floor(c * factor)).alias("x")))


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length in the batch, the rows' places and their vectors ``x`` as a matrix."""
    lengths = batch.column("x").value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, batch.column("x").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def bit_slices(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each dimension's least entry, and the slices of what the entries exceed it by.

    Slices are 64-bit words, indexed by dimension, digit (the lowest first) and
    word; bit b of word w belongs to row 64 * w + b.
    """
    low = x.min(axis=0)
    above = x - low
    digits = max(1, int(above.max()).bit_length())
    if digits > MOST_DIGITS:
        raise ValueError(f"entries of one dimension differ by 2**{MOST_DIGITS} or more; scale the vectors down")
    padded = np.zeros((x.shape[1], -len(x) % 64 + len(x)), dtype=np.int64)
    padded[:, :len(x)] = above.T
    bits = [np.packbits((padded >> k & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for k in range(digits)]
    return low, np.stack(bits, axis=1)
