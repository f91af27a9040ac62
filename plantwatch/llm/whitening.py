"""Whiten embeddings: rotate and scale them so that their components are uncorrelated with variance one.

The covariance is exact up to its last rounding. Vectors hold whole numbers,
whose binary digits are packed across rows into words; counting the ones that
two digits share, weighted by their powers of two, gives the exact sum of
products of two dimensions. These sums are centred as whole numbers too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.bitslices import bit_slices, by_length


@dataclass(frozen=True)
class Whitening:
    """Of vectors of one length: their number, sums, and components (rows) with eigenvalues, the largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0  # largest absolute entry of the whitened vectors' covariance less the identity

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def shared_ones(slices: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of dimensions, from the dimensions' bit slices."""
    dims, digits, _ = slices.shape
    flat = slices.reshape(dims * digits, -1)
    counts = np.zeros((len(flat), len(flat)), dtype=np.int64)
    for k, bitmap in enumerate(flat):
        counts[k, k:] = np.bitwise_count(flat[k:] & bitmap).sum(axis=1, dtype=np.int64)
    counts = np.triu(counts) + np.triu(counts, 1).T
    powers = 1 << np.arange(digits)
    return np.einsum("iajb,a,b->ij", counts.reshape(dims, digits, dims, digits), powers, powers)


def _sums(x: np.ndarray) -> np.ndarray:
    """A matrix with the rows' number, sums (first row and column) and sums of products."""
    low, slices = bit_slices(x)
    above, n = (x - low).sum(axis=0), len(x)
    products = shared_ones(slices) + np.outer(low, above) + np.outer(above, low) + n * np.outer(low, low)
    return np.block([[np.array([[n]]), x.sum(axis=0)[None]], [x.sum(axis=0)[:, None], products]])


def _summed(rows: DataFrame, measure, kind: str) -> dict[int, np.ndarray]:
    """For each vector length, the sum over all batches of the symmetric matrix that ``measure`` makes of a batch.

    What reaches the driver is one such matrix for each length, whatever the number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in by_length(batch):
                matrix = measure(x)
                i, j = np.triu_indices(len(matrix))
                yield pa.RecordBatch.from_pydict({"dims": np.full(len(i), x.shape[1]), "i": i, "j": j, "value": matrix[i, j]})

    cells = (rows.mapInArrow(run, f"dims long, i long, j long, value {'long' if kind != 'double' else kind}")
             .groupBy("dims", "i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).toPandas())
    found = {}
    for dims, part in cells.groupby("dims"):
        size = int(part["i"].max()) + 1
        matrix = np.zeros((size, size), dtype=object if kind != "double" else float)
        values = [int(v) for v in part["value"]] if kind != "double" else part["value"].to_numpy()
        matrix[part["i"], part["j"]] = values
        matrix[part["j"], part["i"]] = values
        found[int(dims)] = matrix
    return found


def fit(rows: DataFrame, components: int = 4) -> dict[int, Whitening]:
    """The whitening of the vectors ``x`` of whole numbers, by their length.

    Every row counts, so pass distinct vectors where copies shouldn't weigh
    more. Components along which the vectors don't vary are left out; no rows,
    no whitenings. A second pass over the rows measures ``identity_error``.
    """
    rows = rows.select("x")
    found = {dims: _whitening(sums, components) for dims, sums in _summed(rows, _sums, "decimal(38,0)").items()}

    def moments(x: np.ndarray) -> np.ndarray:
        spread = np.hstack([np.ones((len(x), 1)), found[x.shape[1]].project(x)])
        return spread.T @ spread

    return {dims: replace(found[dims], identity_error=_identity_error(sums)) for dims, sums in _summed(rows, moments, "double").items()}


def _identity_error(matrix: np.ndarray) -> float:
    mean = matrix[0, 1:] / matrix[0, 0]
    covariance = matrix[1:, 1:] / matrix[0, 0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _whitening(matrix: np.ndarray, components: int) -> Whitening:
    n, sums = matrix[0, 0], matrix[0, 1:]
    centred = n * matrix[1:, 1:] - np.outer(sums, sums)  # Python integers: exact at any size
    covariance = (centred / n**2).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    varied = np.flatnonzero(values > trace * len(values) * np.finfo(float).eps)[::-1][:components]
    return Whitening(n, sums.astype(float), vectors[:, varied].T, values[varied], values[varied] / max(trace, np.finfo(float).tiny))


def whiten(rows: DataFrame, whitenings: dict[int, Whitening]) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` of every row ``(id, x)`` whose length has a whitening.

    ``n`` is the number of vectors fitted on, ``deviation`` the exact sum of
    squares of ``n * x`` less their sum, and the arrays hold one entry a component.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in by_length(batch):
                if model := whitenings.get(x.shape[1]):
                    sums = model.sums.astype(np.int64)
                    count, spread = len(x), model.project(x)
                    yield pa.RecordBatch.from_pydict({
                        "id": batch.column("id").take(pa.array(places)), "n": np.full(count, model.n, dtype=np.int64),
                        "squares": (x * x).sum(axis=1), "product": x @ sums, "sums": np.full(count, str(sum(int(s)**2 for s in sums))),
                        "whitened": pa.array(list(spread), pa.list_(pa.float64())),
                        "explained": pa.array([model.explained] * count, pa.list_(pa.float64())),
                        "identity_error": np.full(count, model.identity_error)})

    found = rows.mapInArrow(run, "id long, n long, squares long, product long, sums string, "
                                 "whitened array<double>, explained array<double>, identity_error double")
    whole = {name: F.col(name).cast("decimal(38,0)") for name in ("n", "squares", "product", "sums")}
    deviation = whole["n"] * (whole["n"] * whole["squares"] - 2 * whole["product"]) + whole["sums"]
    return found.select("id", "n", deviation.cast("decimal(38,0)").alias("deviation"), "whitened", "explained", "identity_error")
