"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantwatch.llm.arrow import append_columns
from plantwatch.llm.labelled import labelled_sample
from plantwatch.llm.textvec import ALNUM, chunks, distinct, mix, per_text, span_hashes, text_bytes, word_spans

BITS = 20
STEMS = (4, 5)  # bytes of a word's start, which its inflected forms share
SKIPS = (1, 2)  # word pairs: neighbours, and those with one word between


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate (alpha, beta), L1 and L2 strength, and passes over the sample."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 1.0
    epochs: int = 8


@dataclass(frozen=True)
class SparseWeights:
    """The features with a weight, ascending, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the text of each: words, their stems, then word pairs by distance."""
    raw, offsets = text_bytes(texts)
    starts, ends, at = word_spans(raw, offsets, ALNUM)
    hashes, *stems = span_hashes(raw, starts, ends, *(np.minimum(ends, starts + n) for n in STEMS))
    owner = per_text(at)
    shift = np.uint64(64 - BITS)
    ids = [hashes >> shift] + [(stem + np.uint64(n << 32)) >> shift for n, stem in zip(STEMS, stems, strict=True)]
    owners = [owner] * len(ids)
    for gap in SKIPS:
        same = owner[gap:] == owner[:len(owner) - gap]
        pairs = mix(hashes[:len(hashes) - gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same]
        ids.append(pairs >> shift)
        owners.append(owner[gap:][same])
    return np.concatenate(ids).astype(np.int64), np.concatenate(owners)


def distinct_per_text(ids: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = distinct((owners.astype(np.int64) << BITS) | ids)
    return both & ((1 << BITS) - 1), both >> BITS


def fit(rows: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings) -> SparseWeights:
    """FTRL-proximal over the rows in order, ``epochs`` times; the last slot is the bias, free of L1."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        l1 = np.where(at == size - 1, 0.0, settings.l1)
        step = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / step)

    for _ in range(settings.epochs):
        for row, label in zip(rows, labels, strict=True):
            at = np.append(row, size - 1)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += g * g
    w = weights(np.arange(size))
    kept = np.flatnonzero(w[:-1])
    return SparseWeights(kept, w[kept], float(w[-1]))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """The labelled sample in one partition and a fixed order; all tasks read the documents, only the sample moves."""
    return labelled_sample(documents, labels, label, max_rows).repartition(1).sortWithinPartitions("text", "y")


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 10_000,
          settings: FtrlSettings = FtrlSettings()) -> SparseWeights:
    """Fit on whole texts of at most ``max_rows`` labelled documents, in one task that this bounds.

    Without labelled rows the weights are empty and every score is 0.5.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ys = [], []
        for batch in batches:
            for part in chunks(batch):
                ids, owners = distinct_per_text(*features(part.column("text")))
                cuts = np.searchsorted(owners, np.arange(1, len(part)))
                rows += [x.astype(np.int32) for x in np.split(ids, cuts)]
                ys.append(part.column("y").to_numpy(zero_copy_only=False))
        if rows:
            ys = np.concatenate(ys)
            order = np.random.default_rng(0).permutation(len(rows))
            model = fit([rows[i] for i in order], ys[order], settings)
            yield pa.RecordBatch.from_pydict({
                "features": pa.array([model.features]), "weights": pa.array([model.weights]),
                "bias": pa.array([model.bias])})

    found = training_rows(documents, labels, label, max_rows).mapInArrow(learn, "features array<long>, weights array<double>, bias double").collect()
    if not found:
        return SparseWeights(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return SparseWeights(np.array(found[0]["features"], np.int64), np.array(found[0]["weights"]), found[0]["bias"])


def score_texts(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """Probability per text; ``table`` holds each feature's weight, and each counts once per text."""
    ids, owners = features(texts)
    weighed = table[ids] != 0
    ids, owners = distinct_per_text(ids[weighed], owners[weighed])
    sums = bias + np.bincount(owners, weights=table[ids], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def score(documents: DataFrame, model: SparseWeights) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic. A null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    tables: list[np.ndarray] = []  # filled once per Python worker

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not tables:
            tables.append(np.zeros(1 << BITS))
            tables[0][shared.value.features] = shared.value.weights
        return [pa.array(score_texts(batch.column("text"), tables[0], shared.value.bias))]

    return append_columns(documents, "score double", compute)
