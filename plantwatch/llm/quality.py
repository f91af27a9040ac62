"""Text quality: a generalised additive model with pairwise interactions.

Each document is described by a few numbers, each number falls into a bin, and
the score is the sum of one table entry per number and per chosen pair of
numbers. The tables are learned by boosting shallow trees, one number or pair
at a time in turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantwatch.llm.arrow import append_columns
from plantwatch.llm.labelled import labelled_sample
from plantwatch.llm.textvec import NON_SPACE, distinct, mix, per_text, span_hashes, text_bytes, word_spans

FEATURES = ("log_bytes", "letters", "digits", "capitals", "symbols", "spaces", "lines_per_word", "word_length",
            "distinct_words", "repeated_neighbours", "letterless_words", "symbol_endings", "repeated_lines")
COARSE = 8  # bins per number in a pair's table

_LETTER, _DIGIT, _CAPITAL, _SPACE, _LINE, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(6))
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT[48:58] = True
_CAPITAL[65:91] = True
_SPACE[[32, *range(9, 14)]] = True
_SYMBOL[33:127] = True
_SYMBOL[[*range(48, 58), *range(65, 91), *range(97, 123), *b".,;:?'\"()-"]] = False
_LINE[:] = True
_LINE[10] = False


def describe(texts: pa.Array) -> np.ndarray:
    """The numbers of FEATURES for each whole text, one row a text; all zero for an empty or null one."""
    raw, offsets = text_bytes(texts)

    def per_row(at: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    starts, ends, at = word_spans(raw, offsets, NON_SPACE)
    hashes = span_hashes(raw, starts, ends)[0]
    owner = per_text(at)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    letters = np.concatenate([[0], np.cumsum(_LETTER[raw])])
    line_starts, line_ends, line_at = word_spans(raw, offsets, _LINE)
    lines = span_hashes(raw, line_starts, line_ends)[0]

    def kinds(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """How many different values each text has; 44 bits of hash suffice within a text."""
        both = distinct((owners.astype(np.uint64) << np.uint64(44)) | (mix(values) >> np.uint64(20)))
        return np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=len(texts))

    size, words, n_lines = np.diff(offsets), np.diff(at), np.diff(line_at)
    by_size, by_word = np.maximum(size, 1), np.maximum(words, 1)
    plain = per_row(offsets, _LETTER[raw])
    return np.column_stack([
        np.log1p(size), plain / by_size, per_row(offsets, _DIGIT[raw]) / by_size,
        per_row(offsets, _CAPITAL[raw]) / np.maximum(plain, 1), per_row(offsets, _SYMBOL[raw]) / by_size,
        per_row(offsets, _SPACE[raw]) / by_size, n_lines / by_word, (size - per_row(offsets, _SPACE[raw])) / by_word,
        kinds(hashes, owner) / by_word, per_row(at, again) / by_word,
        per_row(at, letters[ends] == letters[starts]) / by_word,
        per_row(at, _SYMBOL[raw[ends - 1]]) / by_word,
        (n_lines - kinds(lines, per_text(line_at))) / np.maximum(n_lines, 1),
    ])


@dataclass(frozen=True)
class BoostSettings:
    """Bins per number, passes over the numbers, pairs kept, passes over those, and step size."""

    bins: int = 64
    rounds: int = 300
    pairs: int = 6
    pair_rounds: int = 100
    rate: float = 0.1


@dataclass
class AdditiveModel:
    """Bin edges and a table of log-odds per number, and a square table per pair of numbers."""

    bias: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bin(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(self.edges)])

    def coarse(self, bins: np.ndarray, k: int) -> np.ndarray:
        return bins[:, k] * COARSE // (len(self.edges[k]) + 1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        sums = np.full(len(rows), self.bias)
        if self.edges:
            bins = self.bin(rows)
            for k, table in enumerate(self.tables):
                sums += table[bins[:, k]]
            for (a, b), table in self.pairs.items():
                sums += table[self.coarse(bins, a), self.coarse(bins, b)]
        return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _split(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` splits over ordered bins, as one value per bin."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), _leaf(g[-1], w[-1]))
    gain = g[:-1] * _leaf(g[:-1], w[:-1]) + (g[-1] - g[:-1]) * _leaf(g[-1] - g[:-1], w[-1] - w[:-1])
    at = int(gain.argmax()) + 1
    return np.concatenate([_split(gradient[:at], weight[:at], depth - 1), _split(gradient[at:], weight[at:], depth - 1)])


def _quarter(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's table into four by one split of either number: its gain and values."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(s: np.ndarray) -> list[np.ndarray]:
        inner, right, low = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return [inner, right - inner, low - inner, s[-1, -1] - right - low + inner]

    values = [_leaf(a, b) for a, b in zip(corners(g), corners(w), strict=True)]
    gain = sum(a * v for a, v in zip(corners(g), values, strict=True))
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    table = np.empty_like(gradient)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = (v[i, j] for v in values)
    return float(gain[i, j]), table


def fit(rows: np.ndarray, labels: np.ndarray, settings: BoostSettings = BoostSettings()) -> AdditiveModel:
    """Boost the tables of single numbers in turn, pick the pairs that explain most of the rest, boost those."""
    if not len(labels):
        return AdditiveModel()
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    grid = np.linspace(0, 1, settings.bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(rows[:, k], grid)) for k in range(rows.shape[1])]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins, sums = model.bin(rows), np.full(len(rows), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-sums))
        return labels - p, p * (1 - p)

    for _ in range(settings.rounds):
        for k, table in enumerate(model.tables):
            g, w = (np.bincount(bins[:, k], weights=x, minlength=len(table)) for x in slopes())
            step = settings.rate * _split(g, w)
            table += step
            sums += step[bins[:, k]]

    def square(cell: np.ndarray) -> list[np.ndarray]:
        return [np.bincount(cell, weights=x, minlength=COARSE * COARSE).reshape(COARSE, COARSE) for x in slopes()]

    cells = {(a, b): model.coarse(bins, a) * COARSE + model.coarse(bins, b)
             for a, b in combinations(range(rows.shape[1]), 2)}
    chosen = sorted(cells, key=lambda pair: -_quarter(*square(cells[pair]))[0])[:settings.pairs]
    model.pairs = {pair: np.zeros((COARSE, COARSE)) for pair in chosen}
    for _ in range(settings.pair_rounds):
        for pair, table in model.pairs.items():
            step = settings.rate * _quarter(*square(cells[pair]))[1]
            table += step
            sums += step.ravel()[cells[pair]]
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 15_000,
          settings: BoostSettings = BoostSettings()) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents; only their feature rows reach the Spark driver.

    Without labelled rows every score is 0.5.
    """
    sample = labelled_sample(documents, labels, label, max_rows)
    found = append_columns(sample, "described array<double>", _described, drop=("text",)).toPandas()
    rows = np.stack(found["described"]) if len(found) else np.zeros((0, len(FEATURES)))
    order = np.lexsort(rows.T)
    return fit(rows[order], found["y"].to_numpy()[order], settings)


def _described(batch: pa.RecordBatch) -> list[pa.Array]:
    rows = describe(batch.column("text"))
    return [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())]


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality. A null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return append_columns(documents, "score double",
                          lambda batch: [pa.array(shared.value.probability(describe(batch.column("text"))))])
