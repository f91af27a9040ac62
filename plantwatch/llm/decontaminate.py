"""Find benchmark passages in documents: a set join on the rarest part of each passage window.

An item is cut into windows of consecutive words. A document can only contain
a window if it contains the window's rarest shingle (a few neighbouring words),
so only that one is looked up; its place in the window gives the place where
the whole window would start, and the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.arrow import append_columns
from plantwatch.llm.textvec import ALNUM, chunks, distinct, ngrams, per_text, words

WINDOW = 10  # words
SHINGLE = 3  # words
BLOCK_BYTES = 16 << 20  # item text that one index holds; more items make more indexes
_FILTER_BITS = 20


@dataclass
class Windows:
    """The distinct windows of one length: their words, their items, and the shingles that lead to them."""

    hashes: np.ndarray       # one row of word hashes per window
    items: np.ndarray        # the numbers of the items that have each window, window after window
    item_at: np.ndarray      # where each window's items begin, and where the last one's end
    width: int               # words in a shingle
    shingles: np.ndarray     # one row of shingle hashes per window
    keys: np.ndarray = None  # the rarest shingle of each window, ascending
    window: np.ndarray = None
    place: np.ndarray = None  # where in the window the shingle starts


class Membership:
    """Tests many hashes against a sorted set: a bitmap first, then a search for the few that pass."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.bits[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a key, and each one's first place among the keys."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.bits[hashes >> np.uint64(64 - _FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def _all_runs(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n values, text borders ignored."""
    return ngrams(values, np.array([0, len(values)]), n)[0]


def cut_items(texts: pa.Array, window: int = WINDOW) -> list[Windows]:
    """The distinct windows of all items, by window length; an item shorter than a window is one itself."""
    hashes, at = words(texts, ALNUM)
    lengths = np.minimum(np.diff(at), window)
    found = []
    for length in distinct(lengths[lengths > 0]).tolist():
        items = np.flatnonzero(lengths == length)
        many = at[items + 1] - at[items] - length + 1
        item = np.repeat(items, many)
        first = np.repeat(at[items] - np.cumsum(many) + many, many) + np.arange(len(item))
        _, sample, which = np.unique(_all_runs(hashes, length)[first], return_index=True, return_inverse=True)
        order = np.argsort(which, kind="stable")
        width = min(SHINGLE, length)
        starts = first[sample][:, None]
        found.append(Windows(hashes[starts + np.arange(length)], item[order],
                             np.concatenate([[0], np.cumsum(np.bincount(which))]), width,
                             _all_runs(hashes, width)[starts + np.arange(length - width + 1)]))
    return found


def shingle_counts(documents: DataFrame, windows: list[Windows]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By shingle width, the windows' distinct shingles and how often each occurs in all documents."""
    keys = {n: np.unique(np.concatenate([w.shingles.ravel() for w in windows if w.width == n]))
            for n in {w.width for w in windows}}
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {n: Membership(k) for n, k in shared.value.items()}
        totals = {n: np.zeros(len(k), dtype=np.int64) for n, k in shared.value.items()}
        for batch in batches:
            for part in chunks(batch):
                hashes, at = words(part.column("text"), ALNUM)
                for n, table in known.items():
                    totals[n] += np.bincount(table.find(_all_runs(hashes, n))[1], minlength=len(table.keys))
        for n, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"n": np.full(len(seen), n), "key": seen, "count": total[seen]})

    counts = {n: np.zeros(len(k), dtype=np.int64) for n, k in keys.items()}
    found = documents.select("text").mapInArrow(count, "n long, key long, count long")
    for row in found.groupBy("n", "key").agg(F.sum("count").alias("total")).collect():
        counts[row["n"]][row["key"]] = row["total"]
    return {n: (keys[n], counts[n]) for n in keys}


def choose_prefixes(windows: list[Windows], counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
    """Index each window by the shingle that occurs least in the documents."""
    for w in windows:
        keys, total = counts[w.width]
        place = total[np.searchsorted(keys, w.shingles)].argmin(axis=1)
        prefix = w.shingles[np.arange(len(place)), place]
        order = np.argsort(prefix, kind="stable")
        w.keys, w.window, w.place = prefix[order], order, place[order]
        w.shingles = None


def occurrences(hashes: np.ndarray, at: np.ndarray, w: Windows, table: Membership) -> tuple[np.ndarray, np.ndarray]:
    """Where a window occurs within one text: its first word, and which window it is."""
    place, key = table.find(_all_runs(hashes, w.width))
    many = np.searchsorted(w.keys, w.keys[key], side="right") - key
    place = np.repeat(place, many)
    key = np.repeat(key, many) + np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many)
    length = w.hashes.shape[1]
    start = place - w.place[key]
    text = np.searchsorted(at, place, side="right") - 1
    fits = (start >= at[text]) & (start + length <= at[text + 1])
    start, window = start[fits], w.window[key[fits]]
    for k in range(length):
        same = hashes[start + k] == w.hashes[window, k]
        start, window = start[same], window[same]
    return start, window


def mark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add what each whole text shares with ``benchmark(item_id, text)``.

    ``n_words``; ``hit_runs``, the first and one past the last word of each
    run of words that lie in an occurring window, flattened; and ``items``,
    the sorted ids, as text, of the items with such a window. Words are runs
    of letters, digits and non-ASCII characters, A-Z in either case.

    Null texts have no words. Items that repeat count once, and those without
    an id mark words but aren't listed. The benchmark is read in blocks of
    ``block_bytes`` and each block's index is broadcast, so it may be of any
    size; the documents are read twice per block and never shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    marked = documents
    fields = "n_words long, hit_runs array<long>, items array<string>"
    marked = append_columns(marked, fields, _count_words)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = cut_items(part.column("text").combine_chunks(), window) if len(part) else []
        if found:
            choose_prefixes(found, shingle_counts(documents, found))
            marked = append_columns(marked, fields, _marker(documents, found, part.column("item_id").to_pylist()))
    return marked


def _count_words(batch: pa.RecordBatch) -> list[pa.Array]:
    counts = np.diff(words(batch.column("text"), ALNUM)[1])
    none = np.zeros(len(batch) + 1, dtype=np.int32)
    return [pa.array(counts), pa.ListArray.from_arrays(none, pa.array([], pa.int64())),
            pa.ListArray.from_arrays(none, pa.array([], pa.string()))]


def _marker(documents: DataFrame, windows: list[Windows], names: list[str | None]):
    shared = documents.sparkSession.sparkContext.broadcast((windows, names))
    tables: list[Membership] = []  # filled once per Python worker

    def mark(batch: pa.RecordBatch) -> list[pa.Array]:
        windows, names = shared.value
        if not tables:
            tables.extend(Membership(w.keys) for w in windows)
        hashes, at = words(batch.column("text"), ALNUM)
        edges = np.zeros(len(hashes) + 1, dtype=np.int32)
        owner: list[np.ndarray] = []
        item: list[np.ndarray] = []
        before = batch.column("hit_runs")
        ends = before.flatten().to_numpy() + np.repeat(at[:-1], before.value_lengths().to_numpy())
        np.add.at(edges, ends[::2], 1)
        np.add.at(edges, ends[1::2], -1)
        for w, table in zip(windows, tables, strict=True):
            start, window = occurrences(hashes, at, w, table)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + w.hashes.shape[1], -1)
            both = np.unique(np.stack([np.searchsorted(at, start, side="right") - 1, window], axis=1), axis=0)
            for text, window in both:
                item.append(w.items[w.item_at[window]:w.item_at[window + 1]])
                owner.append(np.full(len(item[-1]), text))
        return [batch.column("n_words"), _runs(np.cumsum(edges)[:-1] > 0, at),
                _names(batch.column("items"), owner, item, names)]

    return mark


def _runs(hit: np.ndarray, at: np.ndarray) -> pa.Array:
    """Starts and ends of the runs of hit words, counted from each text's first word."""
    owner = per_text(at)
    fresh = np.ones(len(hit), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | ~hit[:-1]
    last = np.ones(len(hit), dtype=bool)
    last[:-1] = (owner[1:] != owner[:-1]) | ~hit[1:]
    starts, ends = np.flatnonzero(hit & fresh), np.flatnonzero(hit & last) + 1
    text = owner[starts]
    flat = np.stack([starts - at[text], ends - at[text]], axis=1).ravel()
    offsets = 2 * np.searchsorted(text, np.arange(len(at)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def _names(before: pa.Array, owner: list[np.ndarray], item: list[np.ndarray], names: list[str | None]) -> pa.Array:
    found = [set(x) for x in before.to_pylist()]
    for texts, items in zip(owner, item, strict=True):
        found[texts[0]].update(names[i] for i in items if names[i] is not None)
    return pa.array([sorted(x) for x in found], pa.list_(pa.string()))
