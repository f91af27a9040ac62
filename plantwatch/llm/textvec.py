"""Vectorised text helpers: words and their hashes for a whole Arrow column at once.

Everything works on the column's UTF-8 bytes, so the cost is a few numpy
passes over the text and no Python loop over documents or words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # texts are handled in runs of about this many bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    """A fixed pseudo-random 64-bit value per byte, equal for A-Z and a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_VALUES = _byte_values()
_POWERS: dict[str, np.ndarray] = {}
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the C library, where it has one


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's first n powers and their inverses modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def _class(*keep: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in keep:
        table[first:last + 1] = True
    return table


#: Bytes of words made of letters and digits; every non-ASCII character counts as one.
ALNUM = _class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of words between white space (space, tab to carriage return).
NON_SPACE = _class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on after a task and share an executor's limit."""
    _POWERS.clear()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` text bytes each, one row at least. Memory is released after the last."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def word_spans(raw: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 offsets of the texts in those arrays."""
    inside = kind[raw]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """For each array of ends, a 64-bit hash of the bytes of every span, which ignores the case of A-Z."""
    up, down = _powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[raw] * up[:-1], dtype=np.uint64, out=sums[1:])
    before, down = sums[starts], down[starts]
    return [mix((sums[end] - before) * down + (end - starts).astype(np.uint64)) for end in ends]


def words(texts: pa.Array, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the n + 1 offsets of the texts in them."""
    raw, offsets = text_bytes(texts)
    starts, ends, at = word_spans(raw, offsets, kind)
    return span_hashes(raw, starts, ends)[0], at


def ngrams(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of n words that lie within one text, and the texts' n + 1 offsets.

    A text of fewer than n words has none.
    """
    total = max(len(hashes) - n + 1, 0)
    joined = hashes[:total].copy()
    for k in range(1, n):
        joined = mix(joined * np.uint64(_BASE) + hashes[k:k + total])
    counts = np.maximum(np.diff(at) - n + 1, 0)
    keep = np.zeros(len(hashes) + 1, dtype=np.int32)
    np.add.at(keep, at[:-1][counts > 0], 1)
    np.add.at(keep, (at[:-1] + counts)[counts > 0], -1)
    inside = np.cumsum(keep)[:total] > 0
    return joined[inside], np.concatenate([[0], np.cumsum(counts)])


def per_text(at: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of the text it belongs to."""
    return np.repeat(np.arange(len(at) - 1), np.diff(at))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct integers."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
