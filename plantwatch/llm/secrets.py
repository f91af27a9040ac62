"""Find credentials in texts, and link the parts of credentials that come in several pieces.

Assigned secrets, access identifiers and long hexadecimal strings are reported
wherever they stand. Other strings look like part of a credential but mostly
are not: a bare key, a login name, an endpoint. Those are reported only where a
part that completes them stands within the same block of text. That may be
another weak part: a bare key completes a login name or an endpoint, and they it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.arrow import append_columns

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Reported by themselves, in the order in which spans with one start are listed.
STRONG = ("assign", "access", "hex")


@dataclass(frozen=True)
class WeakPart:
    """A pattern whose matches count only in one block with one of the strong kinds (``needs``) or weak ones (``joins``) that complete it."""

    kind: str
    pattern: re.Pattern
    needs: tuple[str, ...]
    joins: tuple[str, ...]


WEAK = (
    WeakPart("key", re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), ("access",), ("login", "endpoint")),
    WeakPart("login", re.compile(r"""\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?"""
                                 r"[A-Za-z0-9_.@+-]+", re.I | re.A), ("assign", "hex"), ("key",)),
    WeakPart("endpoint", re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+"), ("assign", "access"), ("key",)),
)
KINDS = (*STRONG, *(part.kind for part in WEAK))
_BLOCK_END = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def strong_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each strong kind, left to right, none overlapping another of its kind."""
    return {
        "assign": [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= 6],
        "access": [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20],
        "hex": [(*m.span(), "hex") for m in HEX.finditer(text)],
    }


class _Places:
    """Spans in order, to find by search whether one lies beside a given span."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = np.sort([s[0] for s in spans]), np.sort([s[1] for s in spans])

    def beside(self, a: int, b: int, low: int, high: int) -> bool:
        """Whether a span that doesn't overlap ``a`` to ``b`` reaches into ``low`` to ``high``."""
        left, right = int(np.searchsorted(self.ends, a, side="right")), int(np.searchsorted(self.starts, b))
        return bool((left and self.ends[left - 1] > low) or (right < len(self.starts) and self.starts[right] < high))

    def overlap(self, a: int, b: int) -> bool:
        return int(np.searchsorted(self.starts, b)) > int(np.searchsorted(self.ends, a, side="right"))


def linked_spans(text: str, strong: dict[str, list[Span]]) -> list[Span]:
    """Weak parts with a part that completes them in the same block of text, however far from it; blank lines part blocks.

    An interval join: both sides are in order, so each weak part's nearest
    neighbours are found by search and the work grows with the parts, not with
    their pairs. A weak part that overlaps its complement is the same string
    seen twice and doesn't count; for the same reason, weak parts that overlap
    a strong one don't complete each other.
    """
    firm = [span for group in strong.values() for span in group]
    weak: dict[str, list[Span]] = {}
    for part in WEAK:
        weak[part.kind] = [(*m.span(), part.kind) for m in part.pattern.finditer(text)]
        if not firm and not weak["key"]:  # every link has a strong part or a key
            return []
    strongest = _Places(firm)
    loose = {kind: [s for s in spans if not strongest.overlap(*s[:2])] for kind, spans in weak.items()}
    breaks = np.array([-1, *(m.start() for m in _BLOCK_END.finditer(text)), len(text)])
    found: list[Span] = []
    for part in WEAK:
        whole = _Places([span for kind in part.needs for span in strong[kind]])
        others = _Places([span for kind in part.joins for span in loose[kind]])
        free = set(loose[part.kind])
        for span in weak[part.kind]:
            a, b, _ = span
            block = int(np.searchsorted(breaks, a, side="right"))
            low, high = breaks[block - 1], breaks[block]
            if whole.beside(a, b, low, high) or (span in free and others.beside(a, b, low, high)):
                found.append(span)
    return found


def find_spans(text: str | None) -> list[Span]:
    """All reported spans by start, then by kind as in KINDS; ends are exclusive, places count characters."""
    if not text:
        return []
    strong = strong_spans(text)
    spans = [span for group in strong.values() for span in group]
    return sorted(spans + linked_spans(text, strong), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``: the kind, start and exclusive end, in characters, of each credential part.

    Each row's whole text is searched by itself; a null or empty text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([[{"kind": k, "start": a, "stop": b} for a, b, k in find_spans(text)]
                          for text in batch.column("text").to_pylist()], kind)]

    return append_columns(documents, "secrets array<struct<kind:string,start:bigint,stop:bigint>>", compute)


def redact(documents: DataFrame) -> DataFrame:
    """Replace each credential part in ``text`` by its kind in brackets; overlapping parts become one.

    The texts of other rows stay as they are, null included.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([_redacted(text) for text in batch.column("text").to_pylist()], pa.string())]

    return append_columns(documents, "text string", compute).select(*documents.columns)


def _redacted(text: str | None) -> str | None:
    spans = find_spans(text)
    if not spans:
        return text
    parts, done = [], 0
    for start, stop, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, stop)
    return "".join([*parts, text[done:]])


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
