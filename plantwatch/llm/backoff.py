"""Language-model scores of documents against their own corpus: stupid backoff over word n-grams.

Documents are dealt into blocks of a few MB. Each block sends its distinct
n-grams, once each, to count tables partitioned by hash; joined there, the
totals return to the blocks, where every document's n-grams are looked up and
its scores summed. A frequent n-gram thus costs one entry a block, not one an
occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantwatch.llm.textvec import NON_SPACE, chunks, distinct, mix, per_text, text_bytes, words

ORDER = 3
DISCOUNT = 0.4      # factor for each step back to a shorter n-gram
BLOCK_BYTES = 8 << 20
HASH_BITS = 56      # an n-gram among ten billion others shares its hash with a chance of about 1e-7


def _grams(column: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The texts' n + 1 offsets in their words; by length, each n-gram's hash and the place of its first word."""
    parts = [words(part.column(0), NON_SPACE) for batch in pa.table([column], names=["text"]).to_batches() for part in chunks(batch)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)])
    at = np.cumsum(np.concatenate([[0], *(np.diff(a) for _, a in parts)]))
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(hashes))  # words from here to the text's end
    grams, starts, joined = [], [], hashes
    for n in range(1, order + 1):
        if n > 1:
            joined = mix(joined[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[n - 1:]) if len(joined) else joined
        starts.append(np.flatnonzero(left[:len(joined)] >= n))
        grams.append((joined[starts[-1]] + np.uint64(n << HASH_BITS)) >> np.uint64(64 - HASH_BITS))
    return at, grams, starts


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers, compressed byte plane by byte plane, which suits sorted or small ones. Their number comes first."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _count_block(order: int, shards: int):
    """A block's distinct n-grams and their counts, one row per count table that they go to."""
    borders = np.array([(k << HASH_BITS) // shards for k in range(1, shards)], dtype=np.uint64)

    def count(rows: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate(_grams(rows.column("text"), order)[1]))
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
        counts, values = np.diff(np.append(first, len(values))), values[first]
        ends = np.concatenate([[0], np.searchsorted(values, borders), [len(values)]])
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        return pa.table({
            "shard": pa.array(filled, pa.int64()), "block": pa.array([rows.column("block")[0].as_py()] * len(filled), pa.int64()),
            "grams": pa.array([_pack(np.diff(values[ends[k]:ends[k + 1]], prepend=np.uint64(0))) for k in filled], pa.binary()),
            "counts": pa.array([_pack(counts[ends[k]:ends[k + 1]]) for k in filled], pa.binary())})

    return count


def _total_shard(rows: pa.Table) -> pa.Table:
    """Add up one count table and answer each block with the totals of its n-grams, in the order it sent them."""
    sent = [np.cumsum(_unpack(x), dtype=np.uint64) for x in rows.column("grams").to_pylist()]  # sorted, so sent as steps
    values = np.concatenate(sent)
    table = distinct(values)
    counts = np.concatenate([_unpack(x) for x in rows.column("counts").to_pylist()])
    totals = np.bincount(np.searchsorted(table, values), weights=counts, minlength=len(table)).astype(np.int64)
    return pa.table({"block": rows.column("block"), "shard": rows.column("shard"),
                     "totals": pa.array([_pack(totals[np.searchsorted(table, x)]) for x in sent], pa.binary())})


def _places(values: np.ndarray) -> np.ndarray:
    """For each value its place among the sorted distinct ones."""
    order = np.argsort(values)
    ordered = values[order]
    place = np.zeros(len(values), dtype=np.int64)
    place[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return place


def _others(place: np.ndarray, text: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram, given by its place in ``totals``, occurs in all other documents."""
    both = (text << 32) | place
    order = np.argsort(both, kind="stable")
    fresh = np.concatenate([[True], both[order][1:] != both[order][:-1]])
    run = np.cumsum(fresh) - 1
    own = np.empty(len(both), dtype=np.int64)
    own[order] = np.bincount(run)[run]
    return totals[place] - own


def _score_block(order: int, all_words: int):
    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        at, grams, starts = _grams(rows.column("text"), order)
        size, owner = np.diff(at), per_text(at)
        sums = np.zeros(len(size))
        if len(owner):
            places = np.split(_places(np.concatenate(grams)), np.cumsum([len(g) for g in grams])[:-1])
            by_shard = np.argsort(answers.column("shard").to_numpy())
            totals = np.concatenate([_unpack(answers.column("totals")[int(k)].as_py()) for k in by_shard]).astype(np.int64)
            place = np.arange(len(owner)) - at[owner]
            counts = _others(places[0], owner, totals)
            # At word level a word that no other document has counts half.
            logs = np.log(np.maximum(counts, 0.5) / max(all_words, 1)) + np.minimum(place, order - 1) * np.log(DISCOUNT)
            for n in range(2, order + 1):
                longer = _others(places[n - 1], owner[starts[n - 1]], totals)
                before = counts[np.searchsorted(starts[n - 2], starts[n - 1])]
                seen = longer > 0
                last = starts[n - 1][seen] + n - 1
                logs[last] = (np.log(longer[seen] / before[seen])
                              + (np.minimum(place[last], order - 1) - (n - 1)) * np.log(DISCOUNT))
                counts = longer
            sums = np.bincount(owner, weights=logs, minlength=len(size))
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(size, pa.int64()), "log_score": pa.array(sums),
                         "mean_log_score": pa.array(sums / np.maximum(size, 1), mask=size == 0)})

    return score


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = said = 0
    for batch in batches:
        for part in chunks(batch):
            size += len(text_bytes(part.column("text"))[0])
            said += len(words(part.column("text"), NON_SPACE)[0])
    yield pa.RecordBatch.from_pydict({"bytes": [size], "words": [said]})


def score_documents(documents: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score``: how well all other documents predict each one.

    A word's score is the share of its longest known n-gram among those with
    the same start, times DISCOUNT for each step back from ``order`` words.
    Counts cover all documents less the scored one. ``log_score`` sums the
    natural logarithms; a text without words, or null, has 0 and a null mean.
    Repeated rows are documents of their own; other columns are ignored.
    """
    size, said = documents.select("text").mapInArrow(_measure, "bytes long, words long").agg(F.sum("bytes"), F.sum("words")).first()
    blocks = max(1, -(-(size or 0) // block_bytes))
    dealt = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    sent = dealt.groupBy("block").applyInArrow(_count_block(order, blocks), "shard long, block long, grams binary, counts binary")
    answers = sent.groupBy("shard").applyInArrow(_total_shard, "block long, shard long, totals binary")
    schema = StructType([documents.schema["doc_id"]]).add("n_words", "long").add("log_score", "double").add("mean_log_score", "double")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score_block(order, said or 0), schema)
