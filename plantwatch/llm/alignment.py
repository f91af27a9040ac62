"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cover a text's bytes without gaps. Sorted by their first byte,
the tokens of both fall into groups wherever one starts that no earlier token
reaches into; within a group, tokens that share bytes are linked. How often two
ids are linked in all texts tells which tokens correspond.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from plantwatch.llm.graph import stored
from plantwatch.llm.packing import load_encoder, token_ids
from plantwatch.llm.textvec import chunks, text_bytes

RUN_BYTES = 16 << 20  # text whose documents look their links' counts up together
SPACE = "▁"      # what stands for a space in pieces


class Vocabulary:
    """The bytes of every token of a tokenizer, and the ids' decimal names with what may follow them in a group's text."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens])
        self.size = len(tokens)
        self.names = pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(self.size)], pa.large_string())


@cache  # once per Python worker
def _byte_vocabulary(definition: str) -> Vocabulary:
    encoder = load_encoder(definition)
    return Vocabulary([encoder.decode_bytes([i]) for i in range(encoder.n_vocab)])


@cache
def _pieces(model: bytes) -> tuple[SentencePieceProcessor, Vocabulary]:
    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pieces, Vocabulary([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE, " ").encode()
                               for i, name in enumerate(names)])


def _covers(ids: np.ndarray, at: np.ndarray, vocabulary: Vocabulary, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens' joined bytes are the text's."""
    joined = vocabulary.tokens.take(pa.array(ids, pa.int64()))
    ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[at]
    data = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)
    same = np.diff(ends) == np.diff(offsets)
    for k in np.flatnonzero(same):
        same[k] = np.array_equal(data[ends[k]:ends[k + 1]], raw[offsets[k]:offsets[k + 1]])
    return same


def _kept(ids: np.ndarray, at: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts to keep, and all texts' new offsets."""
    counts = np.diff(at)
    return ids[np.repeat(keep, counts)], np.concatenate([[0], np.cumsum(counts * keep)])


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct integers and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else values
    return values[first], np.diff(np.append(first, len(values)))


def _align(texts: pa.Array, definition: str, model: bytes) -> dict[str, pa.Array]:
    """Groups and links of a run of texts; each is a list entry where the text has tokens."""
    vocabulary_a, (pieces, vocabulary_b) = _byte_vocabulary(definition), _pieces(model)
    plain = [t or "" for t in texts.to_pylist()]
    tokens_a = [token_ids(f" {t}", definition, special=False) if t else [] for t in plain]
    tokens_b = pieces.encode(plain, num_threads=1)
    raw, offsets = text_bytes(pa.array([f" {t}" if t else "" for t in plain], pa.large_string()))
    sides = []
    for tokens in (tokens_a, tokens_b):
        at = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
        sides.append((np.concatenate([np.zeros(0, np.int64), *tokens]).astype(np.int64), at))
    good = _covers(*sides[0], vocabulary_a, raw, offsets) & _covers(*sides[1], vocabulary_b, raw, offsets)
    (a, at_a), (b, at_b) = (_kept(*side, good) for side in sides)

    # The kept texts follow each other, so their bytes are numbered through and every text starts a group.
    end_a, end_b = np.cumsum(vocabulary_a.lengths[a]), np.cumsum(vocabulary_b.lengths[b])
    start_a, start_b = end_a - vocabulary_a.lengths[a], end_b - vocabulary_b.lengths[b]
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(opens) - 1
    n_groups = np.diff(np.concatenate([[0], np.cumsum(opens)])[at_a + at_b])

    # Each A token is linked with the run of B tokens that share bytes with it.
    first = np.searchsorted(end_b, start_a, side="right")
    many = np.searchsorted(start_b, end_a, side="left") - first
    linked_b = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first, many)
    text_a = np.repeat(np.arange(len(plain)), np.diff(at_a))
    pair, place = np.unique(np.repeat(a, many) * vocabulary_b.size + b[linked_b], return_inverse=True)
    codes, counts = _distinct(np.repeat(text_a, many) * max(1, len(pair)) + place)
    text = codes // max(1, len(pair))
    link_ends = np.searchsorted(text, np.arange(len(plain) + 1))

    # The groups as text: A's ids before B's in each, and after every id the sign that its successor calls for.
    shown = np.lexsort((start, side, group))
    group, side, ids = group[shown], side[shown], np.concatenate([a, b])[shown]
    sign = np.zeros(len(shown), dtype=np.int64)
    sign[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    last = (at_a + at_b)[1:][np.diff(at_a) > 0] - 1
    sign[last] = 3
    names = pa.concat_arrays([vocabulary_a.names, vocabulary_b.names])
    named = names.take(pa.array(np.where(side == 1, 4 * vocabulary_a.size + sign * vocabulary_b.size, sign * vocabulary_a.size) + ids))
    # A text's names lie side by side in memory, so cutting at other offsets joins them.
    _, name_ends, characters = named.buffers()
    text_ends = np.frombuffer(name_ends, dtype=np.int64)[at_a + at_b]
    groups = pa.Array.from_buffers(pa.large_string(), len(plain), [None, pa.py_buffer(text_ends), characters])
    return {"n_a": pa.array(np.diff(at_a)), "n_b": pa.array(np.diff(at_b)), "n_groups": pa.array(n_groups),
            "n_links": pa.array(np.diff(np.concatenate([[0], np.cumsum(many)])[at_a])),
            "groups": groups.cast(pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), pa.array(pair[codes % max(1, len(pair))])),
            "times": pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()), pa.array(counts, pa.int32()))}


def align(documents: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a piece model (B) lie on each text of ``(doc_id, text)``.

    A reads a space and the text, as B adds that space by itself. Returned are
    the numbers of tokens, groups and links; ``groups`` as ``a1,a2|b1;a3|b2``
    with the ids in order; and the linked id pairs (``a`` times B's vocabulary
    plus ``b``) with their ``times`` in this text. Null and empty texts, and those that
    one of the tokenizers doesn't reproduce byte by byte, have no tokens: zeros
    and empty values. ``run`` numbers runs of documents for ``count_links``.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in chunks(batch):
                made = _align(rows.column("text"), *files.value)
                made["run"] = pa.array(np.full(len(rows), (part << 32) + seen // RUN_BYTES))
                seen += rows.column("text").nbytes
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **made})

    schema = StructType([documents.schema["doc_id"]])
    for name, kind in (("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"), ("groups", "string"),
                       ("pairs", "array<bigint>"), ("times", "array<int>"), ("run", "long")):
        schema = schema.add(name, StructType.fromDDL(f"x {kind}")["x"].dataType)
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def count_links(aligned: DataFrame, piece_file: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts, and leave out ``pairs``, ``times`` and ``run``.

    An id pair's count is the number of links between its ids in all texts.
    ``count_sum`` adds up the counts of a text's links, and ``n_best`` counts
    the links whose pair has the highest count of all pairs with its B id.

    Each run of documents asks once for the counts of the pairs that occur in
    it, so a pair that all texts share is looked up once a run, not once a text.
    """
    spark = aligned.sparkSession
    pieces = SentencePieceProcessor(model_file=piece_file).get_piece_size()
    texts = stored(aligned, "alignment")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("run").to_numpy()
            for run in np.unique(runs):
                rows = batch.filter(pa.array(runs == run))
                pairs, place = np.unique(rows.column("pairs").flatten().to_numpy(), return_inverse=True)
                times = np.bincount(place, rows.column("times").flatten().to_numpy(), len(pairs))
                yield pa.RecordBatch.from_pydict({"run": np.full(len(pairs), run), "pair": pairs, "times": times.astype(np.int64)})

    asked = stored(texts.select("run", "pairs", "times").mapInArrow(tally, "run long, pair long, times long")
                   .groupBy("run", "pair").agg(F.sum("times").alias("times")), "alignment")
    counts = asked.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair") % pieces)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.select("run", "pair").join(counts, "pair")

    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times", "run")]
    schema = StructType([*kept]).add("n_best", "long").add("count_sum", "long")

    def sum_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        lists = rows.column("pairs").combine_chunks()
        times = rows.column("times").combine_chunks().flatten().to_numpy()
        text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
        at = np.searchsorted(known.column("pair").to_numpy(), lists.flatten().to_numpy())
        found = rows.select([f.name for f in kept])
        for name, worth in (("n_best", known.column("best").to_numpy().astype(np.int64)), ("count_sum", known.column("count").to_numpy())):
            total = np.zeros(len(rows), dtype=np.int64)
            np.add.at(total, text, times * worth[at])
            found = found.append_column(name, pa.array(total))
        return found

    return texts.groupBy("run").cogroup(answers.groupBy("run")).applyInArrow(sum_up, schema)
