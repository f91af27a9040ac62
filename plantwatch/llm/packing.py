"""Pack tokenised documents into training sequences of one length: concatenate and cut.

The first pass tokenises each document once and stores its ids with its place
in its partition. Prefix sums over the partitions' token totals then give every
document its place in one long row of tokens, and the second pass cuts that row
at every multiple of the sequence length. Only the last sequence is not full.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from plantwatch.llm.textvec import chunks
from plantwatch.workspace import fresh_dir

SEQUENCE_TOKENS = 1024
END_ID = 0
#: How a byte-level BPE tokenizer of this family splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


#: Longer runs of white space would overflow the stack of the encoder's pattern search.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


@cache  # once per Python worker
def load_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder with the ids of a ``tokenizers`` JSON file's text that holds a byte-level BPE.

    The vocabulary's order must be that of its merges, as in files of this kind.
    """
    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    names = _byte_names()
    ranks = {bytes(names[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _load_patient_encoder(definition: str, special: bool) -> Tokenizer:
    """A slower encoder with the same ids that takes white space of any length."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def token_ids(text: str, definition: str, special: bool = True) -> np.ndarray:
    """The text's ids. Special tokens in it get their own ids if ``special``, and are plain text otherwise."""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return np.array(_load_patient_encoder(definition, special).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return load_encoder(definition).encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and then ``end_id``, as little-endian 32-bit integers, with its place in its partition.

    The table is written once to the shared folder and read back, so that a
    lost executor changes neither partitions nor places. A null text has the
    end id only; other columns than ``doc_id`` are left out.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in chunks(batch):
                ids = [np.append(token_ids(t or "", definition.value), np.uint32(end_id)).astype("<u4")
                       for t in rows.column("text").to_pylist()]
                ends = place + np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array(np.full(len(ids), part)), pa.array(np.concatenate([[place], ends[:-1]]))],
                    names=["doc_id", "ids", "part", "place"])
                place = int(ends[-1])

    schema = StructType([documents.schema["doc_id"]]).add("ids", "binary").add("part", "long").add("place", "long")
    folder = fresh_dir(spark, "tokens")
    documents.select("doc_id", "text").mapInArrow(run, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def pack(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document that lies in one sequence of ``length`` tokens.

    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's; ``ids`` holds the piece's ids as little-endian 32-bit integers
    and ``doc_tokens`` the document's number of ids, its end id included.
    Repeated rows are packed as often as they come; no documents, no pieces.
    """
    tokens = tokenize(documents, tokenizer_file, end_id)
    # One row per partition of the input: small enough to broadcast however large the corpus.
    totals = tokens.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin"))
    placed = tokens.join(F.broadcast(begins), "part").select("doc_id", "ids", (F.col("begin") + F.col("place")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch, "ids"):
                yield _pieces(rows, length)

    schema = StructType([documents.schema["doc_id"]])
    for name, kind in (("start", "long"), ("length", "long"), ("ids", "binary"), ("doc_tokens", "long"),
                       ("sequence_id", "long"), ("offset", "long")):
        schema = schema.add(name, kind)
    return placed.mapInArrow(cut, schema)


def _pieces(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut each row's ids where the long row of tokens reaches a multiple of ``length``."""
    ids = rows.column("ids").to_pylist()
    size = np.array([len(x) // 4 for x in ids])
    at = rows.column("at").to_numpy()
    first, last = at // length, (at + size - 1) // length
    many = last - first + 1
    row = np.repeat(np.arange(len(ids)), many)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    begin = np.maximum(sequence * length, at[row])
    end = np.minimum((sequence + 1) * length, at[row] + size[row])
    start = begin - at[row]
    parts = [ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (end - at[row]).tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(end - begin), pa.array(parts, pa.binary()),
         pa.array(size[row]), pa.array(sequence), pa.array(begin - sequence * length)],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
