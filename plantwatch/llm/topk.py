"""Exact search by inner product of whole-number vectors on a bit-sliced index.

A query's scores are never computed row by row. The slices of every dimension,
shifted by the binary digits of the query's entry, are added as bitmaps, which
gives the binary digits of all scores of a block at once. The best rows are then
picked from the most significant digit downward, and rows whose scores are equal
at the boundary by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.bitslices import bit_slices, by_length
from plantwatch.llm.graph import stored

BLOCK_ROWS = 16384    # rows whose slices form one block of the index
BLOCK_QUERIES = 1024  # queries that meet a block together


def _dealt(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` in even partitions of at most ``size``."""
    return rows.repartition(max(1, -(-rows.count() // size)))


def build(rows: DataFrame) -> DataFrame:
    """The index of ``(id, x)``: a row per block of vectors of one length, stored in the shared folder.

    ``x`` holds whole numbers. Repeated rows are indexed as often as they come.
    """
    def slice_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        for places, x in by_length(block):
            ids = block.column("id").to_numpy()[places]
            order = np.argsort(ids, kind="stable")
            low, slices = bit_slices(x[order])
            yield pa.RecordBatch.from_pydict({
                "dims": pa.array([x.shape[1]], pa.int32()), "digits": pa.array([slices.shape[1]], pa.int32()),
                "ids": [ids[order].tobytes()], "low": [low.tobytes()], "slices": [slices.tobytes()]})

    sliced = _dealt(rows, BLOCK_ROWS).mapInArrow(slice_up, "dims int, digits int, ids binary, low binary, slices binary")
    numbered = sliced.withColumn("block", F.monotonically_increasing_id())
    return stored(numbered, "slices")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` indexed vectors with the largest inner products for every query.

    ``queries`` are rows ``(id, x)``. Vectors under the query's own id and those
    of another length are no candidates; where fewer than ``k`` are left, all
    are returned. Equal scores are ranked by the smaller id. Scores are exact
    while they fit 64 bits.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in by_length(batch):
                small = np.int16 if np.abs(x).max() < 2**15 else np.int64
                yield pa.RecordBatch.from_pydict({
                    "dims": pa.array([x.shape[1]], pa.int32()), "width": pa.array([np.dtype(small).itemsize], pa.int32()),
                    "query_ids": [batch.column("id").to_numpy()[places].tobytes()], "entries": [x.astype(small).tobytes()]})

    bundles = _dealt(queries, BLOCK_QUERIES).mapInArrow(bundle, "dims int, width int, query_ids binary, entries binary")
    blocks = index.select("dims", "block")
    meetings = bundles.join(F.broadcast(blocks), "dims")  # a bundle goes to every block, which is a row of two numbers here

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = np.frombuffer(part["ids"], dtype=np.int64)
                block = Block(ids, np.frombuffer(part["low"], dtype=np.int64),
                              np.frombuffer(part["slices"], dtype=np.uint64).reshape(part["dims"], part["digits"], -1))
                entries = np.frombuffer(part["entries"], dtype=f"<i{part['width']}").reshape(-1, part["dims"]).astype(np.int64)
                query_ids = np.frombuffer(part["query_ids"], dtype=np.int64)
                found = [block.top(q, k, ids != query) for query, q in zip(query_ids.tolist(), entries, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query_ids, [len(places) for places, _ in found]),
                    "vec_id": ids[np.concatenate([places for places, _ in found])],
                    "score": np.concatenate([scores for _, scores in found])})

    near = meetings.join(index.drop("dims"), "block").mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


class Block:
    """Slices of the vectors under ``ids``, which ascend."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: np.ndarray):
        self.size, self.low, self.digits = len(ids), low, slices.shape[1]
        flat = slices.reshape(-1, slices.shape[2])
        self.planes = np.concatenate([flat, ~flat])  # the complements stand for negated entries

    def add(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """The slices of all scores, lowest digit first, and the constant that they leave out."""
        size = np.abs(query)
        dim, shift = np.nonzero(size[:, None] >> np.arange(max(1, int(size.max()).bit_length())) & 1)
        first = dim * self.digits + (query[dim] < 0) * (len(self.planes) // 2)
        digit = np.arange(self.digits)
        plane, weight = (first[:, None] + digit).ravel(), (shift[:, None] + digit).ravel()
        sums, carried, at = [], [], 0
        while at <= weight.max(initial=-1) or carried:
            held = np.concatenate([self.planes[plane[weight == at]], *carried])
            carried = []
            while len(held) > 1:  # add three bitmaps at a time: their sum stays, their carry goes to the next digit
                third = max(1, len(held) // 3)
                a, b, c = held[:third], held[third:2 * third], held[2 * third:3 * third]
                odd = a ^ b
                carried.append(a & b | odd & c if len(c) else a & b)
                held = np.concatenate([odd ^ c if len(c) else odd, held[3 * third:]])
            sums.append(held[0] if len(held) else np.zeros(self.planes.shape[1], np.uint64))
            at += 1
        constant = int(query @ self.low) - int(size[query < 0].sum()) * (2 ** self.digits - 1)
        return np.array(sums, dtype=np.uint64).reshape(-1, self.planes.shape[1]), constant

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best rows that are allowed, in no order."""
        sums, constant = self.add(query)
        open_rows = np.zeros(self.planes.shape[1] * 64, dtype=np.uint8)
        open_rows[:self.size] = allowed
        rest = np.packbits(open_rows, bitorder="little").view(np.uint64)
        taken, wanted = np.zeros_like(rest), k
        for bitmap in sums[::-1]:
            ones = rest & bitmap
            count = int(np.bitwise_count(ones).sum())
            if count >= wanted:
                rest = ones
            else:
                taken |= ones
                rest &= ~bitmap
                wanted -= count
        ties = _places(rest)[:wanted]  # all have one score, and places ascend with the id
        places = np.concatenate([_places(taken), ties])
        digits = sums[:, places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)
        scores = (digits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(axis=0) + constant
        return places, scores


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
