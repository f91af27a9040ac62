"""Approximate nearest neighbours by inner product: neighbour graphs built by NN-descent, and greedy search on them.

Vectors are dealt at random into shards of a bounded size, each with a graph of
its own, so neighbours are looked up within a task and nothing is joined for it.
A round deals a shard into blocks of near vectors and compares each block with
the neighbours of its members' neighbours, of which every member keeps the best,
until few members find better ones.
A query searches the graph of every shard: from the best of a sample of its
nodes it goes on to the neighbours of each node that is among the best so far,
until none is new. The best of all shards are its answer. The members of a block
share what they come by, while building as well as while searching.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.graph import stored

SHARD = 8192       # nodes that a shard aims at
DEGREE = 24        # neighbours that a node keeps
FOLLOWED = 6       # nearest neighbours that a round follows, at either step
FEW = 0.05         # share of new neighbours in a round that ends NN-descent
BEAM = 48          # best nodes that a query keeps in each shard
SAMPLE = 8         # a query starts from one node in so many
LANDMARKS = 128    # most vectors that cut a shard into cells, per level
BLOCK = 512        # members a block aims at
LOT = 1 << 16      # queries that a task aims at


@dataclass(frozen=True)
class Index:
    """Nodes are distinct vectors with their smallest ids.

    ``near`` holds the places of a node's neighbours among its shard's nodes, in order of ``place``.
    """

    nodes: DataFrame
    shards: int


def _usable(vector: Column) -> Column:
    number = F.filter(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(number) == F.size(vector)) & F.exists(vector, lambda x: x != 0)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``id, vec`` of the rows of ``(vec_id, embedding)`` that take part.

    Left out are null and zero vectors and those with a null or non-finite component.
    """
    return (table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vec"))
            .where(_usable(F.col("vec")) & F.col("id").isNotNull()))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _grid(size: int) -> tuple[int, int]:
    """Levels of landmarks, and landmarks in each, that make about one cell for every BLOCK of ``size`` rows."""
    cells, levels = max(1, ceil(size / BLOCK)), 1
    while LANDMARKS ** levels < cells:
        levels += 1
    width = 1
    while width ** levels < cells:
        width += 1
    return levels, width


def _blocks(rows: np.ndarray, nodes: np.ndarray, turn: int = 0) -> list[np.ndarray]:
    """Places of near rows, in even blocks; each turn takes other nodes as landmarks."""
    levels, width = _grid(len(rows))
    cell = np.zeros(len(rows), dtype=np.int64)
    for level in range(levels):
        landmarks = np.arange(width) + (turn * levels + level) * width
        cell = cell * width + (rows @ nodes[landmarks % len(nodes)].T).argmax(axis=1)
    return np.array_split(np.argsort(cell, kind="stable"), ceil(len(rows) / BLOCK))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest scores of each row, largest first."""
    best = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, axis=1), axis=1), axis=1)


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """The places of each vector's nearest others that NN-descent finds, nearest first. All lengths are equal."""
    size = len(vectors)
    degree = min(DEGREE, size - 1)
    near, worst = np.zeros((size, 0), dtype=np.int32), np.full(size, -np.inf, dtype=np.float32)
    margin = 1e-6 * float(vectors[0] @ vectors[0])  # the same product can differ by rounding from one block to the next
    turn, fresh = 0, size * degree
    while fresh > FEW * size * degree:
        found, fresh = np.empty((size, degree), dtype=np.int32), 0
        for block in _blocks(vectors, vectors, turn):
            held = near[block]
            others = np.unique(np.concatenate([block, held.ravel(), near[held[:, :FOLLOWED], :FOLLOWED].ravel()]))
            scores = vectors[block] @ vectors[others].T
            scores[block[:, None] == others] = -np.inf
            best = _best(scores, degree)
            found[block], scores = others[best], np.take_along_axis(scores, best, axis=1)
            known = (found[block][:, :, None] == held[:, None, :]).any(axis=2)
            fresh += int((~known & (scores > worst[block, None] + margin)).sum())
            worst[block] = scores.min(axis=1, initial=np.inf)
        near, turn = found, turn + 1
    return near


def _connect(rows: pa.Table) -> pa.Table:
    """A shard's nodes with their places and neighbours."""
    rows = rows.sort_by("id")
    near = neighbour_graph(_matrix(rows.column("vec")).astype(np.float32))
    lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.ravel())
    return pa.table({"shard": rows.column("shard"), "place": pa.array(np.arange(len(near)), pa.int32()),
                     "ids": rows.column("ids"), "vec": rows.column("vec"), "near": lists})


def build(vectors: DataFrame, copies: int = 21) -> Index:
    """Index every row of ``vectors(id, vec)``, which have one length.

    Equal vectors are one node that names its ``copies`` smallest ids; a search
    for fewer than ``copies`` neighbours needs no more. Inner products are
    turned into distances by one more component that makes all lengths equal.
    """
    norm = F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x)
    longest = vectors.agg(F.max(norm)).first()[0] or 0.0
    rank = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    nodes = (vectors.dropDuplicates(["id", "vec"]).withColumn("rank", rank).where(F.col("rank") <= copies)
             .groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("ids"))
             .select(F.xxhash64("vec").alias("id"), "ids", F.concat("vec", F.array(F.sqrt(F.greatest(F.lit(longest) - norm, F.lit(0.0))))).alias("vec")))
    nodes = stored(nodes, "nodes")
    shards = ceil(nodes.count() / SHARD)
    dealt = nodes.withColumn("shard", F.pmod("id", F.lit(max(1, shards))).cast("int"))
    return Index(stored(dealt.groupBy("shard").applyInArrow(
        _connect, "shard int, place int, ids array<long>, vec array<double>, near array<int>"), "graph"), shards)


def walk(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each of a block of queries, the places of the best nodes that greedy search finds."""
    seen = np.zeros(len(vectors), dtype=bool)
    best, scores = np.zeros((len(queries), 0), dtype=np.int64), np.zeros((len(queries), 0), dtype=np.float32)
    new = np.arange(0, len(vectors), SAMPLE)
    while len(new):
        seen[new] = True
        both = np.hstack([scores, queries @ vectors[new].T])
        kept = _best(both, BEAM)
        entered = np.unique(kept[kept >= best.shape[1]]) - best.shape[1]
        names = np.hstack([best, np.broadcast_to(new, (len(queries), len(new)))])
        best, scores = np.take_along_axis(names, kept, axis=1), np.take_along_axis(both, kept, axis=1)
        around = np.unique(near[new[entered]])
        new = around[~seen[around]]
    return best


def _ranked(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where each row's k largest scores are, largest first, ties in order of ``ids``."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


def _answer(k: int):
    """For each query the k best rows found in a shard, with exact scores, but for the row of the query's own id."""
    def answer(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        keys, own = queries.column("id").to_numpy(), queries.column("query_id").to_numpy()
        found = [(keys[:0], own[:0], own[:0], np.zeros(0))]
        if len(queries) and len(nodes):
            nodes, wanted = nodes.sort_by("place"), _matrix(queries.column("vec"))
            vectors, near, lists = _matrix(nodes.column("vec")), _matrix(nodes.column("near")), nodes.column("ids").combine_chunks()
            ids, copies = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            first, single = np.cumsum(copies) - copies, vectors.astype(np.float32)  # single precision will do to find candidates
            for block in _blocks(wanted, vectors):
                best = walk(single, near, wanted[block].astype(np.float32))
                scores = np.einsum("qnd,qd->qn", vectors[best], wanted[block]).ravel()
                times = copies[best.ravel()]
                copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                rows, vec_ids = np.repeat(np.repeat(block, best.shape[1]), times), ids[np.repeat(first[best.ravel()], times) + copy]
                scores = np.where(vec_ids == own[rows], -np.inf, np.repeat(scores, times))
                kept = _ranked(rows, vec_ids, scores, k)
                kept = kept[scores[kept] > -np.inf]
                found.append((keys[rows[kept]], own[rows[kept]], vec_ids[kept], scores[kept]))
        return pa.table(dict(zip(("id", "query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return answer


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest rows found for each of ``queries(id, vec)``.

    Nearest first, ties to the smaller id, and never the row with the query's
    own id. ``k`` must be below the index's ``copies``. With fewer rows than k
    all of them are returned, with an empty index none. Every query visits
    every shard, where it meets the nodes that the graph leads it to.
    """
    lots = max(1, ceil(queries.count() / LOT))
    asked = queries.dropDuplicates(["id", "vec"]).select(
        F.xxhash64("id", "vec").alias("id"), F.col("id").alias("query_id"), F.concat("vec", F.array(F.lit(0.0))).alias("vec"))
    sent = (asked.withColumn("lot", F.pmod("id", F.lit(lots)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, index.shards) - 1)))))
    nodes = index.nodes.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    found = sent.groupBy("shard", "lot").cogroup(nodes.groupBy("shard", "lot")).applyInArrow(
        _answer(k), "id long, query_id long, vec_id long, score double")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_table(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """As ``search`` over an index of ``vectors(id, vec)``, whatever their lengths.

    Vectors of different lengths have no inner product, so each length, as one
    embedding model gives it, has an index of its own.
    """
    lengths = [r[0] for r in vectors.select(F.size("vec")).distinct().collect()] or [0]
    found = [search(build(vectors.where(F.size("vec") == n)), queries.where(F.size("vec") == n), k) for n in sorted(lengths)]
    return reduce(DataFrame.unionByName, found)
