"""Join documents whose sets of word shingles are nearly equal, exactly and without comparing all pairs.

1. Sets are banded by size: two similar sets lie in one band or in neighbours.
   Each band splits the space of shingles into more parts than two similar
   sets can have differences, so they agree on a whole part. Larger sets need
   fewer and larger parts, drawn several times: sets that merely share a passage
   rarely agree on one, and similar sets miss each other with a chance below
   MISS. Sets that agree on no part are done, and most documents drop out here.
2. Sets tied through equal parts form groups. A large group is first compared
   with its most typical member alone, which settles groups of close copies. What
   stays large is tied anew through the rarest shingles of its sets, so that
   common passages don't hold it together.
3. What is left is compared in tiles of a bounded number of sets: bit counts of
   hashed bitmaps bound each overlap from above, and only pairs that could
   reach the threshold have their sorted shingles intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.graph import connected_components, sift, stored
from plantwatch.llm.textvec import NON_SPACE, chunks, distinct, mix, ngrams, words

SHINGLE_WORDS = 4
PERCENT = 85      # least intersection per union of linked sets
MISS = 1e-10      # greatest chance that two linked sets of many shingles agree on no part
TILE_SETS = 1024  # sets of a group that one tile takes from either side, or fewer ...
TILE_SHINGLES = 1 << 20  # ... where they hold more shingles than this
REMAINDERS = 1 << 22     # by which the shingles of large groups are told apart when they are ordered by rarity


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles of n words as sorted hashes; a shorter text's words are one shingle."""
    hashes, at = words(texts, NON_SPACE)
    sizes = np.diff(at)
    grams, places = ngrams(hashes, at, n)
    sets = [distinct(grams[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]
    for short in range(1, n):
        rows = np.flatnonzero(sizes == short)
        if len(rows):
            whole, places = ngrams(hashes, at, short)
            for row in rows:
                sets[row] = mix(whole[places[row]:places[row] + 1] + np.uint64(short))
    return sets


def signature(values: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` shingles up to the next band's; ``differences`` is the most that two linked sets have."""

    low: int
    differences: int
    borders: np.ndarray  # where each part of the space of shingles begins
    draws: int = 0       # how often shingles are dealt into ``parts`` at random instead
    parts: int = 0


def _chance_of_empty(parts: int, empty: int, size: int) -> float:
    """A bound on the chance that so many of the parts hold nothing of a set of ``size``."""
    if empty == parts:
        return 0.0
    ways = lgamma(parts + 1) - lgamma(empty + 1) - lgamma(parts - empty + 1)
    return exp(min(ways + size * log(1 - empty / parts), 0.0))


def _random_parts(differences: int) -> tuple[int, int]:
    """The most draws, and the parts of each, that keep the chance of a miss and give little more keys than borders do."""
    best = 0, 0
    for draws in range(1, 5):
        parts = 2
        while draws * parts * (1 - 1 / parts) ** differences < -log(MISS):  # parts without a difference to expect
            parts += 1
        if draws * parts <= 1.5 * differences:
            best = draws, parts
    return best


@cache
def bands(percent: int, largest: int) -> tuple[Band, ...]:
    """Bands for sets of up to ``largest`` shingles, and one more."""
    found, low = [], 1
    while not found or found[-1].low <= largest:
        after = max(low + 1, -(-low * 100 // percent))
        differences = (100 - percent) * (after - 1) // percent
        parts = differences + 1
        while _chance_of_empty(parts, parts - differences, low) > 0.001:  # empty parts prove nothing, so have spare ones
            parts += 1
        borders = np.array([(k << 64) // parts for k in range(1, parts)], dtype=np.uint64)
        found.append(Band(low, differences, borders, *_random_parts(differences)))
        low = after
    return tuple(found)


def band_of(size: int, percent: int) -> int:
    return int(np.searchsorted([b.low for b in bands(percent, 1 << max(size, 1).bit_length())], size, side="right")) - 1


def _drawn_keys(values: np.ndarray, band: Band, level: int) -> np.ndarray:
    """A key for each part of each draw that holds shingles, made from all of them."""
    keys = []
    for draw in range(band.draws):
        dealt = mix(values + np.uint64((level << 8) + draw + 1))
        part = ((dealt >> np.uint64(32)) * np.uint64(band.parts) >> np.uint64(32)).astype(np.intp)
        sums = np.zeros(band.parts, dtype=np.uint64)
        np.add.at(sums, part, mix(dealt))
        filled = np.flatnonzero(np.bincount(part, minlength=band.parts))
        keys.append(mix(sums[filled] + mix(filled.astype(np.uint64) + np.uint64((level << 40) + (draw << 32)))))
    return np.concatenate(keys)


def part_keys(values: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two linked sets share at least one: its own band's parts and those of the band below."""
    levels = bands(percent, 1 << max(len(values), 1).bit_length())
    own = band_of(len(values), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    keys = []
    for level in {own, max(own - 1, 0)}:
        band = levels[level]
        if band.draws:
            keys.append(_drawn_keys(values, band, level))
            continue
        ends = np.concatenate([[0], np.searchsorted(values, band.borders), [len(values)]])
        filled = ends[1:] > ends[:-1]
        if (~filled).sum() >= len(filled) - band.differences:  # all equal parts might be empty ones
            filled[:] = True
        number = np.flatnonzero(filled).astype(np.uint64)
        keys.append(mix(sums[ends[1:][filled]] - sums[ends[:-1][filled]]
                        + mix(number + np.uint64(level << 32))))
    return np.concatenate(keys)


def _describe(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part.column("text"), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([signature(s) if len(s) else None for s in sets], pa.int64())], names=["doc_id", "n_shingles", "sig"])

    return run


def _keyed(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a partition need no keys of their own
        for batch in batches:
            for part in chunks(batch):
                keys, sigs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for values in shingle_sets(part.column("text"), n):
                    if len(values) and (sig := signature(values)) not in seen:
                        seen.add(sig)
                        keys.append(part_keys(values, percent))
                        sigs.append(np.full(len(keys[-1]), sig))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sigs))],
                                                 names=["key", "sig"])

    return run


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of key and signature, tie each set that shares a key to the first one, itself included."""
    key, sig = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        # The last key's first row is carried over, as its run may go on.
        key = np.concatenate([key, batch.column("key").to_numpy()])
        sig = np.concatenate([sig, batch.column("sig").to_numpy()])
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
        tied = np.flatnonzero((sig != sig[first]) & np.concatenate([[True], (sig[1:] != sig[:-1]) | fresh[1:]]))
        firsts = distinct(first[tied])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([sig[tied], sig[firsts]])),
                                          pa.array(np.concatenate([sig[first[tied]], sig[firsts]]))], names=["a", "b"])
        key, sig = key[first[-1:]], sig[first[-1:]]


def _sets(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part.column("text"), n)
                # A repeated doc_id also brings in other texts than the one that is meant.
                meant = [len(s) > 0 and signature(s) == sig for s, sig in zip(sets, part.column("sig").to_pylist(), strict=True)]
                part, sets = part.filter(pa.array(meant)), [s for s, m in zip(sets, meant, strict=True) if m]
                if not sets:
                    continue
                flat = np.concatenate(sets).view(np.int64)
                ends = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("sig"), part.column("cluster"), part.column("shared"),
                     pa.array([band_of(len(s), percent) for s in sets], pa.int32()), pa.ListArray.from_arrays(ends, flat)],
                    names=["sig", "cluster", "shared", "band", "shingles"])

    return run


def _linked(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * 100 >= (a + b - common) * percent


def _settle_typical(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare each large group with the member that shares most parts; return its links and the sets left over.

    A set further than another from the typical member by more than the
    threshold allows can't be linked with it (Jaccard distance is a metric).
    So members close to the typical one need no more comparisons, unless some
    set outside its links is near enough.
    """
    typical = (members.groupBy("cluster").agg(F.count("*").alias("size"), F.max_by("sig", F.struct("shared", "sig")).alias("hub"))
               .where(F.col("size") > TILE_SETS))
    hubs = members.join(typical, "cluster").where("sig = hub").select("cluster", "hub", F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    a, b = F.size("shingles"), F.size("hub_shingles")
    compared = stored(members.join(hubs, "cluster", "left").select(
        *members.columns, "hub", (1 - common / (a + b - common)).alias("far"),
        _linked(common, a, b, percent).alias("near")), "typical")
    nearest = compared.where("not near").groupBy("cluster").agg(F.min("far").alias("outside"))
    reach = (100 - percent) / 100 + 1e-9
    rest = (compared.join(nearest, "cluster", "left")
            .where(F.col("hub").isNull() | ~F.col("near") | (F.col("far") + reach >= F.col("outside")))
            .where("hub is null or sig != hub").select(*members.columns, F.coalesce("near", F.lit(False)).alias("settled")))
    links = compared.where("near").select(F.col("sig").alias("a"), F.col("hub").alias("b"))
    return links, rest


def _common_levels(members: DataFrame) -> np.ndarray:
    """For each remainder of a shingle, how common the commonest of its shingles is: 0 if only single sets hold them.

    Holders are given in powers of two, so the table has one size for any input.
    """
    holders = members.select(F.explode("shingles").alias("key")).groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    found = (holders.groupBy(F.col("key").bitwiseAND(REMAINDERS - 1).cast("int").alias("remainder"))
             .agg(F.floor(F.log2(F.max("holders"))).cast("byte").alias("level")).toArrow())
    levels = np.zeros(REMAINDERS, dtype=np.int8)
    levels[found.column("remainder").to_numpy()] = found.column("level").to_numpy()
    return levels


def _first_shingles(members: DataFrame, percent: int) -> DataFrame:
    """``key, sig``: of each set, the shingles that come first in order of rarity, save those known to be in no other set."""
    levels = members.sparkSession.sparkContext.broadcast(_common_levels(members))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [np.zeros(0, np.int64)], []
            for held in batch.column("shingles"):
                values = held.values.to_numpy()
                level = levels.value[values & (REMAINDERS - 1)]
                first = np.lexsort((values, level))[:len(values) * (100 - percent) // 100 + 1]
                keys.append(values[first[level[first] > 0]])
                counts.append(len(keys[-1]))
            sigs = np.repeat(batch.column("sig").to_numpy(), np.array(counts, np.intp))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(sigs)], names=["key", "sig"])

    return members.select("sig", "shingles").mapInArrow(run, "key long, sig long")


def _untie_common(members: DataFrame, percent: int) -> DataFrame:
    """Split large groups into those that rare shingles tie; sets without such a tie are linked with nothing.

    Two linked sets differ in so few shingles that, with the shingles of all
    sets in one order, the first ones of both share one. In order of rarity,
    sets that only have a common passage between them rarely do. Any one order
    is right, so rarity may be rough: only first shingles have to be moved.
    """
    large = members.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > TILE_SETS).select("cluster")
    tied = stored(members.join(large, "cluster", "left_semi"), "large")
    ties = (_first_shingles(tied, percent).repartition("key")
            .sortWithinPartitions("key", "sig").mapInArrow(_ties, "a long, b long").distinct())
    groups = connected_components(ties).toDF("sig", "group")
    split = tied.join(groups, "sig").withColumn("cluster", F.col("group"))
    return members.join(large, "cluster", "left_anti").unionByName(split.select(members.columns))


def _compare_tile(percent: int):
    """Links that connect a tile's sets: between its two halves, or within it where there is one."""
    def compare(rows: pa.Table) -> pa.Table:
        lists = rows.column("shingles").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        order = np.argsort(sizes, kind="stable")
        sizes, sig, half = sizes[order], rows.column("sig").to_numpy()[order], rows.column("half").to_numpy()[order]
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        flat = lists.flatten().to_numpy().view(np.uint64)
        sets = [flat[ends[i]:ends[i + 1]] for i in order]
        bits = max(6, int(4 * sizes[-1] - 1).bit_length())
        maps = np.zeros((len(sets), 1 << (bits - 6)), dtype=np.uint64)
        for i, values in enumerate(sets):
            place = values >> np.uint64(64 - bits)
            np.bitwise_or.at(maps[i], place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        upper = rows.column("upper").to_numpy()[order]
        label, links = np.arange(len(sets)), []
        settled = np.flatnonzero(rows.column("settled").to_numpy()[order])
        label[settled] = settled[:1]  # one group already
        split = half.min() != half.max()
        for i in range(len(sets) - 1):
            last = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
            others = np.arange(i + 1, last)
            others = others[(label[others] != label[i]) & ((half[others] != half[i]) | (not split))
                            & ~(upper[others] & upper[i])]
            if not len(others):
                continue
            both = np.minimum(sizes[i] - np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64),
                              sizes[others] - np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64))
            for j in others[both * 100 >= (sizes[i] + sizes[others] - both) * percent]:
                if label[j] == label[i]:
                    continue
                at = np.minimum(np.searchsorted(sets[j], sets[i]), sizes[j] - 1)
                common = int((sets[j][at] == sets[i]).sum())
                if common * 100 >= (sizes[i] + sizes[j] - common) * percent:
                    links.append((sig[i], sig[j]))
                    label[label == label[j]] = label[i]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def _tile_links(members: DataFrame, percent: int) -> DataFrame:
    """Compare every pair of each group's sets that one band or two neighbours hold.

    A tile holds at most about twice TILE_SETS sets and TILE_SHINGLES shingles,
    those of the band above included. Settled sets are linked with their group's
    typical member already, so they are compared with the others only.
    """
    banded = members.withColumn("level", F.explode(F.array("band", F.col("band") - 1)))

    def blocks(some: Column) -> Column:
        shingles = F.sum(F.when(some, F.size("shingles")).otherwise(0))
        return F.greatest(F.ceil(F.count_if(some) / TILE_SETS), F.ceil(shingles / TILE_SHINGLES)).cast("int")

    sizes = (banded.groupBy("cluster", "level")
             .agg(blocks(~F.col("settled")).alias("loose"), blocks(F.col("settled")).alias("rest"),
                  F.min("band").alias("least"), F.count("*").alias("n"))
             .where("n > 1 and loose > 0 and least = level").drop("n", "least"))
    spot = F.xxhash64("sig")
    half = F.when(F.col("settled"), F.col("loose") + F.pmod(spot, F.col("rest"))).otherwise(F.pmod(spot, F.col("loose")))
    partners = F.when(F.col("settled"), F.col("loose")).otherwise(F.col("loose") + F.col("rest"))
    tiles = (banded.join(sizes, ["cluster", "level"]).withColumn("half", half.cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), partners - 1)))
             .select("cluster", "level", F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high"),
                     "half", (F.col("band") > F.col("level")).alias("upper"), "settled", "sig", "shingles"))
    # Without this, all tiles of a group would stay in the task that its join put them in.
    spread = tiles.repartition("cluster", "level", "low", "high")
    return spread.groupBy("cluster", "level", "low", "high").applyInArrow(_compare_tile(percent), "a long, b long")


def join_similar(documents: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document.

    Two documents are linked when their intersection holds at least ``percent``
    per cent of their union; the component is the smallest ``doc_id`` that
    links lead to. Documents without words are linked with nothing. A repeated
    ``doc_id`` counts as one more document of that id; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = stored(documents.mapInArrow(_describe(shingle_words), f"doc_id {kind}, n_shingles long, sig long"), "sets")
    first = sets.where("sig is not null").groupBy("sig").agg(F.min("doc_id").alias("doc_id"))

    keyed = documents.select("text").mapInArrow(_keyed(shingle_words, percent), "key long, sig long")
    ties = stored(keyed.repartition("key").sortWithinPartitions("key", "sig").mapInArrow(_ties, "a long, b long")
                  .groupBy("a", "b").agg(F.count("*").alias("shared")), "ties")
    clusters = connected_components(ties).withColumnsRenamed({"node": "sig", "root": "cluster"})
    shared = ties.groupBy(F.col("a").alias("sig")).agg(F.sum("shared").alias("shared"))
    involved = stored(clusters.join(shared, "sig").join(first, "sig"), "involved")
    members = stored(sift(documents, involved, "doc_id", inside=True).join(involved, "doc_id").select("text", "sig", "cluster", "shared").mapInArrow(
        _sets(shingle_words, percent), "sig long, cluster long, shared long, band int, shingles array<long>"), "members")

    typical, members = _settle_typical(members, percent)
    edges = stored(typical.union(_tile_links(_untie_common(members, percent), percent)), "links")
    roots = connected_components(edges).withColumnRenamed("node", "sig")
    named = first.join(roots, "sig", "left").withColumn("root", F.coalesce("root", "sig"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (sets.join(named.join(smallest, "root").select("sig", "component_id"), "sig", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
