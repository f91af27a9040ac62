"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from plantwatch.llm import similarity_join
from plantwatch.llm.graph import connected_components


def brute_components(texts, percent=85):
    sets = []
    for text in texts:
        said = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(said[k:k + 4]) for k in range(max(len(said) - 3, 1))} if said else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and root[i] != root[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def edited_copies(rng, groups, copies, length, edits):
    """Made-up texts and copies of them with some words changed."""
    texts = []
    for _ in range(groups):
        base = rng.integers(0, 300, length)
        for _ in range(copies):
            said = base.copy()
            said[rng.integers(0, length, rng.integers(0, edits + 1))] = rng.integers(0, 300)
            texts.append(" ".join(f"w{x}" for x in said))
    return texts


@pytest.mark.parametrize("tile", [128, 8])
def test_components_match_brute_force(documents, monkeypatch, tile):
    monkeypatch.setattr(similarity_join, "TILE_SETS", tile)
    rng = np.random.default_rng(2)
    texts = [t for length in (5, 9, 24, 60, 150) for t in edited_copies(rng, 4, 12, length, 1 + length // 20)]
    texts += [None, "", " \n", "one", "ONE", "one two three", "One two  three", "a " * 500, "a " * 700, *["same words in here"] * 40]
    found = similarity_join.join_similar(documents(texts))
    assert sorted(map(tuple, found.collect())) == brute_components(texts)


def test_no_documents(documents):
    assert similarity_join.join_similar(documents([])).count() == 0
    assert similarity_join.join_similar(documents([None, ""])).count() == 2


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 200, 1000, 6000]:
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        most = 15 * len(a) // 85
        for dropped in {0, most // 2, most}:
            b = np.union1d(rng.permutation(a)[dropped:], rng.integers(0, 2**64, 0, dtype=np.uint64))
            grown = np.union1d(a, rng.integers(0, 2**64, most - dropped, dtype=np.uint64))
            for other in (b, grown):
                common = len(np.intersect1d(a, other))
                if len(other) and 100 * common >= 85 * (len(a) + len(other) - common):
                    assert set(similarity_join.part_keys(a).tolist()) & set(similarity_join.part_keys(other).tolist())


def test_shingles_of_short_texts():
    sizes = [len(s) for s in similarity_join.shingle_sets(pa.array([None, "", "a", "a b c", "a b c d", "a b c d e", "a a a a a a"]))]
    assert sizes == [0, 0, 1, 1, 1, 2, 1]


def test_connected_components(spark):
    rng = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(k, k + 1) for k in range(1000, 1060)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    root = {n: n for p in pairs if None not in p for n in p}
    for a, b in (p for p in pairs if None not in p):
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    assert found == root


def test_repeated_ids_keep_their_texts_apart(spark):
    one, two = (" ".join(f"{word}{k}" for k in range(40)) for word in ("a", "b"))
    rows = [(5, one), (5, two), (1, one + " end"), (2, two + " end")]
    found = similarity_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 38, 1), (2, 38, 2), (5, 37, 1), (5, 37, 2)]


def test_sets_that_share_a_passage_rarely_share_a_key():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 2**64, 60, dtype=np.uint64)
    seen, ties = set(), 0
    for _ in range(300):
        keys = set(similarity_join.part_keys(np.unique(np.concatenate([passage, rng.integers(0, 2**64, 900, dtype=np.uint64)])), 80).tolist())
        ties += not seen.isdisjoint(keys)
        seen |= keys
    assert ties < 10


def test_a_common_passage_does_not_hold_a_large_group_together(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_SETS", 16)
    passage = list(range(8))
    sets = [passage + [100 * k + n for n in range(1, 15)] for k in range(1, 41)]
    sets.append(sets[0][:-1] + [9000])  # nearly equal to the first
    rows = [(k, 7, 1, 3, values, False) for k, values in enumerate(sets)]
    members = spark.createDataFrame(rows, "sig long, cluster long, shared long, band int, shingles array<long>, settled boolean")
    left = similarity_join._untie_common(members, 85).select("sig", "cluster").collect()
    assert sorted(map(tuple, left)) == [(0, 0), (40, 0)]


def test_large_groups_move_only_the_first_shingles_of_each_set(spark):
    passages = [list(range(start, start + 40)) for start in (0, 1000)]
    sets = [passages[k % 2] + [10_000 + k // 2 * 4 + n for n in range(4)] for k in range(60)]  # two sets share the last four
    rows = [(k, values) for k, values in enumerate(sets)]
    members = spark.createDataFrame(rows, "sig long, shingles array<long>").repartition(4)
    found = similarity_join._first_shingles(members, 85).collect()
    for k, values in enumerate(sets):  # 15 per cent of 44 and one more: the rare ones, then some of the passage
        assert sorted(r["key"] for r in found if r["sig"] == k) == sorted(values[-4:] + values[:3])
