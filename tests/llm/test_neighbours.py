"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from plantwatch.llm import neighbours


def brute(rows, queries, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for query, vector in queries:
        scores = vectors @ np.array(vector)
        found[query] = sorted((-s, i) for s, i in zip(scores, ids.tolist()) if i != query)[:k]
    return found


def test_recall_and_exact_scores(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.1" / "embeddings.parquet"))
    vectors = neighbours.usable_vectors(table)
    queries = vectors.where("id % 20 = 0")
    found = neighbours.search(neighbours.build(vectors), queries, 20).toPandas()
    expected = brute([tuple(r) for r in vectors.collect()], [tuple(r) for r in queries.collect()], 20)
    right = 0
    for query, rows in found.groupby("query_id"):
        assert sorted(rows["rank"]) == list(range(1, 21))
        right += len({i for _, i in expected[query]} & set(rows["vec_id"]))
    assert right >= 0.95 * 20 * len(expected)


def test_odd_rows(spark):
    good = [(i, [1.0, float(i % 3)]) for i in range(40)]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [None, 1.0]), (53, [float("nan"), 1.0]), (54, [float("inf"), 1.0]), (55, [1.0]), (56, [2.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    vectors = neighbours.usable_vectors(table)
    assert {r["id"] for r in vectors.collect()} == {*range(40), 55, 56}
    found = neighbours.search_table(vectors, vectors.where("id in (0, 20, 55)"), 20).collect()
    assert [tuple(r) for r in found if r["query_id"] == 55] == [(55, 1, 56, 2.0)]
    expected = brute(good, [good[0], good[20]], 20)
    for query in (0, 20):
        rows = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert rows == [(n, i, -s) for n, (s, i) in enumerate(expected[query], start=1)]
    few = vectors.where("id < 3")
    assert neighbours.search_table(vectors.where("id < 0"), few, 20).count() == 0
    assert neighbours.search(neighbours.build(few), few, 20).count() == 6
    none = vectors.where("id < 0")
    assert neighbours.search(neighbours.build(none), few, 20).count() == 0
    assert neighbours.usable_vectors(table.limit(0)).count() == 0


def test_cells_hold_about_a_block_at_every_size():
    for size in (10_000, 65_536, 65_537, 200_000, 10_000_000, 3_000_000_000):
        levels, width = neighbours._grid(size)
        assert width <= neighbours.LANDMARKS
        assert neighbours.BLOCK / 2 <= size / width ** levels <= neighbours.BLOCK


def test_many_shards_are_searched_without_joins(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 300)
    monkeypatch.setattr(neighbours, "LOT", 40)
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + 0.3 * random.normal(size=16)).tolist()) for i in range(2000)]
    rows += [(2000 + i, rows[7][1]) for i in range(30)]  # more copies than a node names
    vectors = spark.createDataFrame(rows, "id long, vec array<double>")
    index = neighbours.build(vectors)
    assert index.shards == 7
    result = neighbours.search(index, vectors.where("id % 20 = 7"), 20)
    assert "Join" not in result._jdf.queryExecution().toString()
    expected = brute(rows, [r for r in rows if r[0] % 20 == 7], 20)
    found = result.toPandas()
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(expected, 20)
    right = sum(i in {j for _, j in expected[q]} for q, i in zip(found["query_id"], found["vec_id"], strict=True))
    assert right >= 0.95 * 20 * len(expected)
    copies = found[found["query_id"] == 7].sort_values("rank")
    assert list(copies["vec_id"]) == list(range(2000, 2020))
