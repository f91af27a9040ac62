"""Exact search and whitening on bit slices, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from plantwatch.llm import bitslices, queries, topk, whitening

#: Rows that take no part, one more length, and repeated vectors.
ODD = [(900, None), (901, [None, 1.0]), (902, [float("nan"), 1.0]), (903, [float("inf"), 1.0]), (904, []), (None, [1.0, 1.0]),
       (905, [0.5, 0.25, -0.125]), (906, [0.5, -0.25, 0.75]), (907, [0.0, 0.0]), (908, [0.0, 0.0])]


@pytest.fixture(scope="module")
def vectors():
    made = np.random.default_rng(5).normal(0, 0.3, (300, 2)).round(1)  # coarse values, so that many scores tie
    return [(i, v) for i, v in enumerate(made.tolist())]


def written(spark, folder, rows):
    table = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id long, embedding array<double>, rank string")
    table.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def usable(rows):
    return [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows
            if i is not None and v and all(c is not None and np.isfinite(c) for c in v)]


def test_largest_products_with_ties(spark, tmp_path, vectors):
    rows = usable(vectors + ODD)
    expected = []
    for query, q in rows:
        if query % 50 == 0:
            scores = sorted((-int(q @ x), i) for i, x in rows if i != query and len(x) == len(q))[:5]
            expected += [(query, n, i, -s) for n, (s, i) in enumerate(scores, start=1)]
    found = queries.search_exactly(spark, written(spark, tmp_path, vectors + ODD))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_over_several_blocks_and_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 64)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    made = np.random.default_rng(6).integers(-500, 500, (400, 9))
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(made.tolist())], "id long, x array<long>")
    scores = made @ made.T
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.search(topk.build(rows), rows.where("id < 30"), 12).collect()}
    for query in range(30):
        best = sorted((-int(s), i) for i, s in enumerate(scores[query]) if i != query)[:12]
        assert [found[query, n] for n in range(1, 13)] == [(i, -s) for s, i in best]
    few = rows.where("id < 3")
    assert topk.search(topk.build(few), few, 5).count() == 6
    assert topk.search(topk.build(few.limit(0)), few, 5).count() == 0
    assert topk.search(topk.build(few), few.limit(0), 5).count() == 0


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(7)
    made = rng.normal(0, 0.2, (500, 6)) @ rng.normal(0, 0.5, (6, 6))
    rows = [(i, v) for i, v in enumerate(made.tolist())]
    copies = [(i + 1000, rows[0][1]) for i in range(200)]
    odd = [r for r in ODD if r[1] is None or len(r[1]) < 2 or not all(c is not None and np.isfinite(c) for c in r[1])]
    found = queries.whiten_embeddings(spark, written(spark, tmp_path, rows + copies + odd)).toPandas()
    x = {i: v for i, v in usable(rows + copies)}
    fitted = np.unique(np.array(list(x.values())), axis=0)
    covariance = np.cov(fitted.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(x)
    assert (found["n"] == len(fitted)).all()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        value, axis = values[-component], axes[:, -component]
        expected = np.array([(x[i] - fitted.mean(axis=0)) @ axis / np.sqrt(value) for i in part["vec_id"]])
        same_way = np.sign(expected @ part["whitened"])
        assert np.allclose(part["whitened"], same_way * expected, atol=1e-9)
        assert np.allclose(part["explained"], value / np.trace(covariance))
        deviations = [int(((len(fitted) * x[i] - fitted.sum(axis=0)) ** 2).sum()) for i in part["vec_id"]]
        assert part["deviation"].tolist() == deviations


def test_whitening_of_little(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [1.0, 2.0, 3.0]), (4, [1.0, 2.0, 4.0])], "vec_id long, embedding array<double>")
    rows = bitslices.quantised(table)
    found = {r["id"]: r for r in whitening.whiten(rows, whitening.fit(rows)).collect()}
    assert len(found) == 4
    assert list(found[1]["whitened"]) == []  # equal vectors vary along no component
    assert [abs(w) for w in found[3]["whitened"]] == pytest.approx([1.0])
    assert whitening.fit(rows.limit(0)) == {}
    assert whitening.whiten(rows, {}).count() == 0


def test_sums_of_products_are_exact():
    x = np.random.default_rng(8).integers(-(2**20), 2**20, (130, 5))
    low, slices = bitslices.bit_slices(x)
    assert (whitening.shared_ones(slices) == (x - low).T @ (x - low)).all()
    with pytest.raises(ValueError):
        bitslices.bit_slices(np.array([[0], [2**30]]))
