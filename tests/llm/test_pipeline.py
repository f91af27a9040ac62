"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    rng = np.random.default_rng(0)
    good = [" ".join(f"word{x}" for x in rng.integers(0, 900, 60)) for _ in range(30)]
    bad = ["### $$$ " * 30 + str(k) for k in range(10)]
    passage = " ".join(good[3].split()[10:25])
    texts = [*good, *bad, good[0], good[1] + " more", "password = hunter2hunter2 " + good[2][:150], None]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    for name, table in (
            ("documents", spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")),
            ("labels", spark.createDataFrame([(i, int(i < 30)) for i in range(40)], "doc_id long, quality int")),
            ("benchmark", spark.createDataFrame([(1, passage)], "item_id long, text string"))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    assert not kept[0] & set(range(30, 40)) and set(range(30)) <= kept[0]
    assert kept[0] - kept[1] == {40, 41}
    assert kept[1] - kept[2] == {3}
    assert kept[3] == kept[2]
    text = docs.where("doc_id = 42").first()
    assert text["text"].startswith("[assign] word") and text["n_chars"] == len(text["text"])
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == kept[3]


def test_repeated_rows_and_ids(spark):
    one, two, three = (" ".join(f"{name}{x}" for x in range(40)) for name in "abc")
    rows = [(1, one), (2, two), (2, two), (3, one), (3, three), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(kept.collect(), key=lambda r: r["doc_id"]) == [(1, one), (2, two), (3, three), (4, None)]
