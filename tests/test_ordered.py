"""Chunked scans equal plain window functions, whatever the chunk width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantwatch.operators import ordered


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    for _ in range(3000):
        seq += rng.randint(1, 5)
        # One hot key holds about half the rows; values and nulls are random.
        key = "hot" if rng.random() < 0.5 else f"k{rng.randint(0, 20)}"
        value = None if rng.random() < 0.05 else rng.randint(-50, 50)
        mark = None if rng.random() < 0.7 else rng.randint(0, 1000)
        rows.append((key, seq, value, mark))
    return spark.createDataFrame(rows, "key string, seq long, value int, mark int")


# None takes the plain per-key window.
WIDTHS = [1, 3, 40, 1000, 10**9, None]


def chunk_of(width):
    return None if width is None else ordered.seq_chunk(F.col("seq"), width)


@pytest.mark.parametrize("width", WIDTHS)
def test_number_rows(series, width):
    got = ordered.number_rows(series, ["key"], ["seq"], chunk_of(width),
                              total="total")
    w = Window.partitionBy("key").orderBy("seq")
    want = series.select("seq", F.row_number().over(w).alias("rn"),
                         F.count(F.lit(1)).over(Window.partitionBy("key")).alias("total"))
    assert sorted(got.select("seq", "rn", "total").collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("include_current", [False, True])
def test_running_totals(series, width, include_current):
    got = ordered.running_totals(
        series, ["key"], ["seq"], chunk_of(width),
        sums={"s": F.col("value")}, counts={"n": F.col("value")}, maxima={"m": F.col("value")},
        include_current=include_current)
    w = (Window.partitionBy("key").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    want = series.select("seq", F.sum("value").over(w).alias("s"),
                         F.count("value").over(w).alias("n"), F.max("value").over(w).alias("m"))
    assert sorted(got.select("seq", "s", "n", "m").collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", WIDTHS)
def test_carry_last(series, width):
    got = ordered.carry_last(series, ["key"], "seq", chunk_of(width),
                             "mark", "prev")
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = series.select("seq", F.last("mark", ignorenulls=True).over(w).alias("prev"))
    assert sorted(got.select("seq", "prev").collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("n", [1, 2, 4])
def test_next_rows(series, width, n):
    item = F.struct("seq", "value")
    got = ordered.next_rows(series, ["key"], ["seq"], chunk_of(width),
                            n, item, out="nxt")
    w = Window.partitionBy("key").orderBy("seq")
    arr = F.array(*[F.lead(item, k).over(w) for k in range(1, n + 1)])
    want = series.select("seq", F.filter(arr, lambda x: x.isNotNull()).alias("nxt"))
    assert got.count() == series.count()
    assert sorted(got.select("seq", "nxt").collect()) == sorted(want.collect())


def test_columns_in_the_same_order_on_both_paths(series):
    chunked = chunk_of(3)
    cases = [
        lambda c: ordered.number_rows(series, ["key"], ["seq"], c, total="total"),
        lambda c: ordered.running_totals(series, ["key"], ["seq"], c, sums={"s": F.col("value")},
                                         counts={"n": F.col("value")}),
        lambda c: ordered.carry_last(series, ["key"], "seq", c, "mark", "prev"),
        lambda c: ordered.next_rows(series, ["key"], ["seq"], c, 2, F.col("seq"), out="nxt"),
    ]
    for make in cases:
        assert make(None).columns == make(chunked).columns


def test_chunk_width():
    assert ordered.chunk_width(1, 100, 100, rows_per_chunk=10) == 10
    assert ordered.chunk_width(None, None, 0) == 1
    assert ordered.chunk_width(5, 5, 1, rows_per_chunk=1 << 20) >= 1


def test_next_rows_hold_no_whole_chunk(series):
    found = ordered.next_rows(series, ["key"], ["seq"], chunk_of(40), 2, F.col("seq"))
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_next_rows_go_over_each_chunk_once_and_its_ends_once(series):
    found = ordered.next_rows(series, ["key"], ["seq"], chunk_of(40), 2, F.col("seq"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 3  # the ends also need the whole key's order
