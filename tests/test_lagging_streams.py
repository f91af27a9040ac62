"""Streams whose files arrive unevenly reach the batch result."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantwatch.operators.alerts import ALERT_COLUMNS
from plantwatch.plans import queries as Q
from plantwatch.plans.context import FeedsContext
from plantwatch.streaming import jobs
from plantwatch.streaming import state as S


def cut(source, folder, name, order):
    """Write a table as part files of equal size that arrive in the given order."""
    table = pq.read_table(source / f"{name}.parquet").sort_by("seq")
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True)
    step = -(-table.num_rows // len(order))
    for arrival, piece in enumerate(order):
        path = target / f"part-{arrival}.parquet"
        pq.write_table(table.slice(piece * step, step), path)
        os.utime(path, (1_700_000_000 + 60 * arrival,) * 2)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_one_feed_lags_the_other(spark, data_dir, tmp_path):
    cut(data_dir / "sf0.001", tmp_path, "temperature_feed", range(4))
    cut(data_dir / "sf0.001", tmp_path, "oil_feed", range(2))
    root = str(tmp_path)
    found = jobs.stream_block_monitor_two_feeds(spark, root, max_files=1)
    feeds = FeedsContext(spark, root)
    report = Q.block_report_of(feeds).select("sensor_id", "seq", "ts", F.col("mean").alias("baseline"))
    assert rows(found.where("rule != 'block_report'")) == rows(Q.block_alerts(feeds).select(*ALERT_COLUMNS))
    assert rows(found.where("rule = 'block_report'").select(report.columns)) == rows(report)


def test_daily_mean_takes_files_that_arrive_weeks_late(spark, data_dir, tmp_path):
    cut(data_dir / "sf0.001", tmp_path, "sensor_log", (3, 0, 2, 1))
    found = jobs.stream_daily_mean_complete(spark, str(tmp_path), max_files=1)
    assert rows(found) == rows(Q.daily_mean_temperature(spark, str(tmp_path)).select(found.columns))


@pytest.mark.parametrize("seed", range(20))
def test_monitor_gives_the_same_rows_however_the_feeds_are_cut(seed):
    rng = np.random.default_rng(seed)
    kinds = rng.choice(["temperature", "oil"], 120)
    readings = [{"sensor_id": "T7" if kind == "temperature" else "Q7", "kind": kind, "ts_us": seq, "seq": seq, "flush": False,
                 "payload": str(rng.integers(1, 30)) if kind == "temperature" else f"AB:{rng.integers(1, 9)}"}
                for seq, kind in enumerate(kinds)]
    end = {"sensor_id": "Q7", "kind": None, "ts_us": -1, "seq": -1, "flush": True, "payload": None}
    expected = S.BlockMonitor().step({}, readings)

    feeds = {kind: [r for r in readings if r["kind"] == kind] for kind in ("temperature", "oil")}
    state, found, passed = {}, [], dict.fromkeys(feeds, -1)
    while any(feeds.values()):
        monitor, batch = S.OrderedMonitor(), []
        monitor.set_watermark(min(passed.values()) * 1000)
        for kind, left in feeds.items():
            taken = left[:int(rng.integers(0, 25))]
            batch += taken
            feeds[kind] = left[len(taken):]
            passed[kind] = taken[-1]["seq"] if taken else passed[kind]
        found += monitor.step(state, batch)
    found += S.OrderedMonitor().step(state, [end])
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
