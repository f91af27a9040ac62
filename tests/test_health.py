"""Frozen and drifting sensors, heat around oil rises, recovered lines and gateway scores, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from math import ceil

import pytest
from plantwatch.operators import readings as R
from plantwatch.plans import queries as Q
from plantwatch.plans.context import LogContext

AT = "2020-01-30 19:00:00"


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def all_values(spark, folder):
    """Every series' readings in order: ``(ts, seq, value)``."""
    series = defaultdict(list)
    for r in Q.temperature_values(spark, folder).collect():
        series[r["sensor_id"], None].append((r["ts"], r["seq"], r["value"]))
    for r in Q.explode_oil_metrics(spark, folder).collect():
        series[r["sensor_id"], r["metric"]].append((r["ts"], r["seq"], r["value"]))
    return {key: sorted(found, key=lambda x: x[:2]) for key, found in series.items()}


def test_recovered_lines(spark, tables):
    # Made-up faults: glued records, full-width characters, and a piece that is no record.
    lines = [f"T1,{AT},25;T1,{AT},25;", f"T1，{AT}，２５;", f"Q1,{AT},AB:40;AE:133;", f"T1,{AT},20;", " ; ;", f"T1,{AT},x； ；T2,{AT},1"]
    folder = tables(lines)
    found = Q.recover_rejected_readings(spark, folder)
    assert rows(found.select("seq", "part", "sensor_id", "kind", "payload")) == [
        (1, 1, "T1", "temperature", "25"), (1, 2, "T1", "temperature", "25"), (2, 1, "T1", "temperature", "25")]
    kept = spark.read.parquet(found.inputFiles()[0].rsplit("/", 2)[0].removeprefix("file://") + "/rejects")
    left = {r["seq"]: r["reason"] for r in Q.rejected_lines(spark, folder).collect() if r["seq"] not in (1, 2)}
    assert {r["seq"]: r["reason"] for r in kept.collect()} == left and left
