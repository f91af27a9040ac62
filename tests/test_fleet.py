"""Registry checks, alert latency and incidents on small made-up logs."""

from __future__ import annotations

import datetime as dt

from builders import write_log
from plantwatch.operators import alerts as A
from plantwatch.plans import queries as Q

SENSORS = "sensor_id string, kind string, plant string, unit string, installed_on date, retired_on date"


def write_sensors(spark, folder, *rows):
    table = [(i, "temperature", "north", "U01", start, end) for i, start, end in rows]
    spark.createDataFrame(table, SENSORS).write.parquet(str(folder / "sensors.parquet"))


def test_unregistered_readings(spark, tmp_path):
    write_sensors(spark, tmp_path, ("T1", None, None))
    write_log(tmp_path, ["T1,2026-03-10 08:00:00,20;", "T01,2026-03-10 08:00:00,20;", "T01,2026-03-10 08:00:00,20;",
                         "T01,2026-03-10 08:00:00,20;", "T01,2026-03-11 08:00:00,x;"], seqs=[1, 2, 2, 3, 4])
    assert list(map(tuple, Q.unregistered_sensor_readings(spark, str(tmp_path)).collect())) == [
        ("T01", dt.date(2026, 3, 10), 2, ["plant/gw0"])]


def test_silent_sensors(spark, tmp_path):
    old, first, last = dt.date(2020, 1, 1), dt.date(2026, 3, 9), dt.date(2026, 3, 15)
    write_sensors(spark, tmp_path, ("T1", old, None), ("T2", first, None), ("T3", old, last), ("T4", dt.date(2026, 3, 10), None),
                  ("T5", old, dt.date(2026, 3, 16)))
    write_log(tmp_path, ["T1,2026-03-15 23:59:59,20;", "T2,2026-03-08 23:59:59,20;", "T2,2026-03-16 00:00:00,20;"])
    found = {r["sensor_id"]: r["last_ts"] for r in Q.silent_sensors(spark, str(tmp_path)).collect()}
    assert found.keys() == {"T2", "T5"} and found["T2"] is not None and found["T5"] is None


def test_latency_counts_to_the_last_line_of_a_match(spark, tmp_path):
    # The anchor arrives last, 4 s after the log's start at midnight.
    write_log(tmp_path, ["T1,2020-01-30 00:00:00,20;", "Q1,2020-01-30 00:00:02,AB:20,AE:1,CE:1;",
                         "Q1,2020-01-30 00:00:03,AB:20,AE:1,CE:1;", "Q1,2020-01-30 00:00:01,AB:10,AE:1,CE:1;",
                         "T1,2020-01-30 00:00:06,30;"])
    found = Q.alert_latency(spark, str(tmp_path)).orderBy("seq")
    assert [(r["seq"], r["completed_seq"], r["latency_us"]) for r in found.collect()] == [
        (2, 4, 2_000_000), (3, 4, 1_000_000), (5, 5, -1_000_000)]


def test_incidents_split_after_the_gap(spark):
    start = dt.datetime(2026, 3, 10, 23, 30)
    minutes = [("T7", "deviation", 0), ("Q7", "rise", 60), ("Q7", "rise", 60), ("T7", "deviation", 121), ("T8", "deviation", 5)]
    rows = [(i, rule, start + dt.timedelta(minutes=m)) for i, rule, m in minutes]
    alerts = spark.createDataFrame(rows, "sensor_id string, rule string, ts timestamp")
    found = A.alert_incidents(A.alerts_by_spot(alerts), None).orderBy("spot", "started_at")
    assert [(r["spot"], r["temperature_alerts"], r["oil_alerts"]) for r in found.collect()] == [("7", 1, 2), ("7", 1, 0), ("8", 1, 0)]


def test_incidents_hold_every_alert_in_any_chunking(spark, data_dir):
    ctx = Q.LogContext(spark, str(data_dir / "sf0.001"), rows_per_chunk=500)
    alerts = Q.spec_alerts(ctx)
    by_spot = A.alerts_by_spot(alerts)
    chunked = sorted(map(tuple, A.alert_incidents(by_spot, ctx.chunking.time()).collect()))
    assert chunked == sorted(map(tuple, A.alert_incidents(by_spot, None).collect()))
    assert sum(r[3] + r[4] for r in chunked) == alerts.count()
