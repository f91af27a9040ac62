"""Alerts under resent and late readings, unit reports, report revisions and mapped tables, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import series_lines, write_log
from plantwatch.operators import ingest
from plantwatch.plans import queries as Q
from plantwatch.streaming import jobs as S

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def oil(values):
    return series_lines("Q1", [f"AB:{v},AE:1,CE:1" for v in values])


def test_a_resent_spike_looks_like_a_rise(spark, tables):
    lines = oil([40, 50, 40])
    found = Q.false_alerts_from_resends(spark, tables([*lines[:2], lines[1], lines[2]]))
    assert rows(found.select("sensor_id", F.second("ts"), "rule", "metric", "outcome")) == [("Q1", 1, "rise", "AB", "false")]
    # Sent again, 40 stands between 40 and the two higher values as before, but 50 after 50 hides nothing.
    assert rows(Q.false_alerts_from_resends(spark, tables(lines))) == []
    assert rows(Q.false_alerts_from_resends(spark, tables([]))) == []


def test_a_resent_reading_can_hide_an_alert(spark, tables):
    lines = series_lines("T1", [10, 20, 20.4])  # means 10 and 15; with the 20 sent twice the last one's is 16.7
    found = Q.false_alerts_from_resends(spark, tables([*lines[:2], lines[1], lines[2]]))
    assert rows(found.select(F.second("ts"), "metric", "outcome")) == [(2, None, "missed")]


def test_live_alerts_are_compared_with_the_complete_log(spark, small):
    keys = ["sensor_id", "ts", "seq", "rule", "metric"]
    complete, live = (set(map(tuple, alerts.select(*keys).collect())) for alerts in (Q.all_alerts_spec(spark, small), S.stream_spec_monitor(spark, small)))
    expected = [(*a, "missed") for a in complete - live] + [(*a, "false") for a in live - complete]
    assert expected and rows(Q.reconcile_live_alerts(spark, small)) == sorted(expected, key=repr)


def test_unit_report(spark, small):
    places = {r["sensor_id"]: (r["plant"], r["unit"]) for r in spark.read.parquet(f"{small}/sensors.parquet").collect()}
    heard, values, alerts = defaultdict(set), defaultdict(list), defaultdict(lambda: [0, 0])
    for r in Q.ingest_sensor_log(spark, small).withColumn("day", F.to_date("ts")).collect():
        group = (r["day"], *places.get(r["sensor_id"], (None, None)))
        heard[group].add(r["sensor_id"])
        values[group] += [float(r["payload"])] if r["kind"] == "temperature" else []
    for r in Q.all_alerts_spec(spark, small).withColumn("day", F.to_date("ts")).collect():
        alerts[(r["day"], *places.get(r["sensor_id"], (None, None)))][r["rule"] == "rise"] += 1
    found = {tuple(r)[:3]: tuple(r)[3:] for r in Q.plant_daily_report(spark, small).collect()}
    assert found.keys() == heard.keys()
    assert any(plant is None for _, plant, _ in found)
    for group, (sensors, n, mean, temperature_alerts, oil_alerts) in found.items():
        assert (sensors, n, [temperature_alerts, oil_alerts]) == (len(heard[group]), len(values[group]), alerts[group])
        assert mean == (pytest.approx(sum(values[group]) / n) if n else None)


def add_day(folder, number, lines, arrived):
    """Lines that arrive on one day, as one more file of the log."""
    one = folder / f"day-{number}"
    one.mkdir()
    write_log(one, lines, seqs=[100 * number + k for k in range(len(lines))])
    part = pq.read_table(one / "sensor_log.parquet")
    place = part.schema.get_field_index("ingested_at")
    part = part.set_column(place, part.schema.field(place), pa.array([arrived] * len(lines), pa.timestamp("us", tz="UTC")))
    (folder / "sensor_log.parquet").mkdir(exist_ok=True)
    pq.write_table(part, folder / "sensor_log.parquet" / f"part-{number}.parquet")


def test_late_readings_revise_a_reported_day(spark, tmp_path):
    store = str(tmp_path / "sums")
    add_day(tmp_path, 1, series_lines("T1", [20, 22]), dt.datetime(2020, 1, 30, 23, tzinfo=UTC))
    first = [("2020-01-30", "2020-01-30", 2, 2, 21.0)]
    text = [F.col("arrived_on").cast("string"), F.col("day").cast("string"), "added", "n", "mean"]
    assert rows(Q.daily_report_revisions(spark, str(tmp_path), folder=store).select(*text)) == first
    add_day(tmp_path, 2, series_lines("T2", [27]) + series_lines("T2", [5], day="2020-01-31"), dt.datetime(2020, 1, 31, 9, tzinfo=UTC))
    both = [*first, ("2020-01-31", "2020-01-30", 1, 3, 23.0), ("2020-01-31", "2020-01-31", 1, 1, 5.0)]
    for _ in range(2):  # a day applied again changes nothing
        assert rows(Q.daily_report_revisions(spark, str(tmp_path), folder=store).select(*text)) == both
    # Lines of earlier days aren't read again: without them, the stored sums still give the same report.
    (tmp_path / "sensor_log.parquet" / "part-1.parquet").unlink()
    assert rows(Q.daily_report_revisions(spark, str(tmp_path), folder=store).select(*text)) == both


def test_last_revisions_are_the_daily_report(spark, small):
    found = Q.daily_report_revisions(spark, small).toPandas().sort_values("arrived_on")
    last = found.groupby("day").last()
    expected = Q.daily_mean_temperature(spark, small).toPandas().set_index("day").sort_index()
    assert last["n"].tolist() == expected["n"].tolist() == found.groupby("day")["added"].sum().tolist()
    assert last["mean"].tolist() == pytest.approx(expected["mean"].tolist())


def test_any_table_gives_readings(spark, small):
    at = dt.datetime(2026, 3, 2, 8, 0, 1, tzinfo=UTC)
    table = spark.createDataFrame([(1, "T1", at, 20.5), (2, "T2", None, 3.0), (3, None, at, 3.0), (4, "T3", at, None)], "row int, probe string, taken timestamp, celsius double")
    records = ingest.mapped_records(table, F.upper("probe"), "taken", "celsius", seq="row")
    found = ingest.ingest_feeds(records).select("sensor_id", "kind", F.unix_seconds("ts"), "seq", "payload")
    assert rows(found) == [("T1", "temperature", int(at.timestamp()), 1, "20.5")]
    assert ingest.feed_rejected_records(records).count() == 3
    mapped, feeds = Q.ingest_mapped_table(spark, small), Q.ingest_structured_feeds(spark, small)
    assert rows(mapped.select(*feeds.columns)) == rows(feeds)
