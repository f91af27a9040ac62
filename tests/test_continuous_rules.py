"""Each continuous rule gives the batch result from several micro-batches and across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import series_lines, write_log
from plantwatch.operators import temperature as TP
from plantwatch.operators.alerts import alert_rows
from plantwatch.plans import jobs as J
from plantwatch.plans import queries as Q
from plantwatch.plans.context import OnTimeLogContext
from plantwatch.streaming import carried, sinks
from plantwatch.streaming import jobs as S


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def add_part(folder, part, number):
    """One more file of the log, which arrives after the others."""
    os.makedirs(folder / "sensor_log.parquet", exist_ok=True)
    path = folder / "sensor_log.parquet" / f"part-{number}.parquet"
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + 60 * number,) * 2)


def daily(context, *by):
    return TP.daily_mean_temperature(context.temperatures, by=by)


def with_report(ctx, group=None):
    """Both count-block rules' alerts, and the block report in the alert shape."""
    report = Q.block_report_of(ctx, group).select(*alert_rows(
        **{c: F.col(c) for c in ("sensor_id", "ts", "seq")}, rule=F.lit("block_report"), baseline=F.col("mean"), emit_seq=F.col("seq")))
    return Q.block_alerts(ctx).unionByName(report)


RULES = {
    "listed sensors with a report": (S.stream_block_monitor_mixed_log, lambda spark, root, on_time: with_report(
        J.restricted(J.parsed_log(spark, root), ("T1", "Q1")), F.lit(""))),
    "block temperatures": (S.stream_block_temperature_alerts, lambda spark, root, on_time: Q.block_temperature_alerts(spark, root)),
    "block rises": (S.stream_block_rise_alerts, lambda spark, root, on_time: Q.block_rise_alerts(spark, root)),
    "deviations": (S.stream_temperature_deviation_alerts, lambda spark, root, on_time: Q.spec_alerts(on_time).where("rule = 'deviation'")),
    "rises": (S.stream_rise_alerts, lambda spark, root, on_time: Q.spec_alerts(on_time).where("rule = 'rise'")),
    "both written rules": (S.stream_spec_monitor, lambda spark, root, on_time: Q.spec_alerts(on_time)),
    "daily means": (S.stream_daily_mean, lambda spark, root, on_time: daily(on_time)),
    "daily means by sensor": (S.stream_daily_mean_by_sensor, lambda spark, root, on_time: daily(on_time, "sensor_id")),
}


@pytest.mark.parametrize("rule", RULES)
def test_batches_and_a_restart_change_nothing(spark, data_dir, tmp_path, rule):
    stream, batch = RULES[rule]
    log = pq.read_table(data_dir / "sf0.001" / "sensor_log.parquet").sort_by("seq")
    third = log.num_rows // 3
    add_part(tmp_path, log.slice(0, third), 0)
    add_part(tmp_path, log.slice(third - 5, third + 5), 1)  # five lines are delivered again
    folder = str(tmp_path / "run")
    stream(spark, str(tmp_path), folder=folder, max_files=1)
    add_part(tmp_path, log.slice(2 * third - 5), 2)
    found = stream(spark, str(tmp_path), folder=folder, max_files=1)
    expected = rows(batch(spark, str(tmp_path), OnTimeLogContext(spark, str(tmp_path))).select(found.columns))
    assert expected and rows(found) == expected
    assert rows(stream(spark, str(tmp_path), folder=folder)) == expected  # nothing new


def stall_lines():
    """A sensor whose second block is quiet, which freezes it for good."""
    return series_lines("T1", [20, 20, 30, 20, 20, 20, 20, 20, 30])


def test_a_frozen_sensor_stays_frozen_in_later_batches(spark, tmp_path):
    def part(number, lines, first):
        write_log(tmp_path / "one", lines, seqs=list(range(first, first + len(lines))))
        add_part(tmp_path, pq.read_table(tmp_path / "one" / "sensor_log.parquet"), number)

    (tmp_path / "one").mkdir()
    lines = stall_lines()
    part(0, lines[:4], 1)
    part(1, lines[4:7], 5)
    part(2, lines[7:], 8)
    found = S.stream_block_temperature_alerts(spark, str(tmp_path), stall=True, max_files=1)
    assert [r["seq"] for r in found.collect()] == [3]
    assert sorted(r["seq"] for r in S.stream_block_temperature_alerts(spark, str(tmp_path), max_files=1).collect()) == [3, 9]


def outages(lines, gap=dt.timedelta(hours=1), delay=dt.timedelta(minutes=10)):
    """Brute force over ``(arrival, sensor, time)`` in order of arrival."""
    heard, clock = {}, max(arrival for arrival, *_ in lines)
    for _, sensor, time in lines:
        if sensor and (sensor not in heard or time >= max(heard[sensor]) - delay):
            heard.setdefault(sensor, []).append(time)
    found = []
    for sensor, times in heard.items():
        times = sorted(times)
        found += [(sensor, a, b) for a, b in zip(times, times[1:]) if b - a > gap]
        found += [(sensor, times[-1], None)] if clock - times[-1] > gap else []
    return sorted(found, key=repr)


def test_outages_are_reported_while_they_last(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 8)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    # Arrival, sensor and time in minutes; a line without a sensor is blank, but moves the clock.
    batches = [[(0, "T1", 0), (1, "Q1", 0), (50, "T1", 50)],
               [(70, None, None), (75, "T1", 75)],
               [(90, "Q1", 55), (91, "Q1", 30), (200, "T1", 200), (201, "T1", 193)],
               [(300, "Q1", 116), (301, None, None), (302, "Q1", 115)]]
    folder, seen, seq = str(tmp_path / "run"), [], 1
    (tmp_path / "one").mkdir()
    for number, batch in enumerate(batches):
        text = [f"{sensor},{at(time):%Y-%m-%d %H:%M:%S},{'20' if sensor[0] == 'T' else 'AB:1,AE:2,CE:3'};" if sensor else " " for _, sensor, time in batch]
        write_log(tmp_path / "one", text, seqs=list(range(seq, seq + len(batch))))
        seq += len(batch)
        part = pq.read_table(tmp_path / "one" / "sensor_log.parquet")
        arrivals = [at(arrival).replace(tzinfo=dt.timezone.utc) for arrival, *_ in batch]
        part = part.set_column(part.schema.get_field_index("ingested_at"), part.schema.field("ingested_at"), [arrivals])
        add_part(tmp_path, part, number)
        seen += [(at(arrival), sensor, at(time) if sensor else None) for arrival, sensor, time in batch]
        found = S.stream_sensor_outages(spark, str(tmp_path), folder=folder).select(
            "sensor_id", *[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) for c in ("last_ts", "back_ts")])
        as_text = [tuple(str(v) if isinstance(v, dt.datetime) else v for v in row) for row in outages(seen)]
        assert rows(found) == sorted(as_text, key=repr), number
    assert any(back is None for *_, back in outages(seen[:5]))


def test_outages_in_a_whole_log_do_not_depend_on_batches(spark, data_dir, tmp_path):
    log = pq.read_table(data_dir / "sf0.001" / "sensor_log.parquet").sort_by("seq")
    step = log.num_rows // 4 + 1
    for number in range(4):
        add_part(tmp_path, log.slice(number * step, step), number)
    assert rows(S.stream_sensor_outages(spark, str(tmp_path), max_files=1)) == rows(S.stream_sensor_outages(spark, str(data_dir / "sf0.001")))


def test_a_day_is_given_again_for_a_sensor_unheard_of(spark, tmp_path):
    (tmp_path / "one").mkdir()
    folder = str(tmp_path / "run")
    parts = [series_lines("T1", [20, 22]) + series_lines("T1", [30], day="2020-01-31"),
             series_lines("T2", [27]) + series_lines("T2", [27], day="2020-02-01") + series_lines("T1", [40], day="2020-02-01")]
    for number, lines in enumerate(parts):
        write_log(tmp_path / "one", lines, seqs=[10 * number + k for k in range(len(lines))])
        part = pq.read_table(tmp_path / "one" / "sensor_log.parquet")
        add_part(tmp_path, part, number)
        found = {str(r["day"]): (r["n"], r["mean"]) for r in S.stream_daily_mean(spark, str(tmp_path), folder=folder).collect()}
        assert found["2020-01-30"] == [(2, 21.0), (3, 23.0)][number]
    appended = spark.read.parquet(f"{folder}/out/found").where("day = '2020-01-30'")
    assert sorted((r["batch"], r["n"]) for r in appended.collect()) == [(0, 2), (1, 3)]


def test_a_shared_clock_drops_what_lags_behind_the_leading_sensor(spark, tmp_path):
    def part(number, lines, first):
        (tmp_path / "one").mkdir(exist_ok=True)
        write_log(tmp_path / "one", lines, seqs=list(range(first, first + len(lines))))
        add_part(tmp_path, pq.read_table(tmp_path / "one" / "sensor_log.parquet"), number)

    part(0, series_lines("T1", [20, 20]) + series_lines("T2", [20, 20], start_second=3600), 1)
    part(1, series_lines("T1", [40], start_second=60) + series_lines("T2", [40], start_second=3601), 5)
    part(2, series_lines("T1", [40], start_second=3660), 7)
    found = S.stream_alerts_global_watermark(spark, str(tmp_path), max_files=1)
    assert sorted((r["sensor_id"], r["seq"]) for r in found.collect()) == [("T1", 7), ("T2", 6)]
    apart = S.stream_spec_monitor(spark, str(tmp_path), max_files=1)
    assert sorted((r["sensor_id"], r["seq"]) for r in apart.collect()) == [("T1", 5), ("T1", 7), ("T2", 6)]


def test_late_readings_are_sought_once_a_batch(spark, tables, monkeypatch):
    judged, find = spark.sparkContext.accumulator(0), carried.readings.on_time_readings

    def counted(*args):
        def count(batches):
            for batch in batches:
                judged.add(len(batch))
                yield batch
        found = find(*args)
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(carried.readings, "on_time_readings", counted)
    lines = [f"T1,2020-01-30 {hour:02}:00:00,20" for hour in range(12)]
    S.stream_temperature_deviation_alerts(spark, tables(lines)).count()
    assert judged.value == len(lines)


def test_rows_for_one_table_are_not_cached(spark, tmp_path, monkeypatch):
    batch = spark.range(3).withColumnRenamed("id", "seq")
    monkeypatch.setattr(type(batch), "persist", lambda *_: pytest.fail("cached"))
    sinks.KeyedAppend({str(tmp_path / "rows"): lambda rows: rows})(batch, 0)
    assert sinks.written(spark, str(tmp_path / "rows")).count() == 3
