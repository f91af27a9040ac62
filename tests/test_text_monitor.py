"""Log files in, alert and report lines out: over several arrivals, a crash and a restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from builders import METRIC_CODES, series_lines
from plantwatch.operators import render
from plantwatch.operators import temperature as TP
from plantwatch.plans import queries as Q
from plantwatch.plans.context import OnTimeLogContext
from plantwatch.streaming import text

SAMPLE = [  # the requirement's own lines
    "T1,2020-01-30 19:00:00,22;", "T1,2020-01-30 19:00:01,25;", "T1,2020-01-30 19:00:02,29;",
    "Q1,2020-01-30 19:30:10,AB:37.8,AE:100,CE:0.11;", "Q1,2020-01-30 19:30:20,AB:47.8,AE:103,CE:0.12;",
    "Q1,2020-01-30 19:30:30,AB:48.9,AE:101,CE:0.14;", "Q1,2020-01-30 19:30:40,AB:40,AE:100,CE:0.11;",
    "Q1,2020-01-30 19:30:50,AB:37.8,AE:100,CE:0.11;"]


def arrive(folder, number, lines):
    folder.mkdir(exist_ok=True)
    path = folder / f"{number:03d}.log"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(path, (1_700_000_000 + 60 * number,) * 2)


@pytest.fixture
def codes(spark):
    return spark.createDataFrame(METRIC_CODES, "code string, label string, name_en string, unit string")


def batch_lines(spark, root, codes):
    """What the batch operators print for the log's on-time readings."""
    log = OnTimeLogContext(spark, root)
    alerts = Q.spec_alerts(log)
    parts = [render.render_temperature_alerts(alerts.where("rule = 'deviation'")),
             render.render_oil_alerts(Q.R.label_metrics(alerts.where("rule = 'rise'"), codes)),
             render.render_daily_report(TP.daily_mean_temperature(log.temperatures))]
    return Counter((section, r["line"]) for section, part in enumerate(parts, start=1) for r in part.collect())


def test_sample_lines_in_one_file_each(spark, tmp_path, codes):
    folder = str(tmp_path / "run")
    for number, line in enumerate(SAMPLE):
        arrive(tmp_path / "feed", number, [line])
        if number in (2, 5):
            found = text.watch_text(spark, str(tmp_path / "feed"), codes, folder, max_files=1)
            assert (3, "温度：2020-01-30 25.33") in set(map(tuple, found.collect()))
    found = Counter(map(tuple, text.watch_text(spark, str(tmp_path / "feed"), codes, folder, max_files=2).collect()))
    assert sum(n for (section, _), n in found.items() if section < 3) == 3
    assert found[3, "温度：2020-01-30 25.33"] == 1


def test_a_growing_log_gives_the_batch_lines(spark, data_dir, tmp_path, codes):
    root = str(data_dir / "sf0.001")
    lines = [r["line"].replace("\r", " ").replace("\n", " ") for r in Q.read_sensor_log(spark, root).orderBy("seq").collect()]
    third = len(lines) // 3
    feed, folder = tmp_path / "feed", str(tmp_path / "run")
    arrive(feed, 0, lines[:third])
    arrive(feed, 1, lines[third:2 * third])
    text.watch_text(spark, str(feed), codes, folder, max_files=1)

    # The next batch breaks off after its alerts are written, and is run again.
    arrive(feed, 2, lines[2 * third:])
    whole = text.TextMonitor._foresee
    text.TextMonitor._foresee = lambda *_: 1 / 0
    try:
        with pytest.raises(Exception, match="division"):
            text.watch_text(spark, str(feed), codes, folder)
    finally:
        text.TextMonitor._foresee = whole
    found = text.watch_text(spark, str(feed), codes, folder)
    assert Counter(map(tuple, found.collect())) == batch_lines(spark, root, codes)


def test_an_empty_file(spark, tmp_path, codes):
    arrive(tmp_path / "feed", 0, [])
    assert text.watch_text(spark, str(tmp_path / "feed"), codes).count() == 0
    arrive(tmp_path / "other", 0, [*series_lines("T1", ["x"]), ""])
    assert text.watch_text(spark, str(tmp_path / "other"), codes).count() == 0
