"""Validation of raw lines and feed records: every record gets exactly one outcome."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantwatch.functions import parsing as P
from plantwatch.operators import ingest
from plantwatch.plans import queries as Q

T = "2020-01-30 19:00:00"

# Lines written for this test, covering each outcome; the expected reason follows.
IRREGULAR = [
    ("", "blank"),
    ("   \t ", "blank"),
    (";", "blank"),
    (f"T1,{T},29", "accepted"),
    (f"\ufeffT1,{T},29;", "accepted"),
    (f"  T1,{T},29; \r\n", "accepted"),
    (f"T2,{T},25;", "accepted"),
    (f"T10,{T},-3.5;", "accepted"),
    (f"Q1,{T},AB:1,AE:2;", "accepted"),
    (f"Q1,{T},AB:1,AE:2,ZZ:3;", "accepted"),
    (f"T1,{T};", "too_few_fields"),
    ("T1", "too_few_fields"),
    (f"X1,{T},25;", "unknown_kind"),
    (f"t5,{T},25;", "unknown_kind"),
    ("T1,2020-02-30 00:00:00,25;", "bad_time"),
    ("T1,2020/01/30 19:00:00,25;", "bad_time"),
    ("T1,2020-01-30 19:00:00.5,25;", "bad_time"),
    ("T1,2020-01-30,25;", "bad_time"),
    ("T1,2020-01-30 24:00:00,25;", "bad_time"),
    ("T1,2020-01-30 23:59:60,25;", "bad_time"),
    (f"Q1,{T},AB,AE:2,CE:3;", "bad_pair"),
    (f"Q1,{T},AB:1:2,AE:2,CE:3;", "bad_pair"),
    (f"Q1,{T},AB:1,;", "bad_pair"),
    (f"T1,{T},abc;", "bad_number"),
    (f"T1,{T},NaN;", "bad_number"),
    (f"T1,{T},1e400;", "bad_number"),
    (f"T1,{T},２５;", "bad_number"),
    (f"T1,{T},;", "bad_number"),
    (f"T1,{T},.5;", "bad_number"),
    (f"T1,{T},29 ;", "bad_number"),
    (f"T1,{T},29;;", "bad_number"),
    (f"T1,{T},29;T1,{T},30;", "bad_number"),
    (f"Q1,{T},AB:NaN,AE:2,CE:3;", "bad_number"),
    (f"Q1,{T},AB: 1,AE:2,CE:3;", "bad_number"),
    (f"Q1,{T},AB:1,AB:2,CE:3;", "repeated_metric"),
    (f"Q1,{T},AB,AB:x;", "bad_pair"),
]


@pytest.fixture
def irregular_root(tables):
    return tables([line for line, _ in IRREGULAR])


def test_each_line_gets_its_outcome(spark, irregular_root):
    readings = {r.seq for r in Q.ingest_sensor_log(spark, irregular_root).collect()}
    rejects = {r.seq: r.reason for r in Q.rejected_lines(spark, irregular_root).collect()}
    for seq, (line, expected) in enumerate(IRREGULAR, start=1):
        if expected == "accepted":
            assert seq in readings, line
            assert seq not in rejects, line
        elif expected == "blank":
            assert seq not in readings and seq not in rejects, line
        else:
            assert rejects.get(seq) == expected, line


def test_summary_counts_sum_to_lines(spark, irregular_root):
    rows = Q.reject_summary_by_file(spark, irregular_root).collect()
    assert sum(r.n for r in rows) == len(IRREGULAR)
    counts = {r.outcome: r.n for r in rows}
    assert counts["blank"] == 3
    assert counts["accepted"] == sum(1 for _, e in IRREGULAR if e == "accepted")


def test_rejected_lines_keep_raw_text(spark, irregular_root):
    rows = {r.seq: r for r in Q.rejected_lines(spark, irregular_root).collect()}
    assert rows[11].line == f"T1,{T};"
    assert rows[11].line_no == 11


def test_parsed_fields(spark, tables):
    root = tables([f"\ufeff T1,{T},27.65 ;", f"Q1,{T},CE:0.00001,AB:38.9,AE:221323,DN:7;"])
    temps = Q.temperature_values(spark, root).collect()
    assert temps == []  # "27.65 " keeps its inner space before ';' is dropped, so it is rejected
    root = tables([f"\ufeff T1,{T},27.65;", f"Q1,{T},CE:0.00001,AB:38.9,AE:221323,DN:7;"])
    (temp,) = Q.temperature_values(spark, root).collect()
    assert (temp.sensor_id, str(temp.value), temp.value_text) == ("T1", "27.650000", "27.65")
    assert temp.ts.strftime("%Y-%m-%d %H:%M:%S") == T
    metrics = {r.metric: r.value_text for r in Q.explode_oil_metrics(spark, root).collect()}
    assert metrics == {"AB": "38.9", "AE": "221323", "CE": "0.00001"}


def test_duplicates_count_once_and_resends_count_again(spark, tables):
    lines = [f"T1,{T},20;", f"T1,{T},20;", f"T1,{T},20;"]
    root = tables(lines, seqs=[1, 1, 2])
    assert Q.read_sensor_log(spark, root).count() == 2
    assert [r.n for r in Q.daily_mean_temperature(spark, root).collect()] == [2]


def test_render_readings_round_trip(spark, tables):
    root = tables([f"  T1,{T},29", f"Q1,{T},AB:1,AE:2,CE:3;\t"])
    rendered = {r.seq: r.line for r in Q.render_readings(spark, root).collect()}
    assert rendered == {1: f"T1,{T},29;", 2: f"Q1,{T},AB:1,AE:2,CE:3;"}
    again = tables([rendered[1], rendered[2]])
    first = sorted(tuple(r) for r in Q.ingest_sensor_log(spark, root).collect())
    second = sorted(tuple(r) for r in Q.ingest_sensor_log(spark, again).collect())
    assert first == second


def test_feed_validation(spark, tables):
    # Feed records made up for this test.
    temperature = [
        (10, "T1", T, " 25 "),
        (10, "T1", T, " 25 "),
        (11, "T1 ", T, "\t26\t"),
        (12, None, T, "25"),
        (13, "t5", T, "25"),
        (14, "Q2", T, "AB:1,AE:2,CE:3"),
        (15, "T1", "2020-02-30 00:00:00", "25"),
        (16, "T1", T, "NaN"),
    ]
    oil = [(20, "Q1", T, "AB:1,AE:2,CE:3"), (21, "Q1", T, "AB:1,AB:2"), (22, "Q1", None, "AB:1"),
           (23, "Q1", T, "AB")]
    root = tables([], temperature=temperature, oil=oil)
    readings = {(r.feed, r.seq): (r.sensor_id, r.kind, r.payload)
                for r in Q.ingest_structured_feeds(spark, root).collect()}
    assert readings == {
        ("temperature_feed", 10): ("T1", "temperature", "25"),
        ("temperature_feed", 11): ("T1", "temperature", "26"),
        ("temperature_feed", 14): ("Q2", "oil", "AB:1,AE:2,CE:3"),
        ("oil_feed", 20): ("Q1", "oil", "AB:1,AE:2,CE:3"),
    }
    rejects = {(r.feed, r.seq): r.reason for r in Q.feed_rejected_records(spark, root).collect()}
    assert rejects == {
        ("temperature_feed", 12): "missing_field",
        ("temperature_feed", 13): "unknown_kind",
        ("temperature_feed", 15): "bad_time",
        ("temperature_feed", 16): "bad_number",
        ("oil_feed", 21): "repeated_metric",
        ("oil_feed", 22): "missing_field",
        ("oil_feed", 23): "bad_pair",
    }
    assert Q.merge_feeds(spark, root).count() == len(temperature) + len(oil)


def test_strict_mode_fails_on_rejects(spark, irregular_root):
    from plantwatch.operators import ingest
    from plantwatch.plans.context import LogContext

    with pytest.raises(ingest.RejectedRecords):
        ingest.rejected_lines(LogContext(spark, irregular_root).lines, strict=True)


def test_strict_queries_fail_only_when_something_is_rejected(spark, tables, irregular_root):
    from plantwatch.operators import ingest

    with pytest.raises(ingest.RejectedRecords):
        Q.rejected_lines(spark, irregular_root, strict=True)
    clean = tables([f"T1,{T},25;"], temperature=[(1, "T1", T, "25")])
    assert Q.rejected_lines(spark, clean, strict=True).count() == 0
    assert Q.feed_rejected_records(spark, clean, strict=True).count() == 0


def test_lines_are_parsed_in_generated_code(spark):
    lines = spark.createDataFrame([(1, f"Q1,{T},AB:1;")], "seq long, line string")
    assert "lambda" not in ingest.classify_lines(lines)._jdf.queryExecution().optimizedPlan().toString()


def test_only_real_times_are_parsed(spark):
    texts = [f"{day} {clock}" for day in ("2020-02-29", "2021-02-29", "1900-02-29", "2000-13-01", "2000-00-10", "2000-04-31", "0001-01-01", "9999-12-31")
             for clock in ("00:00:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60")]
    texts += ["2020-1-01 00:00:00", "2020-01-01T00:00:00", "2020-01-01 00:00:00Z", " 2020-01-01 00:00:00", "2020-01-01 00:00", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_seconds(P.parse_utc_time(F.col("t")))).collect()

    def seconds(text):
        try:
            time = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        real = time.strftime("%S") == text[-2:] and len(text) == 19
        return (time - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1) if real else None

    assert {t: s for t, s in found} == {t: seconds(t) for t in texts}
