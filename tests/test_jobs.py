"""Jobs leave their tables behind: ingest outputs, quarantines, stored reports and text."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from plantwatch import workspace
from plantwatch.operators.ingest import READING_COLUMNS
from plantwatch.plans import queries as Q
from plantwatch.plans.jobs import Outputs, validated_part

T = "2020-01-30 19:00:00"

LINES = [
    f"T1,{T},25;",
    f"Q1,{T},AB:1,AE:2,CE:3;",
    "   ",
    f"T1,{T};",
    f"X1,{T},25;",
    "T2,2020-01-31 08:00:00,30;",
]


def text_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out.extend(line.rstrip("\n") for line in handle)
    return out


def test_ingest_writes_readings_series_and_quarantine(spark, tables):
    root = tables(LINES)
    readings = Q.ingest_sensor_log(spark, root)
    out = Outputs.of(spark, "ingest_sensor_log", root)
    stored = spark.read.parquet(validated_part(out, "readings"))
    assert sorted(r.seq for r in stored.collect()) == [1, 2, 6]
    assert readings.columns == list(READING_COLUMNS)
    assert (sorted(tuple(r) for r in readings.collect())
            == sorted(tuple(r) for r in stored.select(*READING_COLUMNS).collect()))
    assert spark.read.parquet(out("temperatures")).count() == 2
    assert {r.metric for r in spark.read.parquet(out("oil_metrics")).collect()} == {"AB", "AE", "CE"}
    rejects = spark.read.parquet(validated_part(out, "rejects"))
    assert {r.seq: r.reason for r in rejects.collect()} == {4: "too_few_fields", 5: "unknown_kind"}
    assert {r.seq: r.line for r in rejects.collect()} == {4: LINES[3], 5: LINES[4]}


def test_rerun_replaces_rather_than_adds(spark, tables):
    root = tables(LINES)
    Q.ingest_sensor_log(spark, root)
    Q.ingest_sensor_log(spark, root)
    out = Outputs.of(spark, "ingest_sensor_log", root)
    assert spark.read.parquet(validated_part(out, "readings")).count() == 3


def test_daily_report_for_days_replaces_only_those_days(spark, tables):
    root = tables(LINES)
    store = workspace.stable_dir(spark, "daily_report", root)
    Q.daily_mean_temperature(spark, root)
    # A stored row for a day outside the range, changed by hand; it must survive.
    stored = spark.read.parquet(store)
    marked = stored.filter(F.col("day") == "2020-01-31").withColumn("n", F.lit(999).cast("long"))
    rows = marked.collect()  # collected first: the store is rewritten in place next
    spark.createDataFrame(rows, marked.schema).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)
    got = Q.daily_report_for_days(spark, root, "2020-01-30", "2020-01-30").collect()
    assert [(str(r.day), r.n) for r in got] == [("2020-01-30", 1)]
    after = {str(r.day): r.n for r in spark.read.parquet(store).collect()}
    assert after == {"2020-01-30": 1, "2020-01-31": 999}


def test_report_text_is_written_in_order(spark, tables):
    root = tables(LINES)
    report = Q.spec_alert_report(spark, root)
    out = Outputs.of(spark, "spec_alert_report", root)
    ordered = [r.line for r in report.orderBy("section", "rank").collect()]
    assert text_lines(out("report_text")) == ordered
    assert spark.read.parquet(validated_part(out, "rejects")).count() == 2


def test_block_output_text_is_written_in_order(spark, tables):
    root = tables(LINES)
    output = Q.block_rule_report_mixed_log(spark, root)
    out = Outputs.of(spark, "block_rule_report_mixed_log", root)
    ordered = [r.line for r in output.orderBy("emit_seq", "line_order").collect()]
    assert text_lines(out("output_text")) == ordered
    assert spark.read.parquet(validated_part(out, "rejects")).count() == 2


def test_feed_ingest_writes_readings_and_quarantine_in_one_table(spark, tables):
    # Feed records made up for this test.
    root = tables([f"T1,{T},25;"],
                  temperature=[(1, " T1 ", T, " 25 "), (2, "t5", T, "25"), (2, "t5", T, "25")],
                  oil=[(3, "Q1", T, "AB:1,AE:2,CE:3"), (4, "Q1", None, "AB:1")])
    readings = Q.ingest_structured_feeds(spark, root)
    assert sorted((r.seq, r.sensor_id, r.payload, r.feed) for r in readings.collect()) == [
        (1, "T1", "25", "temperature_feed"), (3, "Q1", "AB:1,AE:2,CE:3", "oil_feed")]
    out = Outputs.of(spark, "ingest_structured_feeds", root)
    rejects = spark.read.parquet(validated_part(out, "rejects"))
    got = sorted((r.feed, r.seq, r.sensor_id, r.sensor_time, r.payload, r.reason)
                 for r in rejects.collect())
    assert got == [("oil_feed", 4, "Q1", None, "AB:1", "missing_field"),
                   ("temperature_feed", 2, "t5", T, "25", "unknown_kind")]
    want = Q.feed_rejected_records(spark, root)
    assert got == sorted(tuple(r) for r in want.collect())
