"""Long records, reruns over changed input, empty results and session time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import write_log
from plantwatch.functions.parsing import oil_payload_reason
from plantwatch.functions.text import utc_time_text
from plantwatch.plans import queries as Q


def test_records_with_many_pairs(spark):
    pairs = [f"C{k}:{k}.5" for k in range(100_000)]
    payloads = [(0, ",".join(pairs)), (1, ",".join([*pairs, "C7:1"])), (2, ",".join([*pairs, "D:x"])), (3, ",".join([*pairs, "D"]))]
    table = spark.createDataFrame(payloads, "id int, payload string").withColumn("reason", oil_payload_reason(F.col("payload")))
    assert [r["reason"] for r in table.orderBy("id").collect()] == [None, "repeated_metric", "bad_number", "bad_pair"]


def test_time_text_across_a_clock_change(spark):
    instants = [dt.datetime(2026, 10, 25, h, 30, 7, tzinfo=dt.timezone.utc) for h in (0, 1, 2)]
    table = spark.createDataFrame([(int(t.timestamp()),) for t in instants], "s long").select(F.timestamp_seconds("s").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r[0] for r in table.select(utc_time_text(F.col("ts"))).collect()] == [t.strftime("%Y-%m-%d %H:%M:%S") for t in instants]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job", [Q.daily_mean_temperature, Q.daily_report_for_days])
def test_days_without_readings_leave_the_stored_report(spark, tmp_path, job):
    write_log(tmp_path, ["T1,2026-03-10 08:00:00,20;", "T1,2026-03-11 08:00:00,30;"])
    assert job(spark, str(tmp_path)).count() == 2
    write_log(tmp_path, ["T1,2026-03-11 08:00:00,30;"])
    assert [str(r["day"]) for r in job(spark, str(tmp_path)).collect()] == ["2026-03-11"]
    write_log(tmp_path, ["not a record"])
    assert job(spark, str(tmp_path)).count() == 0
