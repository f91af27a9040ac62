"""Rules give the same results however finely the readings are cut into chunks, and parse the log once."""

from __future__ import annotations

import pytest

from plantwatch.operators import ordered
from plantwatch.plans import queries as Q
from plantwatch.plans.context import FeedsContext, LogContext

PLANS = {
    "spec_alerts_log": lambda ctx: Q.spec_alerts(ctx),
    "block_alerts": lambda ctx: Q.block_alerts(ctx),
    "block_report": lambda ctx: Q.block_report_of(ctx),
    "spec_report": lambda ctx: Q.spec_report(ctx),
}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("context", [LogContext, FeedsContext])
def test_chunk_width_changes_nothing(spark, small, name, context):
    one, many = context(spark, small), context(spark, small, rows_per_chunk=500)
    assert one.chunking.seq_width > 4 * many.chunking.seq_width
    assert one.chunking.time_seconds > 4 * many.chunking.time_seconds
    plan = PLANS[name]
    assert plan(one).columns == plan(many).columns
    assert rows(plan(one)) == rows(plan(many))


@pytest.mark.parametrize("query", [Q.block_report, Q.rule_set_alert_comparison, Q.all_alerts_block])
def test_rules_start_from_stored_readings(spark, small, query):
    """The raw log isn't read again by the branches of a rule's plan."""
    assert not [file for file in query(spark, small).inputFiles() if "sensor_log" in file]


@pytest.mark.parametrize("query", [Q.all_alerts_block, Q.block_rise_alerts, Q.block_sustained_rises])
def test_block_rules_get_more_tasks_for_more_readings(spark, small, monkeypatch, query):
    few = query(spark, small)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 150)
    many = query(spark, small)
    assert many.rdd.getNumPartitions() >= 20 > few.rdd.getNumPartitions()
    assert sorted(map(repr, many.collect())) == sorted(map(repr, few.collect()))


def test_spark_does_not_merge_the_tasks_of_many_readings(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64")
    try:
        counted = ordered.spread(spark.range(10_000), 40, "id").groupBy("id").count()
        assert counted.rdd.getNumPartitions() == 40
    finally:
        spark.conf.set(setting, before)


def test_block_rises_keep_their_tasks_under_many_partitions(spark, small, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64")
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 150)
    try:
        assert Q.block_sustained_rises(spark, small).rdd.getNumPartitions() >= 20
    finally:
        spark.conf.set(setting, before)


def test_a_longer_log_is_searched_for_copies_by_more_tasks(spark, small, monkeypatch):
    few = LogContext(spark, small).readings
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 150)
    many = LogContext(spark, small).readings
    assert many.rdd.getNumPartitions() >= 20 > few.rdd.getNumPartitions()
    assert sorted(map(repr, many.collect())) == sorted(map(repr, few.collect()))
