"""The shared alert shape and operators over alert feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.text import utc_day
from plantwatch.operators import ordered

ALERT_COLUMNS = ("sensor_id", "ts", "seq", "rule", "metric", "value", "value_text",
                 "baseline", "direction", "ordinal", "anchor_seq", "emit_seq")

ALERT_TYPES = {
    "sensor_id": "string", "ts": "timestamp", "seq": "bigint", "rule": "string",
    "metric": "string", "value": "double", "value_text": "string", "baseline": "double",
    "direction": "string", "ordinal": "int", "anchor_seq": "bigint", "emit_seq": "bigint",
}

ALERT_DDL = ", ".join(f"{name} {kind}" for name, kind in ALERT_TYPES.items())


def alert_rows(**columns: Column) -> list[Column]:
    """Select list in the alert shape; columns not given are typed nulls."""
    out = []
    for name in ALERT_COLUMNS:
        col = columns.get(name, F.lit(None))
        out.append(col.cast(ALERT_TYPES[name]).alias(name))
    return out


def all_alerts(*families: DataFrame) -> DataFrame:
    """One alert feed from several families (all in the alert shape); nothing merged."""
    first, *rest = families
    out = first.select(*ALERT_COLUMNS)
    for other in rest:
        out = out.unionByName(other.select(*ALERT_COLUMNS))
    return out


def alert_counts_by_sensor_day(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day, sensor, rule and metric (null metric is its own group)."""
    return (alerts.groupBy(utc_day(F.col("ts")).alias("day"), "sensor_id", "rule", "metric")
            .agg(F.count(F.lit(1)).alias("n")))


def compare_rule_sets(spec_alerts: DataFrame, block_alerts: DataFrame) -> DataFrame:
    """Alerts per sensor and UTC day under each rule set, zero when none.

    Both feeds are tagged and aggregated together, so one shuffle serves both
    counts and no full outer join is needed.
    """
    tagged = (spec_alerts.select("sensor_id", "ts", F.lit(1).alias("_spec"), F.lit(0).alias("_block"))
              .unionByName(block_alerts.select("sensor_id", "ts", F.lit(0).alias("_spec"),
                                               F.lit(1).alias("_block"))))
    return (tagged.groupBy("sensor_id", utc_day(F.col("ts")).alias("day"))
            .agg(F.sum("_spec").cast("long").alias("spec_alerts"),
                 F.sum("_block").cast("long").alias("block_alerts")))


def found_in_one(first: DataFrame, second: DataFrame, by: Sequence[str], only_first: str, only_second: str) -> DataFrame:
    """Alerts that just one of two feeds has, told apart by ``by``, with ``outcome`` naming the feed.

    Null equals null, as in grouping, and alerts alike in ``by`` count as one.
    Both feeds are grouped together, so neither is joined with the other.
    """
    tagged = first.select(*by, F.lit(True).alias("_first")).unionByName(second.select(*by, F.lit(False).alias("_first")))
    sides = tagged.groupBy(*by).agg(F.bool_or("_first").alias("_in_first"), F.bool_and("_first").alias("_only_first"))
    return (sides.where(~F.col("_in_first") | F.col("_only_first"))
            .select(*by, F.when(F.col("_only_first"), only_first).otherwise(only_second).alias("outcome")))


def alert_latency(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Time from each alerting reading to the arrival of the line that completed its rule.

    A sustained rise is complete when the last of its anchor and raised
    readings has arrived, in whatever order they come; any other alert is
    complete with its own reading. ``log`` has ``seq, ingested_at``, copies
    included. A reading dated ahead of its arrival has a negative latency.
    """
    match = Window.partitionBy("rule", "metric", F.coalesce("anchor_seq", "seq"))
    completed = (alerts.select("sensor_id", "ts", "seq", "rule", "metric", "anchor_seq", "ordinal")
                 .withColumn("completed_seq", F.greatest("anchor_seq", F.max("seq").over(match))))
    arrivals = log.select(F.col("seq").alias("completed_seq"), F.col("ingested_at").alias("completed_at"))
    return (completed.join(arrivals, "completed_seq").distinct()
            .select(*completed.columns, "completed_at",
                    (F.unix_micros("completed_at") - F.unix_micros("ts")).alias("latency_us")))


def alerts_by_spot(alerts: DataFrame) -> DataFrame:
    """Alerts of both written rules per ``spot`` and time; ``T7`` and ``Q7`` sit at spot 7."""
    return (alerts.groupBy(F.expr("substring(sensor_id, 2)").alias("spot"), "ts")
            .agg(F.count_if(F.col("rule") == "deviation").alias("temperature_alerts"),
                 F.count_if(F.col("rule") == "rise").alias("oil_alerts")))


def alert_incidents(by_spot: DataFrame, time_chunk: Column | None, gap_seconds: int = 3600) -> DataFrame:
    """Merge a spot's alerts (see ``alerts_by_spot``) into incidents.

    An alert more than ``gap_seconds`` after the one before it starts a new incident.
    """
    before = ordered.running_totals(by_spot, ["spot"], ["ts"], time_chunk, maxima={"_before": F.col("ts")})
    apart = F.unix_micros("ts") - F.unix_micros("_before") > gap_seconds * 1_000_000
    starts = before.withColumn("_starts", F.when(apart, 1).otherwise(0)).drop("_before")
    numbered = ordered.running_totals(starts, ["spot"], ["ts"], time_chunk, sums={"_incident": F.col("_starts")},
                                      include_current=True)
    return (numbered.groupBy("spot", "_incident")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                 F.sum("temperature_alerts").alias("temperature_alerts"), F.sum("oil_alerts").alias("oil_alerts"))
            .drop("_incident"))
