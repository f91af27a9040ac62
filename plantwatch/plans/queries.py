"""Batch queries over a folder of input tables, one function per query.

Each function takes a ``SparkSession`` and the folder holding
``sensor_log``, ``temperature_feed``, ``oil_feed``, ``sensors`` and
``metric_codes`` as ``<name>.parquet``, and returns a DataFrame. Jobs that
must leave tables behind (ingest outputs and quarantines, alerts, stored
reports, report text) write them under the session's shared checkpoint
folder (see ``plantwatch.plans.jobs``) and return what they wrote, read
back; the others return lazy plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import workspace
from plantwatch.functions.text import utc_day
from plantwatch.operators import alerts as A
from plantwatch.operators import blocks as B
from plantwatch.operators import ingest as I
from plantwatch.operators import oil as O
from plantwatch.operators import readings as R
from plantwatch.operators import registry as G
from plantwatch.operators import render as RN
from plantwatch.operators import temperature as TP
from plantwatch.plans import jobs as J
from plantwatch.plans import report as RP
from plantwatch.plans.context import FeedsContext, LogContext, ReadingsContext
from plantwatch.sources import sinks
from plantwatch.sources.tables import Tables, merge_feeds as merge_feed_tables
from plantwatch.streaming.sinks import read_table

# ---------------------------------------------------------------- ingest


def read_sensor_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines, each distinct ``seq`` once, text unchanged."""
    return LogContext(spark, root).lines


def ingest_sensor_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the raw log; malformed lines are set aside.

    Writes the ``readings``, ``temperatures`` and ``oil_metrics`` tables and
    the ``rejects`` quarantine; returns the stored readings.
    """
    out = J.Outputs.of(spark, "ingest_sensor_log", root)
    return J.ingest_log(LogContext(spark, root), out).readings


def rejected_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Malformed log lines with the first failing reason; ``strict`` fails the job on any."""
    return I.rejected_lines(LogContext(spark, root).delivered, strict=strict)


def reject_summary_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines per log file and outcome (accepted, blank or a reject reason)."""
    return I.outcome_counts(LogContext(spark, root).delivered)


def temperature_values(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings of the log with decimal values; writes the ``temperatures`` table."""
    out = J.Outputs.of(spark, "temperature_values", root)
    return J.store(LogContext(spark, root).temperatures, out("temperatures"))


def explode_oil_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row per oil reading of the log and analysed metric; writes the ``oil_metrics`` table."""
    out = J.Outputs.of(spark, "explode_oil_metrics", root)
    return J.store(LogContext(spark, root).oil_metrics, out("oil_metrics"))


def merge_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both structured feeds as one, every row kept."""
    tables = Tables(spark, root)
    return merge_feed_tables(tables.temperature_feed(), tables.oil_feed())


def ingest_structured_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Validated readings of both feeds, with their feed of origin.

    Writes the merged ``readings`` table and the ``rejects`` quarantine;
    returns the stored readings.
    """
    out = J.Outputs.of(spark, "ingest_structured_feeds", root)
    return J.ingest_feeds(FeedsContext(spark, root), out).readings


def feed_rejected_records(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Feed records that fail validation, with their reason; ``strict`` fails the job on any."""
    return I.feed_rejected_records(FeedsContext(spark, root).merged, strict=strict)


def filter_watched_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Readings of sensors on the registry's watch list."""
    ctx = LogContext(spark, root)
    return R.filter_sensors(ctx.readings, R.watched_sensors(ctx.tables.sensors()))


def label_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Oil metric rows with their display labels."""
    ctx = LogContext(spark, root)
    return R.label_metrics(ctx.oil_metrics, ctx.tables.metric_codes())


def late_readings(spark: SparkSession, root: str, delay_seconds: int = 600) -> DataFrame:
    """Readings behind their sensor's own event-time progress by more than the delay."""
    ctx = J.parsed_log(spark, root)
    return R.late_readings(ctx.readings, ctx.chunking.seq(), delay_seconds)


# ---------------------------------------------------------------- written rules


def running_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each temperature reading with the mean of its sensor's earlier readings that day."""
    ctx = J.parsed_log(spark, root)
    return (TP.running_daily_mean(ctx.temperatures, ctx.chunking.time())
            .select("sensor_id", "ts", "seq", "value", "n_before", "baseline"))


def temperature_deviation_alerts(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Written temperature rule: readings far from the day's running mean."""
    ctx = J.parsed_log(spark, root)
    return TP.temperature_deviation_alerts(ctx.temperatures, ctx.chunking.time(), threshold)


def sustained_rises(spark: SparkSession, root: str, factor: str = "1.10", run: int = 2) -> DataFrame:
    """Written oil rule: anchors followed by ``run`` values above ``anchor * factor``."""
    ctx = J.parsed_log(spark, root)
    return O.sustained_rises(ctx.oil_metrics, ctx.chunking.time(), factor, run)


def rise_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First and second alerts of each sustained rise."""
    return O.rise_alerts(sustained_rises(spark, root))


def spec_alerts(ctx: ReadingsContext, threshold: int = 5, factor: str = "1.10",
                run: int = 2) -> DataFrame:
    """Both written-rule alert families over a context's readings."""
    chunk = ctx.chunking.time()
    return A.all_alerts(
        TP.temperature_deviation_alerts(ctx.temperatures, chunk, threshold),
        O.rise_alerts(O.sustained_rises(ctx.oil_metrics, chunk, factor, run)))


def all_alerts_spec(spark: SparkSession, root: str) -> DataFrame:
    """Deviation and sustained-rise alerts of the log as one feed; writes the ``alerts`` table."""
    out = J.Outputs.of(spark, "all_alerts_spec", root)
    return J.store(spec_alerts(J.parsed_log(spark, root)), out("alerts"))


def spec_alerts_two_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule alerts over the two structured feeds.

    Quarantines rejected feed records, then writes the ``alerts`` table.
    """
    out = J.Outputs.of(spark, "spec_alerts_two_feeds", root)
    stored = J.ingest_feeds(FeedsContext(spark, root), out)
    return J.store(spec_alerts(stored), out("alerts"))


def watched_sensor_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule alerts of watched sensors, baselines from all their readings."""
    ctx = J.parsed_log(spark, root)
    return R.filter_sensors(spec_alerts(ctx), R.watched_sensors(ctx.tables.sensors()))


def alert_counts_by_sensor_day(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule alerts per day, sensor, rule and metric."""
    return A.alert_counts_by_sensor_day(spec_alerts(J.parsed_log(spark, root)))


def daily_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per UTC day over all sensors.

    Rebuilds the stored daily report (partitioned by day, the
    store ``daily_report_for_days`` also updates) and returns the stored report.
    """
    report = TP.daily_mean_temperature(LogContext(spark, root).temperatures)
    target = workspace.stable_dir(spark, "daily_report", root)
    sinks.write_results(report, "parquet", target, partition_by=("day",))
    return sinks.read_back(report, target)


def daily_mean_temperature_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per UTC day and sensor."""
    return TP.daily_mean_temperature(LogContext(spark, root).temperatures, by=("sensor_id",))


# ---------------------------------------------------------------- block rules


def count_blocks(spark: SparkSession, root: str, size: int = 3) -> DataFrame:
    """Temperature readings cut into per-sensor blocks of ``size`` in arrival order."""
    ctx = J.parsed_log(spark, root)
    return (ctx.temperature_blocks(size)
            .select("sensor_id", "seq", "ts", "value", "block", "pos", "is_full"))


def block_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each full block of three temperature readings; writes the ``block_means`` table."""
    out = J.Outputs.of(spark, "block_mean_temperature", root)
    return J.store(J.parsed_log(spark, root).block_means(), out("block_means"))


def block_alerts_temperature(ctx: ReadingsContext, stall: bool = False) -> DataFrame:
    return B.block_temperature_alerts(ctx.block_means(), stall=stall)


def block_temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Block rule: a block's last reading more than 3 above the block mean."""
    return block_alerts_temperature(J.parsed_log(spark, root))


def block_temperature_alerts_stalled(spark: SparkSession, root: str) -> DataFrame:
    """Block rule with its freeze after a sensor's first quiet block."""
    return block_alerts_temperature(J.parsed_log(spark, root), stall=True)


def stalled_temperature_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Where the block rule would freeze each temperature sensor."""
    return B.stalled_temperature_sensors(J.parsed_log(spark, root).block_means())


def block_matches(ctx: ReadingsContext) -> DataFrame:
    return B.block_sustained_rises(ctx.full_oil_blocks())


def block_sustained_rises(spark: SparkSession, root: str) -> DataFrame:
    """Block rule for oil: rises of over 1% inside full blocks of five readings."""
    return block_matches(J.parsed_log(spark, root))


def block_rise_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First and second alerts of each block-rule oil match."""
    return B.block_rise_alerts(block_matches(J.parsed_log(spark, root)))


def block_alerts(ctx: ReadingsContext) -> DataFrame:
    return A.all_alerts(block_alerts_temperature(ctx), B.block_rise_alerts(block_matches(ctx)))


def all_alerts_block(spark: SparkSession, root: str) -> DataFrame:
    """Both block-rule alert families as one feed."""
    return block_alerts(J.parsed_log(spark, root))


def block_report_of(ctx: ReadingsContext, group=None) -> DataFrame:
    closings = B.block_closings(ctx.full_oil_blocks())
    return B.block_report(closings, ctx.block_means(), ctx.chunking.seq(), group)


def block_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest temperature block mean of the paired sensor at each full oil block."""
    return block_report_of(J.parsed_log(spark, root))


def block_report_global(spark: SparkSession, root: str) -> DataFrame:
    """Latest temperature block mean of any sensor at each full oil block."""
    return block_report_of(J.parsed_log(spark, root), group=F.lit(""))


def rule_set_alert_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per sensor and day under the written rules and under the block rules."""
    ctx = J.parsed_log(spark, root)
    return A.compare_rule_sets(spec_alerts(ctx), block_alerts(ctx))


# ---------------------------------------------------------------- rendering


def labelled(alerts: DataFrame, ctx: ReadingsContext) -> DataFrame:
    return R.label_metrics(alerts, ctx.tables.metric_codes())


def render_temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule temperature alerts as text lines."""
    return RN.render_temperature_alerts(temperature_deviation_alerts(spark, root))


def render_block_temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Block-rule temperature alerts as the original job prints them."""
    return RN.render_block_temperature_alerts(block_temperature_alerts(spark, root))


def render_oil_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule oil alerts as labelled text lines."""
    ctx = J.parsed_log(spark, root)
    chunk = ctx.chunking.time()
    alerts = O.rise_alerts(O.sustained_rises(ctx.oil_metrics, chunk))
    return RN.render_oil_alerts(labelled(alerts, ctx))


def render_block_oil_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Block-rule oil alerts as labelled text lines."""
    ctx = J.parsed_log(spark, root)
    return RN.render_oil_alerts(labelled(B.block_rise_alerts(block_matches(ctx)), ctx))


def render_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """One report line per day with the day's mean temperature."""
    return RN.render_daily_report(TP.daily_mean_temperature(LogContext(spark, root).temperatures))


def render_block_report(spark: SparkSession, root: str) -> DataFrame:
    """Block-report rows as report lines, ``null`` for a missing mean."""
    return RN.render_block_report(block_report(spark, root))


def render_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings written back as record text."""
    return RN.render_readings(LogContext(spark, root).readings)


# ---------------------------------------------------------------- reports


def spec_report_of(ctx: ReadingsContext, alerts: DataFrame, daily: DataFrame) -> DataFrame:
    """The requirement's report from written-rule alerts and daily means."""
    return RP.assemble_report(
        ctx.spark,
        RN.render_temperature_alerts(alerts.filter(F.col("rule") == "deviation")),
        RP.render_oil_lines(labelled(alerts.filter(F.col("rule") != "deviation"), ctx)),
        RN.render_daily_report(daily),
        ctx.chunking.seq_width)


def spec_report(ctx: ReadingsContext) -> DataFrame:
    return spec_report_of(ctx, spec_alerts(ctx), TP.daily_mean_temperature(ctx.temperatures))


def assemble_report(spark: SparkSession, root: str) -> DataFrame:
    """The requirement's report: headings, alerts and daily means as ``section, rank, line``."""
    return spec_report(J.parsed_log(spark, root))


def spec_alert_report(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end written-rule report over the raw log.

    Validates the log (stored readings, rejects quarantined), writes the
    ``alerts`` and ``daily_report`` tables, then assembles the report from
    them and writes it as a table and as text in ``(section, rank)`` order.
    Returns the stored report.
    """
    out = J.Outputs.of(spark, "spec_alert_report", root)
    stored = J.ingest_log(LogContext(spark, root), out, series=False)
    alerts = J.store(spec_alerts(stored), out("alerts"))
    daily = J.store(TP.daily_mean_temperature(stored.temperatures), out("daily_report"))
    report = J.store(spec_report_of(stored, alerts, daily), out("report"))
    J.store_text(report, ("section", "rank"), out("report_text"))
    return report


def daily_lines(daily: DataFrame) -> DataFrame:
    return daily.select("day", "n", "mean",
                        RN.report_line(F.col("day"), F.col("mean")).alias("line"))


def daily_temperature_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean temperature with its report line.

    Validates the log with rejects quarantined, then writes the report as a
    table and as text, one line per day in day order.
    """
    out = J.Outputs.of(spark, "daily_temperature_report", root)
    stored = J.ingest_log(LogContext(spark, root), out, series=False)
    report = J.store(daily_lines(TP.daily_mean_temperature(stored.temperatures)), out("report"))
    J.store_text(report, ("day",), out("report_text"))
    return report


def block_rule_lines(ctx: ReadingsContext, group=None) -> DataFrame:
    temp_lines = RN.render_block_temperature_alerts(block_alerts_temperature(ctx))
    oil_lines = RP.render_oil_lines(labelled(B.block_rise_alerts(block_matches(ctx)), ctx))
    report_lines = RN.render_block_report(block_report_of(ctx, group))
    return RP.block_rule_output(temp_lines, oil_lines, report_lines)


def stored_block_output(lines: DataFrame, out: J.Outputs) -> DataFrame:
    """Write block-rule output as a table and as text in ``(emit_seq, line_order)`` order."""
    stored = J.store(lines, out("output"))
    J.store_text(stored, ("emit_seq", "line_order"), out("output_text"))
    return stored


def block_rule_report_two_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The two-feed block-rule job: alert and block-report lines in arrival order.

    Quarantines rejected feed records first; returns the stored output.
    """
    out = J.Outputs.of(spark, "block_rule_report_two_feeds", root)
    stored = J.ingest_feeds(FeedsContext(spark, root), out)
    return stored_block_output(block_rule_lines(stored), out)


def block_rule_report_mixed_log(spark: SparkSession, root: str,
                                ids: tuple[str, ...] = ("T1", "Q1")) -> DataFrame:
    """The single-log block-rule job over the listed sensors only.

    Quarantines rejected lines of the whole log first; the report carries
    the latest block mean of any kept temperature sensor.
    """
    out = J.Outputs.of(spark, "block_rule_report_mixed_log", root)
    stored = J.ingest_log(LogContext(spark, root), out, series=False)
    return stored_block_output(block_rule_lines(J.restricted(stored, ids), group=F.lit("")), out)


# ---------------------------------------------------------------- stored outputs


def daily_report_for_days(spark: SparkSession, root: str,
                          first_day: str | dt.date = "2026-03-09",
                          last_day: str | dt.date = "2026-03-15") -> DataFrame:
    """Recompute the daily report for ``first_day..last_day`` and replace those days in storage.

    Only readings with ``ts`` on those days are aggregated. The stored
    report is partitioned by day; the write replaces only the partitions of
    the recomputed days and leaves the others as they are.
    """
    low, high = F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")
    temperatures = LogContext(spark, root).temperatures
    means = TP.daily_mean_temperature(temperatures.filter(utc_day(F.col("ts")).between(low, high)))
    # A day without readings gets a row of its own, which replaces what an earlier run stored for it.
    asked = spark.range(1).select(F.explode(F.sequence(low, high)).alias("day"))
    days = asked.join(means, "day", "left").select(*means.columns)
    target = workspace.stable_dir(spark, "daily_report", root)
    sinks.replace_days(days, target)
    return (sinks.read_back(days, target).filter(F.col("day").between(low, high) & F.col("n").isNotNull())
            .select(*days.columns))


def export_alert_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the written-rule alerts as a day-partitioned table and as text; return what was written."""
    ctx = J.parsed_log(spark, root)
    alerts = spec_alerts(ctx)
    target = workspace.stable_dir(spark, "alert_export", root)
    return sinks.export_alerts(alerts, ctx.tables.metric_codes(), target)


def unregistered_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings per day of ids missing from the registry, to find gateways that report under wrong ids."""
    ctx = LogContext(spark, root)
    lines = I.classify_lines(ctx.delivered.select("seq", "source_file", "line").distinct())
    return G.unregistered_sensor_readings(lines.where(F.col("outcome") == I.ACCEPTED), ctx.tables.sensors())


def silent_sensors(spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 3, 9),
                   last_day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """In-service sensors without a reading over a range of days, to find dead or disconnected ones."""
    ctx = LogContext(spark, root)
    return G.silent_sensors(ctx.readings, ctx.tables.sensors(), first_day, last_day)


def alert_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long after its reading each written-rule alert could be raised, to size a stream's delay."""
    ctx = J.parsed_log(spark, root)
    return A.alert_latency(spec_alerts(ctx), ctx.tables.sensor_log())


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule alerts that follow each other within an hour at one spot, merged into incidents."""
    ctx, out = J.parsed_log(spark, root), J.Outputs.of(spark, "alert_incidents", root)
    return A.alert_incidents(J.store(A.alerts_by_spot(spec_alerts(ctx)), out("alerts_by_spot")), ctx.chunking.time())


def false_alerts_from_resends(spark: SparkSession, root: str) -> DataFrame:
    """Written-rule alerts that exist or are missing only because readings were sent again."""
    ctx = J.parsed_log(spark, root)
    once = J.StoredContext(ctx, J.store(R.first_sendings(ctx.readings), workspace.fresh_dir(spark, "readings")))
    return A.found_in_one(spec_alerts(ctx), spec_alerts(once), ["sensor_id", "ts", "rule", "metric"], "false", "missed")


def reconcile_live_alerts(spark: SparkSession, root: str, delay_seconds: int = 600) -> DataFrame:
    """Written-rule alerts that a continuous monitor misses or raises wrongly, as it drops late readings."""
    ctx = J.parsed_log(spark, root)
    on_time = R.on_time_readings(ctx.readings, ctx.chunking.seq(), delay_seconds)
    live = J.StoredContext(ctx, J.store(on_time, workspace.fresh_dir(spark, "readings")))
    live.chunking = ctx.chunking  # cut for more readings than these, so it suits them
    return A.found_in_one(spec_alerts(ctx), spec_alerts(live), ["sensor_id", "ts", "seq", "rule", "metric"], "missed", "false")


def plant_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily report per plant and production unit: sensors heard, mean temperature and alerts."""
    ctx = J.parsed_log(spark, root)
    return G.unit_days(ctx.readings, spec_alerts(ctx), ctx.tables.sensors())


def daily_report_revisions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How late readings changed days already reported, from sums stored for each day of arrival.

    With the ``folder`` of an earlier run, only lines that arrived on its last
    day or later are read, and replace what is stored for their days.
    """
    folder = folder or workspace.fresh_dir(spark, "daily_report_revisions")
    log = Tables(spark, root).sensor_log().select("seq", "line", "ingested_at")
    sums = "day date, added bigint, total decimal(38,6), arrived_on date"
    stored = read_table(spark, folder)
    if stored is not None:
        last = stored.agg(F.unix_date(F.max("arrived_on"))).first()[0]
        log = log.where(F.col("ingested_at") >= F.timestamp_seconds(F.lit(last * 86400)))
    accepted = I.classify_lines(log.distinct()).where(F.col("outcome") == I.ACCEPTED)
    temperatures = R.temperature_values(accepted, extra=("ingested_at",))
    new = TP.arrived_sums(temperatures).select("day", "added", F.col("total").cast("decimal(38,6)").alias("total"), "arrived_on")
    sinks.write_results(new, "parquet", folder, partition_by=("arrived_on",), keep_partitions=True)
    return TP.report_revisions(spark.read.schema(sums).parquet(folder))


def ingest_mapped_table(spark: SparkSession, root: str) -> DataFrame:
    """Readings of both feeds, each read as a plain table whose columns are named."""
    tables = Tables(spark, root)
    records = (I.mapped_records(tables.temperature_feed(), "sensor_id", "sensor_time", "value", feed="temperature_feed")
               .unionByName(I.mapped_records(tables.oil_feed(), "sensor_id", "sensor_time", "payload", feed="oil_feed")))
    return I.ingest_feeds(records)


def recover_rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings recovered from the quarantine: glued records and full-width characters.

    Writes the recovered ``readings`` and, as ``rejects``, the lines that stay
    in quarantine with their reason; returns the readings.
    """
    out = J.Outputs.of(spark, "recover_rejected_readings", root)
    rejects = J.store(rejected_lines(spark, root), workspace.fresh_dir(spark, "rejects"))
    recovered = J.store(I.recover_readings(rejects), out("readings"))
    J.store(rejects.join(recovered, "seq", "left_anti").select(*rejects.columns), out("rejects"))
    return recovered
