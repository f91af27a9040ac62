"""Continuous jobs, and bounded runs of them over a folder of input tables.

Each ``*_stream`` function builds and starts one Structured Streaming query
writing under ``out`` with its checkpoint under ``checkpoint``; starting it
again with the same folders resumes where it stopped, with no loss and no
duplicates. The ``stream_*`` functions of ``(spark, root)`` run such a query
over the whole input with an ``availableNow`` trigger, in a fresh folder
under the session's shared checkpoint folder, and return what it wrote.

Rules that hold readings back until a sensor's own event time has moved
past them (the written rules and the daily means) would keep the last few
minutes of every sensor forever on a bounded input. A bounded run therefore
ends by judging what is still held as if no more came; in a query that runs
for good, the next readings release it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantwatch import workspace
from plantwatch.functions.text import utc_day
from plantwatch.operators import ingest
from plantwatch.operators.alerts import ALERT_COLUMNS
from plantwatch.operators.temperature import mean_of
from plantwatch.sources.tables import FEEDS
from plantwatch.streaming import carried, sinks, sources

DEFAULT_DELAY_SECONDS = 600


@dataclass(frozen=True)
class RunFolders:
    """Folders of one bounded run: outputs and checkpoint."""

    out: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, job: str) -> RunFolders:
        base = workspace.fresh_dir(spark, job)
        return RunFolders(f"{base}/out", f"{base}/checkpoint")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- ingest


def log_ingest_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                      max_files: int | None = sources.MAX_FILES, once: bool = True) -> StreamingQuery:
    """Append the log's readings to ``out/readings`` and its rejects to ``out/rejects``.

    Each distinct ``seq`` is taken once, also when its copies arrive in
    different micro-batches; blank lines are skipped. The new lines of a
    batch are classified once and split into the two tables.
    """
    handler = sinks.KeyedAppend({f"{out}/readings": ingest.accepted_readings,
                                 f"{out}/rejects": ingest.rejects_of},
                                prepare=ingest.classify_lines)
    return start_batches(sources.log_lines(spark, root, max_files), handler, checkpoint,
                         once=once)


def lines_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                 max_files: int | None = sources.MAX_FILES, once: bool = True) -> StreamingQuery:
    """Append each distinct line of the log once to ``out/lines``."""
    handler = sinks.KeyedAppend({f"{out}/lines": lambda batch: batch})
    return start_batches(sources.log_lines(spark, root, max_files), handler, checkpoint, once=once)


def feeds_ingest_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                        max_files: int | None = sources.MAX_FILES, once: bool = True) -> StreamingQuery:
    """Append both feeds' readings to ``out/readings`` and rejects to ``out/rejects``.

    Each ``(feed, seq)`` is taken once across micro-batches.
    """
    handler = sinks.KeyedAppend({
        f"{out}/readings": ingest.ingest_feeds,
        f"{out}/rejects": ingest.feed_rejected_records,
    }, keys=("feed", "seq"))
    return start_batches(sources.feed_records(spark, root, max_files), handler, checkpoint,
                         once=once)


def stream_sensor_log(spark: SparkSession, root: str) -> DataFrame:
    """The log streamed once through, each distinct line kept once."""
    run = RunFolders.fresh(spark, "stream_sensor_log")
    run_to_end(lines_stream(spark, root, run.out, run.checkpoint))
    return sinks.written(spark, f"{run.out}/lines")


def stream_ingest_sensor_log(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the log ingested as a stream."""
    run = RunFolders.fresh(spark, "stream_ingest_sensor_log")
    run_to_end(log_ingest_stream(spark, root, run.out, run.checkpoint))
    return sinks.written(spark, f"{run.out}/readings").select(*ingest.READING_COLUMNS)


def stream_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the log ingested as a stream."""
    run = RunFolders.fresh(spark, "stream_rejected_lines")
    run_to_end(log_ingest_stream(spark, root, run.out, run.checkpoint))
    return sinks.written(spark, f"{run.out}/rejects").select(
        "seq", "source_file", "line_no", "line", "reason")


def stream_ingest_structured_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Readings of both feeds ingested as streams."""
    run = RunFolders.fresh(spark, "stream_ingest_structured_feeds")
    run_to_end(feeds_ingest_stream(spark, root, run.out, run.checkpoint))
    return sinks.written(spark, f"{run.out}/readings").select(*ingest.READING_COLUMNS, "feed")


# ---------------------------------------------------------------- rules


def log_monitor(spark: SparkSession, root: str, monitor: carried.Monitor, checkpoint: str,
                max_files: int | None = sources.MAX_FILES, once: bool = True) -> StreamingQuery:
    """Run a monitor's rules over the streamed log; starting it again with its folders resumes it."""
    lines = sources.stream_table(spark, root, "sensor_log", sources.LOG_SCHEMA, max_files)
    return start_batches(lines.select("seq", "line", "ingested_at"), monitor, checkpoint, once=once)


def watch_log(spark: SparkSession, root: str, job: str, rules: Sequence[carried.Rule], folder: str | None,
              max_files: int | None, **how) -> DataFrame:
    """Run rules over the log as far as it has come, and return all that they found.

    Output and checkpoint are kept in ``folder``: a later run with it goes on
    where this one stopped. By default each run has a new folder.
    """
    folder = folder or workspace.fresh_dir(spark, job)
    monitor = carried.Monitor(f"{folder}/out", rules, **how)
    run_to_end(log_monitor(spark, root, monitor, f"{folder}/checkpoint", max_files))
    monitor.finish(spark)
    return monitor.found(spark)


def stream_block_temperature_alerts(spark: SparkSession, root: str, stall: bool = False, size: int = 3, threshold: float = 3,
                                    folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Count-block temperature rule as a stream, readings taken in order of arrival."""
    rule = carried.BlockTemperature(size, threshold, stall)
    return watch_log(spark, root, "stream_block_temperature_alerts", [rule], folder, max_files,
                     delay_seconds=None, kinds=["temperature"]).select(*ALERT_COLUMNS)


def stream_block_rise_alerts(spark: SparkSession, root: str, size: int = 5, factor: float = 1.01,
                             folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Count-block oil rule as a stream; each full block is judged when it fills."""
    return watch_log(spark, root, "stream_block_rise_alerts", [carried.BlockRise(size, factor)], folder, max_files,
                     delay_seconds=None, kinds=["oil"]).select(*ALERT_COLUMNS)


def stream_temperature_deviation_alerts(spark: SparkSession, root: str, threshold: int = 5,
                                        delay_seconds: int = DEFAULT_DELAY_SECONDS, folder: str | None = None,
                                        max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Written temperature rule as a stream; readings late for their sensor are dropped."""
    return watch_log(spark, root, "stream_temperature_deviation_alerts", [carried.Deviation(threshold)], folder, max_files,
                     delay_seconds=delay_seconds, kinds=["temperature"]).select(*ALERT_COLUMNS)


def stream_rise_alerts(spark: SparkSession, root: str, factor: str = "1.10", run: int = 2,
                       delay_seconds: int = DEFAULT_DELAY_SECONDS, folder: str | None = None,
                       max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Written oil rule as a stream; readings late for their sensor are dropped."""
    return watch_log(spark, root, "stream_rise_alerts", [carried.Rise(factor, run)], folder, max_files,
                     delay_seconds=delay_seconds, kinds=["oil"]).select(*ALERT_COLUMNS)


def stream_spec_monitor(spark: SparkSession, root: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                        folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Both written rules in one stream over the raw log."""
    return watch_log(spark, root, "stream_spec_monitor", [carried.Deviation(), carried.Rise()], folder, max_files,
                     delay_seconds=delay_seconds).select(*ALERT_COLUMNS)


def stream_sensor_outages(spark: SparkSession, root: str, gap_seconds: int = 3600,
                          delay_seconds: int = DEFAULT_DELAY_SECONDS, folder: str | None = None,
                          max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Sensors that fall silent, reported while they are; ``back_ts`` is null until they are back.

    After each micro-batch, ``<folder>/out/ahead`` holds the outages that are
    open or may still change, and ``<folder>/out/found`` the others.
    """
    return watch_log(spark, root, "stream_sensor_outages", [carried.Outages(gap_seconds)], folder, max_files,
                     delay_seconds=delay_seconds, live=True).select("sensor_id", "last_ts", "back_ts")


def stream_block_monitor_two_feeds(spark: SparkSession, root: str, max_files: int | None = sources.MAX_FILES,
                                   folder: str | None = None) -> DataFrame:
    """Both count-block rules and block-report rows over the two feeds as streams.

    The report row of a ``Q7`` block carries ``T7``'s latest block mean, also
    when one feed lags the other. ``folder`` is as for ``watch_log``.
    """
    folder = folder or workspace.fresh_dir(spark, "stream_block_monitor_two_feeds")
    monitor = carried.FeedsMonitor(f"{folder}/out", [carried.BlockMonitor()], FEEDS)
    run_to_end(start_batches(sources.feed_records(spark, root, max_files), monitor, f"{folder}/checkpoint"))
    monitor.finish(spark)
    return monitor.found(spark).select(*ALERT_COLUMNS)


def stream_block_monitor_mixed_log(spark: SparkSession, root: str, ids: Sequence[str] = ("T1", "Q1"),
                                   folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Both count-block rules over the listed sensors of the streamed log.

    The report row takes the latest block mean of any kept sensor, as in the
    single-log job this reproduces.
    """
    return watch_log(spark, root, "stream_block_monitor_mixed_log", [carried.BlockMonitor(group=lambda sensor_id: F.lit(""))],
                     folder, max_files, delay_seconds=None, sensors=ids).select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- daily means


def stream_daily_mean_by_sensor(spark: SparkSession, root: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                                folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Per sensor and day, mean temperature appended once the sensor has passed the day."""
    return watch_log(spark, root, "stream_daily_mean_by_sensor", [carried.SensorDays()], folder, max_files,
                     delay_seconds=delay_seconds, kinds=["temperature"]).select("day", "sensor_id", "n", "mean")


def stream_daily_mean(spark: SparkSession, root: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                      folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Daily mean over all sensors, each day appended once every sensor that still reports has passed it.

    If a sensor unheard of until then reports on such a day, the day is
    appended again; the result has each day's last row.
    """
    found = watch_log(spark, root, "stream_daily_mean", [carried.Days()], folder, max_files,
                      delay_seconds=delay_seconds, kinds=["temperature"])
    return carried.latest(found, ["day"]).select("day", "n", "mean")


class ReplaceTable:
    """``foreachBatch`` step that stores each complete result as ``batch=<id>``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{sinks.BATCH}={batch_id}")

    def latest(self, spark: SparkSession) -> DataFrame | None:
        table = sinks.read_table(spark, self.path)
        if table is None:
            return None
        newest = table.agg(F.max(sinks.BATCH)).first()[0]
        return table.filter(F.col(sinks.BATCH) == newest).drop(sinks.BATCH)


def daily_mean_complete_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                               max_files: int | None = sources.MAX_FILES,
                               once: bool = True) -> StreamingQuery:
    """Daily mean over every accepted reading, the whole table rewritten on each update.

    Copies of a line share ``seq`` and may arrive at any time, as may late
    files, so the state keeps every ``seq``: no watermark may cut it. Use the
    RocksDB state store for long logs.
    """
    lines = (sources.stream_table(spark, root, "sensor_log", sources.LOG_SCHEMA, max_files)
             .dropDuplicates(["seq"]))
    temps = (ingest.classify_lines(lines.select("seq", "line"))
             .filter((F.col("outcome") == ingest.ACCEPTED) & (F.col("kind") == "temperature"))
             .select("ts", F.col("payload").try_cast("decimal(18,6)").alias("value")))
    daily = (temps.groupBy(utc_day(F.col("ts")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("_sum"))
             .select("day", "n", mean_of(F.col("_sum"), F.col("n")).alias("mean")))
    return start_batches(daily, ReplaceTable(out), checkpoint, output_mode="complete", once=once)


def stream_daily_mean_complete(spark: SparkSession, root: str,
                               max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Daily mean over all accepted readings, late ones included, as a replaced table."""
    run = RunFolders.fresh(spark, "stream_daily_mean_complete")
    run_to_end(daily_mean_complete_stream(spark, root, run.out, run.checkpoint, max_files))
    latest = ReplaceTable(run.out).latest(spark)
    if latest is None:
        return spark.createDataFrame([], "day date, n bigint, mean double")
    return latest.select("day", "n", "mean")


def stream_alerts_global_watermark(spark: SparkSession, root: str, delay_seconds: int = DEFAULT_DELAY_SECONDS,
                                   folder: str | None = None, max_files: int | None = sources.MAX_FILES) -> DataFrame:
    """Written-rule alerts with one event-time watermark for all sensors.

    The greatest reading time of the earlier micro-batches, minus the delay,
    decides lateness for every sensor at once, so a sensor that lags the others
    loses readings.
    """
    return watch_log(spark, root, "stream_alerts_global_watermark", [carried.Deviation(), carried.Rise()], folder, max_files,
                     delay_seconds=delay_seconds, shared_clock=True).select(*ALERT_COLUMNS)
