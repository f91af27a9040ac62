"""From text to text: log files come in, alert and report lines go out while the log is still growing.

Lines are taken in the order in which their files arrive, files that are taken
together by name, and each file's lines from the top. Gateways should therefore
name files so that later ones sort after earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import workspace
from plantwatch.operators import render
from plantwatch.operators.readings import label_metrics
from plantwatch.sources import tables
from plantwatch.streaming import carried, jobs, sinks

TEMPERATURE_ALERTS, OIL_ALERTS, REPORT = 1, 2, 3  # sections of the output
BATCH_LINES = 1 << 40  # numbers kept for the lines of one micro-batch


class DaysSoFar(carried.Days):
    """The mean of every day so far. Nothing is final before the log ends, so all of it is given anew each time."""

    outputs = carried.Days.outputs
    carries = {"days": carried.Days.carries["days"]}

    def judge(self, complete, carried_tables, chunk, now):
        return complete.sparkSession.createDataFrame([], self.outputs), {"days": self.sums(complete, carried_tables["days"])}

    def foresee(self, held, carried_tables, chunk, now):
        return self.rows(self.sums(held, carried_tables["days"]))


class TextMonitor(carried.Monitor):
    """Runs the written rules over streamed text lines and writes their lines to text files.

    ``<out>/found/batch=<id>/section=<n>`` holds lines that stay, those of each
    batch in order; a batch that is run again replaces its own files.
    ``<out>/ahead`` holds the report so far and alerts of the last minutes that
    may still change, and is replaced after every batch.
    """

    def __init__(self, out: str, metric_codes: DataFrame, delay_seconds: int = jobs.DEFAULT_DELAY_SECONDS):
        super().__init__(out, [carried.Deviation(), carried.Rise(), DaysSoFar()], delay_seconds, live=True)
        self.metric_codes = metric_codes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        numbered = tables.number_lines(batch)
        super().__call__(numbered.withColumn("seq", F.col("seq") + batch_id * BATCH_LINES), batch_id)

    def _write(self, found: Sequence[DataFrame], path: str) -> None:
        deviations, rises, days = found
        rises = label_metrics(rises, self.metric_codes)
        sections = [
            (TEMPERATURE_ALERTS, render.render_temperature_alerts(deviations), F.struct("seq")),
            (OIL_ALERTS, render.render_oil_alerts(rises, keep=("emit_seq",)), F.struct("emit_seq", "metric", "anchor_seq", "ordinal")),
            (REPORT, render.render_daily_report(days), F.struct("day"))]
        for number, lines, place in sections:
            # Stored first, as finding where to cut an ordered table would compute its rows twice.
            stored = sinks.stored(lines.select("line", place.alias("place")), f"{self.out}/unordered/{number}")
            stored.orderBy("place").select("line").write.mode("overwrite").text(f"{path}/section={number}")

    def found(self, spark: SparkSession) -> DataFrame:
        parts = [spark.read.schema(f"line string{more}, section int").text(f"{self.out}/{name}").select("section", "line")
                 for name, more in (("found", f", {sinks.BATCH} bigint"), ("ahead", ""))]
        return parts[0].unionByName(parts[1])


def watch_text(spark: SparkSession, path: str, metric_codes: DataFrame, folder: str | None = None,
               delay_seconds: int = jobs.DEFAULT_DELAY_SECONDS, max_files: int | None = jobs.sources.MAX_FILES) -> DataFrame:
    """Take what has arrived at ``path`` and return all output lines as ``section, line``.

    Sections are 1 for temperature alerts, 2 for oil alerts and 3 for the daily
    report. With the ``folder`` of an earlier run, only new files are read.
    """
    folder = folder or workspace.fresh_dir(spark, "text_monitor")
    monitor = TextMonitor(f"{folder}/out", metric_codes, delay_seconds)
    scan = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    jobs.run_to_end(jobs.start_batches(tables.text_rows(scan.text(path)), monitor, f"{folder}/checkpoint"))
    return monitor.found(spark)
