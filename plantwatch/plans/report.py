"""Ordered report text: the written requirement's report and the block jobs' output.

Line order is stated as data (``section, rank`` or ``emit_seq, line_order``)
so any reader sorts by it; no step collects lines to the driver. Ranks
that run across a whole section use the chunked row numbering, so a large
section is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantwatch.functions import text as T
from plantwatch.operators import ordered, render
from plantwatch.operators.readings import ANALYSED_METRICS

REPORT_COLUMNS = ("section", "rank", "line")
BLOCK_OUTPUT_COLUMNS = ("emit_seq", "line_order", "line")


def metric_rank(metric: Column) -> Column:
    """AB, AE and CE first, in that order; other codes after them."""
    out = F.lit(len(ANALYSED_METRICS))
    for i, code in reversed(list(enumerate(ANALYSED_METRICS))):
        out = F.when(metric == code, F.lit(i)).otherwise(out)
    return out


def render_oil_lines(labelled_alerts: DataFrame) -> DataFrame:
    """Rendered oil alert lines with the ``emit_seq`` that orders them."""
    return render.render_oil_alerts(labelled_alerts, keep=("emit_seq",))


def headings(spark: SparkSession) -> DataFrame:
    rows = [(0, 1, T.HEADING_OUTPUT), (0, 2, T.HEADING_ALERTS), (3, 0, T.HEADING_REPORT)]
    return spark.createDataFrame(rows, "section int, rank bigint, line string")


def assemble_report(spark: SparkSession, temperature_lines: DataFrame, oil_lines: DataFrame,
                    day_lines: DataFrame, seq_width: int) -> DataFrame:
    """Headings, temperature alerts, oil alerts and report lines as ``section, rank, line``.

    Section 1 is ranked by ``seq``; section 2 by ``(emit_seq, metric with
    AB, AE, CE first, anchor_seq, ordinal)``; section 3 by ``day`` after its
    heading. ``oil_lines`` carries ``emit_seq, metric, anchor_seq, ordinal, line``.
    """
    temps = ordered.number_rows(
        temperature_lines.select("seq", "line").withColumn("section", F.lit(1)),
        ["section"], ["seq"], ordered.seq_chunk(F.col("seq"), seq_width), out="rank")
    oils = ordered.number_rows(
        oil_lines.withColumn("section", F.lit(2)).withColumn("_m", metric_rank(F.col("metric"))),
        ["section"], ["emit_seq", "_m", "metric", "anchor_seq", "ordinal"],
        ordered.seq_chunk(F.col("emit_seq"), seq_width), out="rank")
    days = ordered.number_rows(
        day_lines.select("day", "line").withColumn("section", F.lit(3)),
        ["section"], ["day"], F.floor(F.unix_date("day") / F.lit(4096)), out="rank")
    parts = [headings(spark)] + [df.select(*REPORT_COLUMNS) for df in (temps, oils, days)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("section").cast("int"), F.col("rank").cast("long"), "line")


def block_rule_output(temperature_alert_lines: DataFrame, oil_alert_lines: DataFrame,
                      report_lines: DataFrame) -> DataFrame:
    """Block-rule output lines as ``emit_seq, line_order, line``.

    Temperature alerts are released by their block's closing reading. Each
    full oil block releases its alerts (by metric AB, AE, CE, then anchor,
    then ordinal) and then its report line. A release holds a handful of
    lines, so numbering them per ``emit_seq`` is a small window.
    """
    temps = temperature_alert_lines.select(
        F.col("seq").alias("emit_seq"), F.lit(0).alias("_part"), F.lit(0).alias("_m"),
        F.lit(None).cast("string").alias("metric"), F.lit(None).cast("long").alias("anchor_seq"),
        F.lit(None).cast("int").alias("ordinal"), "line")
    oils = oil_alert_lines.select(
        "emit_seq", F.lit(1).alias("_part"), metric_rank(F.col("metric")).alias("_m"),
        "metric", "anchor_seq", "ordinal", "line")
    reports = report_lines.select(
        F.col("seq").alias("emit_seq"), F.lit(2).alias("_part"), F.lit(0).alias("_m"),
        F.lit(None).cast("string").alias("metric"), F.lit(None).cast("long").alias("anchor_seq"),
        F.lit(None).cast("int").alias("ordinal"), "line")
    w = Window.partitionBy("emit_seq").orderBy("_part", "_m", "metric", "anchor_seq", "ordinal")
    return (temps.unionByName(oils).unionByName(reports)
            .select("emit_seq", F.row_number().over(w).cast("int").alias("line_order"), "line"))
