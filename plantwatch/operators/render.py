"""Alert, report and reading rows written as the text lines users read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import text as T


def render_temperature_alerts(alerts: DataFrame, separator: str = "; ",
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """``{id},{time},{value}; 温度过高`` or ``温度过低``: ``seq, line``.

    The value keeps its input spelling. The block rules print no space
    after the semicolon; pass ``separator=";"`` for them. ``keep`` names
    more input columns to carry along.
    """
    verdict = (F.when(F.col("direction") == "low", F.lit(T.TEMPERATURE_TOO_LOW))
               .otherwise(F.lit(T.TEMPERATURE_TOO_HIGH)))
    line = F.concat(F.col("sensor_id"), F.lit(","), T.utc_time_text(F.col("ts")), F.lit(","),
                    F.col("value_text"), F.lit(separator), verdict)
    return alerts.select("seq", *keep, line.alias("line"))


def render_block_temperature_alerts(alerts: DataFrame) -> DataFrame:
    """Block-rule temperature alerts, with no space after the semicolon."""
    return render_temperature_alerts(alerts, separator=";")


def render_oil_alerts(labelled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``{id},{time},{label}:{value} {nth}{label}过高``: ``anchor_seq, metric, ordinal, line``.

    Input: rise alerts with a ``label`` column (see ``label_metrics``). The
    value is printed as a Java double: ``48.9``, ``103.0``, ``1.0E-5``.
    ``keep`` names more input columns to carry along.
    """
    label = F.col("label")
    line = F.concat(F.col("sensor_id"), F.lit(","), T.utc_time_text(F.col("ts")), F.lit(","),
                    label, F.lit(":"), T.double_text(F.col("value")), F.lit(" "),
                    T.nth_time(F.col("ordinal")), label, F.lit(T.TOO_HIGH))
    return labelled.select("anchor_seq", "metric", "ordinal", *keep, line.alias("line"))


def report_line(day, mean) -> F.Column:
    """``温度：{yyyy-MM-dd} {mean}``, the mean with two decimals or ``null``."""
    return F.concat(F.lit(T.REPORT_PREFIX), F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    F.coalesce(T.two_decimals(mean), F.lit("null")))


def render_daily_report(report: DataFrame) -> DataFrame:
    """One report line per day: ``day, line``."""
    return report.select("day", report_line(F.col("day"), F.col("mean")).alias("line"))


def render_block_report(report: DataFrame) -> DataFrame:
    """One report line per full oil block: ``seq, line``; a missing mean prints ``null``."""
    return report.select("seq", report_line(F.col("day"), F.col("mean")).alias("line"))


def render_readings(readings: DataFrame, terminator: str = ";") -> DataFrame:
    """Readings back to record text ``{id},{time},{payload}{terminator}``: ``seq, line``."""
    line = F.concat(F.col("sensor_id"), F.lit(","), T.utc_time_text(F.col("ts")), F.lit(","),
                    F.col("payload"), F.lit(terminator))
    return readings.select("seq", line.alias("line"))
