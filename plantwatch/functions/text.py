"""Column expressions that format values for report and alert lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text printed by the reports, as the requirement spells it.
TOO_HIGH = "过高"            # "too high"
TEMPERATURE_TOO_HIGH = "温度过高"  # "temperature too high"
TEMPERATURE_TOO_LOW = "温度过低"   # "temperature too low"
REPORT_PREFIX = "温度："      # "temperature:" with a full-width colon
FIRST_TIME = "第一次"         # "first time"
SECOND_TIME = "第二次"        # "second time"

# Headings of the assembled report: "output:", "anomaly results:", "report results:".
HEADING_OUTPUT = "输出："
HEADING_ALERTS = "异常检测结果："
HEADING_REPORT = "报表结果："

def utc_time_text(ts: Column) -> Column:
    """An instant written as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    clock = [F.lpad((part % 60 if k else part).cast("int").cast("string"), 2, "0")
             for k, part in enumerate((F.floor(second / 3600), F.floor(second / 60), second))]
    return F.concat(utc_day(ts).cast("string"), F.lit(" "), F.concat_ws(":", *clock))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))


def double_text(value: Column) -> Column:
    """A double spelled as Java prints it: ``48.9``, ``103.0``, ``1.0E-5``, ``1.2345678E7``."""
    return value.cast("double").cast("string")


def two_decimals(value: Column) -> Column:
    """Two decimals, half-even on the double's exact value, no leading zero below 1.

    25.125 gives ``25.12`` and 0.5 gives ``.50``; this is the ``#.00`` pattern.
    """
    return F.call_function("format_number", value.cast("double"), F.lit("#.00"))


def nth_time(ordinal: Column) -> Column:
    """``第一次`` for 1, ``第二次`` for 2, ``第{n}次`` above."""
    return (
        F.when(ordinal == 1, F.lit(FIRST_TIME))
        .when(ordinal == 2, F.lit(SECOND_TIME))
        .otherwise(F.concat(F.lit("第"), ordinal.cast("string"), F.lit("次")))
    )
