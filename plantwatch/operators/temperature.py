"""The written temperature rules: running daily mean, deviation alerts, daily means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions.text import utc_day
from plantwatch.operators import ordered
from plantwatch.operators.alerts import alert_rows


def mean_of(total: Column, n: Column) -> Column:
    """An exact decimal sum divided by a count, as a double."""
    return total.cast("double") / n.cast("double")


def running_daily_mean(temperatures: DataFrame, time_chunk: Column) -> DataFrame:
    """Each reading with the mean of the sensor's earlier readings that day.

    Day is the UTC date of ``ts``. Within ``(sensor_id, day)``, readings are
    ordered by ``(ts, seq)``. Adds ``n_before``, the exact ``sum_before``
    (decimal) and ``baseline`` (null when there is no earlier reading).
    ``time_chunk`` is a time bucket of ``ts`` that splits hot sensor-days.
    """
    scanned = ordered.running_totals(
        temperatures.withColumn("day", utc_day(F.col("ts"))),
        ["sensor_id", "day"], ["ts", "seq"], time_chunk,
        sums={"sum_before": F.col("value")}, counts={"n_before": F.col("value")})
    return scanned.withColumn(
        "baseline", F.when(F.col("n_before") > 0, mean_of(F.col("sum_before"), F.col("n_before"))))


def deviation_alerts(with_mean: DataFrame, threshold: int | str = 5) -> DataFrame:
    """Alerts where a reading differs from its running daily mean by more than ``threshold``.

    Decided exactly in decimals: ``|value * n - sum| > threshold * n``.
    ``high`` when above the mean, else ``low``. Input: ``running_daily_mean``.
    """
    limit = F.lit(str(threshold)).cast("decimal(18,6)")
    n = F.col("n_before")
    gap = F.col("value") * n - F.col("sum_before")
    return (with_mean.filter((n > 0) & (F.abs(gap) > limit * n))
            .select(*alert_rows(
                sensor_id=F.col("sensor_id"), ts=F.col("ts"), seq=F.col("seq"),
                rule=F.lit("deviation"), value=F.col("value"), value_text=F.col("value_text"),
                baseline=F.col("baseline"),
                direction=F.when(gap > 0, F.lit("high")).otherwise(F.lit("low")),
                emit_seq=F.col("seq"))))


def temperature_deviation_alerts(temperatures: DataFrame, time_chunk: Column,
                                 threshold: int | str = 5) -> DataFrame:
    """The written temperature rule over typed temperature readings."""
    return deviation_alerts(running_daily_mean(temperatures, time_chunk), threshold)


def daily_mean_temperature(temperatures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean temperature per UTC day (and ``by`` columns): ``day, *by, n, mean``.

    Partial sums combine map-side, so the shuffle carries one row per
    partition and group.
    """
    return (temperatures.groupBy(utc_day(F.col("ts")).alias("day"), *by)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("_sum"))
            .select("day", *by, "n", mean_of(F.col("_sum"), F.col("n")).alias("mean")))


def arrived_sums(temperatures: DataFrame) -> DataFrame:
    """Sums of temperatures by the UTC day they arrived on (``ingested_at``) and the day they belong to."""
    return (temperatures.groupBy(utc_day(F.col("ingested_at")).alias("arrived_on"), utc_day(F.col("ts")).alias("day"))
            .agg(F.count("*").alias("added"), F.sum("value").alias("total")))


def report_revisions(sums: DataFrame) -> DataFrame:
    """Each day's mean as it stood after every day on which readings of it arrived (see ``arrived_sums``).

    The sums hold a few rows a day, whatever the number of readings.
    """
    so_far = Window.partitionBy("day").orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, 0)
    n, total = F.sum("added").over(so_far), F.sum("total").over(so_far)
    return sums.select("arrived_on", "day", "added", n.alias("n"), mean_of(total, n).alias("mean"))
