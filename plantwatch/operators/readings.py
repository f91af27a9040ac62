"""Typed series derived from readings: temperatures, oil metrics, filters, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions import parsing as P
from plantwatch.operators import ordered

ANALYSED_METRICS = ("AB", "AE", "CE")
TEMPERATURE_COLUMNS = ("sensor_id", "ts", "seq", "value", "value_text")
OIL_METRIC_COLUMNS = ("sensor_id", "ts", "seq", "metric", "value", "value_text")


def temperature_values(readings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Temperature readings with ``value`` as ``decimal(18,6)`` and the text as given; ``extra`` columns are kept."""
    return (readings.filter(F.col("kind") == "temperature")
            .select("sensor_id", "ts", "seq",
                    P.to_value(F.col("payload")).alias("value"),
                    F.col("payload").alias("value_text"), *extra))


def explode_oil_metrics(readings: DataFrame,
                        metrics: Sequence[str] = ANALYSED_METRICS,
                        extra: Sequence[str] = ()) -> DataFrame:
    """One row per oil reading and analysed metric code (exact, case-sensitive).

    Pairs are matched by code, so their order does not matter; a missing code
    gives no row and other codes are dropped. ``extra`` names more input
    columns to carry along.
    """
    pair = F.explode(P.metric_pairs(F.col("payload"))).alias("_pair")
    return (readings.filter(F.col("kind") == "oil")
            .select("sensor_id", "ts", "seq", *extra, pair)
            .withColumn("metric", P.pair_code(F.col("_pair")))
            .filter(F.col("metric").isin(*metrics))
            .withColumn("value_text", P.pair_value(F.col("_pair")))
            .select("sensor_id", "ts", "seq", *extra, "metric",
                    P.to_value(F.col("value_text")).alias("value"), "value_text")
            .select(*OIL_METRIC_COLUMNS, *extra))


def filter_sensors(readings: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Keep readings whose ``sensor_id`` equals one of ``ids`` exactly.

    ``ids`` is a list of ids, or a table with a ``sensor_id`` column joined
    as a semi join (adaptive execution broadcasts it when it is small).
    """
    if isinstance(ids, DataFrame):
        return readings.join(ids.select("sensor_id").distinct(), "sensor_id", "left_semi")
    return readings.filter(F.col("sensor_id").isin(*list(ids)))


def watched_sensors(sensors: DataFrame) -> DataFrame:
    """Ids on the registry's watch list; retirement dates are ignored."""
    return sensors.filter(F.col("watched")).select("sensor_id")


def label_metrics(df: DataFrame, metric_codes: DataFrame) -> DataFrame:
    """Add ``label`` from the metric dictionary where ``code`` equals ``metric``, else null.

    The dictionary is a small dimension table, broadcast by the planner on
    its measured size; a left join never drops or repeats rows because codes
    are unique in it.
    """
    labels = metric_codes.select(F.col("code").alias("metric"), "label")
    return df.join(labels, "metric", "left").select(*df.columns, "label")


def first_sendings(readings: DataFrame) -> DataFrame:
    """Readings without those that repeat an earlier one's sensor, time and text under a new ``seq``."""
    return (readings.groupBy("sensor_id", "kind", "ts", "payload").agg(F.min("seq").alias("seq"))
            .select("sensor_id", "kind", "ts", "seq", "payload"))


def late_readings(readings: DataFrame, seq_chunk: Column,
                  delay_seconds: int = 600) -> DataFrame:
    """Readings that arrive behind their sensor's own event-time progress.

    Per sensor in ``seq`` order, a reading's watermark is the greatest ``ts``
    among the sensor's earlier readings minus ``delay_seconds``; the reading
    is late when its ``ts`` is strictly before it. ``seq_chunk`` splits each
    sensor's series for the running maximum (see ``ordered``).
    """
    with_mark = with_sensor_watermark(readings, seq_chunk, delay_seconds)
    return (with_mark.filter(F.col("ts") < F.col("watermark"))
            .select("sensor_id", "kind", "ts", "seq", "watermark"))


def with_sensor_watermark(readings: DataFrame, seq_chunk: Column,
                          delay_seconds: int = 600) -> DataFrame:
    """Add ``watermark``: the sensor's greatest earlier ``ts`` minus the delay."""
    scanned = ordered.running_totals(
        readings, ["sensor_id"], ["seq"], seq_chunk, maxima={"_max_ts": F.col("ts")})
    return (scanned
            .withColumn("watermark", F.col("_max_ts") - F.make_dt_interval(
                F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds)))
            .drop("_max_ts"))


def on_time_readings(readings: DataFrame, seq_chunk: Column,
                     delay_seconds: int = 600) -> DataFrame:
    """Readings that are not late (the complement of ``late_readings``)."""
    with_mark = with_sensor_watermark(readings, seq_chunk, delay_seconds)
    return (with_mark.filter(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark")))
            .drop("watermark"))
