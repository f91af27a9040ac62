"""The count-block rules: fixed-size blocks of each sensor's readings in arrival order.

A sensor's readings, ordered by ``seq``, are cut into consecutive blocks of
``size``. A temperature block alerts when its last reading exceeds the block
mean by more than a threshold; an oil block alerts on values followed by two
values over one percent higher. Numbering rows per sensor uses the chunked
scan of ``ordered.number_rows``, so a hot sensor is spread over many tasks;
every later step groups by ``(sensor, block)``, which holds at most ``size``
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantwatch.functions.text import utc_day
from plantwatch.operators import ordered
from plantwatch.operators.alerts import alert_rows
from plantwatch.operators.oil import expand_matches, raised_item
from plantwatch.operators.readings import ANALYSED_METRICS, explode_oil_metrics


def count_blocks(df: DataFrame, seq_chunk: Column, size: int = 3,
                 key: str = "sensor_id", tasks: int | None = None) -> DataFrame:
    """Add ``block`` (from 0), ``pos`` (1 to ``size``) and ``is_full`` per ``key`` in ``seq`` order.

    Only the key's last block can be partial. Day boundaries are ignored.
    ``tasks`` is as for ``ordered.spread``.
    """
    numbered = ordered.number_rows(df, [key], ["seq"], seq_chunk, out="_rn", total="_total", tasks=tasks)
    rn0 = F.col("_rn") - 1
    return (numbered
            .withColumn("block", F.floor(rn0 / size).cast("long"))
            .withColumn("pos", (rn0 % size + 1).cast("int"))
            .withColumn("is_full", (F.col("block") + 1) * size <= F.col("_total"))
            .drop("_rn", "_total"))


def block_mean_temperature(blocks: DataFrame, size: int = 3, tasks: int | None = None) -> DataFrame:
    """Mean of each full temperature block, closing reading included.

    One row per full block: ``sensor_id, block``, the closing reading's
    ``ts, seq``, ``mean`` (exact sum / size as a double), and the closing
    reading's ``last_value`` and ``value_text``.
    """
    last = F.max_by(F.struct("ts", "seq", "value", "value_text"), F.col("seq"))
    return (ordered.spread(blocks.filter(F.col("is_full")), tasks, "sensor_id", "block")
            .groupBy("sensor_id", "block")
            .agg(F.sum("value").alias("_sum"), last.alias("_last"))
            .select("sensor_id", "block",
                    F.col("_last.ts").alias("ts"), F.col("_last.seq").alias("seq"),
                    (F.col("_sum").cast("double") / F.lit(float(size))).alias("mean"),
                    F.col("_last.value").alias("last_value"),
                    F.col("_last.value_text").alias("value_text")))


def _is_block_alert(threshold: float) -> Column:
    return (F.col("value_text").cast("double") - F.col("mean")) > F.lit(float(threshold))


def _block_alert_rows() -> list[Column]:
    return alert_rows(
        sensor_id=F.col("sensor_id"), ts=F.col("ts"), seq=F.col("seq"),
        rule=F.lit("block_temperature"), value=F.col("value_text").cast("double"),
        value_text=F.col("value_text"), baseline=F.col("mean"), direction=F.lit("high"),
        emit_seq=F.col("seq"))


def first_quiet_blocks(block_means: DataFrame, threshold: float = 3) -> DataFrame:
    """Per sensor: ``full_blocks``, ``first_quiet_block`` and ``first_quiet_seq``.

    The first quiet block is the lowest full block without an alert; null
    when every full block alerts. One aggregation, combined map-side.
    """
    quiet = F.when(~_is_block_alert(threshold), F.struct("block", "seq"))
    return (block_means.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("full_blocks"), F.min(quiet).alias("_q"))
            .select("sensor_id", "full_blocks",
                    F.col("_q.block").alias("first_quiet_block"),
                    F.col("_q.seq").alias("first_quiet_seq")))


def block_temperature_alerts(block_means: DataFrame, threshold: float = 3,
                             stall: bool = False) -> DataFrame:
    """Alerts where a full block's last value exceeds its mean by more than ``threshold``.

    Compared in doubles, high side only. With ``stall``, a sensor's first
    quiet block and every block after it yield nothing, as when the buffer
    is never cleared after a quiet block.
    """
    alerts = block_means.filter(_is_block_alert(threshold))
    if stall:
        quiet = first_quiet_blocks(block_means, threshold).select("sensor_id", "first_quiet_block")
        alerts = (alerts.join(quiet, "sensor_id", "left")
                  .filter(F.col("first_quiet_block").isNull()
                          | (F.col("block") < F.col("first_quiet_block"))))
    return alerts.select(*_block_alert_rows())


def stalled_temperature_sensors(block_means: DataFrame, threshold: float = 3) -> DataFrame:
    """Where the block rule would freeze each sensor.

    Every full block before the first quiet one alerts, so the alerts
    before it number ``first_quiet_block`` (blocks count from 0), or all
    full blocks when none is quiet.
    """
    return (first_quiet_blocks(block_means, threshold)
            .withColumn("alerts_before",
                        F.coalesce(F.col("first_quiet_block"), F.col("full_blocks")).cast("long")))


def full_oil_blocks(oil_readings: DataFrame, seq_chunk: Column, size: int = 5,
                    tasks: int | None = None) -> DataFrame:
    """Oil readings of full blocks with ``block`` and the block's closing ``close_seq``."""
    blocks = count_blocks(oil_readings, seq_chunk, size, tasks=tasks).filter(F.col("is_full"))
    return ordered.spread(blocks, tasks, "sensor_id", "block").withColumn("close_seq", F.max("seq").over(Window.partitionBy("sensor_id", "block")))


def block_sustained_rises(full_blocks: DataFrame, factor: float = 1.01, run: int = 2,
                          metrics: Sequence[str] = ANALYSED_METRICS) -> DataFrame:
    """Within each full oil block and metric, values followed by ``run`` values above ``value * factor``.

    Values are doubles read from their text; the test is strict. Readings
    without the metric are skipped, and rises across blocks are not seen.
    ``emit_seq`` is the seq of the block's last reading.
    """
    series = explode_oil_metrics(full_blocks, metrics, extra=("block", "close_seq"))
    w = Window.partitionBy("sensor_id", "block", "metric").orderBy("seq")
    following = F.array(*[F.lead(raised_item(), k).over(w) for k in range(1, run + 1)])
    as_double = F.col("value_text").cast("double")
    bar = as_double * F.lit(float(factor))
    with_next = series.withColumn("raised", F.filter(following, lambda r: r.isNotNull()))
    rises = F.forall("raised", lambda r: r.getField("value_text").cast("double") > bar)
    return (with_next.filter((F.size("raised") == run) & F.coalesce(rises, F.lit(False)))
            .select("sensor_id", F.lit("block_rise").alias("rule"), "metric", "block",
                    F.col("seq").alias("anchor_seq"), as_double.alias("baseline"),
                    F.col("close_seq").alias("emit_seq"), "raised"))


def block_rise_alerts(matches: DataFrame) -> DataFrame:
    """First and second alerts of each block-rule match; values are doubles from the text."""
    return expand_matches(matches, value=F.col("_r").getField("value_text").cast("double"))


def block_closings(full_blocks: DataFrame) -> DataFrame:
    """One row per full oil block: its closing reading's ``sensor_id, seq, ts``."""
    return (full_blocks.filter(F.col("seq") == F.col("close_seq"))
            .select("sensor_id", "seq", "ts"))


def sensor_number(sensor_id: Column) -> Column:
    """The id without its kind letter, as text: ``T7`` and ``Q7`` both give ``7``."""
    return F.substring(sensor_id, 2, 1 << 30)


def block_report(closings: DataFrame, block_means: DataFrame, seq_chunk: Column,
                 group: Column | None = None) -> DataFrame:
    """For each full oil block, the latest earlier temperature block mean of its group.

    A backward as-of lookup on ``seq``: the mean of the temperature block
    whose closing seq is the greatest below the oil block's closing seq,
    null when there is none. ``group`` maps a ``sensor_id`` column to the
    group key; by default the id's number, so ``Q7`` pairs with ``T7``. A
    constant group gives the latest block mean of any sensor; the chunked
    scan keeps that from running in one task.
    """
    group_of = group if group is not None else sensor_number(F.col("sensor_id"))
    temps = block_means.select(group_of.alias("_group"), "seq",
                               F.lit(None).cast("string").alias("sensor_id"),
                               F.lit(None).cast("timestamp").alias("ts"),
                               F.col("mean").alias("_mean"), F.lit(False).alias("_oil"))
    oils = closings.select(group_of.alias("_group"), "seq", "sensor_id", "ts",
                           F.lit(None).cast("double").alias("_mean"), F.lit(True).alias("_oil"))
    events = temps.unionByName(oils)
    carried = ordered.carry_last(events, ["_group"], "seq", seq_chunk, "_mean", "mean")
    return (carried.filter(F.col("_oil"))
            .select("sensor_id", "seq", "ts", utc_day(F.col("ts")).alias("day"), "mean"))
