"""Continuous rules over the log that carry small tables from micro-batch to micro-batch.

A micro-batch's readings are judged with the same operators as a whole log.
What later readings may still change is not lost: each rule names the few rows
that it has to carry (an open block, a day's sums, the last readings of a
series), and these are stored with the batch. So a sensor that sends most of
the rows is split over tasks in a stream too, and no state has to fit a worker.

Readings that come late for their sensor are dropped. Others may still arrive
before readings that were delivered earlier, so a reading is judged once its
sensor has moved on by the allowed delay, and is held back until then.

Every batch reads the tables of the batch before it and overwrites its own, in
two folders taken in turn: a batch that is run again after a failure gives the
same result, and old tables don't pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.functions.text import utc_day
from plantwatch.operators import alerts, blocks, ingest, oil, ordered, readings, temperature
from plantwatch.plans.context import Chunking
from plantwatch.streaming import sinks

READINGS = "sensor_id string, kind string, ts timestamp, seq bigint, payload string"
TEMPERATURES = "sensor_id string, ts timestamp, seq bigint, value decimal(18,6), value_text string"
OIL_METRICS = "sensor_id string, ts timestamp, seq bigint, metric string, value decimal(18,6), value_text string"

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Moment:
    """How far the log has come: when its latest line arrived (in microseconds), and each sensor's greatest time."""

    latest_us: int | None
    progress: DataFrame  # sensor_id, ts
    delay_seconds: int

    def silent_for(self, seconds: int) -> Column:
        """Whether a sensor of ``progress`` has been silent for longer."""
        return F.lit(self.latest_us).cast("long") - F.unix_micros("ts") > seconds * 1_000_000

    def passed(self) -> DataFrame:
        """``sensor_id, passed``: readings of the sensor up to then are complete."""
        return self.progress.select("sensor_id", (F.col("ts") - F.expr(f"interval {self.delay_seconds} seconds")).alias("passed"))


class Rule:
    """What a rule carries, what it finds in readings that are complete, and what it carries on.

    ``outputs`` types the found rows and ``carries`` the carried tables (DDL).
    """

    outputs = alerts.ALERT_DDL
    carries: dict[str, str] = {}

    def judge(self, complete: DataFrame, carried: Tables, chunk: Chunking, now: Moment) -> tuple[DataFrame, Tables]:
        raise NotImplementedError

    def foresee(self, held: DataFrame, carried: Tables, chunk: Chunking, now: Moment) -> DataFrame:
        """What the readings held back would give if no other came."""
        return self.judge(held, carried, chunk, now)[0]


class BlockTemperature(Rule):
    """Count-block temperature rule; carries each sensor's open block, and with ``stall`` the sensors that are frozen."""

    carries = {"open_temperatures": TEMPERATURES, "frozen": "sensor_id string"}

    def __init__(self, size: int = 3, threshold: float = 3, stall: bool = False):
        self.size, self.threshold, self.stall = size, threshold, stall

    def judge(self, complete, carried, chunk, now):
        series = readings.temperature_values(complete).unionByName(carried["open_temperatures"])
        cut = blocks.count_blocks(series, chunk.seq(), self.size, tasks=chunk.tasks)
        means = blocks.block_mean_temperature(cut, self.size, chunk.tasks)
        frozen = carried["frozen"]
        found = blocks.block_temperature_alerts(means, self.threshold, self.stall).join(frozen, "sensor_id", "left_anti")
        if self.stall:
            quiet = blocks.first_quiet_blocks(means, self.threshold).where("first_quiet_block is not null")
            frozen = frozen.union(quiet.select("sensor_id")).distinct()
        return found, {"open_temperatures": cut.where(~F.col("is_full")), "frozen": frozen}


class BlockRise(Rule):
    """Count-block oil rule; carries each sensor's open block."""

    carries = {"open_oil": READINGS}

    def __init__(self, size: int = 5, factor: float = 1.01):
        self.size, self.factor = size, factor

    def judge(self, complete, carried, chunk, now):
        series = complete.where("kind = 'oil'").unionByName(carried["open_oil"])
        full = blocks.full_oil_blocks(series, chunk.seq(), self.size, chunk.tasks)
        open_oil = blocks.count_blocks(series, chunk.seq(), self.size, tasks=chunk.tasks).where(~F.col("is_full"))
        return blocks.block_rise_alerts(blocks.block_sustained_rises(full, self.factor)), {"open_oil": open_oil}


class BlockMonitor(Rule):
    """Both count-block rules, and for each full oil block the latest earlier temperature block mean of its group.

    ``group`` maps a ``sensor_id`` column to the group. Carries each sensor's
    open block and each group's latest mean.
    """

    carries = {"open_temperatures": TEMPERATURES, "open_oil": READINGS, "last_means": "sensor_id string, seq bigint, mean double"}

    def __init__(self, group: Callable[[Column], Column] = blocks.sensor_number, size: int = 3, oil_size: int = 5):
        self.group, self.size, self.oil_size = group, size, oil_size

    def judge(self, complete, carried, chunk, now):
        temperatures = readings.temperature_values(complete).unionByName(carried["open_temperatures"])
        cut = blocks.count_blocks(temperatures, chunk.seq(), self.size, tasks=chunk.tasks)
        means = blocks.block_mean_temperature(cut, self.size, chunk.tasks)
        series = complete.where("kind = 'oil'").unionByName(carried["open_oil"])
        full = blocks.full_oil_blocks(series, chunk.seq(), self.oil_size, chunk.tasks)
        open_oil = blocks.count_blocks(series, chunk.seq(), self.oil_size, tasks=chunk.tasks).where(~F.col("is_full"))

        group = self.group(F.col("sensor_id"))
        known = means.select("sensor_id", "seq", "mean").unionByName(carried["last_means"])
        report = blocks.block_report(blocks.block_closings(full), known, chunk.seq(), group)
        report = report.select(*alerts.alert_rows(sensor_id=F.col("sensor_id"), ts=F.col("ts"), seq=F.col("seq"), rule=F.lit("block_report"),
                                                  baseline=F.col("mean"), emit_seq=F.col("seq")))
        last = known.groupBy(group.alias("_group")).agg(F.max(F.struct("seq", "sensor_id", "mean")).alias("_last")).select("_last.*")
        found = alerts.all_alerts(blocks.block_temperature_alerts(means), blocks.block_rise_alerts(blocks.block_sustained_rises(full)), report)
        return found, {"open_temperatures": cut.where(~F.col("is_full")), "open_oil": open_oil, "last_means": last}


def _day_sums(complete: DataFrame, carried: DataFrame, by: Sequence[str]) -> DataFrame:
    """Carried sums of temperatures by ``by``, with those of the complete readings added."""
    new = (readings.temperature_values(complete).withColumn("day", utc_day(F.col("ts")))
           .select(*by, F.lit(1).cast("long").alias("n"), F.col("value").cast("decimal(38,6)").alias("total")))
    return new.unionByName(carried.select(*by, "n", "total")).groupBy(*by).agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,6)").alias("total"))


class Deviation(Rule):
    """Written temperature rule; carries the sums of each sensor's days that aren't over."""

    carries = {"sensor_days": "sensor_id string, day date, n bigint, total decimal(38,6)"}

    def __init__(self, threshold: int = 5):
        self.threshold = threshold

    def judge(self, complete, carried, chunk, now):
        earlier = carried["sensor_days"].select("sensor_id", "day", F.col("n").alias("_n"), F.col("total").alias("_total"))
        means = temperature.running_daily_mean(readings.temperature_values(complete), chunk.time()).join(earlier, ["sensor_id", "day"], "left")
        n = F.col("n_before") + F.coalesce("_n", F.lit(0))
        total = F.coalesce("sum_before", F.lit(0)) + F.coalesce("_total", F.lit(0))
        means = (means.withColumns({"n_before": n, "sum_before": total.cast("decimal(28,6)")})
                 .withColumn("baseline", F.when(F.col("n_before") > 0, temperature.mean_of(F.col("sum_before"), F.col("n_before")))))
        sums = _day_sums(complete, carried["sensor_days"], ["sensor_id", "day"]).join(now.passed(), "sensor_id")
        return temperature.deviation_alerts(means, self.threshold), {"sensor_days": sums.where(F.col("day") >= utc_day(F.col("passed")))}


class Rise(Rule):
    """Written oil rule; carries the last readings of each series, whose next ones are still to come."""

    carries = {"last_metrics": OIL_METRICS}

    def __init__(self, factor: str = "1.10", run: int = 2):
        self.factor, self.run = factor, run

    def judge(self, complete, carried, chunk, now):
        series = readings.explode_oil_metrics(complete).unionByName(carried["last_metrics"])
        latest = Window.partitionBy("sensor_id", "metric").orderBy(F.desc("ts"), F.desc("seq"))
        last = series.withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= self.run)
        return oil.rise_alerts(oil.sustained_rises(series, chunk.time(), self.factor, self.run)), {"last_metrics": last}


class Outages(Rule):
    """Stretches of more than ``gap_seconds`` without a reading; carries each sensor's last complete reading.

    A sensor that is silent now has an outage without an end, also while no
    reading arrives from it: the arrival of the log's other lines is the clock.
    """

    outputs = "sensor_id string, last_ts timestamp, back_ts timestamp"
    carries = {"last_heard": "sensor_id string, ts timestamp"}

    def __init__(self, gap_seconds: int = 3600):
        self.gap_seconds = gap_seconds

    def judge(self, complete, carried, chunk, now):
        heard = complete.select("sensor_id", "ts").unionByName(carried["last_heard"])
        before = ordered.running_totals(heard.distinct(), ["sensor_id"], ["ts"], chunk.time(), maxima={"last_ts": F.col("ts")})
        apart = F.unix_micros("ts") - F.unix_micros("last_ts") > self.gap_seconds * 1_000_000
        found = before.where(apart).select("sensor_id", "last_ts", F.col("ts").alias("back_ts"))
        return found, {"last_heard": heard.groupBy("sensor_id").agg(F.max("ts").alias("ts"))}

    def foresee(self, held, carried, chunk, now):
        silent = (now.progress.where(now.silent_for(self.gap_seconds))
                  .select("sensor_id", F.col("ts").alias("last_ts"), F.lit(None).cast("timestamp").alias("back_ts")))
        return self.judge(held, carried, chunk, now)[0].unionByName(silent)


class SensorDays(Rule):
    """Each sensor's daily mean, given once the sensor has passed the day; carries the sums of days that aren't over."""

    outputs = "day date, sensor_id string, n bigint, mean double"
    carries = {"sensor_days": "sensor_id string, day date, n bigint, total decimal(38,6)"}

    def judge(self, complete, carried, chunk, now):
        sums = _day_sums(complete, carried["sensor_days"], ["sensor_id", "day"]).join(now.passed(), "sensor_id")
        over = F.col("day") < utc_day(F.col("passed"))
        return self._rows(sums.where(over)), {"sensor_days": sums.where(~over)}

    def foresee(self, held, carried, chunk, now):
        return self._rows(_day_sums(held, carried["sensor_days"], ["sensor_id", "day"]))

    def _rows(self, sums: DataFrame) -> DataFrame:
        return sums.select("day", "sensor_id", "n", temperature.mean_of(F.col("total"), F.col("n")).alias("mean"))


class Days(Rule):
    """The daily mean over all sensors, given once every sensor has passed the day.

    A sensor that the log's clock has left more than ``patience_seconds``
    behind doesn't keep days open. If it, or one never heard of before, then
    reports on a day that was given, the day is given again with all its
    readings: a correct mean goes before a single row. Carries the sums of all
    days, one row each, and the number of readings that was given.
    """

    outputs = "day date, n bigint, mean double"
    carries = {"days": "day date, n bigint, total decimal(38,6)", "given": "day date, given bigint"}

    def __init__(self, patience_seconds: int = 86400):
        self.patience_seconds = patience_seconds

    def judge(self, complete, carried, chunk, now):
        sums = self.sums(complete, carried["days"]).join(carried["given"], "day", "left")
        active = now.progress.where(~now.silent_for(self.patience_seconds))
        slowest = active.agg(F.unix_micros(F.min("ts"))).first()[0]
        first_open = utc_day(F.timestamp_micros(F.lit(slowest - now.delay_seconds * 1_000_000))) if slowest is not None else F.lit(None)
        marked = sums.withColumn("_over", F.coalesce(F.col("day") < first_open, F.lit(True)))
        over = marked.where("_over")
        given = marked.select("day", F.when(F.col("_over"), F.col("n")).otherwise(F.col("given")).alias("given")).where("given is not null")
        return self._changed(over), {"days": sums, "given": given}

    def foresee(self, held, carried, chunk, now):
        return self._changed(self.sums(held, carried["days"]).join(carried["given"], "day", "left"))

    def _changed(self, sums: DataFrame) -> DataFrame:
        return self.rows(sums.where(F.col("given").isNull() | (F.col("given") != F.col("n"))))

    def sums(self, complete: DataFrame, days: DataFrame) -> DataFrame:
        return _day_sums(complete, days, ["day"])

    def rows(self, sums: DataFrame) -> DataFrame:
        return sums.select("day", "n", temperature.mean_of(F.col("total"), F.col("n")).alias("mean"))


class Monitor:
    """A ``foreachBatch`` function that runs rules with the same outputs over log lines ``seq, line, ingested_at``.

    Found rows are appended to ``<out>/found``, a folder for each batch. With
    ``delay_seconds`` None, readings are taken in order of arrival and none is
    late. With ``shared_clock``, the greatest reading time of all sensors in the
    earlier batches decides what is late, not each sensor's own. ``live`` stores
    after each batch what the readings held back would give; otherwise
    ``finish`` does so at the end. ``sensors`` are the only ones to take.
    """

    def __init__(self, out: str, rules: Sequence[Rule], delay_seconds: int | None = 600, live: bool = False,
                 kinds: Sequence[str] = ("temperature", "oil"),
                 rows_per_chunk: int = ordered.DEFAULT_ROWS_PER_CHUNK, shared_clock: bool = False,
                 sensors: Sequence[str] | None = None):
        self.out, self.rules, self.delay_seconds, self.live = out, rules, delay_seconds, live
        self.shared_clock, self.sensors = shared_clock, sensors
        self.kinds, self.rows_per_chunk = list(kinds), rows_per_chunk
        self.tables = {"clock": "batch bigint, latest timestamp", "progress": "sensor_id string, ts timestamp"}
        for rule in rules:
            self.tables |= rule.carries
        self.intake = sinks.KeyedAppend({f"{out}/readings": self._wanted}, prepare=ingest.classify_lines)

    def _wanted(self, lines: DataFrame) -> DataFrame:
        taken = ingest.accepted_readings(lines).where(F.col("kind").isin(self.kinds))
        return taken if self.sensors is None else readings.filter_sensors(taken, self.sensors)

    def _folder(self, batch_id: int, name: str) -> str:
        return f"{self.out}/carried/turn={batch_id % 2}/{name}"

    def _carried(self, spark: SparkSession, batch_id: int) -> Tables:
        if batch_id < 0:
            return {name: spark.createDataFrame([], kind) for name, kind in (self.tables | {"held": READINGS}).items()}
        tables = {name: spark.read.schema(kind).parquet(self._folder(batch_id, name)) for name, kind in self.tables.items()}
        return tables | {"held": self._readings(spark, batch_id, complete=False)}

    def _store(self, table: DataFrame, batch_id: int, name: str) -> DataFrame:
        kind = self.tables[name]
        columns = [part.split()[0] for part in kind.split(", ")]
        table.select(*columns).write.mode("overwrite").parquet(self._folder(batch_id, name))
        return table.sparkSession.read.schema(kind).parquet(self._folder(batch_id, name))

    def _readings(self, spark: SparkSession, batch_id: int, complete: bool) -> DataFrame:
        waiting = spark.read.schema(f"{READINGS}, complete boolean").parquet(self._folder(batch_id, "waiting"))
        return waiting.where(F.col("complete") == complete).drop("complete")

    def _split(self, waiting: DataFrame, over: Column, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store readings, worked out once, as two parts: those that are complete and those held back."""
        columns = [part.split()[0] for part in READINGS.split(", ")]
        (waiting.select(*columns, F.coalesce(over, F.lit(False)).alias("complete"))
         .write.mode("overwrite").partitionBy("complete").parquet(self._folder(batch_id, "waiting")))
        return self._readings(waiting.sparkSession, batch_id, True), self._readings(waiting.sparkSession, batch_id, False)

    def _chunking(self, rows: DataFrame) -> Chunking:
        return Chunking.of(rows, F.unix_seconds("ts"), self.rows_per_chunk)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.intake(batch.select("seq", "line"), batch_id)
        new = spark.read.schema(READINGS).parquet(f"{self.out}/readings/{sinks.BATCH}={batch_id}")
        old = self._carried(spark, batch_id - 1)
        latest = batch.select(F.col("ingested_at").alias("latest")).union(old["clock"].select("latest"))
        latest_us = self._latest_us(self._store(
            latest.agg(F.max("latest").alias("latest")).withColumn("batch", F.lit(batch_id)), batch_id, "clock"))

        known = old["progress"].select("sensor_id", F.lit(None).cast("string").alias("kind"), "ts", F.lit(-1).cast("long").alias("seq"),
                                       F.lit(None).cast("string").alias("payload"))
        reached = known.union(new).groupBy("sensor_id").agg(F.max("ts").alias("ts"))
        if self.shared_clock:
            reached = reached.withColumn("ts", F.max("ts").over(Window.partitionBy(F.lit(0))))  # one row per sensor
        progress = self._store(reached, batch_id, "progress")
        now = Moment(latest_us, progress, self.delay_seconds or 0)
        if self.delay_seconds is None:
            complete, held = new, self._split(old["held"], F.lit(False), batch_id)[1]
        else:
            if self.shared_clock:
                mark = old["progress"].agg((F.max("ts") - F.expr(f"interval {self.delay_seconds} seconds")).alias("mark"))
                on_time = new.crossJoin(F.broadcast(mark)).where("mark is null or ts >= mark").drop("mark")
            else:
                on_time = readings.on_time_readings(known.union(new), self._chunking(new).seq(), self.delay_seconds).where("seq >= 0")
            waiting = on_time.unionByName(old["held"]).join(now.passed(), "sensor_id")
            complete, held = self._split(waiting, F.col("ts") <= F.col("passed"), batch_id)
        self._judge(complete, held, old, now, batch_id)

    def _judge(self, complete: DataFrame, held: DataFrame, old: Tables, now: Moment, batch_id: int) -> None:
        chunk, found = self._chunking(complete), []
        for rule in self.rules:
            rows, carried = rule.judge(complete, old, chunk, now)
            found.append(rows)
            for name, table in carried.items():
                self._store(table, batch_id, name)
        self._write(found, f"{self.out}/found/{sinks.BATCH}={batch_id}")
        if self.live:
            self._foresee(held, self._carried(complete.sparkSession, batch_id), now)

    def _write(self, found: Sequence[DataFrame], path: str) -> None:
        reduce(DataFrame.unionByName, found).select(*self._columns()).write.mode("overwrite").parquet(path)

    def _columns(self) -> list[str]:
        return [part.split()[0] for part in self.rules[0].outputs.split(", ")]

    def _foresee(self, held: DataFrame, carried: Tables, now: Moment) -> None:
        chunk = self._chunking(held)
        self._write([rule.foresee(held, carried, chunk, now) for rule in self.rules], f"{self.out}/ahead")

    def finish(self, spark: SparkSession) -> None:
        """Store what the readings held back give if the log ends here. The stream can still be resumed after it."""
        clocks = [batch for turn in (0, 1) if (batch := self._last_batch(spark, turn)) is not None]
        if clocks:
            carried = self._carried(spark, max(clocks))
            self._foresee(carried["held"], carried, Moment(self._latest_us(carried["clock"]), carried["progress"], self.delay_seconds or 0))

    @staticmethod
    def _latest_us(clock: DataFrame) -> int | None:
        return clock.select(F.unix_micros("latest")).first()[0]

    def _last_batch(self, spark: SparkSession, turn: int) -> int | None:
        table = sinks.read_table(spark, self._folder(turn, "clock"))
        return None if table is None else table.first()["batch"]

    def found(self, spark: SparkSession) -> DataFrame:
        """All rows found so far, with those that are foreseen; of a row's versions see ``latest``."""
        parts = [spark.read.schema(f"{self.rules[0].outputs}, {sinks.BATCH} bigint").parquet(f"{self.out}/found"),
                 spark.read.schema(self.rules[0].outputs).parquet(f"{self.out}/ahead").withColumn(sinks.BATCH, F.lit(1 << 62))]
        return parts[0].unionByName(parts[1])


class FeedsMonitor(Monitor):
    """Runs rules over the records of ``feeds`` in order of the ``seq`` that they share (see ``sources.feed_records``).

    One feed may lag another, so a reading is held back until all have passed it.
    """

    def __init__(self, out: str, rules: Sequence[Rule], feeds: Sequence[str], rows_per_chunk: int = ordered.DEFAULT_ROWS_PER_CHUNK):
        super().__init__(out, rules, delay_seconds=None, rows_per_chunk=rows_per_chunk)
        self.feeds = list(feeds)
        self.tables["progress"] = "feed string, seq bigint"
        self.intake = sinks.KeyedAppend({f"{out}/readings": ingest.accepted_feed_readings}, keys=("feed", "seq"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.intake(batch, batch_id)
        new = spark.read.schema(READINGS).parquet(f"{self.out}/readings/{sinks.BATCH}={batch_id}")
        old = self._carried(spark, batch_id - 1)
        self._store(spark.createDataFrame([(batch_id, None)], self.tables["clock"]), batch_id, "clock")
        reached = batch.select("feed", "seq").unionByName(old["progress"]).groupBy("feed").agg(F.max("seq").alias("seq"))
        progress = self._store(reached, batch_id, "progress")
        heard, passed = progress.agg(F.count("*"), F.min("seq")).first()
        over = F.col("seq") <= F.lit(passed if heard == len(self.feeds) else None).cast("long")
        waiting = new.unionByName(old["held"])
        complete, held = self._split(waiting, over, batch_id)
        self._judge(complete, held, old, Moment(None, progress, 0), batch_id)


def latest(found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows that were given several times, the last."""
    columns = [c for c in found.columns if c != sinks.BATCH]
    last = found.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col(sinks.BATCH)).alias("_row"))
    return last.select(*[F.col("_row")[c].alias(c) for c in columns])
