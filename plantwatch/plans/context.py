"""Shared inputs of the batch jobs: the parsed log or feeds and the chunk sizes.

A context reads the raw tables once per job plan. ``chunking`` runs one
aggregate over the readings (count, ``seq`` range and span of event times) to
size the chunks that keep hot sensors parallel; every other step is lazy and
left to the optimizer. Jobs whose rules scan the readings repeatedly store them
first (see ``parsed_log`` in the jobs).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions import parsing as P
from plantwatch.operators import blocks, ingest, ordered, readings
from plantwatch.sources.tables import Tables, merge_feeds, read_sensor_log


@dataclass(frozen=True)
class Chunking:
    """Chunk widths: of ``seq`` for arrival-order scans, of seconds for event-time scans.

    ``tasks`` is how many tasks the rows need where they are sorted repeatedly.
    """

    seq_width: int
    time_seconds: int
    tasks: int = 1

    def seq(self, col: str = "seq") -> Column:
        return ordered.seq_chunk(F.col(col), self.seq_width)

    def time(self, col: str = "ts") -> Column:
        return ordered.time_chunk(F.col(col), self.time_seconds)

    @staticmethod
    def of(rows: DataFrame, event_seconds: Column, rows_per_chunk: int) -> Chunking:
        """Widths that put about ``rows_per_chunk`` rows into a chunk.

        The span of event times leaves out the outermost hundredths, as a few
        wrong clocks would widen every chunk.
        """
        n, low, high, times = rows.agg(F.count(F.lit(1)), F.min("seq"), F.max("seq"),
                                       F.percentile_approx(event_seconds, [0.01, 0.99])).first()
        first, last = times or [None, None]
        return Chunking(seq_width=ordered.chunk_width(low, high, n, rows_per_chunk),
                        time_seconds=ordered.chunk_width(first, last, n, rows_per_chunk),
                        tasks=-(-n // ordered.ROWS_PER_TASK))


class ReadingsContext:
    """Readings and their derived series, shared by the jobs of one plan."""

    spark: SparkSession
    tables: Tables
    rows_per_chunk: int

    @property
    def readings(self) -> DataFrame:
        raise NotImplementedError

    @property
    def chunking(self) -> Chunking:
        raise NotImplementedError

    @cached_property
    def temperatures(self) -> DataFrame:
        return readings.temperature_values(self.readings)

    @cached_property
    def oil_metrics(self) -> DataFrame:
        return readings.explode_oil_metrics(self.readings)

    @cached_property
    def oil_readings(self) -> DataFrame:
        return self.readings.filter(F.col("kind") == "oil")

    def temperature_blocks(self, size: int = 3) -> DataFrame:
        return blocks.count_blocks(self.temperatures, self.chunking.seq(), size, tasks=self.chunking.tasks)

    def block_means(self, size: int = 3) -> DataFrame:
        return blocks.block_mean_temperature(self.temperature_blocks(size), size, self.chunking.tasks)

    def full_oil_blocks(self, size: int = 5) -> DataFrame:
        return blocks.full_oil_blocks(self.oil_readings, self.chunking.seq(), size, self.chunking.tasks)


class LogContext(ReadingsContext):
    """Inputs derived from the raw mixed log (``sensor_log``)."""

    def __init__(self, spark: SparkSession, root: str,
                 rows_per_chunk: int = ordered.DEFAULT_ROWS_PER_CHUNK,
                 chunking: Chunking | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.rows_per_chunk = rows_per_chunk
        self._chunking = chunking

    @cached_property
    def raw(self) -> DataFrame:
        return self.tables.sensor_log()

    @cached_property
    def lines(self) -> DataFrame:
        return read_sensor_log(self.raw)

    @cached_property
    def delivered(self) -> DataFrame:
        """Log rows as delivered, copies included; each step drops copies before parsing.

        Rows of one ``seq`` are dealt to one task first, and long logs to more
        tasks: what a task keeps to find copies doesn't grow with the log or its files.
        """
        rows = self.raw.select("seq", "source_file", "line_no", "line")
        return ordered.spread(rows, -(-self.raw.count() // ordered.ROWS_PER_TASK), "seq")

    @cached_property
    def readings(self) -> DataFrame:
        return ingest.ingest_log(self.delivered)

    @property
    def chunking(self) -> Chunking:
        if self._chunking is None:
            self._chunking = Chunking.of(ingest.ingest_log(self.delivered), F.unix_seconds("ts"), self.rows_per_chunk)
        return self._chunking


class FeedsContext(ReadingsContext):
    """Inputs derived from the two structured feeds."""

    def __init__(self, spark: SparkSession, root: str,
                 rows_per_chunk: int = ordered.DEFAULT_ROWS_PER_CHUNK,
                 chunking: Chunking | None = None):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.rows_per_chunk = rows_per_chunk
        self._chunking = chunking

    @cached_property
    def merged(self) -> DataFrame:
        return merge_feeds(self.tables.temperature_feed(), self.tables.oil_feed())

    @cached_property
    def readings(self) -> DataFrame:
        return ingest.ingest_feeds(self.merged)

    @property
    def chunking(self) -> Chunking:
        if self._chunking is None:
            event = F.unix_seconds(P.parse_utc_time(P.strip_edges(F.col("sensor_time"))))
            self._chunking = Chunking.of(self.merged, event, self.rows_per_chunk)
        return self._chunking


class OnTimeLogContext(LogContext):
    """The log's readings without those late behind their sensor's own progress.

    A reading is late when its time is more than ``delay_seconds`` before
    the greatest time among its sensor's earlier readings in ``seq`` order;
    continuous jobs drop such readings, and this context gives the batch
    result they must reach.
    """

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = 600, **kwargs):
        super().__init__(spark, root, **kwargs)
        self.delay_seconds = delay_seconds

    @cached_property
    def readings(self) -> DataFrame:
        return readings.on_time_readings(ingest.ingest_log(self.delivered), self.chunking.seq(),
                                         self.delay_seconds)

