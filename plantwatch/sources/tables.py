"""Readers for the input tables and raw text logs.

Tables are Parquet datasets named ``<root>/<table>.parquet``. Readers select
only the columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LOG_COLUMNS = ("seq", "source_file", "line_no", "line")
FEEDS = ("temperature_feed", "oil_feed")


@dataclass(frozen=True)
class Tables:
    """The input tables under one root folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sensor_log(self) -> DataFrame:
        return self.table("sensor_log")

    def temperature_feed(self) -> DataFrame:
        return self.table("temperature_feed")

    def oil_feed(self) -> DataFrame:
        return self.table("oil_feed")

    def sensors(self) -> DataFrame:
        return self.table("sensors")

    def metric_codes(self) -> DataFrame:
        return self.table("metric_codes")


def read_sensor_log(log: DataFrame) -> DataFrame:
    """Lines of the raw log, one row per distinct ``seq``.

    A line delivered twice is an exact copy with the same ``seq``, so a
    distinct over the whole row keeps one of them; the aggregation combines
    map-side, so copies next to each other never cross the network. The
    line text is kept unchanged.
    """
    return log.select(*LOG_COLUMNS).distinct()


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan plain-text log files into ``seq, source_file, line_no, line``, one row per line.

    A missing path raises an error.
    """
    return number_lines(text_rows(spark.read.text(path))).select(*LOG_COLUMNS)


def text_rows(scan: DataFrame) -> DataFrame:
    """A scan of text files, batch or stream, with what tells its lines' places."""
    return scan.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.col("_metadata.file_modification_time").alias("ingested_at"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 within each file, and ``seq``, from 1 in (file, line) order, to ``text_rows``.

    A split's lines have successive row ids, so a line's place follows from its
    id, the split's first one and the row counts of the splits before it. The
    lines themselves are neither moved nor sorted.
    """
    raw = raw.withColumn("_row_id", F.monotonically_increasing_id())
    splits = raw.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first"))
    file_order = Window.partitionBy("source_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    all_order = Window.orderBy("source_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", "_first",
        F.coalesce(F.sum("_n").over(file_order), F.lit(0)).alias("_file_before"),
        F.coalesce(F.sum("_n").over(all_order), F.lit(0)).alias("_all_before"),
    )
    in_split = F.col("_row_id") - F.col("_first") + 1
    return (raw.join(F.broadcast(offsets), ["source_file", "_split"])
            .select((F.col("_all_before") + in_split).cast("long").alias("seq"),
                    "source_file",
                    (F.col("_file_before") + in_split).cast("long").alias("line_no"),
                    "line", "ingested_at"))


def merge_feeds(temperature_feed: DataFrame, oil_feed: DataFrame) -> DataFrame:
    """Both structured feeds as one, tagged with their origin, duplicates kept.

    ``payload`` holds the temperature ``value`` or the oil ``payload``;
    nothing is trimmed or validated.
    """
    temperature = temperature_feed.select(
        F.lit("temperature_feed").alias("feed"), "seq", "sensor_id", "sensor_time",
        F.col("value").alias("payload"))
    oil = oil_feed.select(
        F.lit("oil_feed").alias("feed"), "seq", "sensor_id", "sensor_time", "payload")
    return temperature.unionByName(oil)
