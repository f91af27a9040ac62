"""Streaming inputs: the raw log and the two feeds read as streams of files.

A table folder may hold ``<name>.parquet`` as one file or as a folder of
part files; the stream path is a one-name glob, which Spark's file source
accepts for both. ``max_files`` bounds each micro-batch, so a large backlog
is taken in many batches rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.sources.tables import LOG_COLUMNS

MAX_FILES = 64  # files of one source that a micro-batch takes

LOG_SCHEMA = ("seq bigint, source_file string, line_no bigint, line string, "
              "ingested_at timestamp")
TEMPERATURE_FEED_SCHEMA = "seq bigint, sensor_id string, sensor_time string, value string"
OIL_FEED_SCHEMA = "seq bigint, sensor_id string, sensor_time string, payload string"


def table_glob(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, root: str, name: str, schema: str,
                 max_files: int | None = MAX_FILES) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(table_glob(root, name))


def log_lines(spark: SparkSession, root: str, max_files: int | None = MAX_FILES) -> DataFrame:
    """The raw log as a stream of ``seq, source_file, line_no, line`` rows, copies included."""
    return stream_table(spark, root, "sensor_log", LOG_SCHEMA, max_files).select(*LOG_COLUMNS)


def each_feed(spark: SparkSession, root: str, max_files: int | None = MAX_FILES) -> tuple[DataFrame, DataFrame]:
    """The temperature and the oil feed as streams in the merged-feed shape, copies included."""
    temperature = stream_table(spark, root, "temperature_feed", TEMPERATURE_FEED_SCHEMA, max_files)
    oil = stream_table(spark, root, "oil_feed", OIL_FEED_SCHEMA, max_files)
    return (temperature.select(F.lit("temperature_feed").alias("feed"), "seq", "sensor_id",
                               "sensor_time", F.col("value").alias("payload")),
            oil.select(F.lit("oil_feed").alias("feed"), "seq", "sensor_id", "sensor_time", "payload"))


def feed_records(spark: SparkSession, root: str, max_files: int | None = MAX_FILES) -> DataFrame:
    """Both feeds as one stream in the merged-feed shape, copies included."""
    temperature, oil = each_feed(spark, root, max_files)
    return temperature.unionByName(oil)
