"""Batch jobs that leave their tables behind, each step read back before the next.

A job writes its outputs under ``<spark.checkpoint.dir>/plantwatch/<job>/<input
tag>``, the same folder on every run over the same input, with overwrite,
so a rerun replaces what an earlier run wrote. Each written table is read
back for the steps after it: the later steps then start from stored
Parquet rather than from the parse of the raw log, which keeps their plans
short, lets several rules share one parse, and lets a lost executor's work
be redone from the stored table instead of from the raw input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import workspace
from plantwatch.operators import ingest
from plantwatch.plans.context import Chunking, FeedsContext, LogContext, ReadingsContext
from plantwatch.sources import sinks


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back, columns in order."""
    sinks.write_results(df, "parquet", path, partition_by=partition_by)
    return sinks.read_back(df, path).select(*df.columns)


def store_text(lines: DataFrame, order: tuple[str, ...], path: str) -> None:
    """Write the ``line`` column as text files, lines in ``order``.

    The sort is a range-partitioned shuffle: part files are in order and
    each is sorted, so reading them by name gives the lines in order.
    """
    sinks.write_results(lines.orderBy(*order).select("line"), "text", path)


class StoredContext(ReadingsContext):
    """Readings read back from a written table, with chunks sized by these readings."""

    def __init__(self, base: ReadingsContext, readings: DataFrame):
        self.spark = base.spark
        self.tables = base.tables
        self.rows_per_chunk = base.rows_per_chunk
        self._readings = readings

    @property
    def readings(self) -> DataFrame:
        return self._readings

    @cached_property
    def chunking(self) -> Chunking:
        return Chunking.of(self.readings, F.unix_seconds("ts"), self.rows_per_chunk)


def parsed_log(spark: SparkSession, root: str) -> StoredContext:
    """The log's readings, parsed once into a table of this run for the rules that scan them repeatedly."""
    log = LogContext(spark, root)
    return StoredContext(log, store(log.readings, workspace.fresh_dir(spark, "readings")))


@dataclass(frozen=True)
class Outputs:
    """The folder of one job's outputs; each table is a subfolder named for it."""

    root: str

    def __call__(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def of(spark: SparkSession, job: str, source: str) -> Outputs:
        return Outputs(workspace.stable_dir(spark, job, source))


def validated_part(out: Outputs, table: str) -> str:
    """Folder of the ``readings`` or ``rejects`` part of a log ingest's ``validated`` table."""
    return f"{out('validated')}/table={table}"


def ingest_log(ctx: LogContext, out: Outputs, series: bool = True) -> StoredContext:
    """Validate the log: write ``readings`` and the ``rejects`` quarantine.

    Each distinct line is parsed once and written once, to the partition
    ``table=readings`` or ``table=rejects`` of ``validated``; each partition
    folder reads as a table of its own (see ``validated_part``). Blank lines
    go to neither. With ``series``, also write the typed ``temperatures``
    and ``oil_metrics`` tables, derived from the stored readings. Returns a
    context over the stored readings.
    """
    accepted = F.col("outcome") == ingest.ACCEPTED
    classified = ingest.classify_lines(ctx.delivered.distinct())
    validated = (classified.filter(F.col("outcome") != ingest.BLANK)
                 .select(*[F.when(accepted, F.col(c)).alias(c)
                           for c in ingest.READING_COLUMNS if c != "seq"],
                         "seq", "source_file", "line_no",
                         F.when(~accepted, F.col("line")).alias("line"),
                         F.when(~accepted, F.col("outcome")).alias("reason"),
                         F.when(accepted, F.lit("readings")).otherwise(F.lit("rejects"))
                         .alias("table")))
    sinks.write_results(validated, "parquet", out("validated"), partition_by=("table",))
    stored_all = sinks.read_back(validated, out("validated"))
    readings = stored_all.filter(F.col("table") == "readings").select(*ingest.READING_COLUMNS)
    stored = StoredContext(ctx, readings)
    if series:
        stored.temperatures = store(stored.temperatures, out("temperatures"))
        stored.oil_metrics = store(stored.oil_metrics, out("oil_metrics"))
    return stored


def ingest_feeds(ctx: FeedsContext, out: Outputs) -> StoredContext:
    """Validate both feeds: write the merged ``readings`` and the ``rejects`` quarantine.

    As for the log, each distinct record is validated once and written to
    the ``table=readings`` or ``table=rejects`` partition of ``validated``.
    Each partition's columns mean what its table says: readings carry the
    stripped id and value text with ``kind`` and ``ts``; rejects carry the
    raw ``sensor_id``, ``sensor_time`` and ``payload`` with ``reason``.
    """
    accepted = F.col("outcome") == ingest.ACCEPTED
    classified = ingest.classify_feed_records(ingest.dedupe_feeds(ctx.merged))
    validated = classified.select(
        F.when(accepted, F.col("_id")).otherwise(F.col("sensor_id")).alias("sensor_id"),
        F.when(accepted, F.col("kind")).alias("kind"),
        F.when(accepted, F.col("ts")).alias("ts"),
        "seq",
        F.when(accepted, F.col("_payload")).otherwise(F.col("payload")).alias("payload"),
        "feed",
        F.when(~accepted, F.col("sensor_time")).alias("sensor_time"),
        F.when(~accepted, F.col("outcome")).alias("reason"),
        F.when(accepted, F.lit("readings")).otherwise(F.lit("rejects")).alias("table"))
    sinks.write_results(validated, "parquet", out("validated"), partition_by=("table",))
    stored_all = sinks.read_back(validated, out("validated"))
    readings = (stored_all.filter(F.col("table") == "readings")
                .select(*ingest.READING_COLUMNS, "feed"))
    return StoredContext(ctx, readings)


def restricted(ctx: StoredContext, ids: tuple[str, ...]) -> StoredContext:
    """The stored readings of the listed sensor ids only (exact, case-sensitive)."""
    return StoredContext(ctx, ctx.readings.filter(F.col("sensor_id").isin(*ids)))
