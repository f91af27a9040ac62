"""Exactly-once table writers for ``foreachBatch``.

Every micro-batch writes its own partition ``batch=<id>`` of each output
table with overwrite, so a batch that is run again after a failure replaces
its own earlier attempt instead of adding to it. Rows whose key an earlier
batch already took are dropped with an anti join against the written
tables, restricted to the batch's ``seq`` range: Parquet min/max statistics
then skip the files of other ranges, so the check reads little even when
the tables are large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A written output table without its batch column, or None before the first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path``, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_table(spark, path)
    return None if table is None else table.drop(BATCH)


class KeyedAppend:
    """A ``foreachBatch`` function that appends each key once to several tables.

    ``outputs`` maps a table folder to a function from the batch's new rows
    to that table's rows. Every output must carry the ``keys`` columns and
    ``seq``; a key is taken once across all outputs. ``prepare``, if given,
    runs once on the new rows before they are split into the outputs; it
    runs after the shuffle that drops copies, so it is spread over the
    cluster however few files the batch holds.
    """

    def __init__(self, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                 keys: Sequence[str] = ("seq",),
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.outputs = outputs
        self.keys = list(keys)
        self.prepare = prepare

    def seen(self, spark: SparkSession, batch_id: int, low, high) -> DataFrame | None:
        found = None
        for path in self.outputs:
            table = read_table(spark, path)
            if table is None:
                continue
            keys = (table.filter((F.col(BATCH) < batch_id) & F.col("seq").between(low, high))
                    .select(*self.keys))
            found = keys if found is None else found.unionByName(keys)
        return found

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(self.keys)
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        seen = None if low is None else self.seen(spark, batch_id, low, high)
        fresh = batch if seen is None else batch.join(seen, self.keys, "left_anti")
        if self.prepare is not None:
            fresh = self.prepare(fresh)
        if len(self.outputs) > 1:
            fresh = fresh.persist()
        try:
            for path, make in self.outputs.items():
                make(fresh).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
        finally:
            fresh.unpersist()
