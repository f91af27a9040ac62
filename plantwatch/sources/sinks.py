"""Writing results: tables, text files and day-partitioned stores.

Stored tables are Parquet partitioned by UTC day. A full rebuild replaces the
whole table, so nothing of an earlier run is left; only ``replace_days`` leaves
the days that it doesn't write as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.text import utc_day
from plantwatch.operators import render
from plantwatch.operators.alerts import ALERT_COLUMNS
from plantwatch.operators.readings import label_metrics


def write_results(df: DataFrame, fmt: str, path: str, partition_by: tuple[str, ...] = (),
                  mode: str = "overwrite", keep_partitions: bool = False) -> None:
    """Write ``df`` as ``parquet``, ``json``, ``csv`` or ``text`` (one string column).

    With ``keep_partitions`` an overwrite replaces only the partitions written.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if keep_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def replace_days(report: DataFrame, path: str) -> None:
    """Store report rows partitioned by ``day``, replacing only the days present."""
    write_results(report, "parquet", path, partition_by=("day",), keep_partitions=True)


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The stored form of ``written``, its columns in order; an empty table has no files to infer them from."""
    return written.sparkSession.read.schema(written.schema).parquet(path).select(*written.columns)


def export_alerts(alerts: DataFrame, metric_codes: DataFrame, path: str) -> DataFrame:
    """Write alerts to ``{path}/table`` (Parquet) and their lines to ``{path}/text``.

    Both are partitioned by UTC day of ``ts``; a rerun replaces them whole.
    Returns the written table read back, in the alert shape.
    """
    dated = alerts.select(*ALERT_COLUMNS).withColumn("day", utc_day(F.col("ts")))
    table_path, text_path = f"{path}/table", f"{path}/text"
    write_results(dated, "parquet", table_path, partition_by=("day",))
    stored = read_back(dated, table_path)
    temps = render.render_temperature_alerts(stored.filter(F.col("rule") == "deviation"),
                                             keep=("day",))
    oils = render.render_oil_alerts(
        label_metrics(stored.filter(F.col("rule") != "deviation"), metric_codes),
        keep=("day",))
    lines = temps.select("day", "line").unionByName(oils.select("day", "line"))
    write_results(lines, "text", text_path, partition_by=("day",))
    return read_back(dated, table_path).select(*ALERT_COLUMNS)
