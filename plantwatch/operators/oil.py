"""The written oil rule: sustained rises of a metric above an anchor reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.operators import ordered
from plantwatch.operators.alerts import alert_rows

MATCH_COLUMNS = ("sensor_id", "rule", "metric", "anchor_seq", "baseline", "emit_seq", "raised")


def raised_item() -> Column:
    """The struct kept for each raised reading of a match."""
    return F.struct("ts", "seq", "value", "value_text")


def sustained_rises(oil_metrics: DataFrame, time_chunk: Column,
                    factor: str = "1.10", run: int = 2) -> DataFrame:
    """Anchors whose next ``run`` values all exceed ``anchor * factor``.

    A series is one ``(sensor_id, metric)`` in ``(ts, seq)`` order over the
    whole input. The test is strict and exact in decimals, and each later
    value is compared with the anchor, not with its neighbour. Overlapping
    matches are all kept. ``time_chunk`` is a time bucket of ``ts`` used to
    split hot series (see ``ordered.next_rows``).
    """
    scale = F.lit(str(factor)).cast("decimal(18,6)")
    with_next = ordered.next_rows(oil_metrics, ["sensor_id", "metric"], ["ts", "seq"],
                                  time_chunk, run, raised_item(), out="raised")
    bar = F.col("value") * scale
    rises = F.forall("raised", lambda r: r.getField("value") > bar)
    return (with_next.filter((F.size("raised") == run) & F.coalesce(rises, F.lit(False)))
            .select("sensor_id", F.lit("rise").alias("rule"), "metric",
                    F.col("seq").alias("anchor_seq"),
                    F.col("value").cast("double").alias("baseline"),
                    F.element_at("raised", -1).getField("seq").alias("emit_seq"),
                    "raised"))


def expand_matches(matches: DataFrame, value: Column | None = None) -> DataFrame:
    """One alert per raised reading of each match, with its 1-based ``ordinal``.

    ``value`` computes the alert value from the raised struct ``_r``; by
    default its decimal value as a double.
    """
    exploded = matches.select("*", F.posexplode("raised").alias("_pos", "_r"))
    r = F.col("_r")
    amount = value if value is not None else r.getField("value").cast("double")
    return exploded.select(*alert_rows(
        sensor_id=F.col("sensor_id"), ts=r.getField("ts"), seq=r.getField("seq"),
        rule=F.col("rule"), metric=F.col("metric"), value=amount,
        value_text=r.getField("value_text"), baseline=F.col("baseline"),
        direction=F.lit("high"), ordinal=F.col("_pos") + 1,
        anchor_seq=F.col("anchor_seq"), emit_seq=F.col("emit_seq")))


def rise_alerts(matches: DataFrame) -> DataFrame:
    """First, second, ... alerts of each sustained-rise match."""
    return expand_matches(matches)
