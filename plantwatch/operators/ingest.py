"""Ingest: raw log lines and structured feed records into typed readings.

Validation is one pass of built-in expressions per row. Each distinct
``seq`` gets exactly one outcome: ``accepted``, ``blank`` (log only) or the
first failing reason, tested in this order: too_few_fields (or, for feeds,
missing_field), unknown_kind, bad_time, then bad_number for temperatures or
bad_pair, bad_number, repeated_metric for oil.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import parsing as P
from plantwatch.functions.text import utc_time_text

READING_COLUMNS = ("sensor_id", "kind", "ts", "seq", "payload")
ACCEPTED = "accepted"
BLANK = "blank"


class RejectedRecords(ValueError):
    """Raised in strict mode when any input record fails validation."""


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row.

    A filter on a parsed column is otherwise pushed below the projection
    that parses, with each reference to a shared part (the record body, its
    fields) inlined again, so a line would be parsed a dozen times. The
    optimizer does not push filters through a generator, so passing the
    row through a one-element ``inline`` keeps the parse in one projection.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _reason(kind: Column, ts: Column, payload: Column, first: tuple[str, Column]) -> Column:
    first_reason, first_failed = first
    return (
        F.when(first_failed, F.lit(first_reason))
        .when(kind.isNull(), F.lit("unknown_kind"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when((kind == "temperature") & ~P.is_number(payload), F.lit("bad_number"))
        .when(kind == "oil", P.oil_payload_reason(payload))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines and give each its outcome.

    Input: ``seq`` and ``line`` (other columns are carried along). Adds
    ``sensor_id, kind, ts, payload, outcome``; the parsed fields are only
    meaningful when ``outcome`` is ``accepted``.
    """
    body = P.record_body(F.col("line"))
    parts = F.split(body, ",", 3)
    sensor_id = F.get(parts, 0)
    payload = F.get(parts, 2)
    staged = (lines
              .withColumn("_body", body)
              .withColumn("_parts", parts)
              .withColumn("sensor_id", sensor_id)
              .withColumn("kind", P.kind_of(F.col("sensor_id")))
              .withColumn("ts", P.parse_utc_time(F.get(F.col("_parts"), 1)))
              .withColumn("payload", payload))
    reason = _reason(F.col("kind"), F.col("ts"), F.col("payload"),
                     ("too_few_fields", F.size("_parts") < 3))
    outcome = (F.when(F.col("_body") == "", F.lit(BLANK))
               .otherwise(F.coalesce(reason, F.lit(ACCEPTED))))
    return evaluate_once(staged.withColumn("outcome", outcome).drop("_body", "_parts"))


def accepted_readings(classified: DataFrame) -> DataFrame:
    """Readings of classified lines (see ``classify_lines``) that were accepted."""
    return classified.filter(F.col("outcome") == ACCEPTED).select(*READING_COLUMNS)


def rejects_of(classified: DataFrame) -> DataFrame:
    """Quarantine rows of classified lines: ``seq, source_file, line_no, line, reason``."""
    return (classified.filter(~F.col("outcome").isin(ACCEPTED, BLANK))
            .select("seq", "source_file", "line_no", "line", F.col("outcome").alias("reason")))


def ingest_log(lines: DataFrame) -> DataFrame:
    """Accepted readings of the log: ``sensor_id, kind, ts, seq, payload``, each ``seq`` once.

    ``lines`` may hold copies of a line (same ``seq``, same text). Copies
    are dropped first: the shuffle that drops them also spreads the lines
    over the cluster, so parsing runs in parallel however few files the
    log arrives in.
    """
    return accepted_readings(classify_lines(lines.select("seq", "line").distinct()))


def rejected_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Malformed lines with ``seq, source_file, line_no, line, reason``, each ``seq`` once.

    With ``strict``, the rejects are counted and the call raises
    ``RejectedRecords`` if there are any, so a job can fail before writing.
    """
    rejects = rejects_of(
        classify_lines(lines.select("seq", "source_file", "line_no", "line").distinct()))
    if strict:
        _fail_if_any(rejects)
    return rejects


def _fail_if_any(rejects: DataFrame) -> None:
    found = rejects.limit(1).count()
    if found:
        example = rejects.select("seq", "reason").first()
        raise RejectedRecords(f"input holds rejected records, for example seq {example.seq}: "
                              f"{example.reason}")


def recover_readings(rejects: DataFrame) -> DataFrame:
    """Readings from rejected lines that only hold several records, or full-width characters.

    Such characters are replaced by their ASCII forms, and the line is cut at
    each ``;``. A line is recovered only if all its pieces but blank ones are
    accepted; ``part`` numbers them from 1.
    """
    full_width = range(0xFF01, 0xFF5F)
    plain = F.translate("line", "".join(map(chr, full_width)), "".join(chr(c - 0xFEE0) for c in full_width))
    pieces = rejects.select("seq", F.posexplode(F.split(plain, ";", -1)).alias("part", "line"))
    judged = classify_lines(pieces).filter(F.col("outcome") != BLANK)
    line = Window.partitionBy("seq")
    return (judged.withColumns({"failed": F.count_if(F.col("outcome") != ACCEPTED).over(line),
                                "part": F.row_number().over(line.orderBy("part"))})
            .filter(F.col("failed") == 0).select("seq", "part", "sensor_id", "kind", "ts", "payload"))


def outcome_counts(lines: DataFrame) -> DataFrame:
    """Lines per ``source_file`` and outcome: ``source_file, outcome, n``.

    Each distinct ``seq`` counts once, so the counts of a file sum to its
    distinct ``seq`` count.
    """
    return (classify_lines(lines.select("seq", "source_file", "line").distinct())
            .groupBy("source_file", "outcome")
            .agg(F.count(F.lit(1)).alias("n")))


def classify_feed_records(merged: DataFrame) -> DataFrame:
    """Validate merged feed records (see ``merge_feeds``), one per ``(feed, seq)``.

    Each field is stripped of white space at both ends; a null field fails
    first as missing_field. Kind follows the id, not the feed. Adds
    ``kind, ts, outcome`` and the stripped ``_id, _time, _payload``.
    """
    staged = (merged
              .withColumn("_id", P.strip_edges(F.col("sensor_id")))
              .withColumn("_time", P.strip_edges(F.col("sensor_time")))
              .withColumn("_payload", P.strip_edges(F.col("payload")))
              .withColumn("kind", P.kind_of(F.col("_id")))
              .withColumn("ts", P.parse_utc_time(F.col("_time"))))
    missing = F.col("_id").isNull() | F.col("_time").isNull() | F.col("_payload").isNull()
    reason = _reason(F.col("kind"), F.col("ts"), F.col("_payload"), ("missing_field", missing))
    return evaluate_once(staged.withColumn("outcome", F.coalesce(reason, F.lit(ACCEPTED))))


def dedupe_feeds(merged: DataFrame) -> DataFrame:
    """One row per ``(feed, seq)``; copies of a record are exact, so a whole-row distinct keeps one."""
    return merged.distinct()


def ingest_feeds(merged: DataFrame) -> DataFrame:
    """Accepted feed records as readings plus ``feed``, each ``(feed, seq)`` once.

    ``payload`` is the stripped value text. Copies are dropped before
    validation, by the shuffle that also spreads the records for parsing.
    """
    return accepted_feed_readings(dedupe_feeds(merged))


def accepted_feed_readings(records: DataFrame) -> DataFrame:
    """Accepted readings of feed records as they come, copies included.

    For streams, which drop copies by key against what earlier micro-batches
    stored.
    """
    return (classify_feed_records(records)
            .filter(F.col("outcome") == ACCEPTED)
            .select(F.col("_id").alias("sensor_id"), "kind", "ts", "seq",
                    F.col("_payload").alias("payload"), "feed"))


def mapped_records(table: DataFrame, sensor_id: str | Column, time: str | Column, value: str | Column,
                   seq: str | Column = "seq", feed: str = "table") -> DataFrame:
    """Any structured table or stream as merged feed records, for the functions above.

    The arguments name its columns or compute them. ``value`` holds a
    temperature or, for oil sensors, the metric pairs. Times may be instants,
    and values numbers; both are turned into the text that feeds have.
    """
    rows = table.select(F.lit(feed).alias("feed"), *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in
                                                     {"seq": seq, "sensor_id": sensor_id, "sensor_time": time, "payload": value}.items()])
    if rows.schema["sensor_time"].dataType.typeName() == "timestamp":
        rows = rows.withColumn("sensor_time", utc_time_text(F.col("sensor_time")))
    return rows.withColumns({"seq": F.col("seq").cast("long"), "payload": F.col("payload").cast("string")})


def feed_rejected_records(merged: DataFrame, strict: bool = False) -> DataFrame:
    """Rejected feed records with their raw fields and ``reason``."""
    rejects = (classify_feed_records(dedupe_feeds(merged))
               .filter(F.col("outcome") != ACCEPTED)
               .select("feed", "seq", "sensor_id", "sensor_time", "payload",
                       F.col("outcome").alias("reason")))
    if strict:
        _fail_if_any(rejects)
    return rejects
