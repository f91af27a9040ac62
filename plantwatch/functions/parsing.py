"""Column expressions that read the sensor record grammar.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the parsing runs inside whole-stage code generation on the
executors. Patterns are anchored with ``\\A`` and ``\\z`` rather than ``^`` and
``$``: Java's ``$`` also matches before a final line terminator such as
U+2028, which would let ``"29\\u2028"`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits, optional point and digits.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# A time shaped exactly yyyy-MM-dd HH:mm:ss, ASCII digits only, up to 23:59:59.
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# White space removed at both ends of a record: space, tab, CR and LF.
EDGE_SPACE = " \t\r\n"

# The byte-order mark some gateways write at the start of a file.
BOM = "\ufeff"

# An oil payload whose every comma-separated pair has exactly one colon. The
# repeated group never gives back what it matched (``*+``), so payloads of any
# length are matched by a loop instead of by recursion.
PAIRS_PATTERN = r"\A[^,:]*:[^,:]*(?:,[^,:]*:[^,:]*)*+\z"

# The same, with every value a plain decimal number.
NUMBER_PAIRS_PATTERN = (r"\A[^,:]*:[+-]?[0-9]+(?:\.[0-9]+)?"
                        r"(?:,[^,:]*:[+-]?[0-9]+(?:\.[0-9]+)?)*+\z")

# Outcomes of line validation, in the order the tests are applied.
REJECT_REASONS = (
    "too_few_fields",
    "unknown_kind",
    "bad_time",
    "bad_pair",
    "bad_number",
    "repeated_metric",
)


def strip_edges(text: Column) -> Column:
    """Remove space, tab, CR and LF at both ends (``trim`` only removes spaces)."""
    return F.btrim(text, F.lit(EDGE_SPACE))


def record_body(line: Column) -> Column:
    """The record text of a raw log line.

    Drops one leading byte-order mark, then white space at both ends, then
    one trailing ``;``. An empty result marks a blank line. Built from
    prefix, suffix and trim tests rather than regular expressions, since
    validation reads the body several times per line.
    """
    no_bom = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    stripped = strip_edges(no_bom)
    return (F.when(stripped.endswith(";"), F.substring(stripped, F.lit(1), F.length(stripped) - 1))
            .otherwise(stripped))


def is_number(text: Column) -> Column:
    """True when ``text`` is a plain decimal number; null input gives false."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def kind_of(sensor_id: Column) -> Column:
    """``temperature`` for ids starting with upper-case T, ``oil`` for Q, else null."""
    return (
        F.when(sensor_id.startswith("T"), F.lit("temperature"))
        .when(sensor_id.startswith("Q"), F.lit("oil"))
    )


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null unless a real time.

    The time pattern also bounds the clock, and the cast rejects days that don't
    exist. Seconds since the epoch are added up from the date and the clock, so
    the result does not depend on the session time zone and no formatter or
    zone lookup runs per row. Feb 30, month 13, hour 24 and second 60 all
    give null.
    """
    def part(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("int")

    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    return F.when(text.rlike(TIME_PATTERN), F.timestamp_seconds(days * 86400 + part(12) * 3600 + part(15) * 60 + part(18)))


def metric_pairs(payload: Column) -> Column:
    """Split an oil payload into its ``code:value`` pair strings, keeping empties."""
    return F.split(payload, ",", -1)


def pair_code(pair: Column) -> Column:
    return F.substring_index(pair, ":", 1)


def pair_value(pair: Column) -> Column:
    return F.substring_index(pair, ":", -1)


def oil_payload_reason(payload: Column) -> Column:
    """First failing test of an oil payload, or null when it is valid.

    Tests, in order: every pair has exactly one colon (bad_pair), every value
    is a number (bad_number), no code repeats, case-sensitively
    (repeated_metric). Time and stack depth don't grow faster than the payload.
    Values that are all numbers imply pairs, so a valid payload is matched once.
    """
    codes = metric_pairs(F.regexp_replace(payload, ":[^,]*", ""))
    return (
        F.when(payload.rlike(NUMBER_PAIRS_PATTERN), F.when(F.size(F.array_distinct(codes)) < F.size(codes), F.lit("repeated_metric")))
        .when(~payload.rlike(PAIRS_PATTERN), F.lit("bad_pair"))
        .when(payload.isNotNull(), F.lit("bad_number"))
    )


def to_value(text: Column) -> Column:
    """A validated number as ``decimal(18,6)``; null if it does not fit."""
    return text.try_cast("decimal(18,6)")
