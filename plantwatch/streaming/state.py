"""The count-block rules reading by reading, in plain Python.

Each processor consumes one key's new rows and its saved state, and returns
the rows to emit. State is a small JSON-ready dict; rows are dicts with
``sensor_id, kind, ts_us, seq, payload, flush`` (``ts_us`` is the reading
time in microseconds since the epoch, UTC). A row with ``flush`` true carries
no reading: it marks the end of the input and releases whatever is held.

They suit a single sensor's readings outside Spark, and state what the
continuous jobs, which split a sensor's readings over tasks, have to find.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence
from decimal import Decimal

# Wide enough for products and sums of decimal(18,6) values without rounding.
EXACT = decimal.Context(prec=80)
SIX_PLACES = Decimal("0.000001")
DECIMAL_LIMIT = Decimal(10) ** 12
ANALYSED_METRICS = ("AB", "AE", "CE")


def to_decimal(text: str | None) -> Decimal | None:
    """The text as ``decimal(18,6)``: rounded half-up to six places, None if it does not fit."""
    if text is None:
        return None
    try:
        value = Decimal(text).quantize(SIX_PLACES, rounding=decimal.ROUND_HALF_UP, context=EXACT)
    except decimal.InvalidOperation:
        return None
    if not value.is_finite() or abs(value) >= DECIMAL_LIMIT:
        return None
    return value


def to_double(text: str | None) -> float | None:
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def alert(sensor_id, ts_us, seq, rule, *, metric=None, value=None, value_text=None,
          baseline=None, direction=None, ordinal=None, anchor_seq=None, emit_seq=None) -> dict:
    return {"sensor_id": sensor_id, "ts_us": ts_us, "seq": seq, "rule": rule, "metric": metric,
            "value": value, "value_text": value_text, "baseline": baseline,
            "direction": direction, "ordinal": ordinal, "anchor_seq": anchor_seq,
            "emit_seq": emit_seq}


def metric_values(payload: str, metrics: Sequence[str]) -> dict[str, str]:
    """The analysed ``code -> value text`` pairs of a validated oil payload."""
    out = {}
    for pair in payload.split(","):
        code, _, value = pair.partition(":")
        if code in metrics:
            out[code] = value
    return out


def new_rows(state: dict, rows: list[dict]) -> list[dict]:
    """Readings of a batch in ``seq`` order, without copies or readings seen before.

    The input stream is in ``seq`` order, so a copy of a reading already
    taken has a ``seq`` at most the last one taken.
    """
    last = state.get("last_seq")
    out, seen = [], set()
    for row in sorted((r for r in rows if not r["flush"]), key=lambda r: r["seq"]):
        if (last is not None and row["seq"] <= last) or row["seq"] in seen:
            continue
        seen.add(row["seq"])
        out.append(row)
    if out:
        state["last_seq"] = out[-1]["seq"]
    return out


class Processor:
    """One rule's state machine over the rows of one key."""

    #: True when the machine judges lateness by the query's shared watermark.
    wants_watermark = False

    def set_watermark(self, watermark_us: int) -> None:
        """Tell the machine the query's current event-time watermark."""

    def step(self, state: dict, rows: list[dict]) -> list[dict]:
        """Apply a batch of rows, updating ``state`` in place; return the rows to emit."""
        raise NotImplementedError


# ---------------------------------------------------------------- count-block rules


class BlockTemperature(Processor):
    """Blocks of ``size`` readings per sensor; alert when the last exceeds the mean by more than ``threshold``.

    With ``stall``, the first quiet block freezes the sensor for good.
    """

    def __init__(self, size: int = 3, threshold: float = 3, stall: bool = False):
        self.size, self.threshold, self.stall = size, float(threshold), stall

    def take(self, state: dict, row: dict) -> tuple[list[dict], float | None]:
        """Add one reading; return alerts and the mean of a block it closes."""
        if state.get("stalled"):
            return [], None
        buffer = state.setdefault("buffer", [])
        buffer.append([row["ts_us"], row["seq"], row["payload"]])
        if len(buffer) < self.size:
            return [], None
        values = [to_decimal(text) for _, _, text in buffer]
        total = sum((v for v in values if v is not None), Decimal(0))
        mean = float(total) / float(self.size)
        ts_us, seq, text = buffer[-1]
        state["buffer"] = []
        last = to_double(text)
        if last - mean > self.threshold:
            return [alert(row["sensor_id"], ts_us, seq, "block_temperature", value=last,
                          value_text=text, baseline=mean, direction="high", emit_seq=seq)], mean
        if self.stall:
            state["stalled"] = True
        return [], mean

    def step(self, state, rows):
        out = []
        for row in new_rows(state, rows):
            out.extend(self.take(state, row)[0])
        return out


class BlockRise(Processor):
    """Blocks of ``size`` oil readings per sensor; rises of more than ``factor`` inside a block."""

    def __init__(self, size: int = 5, factor: float = 1.01, run: int = 2,
                 metrics: Sequence[str] = ANALYSED_METRICS):
        self.size, self.factor, self.run, self.metrics = size, float(factor), run, tuple(metrics)

    def take(self, state: dict, row: dict) -> tuple[list[dict], dict | None]:
        """Add one reading; return alerts and the closing reading of a block it fills."""
        buffer = state.setdefault("buffer", [])
        buffer.append([row["ts_us"], row["seq"], row["payload"]])
        if len(buffer) < self.size:
            return [], None
        state["buffer"] = []
        close_seq = buffer[-1][1]
        out = []
        for metric in self.metrics:
            series = []
            for ts_us, seq, payload in buffer:
                text = metric_values(payload, self.metrics).get(metric)
                if text is not None:
                    series.append((ts_us, seq, text, to_double(text)))
            for i, (_, anchor_seq, _, anchor) in enumerate(series[:len(series) - self.run]):
                raised = series[i + 1:i + 1 + self.run]
                bar = anchor * self.factor
                if all(v > bar for _, _, _, v in raised):
                    for k, (ts_us, seq, text, v) in enumerate(raised, start=1):
                        out.append(alert(row["sensor_id"], ts_us, seq, "block_rise", metric=metric,
                                         value=v, value_text=text, baseline=anchor,
                                         direction="high", ordinal=k, anchor_seq=anchor_seq,
                                         emit_seq=close_seq))
        return out, {"ts_us": buffer[-1][0], "seq": close_seq}

    def step(self, state, rows):
        out = []
        for row in new_rows(state, rows):
            out.extend(self.take(state, row)[0])
        return out


class BlockMonitor(Processor):
    """Both count-block rules for a group of sensors, plus a report row per full oil block.

    The report row carries the mean of the group's latest closed temperature
    block, in ``seq`` order, or null when none has closed yet.
    """

    def __init__(self, temperature: BlockTemperature | None = None,
                 oil: BlockRise | None = None):
        self.temperature = temperature or BlockTemperature()
        self.oil = oil or BlockRise()

    def step(self, state, rows):
        sensors = state.setdefault("sensors", {})
        out = []
        for row in new_rows(state, rows):
            sensor_state = sensors.setdefault(row["sensor_id"], {})
            if row["kind"] == "temperature":
                alerts, mean = self.temperature.take(sensor_state, row)
                out.extend(alerts)
                if mean is not None:
                    state["mean"] = mean
            else:
                alerts, closing = self.oil.take(sensor_state, row)
                out.extend(alerts)
                if closing is not None:
                    out.append(alert(row["sensor_id"], closing["ts_us"], closing["seq"],
                                     "block_report", baseline=state.get("mean"),
                                     emit_seq=closing["seq"]))
        return out


class OrderedMonitor(Processor):
    """``BlockMonitor`` over sources that are in ``seq`` order each but may lag one another.

    The query's watermark is the ``seq`` that every source has passed. Readings
    beyond it are held, as an earlier one may still come; a flush releases all.
    """

    wants_watermark = True

    def __init__(self, monitor: BlockMonitor | None = None):
        self.monitor = monitor or BlockMonitor()
        self.passed = -1

    def set_watermark(self, watermark_us):
        self.passed = watermark_us // 1000  # a seq is taken for milliseconds

    def step(self, state, rows):
        bound = math.inf if has_flush(rows) else self.passed
        held = state.get("held", []) + [r for r in rows if not r["flush"]]
        state["held"] = [r for r in held if r["seq"] > bound]
        return self.monitor.step(state, [r for r in held if r["seq"] <= bound])


def has_flush(rows: list[dict]) -> bool:
    return any(r["flush"] for r in rows)
