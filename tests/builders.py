"""Builders for small input tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The metric dictionary as the requirement gives it: AB acidity, AE viscosity,
# CE water content, plus two codes the rules do not analyse.
METRIC_CODES = [
    ("AB", "酸度", "acidity", "mgKOH/g"),
    ("AE", "粘稠度", "viscosity", "mPa.s"),
    ("CE", "含水量", "water content", "%"),
    ("DN", "密度", "density", "kg/m3"),
    ("FP", "闪点", "flash point", "degC"),
]


def write_log(folder: Path, lines: list[str], source_file: str = "plant/gw0/20200130.log",
              seqs: list[int] | None = None) -> None:
    """Write ``sensor_log`` with one row per line, arrival order as given."""
    seqs = seqs or list(range(1, len(lines) + 1))
    # A copy of a delivered line is exact: it keeps the line number of its first delivery.
    first_no: dict[int, int] = {}
    line_nos = [first_no.setdefault(s, i) for i, s in enumerate(seqs, start=1)]
    start = dt.datetime(2020, 1, 30, tzinfo=dt.timezone.utc)
    table = pa.table({
        "seq": pa.array(seqs, pa.int64()),
        "source_file": pa.array([source_file] * len(lines)),
        "line_no": pa.array(line_nos, pa.int64()),
        "line": pa.array(lines, pa.string()),
        "ingested_at": pa.array([start + dt.timedelta(seconds=s) for s in seqs],
                                pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, folder / "sensor_log.parquet")


def write_feeds(folder: Path, temperature: list[tuple], oil: list[tuple]) -> None:
    """Write both feeds from ``(seq, sensor_id, sensor_time, value_or_payload)`` rows."""
    for name, rows, value_col in (("temperature_feed", temperature, "value"),
                                  ("oil_feed", oil, "payload")):
        cols = list(zip(*rows)) if rows else [[], [], [], []]
        table = pa.table({
            "seq": pa.array(cols[0], pa.int64()),
            "sensor_id": pa.array(cols[1], pa.string()),
            "sensor_time": pa.array(cols[2], pa.string()),
            value_col: pa.array(cols[3], pa.string()),
        })
        pq.write_table(table, folder / f"{name}.parquet")


def write_dimensions(folder: Path, sensors: list[tuple] = ()) -> None:
    """Write ``metric_codes`` and a ``sensors`` registry of ``(sensor_id, watched)`` rows."""
    codes = list(zip(*METRIC_CODES))
    pq.write_table(pa.table({"code": codes[0], "label": codes[1], "name_en": codes[2],
                             "unit": codes[3]}), folder / "metric_codes.parquet")
    ids = [s for s, _ in sensors]
    pq.write_table(pa.table({
        "sensor_id": pa.array(ids, pa.string()),
        "kind": pa.array(["temperature" if s.startswith("T") else "oil" for s in ids], pa.string()),
        "plant": pa.array(["north works"] * len(ids), pa.string()),
        "unit": pa.array(["U01"] * len(ids), pa.string()),
        "installed_on": pa.array([dt.date(2020, 1, 1)] * len(ids), pa.date32()),
        "retired_on": pa.array([None] * len(ids), pa.date32()),
        "watched": pa.array([w for _, w in sensors], pa.bool_()),
    }), folder / "sensors.parquet")


def series_lines(sensor: str, values: list, day: str = "2020-01-30",
                 start_second: int = 0) -> list[str]:
    """Lines of one sensor, one reading per second from ``day`` 19:00:00."""
    out = []
    for i, v in enumerate(values):
        t = dt.datetime.fromisoformat(f"{day} 19:00:00") + dt.timedelta(seconds=start_second + i)
        out.append(f"{sensor},{t:%Y-%m-%d %H:%M:%S},{v};")
    return out
