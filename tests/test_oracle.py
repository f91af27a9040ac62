"""Spark queries equal the DuckDB statements that state their results.

Each ``plantwatch/plans/sql/<query>.sql`` file is run by DuckDB over the
same Parquet tables, registered as views under their own names, and its
rows must equal the Spark query's rows (doubles to 9 significant digits).
The smallest scale and the small table set with nulls, repeated rows and
repeated keys are both checked.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pytest

from plantwatch.plans import oracle
from plantwatch.plans import queries as Q

STATEMENTS = oracle.statements()
TABLES = ("sensor_log", "temperature_feed", "oil_feed", "sensors", "metric_codes")


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def normal_rows(rows):
    return sorted((tuple(normal(v) for v in row) for row in rows), key=repr)


def folders(data_dir: Path) -> list[Path]:
    out = [data_dir / "sf0.001"]
    if (data_dir / "odd").is_dir():
        out.append(data_dir / "odd")
    return out


def duck_rows(folder: Path, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder / table}.parquet')")
    return con.execute(sql).fetchall()


def test_every_statement_names_a_query():
    assert STATEMENTS
    for name in STATEMENTS:
        assert callable(getattr(Q, name))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_equals_statement(spark, data_dir, name):
    for folder in folders(data_dir):
        got = getattr(Q, name)(spark, str(folder)).collect()
        want = duck_rows(folder, STATEMENTS[name])
        assert len(got) == len(want), folder
        assert normal_rows(got) == normal_rows(want), folder
