"""Shared fixtures: one local Spark session and small input folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from builders import write_dimensions, write_feeds, write_log


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="plantwatch-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("plantwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture
def tables(tmp_path):
    """A builder: ``tables(lines, ...)`` writes a small input folder and returns its path."""
    def build(lines: list[str], seqs: list[int] | None = None,
              temperature=(), oil=(), sensors=()) -> str:
        folder = Path(tempfile.mkdtemp(prefix="tables-", dir=tmp_path))
        write_log(folder, lines, seqs=seqs)
        write_feeds(folder, list(temperature), list(oil))
        write_dimensions(folder, list(sensors))
        return str(folder)
    return build
