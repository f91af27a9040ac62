"""Plain-text logs: every line once, numbered within its file and across files."""

from __future__ import annotations

import os
import tempfile

from plantwatch.operators import ingest
from plantwatch.sources.tables import read_text_log


def write_files(folder: str) -> dict[str, list[str]]:
    # Log lines made up for this test; some are malformed on purpose.
    files = {
        "a.log": [f"T{i % 7},2020-01-30 19:{i // 60 % 60:02d}:{i % 60:02d},{20 + i % 9};"
                  for i in range(3000)],
        "b.log": ["", "  T1,2020-01-31 00:00:00,25", "X1,2020-01-31 00:00:01,25;", "Q1,oops"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    return files


def test_lines_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-log-")
    files = write_files(folder)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8192")  # several splits per file
    try:
        rows = read_text_log(spark, folder).collect()
    finally:
        spark.conf.set(key, before)
    assert len(rows) == sum(len(v) for v in files.values())
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.source_file), []).append((r.line_no, r.line))
    for name, lines in files.items():
        assert sorted(by_file[name]) == list(enumerate(lines, start=1))
    order = [(os.path.basename(r.source_file), r.line_no) for r in sorted(rows, key=lambda r: r.seq)]
    assert order == sorted(order)
    assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1))


def test_text_log_ingests_like_a_table(spark):
    folder = tempfile.mkdtemp(prefix="text-log-")
    write_files(folder)
    lines = read_text_log(spark, folder)
    readings = ingest.ingest_log(lines)
    rejects = {r.line: r.reason for r in ingest.rejected_lines(lines).collect()}
    assert readings.count() == 3001
    assert rejects == {"X1,2020-01-31 00:00:01,25;": "unknown_kind", "Q1,oops": "too_few_fields"}


def test_numbering_sorts_splits_but_not_lines(spark):
    folder = tempfile.mkdtemp(prefix="text-log-")
    write_files(folder)
    plan = read_text_log(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not [line for line in windows if "_row_id" in line]
