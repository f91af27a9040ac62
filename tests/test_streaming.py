"""Streams stopped and restarted lose nothing and repeat nothing.

The smallest log is cut into three files by ``seq`` range, with a few lines
of each file delivered again at the start of the next. A stream first sees
two files and stops; the third file then arrives and the stream restarts
from its checkpoint. The result must equal the batch job over all lines.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantwatch.operators.ingest import READING_COLUMNS
from plantwatch.plans import queries as Q
from plantwatch.streaming import jobs


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def split_log(data_dir):
    """Folders ``first`` (two log files) and ``whole`` (all three), plus the full table folder."""
    source = data_dir / "sf0.001"
    log = pq.read_table(source / "sensor_log.parquet")
    log = log.sort_by("seq")
    n = log.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = []
    for i in range(3):
        part = log.slice(cuts[i], cuts[i + 1] - cuts[i])
        if i > 0:
            # The last five lines of the previous file are delivered again.
            part = pa.concat_tables([log.slice(cuts[i] - 5, 5), part])
        parts.append(part)
    base = tempfile.mkdtemp(prefix="split-log-")
    folders = {}
    for name, count in (("first", 2), ("whole", 3)):
        root = os.path.join(base, name)
        os.makedirs(os.path.join(root, "sensor_log.parquet"))
        for i in range(count):
            pq.write_table(parts[i], os.path.join(root, "sensor_log.parquet", f"part-{i}.parquet"))
        for table in ("metric_codes", "sensors", "temperature_feed", "oil_feed"):
            pq.write_table(pq.read_table(source / f"{table}.parquet"),
                           os.path.join(root, f"{table}.parquet"))
        folders[name] = root
    return folders


def restart_in_place(split_log, start):
    """Run ``start(root)`` to the end over two files, add the third, run it again."""
    live = tempfile.mkdtemp(prefix="live-")
    root = os.path.join(live, "tables")
    os.makedirs(os.path.join(root, "sensor_log.parquet"))
    for name in os.listdir(split_log["whole"]):
        if name != "sensor_log.parquet":
            os.symlink(os.path.join(split_log["whole"], name), os.path.join(root, name))
    for i in range(2):
        os.symlink(os.path.join(split_log["whole"], "sensor_log.parquet", f"part-{i}.parquet"),
                   os.path.join(root, "sensor_log.parquet", f"part-{i}.parquet"))
    jobs.run_to_end(start(root))
    os.symlink(os.path.join(split_log["whole"], "sensor_log.parquet", "part-2.parquet"),
               os.path.join(root, "sensor_log.parquet", "part-2.parquet"))
    jobs.run_to_end(start(root))


def test_ingest_resumes_without_loss_or_repeats(spark, split_log):
    run = jobs.RunFolders.fresh(spark, "test_ingest_restart")
    restart_in_place(split_log, lambda root: jobs.log_ingest_stream(
        spark, root, run.out, run.checkpoint, max_files=1))
    got = spark.read.parquet(f"{run.out}/readings")
    assert got.count() == got.select("seq").distinct().count()
    assert rows(got, READING_COLUMNS) == rows(Q.ingest_sensor_log(spark, split_log["whole"]),
                                              READING_COLUMNS)
    rejects = spark.read.parquet(f"{run.out}/rejects")
    want = Q.rejected_lines(spark, split_log["whole"])
    assert rows(rejects, want.columns) == rows(want, want.columns)
