"""Where jobs keep their own outputs, checkpoints and stream state.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``, so every executor of a cluster sees it and a
lost executor's work can be recomputed from it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


class NoSharedFolder(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, or from the Spark context's
    checkpoint directory when that was set in code.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise NoSharedFolder(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach before running this job")
    return value.rstrip("/")


def input_tag(path: str) -> str:
    """A short stable name for an input location."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def stable_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder that is the same on every run of ``job`` over ``source``.

    Outputs written here with overwrite replace those of an earlier run.
    """
    return f"{shared_dir(spark)}/plantwatch/{job}/{input_tag(source)}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/plantwatch/{job}/run-{uuid.uuid4().hex}"
