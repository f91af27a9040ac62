"""DuckDB SQL that states what some queries return, for tests of the Spark jobs.

Each statement is its own ``sql/<query>.sql`` file beside this module. The
SQL reads the input tables as views under their own names and computes the
same rows in a different engine, so a test can compare the two results.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name to DuckDB SQL, one entry per ``sql/<name>.sql`` file."""
    folder = resources.files("plantwatch.plans").joinpath("sql")
    if not folder.is_dir():
        return {}
    return {item.name[:-4]: item.read_text(encoding="utf-8")
            for item in sorted(folder.iterdir(), key=lambda i: i.name)
            if item.name.endswith(".sql")}
