"""DuckDB SQL stating the expected result of jobs whose output plain SQL can express.

Each ``<job>.sql`` file reads the input tables as views named after them and
returns the job's columns.  The tests compare every job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
