"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<job>.sql`` file sits beside the code that computes that job and is
written for DuckDB over views named after the input tables (``trips``,
``late_trips``, ``scheduled_runs``, ``lake_objects``).  Timestamps are
returned as UTC wall-clock values.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The reference SQL text for job ``name``, or None if it has none."""
    for path in _ROOT.rglob(f"{name}.sql"):
        return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL text in the package, by job name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
