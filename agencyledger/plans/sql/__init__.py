"""Independent DuckDB statements of what some jobs return.

Each ``<job>.sql`` file states, over views named after the tables, the result
the job of that name must produce with its default parameters.  The tests
run both and compare them as multisets.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
