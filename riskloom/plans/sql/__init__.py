"""Reference SQL for the jobs whose result a plain SQL query can state.

Each ``<job>.sql`` file computes the same rows as the job of that name over
the tables registered as views under their own names (``transactions``,
``score_requests``, ``request_fields``, ``model_weights``).  The test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
