"""DuckDB statements of job results, used by the tests as an independent check.

Each ``<job>.sql`` reads the source tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def statement(job: str) -> str:
    return resources.files(__name__).joinpath(f"{job}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
