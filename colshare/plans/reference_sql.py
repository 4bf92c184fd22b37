"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file is a query over the job's input tables, registered as views
under their table names. Tests run it and compare its rows with the job's result.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("colshare.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def text(job: str) -> str:
    return resources.files("colshare.plans").joinpath("sql", f"{job}.sql").read_text("utf-8")
