"""Reference SQL (DuckDB dialect) stating what some jobs return, over the landed tables as views."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of a job, by job name."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
