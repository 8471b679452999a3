"""Reference SQL (DuckDB dialect) of the final tables the streaming jobs maintain."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
