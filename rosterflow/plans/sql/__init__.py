"""Expected-result SQL for the queries, written for DuckDB over the landed tables as views.

Each file states what one query returns, independently of the Spark plan; the tests
compare the query's rows with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The expected SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
