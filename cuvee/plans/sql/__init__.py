"""Plain SQL statements of what several jobs return, written for DuckDB over the same input
tables registered as views under their own names. They state each result independently of
the Spark plan and serve as its executable specification in the tests."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``name`` (a file ``<name>.sql`` beside this module)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
