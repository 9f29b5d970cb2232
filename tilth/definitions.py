"""Reference SQL definitions of the expected query results.

Each package stores them in its ``sql`` directory. They use the DuckDB dialect and read views named after
the source tables. They favour clarity over scalability, and the tests check the Spark jobs against them.
A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_PACKAGES = ("operators", "plans", "quality", "analytics", "models", "streaming")


def has_definition(name: str) -> bool:
    return _source(name) is not None


def load_sql_definition(name: str) -> str:
    sql_file = _source(name)
    if sql_file is None:
        raise KeyError(name)
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )


def _source(name: str) -> Traversable | None:
    candidates = (
        files("tilth") / package / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    return next((candidate for candidate in candidates if candidate.is_file()), None)
