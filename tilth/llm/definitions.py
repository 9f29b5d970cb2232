"""Reference SQL (DuckDB dialect) defining the expected results of selected corpus queries."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

EXACT_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "exact_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
