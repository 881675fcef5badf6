"""Loader for the DuckDB SQL files stored alongside the queries and named for what they compute."""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement, recursively expanding each ``{{other}}`` as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda include: f"(\n{statement(include[1])})", sql)
