"""Look up queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from railtally.plans import (
    evaluation,
    exploration,
    modelling,
    raw,
    reports,
    streams,
    timetable,
    trips,
)

_QUERY_MODULES = (
    raw,
    trips,
    timetable,
    exploration,
    reports,
    modelling,
    evaluation,
    streams,
)
_SQL_FOLDER = files("railtally.plans") / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has none (approximate and model-based queries).

    The SQL reads views named after the input tables. Each `@other` placeholder is expanded recursively to
    another query's SQL or to a shared fragment in `parts`.
    """
    for sql_file in (
        _SQL_FOLDER / f"{name}.sql",
        _SQL_FOLDER / "parts" / f"{name}.sql",
    ):
        if sql_file.is_file():
            return re.sub(
                r"@(\w+)",
                lambda match: f"(\n{load_sql_definition(match[1])})",
                sql_file.read_text(encoding="utf-8"),
            )
    return None
