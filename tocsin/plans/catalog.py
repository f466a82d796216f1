"""Discover named queries and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "store",
    "streams",
    "reports",
    "quality",
    "search",
    "geo",
    "estimates",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def _expand_sql_includes(sql_file: Traversable) -> str:
    """Read a SQL file, recursively replacing each ``{{name}}`` with ``shared/name.sql``."""
    shared_dir = resources.files(__package__) / "shared"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_includes(shared_dir / f"{match[1]}.sql"),
        sql_file.read_text("utf-8").strip(),
    )


def load_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none.

    The SQL expects views with the same names as the tables.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return _expand_sql_includes(sql_file) if sql_file.is_file() else None
