"""Discovery of the queries that run on a data directory, and loading of their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(package: str) -> dict[str, Query]:
    """Find public ``(spark, data_dir)`` functions in ``plans``, ``jobs`` or ``streaming``."""
    parent = importlib.import_module(f"shelfpulse.{package}")
    queries = {}
    for module_info in pkgutil.iter_modules(parent.__path__, f"{parent.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def load_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none.

    The SQL reads views of the input tables and is stored in the ``sql`` directory next to the
    query's module. It is written for clarity rather than scale, which makes it an independent
    check of the Spark plan.
    """
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_sql = (files("shelfpulse") / "sql" / "shared_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
