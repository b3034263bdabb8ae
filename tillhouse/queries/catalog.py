"""Look up queries and their reference SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    bronze,
    customers,
    estimates,
    freshness,
    gold,
    incremental,
    models,
    reports,
    serving,
    silver,
    steps,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    silver,
    gold,
    incremental,
    serving,
    freshness,
    reports,
    customers,
    estimates,
    models,
    streams,
    steps,
    storage,
)
_SQL = resources.files("tillhouse.queries") / "sql"

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Run a query by name, passing the reference time ``as_of`` if the query accepts it."""
    query = QUERIES[name]
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(query).parameters else {}
    return query(spark, data_dir, **kwargs)


def sql_statements() -> dict[str, str]:
    """Return the available DuckDB statements by query name. They read snapshot tables as views."""
    names = sorted(
        file.name.removesuffix(".sql") for file in _SQL.iterdir() if file.is_file()
    )
    return {
        name: expand_sql_includes("SELECT * FROM {{" + name + "}}") for name in names
    }


def expand_sql_includes(statement: str) -> str:
    """Recursively replace each ``{{name}}`` with the SQL in ``sql/<name>.sql``, as a subquery."""

    def expand_include(match: re.Match) -> str:
        sql = (_SQL / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_sql_includes(sql)})"

    return re.sub(r"\{\{([\w/]+)\}\}", expand_include, statement)
