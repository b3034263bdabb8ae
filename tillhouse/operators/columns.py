"""Helpers for working with DataFrame columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a single error listing all missing columns, before any Spark job starts."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Table {table_name} lacks the columns {', '.join(missing)}"
        )


def make_unique_name(name: str, existing_names: Iterable[str], suffix: str) -> str:
    """Append ``suffix`` until ``name`` is not in ``existing_names``, ignoring case like Spark."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += suffix
    return name


def select_and_rename(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``aliases``, in mapping order, and rename them."""
    return df.select(*(column(name).alias(alias) for name, alias in aliases.items()))


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions (such as parsing) used in later filters.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that uses it. It does not push through a generator, so exploding a one-element
    array ensures each expression is evaluated once per row.
    """
    computed = struct(*(expr.alias(name) for name, expr in columns.items()))
    return (
        df.withColumn("_computed", explode(array(computed)))
        .withColumns({name: col("_computed")[name] for name in columns})
        .drop("_computed")
    )
