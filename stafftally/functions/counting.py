"""Helpers for tables with many count columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sum_aggregates(column_names: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({quoted(name)}) AS {quoted(name)}") for name in column_names]


def row_sum(column_names: Iterable[str]) -> Column:
    """Sum the given columns row-wise, treating null as 0."""
    return expr(" + ".join(f"coalesce({quoted(name)}, 0L)" for name in column_names))
