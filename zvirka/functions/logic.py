"""Null-aware boolean expressions, and quoting of SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format ``value`` as a SQL literal."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else str(value)
    )


def column(name: str) -> Column:
    """Return the column named exactly ``name``, treating dots as part of the name rather than struct field access."""
    return F.col(quoted(name))


def if_else(condition: Column, if_true: Column | str, if_false: Column | str) -> Column:
    """Return ``if_true`` or ``if_false`` depending on ``condition``, or null if the condition is null."""
    return F.when(condition, if_true).when(~condition, if_false)


def any_column(
    column_names: Iterable[str], predicate: Callable[[Column], Column]
) -> Column:
    """Return true if ``predicate`` holds for any column, else false. A null does not mask a match in another column."""
    return F.coalesce(
        reduce(or_, (predicate(column(name)) for name in column_names)), F.lit(False)
    )
