"""Multi-column DataFrame operations."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import column, literal
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def find_matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a case-insensitive match for the regex ``pattern``."""
    return [name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]


def make_unique_names(
    names: Iterable[str | None], reserved: Iterable[str] = ()
) -> list[str]:
    """Return unique column names, numbering any that are missing, duplicated or ``reserved`` (case-insensitive)."""
    seen = {name.lower() for name in reserved}
    result = []
    for position, name in enumerate(names, 1):
        name = name or f"column_{position}"
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        result.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(result[-1].lower())
    return result


def map_columns(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each named column in a single projection."""
    return df.withColumns({name: transform(column(name)) for name in names})


def sentinel_to_null(df: DataFrame, sentinel: str) -> DataFrame:
    """Replace values equal to ``sentinel`` with null in all string columns."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return map_columns(df, string_cols, lambda col: F.nullif(col, F.lit(sentinel)))


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables by column name, prepending a ``source_col`` column with each table's mapping key."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(source_col), "*") for key, df in tables.items()),
    )


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``column_name`` for every column of the tables, including empty tables."""
    values_sql = ", ".join(
        f"({literal(key)}, {literal(name)})"
        for key, df in tables.items()
        for name in df.columns
    )
    return (
        next(iter(tables.values()))
        .sparkSession.sql(f"VALUES {values_sql}")
        .toDF("table_name", "column_name")
    )


def cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the tables to ``table_name``, ``column_name`` and ``value``. Column types must be compatible."""
    unpivoted = {
        key: df.unpivot([], None, "column_name", "value") for key, df in tables.items()
    }
    return union_tables(unpivoted, "table_name")
