"""Pivot sparse rows with a dynamic set of fields into a wide table with one column per field.

The query planner and the Parquet writer do not scale to many thousands of columns, and most values would be null
anyway. The most frequently populated fields each get a column, and the rest go into an overflow map column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zvirka.functions.logic import column, literal
from zvirka.operators.columns import make_unique_names

MAX_COLUMNS = 1_000
OVERFLOW_COLUMN = "other_fields"


@dataclass(frozen=True)
class WideLayout:
    """Metadata for the ``fields`` that become columns, and whether an overflow column is needed."""

    fields: list[Row]
    overflows: bool

    def table(
        self, df: DataFrame, keys: Sequence[str], columns: Sequence[tuple[str, Column]]
    ) -> DataFrame:
        """Select ``keys`` and the named ``columns``, plus the rest of the ``cells`` map if the layout overflows."""
        fields_sql = ", ".join(literal(row.field) for row in self.fields)
        overflow = (
            {
                OVERFLOW_COLUMN: F.expr(
                    f"map_filter(cells, (name, value) -> name NOT IN ({fields_sql}))"
                )
            }
            if self.overflows
            else {}
        )
        names = make_unique_names([name for name, _ in columns], [*keys, *overflow])
        values = [*(value for _, value in columns), *overflow.values()]
        return df.select(*map(column, keys), *values).toDF(*keys, *names, *overflow)


def choose_layout(
    field_stats: DataFrame, order: Sequence[str], max_columns: int = MAX_COLUMNS
) -> WideLayout:
    """Select the fields with the highest ``n_filled`` and sort them by ``order``. Expects one row per ``field``."""
    if max_columns < 1:
        raise ValueError("max_columns must be positive")
    candidates = (
        field_stats.orderBy(F.desc("n_filled"), *order).limit(max_columns + 1).collect()
    )
    selected = sorted(
        candidates[:max_columns], key=lambda row: [row[name] for name in order]
    )
    return WideLayout(selected, len(candidates) > max_columns)


def cell(field: str) -> str:
    """Return a SQL expression that looks up ``field`` in the ``cells`` map, yielding null if it is missing."""
    return f"try_element_at(cells, {literal(field)})"
