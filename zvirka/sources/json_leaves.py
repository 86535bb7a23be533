"""Flatten stored JSON arrays of objects whose schema is not known in advance.

Spark's JSON functions require known paths or a fixed depth, and they lose precision on long numbers. The bodies are
therefore parsed in Python, preserving the original text of every number.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zvirka.functions.numbers import INTEGER_PATTERN, parse_whole
from zvirka.operators.row_streams import map_partition_rows
from zvirka.operators.wide import MAX_COLUMNS, cell, choose_layout
from zvirka.scratch import materialize
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_SCHEMA = (
    "path: string, value_type: string, value: string, field: string, in_list: boolean"
)


@dataclass(frozen=True)
class JsonLeaves:
    """``items`` has one row per object in a valid response. ``quarantine`` has the invalid responses.

    Each object has an ``item_no``, its ``leaves``, and a ``cells`` map from field name to leaf values.
    """

    items: DataFrame
    quarantine: DataFrame

    def long(self) -> DataFrame:
        """Return one row per scalar leaf, with its ``path`` (such as ``a.b[1]``), ``value_type`` and ``value``."""
        return self.items.select("*", F.inline("leaves")).drop(
            "leaves", "cells", "field", "in_list"
        )

    def wide(self, max_columns: int = MAX_COLUMNS) -> DataFrame:
        """Return one row per object and one column per leaf (``a.b`` as ``a_b``), using the narrowest lossless type.

        A leaf that appears inside a nested array in any object becomes an array of its values in document order.
        Beyond ``max_columns``, the rarest leaves go into the ``other_fields`` map, as string arrays keyed like ``a.b``.
        """
        overflows_bigint = (
            F.col("value").rlike(INTEGER_PATTERN) & parse_whole(F.col("value")).isNull()
        )
        data_type = (
            F.when(F.every(F.col("value_type") == "boolean"), "boolean")
            .when(
                F.some((F.col("value_type") != "number") | overflows_bigint), "string"
            )
            .when(F.every(F.col("value").rlike(INTEGER_PATTERN)), "bigint")
            .otherwise("double")
        )
        aggregates = (
            data_type.alias("kind"),
            F.some("in_list").alias("in_list"),
            F.count("*").alias("n_filled"),
        )
        field_stats_df = (
            self.items.select(F.inline("leaves")).groupBy("field").agg(*aggregates)
        )
        layout = choose_layout(field_stats_df, ["field"], max_columns)

        def build_typed_column(row: Row) -> Column:
            values_sql = f"cast({cell(row.field)} AS array<{row.kind}>)"
            return F.expr(
                f"coalesce({values_sql}, array())"
                if row.in_list
                else f"get({values_sql}, 0)"
            )

        columns = [
            (row.field.replace(".", "_"), build_typed_column(row))
            for row in layout.fields
        ]
        return layout.table(
            self.items, self.items.drop("leaves", "cells").columns, columns
        )


def extract_leaves(answers: DataFrame) -> JsonLeaves:
    """Extract the JSON leaves from the ``body`` column, passing the other columns of ``answers`` through.

    Only complete, valid arrays are accepted. ``item_no`` is the 1-based array index. Null values are skipped.
    """
    passthrough_df = answers.drop("body")
    item_schema = f"item_no int, leaves array<struct<{_LEAF_SCHEMA}>>, cells map<string, array<string>>"
    schema = (
        f"{passthrough_df.schema.toDDL()}, {item_schema}, reason string, body string"
    )
    parsed_df = materialize(
        map_partition_rows(
            answers.select(*passthrough_df.columns, F.make_valid_utf8("body")),
            _parse_bodies,
            schema,
        )
    )
    return JsonLeaves(
        parsed_df.filter("reason IS NULL").drop("reason", "body"),
        parsed_df.filter("reason IS NOT NULL").drop("item_no", "leaves", "cells"),
    )


class _RawNumber(str):
    """The original text of a JSON number."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_bodies(answers: Iterator[tuple]) -> Iterator[tuple]:
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_constant
    )
    for *passthrough, body in answers:
        try:
            items = decoder.decode(body or "")
            reason = None if isinstance(items, list) else "not an array"
        except (ValueError, RecursionError):
            reason = "no body" if body is None else "not valid JSON"
        if reason:
            yield *passthrough, None, None, None, reason, body
            continue
        for item_no, item in enumerate(items, 1):
            if isinstance(item, dict):
                leaves = list({leaf[0]: leaf for leaf in _iter_leaves(item)}.values())
                cells = {}
                for _, _, value, field, _ in leaves:
                    cells.setdefault(field, []).append(value)
                yield *passthrough, item_no, leaves, cells, None, None


def _iter_leaves(item: dict) -> Iterator[tuple]:
    stack = [(name, name, False, value) for name, value in reversed(item.items())]
    while stack:
        path, field, in_list, value = stack.pop()
        if isinstance(value, dict):
            members = reversed(value.items())
            stack += (
                (f"{path}.{name}", f"{field}.{name}", in_list, child)
                for name, child in members
            )
        elif isinstance(value, list):
            stack += (
                (f"{path}[{n}]", field, True, value[n - 1])
                for n in range(len(value), 0, -1)
            )
        elif isinstance(value, bool):
            yield _replace_lone_surrogates(path), "boolean", str(
                value
            ).lower(), _replace_lone_surrogates(field), in_list
        elif value is not None:
            value_type = "number" if isinstance(value, _RawNumber) else "string"
            yield _replace_lone_surrogates(path), value_type, _replace_lone_surrogates(
                value
            ), _replace_lone_surrogates(field), in_list


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with ``?``. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()
