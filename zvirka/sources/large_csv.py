"""Load CSV files of any size, with headers, into a typed table. ``csv_records`` splits each file across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.concurrency import run_concurrently
from zvirka.operators.columns import union_tables
from zvirka.sources.csv import CsvLayout, type_of_rank, type_rank, cast_field
from zvirka.sources.csv_headers import resolve_headers
from zvirka.sources.csv_records import read_records
from zvirka.sources.dialect import DEFAULT_DIALECT, Dialect
from zvirka.sources.sinks import create_empty_df

EMPTY_LAYOUT = CsvLayout({})
TYPE_MISMATCH_SCHEMA = (
    "file string, line_no bigint, column_name string, pinned_type string, value string"
)

_FRACTIONAL_TYPES = ("double", "float", "decimal")


@dataclass(frozen=True)
class LoadedCsv:
    """The typed ``rows``, the malformed records in ``quarantine``, and the type mismatches in ``misfits``.

    A quarantined record has a ``file``, ``line_no`` and ``reason``, and either parsed ``fields`` or the raw ``record``.
    """

    rows: DataFrame
    quarantine: DataFrame
    misfits: DataFrame


def load_large_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout = EMPTY_LAYOUT,
    *,
    keep_others: bool = True,
    range_bytes: int | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> LoadedCsv:
    """Read the file, directory or glob pattern ``path`` as a single table, with one column per header name.

    Columns declared in ``layout`` are matched by name, case-insensitively, and cast to their declared types. Declared
    strings are never parsed as numbers, so codes keep their leading zeros. Values that fail the cast become null and
    are reported. Undeclared columns get the narrowest type that fits all their values, or are dropped if
    ``keep_others`` is false. The layout also defines which strings are null; blank fields of other types always are.
    Raises ``SchemaError`` if a file has no header, lacks a declared column or, with ``keep_others``, has different
    columns from the other files. Column order may vary.
    """
    records = read_records(spark, path, range_bytes, dialect=dialect)
    layout_types = {
        name.lower(): data_type for name, data_type in layout.columns.items()
    }
    validated_df, fields = resolve_headers(
        records, path, layout_types.keys(), keep_others
    )
    accepted_df = validated_df.filter("reason IS NULL")
    declared_types = {
        name: layout_types[name.lower()]
        for name in fields
        if name.lower() in layout_types
    }
    undeclared_columns = {
        name: dialect.with_point(layout.read_text(fields[name]))
        for name in fields
        if name not in declared_types
    }
    column_types = declared_types | _infer_types(accepted_df, undeclared_columns)

    def build_typed_column(name: str) -> Column:
        field = fields[name]
        data_type = column_types[name]
        is_fractional = data_type.lower().startswith(_FRACTIONAL_TYPES)
        return cast_field(
            dialect.with_point(field) if is_fractional else field,
            data_type,
            layout.read_text,
        )

    return LoadedCsv(
        accepted_df.select([build_typed_column(name).alias(name) for name in fields]),
        validated_df.filter("reason IS NOT NULL").select(
            "file", "line_no", "reason", "fields", "record"
        ),
        _find_type_mismatches(
            accepted_df, fields, declared_types, layout.read_text, build_typed_column
        ),
    )


def load_large_csvs(
    spark: SparkSession,
    paths: Mapping[str, str],
    layouts: Mapping[str, CsvLayout],
    *,
    keep_others: bool = True,
    dialect: Dialect = DEFAULT_DIALECT,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Load named tables concurrently. Return each table's rows, and the combined ``quarantine`` and ``misfits``."""
    load = partial(load_large_csv, spark, keep_others=keep_others, dialect=dialect)
    results = run_concurrently(
        spark,
        {name: partial(load, path, layouts[name]) for name, path in paths.items()},
    )
    reports = {
        "quarantine": union_tables(
            {name: result.quarantine for name, result in results.items()}, "table_name"
        ),
        "misfits": union_tables(
            {name: result.misfits for name, result in results.items()}, "table_name"
        ),
    }
    return {name: result.rows for name, result in results.items()}, reports


def _infer_types(
    records_df: DataFrame, text_columns: Mapping[str, Column]
) -> dict[str, str]:
    ranks = [
        F.max(F.when(text.isNotNull(), type_rank(text)))
        for text in text_columns.values()
    ]
    return (
        dict(zip(text_columns, map(type_of_rank, records_df.agg(*ranks).first())))
        if ranks
        else {}
    )


def _find_type_mismatches(
    records_df: DataFrame,
    fields: Mapping[str, Column],
    declared_types: Mapping[str, str],
    read_text: Callable[[Column], Column],
    build_typed_column: Callable[[str], Column],
) -> DataFrame:
    def build_type_check(name: str, data_type: str) -> Column:
        text = read_text(fields[name])
        cast_failed = (
            build_typed_column(name).isNull()
            & text.isNotNull()
            & type_rank(text).isNotNull()
        )
        report_columns = (
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("pinned_type"),
            fields[name].alias("value"),
        )
        return F.when(cast_failed, F.struct(*report_columns))

    checks = [
        build_type_check(name, data_type)
        for name, data_type in declared_types.items()
        if data_type != "string"
    ]
    if not checks:
        return create_empty_df(records_df.sparkSession, TYPE_MISMATCH_SCHEMA)
    return records_df.select("file", "line_no", F.inline(F.array(*checks))).filter(
        "column_name IS NOT NULL"
    )
