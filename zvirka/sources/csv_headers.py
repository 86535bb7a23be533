"""Align the records of one or more CSV files to a common schema, using each file's own header.

Large exports usually arrive as multiple files, and files from different years may differ in column order or case.
Headers are compared in a DataFrame, so at most three are collected to the driver regardless of the number of files.
"""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zvirka.operators.columns import make_unique_names
from zvirka.operators.lookup import LookupTable
from zvirka.sources.tables import SchemaError


def resolve_headers(
    df: DataFrame, path: str, required: Set[str], keep_others: bool
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the data records from ``read_records`` output and a mapping of column names to field expressions.

    The first file by name defines the columns. Unless ``keep_others`` is set, only those in ``required`` (lowercase)
    are kept. A record whose field count differs from its header's gets a ``reason``. Files without records are ignored.
    Raises ``SchemaError`` if a header is unreadable, is missing a column or, with ``keep_others``, has extra columns.
    """
    headers_df = _extract_headers(df)
    variants = (
        headers_df.groupBy("header_line", "header", "fault")
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .head(2)
    )
    if not variants:
        raise SchemaError(f"{path} has no header: it is empty")
    reference = variants[0]
    if reference.header is None:
        raise SchemaError(
            f"{_format_file_label(path, reference)} has no header: {reference.fault}"
        )
    names = make_unique_names(reference.header)
    if missing := sorted(required - set(map(str.lower, names))):
        raise SchemaError(
            f"{_format_file_label(path, reference)} lacks {', '.join(missing)}"
        )

    indices = {
        name: index
        for index, name in enumerate(names)
        if keep_others or name.lower() in required
    }
    if len(variants) == 1:
        df = df.withColumns(
            {"header_line": F.lit(reference.header_line), "n_names": F.lit(len(names))}
        )
        fields = {name: F.get("fields", index) for name, index in indices.items()}
    else:
        header_lookup = LookupTable(
            _compare_headers(headers_df, reference.header, indices, keep_others), "file"
        )
        if (
            invalid_header := header_lookup.table.filter("refusal IS NOT NULL")
            .orderBy("file")
            .first()
        ):
            raise SchemaError(
                f"{_format_file_label(path, invalid_header)} {invalid_header.refusal}"
            )
        df = header_lookup.join(df, "inner")
        fields = {
            name: F.get("fields", f"place_{index}") for name, index in indices.items()
        }
    mismatch_sql = "if(size(fields) != n_names, format_string('%d fields, expected %d', size(fields), n_names), NULL)"
    return (
        df.filter("line_no > header_line").withColumn(
            "reason", F.coalesce("reason", F.expr(mismatch_sql))
        ),
        fields,
    )


def _format_file_label(path: str, header: Row) -> str:
    return path if path.endswith(header.file) else f"{header.file} of {path}"


def _extract_headers(df: DataFrame) -> DataFrame:
    """Return each file's first record. Bounding the line number first lets the scan skip later records' fields."""
    max_header_line = (
        df.groupBy("file")
        .agg(F.min("line_no").alias("line_no"))
        .agg(F.max("line_no"))
        .first()[0]
    )
    first_record = F.min_by(F.struct("line_no", "fields", "reason"), "line_no").alias(
        "first"
    )
    headers_df = (
        df.filter(F.col("line_no") <= max_header_line).groupBy("file").agg(first_record)
    )
    return headers_df.select("file", "first.*").toDF(
        "file", "header_line", "header", "fault"
    )


def _compare_headers(
    headers_df: DataFrame,
    reference: list[str],
    indices: dict[str, int],
    keep_others: bool,
) -> DataFrame:
    """Map the ``reference`` header's column ``indices`` to each file's own, with any schema error in ``refusal``."""
    is_identical = F.col("header") == F.lit(reference)
    lower_names = F.transform("header", F.lower)
    file_indices = {
        name: F.when(is_identical, index)
        .otherwise(F.array_position(lower_names, F.lower(F.lit(name))) - 1)
        .cast("int")
        for name, index in indices.items()
    }
    missing = F.concat_ws(
        ", ", *(F.when(index < 0, name) for name, index in file_indices.items())
    )
    schema_error = (
        F.when(F.col("header").isNull(), F.concat(F.lit("has no header: "), "fault"))
        .when(missing != "", F.concat(F.lit("lacks "), missing))
        .when(
            (F.size("header") > len(reference)) & keep_others,
            "has columns that the first file lacks",
        )
    )
    return headers_df.select(
        "file",
        "header_line",
        F.size("header").alias("n_names"),
        schema_error.alias("refusal"),
        *(
            file_indices[name].alias(f"place_{index}")
            for name, index in indices.items()
        ),
    )
