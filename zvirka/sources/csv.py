"""Parse and validate CSV exports of unknown quality.

Spark's CSV source assumes that all files share one header, converts empty strings to null and pads short records.
Exports from many producers need stricter handling: each file's header is validated, columns are resolved by name, and
every record is either accepted or quarantined with a reason. ``parse_exports`` does this with column expressions, one
file per row. ``read_csv`` reads well-formed files from disk, and ``large_csv`` splits one very large file across tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.logic import column, literal
from zvirka.functions.numbers import parse_double, parse_whole
from zvirka.functions.text import trim_whitespace
from zvirka.operators.wide import MAX_COLUMNS, cell, choose_layout
from zvirka.scratch import materialize
from zvirka.sources.tables import SchemaError, to_ddl

NULL_MARKER = "NA"
# The types that can be inferred, narrowest first.
TYPES = ("bigint", "double", "string")

# A field is an optional quoted part, with quotes escaped by doubling, then plain text up to a comma or line ending.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
# Matches one field of a record up to its comma, capturing the text without the enclosing quotes.
_FIELD_TEXT = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'
_BYTE_ORDER_MARKS = "\\A[\ufeff\r\n]+"

_ISO_DATE = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def verbatim(field: Column) -> Column:
    """Convert ``NA`` to null and leave all other text, including empty strings, unchanged."""
    return F.nullif(field, F.lit(NULL_MARKER))


def trimmed(field: Column) -> Column:
    """Trim spaces and tabs, then convert empty strings and ``NA`` to null."""
    text = trim_whitespace(field, " \t")
    return F.when(~text.isin("", NULL_MARKER), text)


def type_rank(field: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits the trimmed field, or null if it is missing."""
    text = F.trim(field)
    return (
        F.when(text.isin("", NULL_MARKER), None)
        .when(parse_whole(text).isNotNull(), 0)
        .when(parse_double(text).isNotNull(), 1)
        .otherwise(2)
    )


def type_of_rank(rank: int | None) -> str:
    """Return the type of a column whose highest ``type_rank`` is ``rank``, or string if it has no values."""
    return "string" if rank is None else TYPES[rank]


def cast_field(
    field: Column, dtype: str, read_text: Callable[[Column], Column] = verbatim
) -> Column:
    """Cast a field to ``dtype``, returning null for missing or invalid values."""
    text = read_text(field)
    if dtype == "date":
        # A plain cast would also accept a bare year or a date with trailing text.
        return F.when(text.rlike(_ISO_DATE), text.try_cast(dtype))
    return {"bigint": parse_whole, "double": parse_double}.get(
        dtype, lambda value: value.try_cast(dtype)
    )(text)


@dataclass(frozen=True)
class CsvLayout:
    """The required columns of a dataset's files, their types, and how text is normalised."""

    columns: Mapping[str, str]
    read_text: Callable[[Column], Column] = verbatim

    def pinned(self, type_overrides: Mapping[str, str]) -> CsvLayout:
        """Return a copy of this layout with the given column types overridden."""
        if unknown := sorted(set(type_overrides) - set(self.columns)):
            raise ValueError(f"cannot pin unknown columns: {', '.join(unknown)}")
        return CsvLayout({**self.columns, **type_overrides}, self.read_text)


@dataclass(frozen=True)
class CsvExports:
    """Parsed CSV exports.

    ``lines`` has one row per record, plus one with a null ``record_no`` for each file without records. ``status`` is
    the file status: ``ok``, ``empty`` or ``bad_header``. ``reason`` is the file's or record's rejection reason, if any.
    """

    lines: DataFrame
    layouts: Mapping[str, CsvLayout]

    def records(self, dataset: str) -> DataFrame:
        """Return a dataset's accepted records: ``file_id`` and the layout's typed columns. Invalid numbers are null."""
        layout = self.layouts[dataset]
        typed_columns = [
            cast_field(
                F.expr(f"get(fields, get(places, {position}))"), dtype, layout.read_text
            ).alias(name)
            for position, (name, dtype) in enumerate(layout.columns.items())
        ]
        return (
            self._accepted()
            .filter(F.col("dataset") == dataset)
            .select("file_id", *typed_columns)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected files and records with their ``reason``. For a file, ``fields`` holds its header."""
        return self.lines.filter("reason IS NOT NULL").selectExpr(
            "file_id",
            "dataset",
            "record_no",
            "reason",
            "coalesce(fields, header) AS fields",
        )

    def audit(self) -> DataFrame:
        """Return each file's ``status`` and its ``n_accepted`` and ``n_rejected`` record counts."""
        return self.lines.groupBy("file_id", "dataset", "status").agg(
            F.expr("count_if(record_no IS NOT NULL AND reason IS NULL) AS n_accepted"),
            F.expr(
                "count_if(record_no IS NOT NULL AND reason IS NOT NULL) AS n_rejected"
            ),
        )

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type per dataset and column, and count its present, missing and zero-padded values."""
        cells_df = self._accepted().selectExpr(
            "dataset", "inline(arrays_zip(header, fields)) AS (column_name, field)"
        )
        text = F.trim("field")
        rank = type_rank(F.col("field"))
        ranked_df = cells_df.withColumns(
            {
                "kind": rank,
                "leading_zero": text.startswith("0") & text.rlike(r"\A0[0-9]+\z"),
            }
        )
        return ranked_df.groupBy("dataset", "column_name").agg(
            F.expr(
                "CASE max(kind) WHEN 0 THEN 'bigint' WHEN 1 THEN 'double' ELSE 'string' END AS inferred_type"
            ),
            F.expr("count(kind) AS n_values"),
            F.expr("count(*) - count(kind) AS n_missing"),
            F.expr("count_if(leading_zero) AS n_leading_zeros"),
        )

    def inferred_records(
        self, dataset: str, max_columns: int = MAX_COLUMNS
    ) -> DataFrame:
        """Return ``records`` with all accepted headers merged case-insensitively and types inferred from all values.

        Columns missing from a record's file are null. Beyond ``max_columns``, the sparsest columns go into the
        ``other_fields`` map as raw text, keyed by lowercase name. Duplicate names in a header get a numeric suffix.
        """
        prior_count_sql = (
            "size(filter(slice(header, 1, place), other -> lower(other) = lower(name)))"
        )
        # Header names are not expected to contain the unit separator, so suffixed names will not collide with others.
        suffixed_sql = f"transform(header, (name, place) -> concat_ws(char(31), name, nullif({prior_count_sql} + 1, 1)))"
        has_duplicates_sql = "size(array_distinct(transform(header, name -> lower(name)))) < size(header)"
        lines_df = self.lines.filter(
            (F.col("dataset") == dataset) & F.col("reason").isNull()
        )
        lines_df = lines_df.withColumn(
            "header", F.expr(f"if({has_duplicates_sql}, {suffixed_sql}, header)")
        )
        cells_df = lines_df.selectExpr(
            "posexplode(arrays_zip(header, coalesce(fields, array()))) AS (place, cell)"
        )
        cells_df = cells_df.select("place", "cell.*").toDF("place", "name", "text")
        text = F.col("text")
        column_stats_df = cells_df.groupBy(F.lower("name").alias("field")).agg(
            F.min("place").alias("place"),
            F.max("name").alias("name"),
            F.max(F.when(text.isNotNull(), type_rank(text))).alias("rank"),
            F.count(text).alias("n_filled"),
        )
        layout = choose_layout(column_stats_df, ["place", "field"], max_columns)

        field_map = F.map_from_arrays(F.transform("header", F.lower), "fields")
        columns = [
            (
                row.name.replace("\x1f", "_"),
                cast_field(F.expr(cell(row.field)), type_of_rank(row.rank)),
            )
            for row in layout.fields
        ]
        return layout.table(
            lines_df.filter("record_no IS NOT NULL").withColumn("cells", field_map),
            ["file_id"],
            columns,
        )

    def _accepted(self) -> DataFrame:
        return self.lines.filter("record_no IS NOT NULL AND reason IS NULL")


def parse_exports(files_df: DataFrame, layouts: Mapping[str, CsvLayout]) -> CsvExports:
    """Parse a DataFrame of ``file_id``, ``dataset`` and ``content``, and materialize the result for reuse.

    A file is rejected if it is empty, its dataset has no layout or its header is missing a required column (matched
    case-insensitively). A record is rejected if its field count differs from the header's. Empty lines are skipped.
    """
    return CsvExports(materialize(split_exports(files_df, layouts)), layouts)


def split_exports(files_df: DataFrame, layouts: Mapping[str, CsvLayout]) -> DataFrame:
    """Split files into the rows of ``CsvExports.lines``. Also supports streaming DataFrames."""
    required = F.lit(None).cast("array<string>")
    for dataset, layout in layouts.items():
        required = F.when(
            F.col("dataset") == dataset,
            F.lit([name.lower() for name in layout.columns]),
        ).otherwise(required)
    records = F.regexp_extract_all(
        F.regexp_replace("content", _BYTE_ORDER_MARKS, ""), F.lit(_RECORD), 0
    )
    validated_df = (
        files_df.select(
            "file_id", "dataset", required.alias("wanted"), records.alias("records")
        )
        .withColumn("header", F.expr(split_fields_sql("get(records, 0)")))
        .selectExpr("*", "transform(header, name -> lower(name)) AS names")
        .selectExpr(
            "*",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
            """CASE WHEN header IS NULL THEN 'empty file'
                    WHEN wanted IS NULL THEN 'unknown dataset'
                    ELSE 'header lacks ' || nullif(array_join(array_except(wanted, names), ', '), '')
               END AS file_reason""",
        )
        .selectExpr(
            "*",
            "if(header IS NULL, 'empty', if(file_reason IS NULL, 'ok', 'bad_header')) AS status",
        )
    )
    data_records_sql = "if(file_reason IS NULL, slice(records, 2, size(records)), NULL)"
    return (
        validated_df.selectExpr(
            "*", f"posexplode_outer({data_records_sql}) AS (position, record)"
        )
        .withColumn("fields", F.expr(split_fields_sql("record")))
        .selectExpr(
            "file_id",
            "dataset",
            "status",
            "header",
            "places",
            "position + 1 AS record_no",
            "fields",
            """if(record IS NOT NULL AND size(fields) != size(header),
                  format_string('%d fields, expected %d', size(fields), size(header)), file_reason) AS reason""",
        )
    )


def split_fields_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields. The later branches are slower and rarely needed."""
    raw_sql, text_sql = (
        f"regexp_extract_all({record} || ',', {literal(_FIELD_TEXT)}, {group})"
        for group in (0, 1)
    )
    unquote_sql = """if(field LIKE '"%",', replace(substr(field, 2, length(field) - 3), '""', '"'),
                     left(field, length(field) - 1))"""
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             WHEN NOT contains({record}, '""') THEN {text_sql}
             ELSE transform({raw_sql}, field -> {unquote_sql}) END"""


def read_csv(
    spark: SparkSession,
    path: str,
    type_overrides: Mapping[str, str] | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read files that share a header with Spark's CSV source, inferring all types not in ``type_overrides``.

    Overrides must be applied at read time: a later cast cannot restore the leading zeros of a code. Quotes are
    escaped by doubling, and ``NA`` and empty fields are null. If no field contains a line break, disable
    ``multi_line`` so that large files are splittable.
    """
    options = {
        "header": True,
        "escape": '"',
        "nullValue": NULL_MARKER,
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    inferred_layout = CsvLayout(
        dict(spark.read.csv(path, inferSchema=True, **options).dtypes)
    )
    return spark.read.csv(
        path,
        schema=to_ddl(inferred_layout.pinned(type_overrides or {}).columns),
        **options,
    )


def read_text_columns(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read ``column_names`` as strings from ``sinks.write_csv`` output. Only completely empty fields are null.

    Raises ``SchemaError`` if any column is missing. A file whose header differs from the rest fails when it is read.
    """
    # Spark reads any value equal to nullValue as null, so use a sentinel that cannot occur in the data.
    df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
    if missing := [
        name for name in column_names if name.lower() not in map(str.lower, df.columns)
    ]:
        raise SchemaError(f"{path} lacks {', '.join(missing)}")
    return df.select([column(name).alias(name) for name in column_names])
