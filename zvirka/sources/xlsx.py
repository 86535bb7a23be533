"""Read one sheet from each of many ``.xlsx`` workbooks.

Spark has no built-in data source for this format. A workbook is a zip archive of XML parts and is not splittable, so
each one is decompressed by a single task, which streams its rows out in batches.

Most text cells only store an index into the workbook's shared string table, which can be far larger than the file once
decompressed. Each task caches the start of that table. The rest is emitted as separate rows and joined to the cells.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from zvirka.functions.numbers import number_to_text
from zvirka.functions.text import trim_whitespace
from zvirka.operators.columns import make_unique_names
from zvirka.operators.joins import equi_join
from zvirka.operators.row_streams import map_partition_rows
from zvirka.operators.wide import MAX_COLUMNS, cell, choose_layout
from zvirka.scratch import materialize
from zvirka.sources.tables import to_ddl
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Per-task memory budget for caching a workbook's shared strings. It only affects how text is looked up, not the result.
HELD_STRING_BYTES = 32 * 2**20
# Maximum number of columns per sheet allowed by the XLSX format.
SHEET_COLUMNS = 16_384

# Exceptions that reading a truncated, encrypted or inconsistent archive can raise.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ROWS = {
    "sheet_row": "int",
    "cells": "array<struct<text: string, is_number: boolean, string_no: int>>",
}
_CELLS = {
    "sheet_name": "string",
    "sheet_row": "int",
    "column_no": "int",
    "heading": "string",
    "field": "string",
    "text_value": "string",
    "number_value": "double",
    "string_no": "int",
}
# Side output columns: uncached shared strings, or the rejection reason and whether rows had already been emitted.
_ASIDE = {
    "shared_no": "int",
    "shared_text": "string",
    "reason": "string",
    "is_late": "boolean",
}

# (text, is_number, string_no). For an uncached shared string, the index is set instead of the text.
Cell = tuple[str | None, bool, int | None]


@dataclass(frozen=True)
class Sheets:
    """``rows`` holds the data below the header row. ``quarantine`` lists rejected workbooks with a ``reason``."""

    rows: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class SheetCells(Sheets):
    """``headings`` holds the ``column_no``, ``heading`` and ``field`` of each heading, even if its column is empty."""

    headings: DataFrame


class _WorkbookValidationError(Exception):
    """Raised when a workbook is not corrupt but is missing the requested data."""


def read_sheets(workbooks: DataFrame) -> Sheets:
    """Read workbooks from a DataFrame of ``content``, ``sheet`` and ``headings``, keyed by its remaining columns.

    ``sheet`` is the sheet name, or null for the first sheet. ``headings`` is an array of the row 1 headings to select.
    Each ``sheet_row`` has its ``cells`` in that order, as structs of ``text`` and ``is_number``, or null for a missing
    cell. A workbook that is corrupt at any point, or is missing the sheet or a heading, produces no rows.
    """
    sheets, strings_df = _read(
        workbooks, ["content", "sheet", "headings"], _iter_named_columns, _ROWS
    )
    if strings_df is None:
        return sheets
    join_keys = strings_df.columns[:-1]
    needs_lookup = F.exists("cells", lambda cell: cell["string_no"].isNotNull())
    cells = (
        sheets.rows.filter(needs_lookup)
        .select("*", F.posexplode("cells").alias("place", "cell"))
        .drop("cells")
    )
    resolved_df = (
        equi_join(
            cells.withColumn("string_no", F.col("cell.string_no")),
            strings_df,
            join_keys,
            "left",
        )
        .withColumn(
            "cell",
            F.col("cell").withField("text", F.coalesce("cell.text", "shared_text")),
        )
        .groupBy(sheets.rows.drop("cells").columns)
        .agg(F.expr("sort_array(collect_list(struct(place, cell))).cell"))
    )
    return Sheets(
        sheets.rows.filter(~needs_lookup).union(resolved_df), sheets.quarantine
    )


def read_cells(workbooks: DataFrame) -> SheetCells:
    """Like ``read_sheets``, but infer ``headings`` from the first non-empty row and return one row per cell below it.

    Each cell has its ``sheet_name``, ``sheet_row`` and ``column_no``, a trimmed ``text_value`` or a ``number_value``,
    and its column's ``heading``, ``column_type`` and ``field`` (a column name that is unique within the sheet).
    """
    sheets, strings_df = _read(
        workbooks, ["content", "sheet"], _iter_non_empty_cells, _CELLS
    )
    identity = workbooks.drop("content", "sheet").columns
    is_heading = F.expr(
        "text_value IS NULL AND number_value IS NULL AND string_no IS NULL"
    )
    cells = sheets.rows.filter(~is_heading)
    headings = sheets.rows.filter(is_heading)
    if strings_df is not None:
        joined_df = equi_join(
            cells.filter("string_no IS NOT NULL"), strings_df, strings_df.columns[:-1]
        )
        text_df = joined_df.withColumn(
            "text_value", trim_whitespace(F.col("shared_text"), " \t")
        ).drop("shared_text")
        cells = cells.filter("string_no IS NULL").unionByName(text_df)
    # Window partitions are bounded: the format limits a column to about a million cells.
    column_window = Window.partitionBy(*identity, "column_no")
    column_type = F.when(
        F.count("text_value").over(column_window) == 0, "double"
    ).otherwise("string")
    return SheetCells(
        cells.drop("string_no").withColumn("column_type", column_type),
        sheets.quarantine,
        headings.select(*identity, "sheet_name", "column_no", "heading", "field"),
    )


def pivot_cells(
    cells: DataFrame,
    headings: DataFrame,
    identity: Sequence[str],
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Pivot the output of ``read_cells`` to one row per sheet row and one column per field.

    A column is numeric if it is non-empty and all its cells are numbers. If there are more than ``max_columns`` fields,
    the sparsest are stored as text in the ``other_fields`` map.
    """
    combined_df = cells.unionByName(headings, allowMissingColumns=True)
    field_stats_df = combined_df.groupBy("field").agg(
        F.min("column_no").alias("place"),
        F.count("sheet_row").alias("n_filled"),
        F.expr("count(number_value) > 0 AND count(text_value) = 0 AS is_numeric"),
    )
    layout = choose_layout(field_stats_df, ["place", "field"], max_columns)
    keys = [*identity, "sheet_row"]
    text = F.coalesce("text_value", number_to_text(F.col("number_value")))
    # A corrupt sheet may contain duplicate cells.
    deduped_df = (
        cells.repartition(*keys).groupBy(*keys, "field").agg(F.max(text).alias("text"))
    )
    rows_df = deduped_df.groupBy(keys).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "text"))).alias("cells")
    )

    def cast_field(row: Row) -> Column:
        return F.expr(cell(row.field)).cast("double" if row.is_numeric else "string")

    return layout.table(
        rows_df, keys, [(row.field, cast_field(row)) for row in layout.fields]
    )


def _read(
    workbooks: DataFrame,
    input_columns: list[str],
    reader: Callable,
    schema: dict[str, str],
) -> tuple[Sheets, DataFrame | None]:
    """Call ``reader`` with each sheet and the remaining ``input_columns`` to produce rows matching ``schema``.

    Also return the ``string_no`` and ``shared_text`` of the uncached shared strings, or None if there are none.
    """
    keys_df = workbooks.drop(*input_columns)
    decode = partial(
        _decode_workbooks,
        reader=reader,
        n_columns=len(schema),
        held_bytes=HELD_STRING_BYTES,
    )
    input_df = workbooks.select(F.struct(*keys_df.columns), *input_columns)
    raw_df = materialize(
        map_partition_rows(
            input_df, decode, f"{keys_df.schema.toDDL()}, {to_ddl(schema | _ASIDE)}"
        )
    )
    has_late_failures, has_uncached_strings = raw_df.selectExpr(
        "any(is_late)", "any(shared_no IS NOT NULL)"
    ).first()
    rows_df = raw_df.filter("sheet_row IS NOT NULL").drop(*_ASIDE)
    if has_late_failures:
        rows_df = equi_join(
            rows_df,
            raw_df.filter("is_late").select(keys_df.columns),
            keys_df.columns,
            "anti",
        )
    strings_df = raw_df.filter("shared_no IS NOT NULL").select(
        *keys_df.columns, "shared_no", "shared_text"
    )
    sheets = Sheets(
        rows_df, raw_df.filter("reason IS NOT NULL").select(*keys_df.columns, "reason")
    )
    return sheets, (
        strings_df.withColumnRenamed("shared_no", "string_no")
        if has_uncached_strings
        else None
    )


def _decode_workbooks(
    workbooks: Iterator[tuple], reader: Callable, n_columns: int, held_bytes: int
) -> Iterator[tuple]:
    for identity, content, name, *reader_args in workbooks:
        side_prefix, has_emitted_rows = (*identity.values(), *[None] * n_columns), False
        try:
            if content is None:
                raise _WorkbookValidationError("no content")
            sheet = _Sheet(zipfile.ZipFile(io.BytesIO(content)), name)
            yield from (
                (*side_prefix, index, text, None, None)
                for index, text in sheet.load_strings(held_bytes)
            )
            for row in reader(sheet, *reader_args):
                yield *identity.values(), *row, None, None, None, None
                has_emitted_rows = True
        except _WorkbookValidationError as error:
            yield *side_prefix, None, None, str(error), has_emitted_rows
        except _DAMAGE as error:
            yield *side_prefix, None, None, f"unreadable: {error}", has_emitted_rows


class _Sheet:
    """A single worksheet and its shared string cache."""

    def __init__(self, archive: zipfile.ZipFile, name: str | None):
        sheet_element = _find_sheet(archive, name)
        part_paths = _read_relationships(archive)
        relationship_id = next(
            (value for key, value in sheet_element.items() if key.endswith("}id")), None
        )
        self.archive = archive
        self.name = sheet_element.get("name")
        self.part = part_paths[relationship_id]
        self.strings_part = part_paths.get("sharedStrings", "xl/sharedStrings.xml")
        self.held, self.n_strings = {}, 0

    def load_strings(self, budget_bytes: int) -> Iterator[tuple[int, str]]:
        """Cache the shared strings that fit in ``budget_bytes`` and yield the rest.

        Blank strings are always cached so that their cells can be recognized as empty.
        """
        for index, text in self._strings():
            budget_bytes, self.n_strings = budget_bytes - 2 * len(text) - 150, index + 1
            if budget_bytes >= 0 or not text.strip(" \t"):
                self.held[index] = text
            else:
                yield index, text

    def texts(self, cells: dict[int, Cell]) -> dict[int, str]:
        """Return the trimmed text of each cell in a row. Cache misses require another scan of the shared strings."""
        uncached = {string_no for *_, string_no in cells.values()} - {None}
        fetched = (
            {index: text for index, text in self._strings() if index in uncached}
            if uncached
            else {}
        )
        return {
            col_no: fetched.get(string_no, text).strip(" \t")
            for col_no, (text, _, string_no) in cells.items()
        }

    def rows(self) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its cells, keyed by column number."""
        row_no = 0
        parse_column_number = cache(_parse_column_number)
        for row in _iter_elements(self.archive, self.part, "row"):
            row_no = int(row.get("r", row_no + 1))
            col_no = 0
            cells = {}
            inline_tag, value_tag = (
                row.tag.removesuffix("row") + name for name in ("is", "v")
            )
            for element in row:
                col_no = (
                    parse_column_number(element.get("r", "").rstrip("0123456789"))
                    or col_no + 1
                )
                cell_type = element.get("t", "n")
                inline = element.find(inline_tag)
                text = (
                    (element.findtext(value_tag) or None)
                    if inline is None
                    else _extract_text(inline)
                )
                if text is not None and cell_type != "e":
                    cells[col_no] = (
                        self._shared(int(text))
                        if cell_type == "s"
                        else (text, cell_type == "n", None)
                    )
            yield row_no, cells

    def _shared(self, index: int) -> Cell:
        if not 0 <= index < self.n_strings:
            raise IndexError(f"no shared string {index}")
        return (
            (self.held[index], False, None)
            if index in self.held
            else (None, False, index)
        )

    def _strings(self) -> Iterator[tuple[int, str]]:
        if self.strings_part in self.archive.namelist():
            yield from enumerate(
                map(
                    _extract_text, _iter_elements(self.archive, self.strings_part, "si")
                )
            )


def _iter_named_columns(
    sheet: _Sheet, headings: Sequence[str] | None
) -> Iterator[tuple]:
    if headings is None:
        raise _WorkbookValidationError("unknown kind of workbook")
    rows = sheet.rows()
    row_no, first_row = next(rows, (1, {}))
    positions = (
        {text: col_no for col_no, text in reversed(sheet.texts(first_row).items())}
        if row_no == 1
        else {}
    )
    if missing := [heading for heading in headings if heading not in positions]:
        raise _WorkbookValidationError(f"no heading {', '.join(missing)}")
    for row_no, cells in rows:
        yield row_no, [cells.get(positions[heading]) for heading in headings]


def _iter_non_empty_cells(sheet: _Sheet) -> Iterator[tuple]:
    """Yield a ``_CELLS`` row for each heading (with null values) and for each non-empty cell below the header row."""
    headings, fields = None, []
    for row_no, cells in sheet.rows():
        non_empty = {
            col_no: entry
            for col_no, entry in cells.items()
            if entry[0] is None or entry[0].strip(" \t")
        }
        if not non_empty:
            continue
        if headings is None:
            headings = sheet.texts(
                {col_no: entry for col_no, entry in non_empty.items() if not entry[1]}
            )
            non_empty = dict.fromkeys(headings, (None, False, None))
        if (width := max(non_empty, default=0)) > len(fields):
            fields = make_unique_names(
                map(headings.get, range(1, min(width, SHEET_COLUMNS) + 1))
            )
        for col_no, (text, is_number, string_no) in non_empty.items():
            value = (
                (None, float(text)) if is_number else (text and text.strip(" \t"), None)
            )
            yield sheet.name, row_no, col_no, headings.get(col_no), fields[
                col_no - 1
            ], *value, string_no


def _find_sheet(archive: zipfile.ZipFile, sheet: str | None) -> ElementTree.Element:
    sheet_elements = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    )
    element = next(
        (element for element in sheet_elements if sheet in (None, element.get("name"))),
        None,
    )
    if element is None:
        raise _WorkbookValidationError(f"no sheet {sheet or 'at all'}")
    return element


def _read_relationships(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the paths of the workbook's parts, keyed by both relationship ID and relationship type."""
    part_paths = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return part_paths


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements named ``tag``, clearing each after use so that a large part is never fully in memory."""
    for _, element in ElementTree.iterparse(archive.open(part)):
        if element.tag.endswith(tag) and element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string, decoding control character escapes such as ``_x000D_``."""
    ns = "".join(item.tag.rpartition("}")[:2])
    text = "".join(
        node.text or ""
        for run in (item, *item.findall(f"{ns}r"))
        for node in run.findall(f"{ns}t")
    )
    return (
        re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(letters: str) -> int:
    """Convert column letters such as ``AB`` to a 1-based column number. Return 0 for an empty string."""
    col_no = 0
    for letter in letters:
        col_no = 26 * col_no + ord(letter) - ord("A") + 1
    return col_no
