"""Ingest raw source files into tables. Unreadable input goes to a ``quarantine`` table with a rejection reason."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.concurrency import run_concurrently
from zvirka.operators.columns import union_tables, make_unique_names
from zvirka.operators.profile import exact_column_stats
from zvirka.operators.wide import MAX_COLUMNS
from zvirka.scratch import materialize
from zvirka.sources.csv import CsvExports, CsvLayout, trimmed, verbatim
from zvirka.sources.deliveries import (
    CSV_LAYOUTS,
    EXPENSES_SHEET,
    load_raw_files,
    read_exports,
    read_registry_responses,
    read_workbooks,
)
from zvirka.sources.dialect import Dialect
from zvirka.sources.files import glob_paths
from zvirka.sources.json_leaves import extract_leaves
from zvirka.sources.large_csv import load_large_csv, load_large_csvs
from zvirka.sources.sinks import resolve_output_dir, write_table, write_tables
from zvirka.sources.tables import SCHEMAS, read_table
from zvirka.sources.xlsx import pivot_cells, read_cells

# Maximum number of ledger tables written concurrently.
MAX_CONCURRENT_LEDGERS = 16


def _load_dataset(exports: CsvExports, dataset: str, out_dir: str | None) -> DataFrame:
    return write_tables(
        {dataset: exports.records(dataset), "quarantine": exports.quarantine()}, out_dir
    )[dataset]


def collect_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage CSV, workbook and JSON files as input tables for the raw-data jobs and return the file counts.

    ``data_dir`` contains one directory per dataset or ledger, e.g. ``tenders/2018.csv`` or ``expenses/may.xlsx``.
    """
    tables = load_raw_files(spark, data_dir)
    written = write_tables(
        {f"{table}.parquet": df for table, df in tables.items()}, out_dir
    )
    file_counts = {
        table: written[f"{table}.parquet"].selectExpr("count(*) AS n_files")
        for table in tables
    }
    return union_tables(file_counts, "table_name")


def csv_scan_tenders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the manually entered procurement exports into the ``tenders`` table, preserving names verbatim."""
    return _load_dataset(read_exports(spark, data_dir, "tenders"), "tenders", out_dir)


def csv_scan_typed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the permit exports into the ``permits`` table.

    Columns default to strings to preserve leading zeros in the EDRPOU code. Use ``types`` to override column types.
    """
    layouts = {"permits": CSV_LAYOUTS["permits"].pinned(types or {})}
    return _load_dataset(
        read_exports(spark, data_dir, "permits", layouts=layouts), "permits", out_dir
    )


def csv_scan_inferred(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset: str = "institutions",
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load all columns of a dataset's exports into a table of the same name, inferring the schema.

    The dataset does not need a declared layout. If it has one, files missing a declared column are still rejected.
    Beyond ``max_columns``, the least frequent columns go into the ``other_fields`` map.
    """
    exports = read_exports(
        spark,
        data_dir,
        dataset,
        layouts={dataset: CSV_LAYOUTS.get(dataset, CsvLayout({}))},
    )
    tables = {
        dataset: exports.inferred_records(dataset, max_columns),
        "quarantine": exports.quarantine(),
    }
    return write_tables(tables, out_dir)[dataset]


def load_csv_file(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    types: Mapping[str, str] | None = None,
    trim: bool = True,
    dialect: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a CSV file of any size into the ``records`` table, with optional column type overrides.

    ``path`` may also be a directory or a glob pattern of files that have the same columns, in any order.

    Column types are inferred unless set in ``types``; use ``string`` for numeric codes to preserve leading zeros. With
    ``trim``, leading and trailing spaces and tabs are removed and empty strings become null. Also writes ``quarantine``
    and ``misfits`` (values loaded as null because they could not be cast to the specified type). ``dialect`` can
    override ``separator``, ``decimal_mark`` and ``encoding``, which default to comma, period and UTF-8.
    """
    layout = CsvLayout(types or {}, trimmed if trim else verbatim)
    result = load_large_csv(spark, path, layout, dialect=Dialect(**(dialect or {})))
    tables = {
        "records": result.rows,
        "quarantine": result.quarantine,
        "misfits": result.misfits,
    }
    return write_tables(tables, out_dir)["records"]


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    types: Mapping[str, Mapping[str, str]] | None = None,
    declared: bool = False,
    dialect: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each ``NAME.csv`` in ``data_dir``, of any size, into the typed table ``NAME.parquet`` and profile it.

    Column types are inferred unless set in ``types``, e.g. ``{"permits": {"edrpou": "string"}}``. With ``declared``,
    a file named after an input table must have that table's columns and is cast to their types, so the analyses can
    read the output directory. Also writes ``quarantine`` and ``misfits`` for all files, and the returned
    ``column_figures``. See ``load_csv_file`` for the ``dialect`` options. ``NAME.csv`` may be a directory of part files.
    """
    paths = {
        path.rpartition("/")[2].removesuffix(".csv"): path
        for path in glob_paths(spark, f"{data_dir}/*.csv")
    }
    if not paths:
        raise FileNotFoundError(f"there is no CSV file in {data_dir}")
    schemas, types = SCHEMAS if declared else {}, types or {}
    if missing := sorted(types.keys() - paths):
        raise FileNotFoundError(
            f"there is no {missing[0]}.csv in {data_dir} to pin types for"
        )
    layouts = {
        name: CsvLayout({**schemas.get(name, {}), **types.get(name, {})})
        for name in paths
    }
    tables, reports = load_large_csvs(
        spark, paths, layouts, dialect=Dialect(**(dialect or {}))
    )
    written = write_tables(
        {f"{name}.parquet": df for name, df in tables.items()} | reports, out_dir
    )
    column_stats = union_tables(
        {name: exact_column_stats(written[f"{name}.parquet"]) for name in tables},
        "table_name",
    )
    return write_tables({"column_figures": column_stats}, out_dir)["column_figures"]


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type across all its files and report where a numeric cast would drop leading zeros."""
    return read_exports(spark, data_dir).infer_types()


def csv_load_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every CSV export and write accepted and rejected record counts per file to ``load_audit``."""
    exports = read_exports(spark, data_dir)
    return write_tables(
        {"load_audit": exports.audit(), "quarantine": exports.quarantine()}, out_dir
    )["load_audit"]


def xlsx_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ledger workbooks into the ``expenses`` and ``donations`` tables and return their union."""
    ledgers = read_workbooks(spark, data_dir)
    tables = {
        "expenses": ledgers.expenses,
        "donations": ledgers.donations,
        "quarantine": ledgers.quarantine,
    }
    written = write_tables(tables, out_dir)
    return written["expenses"].unionByName(written["donations"])


def json_scan_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the saved registry responses into the ``fetched_institutions`` table."""
    responses = read_registry_responses(spark, data_dir)
    tables = {
        "fetched_institutions": responses.items.drop("fetched_at"),
        "quarantine": responses.quarantine,
    }
    return write_tables(tables, out_dir)["fetched_institutions"]


def xlsx_load_undeclared(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load one sheet from each workbook without a declared schema and return its non-empty cells.

    ``sheet`` overrides each ledger's default sheet. Writes the ``headings`` of all workbooks and one table per ledger,
    with a column for every header found, even if the column is empty. Beyond ``max_columns``, the least frequent
    columns go into the ``other_fields`` map.
    """
    workbooks = read_table(spark, data_dir, "workbooks")
    output_root = resolve_output_dir(spark, out_dir)
    target_sheet = (
        F.lit(sheet) if sheet else F.when(F.col("ledger") == "expenses", EXPENSES_SHEET)
    )
    sheets = read_cells(
        workbooks.select(
            "workbook_id", "ledger", "content", target_sheet.alias("sheet")
        )
    )
    reports = write_tables(
        {"headings": sheets.headings, "quarantine": sheets.quarantine}, output_root
    )
    ledgers = [
        ledger
        for ledger, in workbooks.select("ledger").distinct().orderBy("ledger").collect()
    ]
    cells = sheets.rows.drop("column_type")
    if len(ledgers) > MAX_CONCURRENT_LEDGERS:
        # Sort by ledger to enable data skipping in the per-ledger scans.
        cells = materialize(cells.orderBy("ledger", "workbook_id"))

    def write_ledger(table_name: str, ledger: str | None) -> None:
        ledger_dfs = (
            df.filter(F.col("ledger").eqNullSafe(ledger))
            for df in (cells, reports["headings"])
        )
        write_table(
            pivot_cells(*ledger_dfs, ["workbook_id"], max_columns),
            f"{output_root}/{table_name}",
        )

    table_names = make_unique_names(
        (
            re.sub(r"\W+", "_", ledger or "").strip("_") or "unnamed"
            for ledger in ledgers
        ),
        reports,
    )
    for batch in batched(
        zip(table_names, ledgers, strict=True), MAX_CONCURRENT_LEDGERS
    ):
        run_concurrently(
            spark, {name: partial(write_ledger, name, ledger) for name, ledger in batch}
        )
    return sheets.rows.select(
        "workbook_id",
        "sheet_name",
        "sheet_row",
        "column_no",
        "heading",
        "column_type",
        "text_value",
        "number_value",
    )


def json_flatten_undeclared(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Flatten the saved responses into ``flat_items`` without a declared schema and return one row per JSON leaf.

    Beyond ``max_columns``, the least frequent leaf fields go into the ``other_fields`` map.
    """
    leaves = extract_leaves(
        read_table(spark, data_dir, "registry_responses").drop("fetched_at")
    )
    write_tables(
        {"flat_items": leaves.wide(max_columns), "quarantine": leaves.quarantine},
        out_dir,
    )
    return leaves.long()
