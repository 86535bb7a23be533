"""Read the raw source data: CSV exports, ledger workbooks and saved registry responses."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.text import trim_whitespace
from zvirka.sources.csv import CsvExports, CsvLayout, parse_exports, trimmed
from zvirka.sources.json import JsonResponses, parse_responses
from zvirka.sources.tables import ADMISSION_SCORES, MONEY_TYPE, SCHEMAS, read_table
from zvirka.sources.xlsx import read_sheets

CSV_LAYOUTS = {
    "institutions": CsvLayout(SCHEMAS["institutions"]),
    "tenders": CsvLayout(
        {
            "university_name": "string",
            "doporog_money_perc": "double",
            "all_money": "double",
        }
    ),
    "permits": CsvLayout(
        {"edrpou": "string", "document": "string", "type_of_construction": "string"},
        trimmed,
    ),
    "exams": CsvLayout(SCHEMAS["exams"]),
    "admissions": CsvLayout(
        dict.fromkeys(("name", *ADMISSION_SCORES, "region"), "string")
    ),
}

# The column headers of a ledger workbook and the name of the expenses sheet.
NAME_HEADING = "ПІБ (для фіз. осіб)/Назва (для юр. осіб)"
PURPOSE_HEADING = "Цільове призначення платежу"
AMOUNT_HEADING = "Сума (грн)"
EXPENSES_SHEET = "salary"

# The JSON fields of an institution in registry responses.
REGISTRY_FIELD_TYPES = {
    "university.id": "bigint",
    "university.name": "string",
    "university.short_name": "string",
    "university.edrpou": "string",
    "university.financing_type.name": "string",
    "education_type.name": "string",
    "university.governance_type.name": "string",
    "region.name": "string",
    "university.address": "string",
}


@dataclass(frozen=True)
class Ledgers:
    """Parsed workbook rows for each ledger, plus the rejected workbooks."""

    expenses: DataFrame
    donations: DataFrame
    quarantine: DataFrame


def load_raw_files(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Load the files under ``raw_dir`` as the ``csv_files``, ``workbooks`` and ``registry_responses`` tables.

    A file's extension determines its table, and its parent directory names its dataset or ledger. Text is UTF-8.
    """

    def read_files(extension: str) -> DataFrame:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
        )
        return reader.load(raw_dir).selectExpr(
            "xxhash64(path) AS id",
            "split_part(path, '/', -2) AS folder",
            "convert_timezone('UTC', modificationTime) AS time",
            "content" if extension == "xlsx" else "make_valid_utf8(string(content))",
        )

    tables = {
        "csv_files": read_files("csv"),
        "workbooks": read_files("xlsx"),
        "registry_responses": read_files("json").drop("folder"),
    }
    return {table: df.toDF(*SCHEMAS[table]) for table, df in tables.items()}


def read_exports(
    spark: SparkSession,
    data_dir: str,
    *datasets: str,
    layouts: Mapping[str, CsvLayout] = CSV_LAYOUTS,
) -> CsvExports:
    """Parse the CSV exports of the given datasets, or all exports if none are given."""
    files_df = read_table(spark, data_dir, "csv_files")
    return parse_exports(
        files_df.filter(F.col("dataset").isin(*datasets)) if datasets else files_df,
        layouts,
    )


def read_registry_responses(spark: SparkSession, data_dir: str) -> JsonResponses:
    """Flatten the saved registry responses into institution records."""
    return parse_responses(
        read_table(spark, data_dir, "registry_responses"), REGISTRY_FIELD_TYPES
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> Ledgers:
    """Parse the ledger workbooks."""
    return parse_ledgers(read_table(spark, data_dir, "workbooks"))


def parse_ledgers(workbooks_df: DataFrame) -> Ledgers:
    """Parse ``workbook_id``, ``ledger``, ``content`` rows into ``sheet_row``, ``name``, ``purpose`` and ``amount``.

    Expenses are read from their named sheet and donations from the first sheet. Only numeric cells count as amounts.
    Rows where name, purpose and amount are all null are dropped.
    """
    ledger = F.col("ledger")
    headings = F.when(
        ledger == "expenses", F.lit([NAME_HEADING, AMOUNT_HEADING, PURPOSE_HEADING])
    ).when(ledger == "donations", F.lit([NAME_HEADING, AMOUNT_HEADING]))
    sheet = F.when(ledger == "expenses", EXPENSES_SHEET)
    sheets = read_sheets(
        workbooks_df.select(
            "workbook_id",
            "ledger",
            "content",
            sheet.alias("sheet"),
            headings.alias("headings"),
        )
    )
    name, amount, purpose = (F.get("cells", position) for position in range(3))
    entries_df = sheets.rows.select(
        "workbook_id",
        "ledger",
        "sheet_row",
        _cell_text(name).alias("name"),
        _cell_text(purpose).alias("purpose"),
        F.when(amount["is_number"], amount["text"].try_cast(MONEY_TYPE)).alias(
            "amount"
        ),
    ).dropna(how="all", subset=["name", "purpose", "amount"])
    return Ledgers(
        entries_df.filter(ledger == "expenses"),
        entries_df.filter(ledger == "donations"),
        sheets.quarantine,
    )


def _cell_text(cell: Column) -> Column:
    return F.nullif(trim_whitespace(cell["text"], " \t"), F.lit(""))
