"""Input table schemas, and readers that validate against them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zvirka.concurrency import run_concurrently
from zvirka.functions.logic import quoted
from zvirka.sources.files import is_folder, get_total_bytes

EXAM_SCORES = (
    "ukrball100",
    "mathball100",
    "bioball100",
    "histball100",
    "engball100",
    "geoball100",
    "chemball100",
    "physball100",
    "fraball100",
    "deuball100",
    "spaball100",
)
ADMISSION_SCORES = (
    "ukr_mark",
    "math",
    "bio",
    "hist",
    "eng",
    "geo",
    "him",
    "phiz",
    "inoz",
)

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

SCHEMAS: dict[str, dict[str, str]] = {
    "institutions": {
        "university_id": "bigint",
        "university_name": "string",
        "university_short_name": "string",
        "university_edrpou": "bigint",
        "university_financing_type_name": "string",
        "education_type_name": "string",
        "university_governance_type_name": "string",
        "region_name": "string",
        "university_address": "string",
    },
    "tenders": {
        "tender_row": "bigint",
        "university_name": "string",
        "doporog_money_perc": "double",
        "all_money": "double",
    },
    "permits": {
        "permit_id": "bigint",
        "edrpou": "string",
        "document": "string",
        "type_of_construction": "string",
        "issued_on": "date",
        "received_at": TIMESTAMP_TYPE,
    },
    "expenses": {
        "payment_id": "bigint",
        "name": "string",
        "purpose": "string",
        "amount": MONEY_TYPE,
        "paid_on": "date",
        "received_at": TIMESTAMP_TYPE,
    },
    "donations": {
        "donation_id": "bigint",
        "name": "string",
        "amount": MONEY_TYPE,
        "paid_on": "date",
        "received_at": TIMESTAMP_TYPE,
    },
    "exams": {
        "outid": "string",
        "regname": "string",
        "birth": "int",
        "schooltype": "string",
        **dict.fromkeys(EXAM_SCORES, "string"),
    },
    "admissions": {
        "entrant_row": "bigint",
        "name": "string",
        **dict.fromkeys(ADMISSION_SCORES, "string"),
        "region": "string",
    },
    "reviewed_pairs": {
        "pair_id": "bigint",
        "kind": "string",
        "left_name": "string",
        "right_name": "string",
        "same_entity": "int",
    },
    "csv_files": {
        "file_id": "bigint",
        "dataset": "string",
        "received_at": TIMESTAMP_TYPE,
        "content": "string",
    },
    "workbooks": {
        "workbook_id": "bigint",
        "ledger": "string",
        "received_at": TIMESTAMP_TYPE,
        "content": "binary",
    },
    "registry_responses": {
        "response_id": "bigint",
        "fetched_at": TIMESTAMP_TYPE,
        "body": "string",
    },
}

# Stored types that the Parquet reader converts losslessly to each declared type.
COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float",),
    TIMESTAMP_TYPE: ("timestamp",),
}

# Tables whose rows take far longer to process than to shuffle.
LARGE_ROW_TABLES = ("csv_files", "workbooks", "registry_responses", "reviewed_pairs")
# Spark's default file split size.
SPLIT_BYTES = 128 * 2**20


class SchemaError(ValueError):
    """Raised when an input is missing a column, or stores it with a type that would produce incorrect results."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validate a table's schema and read its declared columns."""
    df = spark.read.schema(_get_validated_schema(spark, data_dir, table)).parquet(
        table_path(data_dir, table)
    )
    return _repartition_large_rows(df, data_dir, table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[DataFrame, ...]:
    """Read several tables with ``read_table``, validating their schemas concurrently."""
    return tuple(
        run_concurrently(
            spark,
            {table: partial(read_table, spark, data_dir, table) for table in tables},
        ).values()
    )


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table like ``read_table``, but as a stream that processes each file once."""
    reader = spark.readStream.schema(_get_validated_schema(spark, data_dir, table))
    path = table_path(data_dir, table)
    # The streaming file source accepts a single file only as a glob pattern.
    source = path if is_folder(spark, path) else table_path(data_dir, f"{{{table}}}")
    return _repartition_large_rows(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(source),
        data_dir,
        table,
    )


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` listing any declared columns of ``table`` that are missing or incompatible in ``df``."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in SCHEMAS[table].items()
        if actual_types.get(name)
        not in (expected_type, *COMPATIBLE_TYPES.get(expected_type, ()))
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _get_validated_schema(spark: SparkSession, data_dir: str, table: str) -> str:
    validate_schema(spark.read.parquet(table_path(data_dir, table)), table)
    return to_ddl(SCHEMAS[table])


def _repartition_large_rows(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Repartition a table in ``LARGE_ROW_TABLES`` across all cores if it is too small for one file split per core."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if (
        table in LARGE_ROW_TABLES
        and get_total_bytes(spark, table_path(data_dir, table))
        < parallelism * SPLIT_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df
