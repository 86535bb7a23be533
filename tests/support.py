"""Test helpers for building input tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zvirka.sources.tables import MONEY_TYPE, SCHEMAS, TIMESTAMP_TYPE

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    MONEY_TYPE: pa.decimal128(18, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}
DEFAULTS = {
    "university_financing_type_name": "Державна",
    "education_type_name": "Університет",
    "purpose": "Заробітна плата",
    "received_at": datetime(2018, 1, 1),
    "fetched_at": datetime(2019, 1, 1),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalar values for a single-column schema."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, row if isinstance(row, tuple) else (row,), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_expression(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Evaluate a column expression on each value and return a mapping from input to result."""
    return dict(
        to_tuples(
            create_df(spark, f"value {data_type}", values).select(
                "value", function(F.col("value"))
            )
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()


def with_transient_failure(df: DataFrame) -> DataFrame:
    """Make each task's first attempt fail on its third row. Spark puts the attempt number in the thread name."""
    is_first_attempt = F.expr("java_method('java.lang.Thread', 'currentThread')").rlike(
        r"task \d+\.0 in stage"
    )
    is_third_row = F.monotonically_increasing_id() % 2**33 == 2
    return df.where(
        F.when(
            is_third_row & is_first_attempt, F.raise_error("lost on purpose")
        ).otherwise(True)
    )


def append_input_file(folder: Path, table: str, rows: list[dict] | pa.Table) -> str:
    """Append a Parquet file to an input table. Omitted columns use ``DEFAULTS`` or null, and IDs increment from 1."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            {name: ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
        )
        make_id = str if schema[0].type == pa.string() else int
        records = [
            {**DEFAULTS, schema[0].name: make_id(row_id), **row}
            for row_id, row in enumerate(rows, start=1)
        ]
        rows = pa.Table.from_pylist(records, schema)
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    existing_mtimes = [file.stat().st_mtime for file in path.iterdir()]
    file = path / f"part-{len(existing_mtimes)}.parquet"
    pq.write_table(rows, file)
    # File streams process files in modification-time order, so mtimes must differ even for back-to-back writes.
    os.utime(
        file,
        2 * (max([file.stat().st_mtime, *(mtime + 1 for mtime in existing_mtimes)]),),
    )
    return str(folder)


def load(data_dir: str | Path, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table}.parquet")


def read_parquet_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a relative tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return [
            repr(value) if not isinstance(value, float) else str(math.isnan(value))
            for value in row
        ], floats

    def values_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    def rows_equal(a: tuple, b: tuple) -> bool:
        return len(a) == len(b) and all(map(values_equal, a, b))

    actual_rows = sorted(to_tuples(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    if len(actual_rows) != len(expected_rows) or not all(
        map(rows_equal, actual_rows, expected_rows)
    ):
        actual_reprs = set(map(repr, actual_rows))
        expected_reprs = set(map(repr, expected_rows))
        extra = sorted(actual_reprs - expected_reprs)
        missing = sorted(expected_reprs - actual_reprs)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; extra {extra[:3]}, missing {missing[:3]}"
        )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the result of the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, to_tuples(expected))
