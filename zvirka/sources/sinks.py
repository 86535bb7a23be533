"""Write result tables. A rerun replaces a table only after the new write completes, and backs up the old version."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zvirka.concurrency import run_concurrently
from zvirka.scratch import new_scratch_path
from zvirka.sources.files import glob_paths, replace_folder

log = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new path in the shared scratch directory."""
    return out_dir or new_scratch_path(spark, "results")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    replace_folder(df.sparkSession, path, df.write.parquet)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], out_dir: str | None
) -> dict[str, DataFrame]:
    """Write tables concurrently with ``write_table``, each to a subdirectory of ``out_dir`` named after it."""
    spark = next(iter(tables.values())).sparkSession
    output_root = resolve_output_dir(spark, out_dir)
    return run_concurrently(
        spark,
        {
            name: partial(write_table, df, f"{output_root}/{name}")
            for name, df in tables.items()
        },
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with headers, no trimming and doubled quotes. Nulls are blank; empty strings are ``""``."""
    writer = df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    replace_folder(df.sparkSession, path, writer.csv)
    log.info("wrote %s", path)


def read_committed(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the Parquet directories in ``paths`` that have a ``_SUCCESS`` marker."""
    committed_paths = [path for path in paths if glob_paths(spark, f"{path}/_SUCCESS")]
    return (
        spark.read.schema(schema).parquet(*committed_paths)
        if committed_paths
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL ``schema`` that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).limit(0)
