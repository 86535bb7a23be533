"""Profiling jobs for the input tables, before any cleaning or joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from zvirka.operators import profile
from zvirka.operators.columns import union_tables
from zvirka.sources.tables import SCHEMAS, read_table, read_tables

ColumnsByTable = Mapping[str, Sequence[str]]

ALL_COLUMNS = {
    table: tuple(SCHEMAS[table])
    for table in (
        "institutions",
        "tenders",
        "permits",
        "expenses",
        "donations",
        "exams",
        "admissions",
    )
}
LINK_KEYS = {
    "institutions": ("university_name", "university_edrpou"),
    "tenders": ("university_name",),
    "permits": ("edrpou",),
    "expenses": ("name",),
    "donations": ("name",),
    "exams": ("outid",),
}
SKEW_CANDIDATE_KEYS = {
    "permits": ("edrpou",),
    "expenses": ("name",),
    "donations": ("name",),
    "exams": ("regname",),
}
MEASURES = {
    "tenders": ("doporog_money_perc", "all_money"),
    "expenses": ("amount",),
    "donations": ("amount",),
}


def _read(
    spark: SparkSession, data_dir: str, columns: ColumnsByTable
) -> dict[str, DataFrame]:
    tables = read_tables(spark, data_dir, *columns)
    return {
        table: df.select(*names)
        for df, (table, names) in zip(tables, columns.items(), strict=True)
    }


def _profile_tables(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_tables(
        {table: profile_fn(df) for table, df in tables.items()}, "table_name"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, row count, null count and minimum of every input column."""
    return _profile_tables(_read(spark, data_dir, ALL_COLUMNS), profile.column_profile)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, exact quartiles, mean and missing count of each monetary and percentage column."""
    return profile.numeric_summary(_read(spark, data_dir, MEASURES))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each join key is unique within its table."""
    return _profile_tables(_read(spark, data_dir, LINK_KEYS), profile.uniqueness)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every input column in one pass to identify candidate keys."""
    return _profile_tables(
        _read(spark, data_dir, ALL_COLUMNS), profile.approx_distinct_counts
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder values, that account for at least 1% of their table's rows."""
    return _profile_tables(
        _read(spark, data_dir, SKEW_CANDIDATE_KEYS), profile.approx_frequent_values
    )


def head_rows(spark: SparkSession, data_dir: str, size: int = 6) -> DataFrame:
    """Preview the first ``size`` rows of the tenders table in source order."""
    return read_table(spark, data_dir, "tenders").orderBy("tender_row").limit(size)
