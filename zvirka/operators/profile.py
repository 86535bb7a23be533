"""Profile tables before joining them. Each operator returns column-level statistics as rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from zvirka.functions.logic import literal, quoted
from zvirka.operators.columns import cells, list_columns, map_columns
from zvirka.operators.ordering import exact_quantiles
from zvirka.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# 2**14 registers estimate a distinct count with a standard error of 0.8%.
HLL_PRECISION = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``n_rows``, ``n_nulls`` (including NaN) and minimum value.

    The minimum is in ``min_number`` for numbers, and in ``min_text`` for strings, dates and timestamps (as dates).
    """

    def build_aggregates(field: StructField) -> dict[str, str]:
        data_type = field.dataType
        col_sql = quoted(field.name)
        if isinstance(data_type, DoubleType | FloatType):
            col_sql = f"nanvl({col_sql}, NULL)"
        is_temporal = isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        min_text = (
            f"date(min({col_sql}))"
            if is_temporal
            else f"min({col_sql})" if isinstance(data_type, StringType) else "NULL"
        )
        return {
            "data_type": literal(data_type.simpleString().removesuffix("_ntz")),
            "n_rows": "count(*)",
            "n_nulls": f"count(*) - count({col_sql})",
            "min_number": (
                f"double(min({col_sql}))"
                if isinstance(data_type, NumericType)
                else "double(NULL)"
            ),
            "min_text": f"string({min_text})",
        }

    return _aggregate_per_column(df, build_aggregates)


def uniqueness(df: DataFrame) -> DataFrame:
    """Return each column's ``n_rows``, exact ``n_distinct`` (counting null as a value) and ``is_unique`` flag."""

    def count_distinct(name: str) -> DataFrame:
        counts = df.groupBy(quoted(name)).agg(F.count("*").alias("_n"))
        return counts.selectExpr(
            f"{literal(name)} AS column_name",
            "coalesce(sum(_n), 0) AS n_rows",
            "count(*) AS n_distinct",
        )

    return reduce(DataFrame.union, map(count_distinct, df.columns)).selectExpr(
        "*", "n_rows = n_distinct AS is_unique"
    )


def exact_column_stats(df: DataFrame) -> DataFrame:
    """Return each string or numeric column's position, type, exact counts, and total length or min/max."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        col_sql = quoted(field.name)
        is_string = isinstance(field.dataType, StringType)
        return {
            "column_no": str(df.columns.index(field.name) + 1),
            "inferred_type": literal(field.dataType.simpleString()),
            "n_rows": "count(*)",
            "n_nulls": f"count(*) - count({col_sql})",
            "n_distinct": "0L",
            "n_chars": (
                f"coalesce(sum(length({col_sql})), 0)" if is_string else "bigint(NULL)"
            ),
            "minimum": (
                f"double(min({col_sql}))"
                if isinstance(field.dataType, NumericType)
                else "double(NULL)"
            ),
            "maximum": (
                f"double(max({col_sql}))"
                if isinstance(field.dataType, NumericType)
                else "double(NULL)"
            ),
        }

    # Adding zero normalizes -0.0 to 0.0, so they count as one value.
    string_exprs = (
        f"string({quoted(name)}{' + 0' if data_type in ('float', 'double') else ''})"
        for name, data_type in df.dtypes
    )
    distinct_values = (
        df.selectExpr(f"posexplode(array({', '.join(string_exprs)}))")
        .dropna()
        .distinct()
    )
    distinct_counts = distinct_values.groupBy(F.expr("pos + 1 AS column_no")).count()
    stats = _aggregate_per_column(df, build_aggregates)
    joined = stats.join(distinct_counts, "column_no", "left").withColumn(
        "n_distinct", F.coalesce("count", "n_distinct")
    )
    return joined.select(stats.columns)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``n_filled``) and estimated distinct count (``approx_distinct``)."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        col_sql = quoted(field.name)
        sketch = f"hll_sketch_agg(if({col_sql} IS NULL, NULL, xxhash64({col_sql})), {HLL_PRECISION})"
        non_null_count = f"count({col_sql})"
        return {
            "n_filled": non_null_count,
            "approx_distinct": f"least(hll_sketch_estimate({sketch}), {non_null_count})",
        }

    return _aggregate_per_column(df, build_aggregates)


def approx_frequent_values(df: DataFrame, share: float = 0.01) -> DataFrame:
    """For each column, return every ``key_value`` found in at least ``share`` of the rows, with its ``approx_rows``.

    Values down to half that share may also be returned. Null counts as a value. Uses one pass and a fixed-size sketch.
    """
    # The sketch error is at most 3.5 / capacity of the row count, which is under a tenth of the share.
    capacity, top_k = int(40 / share), int(2 / share)

    def build_aggregates(field: StructField) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "top": f"approx_top_k(string({quoted(field.name)}), {top_k}, {capacity})",
        }

    top_values = _aggregate_per_column(df, build_aggregates)
    value_counts = top_values.selectExpr(
        "column_name", "n_rows", "inline(top) AS (key_value, approx_rows)"
    )
    return value_counts.filter(
        F.col("approx_rows") >= 0.75 * share * F.col("n_rows")
    ).drop("n_rows")


def approx_quartiles(df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return each numeric column's non-null count ``n`` and quartiles with a rank error of at most ``n / accuracy``."""
    percentiles = ", ".join(map(str, QUARTILES.values()))

    def build_aggregates(field: StructField) -> dict[str, str]:
        col_sql = quoted(field.name)
        sketch = f"percentile_approx({col_sql}, array({percentiles}), {accuracy})"
        return {
            "n": f"count({col_sql})",
            **{
                name: f"double({sketch}[{index}])"
                for index, name in enumerate(QUARTILES)
            },
        }

    return _aggregate_per_column(df, build_aggregates)


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_missing`` (null or NaN), min, max, mean and exact quartiles for each column of ``tables``."""
    keys = ["table_name", "column_name"]
    numeric_tables = {
        table_name: map_columns(
            df, df.columns, lambda value: F.nanvl(value.cast("double"), F.lit(None))
        )
        for table_name, df in tables.items()
    }
    histogram = materialize(
        cells(numeric_tables).groupBy(*keys, "value").agg(F.count("*").alias("n"))
    )
    stats = histogram.groupBy(keys).agg(
        F.expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
        F.expr("min(value) AS minimum"),
        F.expr("try_divide(sum(value * n), sum(if(value IS NULL, 0, n))) AS mean"),
        F.expr("max(value) AS maximum"),
    )
    quartiles = exact_quantiles(histogram.filter("value IS NOT NULL"), keys, QUARTILES)
    return (
        list_columns(tables)
        .join(stats, keys, "left")
        .join(quartiles, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(n_missing, 0) AS n_missing",
            "minimum",
            "q1",
            "median",
            "mean",
            "q3",
            "maximum",
        )
    )


def _aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[StructField], Mapping[str, str]]
) -> DataFrame:
    """Compute named SQL aggregates for all columns in a single pass and return one row per column."""

    def struct_sql(field: StructField) -> str:
        exprs = {"column_name": literal(field.name), **build_aggregates(field)}
        return (
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
            + ")"
        )

    return df.selectExpr(
        f"array({', '.join(map(struct_sql, df.schema))}) AS _rows"
    ).selectExpr("inline(_rows)")
