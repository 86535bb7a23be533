"""DuckDB SQL reference queries for the exact profiling jobs."""

from collections.abc import Callable

from zvirka.plans.profiling import ALL_COLUMNS, LINK_KEYS, MEASURES, ColumnsByTable
from zvirka.sources.tables import SCHEMAS


def _build_per_column_query(
    columns: ColumnsByTable, stats_sql: Callable[[str, str], str]
) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {stats_sql(name, SCHEMAS[table][name])} FROM {table}\n"
        for table, names in columns.items()
        for name in names
    )


def _nan_to_null_sql(name: str) -> str:
    return f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"


def _profile_sql(name: str, kind: str) -> str:
    kind = kind.removesuffix("_ntz")
    text_expr = {"string": name, "date": name, "timestamp": f"{name}::DATE"}.get(kind)
    return f"""
        '{kind}' AS data_type, count(*) AS n_rows, count(*) - count({text_expr or _nan_to_null_sql(name)}) AS n_nulls,
        min({"NULL" if text_expr else _nan_to_null_sql(name)})::DOUBLE AS min_number, min({text_expr or "NULL"})::VARCHAR AS min_text"""


def _summary_sql(name: str, _: str) -> str:
    value = _nan_to_null_sql(name)
    return f"""
        count(*) - count({value}) AS n_missing, min({value}) AS minimum, quantile_cont({value}, 0.25) AS q1,
        median({value}) AS median, avg({value}) AS mean, quantile_cont({value}, 0.75) AS q3, max({value}) AS maximum"""


def _uniqueness_sql(name: str, _: str) -> str:
    return f"count(*) AS n_rows, count(DISTINCT [{name}]) AS n_distinct, n_rows = n_distinct AS is_unique"


TABLE_PROFILE = _build_per_column_query(ALL_COLUMNS, _profile_sql)
SUMMARY_STATS = _build_per_column_query(MEASURES, _summary_sql)
KEY_UNIQUENESS = _build_per_column_query(LINK_KEYS, _uniqueness_sql)
HEAD_ROWS = "SELECT * FROM tenders ORDER BY tender_row LIMIT 6"
