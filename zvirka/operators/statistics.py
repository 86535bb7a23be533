"""Percentages, totals and linear regressions over pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zvirka.functions.logic import column, literal, quoted
from zvirka.functions.numbers import percentage


def with_group_percentage(
    counts: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, holding ``value_col`` as an unrounded percentage of its group's total.

    Intended for per-category counts rather than raw rows, since each window partition is processed by a single task.
    """
    total = F.sum(column(value_col)).over(Window.partitionBy(*map(quoted, by)))
    return counts.withColumn(output_col, percentage(column(value_col), total))


def sum_per_case(
    df: DataFrame,
    label_col: str,
    cases: Iterable[str | int],
    build_exprs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Compute sums over all of ``df`` in a single pass, returning one row per case, labeled in ``label_col``.

    ``build_exprs`` takes a case as a SQL literal and returns the SQL expression to sum for each output column. Unlike
    ``groupBy``, this returns every case even for an empty input, with sums of zero.
    """

    def build_struct_sql(case: str) -> str:
        sums = ", ".join(
            f"coalesce(sum({expr}), 0) AS {quoted(name)}"
            for name, expr in build_exprs(case).items()
        )
        return f"struct({case} AS {quoted(label_col)}, {sums})"

    structs_sql = ", ".join(build_struct_sql(literal(case)) for case in cases)
    return df.selectExpr(f"array({structs_sql}) AS _rows").selectExpr("inline(_rows)")


def fit_linear_regressions(point_stats: DataFrame, by: str) -> DataFrame:
    """Regress y on x per group, returning ``n_points``, Pearson ``correlation``, ``slope`` and ``intercept``.

    Each row of ``point_stats`` summarizes ``n`` points with the same ``x``, whose y values have mean ``y`` and
    population variance ``y_var``. Statistics that are undefined because x or y is constant are null. Assumes a small
    number of groups.
    """
    means = point_stats.groupBy(by).agg(
        F.expr("sum(n * x) / sum(n) AS x_mean"), F.expr("sum(n * y) / sum(n) AS y_mean")
    )
    # Detect constant values with min and max, since the mean of equal values is subject to floating-point error.
    sums = (
        point_stats.join(F.broadcast(means), by)
        .groupBy(by, "x_mean", "y_mean")
        .agg(
            F.expr("sum(n) AS n_points"),
            F.expr("sum(n * (x - x_mean) * (y - y_mean)) AS xy"),
            F.expr("if(min(x) < max(x), sum(n * pow(x - x_mean, 2)), NULL) AS xx"),
            F.expr(
                "if(min(y) < max(y) OR max(y_var) > 0, sum(n * (y_var + pow(y - y_mean, 2))), NULL) AS yy"
            ),
        )
    )
    return sums.selectExpr(
        quoted(by),
        "n_points",
        "try_divide(xy, sqrt(xx) * sqrt(yy)) AS correlation",
        "try_divide(xy, xx) AS slope",
        "y_mean - try_divide(xy, xx) * x_mean AS intercept",
    )
