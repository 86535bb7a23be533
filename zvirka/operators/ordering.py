"""Ranks, nearest non-null values and exact quantiles within groups of any size.

A window function processes each group in a single task. These operators range-partition the rows into slices
instead, compute within each slice, and combine the result with the group's totals from preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zvirka.functions.logic import quoted
from zvirka.operators.joins import equi_join
from zvirka.operators.skew import split_hot_groups
from zvirka.scratch import materialize


def rank_within(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str = "rank"
) -> DataFrame:
    """Add a zero-based row number within each group. The ``order`` columns must be unique within a group.

    Only large groups are range-partitioned. ``df`` is read more than once.
    """
    small_groups, large_groups = split_hot_groups(df, by)
    group_window = Window.partitionBy(*map(quoted, by)).orderBy(*map(quoted, order))
    ranked = small_groups.withColumn(
        output_col, F.row_number().over(group_window).cast("bigint") - 1
    )
    return (
        ranked
        if large_groups is None
        else ranked.unionByName(
            with_preceding_sum(large_groups, by, order, "1", output_col)
        )
    )


def with_preceding_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight_sql: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive running sum of ``weight_sql`` per group. The ``order`` columns must be unique in a group."""
    group_cols, order = [quoted(key) for key in by], [quoted(key) for key in order]
    sliced = _with_range_slice(df, group_cols + order)
    # Only the first group of a slice can start in an earlier slice, so this has at most one row per slice.
    offsets = (
        _compute_slice_offsets(sliced, group_cols, weight_sql)
        .filter("_start > 0")
        .select(*group_cols, "_slice", "_start")
    )
    local_sum = F.sum(F.expr(weight_sql)).over(
        Window.partitionBy(*group_cols, "_slice").orderBy(order)
    ) - F.expr(weight_sql)
    joined = equi_join(sliced, F.broadcast(offsets), [*by, "_slice"], "left")
    return joined.withColumn(
        output_col, F.coalesce("_start", F.lit(0)) + local_sum
    ).drop("_slice", "_start")


def with_nearest_values(
    df: DataFrame, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before`` and ``after``: ``value_col`` with its nulls forward-filled and backward-filled, respectively."""
    order, value_col = [quoted(key) for key in order], quoted(value_col)
    sliced = _with_range_slice(df, order)
    sort_key = f"if({value_col} IS NULL, NULL, struct({', '.join(order)}))"
    boundary_values = sliced.groupBy("_slice").agg(
        F.expr(f"min_by({value_col}, {sort_key}) AS _first"),
        F.expr(f"max_by({value_col}, {sort_key}) AS _last"),
    )
    # One row per slice is small enough for an unpartitioned window and a broadcast.
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    fill_values = boundary_values.selectExpr(
        "_slice",
        f"last(_last, true) OVER (ORDER BY _slice {preceding_frame}) AS _before",
        f"last(_first, true) OVER (ORDER BY _slice DESC {preceding_frame}) AS _after",
    )

    def fill_nulls(direction: str, output_col: str) -> Column:
        ordering = ", ".join(f"{key} {direction}" for key in order)
        window = f"PARTITION BY _slice ORDER BY {ordering} ROWS UNBOUNDED PRECEDING"
        return F.expr(
            f"coalesce(last({value_col}, true) OVER ({window}), _{output_col})"
        ).alias(output_col)

    joined = sliced.join(F.broadcast(fill_values), "_slice")
    return joined.select(
        *map(quoted, df.columns),
        fill_nulls("ASC", "before"),
        fill_nulls("DESC", "after"),
    )


def exact_quantiles(
    histogram: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, one column each, from a ``histogram`` of distinct ``value`` and count ``n``.

    Quantile p is linearly interpolated at position (size - 1) * p of the sorted values. Spark's ``percentile``
    returns the same result, but holds all of a group's distinct values in the memory of a single task.
    """
    group_cols = [quoted(key) for key in by]
    sliced = _with_range_slice(histogram, [*group_cols, "value"])
    positions = (f"(_size - 1) * {p}D" for p in quantiles.values())
    contains_quantile = " OR ".join(
        f"{position} BETWEEN _start - 1 AND _start + _span" for position in positions
    )
    local_sum = F.sum("n").over(
        Window.partitionBy(*group_cols, "_slice").orderBy("value")
    ) - F.col("n")
    quantile_slices = equi_join(
        sliced,
        _compute_slice_offsets(sliced, group_cols, "n").filter(contains_quantile),
        [*by, "_slice"],
    )
    ranked = quantile_slices.withColumn("_before", F.col("_start") + local_sum)

    def quantile_sql(p: float) -> str:
        def value_at(position: str) -> str:
            return (
                f"max(if({position} BETWEEN _before AND _before + n - 1, value, NULL))"
            )

        low, high = (
            value_at(f"{round_fn}((_size - 1) * {p}D)")
            for round_fn in ("floor", "ceil")
        )
        return f"if({low} = {high}, {low}, {low} + ({high} - {low}) * ((max(_size) - 1) * {p}D % 1))"

    return ranked.groupBy(*group_cols).agg(
        *(F.expr(quantile_sql(p)).alias(name) for name, p in quantiles.items())
    )


def _with_range_slice(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``.

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _compute_slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], weight_sql: str
) -> DataFrame:
    """Sum each group's weight within each slice (``_span``), before it (``_start``) and overall (``_size``)."""
    group_window = Window.partitionBy(*group_cols)
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        F.expr(f"sum({weight_sql}) AS _span")
    )
    offset = F.sum("_span").over(group_window.orderBy("_slice")) - F.col("_span")
    return slice_totals.withColumns(
        {"_start": offset, "_size": F.sum("_span").over(group_window)}
    )
