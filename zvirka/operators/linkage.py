"""Record linkage between two tables on an inconsistently spelled name column.

Matching runs on *distinct* names and their row counts. Even a name that accounts for a third of a table is therefore
a single row here, and most queries about a linkage can be answered without a row-level join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import column, quoted
from zvirka.operators.joins import (
    SUFFIXES,
    equi_join,
    normalize_join_keys,
    suffix_duplicate_columns,
)
from zvirka.operators.near_pairs import find_fuzzy_pairs
from zvirka.operators.skew import TILE_ROWS, to_key_sizes, skew_join
from zvirka.scratch import materialize


@dataclass(frozen=True)
class Linkage:
    """The matched names of two tables.

    ``census`` has one row per ``name`` in either table, with the row counts ``n_left`` and ``n_right``. ``pairs``
    has one row per matched pair of names: both names under their original column names, their ``distance``, and
    their row counts ``n_left`` and ``n_right``.
    """

    left: DataFrame
    right: DataFrame
    left_name: str
    right_name: str
    census: DataFrame
    pairs: DataFrame

    def links(self, how: str = "inner") -> DataFrame:
        """Join each left row to its matching right rows, adding ``distance``. ``how`` is ``inner`` or ``left``."""
        right_matches = self.join_right(self.pairs.drop("n_left", "n_right"))
        return self._join(
            self.left, right_matches, self.left_name, "n_left", how, fans_out=True
        )

    def join_left(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the left table to ``lookup_df`` on the left name column."""
        return self._join(self.left, lookup_df, self.left_name, "n_left", how)

    def join_right(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the right table to ``lookup_df`` on the right name column."""
        return self._join(self.right, lookup_df, self.right_name, "n_right", how)

    def unmatched_left_names(self) -> DataFrame:
        """Return the unmatched left names with their row counts, ``n_left``."""
        return equi_join(
            _select_names(self.census, "n_left", self.left_name),
            self.pairs,
            self.left_name,
            "anti",
        )

    def unmatched_right_names(self) -> DataFrame:
        """Return the unmatched right names with their row counts, ``n_right``."""
        return equi_join(
            _select_names(self.census, "n_right", self.right_name),
            self.pairs,
            self.right_name,
            "anti",
        )

    @cached_property
    def _has_frequent_names(self) -> bool:
        return not self.census.filter(
            f"pow(greatest(n_left, n_right), 2) > {TILE_ROWS}"
        ).isEmpty()

    def _join(
        self,
        df: DataFrame,
        other: DataFrame,
        name_col: str,
        count_col: str,
        how: str,
        fans_out: bool = False,
    ) -> DataFrame:
        """Join on ``name_col``, detecting hot keys from ``census`` to avoid recounting the rows."""
        if not self._has_frequent_names:
            return equi_join(df, other, name_col, how)
        key_sizes = to_key_sizes(self.census, ["name"], count_col)
        if fans_out:
            key_sizes = key_sizes.union(
                to_key_sizes(self.pairs, [name_col], "n_left", "n_right")
            )
        return skew_join(df, other, name_col, how, key_sizes)


def cascade_link(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    max_distance: int = 2,
) -> Linkage:
    """Link exact matches (null-safe), then link each remaining left name to all of its fuzzy matches.

    The fuzzy pass searches the entire right table, so it can reuse a name that already has an exact match. The two
    tables must not share any column names.
    """
    name_counts = count_names(left, right, left_name, right_name)
    unmatched = _select_names(name_counts.filter("n_right = 0"), "n_left", left_name)
    fuzzy_pairs = find_fuzzy_pairs(
        unmatched,
        _select_names(name_counts, "n_right", right_name),
        left_name,
        right_name,
        max_distance,
    )
    pairs = _exact_match_pairs(name_counts, left_name, right_name).unionByName(
        fuzzy_pairs
    )
    return Linkage(left, right, left_name, right_name, name_counts, materialize(pairs))


def fuzzy_link(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    max_distance: int = 2,
    name_counts: DataFrame | None = None,
) -> Linkage:
    """Link all non-null names within ``max_distance`` edits, keeping both exact and fuzzy matches.

    Pass ``name_counts`` to reuse a materialized ``count_names`` result. The two tables must not share any column names.
    """
    if name_counts is None:
        name_counts = count_names(left, right, left_name, right_name)
    left_counts = _select_names(name_counts, "n_left", left_name)
    right_counts = _select_names(name_counts, "n_right", right_name)
    fuzzy_pairs = find_fuzzy_pairs(
        left_counts,
        right_counts,
        left_name,
        right_name,
        max_distance,
        unequal_among=name_counts.select("name"),
    )
    pairs = _exact_match_pairs(
        name_counts.filter("name IS NOT NULL"), left_name, right_name
    ).unionByName(fuzzy_pairs)
    return Linkage(left, right, left_name, right_name, name_counts, materialize(pairs))


def self_link(df: DataFrame, name_col: str, max_distance: int = 2) -> Linkage:
    """Link a table to itself, adding ``SUFFIXES`` to all columns.

    Each pair of distinct names appears once, with the smaller on the left. A name in multiple rows also matches itself.
    """
    left, right = suffix_duplicate_columns(df, df, SUFFIXES)
    left_name, right_name = (name_col + suffix for suffix in SUFFIXES)
    counts = df.groupBy(column(name_col).alias("name")).agg(
        F.count("*").alias("n_left")
    )
    name_counts = materialize(counts.withColumn("n_right", F.col("n_left")))
    left_counts = _select_names(name_counts, "n_left", left_name)
    # One side must be a rename of the other for the search to detect a self-join and not sketch and shuffle both.
    right_counts = left_counts.toDF(right_name, "n_right")
    is_ascending = column(left_name) < column(right_name)
    names = name_counts.select("name")
    fuzzy_pairs = find_fuzzy_pairs(
        left_counts,
        right_counts,
        left_name,
        right_name,
        max_distance,
        where=is_ascending,
        unequal_among=names,
    )
    pairs = _exact_match_pairs(
        name_counts.filter("name IS NOT NULL AND n_left > 1"), left_name, right_name
    ).unionByName(fuzzy_pairs)
    return Linkage(left, right, left_name, right_name, name_counts, materialize(pairs))


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Mapping[str, str],
    how: str = "inner",
    max_distance: int = 2,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Join each left row to every right row whose name is within ``max_distance`` edits, adding ``distance``.

    ``on`` is a column name or a mapping from the left column to the right one, and ``how`` is ``inner`` or ``left``.
    Both join keys are kept in the result. Duplicate column names, including the keys, get ``suffixes``.
    """
    ((left_name, right_name),) = normalize_join_keys(on).items()
    left_index = left.columns.index(left_name)
    right_index = right.columns.index(right_name)
    left, right = suffix_duplicate_columns(left, right, suffixes)
    return fuzzy_link(
        left, right, left.columns[left_index], right.columns[right_index], max_distance
    ).links(how)


def count_names(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Materialize one row per ``name``: the counts ``n_left`` and ``n_right``, plus ``extra_aggs`` over both tables."""
    if shared_cols := sorted(set(left.columns) & set(right.columns)):
        raise ValueError(
            f"both tables have the columns {', '.join(shared_cols)}: rename them, or use fuzzy_join"
        )
    rows = left.selectExpr(
        "*", f"{quoted(left_name)} AS _name", "true AS _is_left"
    ).unionByName(
        right.selectExpr("*", f"{quoted(right_name)} AS _name", "false AS _is_left"),
        allowMissingColumns=True,
    )
    count_aggs = F.expr("count_if(_is_left) AS n_left"), F.expr(
        "count_if(NOT _is_left) AS n_right"
    )
    return materialize(
        rows.groupBy(F.col("_name").alias("name")).agg(*count_aggs, *extra_aggs)
    )


def count_names_by_stage(
    left: DataFrame,
    right: DataFrame,
    name_col: str,
    stages: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the row counts ``n_left`` and ``n_right`` per cleaning ``stage`` and cleaned ``name``.

    Each stage is applied to the output of the previous one. A zero count marks a name that would fail to join.
    """
    rows = left.select(
        column(name_col).alias("name"), F.lit(True).alias("is_left")
    ).union(right.select(column(name_col), F.lit(False)))
    previous_col = "name"
    for stage, clean_fn in stages.items():
        rows = rows.withColumn(stage, clean_fn(column(previous_col)))
        previous_col = stage
    unpivoted = rows.unpivot(
        "is_left", [column(stage) for stage in stages], "stage", "name"
    )
    return unpivoted.groupBy("stage", "name").agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )


def _select_names(name_counts: DataFrame, count_col: str, name_col: str) -> DataFrame:
    return name_counts.filter(f"{count_col} > 0").selectExpr(
        f"name AS {quoted(name_col)}", count_col
    )


def _exact_match_pairs(
    name_counts: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    return name_counts.filter("n_left > 0 AND n_right > 0").selectExpr(
        f"name AS {quoted(left_name)}",
        f"name AS {quoted(right_name)}",
        "0 AS distance",
        "n_left",
        "n_right",
    )
