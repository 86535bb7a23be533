"""Weighted set similarity join using prefix filtering (Chaudhuri et al., 2006).

The words of each set are sorted in the same global order, by descending weight. The overlap of two sets is bounded by
the suffix weight of either set, starting at their first common word. Only a word in the prefix (the rarest words) can
therefore be the first common word of a qualifying pair, so only prefix words are used as join keys. Words that appear
in very many prefixes are handled by a salted join, never skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zvirka.operators.skew import lookup_joins, skew_join
from zvirka.scratch import materialize, materialize_all

_TOTAL_WEIGHT_SQL = "aggregate({}, 0L, (total, entry) -> total + entry.weight)"


def find_overlapping_pairs(
    left: DataFrame, right: DataFrame, min_overlap: float
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for pairs that share at least ``min_overlap`` of each set's total weight.

    Each input has two columns: a unique id and an array of (``weight``, ``word``) structs. A word must be unique within
    a set and have the same positive integer weight in every set. Both inputs are scanned more than once.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    sets = {
        side: df.toDF(f"{side}_id", f"{side}_words")
        for side, df in (("left", left), ("right", right))
    }
    prefixes = materialize_all(
        *(_explode_prefix_words(df, side, min_overlap) for side, df in sets.items())
    )
    candidates = (
        skew_join(*prefixes, "word")
        .selectExpr(
            "*", f"{min_overlap}D * greatest(left_total, right_total) AS needed"
        )
        .filter("least(left_rest, right_rest) >= needed")
        .select("left_id", "right_id", "needed")
        .distinct()
    )
    candidates = lookup_joins(
        materialize(candidates), {f"{side}_id": df for side, df in sets.items()}
    )
    overlap_sql = _TOTAL_WEIGHT_SQL.format("array_intersect(left_words, right_words)")
    return candidates.filter(f"{overlap_sql} >= needed").select("left_id", "right_id")


def _explode_prefix_words(sets: DataFrame, side: str, min_overlap: float) -> DataFrame:
    """Return one row per ``word`` whose suffix weight is at least ``min_overlap`` of the total, with both weights."""
    suffix_sql = "aggregate(words, array(total), (rests, entry) -> rests || array(element_at(rests, -1) - entry.weight))"
    return (
        sets.selectExpr(f"{side}_id", f"sort_array({side}_words, false) AS words")
        .selectExpr("*", f"{_TOTAL_WEIGHT_SQL.format('words')} AS total")
        .selectExpr(
            f"{side}_id",
            "total",
            f"inline(arrays_zip(words.word, {suffix_sql})) AS (word, rest)",
        )
        .filter(f"word IS NOT NULL AND rest >= {min_overlap}D * total")
        .withColumnsRenamed({"total": f"{side}_total", "rest": f"{side}_rest"})
    )
