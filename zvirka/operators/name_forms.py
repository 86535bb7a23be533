"""Match personal names that edit distance misses: reordered words, or given names abbreviated to initials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.operators.skew import skew_join
from zvirka.scratch import materialize_all

WORD_PATTERN = r"(?U)\S+"


def match_name_variants(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return all pairs of left and right names that are variants of each other, with the first matching ``rule``.

    ``same_words`` matches names with the same multiset of words. ``initials`` matches three-word names with the same
    first word, where the other two words of one name are the initials of those in the other. Null names never match.

    Each name gets at most three blocking keys, and two names share a key only if they match. In particular, the many
    full names that share only a surname and initials are never paired with each other.
    """
    sides = materialize_all(
        _with_blocking_keys(left, left_name, "left", "right"),
        _with_blocking_keys(right, right_name, "right", "left"),
    )
    rule = F.expr("if(any(form = 'sorted'), 'same_words', 'initials') AS rule")
    return (
        skew_join(*sides, ["form", "key"])
        .groupBy(column(left_name), column(right_name))
        .agg(rule)
    )


def _with_blocking_keys(
    df: DataFrame, name_col: str, side: str, other_side: str
) -> DataFrame:
    """Return one row per name and blocking ``key``. ``form`` is ``sorted`` or the side with the abbreviated name."""
    initials_sql = "if(size(_words) = 3, concat_ws(' ', _words[0], left(_words[1], 1), left(_words[2], 1)), NULL)"
    keys_sql = f"""stack(3, 'sorted', array_join(sort_array(_words), ' '),
                        '{side}', if(_initials = array_join(_words, ' '), _initials, NULL),
                        '{other_side}', _initials) AS (form, key)"""
    tokenized = df.select(
        column(name_col),
        F.regexp_extract_all(column(name_col), F.lit(WORD_PATTERN), 0).alias("_words"),
    )
    return (
        tokenized.withColumn("_initials", F.expr(initials_sql))
        .select(column(name_col), F.expr(keys_sql))
        .filter("key IS NOT NULL")
    )
