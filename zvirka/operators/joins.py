"""Equi-joins with the null handling, column naming and type checks needed for record linkage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from zvirka.functions.logic import column

JoinKeys = str | Sequence[str] | Mapping[str, str]

SUFFIXES = ("_x", "_y")
FILTERING_JOINS = ("semi", "anti")
JOIN_TYPES = ("inner", "left", *FILTERING_JOINS)


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Convert join keys (a name, a sequence or a mapping) to a mapping from left to right column names."""
    if isinstance(on, str):
        return {on: on}
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    null_matches: bool | Sequence[str] = True,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Join on equal keys. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    This differs from ``DataFrame.join`` in three ways:

    * Keys are null-safe by default. Set ``null_matches`` to false to disable this, or list the keys it applies to.
    * Join keys appear once, under their left names. Other duplicate column names get ``suffixes``.
    * Joining a string key to a non-string key is an error, since Spark's implicit cast would match ``007`` to ``7``.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    keys = normalize_join_keys(on)
    _validate_key_types(left, right, keys)
    aliases = {
        name: f"_right_key_{position}" for position, name in enumerate(keys.values())
    }
    right = right.withColumnsRenamed(aliases)
    if how not in FILTERING_JOINS:
        left, right = suffix_duplicate_columns(left, right, suffixes, keep=list(keys))
    null_safe_keys = keys if null_matches is True else null_matches or ()
    conditions = [
        (
            column(left_key).eqNullSafe(column(aliases[right_key]))
            if left_key in null_safe_keys
            else column(left_key) == column(aliases[right_key])
        )
        for left_key, right_key in keys.items()
    ]
    return left.join(right, reduce(and_, conditions), how).drop(*aliases.values())


def suffix_duplicate_columns(
    left: DataFrame,
    right: DataFrame,
    suffixes: tuple[str, str],
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add ``suffixes`` to column names found in both tables (case-insensitive), except left columns in ``keep``."""
    duplicates = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    return (
        left.withColumnsRenamed(
            {
                n: n + suffixes[0]
                for n in left.columns
                if n.lower() in duplicates and n not in keep
            }
        ),
        right.withColumnsRenamed(
            {n: n + suffixes[1] for n in right.columns if n.lower() in duplicates}
        ),
    )


def _validate_key_types(
    left: DataFrame, right: DataFrame, keys: Mapping[str, str]
) -> None:
    for left_key, right_key in keys.items():
        left_type = left.schema[left_key].dataType
        right_type = right.schema[right_key].dataType
        if isinstance(left_type, StringType) != isinstance(right_type, StringType):
            raise TypeError(
                f"cannot join {left_key} ({left_type.simpleString()}) to {right_key} ({right_type.simpleString()}): "
                "convert one of them first"
            )
