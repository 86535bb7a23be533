"""Salted joins that distribute skewed join keys across the cluster.

Hot keys are common in dirty data: missing names, placeholder donors, exams without scores. Adaptive query execution
splits partitions with a large *input*, but not small partitions with a large join *fan-out*, nor a join side that
comes directly from an aggregation. These joins detect hot keys first, then salt both sides to split each hot key's
left-by-right cross product into tiles (pairs of salt buckets) that are joined independently.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.operators.joins import (
    FILTERING_JOINS,
    JoinKeys,
    equi_join,
    normalize_join_keys,
)

# Keys with more output rows than this are salted. Also the target tile size, subject to the available parallelism.
TILE_ROWS = 2_500
# Limits how much is collected and broadcast. Any key outside the top 10,000 accounts for under 1/10,000 of the work
# and is joined without salting.
MAX_HOT_KEYS = 10_000

SaltGrids = dict[int, tuple[int, int]]

_TILE = {"_left_part": "_left_part", "_right_part": "_right_part"}


def to_key_sizes(
    counts: DataFrame, keys: Iterable[str], n_left: str, n_right: str = "1"
) -> DataFrame:
    """Convert precomputed row counts to the ``sizes`` argument of ``skew_join``.

    ``n_left`` and ``n_right`` are SQL expressions for a key's row count on each side. If a key is duplicated, the
    entry with the largest join output is used.
    """
    return counts.select(
        _fingerprint(keys),
        F.expr(n_left).alias("n_left"),
        F.expr(n_right).alias("n_right"),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as ``equi_join``, salting hot keys on either side to distribute them across tasks.

    If ``sizes`` is omitted, rows per key are counted in one extra pass over the key columns of both tables.
    """
    keys = normalize_join_keys(on)
    for left_key, right_key in keys.items():
        if left.schema[left_key].dataType != right.schema[right_key].dataType:
            raise TypeError(
                f"{left_key} and {right_key} must have the same type, or equal keys would hash differently"
            )
    grids = _compute_salt_grids(
        _count_keys(left, right, keys) if sizes is None else sizes
    )
    return _salted_join(left, right, keys, how, grids)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` against a lookup table with few rows per key, so only ``df`` needs to be counted."""
    if will_be_broadcast(lookup):
        return equi_join(df, lookup, on, how)
    return skew_join(df, lookup, on, how, left_key_sizes(df, on))


def lookup_joins(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Join one lookup table per key column, as in ``lookup_join``.

    Hot keys are always detected on ``df``, which should be materialized, so the wider intermediate results are
    computed only once.
    """
    joined = df
    for key, lookup in lookups.items():
        if will_be_broadcast(lookup):
            joined = equi_join(joined, lookup, key)
        else:
            joined = skew_join(joined, lookup, key, sizes=left_key_sizes(df, key))
    return joined


def left_key_sizes(df: DataFrame, on: JoinKeys) -> DataFrame:
    """Compute ``sizes`` for ``skew_join``, assuming the right table has about one row per key."""
    return df.groupBy(_fingerprint(normalize_join_keys(on))).agg(
        F.count("*").alias("n_left"), F.lit(1).alias("n_right")
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold.

    A broadcast join does not shuffle the other side, so key skew on that side does not matter.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes()))
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def split_hot_groups(
    df: DataFrame, keys: Iterable[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups small enough for one task and all remaining groups (``None`` if there are none)."""
    counts = df.groupBy(_fingerprint(keys)).count().filter(F.col("count") > TILE_ROWS)
    hot_hashes = [key_hash for key_hash, _ in counts.limit(MAX_HOT_KEYS).collect()]
    if not hot_hashes:
        return df, None
    is_hot = (
        _fingerprint(keys).isin(hot_hashes)
        if len(hot_hashes) < MAX_HOT_KEYS
        else F.lit(True)
    )
    return df.filter(~is_hot), df.filter(is_hot)


def _fingerprint(keys: Iterable[str]) -> Column:
    return F.xxhash64(*map(column, keys)).alias("_fingerprint")


def _count_keys(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> DataFrame:
    key_hashes = left.select(_fingerprint(keys), F.lit(True).alias("is_left")).union(
        right.select(_fingerprint(keys.values()), F.lit(False))
    )
    return key_hashes.groupBy("_fingerprint").agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )


def _compute_salt_grids(sizes: DataFrame) -> SaltGrids:
    """Map the hash of each hot key to its number of left and right salt buckets."""
    max_buckets = 4 * int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_buckets(n_rows: int, n_other_rows: int) -> int:
        rows_per_bucket = max(math.sqrt(TILE_ROWS), TILE_ROWS / n_other_rows)
        return min(math.ceil(n_rows / rows_per_bucket), max_buckets)

    output_sizes = sizes.selectExpr(
        "_fingerprint",
        "greatest(n_left, 1) AS a",
        "greatest(n_right, 1) AS b",
        "double(a) * b AS work",
    )
    hot_keys = (
        output_sizes.filter(f"work > {TILE_ROWS}")
        .orderBy(F.desc("work"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    return {
        key: (count_buckets(n_left, n_right), count_buckets(n_right, n_left))
        for key, n_left, n_right, _ in reversed(hot_keys)
    }


def _salted_join(
    left: DataFrame, right: DataFrame, keys: dict[str, str], how: str, grids: SaltGrids
) -> DataFrame:
    if how in FILTERING_JOINS:
        right = right.select(*map(column, keys.values())).distinct()
        grids = {
            key: (left_buckets, 1)
            for key, (left_buckets, _) in grids.items()
            if left_buckets > 1
        }
    if not grids:
        return equi_join(left, right, keys, how)
    grid = _broadcast_salt_grids(left.sparkSession, grids)
    if all(right_buckets == 1 for _, right_buckets in grids.values()):
        return equi_join(
            *_salt_both_sides(left, right, keys, grid), keys | _TILE, how
        ).drop(*_TILE)
    if not will_be_broadcast(right):
        return _join_hot_rows(left, right, keys, how, grid)
    # Only the hot keys need a shuffle. The remaining left rows use a broadcast join.
    cold_joined = equi_join(left.join(grid, _is_hot(keys), "anti"), right, keys, how)
    hot_sides = left.join(grid, _is_hot(keys), "semi"), right.join(
        grid, _is_hot(keys.values()), "semi"
    )
    return cold_joined.union(_join_hot_rows(*hot_sides, keys, how, grid))


def _join_hot_rows(
    left: DataFrame, right: DataFrame, keys: dict[str, str], how: str, grid: DataFrame
) -> DataFrame:
    left_salted, right_salted = _salt_both_sides(left, right, keys, grid)
    # Force a sort-merge join: a broadcast join would compute all tiles in the few tasks that scan the other side.
    joined = equi_join(
        left_salted,
        right_salted.withColumn("_matched", F.lit(True)).hint("merge"),
        keys | _TILE,
        how,
    )
    if how == "left":
        # A hot left row is replicated across tiles, and may be unmatched in one tile but matched in another.
        # Keep a single unmatched copy, and only if its key is absent from the right side.
        hot_right = right.join(grid, _is_hot(keys.values()), "semi")
        right_keys = hot_right.select(
            *map(column, keys.values()), F.lit(True).alias("_present")
        ).distinct()
        joined = equi_join(joined, F.broadcast(right_keys), keys, "left")
        joined = joined.filter("_matched OR _present IS NULL AND _right_part = 0")
    return joined.drop(*_TILE, "_matched", "_present")


def _is_hot(keys: Iterable[str]) -> Column:
    return _fingerprint(keys) == F.col("_hot_key")


def _salt_both_sides(
    left: DataFrame, right: DataFrame, keys: dict[str, str], grid: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        _add_salt(left, keys, grid, own="_left", other="_right"),
        _add_salt(right, keys.values(), grid, own="_right", other="_left"),
    )


def _broadcast_salt_grids(spark: SparkSession, grids: SaltGrids) -> DataFrame:
    grids_json = json.dumps(
        [
            {"_hot_key": key, "_left_parts": a, "_right_parts": b}
            for key, (a, b) in grids.items()
        ]
    )
    schema = (
        "array<struct<_hot_key: bigint, _left_parts: bigint, _right_parts: bigint>>"
    )
    return F.broadcast(
        spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(grids_json), schema)))
    )


def _add_salt(
    df: DataFrame, keys: Iterable[str], grid: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every bucket on the other side."""
    hashable_columns = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition id spreads exact duplicates across buckets. Unlike a random salt, it is stable across retries.
    salt = F.xxhash64(*hashable_columns, F.spark_partition_id())
    return (
        df.join(grid, _is_hot(keys), "left")
        .withColumn(
            f"{own}_part", F.coalesce(F.pmod(salt, F.col(f"{own}_parts")), F.lit(0))
        )
        .withColumn(
            f"{other}_part",
            F.explode(F.sequence(F.lit(0), F.coalesce(f"{other}_parts", F.lit(1)) - 1)),
        )
        .drop(*grid.columns)
    )
