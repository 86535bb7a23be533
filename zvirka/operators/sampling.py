"""Exact-size uniform sampling without replacement.

All randomness comes from hashing the seed with the data, so the sample is deterministic regardless of row order,
partitioning or recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zvirka.functions.logic import column, quoted
from zvirka.operators.joins import equi_join
from zvirka.operators.linkage import Linkage
from zvirka.operators.ordering import rank_within
from zvirka.scratch import materialize, materialize_all

# By the Chernoff bound, the cutoff key falls outside the waitlist range with probability below exp(-SAFETY_MARGIN).
SAFETY_MARGIN = 100
# Up to this sample size, hashes of the sampled rows are broadcast to filter out the other rows before any shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def sample_exact(
    df: DataFrame, size: int, seed: int, identity: Sequence[str] | None = None
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. Duplicate rows are separate candidates.

    ``identity`` lists key columns on which only exact duplicates match. If given, only those columns are shuffled.
    """
    identity = list(identity or df.columns)
    population = F.lit(df.count()).alias("population")
    row_counts = df.groupBy(*map(quoted, identity)).agg(
        F.count("*").alias("n_items"), population
    )
    sampled = materialize(
        sample_from_groups(row_counts, identity, size, seed).drop(
            "n_items", "population"
        )
    )
    if size <= MAX_BROADCAST_ROWS:
        fingerprint = F.xxhash64(*map(column, identity))
        df = df.join(
            F.broadcast(sampled.select(fingerprint.alias("_drawn"))),
            fingerprint == F.col("_drawn"),
            "semi",
        )
    rows = equi_join(df.distinct(), sampled, identity)
    return rows.withColumn("n_drawn", F.expr("explode(sequence(1, n_drawn))")).drop(
        "n_drawn"
    )


def sample_links(
    linkage: Linkage, left_id: str, right_id: str, size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows of ``linkage.links()`` per distance, or all rows if there are fewer.

    Links are sampled by index without enumerating them, since two frequent names yield the cross product of their rows.
    """
    name_cols = [linkage.left_name, linkage.right_name]
    pairs = linkage.pairs.withColumn("n_items", F.expr("n_left * n_right"))
    populations = pairs.groupBy("distance").agg(F.sum("n_items").alias("population"))
    pairs = pairs.join(F.broadcast(populations), "distance")
    sampled_pairs = sample_from_groups(pairs, name_cols, size, seed, by=["distance"])
    sampled_links = materialize(
        sampled_pairs.withColumn(
            "_item", F.explode(_sample_distinct_indices(name_cols, seed))
        ).selectExpr(
            *map(quoted, name_cols),
            "distance",
            "_item DIV n_right AS _left_rank",
            "_item % n_right AS _right_rank",
        )
    )
    left_rows, right_rows = materialize_all(
        linkage.join_left(sampled_links, "semi"),
        linkage.join_right(sampled_links, "semi"),
    )
    left_rows = rank_within(left_rows, [linkage.left_name], [left_id], "_left_rank")
    right_rows = rank_within(
        right_rows, [linkage.right_name], [right_id], "_right_rank"
    )
    links_with_left = equi_join(
        left_rows, sampled_links, [linkage.left_name, "_left_rank"]
    )
    return equi_join(
        links_with_left, right_rows, [linkage.right_name, "_right_rank"]
    ).drop("_left_rank", "_right_rank")


def sample_from_groups(
    groups: DataFrame,
    identity: Sequence[str],
    size: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample ``size`` items per stratum ``by``, and return the sampled groups with their item counts in ``n_drawn``.

    Each group has ``n_items`` out of its stratum's ``population``. Every item gets an exponentially distributed random
    key (``_ticket``), and the smallest keys are selected. A group's smallest keys can be generated in order without
    the rest (Rényi, 1953), so even a very large group needs at most ``size`` of them. Keys far below or above the
    expected cutoff are accepted or rejected immediately, and only the small waitlist in between is sorted (Meng, 2013).
    """
    if size < 0:
        raise ValueError("size must not be negative")
    margin = SAFETY_MARGIN + math.sqrt(SAFETY_MARGIN**2 + 2 * SAFETY_MARGIN * size)
    accept_threshold, reject_threshold = (
        F.expr(f"coalesce(-log1p(-try_divide({expected}D, population)), double('inf'))")
        for expected in (max(size - margin, 0), size + margin)
    )

    def exponential_spacing(index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(_seeded_hash(identity, seed, index), 11) + 1
        ) / 2.0**53
        return -F.ln(uniform) / (F.col("n_items") - index)

    random_key = F.col("_ticket")
    group_window = Window.partitionBy(*map(quoted, identity)).orderBy("_place")
    candidates = materialize(
        groups.filter(exponential_spacing(F.lit(0)) < reject_threshold)
        .withColumn(
            "_place",
            F.expr(f"explode(sequence(0, int(least(n_items, {max(size, 1)})) - 1))"),
        )
        .withColumn(
            "_ticket", F.sum(exponential_spacing(F.col("_place"))).over(group_window)
        )
        .filter(random_key < reject_threshold)
    )
    strata = ["population", *map(quoted, by)]
    accepted = candidates.filter(random_key < accept_threshold)
    accepted_counts = accepted.groupBy(strata).agg(F.count("*").alias("_ahead"))
    stratum_window = Window.partitionBy(strata).orderBy(
        random_key.asc_nulls_first(), *map(quoted, identity), "_place"
    )
    accepted_from_waitlist = (
        candidates.filter(random_key >= accept_threshold)
        .unionByName(accepted_counts, allowMissingColumns=True)
        .withColumn("_rank", F.sum(F.coalesce("_ahead", F.lit(1))).over(stratum_window))
        .filter(f"_ahead IS NULL AND _rank <= {size}")
    )
    sampled = accepted.union(accepted_from_waitlist.drop("_ahead", "_rank"))
    return sampled.groupBy(*map(quoted, groups.columns)).agg(
        F.count("*").alias("n_drawn")
    )


def _seeded_hash(identity: Sequence[str], seed: int, turn: Column) -> Column:
    """Return a 64-bit hash that depends only on the seed, the group key and the draw index ``turn``."""
    key_cols = [column(name) for name in identity]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(
        F.lit(seed), turn, *key_cols, *(key_col.isNull() for key_col in key_cols)
    )


def _sample_distinct_indices(identity: Sequence[str], seed: int) -> Column:
    """Sample ``n_drawn`` distinct indices in ``[0, n_items)`` using Floyd's algorithm."""

    def append_index(acc: Column, max_index: Column) -> Column:
        index = F.pmod(_seeded_hash(identity, seed, -1 - max_index), max_index + 1)
        return F.array_append(
            acc, F.when(F.array_contains(acc, index), max_index).otherwise(index)
        )

    return F.aggregate(
        F.expr("sequence(n_items - n_drawn, n_items - 1)"),
        F.array().cast("array<bigint>"),
        append_index,
    )
