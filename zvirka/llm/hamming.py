"""Generate candidates for Hamming search over 64-bit fingerprints, without enumerating the pairs in each bucket."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.llm.votes import FINGERPRINT_BITS
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize

# Each bucket's fingerprints are collected into arrays (packs) of about this size.
PACK_SIZE = 256


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / FINGERPRINT_BITS


def signed(bits: int) -> int:
    """Reinterpret a 64-bit pattern as a signed ``bigint``."""
    return (bits + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS - 2 ** (
        FINGERPRINT_BITS - 1
    )


def build_block_masks(n_blocks: int) -> list[int]:
    """Build bit masks that split a fingerprint into ``n_blocks`` contiguous blocks of nearly equal size."""
    boundaries = (FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1))
    return [signed(2**high - 2**low) for low, high in pairwise(boundaries)]


def candidate_packs(
    fingerprints: DataFrame,
    masks: Sequence[int],
    radius: int,
    key_variants: Callable[[Column, Column], Column] | None = None,
    pack_size: int = PACK_SIZE,
) -> DataFrame:
    """Return candidate matches among distinct ``fingerprints`` for each ``mask``, as ``left`` and ``right`` arrays.

    Each mask defines a table bucketed by the masked bits. A bucket is joined with itself, or with the buckets given by
    ``key_variants(key, mask)``. Oversized buckets are split into packs that are joined independently, which bounds
    row size and spreads hot buckets across the cluster. Two packs from the same bucket are paired in both orders, with
    the second marked ``mirrored``. Pairs are pruned if the bits constant within each pack already differ in more than
    ``radius`` positions.
    """
    bucket_cols = ["mask", "key"]
    exploded_masks = F.explode(
        F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
    ).alias("mask")
    entries = fingerprints.select("fingerprint", exploded_masks).withColumn(
        "key", F.expr("fingerprint & mask")
    )
    pack_counts = entries.groupBy(bucket_cols).agg(
        F.ceil(F.count("*") / pack_size).alias("n_packs")
    )
    hot_buckets = LookupTable(pack_counts.filter("n_packs > 1"), bucket_cols)

    salted = hot_buckets.join(entries).withColumn(
        "pack", F.expr("pmod(xxhash64(fingerprint), coalesce(n_packs, 1))")
    )
    packs = salted.groupBy(*bucket_cols, "n_packs", "pack").agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
    )
    if key_variants is None:
        packs = packs.filter("size(members) > 1 OR n_packs > 1")
    packs = materialize(packs.drop("n_packs"))

    probe_keys = F.explode(
        key_variants(F.col("key"), F.col("mask")) if key_variants else F.array("key")
    )
    probes = packs.select(
        "mask", F.struct(*packs.columns[1:]).alias("probe"), probe_keys
    )
    probes = hot_buckets.join(probes.withColumnRenamed("col", "key")).selectExpr(
        *bucket_cols, "probe", "explode(sequence(0L, coalesce(n_packs, 1) - 1)) AS pack"
    )
    distance_lower_bound = "bit_count(probe.in_all & ~in_any | in_all & ~probe.in_any)"
    all_identical = "(probe.in_all & in_all) = (probe.in_any | in_any)"
    return (
        probes.join(packs.hint("merge"), [*bucket_cols, "pack"])
        .filter(f"{distance_lower_bound} <= {radius} AND NOT {all_identical}")
        .withColumn("mirrored", F.expr("probe.key = key AND probe.pack > pack"))
        .selectExpr("mask", "probe.members AS left", "members AS right", "mirrored")
    )
