"""SimHash fingerprints of weighted terms, searched with permuted block tables (Manku, Jain and Das Sarma, 2007).

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.llm.expressions import let, row_key, text_or_empty
from zvirka.llm.hamming import PACK_SIZE, candidate_packs, distance, build_block_masks
from zvirka.llm.rows import get_shuffle_partitions
from zvirka.llm.votes import FINGERPRINT_BITS, compute_simhash
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize

# Matches a run of letters, combining marks and digits.
TERM = r"[\p{L}\p{M}\p{N}]+"
RADIUS = 3
BLOCKS = 6
# Approximate maximum number of table entries generated per task.
TASK_ENTRIES = 2**22


def extract_weighted_terms(text: Column) -> Column:
    """Extract the distinct lowercased terms of ``text`` as structs of ``hash`` and ``weight``.

    A term's weight is its length times ``1 + floor(log2(occurrences))``. Length is a proxy for rarity, and log scaling
    prevents stop words from making all long texts similar. No corpus statistics are used, so fingerprints from
    different runs are comparable.
    """

    def compute_weights(terms: Column, starts: Column) -> Column:
        def build_weighted_term(start: Column, run_index: Column) -> Column:
            occurrences = (
                F.coalesce(F.get(starts, run_index + 1), F.size(terms)) - start
            )
            weight = F.length(terms[start]) * (1 + F.floor(F.log2(occurrences + 0.5)))
            return F.struct(
                F.xxhash64(terms[start]).alias("hash"), weight.alias("weight")
            )

        return F.transform(starts, build_weighted_term)

    def find_run_starts(terms: Column) -> Column:
        return F.array_compact(
            F.transform(
                terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i)
            )
        )

    sorted_terms = F.sort_array(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0))
    return let(
        sorted_terms,
        lambda terms: let(
            find_run_starts(terms), lambda starts: compute_weights(terms, starts)
        ),
    )


def simhash(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each row's SimHash ``fingerprint`` with ``doc_id``, ``text_hash`` and the narrow columns in ``carry``.

    Texts are processed in full at any length. Null texts and texts without terms get fingerprint 0, and tied bits are
    set to 0. Null and duplicate ids pass through, and empty input gives an empty result. Other columns are ignored,
    regardless of their names.
    """
    return compute_simhash(
        docs.select(
            *row_key(),
            *map(column, carry),
            extract_weighted_terms(text_or_empty()).alias("terms"),
        )
    )


def neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    pack_size: int = PACK_SIZE,
) -> DataFrame:
    """For each distinct ``fingerprint``, find all others within Hamming distance ``radius``.

    The ``neighbours`` arrays are bounded in size, so a fingerprint may span several rows. Each neighbour appears once.
    The bits are split into ``blocks``, and neighbours match on at least ``blocks - radius`` of them. There is one table
    per combination of that many leading blocks. Spark groups by hash, so masking those blocks is equivalent to permuting
    them to the front. More blocks give more tables with smaller buckets. Null fingerprints and other columns are ignored.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"the blocks must outnumber the radius, and be at most {FINGERPRINT_BITS}"
        )
    masks = [
        sum(leading_blocks)
        for leading_blocks in combinations(build_block_masks(blocks), blocks - radius)
    ]
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    # Spark would size these tasks by their small input rather than by the number of entries they generate.
    n_tasks = max(
        get_shuffle_partitions(distinct.sparkSession),
        distinct.count() * len(masks) // TASK_ENTRIES + 1,
    )
    packs = candidate_packs(
        distinct.repartition(n_tasks, "fingerprint"), masks, radius, pack_size=pack_size
    )
    probe = F.col("fingerprint")

    def is_first_match(candidate: Column) -> Column:
        first_mask = F.coalesce(
            *(
                F.when(probe.bitwiseXOR(candidate).bitwiseAND(mask) == 0, mask)
                for mask in masks
            )
        )
        return distance(probe, candidate).between(1, radius) & (
            first_mask == F.col("mask")
        )

    probes = packs.select("mask", "right", F.explode("left").alias("fingerprint"))
    non_empty_matches = F.filter(
        F.array(F.filter("right", is_first_match)), lambda matches: F.size(matches) > 0
    )
    return probes.select(
        "fingerprint", F.explode(non_empty_matches).alias("neighbours")
    )


def with_neighbour_counts(
    fingerprinted: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Add counts of other rows with the same ``fingerprint`` (``n_equal``) and distinct ``neighbours`` (``n_near``)."""
    rows = materialize(fingerprinted.drop("n_equal", "n_near"))
    near_counts = neighbours(rows, radius, blocks).selectExpr(
        "fingerprint", "0 AS n_rows", "size(neighbours) AS n_near"
    )
    counts = (
        near_counts.union(rows.selectExpr("fingerprint", "1", "0"))
        .groupBy("fingerprint")
        .agg((F.sum("n_rows") - 1).alias("n_equal"), F.sum("n_near").alias("n_near"))
    )
    return (
        LookupTable(counts.filter("n_equal + n_near > 0"), "fingerprint")
        .join(rows)
        .fillna(0, ["n_equal", "n_near"])
    )
