"""Find near-duplicate groups using SimHash fingerprints of word shingles and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs by at most one
bit. Both then share a variant of that segment with a single wildcard bit, so an equi-join on the variants finds the
pair (Zhang, Qin, Wang, Sun and Lu, 2013). This uses fewer, longer segments than exact matching and therefore produces
much smaller buckets. A wildcard is encoded as a cleared bit, so the variants for bits that are already 0 all equal the
segment itself, which is indexed once.

With hundreds of millions of fingerprints, random segment collisions become common. Signatures are then extended with
blocks of the remaining bits: at least r of k + r such blocks match exactly. This affects the cost, never the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.llm.expressions import ascii_lower, let, row_key, text_or_empty, words
from zvirka.llm.hamming import PACK_SIZE, candidate_packs, build_block_masks, signed
from zvirka.llm.rows import ROW_KEY
from zvirka.llm.votes import FINGERPRINT_BITS, compute_simhash
from zvirka.operators.components import connected_components
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Signatures are extended by up to MAX_EXTRA_BLOCKS blocks to keep expected collisions per signature within this limit.
MAX_RANDOM_COLLISIONS = 64
MAX_EXTRA_BLOCKS = 2


def shingle_hashes(text: Column, length: int) -> Column:
    """Hash each ASCII-lowercased shingle of ``length`` words with XXH64 (seed 42). Shorter texts form one shingle."""

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - (length - 1), F.lit(1))
        )
        shingles = F.transform(
            starts,
            lambda start: F.xxhash64(F.array_join(F.slice(tokens, start, length), " ")),
        )
        return F.when(F.size(tokens) > 0, shingles)

    return let(words(ascii_lower(text)), hash_shingles)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id
    in the group) and ``kept`` (true for exactly one row per group, which has that id).

    Texts are never truncated. Null texts and texts without words get fingerprint 0, which is matched like any other.
    A bit set in exactly half of the shingles resolves to 0. Null ids sort last. Duplicate rows are preserved, and
    empty input produces an empty result. Other columns are ignored regardless of their names.
    """
    fingerprinted_df = materialize(
        compute_simhash(
            docs.select(
                *row_key(),
                shingle_hashes(text_or_empty(), shingle_words).alias("terms"),
            )
        )
    )
    return group_fingerprints(fingerprinted_df, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, pack_size: int = PACK_SIZE
) -> DataFrame:
    """Group a materialized table of ``doc_id``, ``text_hash`` and ``fingerprint`` as in ``find_near_duplicates``."""
    sort_key = F.expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash)")
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    edges = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, pack_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    duplicates = materialize(
        distinct_df.join(components, "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    first_per_component = duplicates.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_docs = first_per_component.selectExpr(
        "component", "first.doc_id AS keep_id", "first.text_hash AS keep_hash"
    )
    canonical_docs = LookupTable(canonical_docs, "component")
    canonical_by_fingerprint = LookupTable(
        canonical_docs.join(duplicates).select("fingerprint", "keep_id", "keep_hash"),
        "fingerprint",
    )

    row_counts = canonical_by_fingerprint.join(
        df.groupBy(*ROW_KEY, "fingerprint").count()
    )
    return row_counts.selectExpr(
        "*", "explode(sequence(1L, count)) AS copy"
    ).selectExpr(
        *ROW_KEY,
        "fingerprint",
        "coalesce(keep_id, doc_id) AS component_id",
        "copy = 1 AND (keep_hash IS NULL OR keep_id <=> doc_id AND keep_hash = text_hash) AS kept",
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pack_size: int = PACK_SIZE,
    extra_blocks: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. Every candidate is verified, but a clique of near duplicates yields a star
    instead of all pairs. ``extra_blocks`` extends the signatures and is derived from the fingerprint count by default.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    segments = build_block_masks(max_distance // 2 + 1)
    if extra_blocks is None:
        extra_blocks = _choose_extra_blocks(
            fingerprints.count(), FINGERPRINT_BITS / len(segments), max_distance
        )
    masks = sorted(
        {
            mask
            for segment in segments
            for mask in _extend_segment_mask(segment, max_distance, extra_blocks)
        }
    )
    packs = candidate_packs(
        fingerprints,
        masks,
        max_distance,
        partial(_wildcard_variants, segments),
        pack_size,
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return (
        packs.filter("NOT mirrored")
        .select("left", "right")
        .mapInArrow(verify, "a bigint, b bigint")
    )


def _choose_extra_blocks(
    n_fingerprints: int, segment_bits: float, max_distance: int
) -> int:
    for extra_blocks in range(MAX_EXTRA_BLOCKS):
        signature_bits = segment_bits + (
            FINGERPRINT_BITS - segment_bits
        ) * extra_blocks / max(max_distance + extra_blocks, 1)
        if n_fingerprints <= MAX_RANDOM_COLLISIONS * 2**signature_bits:
            return extra_blocks
    return MAX_EXTRA_BLOCKS


def _extend_segment_mask(
    segment: int, max_distance: int, extra_blocks: int
) -> Iterator[int]:
    remaining_bits = [
        signed(1 << bit) for bit in range(FINGERPRINT_BITS) if not segment >> bit & 1
    ]
    n_blocks = max_distance + extra_blocks
    block_masks = [sum(remaining_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return (
        segment + sum(selected_masks)
        for selected_masks in combinations(block_masks, extra_blocks)
    )


def _wildcard_variants(segments: list[int], key: Column, mask: Column) -> Column:
    """Return the key plus one variant per set bit of its segment, with that bit cleared."""
    segment = sum(
        F.when(mask.bitwiseAND(bits) == bits, bits).otherwise(0).cast("bigint")
        for bits in segments
    )
    bit_masks = F.expr(
        f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(FINGERPRINT_BITS))})"
    )
    set_bits = let(
        key.bitwiseAND(segment),
        lambda masked_key: F.filter(
            bit_masks, lambda bit: masked_key.bitwiseAND(bit) != 0
        ),
    )
    return F.array_append(F.transform(set_bits, lambda bit: key.bitwiseXOR(bit)), key)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_packs, right_packs = (
            batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
        )
        edges = [
            _build_star_edges(left, right, max_distance)
            for left, right in zip(left_packs, right_packs)
        ]
        if edges:
            a, b = np.concatenate(edges, axis=1)
            yield pa.record_batch(
                {"a": np.minimum(a, b)[a != b], "b": np.maximum(a, b)[a != b]}
            )


def _build_star_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return matches as a 2 x N edge array. If dense, link each fingerprint to its component's first left one."""
    i, j = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    if len(i) <= len(left) + len(right):
        return np.array([left[i], right[j]])
    left_roots = np.arange(len(left))
    right_roots = np.full(len(right), len(left))
    while (left_roots[i] != right_roots[j]).any():
        np.minimum.at(right_roots, j, left_roots[i])
        np.minimum.at(left_roots, i, right_roots[j])
    is_matched = right_roots < len(left)
    return np.array(
        [
            np.append(left, right[is_matched]),
            left[np.append(left_roots, right_roots[is_matched])],
        ]
    )
