import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_word, generate_text
from tests.support import assert_rows_equal, create_df, load, to_tuples
from zvirka.llm import jobs
from zvirka.llm.hamming import signed
from zvirka.llm.near_dedup import (
    group_fingerprints,
    find_near_duplicates,
    find_spanning_edges,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def reference_group_ids(rows, max_distance=4):
    """Return the minimum ID in the connected component of each (ID, unsigned fingerprint) row."""
    unvisited, component_ids = {value for _, value in rows}, {}
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbors = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        ids = [
            doc_id
            for doc_id, value in rows
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [component_ids[value] for _, value in rows]


def test_edge_case_rows_match_brute_force(spark):
    rows = [(i, replace_word(generate_text(i % 5, 400), 7 * i)) for i in range(40)] + [
        (50, "a b c d e"),
        (51, "A"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = reference_group_ids(fingerprints)
    result = find_near_duplicates(documents(spark, rows)).toArrow()
    expected = [
        (doc_id, signed(value), component)
        for (doc_id, value), component in zip(fingerprints, components)
    ]
    assert_rows_equal(
        result.select(["doc_id", "fingerprint", "component_id"]), expected
    )
    one_row_per_group = set(
        reference_group_ids(
            [(row, value) for row, (_, value) in enumerate(fingerprints)]
        )
    )
    assert_rows_equal(
        result.filter(result["kept"]).select(["doc_id"]),
        [(components[row],) for row in one_row_per_group],
    )


@pytest.mark.parametrize(
    ("max_distance", "pack_size"), [(4, 256), (4, 4), (3, 16), (7, 16), (0, 16)]
)
def test_groups_match_brute_force_for_random_bit_flips(spark, max_distance, pack_size):
    rng, values = random.Random(max_distance), []
    for _ in range(150):
        base = rng.getrandbits(64)
        flips = (rng.sample(range(64), max_distance + extra) for extra in (0, 1))
        values += [base, *(base ^ sum(1 << bit for bit in bits) for bits in flips)]
    values += [rng.getrandbits(18) << 46 for _ in range(200)]
    rows = list(enumerate(values))
    df = create_df(
        spark,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
        [(i, i, signed(v)) for i, v in rows],
    )
    result = group_fingerprints(df, max_distance, pack_size)
    assert_rows_equal(
        result.select("doc_id", "component_id"),
        list(enumerate(reference_group_ids(rows, max_distance))),
    )


@pytest.mark.parametrize("extra_blocks", [1, 2])
def test_longer_signatures_preserve_all_edges(spark, extra_blocks):
    rng = random.Random(extra_blocks)
    values = [rng.getrandbits(64) for _ in range(1_500)]
    pairs = {
        tuple(
            sorted(
                map(signed, (v, v ^ sum(1 << bit for bit in rng.sample(range(64), 4))))
            )
        )
        for v in values
    }
    df = create_df(
        spark, "fingerprint bigint", [value for pair in pairs for value in pair]
    )
    assert set(to_tuples(find_spanning_edges(df, extra_blocks=extra_blocks))) == pairs


def test_clique_does_not_emit_all_pairs(spark):
    clique = [1 << a | 1 << b for a in range(20) for b in range(a)]
    assert find_spanning_edges(
        create_df(spark, "fingerprint bigint", clique)
    ).count() < 5 * len(clique)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text in to_tuples(load(small_data, "documents").select([0, 1]))
    ]
    expected = [
        (i, f"{value:016x}", min_id, i == min_id)
        for (i, value), min_id in zip(fingerprints, reference_group_ids(fingerprints))
    ]
    assert_rows_equal(jobs.near_duplicate_groups(spark, small_data), expected)
