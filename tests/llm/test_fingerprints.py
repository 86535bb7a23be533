import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    replace_word,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, to_tuples
from zvirka.llm import fingerprints, jobs
from zvirka.llm.fingerprints import TERM, neighbours, simhash, with_neighbour_counts
from zvirka.llm.hamming import candidate_packs, signed


def fingerprint(text):
    bit_sums = [0] * 64
    for term, occurrences in Counter(regex.findall(TERM, (text or "").lower())).items():
        term_hash, weight = (
            xxh64_intdigest(term.encode(), 42),
            len(term) * occurrences.bit_length(),
        )
        bit_sums = [
            total + (weight if term_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)


def test_simhash_matches_reference_implementation(spark):
    tied_text = "one two"
    repeated_terms_text = " ".join(f"w{n} " * n for n in (1, 2, 3, 4, 7, 8, 9, 64))
    rows = [(i, generate_text(i, 10 * i)) for i in range(20)] + [
        (30, tied_text),
        (31, repeated_terms_text),
        *EDGE_CASE_ROWS,
    ]
    result = simhash(documents(spark, rows))
    assert_rows_equal(
        result.drop("text_hash"),
        [(doc_id, signed(fingerprint(text))) for doc_id, text in rows],
    )
    assert_native_plan(result)


def test_hamming_distance_is_small_for_edited_text_and_large_for_unrelated_text(spark):
    rows = [
        (1, generate_text(1, 300)),
        (2, replace_word(generate_text(1, 300), 5)),
        (3, generate_text(2, 300)),
    ]
    fingerprint_by_id = dict(
        to_tuples(simhash(documents(spark, rows)).drop("text_hash"))
    )
    edited_distance, unrelated_distance = (
        ((fingerprint_by_id[1] ^ fingerprint_by_id[other_id]) % 2**64).bit_count()
        for other_id in (2, 3)
    )
    assert edited_distance <= 5 and unrelated_distance >= 20


@pytest.mark.parametrize(
    ("radius", "blocks", "pack_size"), [(3, 6, 256), (3, 4, 8), (5, 7, 32), (0, 1, 8)]
)
def test_finds_each_neighbour_exactly_once(spark, radius, blocks, pack_size):
    rng = random.Random(blocks)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for c in centres
        for n in (0, 1, radius, radius + 1)
    }
    values |= {rng.getrandbits(10) << 54 for _ in range(100)}
    neighbours_df = neighbours(
        create_df(spark, "fingerprint bigint", [*map(signed, values)] * 2 + [None]),
        radius,
        blocks,
        pack_size,
    )
    expected = [
        (signed(a), signed(b))
        for a in values
        for b in values
        if 0 < (a ^ b).bit_count() <= radius
    ]
    assert_rows_equal(
        neighbours_df.select("fingerprint", F.explode("neighbours")), expected
    )
    assert_native_plan(neighbours_df)


def test_task_count_scales_with_table_entries(spark, monkeypatch):
    entries_per_task = []

    def spy_candidate_packs(distinct_df, tables, *args, **kwargs):
        entries_per_task.extend(
            n * len(tables)
            for _, n in to_tuples(distinct_df.groupBy(F.spark_partition_id()).count())
        )
        return candidate_packs(distinct_df, tables, *args, **kwargs)

    monkeypatch.setattr(fingerprints, "TASK_ENTRIES", 4_000)
    monkeypatch.setattr(fingerprints, "candidate_packs", spy_candidate_packs)
    assert neighbours(
        spark.range(0, 4_000, 1, 1).select(F.xxhash64("id").alias("fingerprint"))
    ).isEmpty()
    assert sum(entries_per_task) == 80_000 and max(entries_per_task) < 5_000


def test_empty_input_returns_no_fingerprints(spark):
    assert with_neighbour_counts(simhash(documents(spark, []))).isEmpty()


def test_job_counts_exact_and_near_duplicate_fingerprints(spark, small_data):
    rows = to_tuples(jobs.document_fingerprints(spark, small_data))
    counts = Counter(int(value, 16) for _, value, _, _ in rows)
    for _, value, n_equal, n_near in rows:
        assert n_equal == counts[int(value, 16)] - 1
        assert n_near == sum(
            0 < (int(value, 16) ^ other).bit_count() <= 3 for other in counts
        )
