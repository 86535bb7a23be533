from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal
from zvirka.llm import exact_dedup, jobs, jobs_sql
from zvirka.llm.exact_dedup import ContentHashTable, find_exact_duplicates

ROWS = [(i, generate_text(i % 40, 8) if i % 3 else "The same É") for i in range(150)]
ROWS += [
    (200, "THE SAME É"),
    (201, "the same é"),
    (202, "the same É "),
    *EDGE_CASE_ROWS,
]


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(content).hexdigest()


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"table_bytes": 1_000},
        {"fan_in": 2},
        {"hasher": lambda content: len(content) % 2, "fan_in": 2},
    ],
    ids=["defaults", "overflowing tables", "salted copies", "colliding hashes"],
)
def test_duplicate_groups_match_brute_force(spark, options):
    result = find_exact_duplicates(
        documents(spark, ROWS, partitions=6), bytes.lower, **options
    )
    assert_rows_equal(result.drop("text_hash"), list(brute_force_duplicates(ROWS)))


def test_spills_only_candidate_duplicates(spark, monkeypatch):
    original_spill = exact_dedup._spill
    spilled_contents = set()

    def spy_spill(records_df):
        spilled_df = original_spill(records_df)
        spilled_contents.update(
            spilled_df.select("content").dropna().toArrow()["content"].to_pylist()
        )
        return spilled_df

    monkeypatch.setattr(exact_dedup, "_spill", spy_spill)
    rows = [
        *((i, generate_text(i, 20)) for i in range(100)),
        (100, "Twice"),
        (101, "twice"),
        (None, "once"),
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), bytes.lower).drop("text_hash"),
        list(brute_force_duplicates(rows)),
    )
    assert spilled_contents == {b"twice"}


def test_deduplication_is_case_sensitive_by_default(spark):
    result = find_exact_duplicates(documents(spark, [(1, "a"), (2, "A"), (3, "a")]))
    assert_rows_equal(result.select("doc_id", "keep_id"), [(1, 3), (2, 2), (3, 3)])


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_hash_table_handles_collisions_when_resizing():
    table = ContentHashTable()
    for number in [*range(500), *range(500)]:
        table.add(number % 3, b"%d" % number, [number])
    assert [items for _, _, items in table.entries] == [
        [number, number] for number in range(500)
    ]
    assert table.add(1, b"1", [], admit_new=False)
    assert not table.add(1, b"new", [], admit_new=False)


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, medium_data),
        jobs_sql.EXACT_DUPLICATE_GROUPS,
        medium_data,
    )
