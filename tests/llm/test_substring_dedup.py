import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_word,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, to_tuples
from zvirka.llm import jobs, jobs_sql
from zvirka.llm.shared_windows import find_window_links
from zvirka.llm.substring_dedup import remove_repeated_passages
from zvirka.llm.suffix_automaton import build_automaton, find_matching_spans


def brute_force_dedup(rows, length):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    windows = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for _, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows):
        min_doc_ids |= {
            window: min(doc_id, min_doc_ids.get(window, doc_id))
            for window in doc_windows
            if doc_id is not None
        }
    for (doc_id, words), doc_windows in zip(tokenized, windows):
        starts = [
            i
            for i, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(length)}
        yield doc_id, b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


def assert_equals_brute_force(spark, rows, length, **options):
    result = to_tuples(
        remove_repeated_passages(
            documents(spark, rows, partitions=5), length, **options
        )
    )
    actual = [
        (doc_id, b" ".join(text.encode().split()), n_words, n_removed)
        for doc_id, text, n_words, n_removed, _ in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


@pytest.mark.parametrize(
    "options",
    [{}, {"broadcast_blocks": 0}, {"broadcast_blocks": 3, "fan_out": 4}],
    ids=["defaults", "no broadcast", "hops"],
)
def test_edge_case_rows_match_brute_force(spark, options):
    shared_passage = generate_text(1_000, 60)
    rows = [
        (
            i,
            f"{generate_text(i, 20)}\n{shared_passage}\t{generate_text(i + 100, i % 4)}",
        )
        for i in range(30)
    ]
    rows += [(40 + i, replace_word(generate_text(50, 1_200), 97 * i)) for i in range(5)]
    rows += [
        (60, "a " * 3_000),
        (61, "a " * 12),
        (62, "a " * 13),
        (950, f"new {LONG_TEXT[5_000:40_000]} end"),
        *EDGE_CASE_ROWS,
    ]
    assert_equals_brute_force(spark, rows, 13, **options)


@pytest.mark.parametrize("length", [1, 7])
def test_dense_overlaps_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(80)
    ]
    assert_equals_brute_force(spark, rows, length, broadcast_blocks=10)


def test_detects_duplicate_despite_hash_collision(spark):
    # These two windows were found by searching for a 64-bit hash collision.
    x, y = (
        f"{prefix} a b c d e f g h i"
        for prefix in ("w661 w2203 w1041 w2582", "w2317 w1897 w512 w118")
    )
    docs = documents(spark, [(1, x), (2, y), (3, y)], partitions=1)
    assert_rows_equal(
        find_window_links(docs, 13).select("doc_id", "source_id"), [(2, 1), (3, 1)]
    )
    assert_rows_equal(
        remove_repeated_passages(docs).select("doc_id", "n_removed"),
        [(1, 0), (2, 0), (3, 13)],
    )


@pytest.mark.parametrize("job", [1, 9])
def test_truncated_hash_does_not_change_results(spark, in_parallel, job):
    rng = random.Random(3)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("abcd", k=rng.choice([5, 40, 700]))))
        for _ in range(30)
    ]
    in_parallel(
        lambda bits: assert_equals_brute_force(
            spark, rows, 6, hash_bits=bits, broadcast_blocks=1
        ),
        job,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b  c"), (2, " x\n\ny a\tb c z  a b c")]
    result = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text", "spans.start", "spans.end"
    )
    assert_rows_equal(
        result, [(1, "a b  c", [], []), (2, " x\n\ny z  ", [2, 6], [5, 9])]
    )


def test_passage_in_every_document_does_not_skew_source_ids(spark):
    rows = [(i, generate_text(0, 13)) for i in range(400)]
    links_df = find_window_links(documents(spark, rows, partitions=20), 13)
    assert max(n for _, n in to_tuples(links_df.groupBy("source_id").count())) <= 60


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("ab", max_size=20),
    st.integers(0, 5),
    st.integers(1, 4),
)
def test_automaton_matches_only_earlier_documents(sources, text, doc_id, length):
    automaton = build_automaton(
        (i, " ".join(source).encode()) for i, source in enumerate(sources)
    )
    spans = list(
        find_matching_spans(automaton, " ".join(text).encode(), doc_id, length)
    )
    starts = (
        i
        for i in range(len(text) - length + 1)
        if any(text[i : i + length] in s for s in sources[:doc_id])
    )
    assert [i for start, end in spans for i in range(start, end - length + 1)] == list(
        starts
    )
    assert all(
        end - length + 1 < start for (_, end), (start, _) in zip(spans, spans[1:])
    )


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        jobs.repeated_passage_report(spark, medium_data),
        jobs_sql.REPEATED_PASSAGE_REPORT,
        medium_data,
    )
