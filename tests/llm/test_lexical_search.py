import math
import re
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df, to_tuples
from zvirka.llm.jobs import benchmark_matches
from zvirka.llm.jobs_sql import BENCHMARK_MATCHES
from zvirka.llm.lexical_search import build_index, open_index
from zvirka.llm.posting_blocks import TopKCollector, Shard

LANGS = list(SYLLABLES)
# Languages are assigned round-robin, and every document contains the word "The".
CORPUS = [(n, f"The {generate_text(n, 20 + n % 50, LANGS[n % 3])}") for n in range(450)]
DUPLICATE_DOCS = [(2_000 - n, CORPUS[0][1].upper()) for n in range(200)]
QUERIES = [
    *((n, f"{generate_text(-n, 1 + n, LANGS[n % 3])}, the") for n in range(15)),
    (20, CORPUS[0][1]),
    (21, LONG_TEXT),
    (22, "Éa ſ 😀"),
    (22, generate_text(906, 30)),
    (None, generate_text(909, 20)),
    (23, "unheard of"),
    (24, ""),
    (25, None),
]


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_impacts(rows, k1=8, b=90):
    """Return ``(doc_id, {term: BM25 impact})`` for each document with at least one term."""
    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_terms = sum(term_freqs.total() for _, term_freqs in docs)
    length_norms = [
        100 - b + b * term_freqs.total() * len(docs) // n_terms
        for _, term_freqs in docs
    ]
    return [
        (
            doc_id,
            {
                term: 10**9 * tf // (1_000 * tf + k1 * norm)
                for term, tf in term_freqs.items()
            },
        )
        for (doc_id, term_freqs), norm in zip(docs, length_norms)
    ]


def brute_force_search(rows, queries, k, **scoring):
    docs = compute_impacts(rows, **scoring)
    doc_freqs = Counter(term for _, impacts in docs for term in impacts)
    idf = {
        term: math.floor(1_000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    for query_id, text in queries:
        terms = set(tokenize(text))
        scores = [
            (sum(idf[t] * impacts[t] for t in terms & impacts.keys()), doc_id)
            for doc_id, impacts in docs
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))[
            :k
        ]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        )


def create_queries_df(spark, queries):
    return with_conflicting_columns(
        create_df(spark, "query bigint, text string", queries)
    )


SEARCH_CONFIGS = {
    "default": ({}, {}, 10, {}),
    "small blocks": ({"block_docs": 3}, {}, 3, {}),
    "small shards, in turns": (
        {"block_docs": 2, "shard_bytes": 9_000},
        {"turn_bytes": 1_000},
        25,
        {},
    ),
    "other scoring": (
        {"block_docs": 5, "k1_tenths": 12, "b_percent": 100},
        {},
        1,
        {"k1": 12, "b": 100},
    ),
}


@pytest.mark.parametrize("job", SEARCH_CONFIGS)
def test_ranking_matches_brute_force(spark, tmp_path_factory, in_parallel, job):
    def check(config_name):
        (build_options, search_options, k, scoring), rows = (
            SEARCH_CONFIGS[config_name],
            CORPUS + DUPLICATE_DOCS + EDGE_CASE_ROWS,
        )
        index = build_index(
            documents(spark, rows),
            f"{tmp_path_factory.mktemp('search')}/index",
            **build_options,
        )
        hits_df = index.search(
            create_queries_df(spark, QUERIES), "query", k, **search_options
        )
        assert_rows_equal(
            hits_df, list(brute_force_search(rows, QUERIES, k, **scoring))
        )

    in_parallel(check, job)


def test_separately_indexed_batches_rank_as_one_corpus(spark, tmp_path):
    # The long text in EDGE_CASE_ROWS makes the average document length very different from the other batches.
    batches = {
        "first": CORPUS,
        "second": DUPLICATE_DOCS,
        "empty": [],
        "odd": EDGE_CASE_ROWS,
    }
    for name, rows in batches.items():
        build_index(
            documents(spark, rows, partitions=1), str(tmp_path / name), block_docs=3
        )
    index = open_index(spark, *(str(tmp_path / name) for name in batches))
    expected = brute_force_search(CORPUS + DUPLICATE_DOCS + EDGE_CASE_ROWS, QUERIES, 3)
    assert_rows_equal(
        index.search(create_queries_df(spark, QUERIES), "query", 3), list(expected)
    )

    build_index(documents(spark, []), str(tmp_path / "other"), b_percent=50)
    with pytest.raises(ValueError, match="same k1 and b"):
        open_index(spark, str(tmp_path / "first"), str(tmp_path / "other"))


@pytest.fixture(scope="module")
def stored_shard(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('shard')}/index"
    index = build_index(documents(spark, CORPUS, partitions=1), path, block_docs=8)
    return (
        index.lists.toArrow().sort_by("place").combine_chunks().to_batches()[0],
        index.scoring,
    )


@pytest.fixture(scope="module")
def one_shard(stored_shard):
    return Shard(*stored_shard)


@pytest.mark.parametrize("longer", [0.2, 1, 1.02, 50])
def test_score_upper_bounds_hold_when_average_length_changes(stored_shard, longer):
    rows, scoring = stored_shard
    shard = Shard(rows, scoring._replace(n_terms=round(longer * scoring.n_terms)))
    weights = np.array([1_000])
    for term_ids in np.arange(len(shard.terms))[:, None]:
        for block, upper_bound in zip(
            *shard._bounds(term_ids, weights, 1), strict=True
        ):
            members = shard.members[slice(*shard.block_starts[block : block + 2])]
            assert shard._scores(members, term_ids, weights).max() <= upper_bound


def get_block_doc_ids(shard, term_id):
    starts = shard.block_starts[
        shard.first_blocks[term_id] : shard.first_blocks[term_id + 1] + 1
    ]
    return [
        shard.doc_ids[shard.members[start:end]]
        for start, end in zip(starts, starts[1:])
    ]


def test_blocks_cluster_similar_documents(one_shard):
    blocks = get_block_doc_ids(one_shard, one_shard.terms.to_pylist().index("the"))
    assert len(blocks) > 20 and sorted(np.concatenate(blocks)) == [
        doc_id for doc_id, _ in CORPUS
    ]
    assert sum(max(Counter(block % 3).values()) for block in blocks) > 0.85 * len(
        CORPUS
    )


def test_block_summary_stores_max_impact_per_term_rounded_up(one_shard):
    impacts = dict(compute_impacts(CORPUS))
    terms = [term.encode() for term in one_shard.terms.to_pylist()]
    for term_id, summaries in enumerate(one_shard.summaries):
        for block, summary in zip(
            get_block_doc_ids(one_shard, term_id), summaries, strict=True
        ):
            max_impacts = [
                max(impacts[doc_id].get(term, 0) for doc_id in block)
                for term in terms[: term_id + 1]
            ]
            assert summary.tolist() == [
                math.ceil(impact / 3_922) for impact in max_impacts
            ]


def test_block_summaries_prune_most_documents(one_shard):
    term_ids = np.flatnonzero(
        pc.is_in(one_shard.terms, pc.cast(["the", *SYLLABLES["aa"]], "string"))
    )
    collector = TopKCollector(3)
    one_shard.search(term_ids, np.where(term_ids == 0, 1, 1_000), collector)
    assert len(collector.best) == 3 and collector.n_scored < len(CORPUS) / 3


def test_empty_corpus_or_queries_return_no_hits(spark, tmp_path):
    for name, rows, queries in (
        ("none", [], QUERIES[:2]),
        ("blank", EDGE_CASE_ROWS[:3], QUERIES[:2]),
        ("idle", CORPUS, []),
    ):
        index = build_index(documents(spark, rows), str(tmp_path / name))
        assert index.search(create_queries_df(spark, queries), "query").isEmpty()


def test_job_matches_reference_sql_and_reuses_saved_index(spark, medium_data, tmp_path):
    first_run_df = benchmark_matches(spark, medium_data, str(tmp_path / "first"))
    assert_matches_sql(first_run_df, BENCHMARK_MATCHES, medium_data)
    second_run_df = benchmark_matches(
        spark, medium_data, str(tmp_path / "later"), 2, str(tmp_path / "*/search_index")
    )
    assert_rows_equal(second_run_df, to_tuples(first_run_df.filter("rank <= 2")))
    assert not (tmp_path / "later/search_index").exists()
