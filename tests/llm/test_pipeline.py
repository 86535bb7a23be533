from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_word,
    generate_text,
)
from tests.support import assert_rows_equal, load, to_tuples
from zvirka.concurrency import run_concurrently
from zvirka.llm import recipe
from zvirka.llm.segmentation import decode
from zvirka.llm.tables import get_tokenizer_path
from zvirka.operators import lookup
from zvirka.scratch import materialize
from zvirka.sources.files import glob_paths

CLEAN_ROWS = [
    (100 * n + i, generate_text(i, 40, lang), lang, f"src{i % 2}")
    for n, lang in enumerate(SYLLABLES)
    for i in range(60)
]


def ids(docs):
    return Counter(doc_id for doc_id, in to_tuples(docs.select("doc_id")))


def test_each_stage_drops_only_expected_rows(spark):
    long_text = generate_text(77, 3_000)
    injected_rows = [
        (500, "Зовсім інша мова, якої модель ніколи не бачила"),
        (501, "1234"),
        (502, CLEAN_ROWS[0][1].upper(), "aa"),
        (503, long_text, "aa"),
        (504, replace_word(long_text, 9), None, "src1"),
    ]
    docs = documents(spark, CLEAN_ROWS + injected_rows)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        output_df = materialize(stage(spark, docs, ""))
        assert output_df.columns == docs.columns
        dropped_ids.append(set(ids(docs) - ids(output_df)))
        docs = output_df
    assert dropped_ids == [{500, 501}, {0}, {504}]


def edge_case_rows_except(*indices):
    return [row for index, row in enumerate(EDGE_CASE_ROWS) if index not in indices]


# The edge-case (doc_id, text) rows retained by each stage. In mix_sources, their leaf cannot fill its budget share
# and is sampled for two epochs, while the extra long document exceeds the remaining budget.
RETAINED_EDGE_CASE_ROWS = {
    "language_id": edge_case_rows_except(0, 1, 2, 3, 5, 11),
    "exact_dedup": edge_case_rows_except(0, 7, 9, 11, 12),
    "near_dedup": edge_case_rows_except(1, 2, 7, 9, 11, 13),
    "mix_sources": 2 * EDGE_CASE_ROWS,
    "sentencepiece": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize("job", RETAINED_EDGE_CASE_ROWS)
def test_stage_handles_edge_case_rows_and_empty_input(spark, job, monkeypatch):
    monkeypatch.setattr(recipe, "MAX_EPOCHS", 2)
    extra_rows = {
        "language_id": CLEAN_ROWS[:60],
        "mix_sources": [(0, "a " * 900_000, None, "src5")],
    }.get(job, [])
    stage = dict(corpus_pipeline.STAGES)[job]
    docs = documents(spark, extra_rows + EDGE_CASE_ROWS)
    results = run_concurrently(
        spark, {n: partial(stage, spark, docs.limit(n), "") for n in (0, 100)}
    )
    assert results[0].isEmpty()
    if job == "sentencepiece":
        decoded = (
            decode(results[100], get_tokenizer_path(recipe.PIECE_MODEL))
            .filter("sample = 0")
            .toArrow()
        )
        assert len(set(to_tuples(decoded.select(["doc_id", "epoch"])))) == len(
            EDGE_CASE_ROWS
        )
        assert_rows_equal(
            decoded.select(["doc_id", "text"]),
            [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
        )
    else:
        assert results[100].columns == docs.columns
        retained_extra_rows = (
            [row[:2] for row in extra_rows] if job == "language_id" else []
        )
        assert_rows_equal(
            results[100].select("doc_id", "text"),
            retained_extra_rows + RETAINED_EDGE_CASE_ROWS[job],
        )


def test_repeated_document_is_encoded_differently_in_each_epoch(spark):
    encoded = corpus_pipeline.encode(
        spark, documents(spark, [CLEAN_ROWS[1], *3 * CLEAN_ROWS[:1]]), ""
    ).toArrow()
    doc_epochs = [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert_rows_equal(
        encoded.select(["doc_id", "epoch", "sample"]),
        [(*key, n) for key in doc_epochs for n in range(2)],
    )
    assert len({tuple(token_ids) for token_ids in encoded["ids"].to_pylist()}) == 8


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, monkeypatch, stage, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a", "yy"),
        (1, "a", "xx"),
        (1, "a", "xx"),
        (1, "b", "xx"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = stage(spark, documents(spark, rows), "").select(
        "doc_id", "text", "lang"
    )
    assert_rows_equal(
        deduplicated_df, [(1, "a", "xx"), (1, "b", "xx"), (None, "c", None)]
    )


def test_full_pipeline_encodes_distinct_documents(spark, medium_data):
    texts = dict(to_tuples(load(medium_data, "documents").select(["doc_id", "text"])))
    result = (
        corpus_pipeline.run(spark, medium_data)
        .select("doc_id", "round_trip")
        .toArrow()
        .to_pydict()
    )
    sampled_ids = set(result["doc_id"])
    assert all(result["round_trip"])
    assert (
        len(texts) / 3
        < len({texts[doc_id] for doc_id in sampled_ids})
        == len(sampled_ids)
    )


def test_stale_scratch_files_are_deleted_between_stages(spark, small_data, monkeypatch):
    scratch_files, stale_files = [], []

    def stage(spark, docs, data_dir):
        stale_files.append([path for path in scratch_files if glob_paths(spark, path)])
        intermediate_df = materialize(docs)
        scratch_files.extend(
            path
            for df in (docs, intermediate_df)
            for path in df.inputFiles()
            if data_dir not in path
        )
        return intermediate_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", 4 * [("copy", stage)])
    assert (
        corpus_pipeline.run(spark, small_data).count()
        == load(small_data, "documents").num_rows
    )
    assert len(scratch_files) >= 7 and stale_files == 4 * [[]]
