from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, load, to_tuples
from zvirka.llm import merkle
from zvirka.llm.jobs import corpus_manifest, unverified_documents
from zvirka.llm.merkle import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    load_manifest,
)

# These sizes cover a single-leaf tree, exactly full partitions, and a final partition with one leaf.
GROUP_SIZES = {"aa": 17, "ab": 1, "": 4, "Z": 2, "é": 9, "😀": 3, "￿": 5}
ROWS = [
    (7 * n % 19 + 100 * i, generate_text(n, 5), lang, "web")
    for i, lang in enumerate(GROUP_SIZES)
    for n in range(GROUP_SIZES[lang])
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, fanout):
    """Return the Merkle root of ``nodes`` and the inclusion proof for each node."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                {
                    "before": "".join(sibling_groups[group_index][:offset]),
                    "after": "".join(sibling_groups[group_index][offset + 1 :]),
                }
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def proofs_of(rows, fanout=2):
    """Return the expected ``(doc_id, leaf, subroot, root, proof)`` for each row of ``FIELDS`` values."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        [(row[0], reference_leaf_digest(row)) for row in rows if row[2] == lang]
        for lang in langs
    ]
    groups = [
        sorted(group, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1]))
        for group in groups
    ]
    trees = [
        build_reference_tree([leaf for _, leaf in group], fanout) for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (*member, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for member, leaf_proof in zip(group, leaf_proofs)
    ]


@pytest.mark.parametrize("job", [(2, 4_096), (2, 2), (3, 4)], ids=str)
def test_proofs_match_unpartitioned_reference_tree(spark, in_parallel, job):
    def check(tree_config):
        docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
        proofs_df = build_manifest(
            docs_df, fanout=tree_config[0], partition_leaves=tree_config[1]
        ).proofs()
        assert_rows_equal(
            proofs_df, proofs_of(to_tuples(docs_df.select(*FIELDS)), tree_config[0])
        )
        assert proofs_df.filter(
            compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
        ).isEmpty()
        assert_native_plan(proofs_df)

    in_parallel(check, job)


def test_proof_lookup_hashes_only_partitions_of_requested_ids(spark, monkeypatch):
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    doc_ids = [0, 0, 407, None, -5]
    manifest = build_manifest(docs_df, partition_leaves=4)
    hashed_leaf_counts = []
    original_subtrees = merkle._subtrees

    def spy_subtrees(leaves_df, *args):
        hashed_leaf_counts.append(leaves_df.count())
        return original_subtrees(leaves_df, *args)

    monkeypatch.setattr(merkle, "_subtrees", spy_subtrees)
    expected = [
        proof
        for proof in proofs_of(to_tuples(docs_df.select(*FIELDS)))
        if proof[0] in doc_ids
    ]
    assert_rows_equal(
        manifest.proofs_of(create_df(spark, "doc_id bigint", doc_ids)), expected
    )
    assert {proof[0] for proof in expected} == {0, 407, None}
    assert sum(hashed_leaf_counts) <= 4 * len(expected) < len(ROWS)


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    leaf = digest("1:5", "-", "2:aa", "1:1", "2:é")
    assert_rows_equal(
        build_manifest(documents(spark, [(5, "é", "aa")])).proofs(),
        [(5, leaf, leaf, leaf, [])],
    )
    empty_manifest = build_manifest(documents(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(documents(spark, [])).isEmpty()
    )


def test_verify_detects_changed_added_and_removed_rows(spark):
    manifest = build_manifest(
        documents(spark, ROWS + EDGE_CASE_ROWS), partition_leaves=8
    )
    (changed_id, *_), (moved_id, text, *_), (removed_id, *_), *unchanged_rows = ROWS
    modified_df = documents(
        spark,
        [
            (changed_id, "", "aa", "web"),
            (moved_id, text, "ab", "web"),
            (77, "new"),
            *unchanged_rows,
            *EDGE_CASE_ROWS,
        ],
    )
    result = manifest.verify(modified_df).selectExpr(
        "doc_id", "leaf IS NOT NULL", "found IS NOT NULL", "verified"
    )
    expected_failures = [
        (changed_id, True, True),
        (moved_id, True, True),
        (removed_id, True, False),
        (77, False, True),
    ]
    assert_rows_equal(
        result,
        [(*row, False) for row in expected_failures]
        + [(row[0], True, True, True) for row in unchanged_rows + EDGE_CASE_ROWS],
    )


def test_saved_manifest_verifies_corpus_only_against_trusted_root(
    spark, small_data, tmp_path
):
    docs_table = load(small_data, "documents")
    manifest_dir = str(tmp_path / "manifest")
    expected = proofs_of(to_tuples(docs_table.select(FIELDS)))
    roots_df = corpus_manifest(spark, small_data, str(tmp_path)).select(
        "subroot", "root"
    )
    assert_rows_equal(roots_df, {row[2:4] for row in expected})
    root = load_manifest(spark, manifest_dir).root()

    pq.write_table(docs_table.slice(1), tmp_path / "documents.parquet")
    assert_rows_equal(
        unverified_documents(spark, str(tmp_path), manifest_dir, root),
        [(docs_table[0][0].as_py(), "removed")],
    )
    assert (
        unverified_documents(
            spark, small_data, manifest_dir, digest("another corpus")
        ).count()
        == docs_table.num_rows
    )


def test_rejects_fanout_below_two(spark):
    with pytest.raises(ValueError, match="fanout"):
        build_manifest(documents(spark, []), fanout=1)
