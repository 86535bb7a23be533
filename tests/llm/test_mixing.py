import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, load, to_tuples
from zvirka.llm import jobs, recipe
from zvirka.llm.expressions import text_or_empty, word_count
from zvirka.llm.mixing import MixtureLevel, build_mixture
from zvirka.operators import lookup

SCHEMA = "doc_id bigint, domain string, source string, n_words int"


def create_corpus(spark, leaf_sizes):
    """Create a corpus with the given number of single-token documents for each (domain, source) leaf."""
    paths = [path for path, n in leaf_sizes.items() for _ in range(n)]
    return with_conflicting_columns(
        create_df(spark, SCHEMA, [(i, *path, 1) for i, path in enumerate(paths)])
    )


def run_mixture(df, domains=None, sources=None, **options):
    levels = [
        MixtureLevel("domain", F.col("domain"), domains or {}),
        MixtureLevel("source", F.col("source"), sources or {}),
    ]
    return build_mixture(df, levels, F.col("n_words"), key=F.col("doc_id"), **options)


def budgets(mixture):
    return {
        (domain, source): budget
        for domain, source, _, _, budget in to_tuples(mixture.budgets)
    }


def test_shortfall_is_redistributed_to_siblings_first(spark):
    df = create_corpus(
        spark, {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 500, ("b", "y"): 500}
    )
    mixture = run_mixture(df, sources={("b", "y"): 3}, budget=400)
    assert budgets(mixture) == {
        ("a", "x"): 10,
        ("a", "y"): 190,
        ("b", "x"): 50,
        ("b", "y"): 150,
    }
    assert Counter(
        to_tuples(mixture.documents().select("domain", "source"))
    ) == budgets(mixture)
    assert_native_plan(mixture.documents())


def test_exhausted_domain_shortfall_is_redistributed_by_weight(spark):
    df = create_corpus(
        spark,
        {
            ("a", "x"): 10,
            ("a", "y"): 30,
            ("b", None): 500,
            (None, "x"): 500,
            ("c", "x"): 500,
        },
    )
    mixture = run_mixture(df, {"a": 10, "b": 2, "c": 0}, budget=400)
    assert budgets(mixture) == {
        ("a", "x"): 10,
        ("a", "y"): 30,
        ("b", None): 240,
        (None, "x"): 120,
        ("c", "x"): 0,
    }


def test_small_leaf_is_upsampled_to_max_epochs(spark):
    mixture = run_mixture(
        create_corpus(spark, {("a", "x"): 10, ("a", "y"): 20}),
        budget=10_000,
        max_epochs=2.5,
    )
    expected = [
        ("x", 0, 10),
        ("x", 1, 10),
        ("x", 2, 5),
        ("y", 0, 20),
        ("y", 1, 20),
        ("y", 2, 10),
    ]
    assert_rows_equal(mixture.draws.groupBy("row.source", "epoch").count(), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_each_leaf_samples_longest_seeded_prefix_within_budget(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    df = create_df(
        spark,
        SCHEMA,
        [
            (i, "a", "hot" if i % 10 else f"s{i % 30}", 1 + i * i % 97)
            for i in range(4_000)
        ],
    )
    mixture = run_mixture(
        with_conflicting_columns(df), budget_share=0.6, max_epochs=1.7, seed=5
    )
    sort_key_cols = [
        F.xxhash64(F.lit(5), F.lit(epoch).cast("bigint"), F.xxhash64("doc_id"))
        for epoch in range(2)
    ]
    keyed_rows = to_tuples(
        df.select("source", "doc_id", "n_words", F.array(*sort_key_cols))
    )
    expected = []
    for (_, leaf), budget in budgets(mixture).items():
        candidates = sorted(
            (e, keys[e], i, n)
            for source, i, n, keys in keyed_rows
            if source == leaf
            for e in range(2)
        )
        running_totals = accumulate(n for *_, n in candidates)
        expected += [
            (i, epoch)
            for (epoch, _, i, _), total in zip(candidates, running_totals)
            if total <= budget
        ]
    assert_rows_equal(mixture.draws.select("row.doc_id", "epoch"), expected)


def test_full_budget_samples_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    sampled_df = build_mixture(
        docs, [MixtureLevel("source", F.col("source"))], word_count(F.col("text"))
    ).documents()
    assert sampled_df.columns == docs.columns
    assert_rows_equal(sampled_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_duplicate_rows_are_sampled_or_dropped_together(spark):
    docs = documents(spark, [(i, "two words") for i in range(20)] * 2)
    sampled_df = build_mixture(
        docs,
        [MixtureLevel("source", F.col("source"))],
        word_count(text_or_empty()),
        budget=42,
    ).documents()
    assert sorted(Counter(to_tuples(sampled_df.select("doc_id"))).values()) == [2] * 10


def test_empty_input_returns_empty_mixture(spark):
    assert run_mixture(create_corpus(spark, {})).documents().isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("source", None, {"x": -1})


def test_job_token_count_is_close_to_budget(spark, large_data):
    total_tokens = sum(
        len(text.encode().split())
        for text in load(large_data, "documents")["text"].to_pylist()
    )
    sampled_tokens = (
        jobs.mixed_documents(spark, large_data).agg(F.sum("n_tokens")).first()[0]
    )
    assert 0.95 < sampled_tokens / (recipe.BUDGET_SHARE * total_tokens) <= 1


def reference_leaf_budgets(budget, path, capacities, weights):
    """Allocate the budget of node ``path`` to its leaves by recursive weighted water-filling."""
    subtree = {
        leaf: capacity
        for leaf, capacity in capacities.items()
        if leaf[: len(path)] == path
    }
    if path in subtree:
        return {path: int(round(budget, 3))}
    child_capacities, shares = Counter(), {}
    for leaf, capacity in subtree.items():
        child_capacities[leaf[: len(path) + 1]] += capacity
    while pending := child_capacities.keys() - shares.keys():
        rate = Fraction(budget - sum(shares.values())) / (
            sum(map(weights.get, pending)) or 1
        )
        saturated = {
            child: child_capacities[child]
            for child in pending
            if child_capacities[child] <= rate * weights[child]
        }
        shares |= saturated or {child: rate * weights[child] for child in pending}
    return {
        leaf: n
        for child, share in shares.items()
        for leaf, n in reference_leaf_budgets(share, child, capacities, weights).items()
    }


@pytest.mark.parametrize("job", range(3))
def test_random_tree_budgets_match_reference(spark, in_parallel, job):
    def check(seed):
        rng = random.Random(seed)
        sizes = {
            tuple(rng.choices(["a", "b", None], k=3)): rng.choice([3, 40, 900])
            for _ in range(30)
        }
        weights = {
            leaf[:depth]: rng.choice([0, *range(1, 12)])
            for leaf in sizes
            for depth in (1, 2, 3)
        }
        is_eligible = {
            leaf: all(weights[leaf[:depth]] for depth in (1, 2, 3)) for leaf in sizes
        }
        capacities = {
            leaf: int(1.5 * size) * is_eligible[leaf] for leaf, size in sizes.items()
        }
        df = create_df(
            spark,
            "x string, y string, z string, n int",
            [(*leaf, n) for leaf, n in sizes.items()],
        )
        levels = [
            MixtureLevel(
                name,
                F.col(name),
                {
                    path: weight
                    for path, weight in weights.items()
                    if len(path) == depth
                },
            )
            for depth, name in enumerate("xyz", 1)
        ]
        total_budget = sum(capacities.values()) * (seed + 1) // 4
        mixture = build_mixture(
            df, levels, F.col("n"), budget=total_budget, max_epochs=1.5, key=F.col("n")
        )
        expected = [
            (*leaf, n)
            for leaf, n in reference_leaf_budgets(
                total_budget, (), capacities, weights
            ).items()
        ]
        assert_rows_equal(mixture.budgets.select(*"xyz", "budget"), expected)

    in_parallel(check, job)
