import random

import pytest

from tests.brute_force import add_typos, find_pairs_within_distance, random_text
from tests.support import assert_rows_equal, create_df, get_physical_plan
from zvirka.operators import near_pairs as blocking
from zvirka.operators.near_pairs import FuzzyIndex, find_fuzzy_pairs

LETTERS = "абвгдежзиклмнопрстуф"


def search(spark, left_names, right_names, max_distance=2, **options):
    return find_fuzzy_pairs(
        create_df(spark, "a string", left_names),
        create_df(spark, "b string", right_names),
        "a",
        "b",
        max_distance,
        **options,
    )


def with_typos(rng, names, alphabet, max_edits):
    return {
        add_typos(rng, name, alphabet, rng.randint(0, max_edits))
        for name in sorted(names)
    }


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 4])
def test_matches_brute_force_for_all_name_lengths(spark, limit):
    rng = random.Random(limit)
    left_names = {"", *(random_text(rng, "aб📌", 0, 26) for _ in range(250))}
    right_names = with_typos(rng, left_names, "aб📌", limit + 1)
    assert_rows_equal(
        search(spark, [*left_names, None], [*right_names, None], limit),
        find_pairs_within_distance(left_names, right_names, limit),
    )


def test_finds_pairs_with_two_transpositions_at_any_position(spark):
    def get_transpositions(text):
        return {
            text[:i] + text[i + 1] + text[i] + text[i + 2 :]
            for i in range(len(text) - 1)
        }

    left_names = {LETTERS[:length] for length in (5, 6, 11, 17, 20)}
    right_names = {
        swapped_twice
        for name in left_names
        for swapped_once in get_transpositions(name)
        for swapped_twice in get_transpositions(swapped_once)
    }
    assert_rows_equal(
        search(spark, left_names, right_names),
        find_pairs_within_distance(left_names, right_names, 2),
    )


@pytest.mark.parametrize(
    "broadcast_blocks", [0, blocking.BROADCAST_BLOCKS], ids=["shuffled", "broadcast"]
)
def test_splits_oversized_blocks_without_losing_pairs(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(blocking, "BROADCAST_BLOCKS", broadcast_blocks)
    rng = random.Random(5)
    left_names = {
        f"ліцей імені {random_text(rng, LETTERS, 7, 9)} міської ради"
        for _ in range(130)
    }
    right_names = with_typos(rng, left_names, LETTERS, 3)
    result = search(spark, left_names, right_names, block_budget=2_000)
    assert "Union" in get_physical_plan(result)
    assert_rows_equal(result, find_pairs_within_distance(left_names, right_names, 2))


def test_numbered_names_in_unsplittable_blocks_match_brute_force(spark):
    left_names, right_names = (
        {f"філія № {number:03}" for number in numbers}
        for numbers in (range(200), range(100, 300))
    )
    assert_rows_equal(
        search(spark, left_names, right_names, block_budget=5_000),
        find_pairs_within_distance(left_names, right_names, 2),
    )


def test_plan_uses_only_equi_joins_and_computes_distance_once(spark):
    plan = get_physical_plan(search(spark, ["одна назва"], ["інша назва"]))
    assert "CartesianProduct" not in plan
    assert "NestedLoop" not in plan
    assert plan.count("ArrowEvalPython") == 3
    assert plan.index("bounded_osa") < plan.index("HashAggregate")


def test_short_names_are_distributed_across_many_blocks(spark):
    rng = random.Random(1)
    left_names, right_names = (
        {random_text(rng, LETTERS, 4, 4) for _ in range(400)} for _ in range(2)
    )
    blocks = blocking._block_by_segment(
        blocking._init_blocks(create_df(spark, "a string", left_names), "a", True), 2
    )
    assert blocks.groupBy("_block").count().agg({"count": "max"}).first()[0] < 30
    assert_rows_equal(
        search(spark, left_names, right_names),
        find_pairs_within_distance(left_names, right_names, 2),
    )


def test_persisted_multilevel_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(8)
    left_names = {
        "",
        "ліс",
        *(
            f"ліцей імені {random_text(rng, LETTERS, 7, 9)} міської ради"
            for _ in range(150)
        ),
    }
    right_names = with_typos(rng, left_names, LETTERS, 3)
    FuzzyIndex(
        create_df(spark, "a string", [*left_names, None]),
        "a",
        str(tmp_path),
        block_names=40,
    )
    index = FuzzyIndex(
        spark.sql("SELECT string(raise_error('indexed again')) AS a"),
        "a",
        str(tmp_path),
    )
    assert index._levels
    assert_rows_equal(
        index.search(create_df(spark, "b string", [*right_names, None]), "b"),
        find_pairs_within_distance(left_names, right_names, 2),
    )


@pytest.fixture
def projected(monkeypatch):
    """Force projection-based blocking, which is normally used only for large tables."""
    monkeypatch.setattr(blocking, "PROJECTED_LETTERS", 0)


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_projection_blocking_matches_brute_force(spark, projected, limit):
    rng = random.Random(limit)
    left_names = {"", *(random_text(rng, "aб📌 вгде", 0, 26) for _ in range(200))}
    right_names = with_typos(rng, left_names, "aб📌 вгде", limit + 1)
    assert_rows_equal(
        search(spark, [*left_names, None], [*right_names, None], limit),
        find_pairs_within_distance(left_names, right_names, limit),
    )


def test_boilerplate_does_not_inflate_shuffle_size(spark, projected, meter):
    # The names and typos are synthetic.
    rng = random.Random(2)
    left_names = {
        f"ліцей імені {random_text(rng, LETTERS, 22, 26)} міської ради та громади"
        for _ in range(2_000)
    }
    expected = [(name, f"{name[:15]}я{name[15:]}ю", 2) for name in sorted(left_names)]
    right_names = [right_name for _, right_name, _ in expected]
    result, metrics = meter.measure(
        lambda: search(
            spark, left_names, right_names, 3, block_budget=200_000
        ).toArrow()
    )
    assert_rows_equal(result, expected)
    assert metrics.shuffled < 25 * (len(left_names) + len(right_names))


def test_splits_oversized_projection_blocks_for_two_letter_alphabet(spark, projected):
    rng = random.Random(4)
    left_names = {random_text(rng, "аб", 18, 22) for _ in range(200)}
    right_names = with_typos(rng, left_names, "аб", 3)
    result = search(spark, left_names, right_names, block_budget=10_000)
    assert "Union" in get_physical_plan(result)
    assert_rows_equal(result, find_pairs_within_distance(left_names, right_names, 2))


@pytest.mark.parametrize("order", [1, -1], ids=["few on the left", "few on the right"])
def test_small_side_avoids_shuffling_all_blocking_keys_of_large_side(
    spark, projected, meter, order
):
    # The names and typos are synthetic.
    rng = random.Random(3)
    large_side = sorted({random_text(rng, LETTERS, 22, 26) for _ in range(3_000)})
    pairs = [(f"{name[:9]}я{name[9:]}ю", name) for name in large_side[:100]]
    sides = [typo for typo, _ in pairs], large_side
    result, metrics = meter.measure(lambda: search(spark, *sides[::order]).toArrow())
    assert_rows_equal(result, [(*pair[::order], 2) for pair in pairs])
    assert metrics.shuffled < 5 * len(large_side)


def test_unbalanced_inputs_with_oversized_blocks_match_brute_force(spark, projected):
    rng = random.Random(9)
    right_names = sorted({random_text(rng, "аб", 18, 22) for _ in range(400)})
    left_names = with_typos(rng, right_names[:80], "аб", 3)
    assert_rows_equal(
        search(spark, left_names, right_names, block_budget=10_000),
        find_pairs_within_distance(left_names, right_names, 2),
    )
