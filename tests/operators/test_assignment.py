import random
from unittest.mock import Mock

from tests.brute_force import greedy_assignment, random_text
from tests.support import assert_rows_equal, create_df
from zvirka.operators import assignment
from zvirka.operators.assignment import assign_one_to_one


def check(spark, left_names, right_names, **options):
    rng = random.Random(11)
    left_rows, right_rows = (
        list(zip(rng.sample(range(-500, 500), len(names)), names, strict=True))
        for names in (left_names, right_names)
    )
    dfs = (
        create_df(spark, "id bigint, name string", rows)
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(
        assign_one_to_one(*dfs, **options), greedy_assignment(left_rows, right_rows)
    )


def test_matches_sequential_greedy_assignment_under_high_contention(spark):
    rng = random.Random(13)
    left_names, right_names = (
        [random_text(rng, "абвг", 0, 5) for _ in range(300)] + [None] for _ in range(2)
    )
    check(spark, left_names, right_names)


def test_groups_exceeding_group_limit_match_greedy_assignment(spark):
    left_names = (
        ["ліцей а"] * 200
        + ["ліцей б", "ліцей бб", "ліцей в"]
        + ["музей"] * 30
        + ["театр"]
    )
    right_names = (
        ["ліцей в"] * 150
        + ["ліцей г", "ліцей гг"] * 2
        + ["музеї", "музе", "узей"]
        + ["театри"]
    )
    check(spark, left_names, right_names, group_limit=10)


def test_interleaved_frequent_names_are_assigned_in_few_passes_with_bounded_task_size(
    spark, monkeypatch
):
    join_spy, range_spy = (
        Mock(wraps=getattr(assignment, func_name))
        for func_name in ("_unrivalled_pairs", "_serve_ranges")
    )
    monkeypatch.setattr(assignment, "_unrivalled_pairs", join_spy)
    monkeypatch.setattr(assignment, "_serve_ranges", range_spy)
    left_rows = [(i, ["ліцей а", "ліцей б"][i % 2]) for i in range(1_000)]
    right_rows = [(i, ["ліцей в", "ліцей г", "ліцей дд"][i % 3]) for i in range(1_000)]
    dfs = (
        create_df(spark, "id bigint, name string", rows)
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(
        assign_one_to_one(*dfs, group_limit=100),
        greedy_assignment(left_rows, right_rows),
    )
    assert join_spy.call_count + range_spy.call_count <= 8
    task_sizes = [
        [n for _, n in call.args[0].groupBy("turn").count().collect()]
        for call in range_spy.call_args_list
    ]
    assert len(task_sizes[0]) > 20 and max(map(max, task_sizes)) <= 100 / 3 + 1


def test_corrects_wrong_speculative_assignments_in_dense_component(spark):
    rng = random.Random(17)
    left_rows, right_rows = (
        [(i, random_text(rng, "абв", 4, 4) + suffix) for i in range(60)]
        for suffix in "гд"
    )
    rows = [
        (*row, is_left)
        for side, is_left in ((left_rows, True), (right_rows, False))
        for row in side
    ]
    candidate_pairs = {
        (a, b, 1)
        for _, a in left_rows
        for _, b in right_rows
        if sum(x != y for x, y in zip(a, b)) <= 2
    }
    unassigned_df = create_df(spark, "id bigint, name string, is_left boolean", rows)
    edges_df = create_df(
        spark, "left_name string, right_name string, distance int", candidate_pairs
    )
    items_df = unassigned_df.unionByName(
        edges_df.selectExpr("*", "left_name AS name"), allowMissingColumns=True
    )
    expected = {}
    for left_id, a in left_rows:
        available_ids = (
            right_id
            for right_id, b in right_rows
            if (a, b, 1) in candidate_pairs and right_id not in expected.values()
        )
        expected[left_id] = next(available_ids, None)
    pairs = assignment._assign_by_ranges(
        items_df.selectExpr("*", "0 AS component"), 1, range_size=150
    )
    assert_rows_equal(
        pairs.select("left_id", "right_id"),
        [pair for pair in expected.items() if pair[1] is not None],
    )
