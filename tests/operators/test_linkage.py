import pytest

from tests.support import assert_rows_equal, create_df
from zvirka.operators.linkage import cascade_link, fuzzy_join, self_link


def test_fuzzy_join_keeps_duplicates_fuzzy_matches_and_unmatched_rows(spark):
    left = create_df(
        spark, "id int, name string", [(1, "кіт"), (2, "кіт"), (3, None), (4, "собака")]
    )
    right = create_df(spark, "name string", ["кіт", "кт", "кт", None])
    joined = fuzzy_join(left, right, "name", "left", max_distance=1)
    assert set(joined.columns) == {"id", "name_x", "name_y", "distance"}
    matches = [("кіт", 0), ("кт", 1), ("кт", 1)]
    expected = [(left_id, *match) for left_id in (1, 2) for match in matches] + [
        (3, None, None),
        (4, None, None),
    ]
    assert_rows_equal(joined.select("id", "name_y", "distance"), expected)


def test_cascade_uses_fuzzy_matching_only_when_exact_match_fails(spark):
    left = create_df(spark, "a string", ["ліцей 2", "ліцей 3", None, "музей"])
    right = create_df(spark, "b string", ["ліцей 2", "ліцей 22", None, "театр опери"])
    linkage = cascade_link(left, right, "a", "b")
    expected = [
        ("ліцей 2", "ліцей 2", 0),
        ("ліцей 3", "ліцей 2", 1),
        ("ліцей 3", "ліцей 22", 2),
        (None, None, 0),
    ]
    assert_rows_equal(linkage.links().select("a", "b", "distance"), expected)
    assert_rows_equal(linkage.unmatched_left_names(), [("музей", 1)])
    assert_rows_equal(linkage.unmatched_right_names(), [("театр опери", 1)])


def test_rejects_tables_with_conflicting_column_names(spark):
    names_df = create_df(spark, "name string", ["ліцей"])
    with pytest.raises(ValueError, match="both tables have the columns name"):
        cascade_link(names_df, names_df, "name", "name")


def test_duplicate_names_are_aggregated_to_one_pair_until_links_are_expanded(spark):
    left = spark.range(600).selectExpr("id AS left_id", "'ліцей' AS a")
    right = spark.range(500).selectExpr("id AS right_id", "'ліцеї' AS b")
    linkage = cascade_link(left, right, "a", "b")
    assert_rows_equal(linkage.pairs, [("ліцей", "ліцеї", 1, 600, 500)])
    assert_rows_equal(
        linkage.links().selectExpr("count(*)", "count(DISTINCT left_id, right_id)"),
        [(300_000, 300_000)],
    )


def test_self_link_returns_each_name_pair_once(spark):
    linkage = self_link(
        create_df(spark, "name string", ["ліцей", "ліцей", "ліцеї", None, None]), "name"
    )
    assert_rows_equal(
        linkage.pairs, [("ліцей", "ліцей", 0, 2, 2), ("ліцей", "ліцеї", 1, 2, 1)]
    )
