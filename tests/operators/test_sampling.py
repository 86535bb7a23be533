from collections import Counter

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, to_tuples
from zvirka.operators.linkage import cascade_link
from zvirka.operators.sampling import sample_from_groups, sample_exact, sample_links


def test_sample_has_exact_size_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sample = to_tuples(sample_exact(df, 3_000, seed=1))
    counts = Counter(value for (value,) in sample)
    assert len(sample) == 3_000
    assert 900 < counts.pop(None) < 1_100
    assert set(counts.values()) == {1}
    assert 900 < sum(value < 45_000 for value in counts) < 1_100
    assert_rows_equal(sample_exact(df.repartition(5), 3_000, seed=1), sample)
    assert Counter(to_tuples(sample_exact(df, 3_000, seed=2))) != Counter(sample)


def test_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    rows = [("a", None), ("a", None), (None, "a"), (None, None)]
    assert_rows_equal(
        sample_exact(create_df(spark, "x string, y string", rows), 10, seed=0), rows
    )


def test_group_counts_match_sampling_without_replacement(spark):
    groups = spark.range(6_000).selectExpr(
        "id", "id DIV 2 AS trial", "2 + id % 2 AS n_items", "5 AS population"
    )
    sample = sample_from_groups(groups, ["id"], size=2, seed=0, by=["trial"])
    two_item_histogram = dict(
        to_tuples(sample.filter("n_items = 2").groupBy("n_drawn").count())
    )
    assert abs(two_item_histogram[1] - 0.6 * 3_000) < 100
    assert abs(two_item_histogram[2] - 0.1 * 3_000) < 60


def test_samples_from_billions_of_links_without_materializing_them(spark):
    left = spark.range(100_000).selectExpr(
        "id AS left_id", "if(id < 3, 'музей', 'ліцей') AS a"
    )
    right = spark.range(100_000).selectExpr(
        "id AS right_id", "if(id < 4, 'музеї', 'ліцей') AS b"
    )
    sample = sample_links(
        cascade_link(left, right, "a", "b"), "left_id", "right_id", size=50, seed=0
    )
    summary = sample.groupBy("distance").agg(
        F.count("*"),
        F.count_distinct("left_id", "right_id"),
        F.max("left_id") > 50_000,
        F.max("right_id") > 50_000,
    )
    assert_rows_equal(summary, [(0, 50, 50, True, True), (1, 12, 12, False, False)])
