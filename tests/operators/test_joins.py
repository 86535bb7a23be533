import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, get_physical_plan, to_tuples
from zvirka.operators import skew
from zvirka.operators.joins import JOIN_TYPES, equi_join


@pytest.fixture
def sides(spark):
    left = create_df(spark, "key string, value int", [("a", 1), ("b", 2), (None, 3)])
    return left, create_df(
        spark, "other string, value int", [("a", 10), ("a", 11), (None, 12)]
    )


def test_join_is_null_safe_and_suffixes_conflicting_columns(sides):
    joined = equi_join(*sides, {"key": "other"}, "left")
    assert joined.columns == ["key", "value_x", "value_y"]
    assert_rows_equal(
        joined, [("a", 1, 10), ("a", 1, 11), ("b", 2, None), (None, 3, 12)]
    )


def test_null_safe_matching_can_be_disabled(sides):
    assert_rows_equal(
        equi_join(*sides, {"key": "other"}, "semi", null_matches=False), [("a", 1)]
    )


def test_anti_join_keeps_unmatched_rows_when_right_has_null_key(sides):
    assert_rows_equal(equi_join(*sides, {"key": "other"}, "anti"), [("b", 2)])


def test_supports_column_names_with_dots_and_spaces(spark):
    df = create_df(spark, "`ПІБ (фіз. осіб)` string, `n.x` int", [("a", 1)])
    joined = equi_join(df, df, "ПІБ (фіз. осіб)")
    assert joined.first().asDict() == {"ПІБ (фіз. осіб)": "a", "n.x_x": 1, "n.x_y": 1}


def test_rejects_joining_string_key_to_numeric_key(sides):
    with pytest.raises(TypeError, match="convert one of them"):
        equi_join(*sides, {"key": "value"})


def test_skew_join_requires_matching_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew.skew_join(
            create_df(spark, "key int", [1]), create_df(spark, "key bigint", [1]), "key"
        )


@pytest.mark.parametrize(
    ("how", "is_small"),
    [*((how, True) for how in JOIN_TYPES), ("inner", False), ("left", False)],
)
def test_skew_join_matches_equi_join(spark, monkeypatch, how, is_small):
    monkeypatch.setattr(skew, "TILE_ROWS", 16)
    monkeypatch.setattr(skew, "will_be_broadcast", lambda right: is_small)
    rng = random.Random(3)
    # (1, null) and (null, 1) have the same hash, and only one of them occurs on the right side.
    left_keys = (
        [(None, None)] * 40
        + [(1, None)] * 3
        + [(None, 1)] * 3
        + [(2, 2)] * 50
        + [(3, 3), (4, 4)]
    )
    right_keys = [(None, None)] * 30 + [(1, None)] * 60 + [(3, 3), (5, 5)]
    left, right = (
        create_df(
            spark,
            "a int, b int, value int",
            [(*key, rng.randrange(20)) for key in keys],
        )
        for keys in (left_keys, right_keys)
    )
    joined = skew.skew_join(left, right, ["a", "b"], how)
    assert "_left_part" in get_physical_plan(joined)
    assert_rows_equal(joined, to_tuples(equi_join(left, right, ["a", "b"], how)))


def test_skew_join_with_small_table_shuffles_only_hot_keys(spark, meter):
    left = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id % 1000 = 0, NULL, id % 500) AS key", "id AS a"
    )
    right = spark.range(600, numPartitions=1).selectExpr(
        "if(id < 400, id, NULL) AS key", "id AS b"
    )

    def compute_checksum(joined):
        return joined.selectExpr("count(*)", "bit_xor(xxhash64(key, a, b))")

    result, metrics = meter.measure(
        compute_checksum(skew.skew_join(left, right, "key", "left")).collect
    )
    assert result == compute_checksum(equi_join(left, right, "key", "left")).collect()
    assert metrics.shuffled < 2_000


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_lookup_join_splits_hot_key_across_partitions(spark, payload):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key_expr = "if(id % 3 = 0, 0, id % 1000)"
    skewed_df = session.range(900_000, numPartitions=32).selectExpr(
        f"{key_expr} AS key", f"{payload} AS payload"
    )
    joined = skew.lookup_join(skewed_df, session.range(1000).toDF("key"), "key")
    partition_ids = joined.select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        count for _, count in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 150_000
