import random
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_df
from zvirka.operators.ordering import exact_quantiles, with_nearest_values, rank_within
from zvirka.operators.profile import QUARTILES


@pytest.fixture
def sliced(spark):
    """Return a session with AQE partition coalescing disabled, so that groups span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_ranks_are_consecutive_across_partitions(sliced):
    group_sizes = {None: 12_000, "a": 2, "b": 15_000, "c": 1}
    expected = [
        (key, 7 * rank - 100, rank)
        for key, size in group_sizes.items()
        for rank in range(size)
    ]
    df = create_df(
        sliced, "key string, id bigint", [row[:2] for row in reversed(expected)]
    )
    assert_rows_equal(rank_within(df, ["key"], ["id"]), expected)


def test_nearest_values_propagate_across_all_null_partitions(sliced):
    non_null_values = (30, 31, 350)
    df = create_df(
        sliced,
        "place int, mark int",
        [
            (position, position if position in non_null_values else None)
            for position in range(400)
        ],
    )
    expected = [
        (
            position,
            max(
                (value for value in non_null_values if value <= position), default=None
            ),
            min(
                (value for value in non_null_values if value >= position), default=None
            ),
        )
        for position in range(400)
    ]
    assert_rows_equal(with_nearest_values(df, ["place"], "mark").drop("mark"), expected)


def test_quantile_interpolation_matches_numpy(sliced):
    rng = random.Random(17)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [5.0],
        "hot": [0.0] * 300 + [rng.gauss(1, 9) for _ in range(602)],
    }
    counts = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    quartiles = exact_quantiles(
        create_df(sliced, "key string, value double, n bigint", counts),
        ["key"],
        QUARTILES,
    )
    assert_rows_equal(
        quartiles,
        [
            (key, *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
            for key, values in groups.items()
        ],
    )
