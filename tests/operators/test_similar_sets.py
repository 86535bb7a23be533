import random

import pytest

from tests.support import assert_rows_equal, create_df
from zvirka.operators.similar_sets import find_overlapping_pairs


@pytest.mark.parametrize("min_share", [0.5, 1.0])
def test_matches_brute_force_when_all_words_are_frequent(spark, min_share):
    rng = random.Random(3)
    weighted_words = [(rng.randint(1, 9), f"w{number}") for number in range(9)]
    left_rows, right_rows = (
        [(i, rng.sample(weighted_words, rng.randint(0, 5))) for i in range(250)]
        for _ in range(2)
    )

    def sum_weights(entries):
        return sum(weight for weight, _ in entries)

    expected = [
        (i, j)
        for i, a in left_rows
        for j, b in right_rows
        if sum_weights(set(a) & set(b))
        >= min_share * max(sum_weights(a), sum_weights(b), 1)
    ]
    dfs = (
        create_df(
            spark, "id int, words array<struct<weight: bigint, word: string>>", rows
        )
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(find_overlapping_pairs(*dfs, min_share), expected)
