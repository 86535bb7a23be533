import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import add_typos, reference_osa_distance, random_text
from tests.support import create_df, to_tuples
from zvirka.functions.distance import (
    SKETCH_FIELDS,
    edit_sketch,
    osa_distance,
    sketches_within,
)


def compute_distances(spark, pairs, limit):
    distances_df = create_df(spark, "a string, b string", pairs).select(
        "a", "b", osa_distance(F.col("a"), F.col("b"), limit)
    )
    return {(a, b): distance for a, b, distance in to_tuples(distances_df)}


def expected_distances(pairs, limit):
    return {
        pair: distance if (distance := reference_osa_distance(*pair)) <= limit else None
        for pair in pairs
    }


def test_known_distances(spark):
    expected = {
        ("ab", "ba"): 1,
        ("abxxcd", "baxxdc"): 2,
        ("ca", "abc"): 3,
        ("кіт", "кт"): 1,
        ("a📌", "📌a"): 1,
        ("", ""): 0,
        ("", "abc"): 3,
        ("", "abcd"): None,
        ("a", None): None,
        (None, None): None,
    }
    assert compute_distances(spark, expected, 3) == expected


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_matches_reference_on_all_short_strings(spark, limit):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("a б", repeat=length)
    ]
    pairs = list(itertools.product(texts, repeat=2))
    assert compute_distances(spark, pairs, limit) == expected_distances(pairs, limit)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(max_size=6), st.text(max_size=6)), min_size=20, max_size=50
    )
)
def test_matches_reference_on_arbitrary_unicode(spark, pairs):
    assert compute_distances(spark, pairs, 4) == expected_distances(pairs, 4)


def test_counts_edits_at_both_ends_of_long_string(spark):
    body = random_text(random.Random(1), "абвгд", 50_000, 50_000)
    assert list(
        compute_distances(spark, [("xy" + body + "z", "yx" + body)], 2).values()
    ) == [2]


def test_sketch_filter_keeps_near_pairs_and_prunes_most_others(spark):
    rng = random.Random(2)
    alphabet = "абвгдежзиклмнопрстуф 📌"
    texts = [random_text(rng, alphabet, 0, 40) for _ in range(3000)]
    rows = [(text, add_typos(rng, text, alphabet, 2), True) for text in texts]
    rows += [
        (*(text + random_text(rng, alphabet, 9, 9) for _ in "ab"), False)
        for text in texts
    ]
    sketch_columns = [
        edit_sketch(F.col(side))[field].alias(f"{side}_{field}")
        for side in "ab"
        for field in SKETCH_FIELDS
    ]
    sketches_df = create_df(spark, "a string, b string, near boolean", rows).select(
        "near", *sketch_columns
    )
    candidate_counts = dict(
        to_tuples(
            sketches_df.groupBy("near").agg(F.count_if(sketches_within("a_", "b_", 2)))
        )
    )
    assert candidate_counts[True] == len(texts)
    assert candidate_counts[False] < len(texts) / 100
