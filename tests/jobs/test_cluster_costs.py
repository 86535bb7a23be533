"""Tests for the shuffle volume of name clustering. All names are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_pairs_within_distance, random_text
from tests.support import assert_rows_equal, append_input_file, create_df, to_tuples
from zvirka.operators import near_pairs as blocking
from zvirka.plans.payroll import person_name_clusters


def test_singleton_names_skip_self_pairing_and_grouping(
    without_broadcasts, meter, monkeypatch, tmp_path
):
    monkeypatch.setattr(blocking, "PROJECTED_LETTERS", 0)
    rng = random.Random(11)
    original, *singletons = (
        random_text(rng, "абвгдежзиклмнопрстуф", 20, 24) for _ in range(2_000)
    )
    typo = original + "я"
    append_input_file(
        tmp_path, "expenses", [{"name": name} for name in (original, *singletons)]
    )
    data_dir = append_input_file(tmp_path, "donations", 2 * [{"name": typo}])
    clusters, metrics = meter.measure(
        lambda: person_name_clusters(without_broadcasts, data_dir).toArrow()
    )
    singleton_rows = [(name, name, 1, name) for name in singletons]
    assert_rows_equal(
        clusters,
        [(original, original, 2, typo), (typo, original, 2, typo), *singleton_rows],
    )
    assert metrics.shuffled < 17 * len(singletons)


@pytest.mark.parametrize(
    "n_ids", [3, 2**62], ids=["colliding hashes", "distinct hashes"]
)
def test_one_way_search_returns_each_pair_once(spark, monkeypatch, n_ids):
    monkeypatch.setattr(blocking, "_name_id", lambda name: F.xxhash64(name) % n_ids)
    rng = random.Random(12)
    texts = {random_text(rng, "абв", 0, 8) for _ in range(60)}
    names_df = create_df(spark, "a string", texts)
    pairs_df = blocking.find_fuzzy_pairs(
        names_df, names_df.toDF("b"), "a", "b", unequal_among=names_df, one_way=True
    )
    expected = [
        (a, b, distance)
        for a, b, distance in find_pairs_within_distance(texts, texts, 2)
        if a < b
    ]
    assert sorted(
        (min(a, b), max(a, b), distance) for a, b, distance in to_tuples(pairs_df)
    ) == sorted(expected)
