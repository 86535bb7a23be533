"""Tests for the word weights used in name matching. All names are synthetic."""

import math
from collections import Counter

from tests.support import create_df, to_tuples
from zvirka.models import match_weights


def test_frequent_words_are_weighted_without_being_shuffled(
    without_broadcasts, meter, monkeypatch
):
    monkeypatch.setattr(match_weights, "BROADCAST_WORDS", 35)
    boilerplate = " ".join("б" * length for length in range(1, 31))
    names = [
        f"{boilerplate} {'в' * (n % 20 + 1)} {'г' * (n // 20 + 1)}" for n in range(500)
    ]
    schema = "name string, spelling string, n_left bigint, n_right bigint"
    name_counts_df = create_df(
        without_broadcasts, schema, [(name, name, 1, 1) for name in [*names, ""]]
    )
    weighted_names, metrics = meter.measure(
        lambda: match_weights._parts(name_counts_df).select("name", "weighed").toArrow()
    )
    word_counts = Counter(word for name in names for word in name.split())
    weights = {
        word: math.ceil(1000 * math.log2(502 / count) ** 2)
        for word, count in word_counts.items()
    }
    actual = {
        name: sorted((entry["word"], entry["weight"]) for entry in weighted_words)
        for name, weighted_words in to_tuples(weighted_names)
    }
    assert actual == {
        name: sorted((word, weights[word]) for word in name.split())
        for name in [*names, ""]
    }
    assert metrics.shuffled < 10 * len(names)
