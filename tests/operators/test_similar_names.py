import random

from tests.brute_force import random_text, trigram_similarity
from tests.support import assert_rows_equal, create_df
from zvirka.operators.similar_names import find_most_similar


def test_matches_reordered_names_of_any_length_despite_shared_boilerplate(spark):
    rng = random.Random(31)
    words = [random_text(rng, "абвгдежзиклмнопрстуф📌", 9, 12) for _ in range(5_200)]
    matches = {
        f"{word} вища школа кераміки": f"вища школа кераміки {word}"
        for word in words[:200]
    }
    matches[" ".join(words[200:])] = " ".join(reversed(words[200:]))
    left = create_df(
        spark, "name string", [*matches, None, "", "аб", "зовсім інша установа"]
    )
    right = create_df(spark, "partner string", [*matches.values(), None, "", "аб"])
    expected = [
        (name, matched_name, trigram_similarity(name, matched_name))
        for name, matched_name in matches.items()
    ]
    assert_rows_equal(find_most_similar(left, right, min_similarity=0.6), expected)
