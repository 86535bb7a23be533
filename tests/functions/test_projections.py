"""Tests for projection blocking keys. All names and typos are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.brute_force import add_typos, random_text
from zvirka.functions.projections import (
    ALPHABET_SIZE,
    _keys,
    build_covering_projections,
)

LETTERS = "абвгдежзиклмнопрстуф 📌"


@pytest.mark.parametrize("edits", [0, 1, 2, 3, 4])
@pytest.mark.parametrize(
    "seen", ["", LETTERS], ids=["unseen letters", "counted letters"]
)
def test_texts_within_edit_distance_share_a_blocking_key(edits, seen):
    rng = random.Random(edits)
    texts = [random_text(rng, LETTERS, 0, 40) for _ in range(5_000)]
    typos = [add_typos(rng, text, LETTERS, edits) for text in texts]
    projections = build_covering_projections(
        Counter(ord(letter) % ALPHABET_SIZE for letter in seen), edits
    )
    text_keys, typo_keys = (
        _keys(pa.array(batch), projections).to_pylist() for batch in (texts, typos)
    )
    assert all(set(a) & set(b) for a, b in zip(text_keys, typo_keys, strict=True))


def test_empty_batch_has_no_keys():
    assert (
        _keys(pa.array([], pa.string()), build_covering_projections({}, 2)).to_pylist()
        == []
    )
