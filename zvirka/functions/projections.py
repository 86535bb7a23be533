"""Blocking keys for fuzzy matching: texts within a given edit distance share at least one key.

A *projection* filters a text to a subset of the alphabet, preserving order. An edit involves at most two letters and
only affects projections that include one of them. It is therefore enough to choose projections such that, for any
``2 * edits`` letters, one excludes them all (Pagh, "CoveringLSH", 2016). Unlike a segment, a projection spans the whole
text, so shared boilerplate alone does not cause a collision, and edits cannot shift its position.

The letters are partitioned into groups. In a ``d``-bit group, each letter and each projection is a non-zero ``d``-bit
vector, and a projection includes a letter if their bitwise AND has odd parity. Fewer than ``d`` letters cannot affect
every projection in the group, and the groups have ``2 * edits + 1`` bits in total.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from zvirka.functions.code_points import to_code_points, mix64
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Code points that are equal modulo this size are included or excluded together.
ALPHABET_SIZE = 2_048
# Larger groups include more letters per projection, but each extra bit doubles the number of projections.
GROUP_BITS = 3


def build_covering_projections(
    letter_counts: Mapping[int, int], edits: int
) -> np.ndarray:
    """Build a boolean matrix with one row per projection, marking which of the ``ALPHABET_SIZE`` letters it includes.

    The result is valid for any ``letter_counts``. With accurate counts, all projections retain a similar share of a text.
    """
    n_bits = 2 * edits + 1
    bits_per_group = [
        min(GROUP_BITS, n_bits - offset) for offset in range(0, n_bits, GROUP_BITS)
    ]
    labels = [
        (group, vector, 2 ** (bits - 1))
        for group, bits in enumerate(bits_per_group)
        for vector in range(1, 2**bits)
    ]
    group, vector, projection_counts = np.array(labels).T
    label_by_letter = np.arange(ALPHABET_SIZE) % len(labels)
    loads = np.zeros(len(labels))
    for letter, count in sorted(
        letter_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        label_by_letter[letter] = np.argmin((loads + count / 2) * projection_counts)
        loads[label_by_letter[letter]] += count
    label_masks = (group[:, None] == group) & (
        np.bitwise_count(vector[:, None] & vector) % 2 == 1
    )
    return label_masks[:, label_by_letter]


def projection_keys(text: Column, projections: np.ndarray) -> Column:
    """Return an array with one hash of ``text`` for each of the ``projections``."""

    def hash_projections(texts: pa.Array) -> pa.Array:
        return _keys(texts, projections)

    return F.arrow_udf(hash_projections, "array<bigint>")(text)


def _keys(texts: pa.Array, projections: np.ndarray) -> pa.Array:
    code_points = to_code_points(texts)[0]
    letters = np.where(
        code_points < 0, ALPHABET_SIZE, code_points % ALPHABET_SIZE
    ).astype(np.intp)
    hashes = mix64(code_points.astype(np.uint64))
    keys = np.zeros((len(texts), len(projections)), np.uint64)
    for index, letter_mask in enumerate(projections if len(texts) else ()):
        positions = np.flatnonzero(np.append(letter_mask, True).take(letters))
        projected = hashes.take(positions)
        separators = np.flatnonzero(code_points.take(positions) < 0)
        # Sum over adjacent pairs so that a key does not depend on the text's offset in the batch.
        keys[:, index] = np.add.reduceat(
            projected[:-1] * (projected[1:] >> 7 | 1), separators[:-1]
        ) + np.uint64(index)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(projections)
    return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))
