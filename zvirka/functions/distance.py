"""Edit distance over code points, and a sketch that prunes most candidate pairs before computing it.

Spark has no built-in distance that counts a transposition as one edit, and its higher-order functions are interpreted.
The two character-level steps are therefore vectorized with NumPy over Arrow batches. Sketch comparison uses codegen.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from zvirka.functions.code_points import to_code_points, mix64
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_FIELDS = ("length", "letters_a", "letters_b", "pairs_a", "pairs_b")

_WINDOW = 16
_UNREACHED = -(2**40)


def osa_distance(a: Column, b: Column, max_distance: int) -> Column:
    """Return the optimal string alignment distance, or null if it exceeds ``max_distance`` or either input is null.

    Insertions, deletions, substitutions and adjacent transpositions each cost 1, and no substring is edited twice:
    ``ab`` to ``ba`` is 1, ``ca`` to ``abc`` is 3.
    """

    def bounded_osa(left: pa.Array, right: pa.Array) -> pa.Array:
        return _bounded_osa(left, right, max_distance)

    return F.arrow_udf(bounded_osa, "int")(a, b)


def edit_sketch(text: Column) -> Column:
    """Return a struct of ``SKETCH_FIELDS``: the string length and bit signatures of its characters and bigrams."""
    return F.arrow_udf(
        _sketch, ", ".join(f"{field} bigint" for field in SKETCH_FIELDS)
    )(text)


def sketches_within(left_prefix: str, right_prefix: str, max_distance: int) -> Column:
    """Return a sketch-based prefilter that is false only if two strings are more than ``max_distance`` edits apart.

    Sketch fields are read from columns starting with ``left_prefix`` and ``right_prefix``. One edit flips at most two
    character bits and four bigram bits, and one fewer of each if it changes the length.
    """
    length_diff = f"abs({left_prefix}length - {right_prefix}length)"
    char_hamming, bigram_hamming = (
        " + ".join(
            f"bit_count({left_prefix}{signature}_{half} ^ {right_prefix}{signature}_{half})"
            for half in "ab"
        )
        for signature in ("letters", "pairs")
    )
    return F.expr(
        f"{char_hamming} + {length_diff} <= {2 * max_distance} AND {bigram_hamming} + {length_diff} <= {4 * max_distance} AND {length_diff} <= {max_distance}"
    )


def _sketch(texts: pa.Array) -> pa.Array:
    code_points, starts, lengths = to_code_points(texts)
    row_indices = np.repeat(np.arange(len(texts)), lengths + 1)
    counts = np.bincount(
        64 * row_indices + (code_points[:-1] & 63), minlength=64 * len(texts)
    ).astype(np.uint8)
    # Encode counts as a two-bit Gray code, so adding or removing one character flips exactly one bit.
    char_bits = [np.packbits((counts + offset) & 2).view(np.int64) for offset in (0, 1)]

    char_hashes = mix64(code_points.astype(np.uint64))
    # Summing makes the bigram hash order-independent, so a transposition does not change the transposed bigram's hash.
    bigram_hashes = mix64(char_hashes[:-1] + char_hashes[1:]) >> 57
    halves = (
        (1 << (bigram_hashes >> 1)) * ((bigram_hashes & 1) == half) for half in (0, 1)
    )
    bigram_bits = [
        np.bitwise_xor.reduceat(bits, starts - 1).view(np.int64) for bits in halves
    ]
    return pa.StructArray.from_arrays(
        [lengths, *char_bits, *bigram_bits], SKETCH_FIELDS
    )


def _bounded_osa(left: pa.Array, right: pa.Array, max_distance: int) -> pa.Array:
    """Compute bounded OSA distances with Ukkonen's diagonal algorithm (1985), vectorized over all pairs.

    After each edit, ``furthest`` holds the furthest position reached in the left string, per pair and DP matrix
    diagonal. The distance is the smallest number of edits at which the final diagonal reaches the end of that string.
    """
    xs, x_starts, x_lengths = to_code_points(left, fence=-1, padding=_WINDOW)
    ys, y_starts, y_lengths = to_code_points(right, fence=-2, padding=_WINDOW)
    length_diffs = y_lengths - x_lengths
    diagonals = np.arange(-max_distance - 1, max_distance + 2)
    furthest = np.full((len(left), len(diagonals)), _UNREACHED)
    distance = np.full(len(left), -1, np.int32)
    pending = pc.and_(left.is_valid(), right.is_valid()).to_numpy(zero_copy_only=False)
    for edits in range(max_distance + 1):
        can_finish = (abs(diagonals) <= edits) & (
            abs(length_diffs[:, None] - diagonals) <= max_distance - edits
        )
        pair_idx, diag_idx = np.nonzero(can_finish & pending[:, None])
        diagonal = diagonals[diag_idx]
        pos = np.zeros_like(pair_idx)
        if edits:
            prev_pos = furthest[pair_idx, diag_idx]
            x = x_starts[pair_idx] + prev_pos.clip(0)
            y = y_starts[pair_idx] + (prev_pos + diagonal).clip(0)
            transposed = (xs[x] == ys[y + 1]) & (xs[x + 1] == ys[y])
            pos = np.maximum.reduce(
                [
                    prev_pos + 1 + transposed,
                    furthest[pair_idx, diag_idx - 1],
                    furthest[pair_idx, diag_idx + 1] + 1,
                ]
            )
            pos = np.minimum.reduce(
                [pos, x_lengths[pair_idx], y_lengths[pair_idx] - diagonal]
            )
            in_bounds = (pos >= 0) & (pos + diagonal >= 0)
            pair_idx = pair_idx[in_bounds]
            diag_idx = diag_idx[in_bounds]
            diagonal = diagonal[in_bounds]
            pos = pos[in_bounds]
        pos += _match_length(
            xs, ys, x_starts[pair_idx] + pos, y_starts[pair_idx] + pos + diagonal
        )
        furthest[pair_idx, diag_idx] = pos
        distance[
            pair_idx[
                (diagonal == length_diffs[pair_idx]) & (pos == x_lengths[pair_idx])
            ]
        ] = edits
        pending = pending & (distance < 0)
    return pa.array(distance, mask=distance < 0)


def _match_length(
    xs: np.ndarray, ys: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the common prefix lengths from offsets ``x`` and ``y``. Distinct sentinels terminate every match."""
    x_windows = sliding_window_view(xs, _WINDOW)
    y_windows = sliding_window_view(ys, _WINDOW)
    lengths = np.zeros_like(x)
    active = np.flatnonzero(xs[x] == ys[y])
    while active.size:
        mismatches = (
            x_windows[x[active] + lengths[active]]
            != y_windows[y[active] + lengths[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _WINDOW)
        active = active[~has_mismatch]
    return lengths
