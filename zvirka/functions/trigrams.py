"""Character trigram similarity, vectorised with NumPy over Arrow batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from zvirka.functions.code_points import to_code_points, mix64
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_MINHASHES = 128


def trigram_similarity(a: Column, b: Column) -> Column:
    """Return the exact Jaccard similarity of the two trigram sets, or 0 if both are empty."""
    return F.arrow_udf(_jaccard, "double")(a, b)


def minhash_signature(text: Column) -> Column:
    """Return ``NUM_MINHASHES`` bytes. Two texts match on each with probability close to their ``trigram_similarity``."""
    return F.arrow_udf(_compute_minhashes, "binary")(text)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each trigram in the batch, and its three 21-bit code points packed into one integer."""
    code_points = to_code_points(texts)[0].astype(np.int64)
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    within_text = (first | second | third) >= 0
    return (
        np.cumsum(first < 0)[within_text] - 1,
        (first << 42 | second << 21 | third)[within_text],
    )


def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_rows, left_trigrams), (right_rows, right_trigrams) = _extract_trigrams(
        left
    ), _extract_trigrams(right)
    trigram_ids = (
        pa.array(np.concatenate([left_trigrams, right_trigrams]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    keys = np.concatenate([left_rows, right_rows]) << 32 | trigram_ids

    def count_distinct_per_row(packed_keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(packed_keys)
        return np.bincount(
            sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] >> 32, minlength=len(left)
        )

    left_sizes, right_sizes = map(
        count_distinct_per_row, np.split(keys, [len(left_rows)])
    )
    union_sizes = count_distinct_per_row(keys)
    return pa.array(
        (left_sizes + right_sizes - union_sizes) / np.maximum(union_sizes, 1)
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    rows, trigrams = _extract_trigrams(texts)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    hashes = mix64(trigrams.astype(np.uint64)).astype(np.uint32)
    signatures = np.zeros((len(texts), NUM_MINHASHES), np.uint8)
    for index, multiplier in enumerate(
        mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        signatures[rows[starts], index] = np.minimum.reduceat(
            hashes * multiplier, starts
        ).astype(np.uint8)
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())
