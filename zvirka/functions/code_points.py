"""Encode a batch of strings as a single NumPy array for vectorized character-level functions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def to_code_points(
    texts: pa.Array, fence: int = -1, padding: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points and each string's start offset and length. Nulls are treated as empty.

    ``fence`` is a negative sentinel placed before and after each string, and ``padding`` more times at the end.
    """
    texts = texts.fill_null("")
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    joined = " " + " ".join(texts.to_numpy(zero_copy_only=False)) + " "
    code_points = np.pad(
        np.frombuffer(joined.encode("utf-32-le"), np.int32),
        (0, padding),
        constant_values=fence,
    )
    ends = np.cumsum(lengths + 1)
    code_points[0] = code_points[ends] = fence
    return code_points, ends - lengths, lengths


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
