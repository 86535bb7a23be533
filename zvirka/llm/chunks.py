"""Process Arrow batches of texts in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 * 2**20


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, with the total length as the last offset."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets``. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_pieces(
    pieces: pa.Array, indices: pa.Array | np.ndarray, boundaries: np.ndarray
) -> pa.Array:
    """Concatenate the ``pieces`` at ``indices`` into one byte string per range between consecutive ``boundaries``."""
    data, offsets = flatten_bytes(pieces.take(indices))
    return unflatten_bytes(data, offsets[boundaries])


def split_into_units(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` between adjacent bytes a, b wherever ``split_table[a, b]`` is true.

    Returns the dictionary-encoded units and the index of each text's first unit, followed by the total unit count.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield all rows in order, in chunks with at most ``max_bytes`` of ``text``. A longer text gets its own chunk."""
    for batch in batches:
        offsets = flatten_bytes(batch["text"])[1]
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        # Workers are reused across tasks, and Arrow would otherwise retain freed memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
