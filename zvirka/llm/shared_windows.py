"""Find the word ranges of a document that may duplicate word ranges of earlier documents.

Every window of consecutive words is hashed. Whenever windows with equal hashes are colocated, those from later
documents are recorded as duplicates, and only those from the earliest document are forwarded. This deduplication runs
first within each chunk of documents in a task, then in progressively finer hash buckets. A passage shared by a third
of all documents is therefore reduced at every shuffle stage, so no bucket or linked document becomes a hot key.

The duplicates found in these stages are spread across all buckets. A final shuffle groups them by document and merges
them into links. Windows and duplicates are shuffled compressed, at under ten bytes each. Links are only candidates:
the caller must verify them by comparing words. A mismatch means a hash collision, and the true source may be
elsewhere. ``find_candidate_windows`` then finds every occurrence of these few windows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zvirka.functions.code_points import mix64
from zvirka.llm.chunks import iter_text_chunks
from zvirka.llm.expressions import row_key, text_bytes
from zvirka.llm.rows import get_shuffle_partitions
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A link connects two blocks of this many window starts, which bounds its word ranges regardless of text length.
BLOCK_WORDS = 512
# Amount of text whose windows are held in memory at once, per chunk and per final bucket.
BUCKET_BYTES = 6 * 2**20
MAX_BUFFERED_WINDOWS = 2**19
# Maximum number of buckets one stage splits its input into, so that payloads stay large enough to compress well.
FAN_OUT = 2_048
# Bloom filter size for ``find_candidate_windows``, in 64-bit words per window, capped at 128 MiB in total.
FILTER_WORDS, MAX_FILTER_WORDS = 2**8, 2**24

_LINK_KEY = ["doc_id", "block", "source_id", "source_block"]
_LINK_RANGES = {
    "start": "min",
    "end": "max",
    "source_start": "min",
    "source_end": "max",
}
_LINK_COLUMNS = [*_LINK_KEY, *_LINK_RANGES]
_CLAIM_COLUMNS = [f"claims_{word}" for word in range(BLOCK_WORDS // 64)]
_SHUFFLE_SCHEMA = "bucket bigint, is_repeats boolean, pack binary"
_WINDOW_TYPES = np.uint64, np.int64, np.int32
# Document id and start offset of a duplicate, followed by those of its source.
_REPEAT_TYPES = np.int64, np.int32, np.int64, np.int32


class Windows(NamedTuple):
    """Parallel arrays with one element per window."""

    hash: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        return Windows(*(values[indices] for values in self))


def find_window_links(
    docs: DataFrame, length: int, fan_out: int = FAN_OUT, hash_bits: int = 64
) -> DataFrame:
    """Return candidate links between word ranges of a document and word ranges of an earlier source document.

    Each link maps words ``start`` to ``end`` of ``doc_id`` to ``source_start`` to ``source_end`` of ``source_id``.
    ``claims`` is a bitmask with one bit per start offset in ``block``. It marks the windows of ``length`` words whose
    hash also occurs in the source range. Every window that occurs in a document with a smaller id is either marked or
    lies between two marked windows with the same words.
    """
    texts = docs.select(row_key()[0], text_bytes()).where("doc_id IS NOT NULL")
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    min_buckets = max(4 * n_partitions, math.ceil(n_bytes / BUCKET_BYTES))
    n_stages = math.ceil(math.log(min_buckets, fan_out))
    n_splits = math.ceil(min_buckets ** (1 / n_stages))

    route = partial(_route_windows, n_homes=min(n_partitions, fan_out))
    # Which windows get dropped depends on how a task's rows are chunked. Sort to keep retries deterministic.
    texts = texts.sortWithinPartitions("doc_id", "text")
    emit_fn = partial(
        _emit_windows,
        length=length,
        hash_bits=hash_bits,
        route=partial(route, n_buckets=n_splits),
    )
    rows = texts.mapInArrow(emit_fn, _SHUFFLE_SCHEMA)
    for stage in range(1, n_stages + 1):
        next_route = partial(
            route, n_buckets=n_splits ** (stage + 1) if stage < n_stages else None
        )
        match_fn = partial(
            _match_windows, route=next_route, whole_buckets=stage == n_stages
        )
        shuffled = _repartition_buckets(
            rows,
            n_partitions,
            lanes=math.ceil(n_partitions / n_splits**stage) if stage < n_stages else 1,
        )
        rows = shuffled.sortWithinPartitions("bucket", "pack").mapInArrow(
            match_fn, _SHUFFLE_SCHEMA
        )
    duplicates_by_doc = _repartition_buckets(rows, n_partitions, lanes=1)
    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS + _CLAIM_COLUMNS)
    links = duplicates_by_doc.mapInArrow(
        partial(_merge_duplicates, length=length), schema
    )
    range_aggs = (
        F.expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in _LINK_RANGES.items()
    )
    return links.groupBy(_LINK_KEY).agg(
        *range_aggs, F.array(*map(F.bit_or, _CLAIM_COLUMNS)).alias("claims")
    )


def find_candidate_windows(
    docs: DataFrame, targets: DataFrame, length: int, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and ``words`` for every window equal to a ``text`` in ``targets``.

    Uses a Bloom filter of bounded size, so the result may include false positives, each with all its occurrences.
    """
    hash_kwargs = {"length": length, "hash_bits": hash_bits}
    n_filter_words = min(FILTER_WORDS * max(targets.count(), 1), MAX_FILTER_WORDS)
    positions_fn = partial(
        _compute_filter_positions, n_bits=64 * n_filter_words, **hash_kwargs
    )
    positions = targets.selectExpr("0L AS doc_id", "text").mapInArrow(
        positions_fn, "place bigint"
    )
    nonzero_words = (
        positions.groupBy(F.expr("place DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_filter_words, "<i8")
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    filter_fn = partial(
        _filter_windows,
        bits=docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8)),
        **hash_kwargs,
    )
    texts = docs.select(*row_key(), text_bytes()).where("doc_id IS NOT NULL")
    return texts.mapInArrow(
        filter_fn, "doc_id bigint, text_hash bigint, start int, words binary"
    )


def _compute_filter_positions(
    batches: Iterable[pa.RecordBatch], length: int, hash_bits: int, n_bits: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BUCKET_BYTES):
        windows, *_ = _hash_windows(chunk, length, hash_bits)
        yield pa.record_batch(
            {"place": (mix64(windows.hash) % n_bits).astype(np.int64)}
        )


def _filter_windows(
    batches: Iterable[pa.RecordBatch], length: int, hash_bits: int, bits: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BUCKET_BYTES):
        windows, words, word_offsets, row_indices = _hash_windows(
            chunk, length, hash_bits
        )
        positions = mix64(windows.hash) % (8 * len(bits.value))
        hits = np.flatnonzero(bits.value[positions >> 3] >> (positions & 7) & 1)
        word_columns = (
            words.take(word_offsets[hits] + offset).dictionary_decode()
            for offset in range(length)
        )
        candidates = (
            chunk.drop_columns("text")
            .take(row_indices[hits])
            .append_column("start", pa.array(windows.start[hits]))
        )
        yield candidates.append_column(
            "words", pc.binary_join_element_wise(*word_columns, b" ")
        )


def _repartition_buckets(df: DataFrame, n_partitions: int, lanes: int) -> DataFrame:
    """Distribute buckets evenly across partitions. Early stages have few buckets, so each is salted ``lanes`` ways."""
    salt = F.pmod(F.xxhash64("pack"), F.lit(lanes)) if lanes > 1 else 0
    return df.repartitionById(
        n_partitions, ((F.col("bucket") * lanes + salt) % n_partitions).cast("int")
    )


def _emit_windows(
    batches: Iterable[pa.RecordBatch], length: int, hash_bits: int, route: Callable
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, BUCKET_BYTES):
        windows, words, word_offsets = _hash_windows(chunk, length, hash_bits)[:3]
        yield from route(
            windows,
            traits=partial(
                _window_word_ids, words.indices.to_numpy(), word_offsets, length
            ),
        )


def _window_word_ids(
    numbers: np.ndarray, firsts: np.ndarray, length: int, windows: np.ndarray
) -> Iterator[np.ndarray]:
    return (numbers[firsts[windows] + offset] for offset in range(length))


def _match_windows(
    batches: Iterable[pa.RecordBatch], route: Callable, whole_buckets: bool
) -> Iterator[pa.RecordBatch]:
    """Deduplicate shuffled windows. Only the last stage needs ``whole_buckets``; others flush when the buffer fills."""
    buffer, n_buffered, current_bucket = [], 0, None

    def flush() -> Iterator[pa.RecordBatch]:
        windows = Windows(*map(np.concatenate, zip(*buffer)))
        buffer.clear()
        # The words are unavailable here, so only windows from duplicate rows are known not to need their own mask bit.
        return route(windows, traits=lambda indices: [windows.start[indices]])

    for batch in batches:
        yield batch.filter(batch["is_repeats"])
        window_batch = batch.filter(pc.invert(batch["is_repeats"]))
        for bucket, payload in zip(
            window_batch["bucket"].to_pylist(), window_batch["pack"]
        ):
            if n_buffered >= MAX_BUFFERED_WINDOWS and not (
                whole_buckets and bucket == current_bucket
            ):
                yield from flush()
                n_buffered = 0
            buffer.append(_decompress_columns(payload.as_py(), _WINDOW_TYPES))
            n_buffered = n_buffered + len(buffer[-1][0])
            current_bucket = bucket
    if buffer:
        yield from flush()


def _merge_duplicates(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for payload in (payload for batch in batches for payload in batch["pack"]):
        buffer.append(_decompress_columns(payload.as_py(), _REPEAT_TYPES))
        n_buffered += len(buffer[-1][0])
        if n_buffered >= MAX_BUFFERED_WINDOWS:
            yield from _build_link_batches(*map(np.concatenate, zip(*buffer)), length)
            buffer, n_buffered = [], 0
    if buffer:
        yield from _build_link_batches(*map(np.concatenate, zip(*buffer)), length)


def _hash_windows(
    chunk: pa.RecordBatch, length: int, hash_bits: int
) -> tuple[Windows, pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the hashed windows, all words in the chunk, and each window's offset into those words and row index."""
    tokens = pc.ascii_split_whitespace(chunk["text"].view(pa.string()))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().view(pa.binary()).filter(is_word).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )[words.indices.to_numpy()]

    n = max(len(row_indices) - length + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for offset in range(length):
        hashes += word_hashes[offset : offset + n] * np.uint64(
            xxh3_64_intdigest(b"", offset) | 1
        )
    valid_offsets = np.flatnonzero(row_indices[:n] == row_indices[length - 1 :])
    row_offsets = np.searchsorted(row_indices, np.arange(chunk.num_rows))
    row_indices = row_indices[valid_offsets]
    starts = (valid_offsets - row_offsets[row_indices]).astype(np.int32)
    unused_bits = 64 - hash_bits
    return (
        Windows(
            hashes[valid_offsets] >> unused_bits << unused_bits,
            chunk["doc_id"].to_numpy()[row_indices],
            starts,
        ),
        words,
        valid_offsets,
        row_indices,
    )


def _route_windows(
    windows: Windows, n_homes: int, n_buckets: int | None, traits: Callable
) -> Iterator[pa.RecordBatch]:
    """Split duplicates into ``n_homes`` buckets by document and, if ``n_buckets`` is set, bucket the rest by hash."""
    group_ids, unique_hashes = pd.factorize(windows.hash)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, windows.doc_id)
    is_duplicate = windows.doc_id > min_doc_ids[group_ids]
    source_indices = np.empty(len(unique_hashes), np.int64)
    source_indices[group_ids[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    duplicates = windows.take(is_duplicate)
    sources = windows.take(source_indices[group_ids[is_duplicate]])
    yield _pack_by_bucket(
        [*duplicates[1:], *sources[1:]],
        mix64(duplicates.doc_id.view(np.uint64)),
        n_homes,
        is_repeats=True,
    )
    if n_buckets:
        forwarded = windows.take(
            _drop_intra_block_duplicates(
                np.flatnonzero(~is_duplicate), group_ids, windows.start, traits
            )
        )
        yield _pack_by_bucket(
            forwarded, forwarded.hash >> 16, n_buckets, is_repeats=False
        )


def _drop_intra_block_duplicates(
    indices: np.ndarray, group_ids: np.ndarray, starts: np.ndarray, traits: Callable
) -> np.ndarray:
    """Keep the first and last of a document's identical windows in each block. A link to both covers the rest.

    Equal hashes are not enough: the windows must also match in every array that ``traits`` returns for their indices.
    """
    is_duplicated = np.bincount(group_ids[indices])[group_ids[indices]] > 2
    duplicates = indices[is_duplicated]
    duplicates = duplicates[np.lexsort((starts[duplicates], group_ids[duplicates]))]
    is_boundary = np.ones(len(duplicates) + 1, bool)
    is_boundary[1:-1] = (np.diff(group_ids[duplicates]) != 0) | (
        np.diff(starts[duplicates] // BLOCK_WORDS) != 0
    )
    for key_values in traits(duplicates):
        is_boundary[1:-1] |= np.diff(key_values) != 0
    return np.concatenate(
        [indices[~is_duplicated], duplicates[is_boundary[:-1] | is_boundary[1:]]]
    )


def _build_link_batches(
    doc_id: np.ndarray,
    start: np.ndarray,
    source_id: np.ndarray,
    source_start: np.ndarray,
    length: int,
) -> list[pa.RecordBatch]:
    key_columns = [doc_id, start // BLOCK_WORDS, source_id, source_start // BLOCK_WORDS]
    duplicates = pa.table(
        [*key_columns, start, start + length, source_start, source_start + length],
        _LINK_COLUMNS,
    )
    links = duplicates.group_by(_LINK_KEY, use_threads=False).aggregate(
        [*_LINK_RANGES.items(), ("start", "list")]
    )
    columns = [
        links[name].cast(pa.int64())
        for name in (*_LINK_KEY, *map("_".join, _LINK_RANGES.items()))
    ]
    start_lists = links["start_list"].combine_chunks()
    bitmasks = np.zeros(links.num_rows * len(_CLAIM_COLUMNS), np.int64)
    positions = (
        pc.list_parent_indices(start_lists).to_numpy() * BLOCK_WORDS
        + start_lists.flatten().to_numpy() % BLOCK_WORDS
    )
    np.bitwise_or.at(bitmasks, positions >> 6, 1 << (positions & 63))
    return pa.table(
        [*columns, *bitmasks.reshape(-1, len(_CLAIM_COLUMNS)).T],
        _LINK_COLUMNS + _CLAIM_COLUMNS,
    ).to_batches()


def _pack_by_bucket(
    columns: Sequence[np.ndarray], keys: np.ndarray, n_buckets: int, is_repeats: bool
) -> pa.RecordBatch:
    """Bucket ``columns`` by ``keys`` and return one compressed shuffle row per non-empty bucket."""
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, offsets = np.unique(buckets[order], return_index=True)
    payloads = pa.array(
        [
            _compress_columns([values[indices] for values in columns])
            for indices in np.split(order, offsets)[1:]
        ],
        pa.binary(),
    )
    duplicate_flags = np.full(len(bucket_ids), is_repeats)
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int64),
            "is_repeats": duplicate_flags,
            "pack": payloads,
        }
    )


def _compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Delta-encode the id columns, split all columns into byte planes, and compress them with zstd."""
    encoded = (
        np.diff(values, prepend=0) if values.dtype == np.int64 else values
        for values in columns
    )
    planes = (
        values.view(np.uint8).reshape(len(values), -1).T.tobytes() for values in encoded
    )
    return zstandard.compress(b"".join(planes), 1)


def _decompress_columns(payload: bytes, dtypes: Sequence[type]) -> list[np.ndarray]:
    end_offsets = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    planes = np.split(
        np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            end_offsets[-1], -1
        ),
        end_offsets[:-1],
    )
    encoded = (
        column_planes.T.copy().view(dtype).ravel()
        for column_planes, dtype in zip(planes, dtypes)
    )
    return [
        np.cumsum(values) if values.dtype == np.int64 else values for values in encoded
    ]
