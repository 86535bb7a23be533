"""Binary storage for token ids, with random access to any document in a single seek.

A store is a directory with three parts:

``shards/*.zst``
    The documents sorted by ascending id, each in its own checksummed zstandard frame. A frame contains little-endian
    token ids, 16-bit if the vocabulary fits and 32-bit otherwise. All frames share one trained dictionary, without
    which short documents would barely compress. Each shard starts with the dictionary's SHA-256, stored in a
    skippable frame so that ``zstd -d -D`` can decompress the whole shard.
``index``
    Parquet, one row per document: ``doc_id``, the ``file``, ``offset`` and ``length`` of its frame, ``n_tokens``, and
    ``start``, the total token count of all preceding documents.
``manifest``
    Parquet, one row: ``dictionary``, ``dictionary_sha256``, ``tokenizer_sha256``, ``id_bytes`` and ``end_id``. It is
    written last, so its presence marks the store as complete.

Each task attempt writes its shard under a unique file name, and Spark commits the index rows of only one attempt.
Orphaned files from a lost executor are therefore never read.
"""

import math
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zvirka.llm.chunks import CHUNK_BYTES, flatten_bytes, iter_text_chunks
from zvirka.llm.expressions import row_key, text_bytes, text_or_empty
from zvirka.llm.word_encoder import WordEncoder
from zvirka.operators.lookup import LookupTable
from zvirka.operators.row_streams import batches_to_rows
from zvirka.scratch import materialize
from zvirka.sources.files import glob_paths, qualified_uri
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_TEXT_BYTES = 64 * 2**20
DICTIONARY_BYTES = 32 * 2**10
SAMPLE_DOCUMENTS = 1_500
SAMPLE_CHARACTERS = 4_096
COMPRESSION_LEVEL = 3

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_MANIFEST_SCHEMA = "dictionary binary, dictionary_sha256 string, tokenizer_sha256 string, id_bytes int, end_id bigint"
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint, start bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_characters: int = SAMPLE_CHARACTERS,
) -> None:
    """Encode every text without special tokens, append ``end_id``, and write a new store at ``path``.

    The dictionary is trained on ``sample_documents`` documents, sampled uniformly regardless of length. Each
    contributes up to ``sample_characters`` characters from a random offset. Both only affect the size of the store.

    Null or empty text is stored as just the end id, and long texts are never truncated. Rows with a null id sort
    last. Rows with duplicate ids are all stored, ordered by text hash. Empty input produces a store with no
    documents. Raises ``FileExistsError`` rather than overwriting an existing store.
    Other columns are ignored, regardless of name.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{path}/index"):
        raise FileExistsError(f"there is a token store at {path} already")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )
    eos_bytes = end_id.to_bytes(id_bytes, "little")

    texts = docs.select(*row_key(), text_bytes())
    n_bytes, n_docs = texts.agg(
        F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count("*")
    ).first()
    sample = _sample_texts(docs, n_docs, sample_documents, sample_characters)
    dictionary = _train_dictionary(
        [
            ids + eos_bytes
            for ids in WordEncoder(tokenizer_json, id_bytes).encode(sample).to_pylist()
        ]
    )

    # Each task caches the words it has encoded, so a few large shards are cheaper than many small ones.
    min_shards = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / CHUNK_BYTES)
    )
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash"
    shards = texts.repartitionByRange(
        max(min_shards, math.ceil(n_bytes / shard_text_bytes), 1), *sort_keys
    )
    settings = spark.sparkContext.broadcast((tokenizer_json, dictionary, eos_bytes))
    write_fn = partial(
        _write_shard, folder=_resolve_shard_dir(spark, path), settings=settings
    )
    frames = materialize(
        shards.sortWithinPartitions(*sort_keys).mapInArrow(write_fn, _INDEX_SCHEMA)
    )

    # The unpartitioned window for the running total processes one row per shard, not per document.
    shard_totals = frames.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("earlier"),
    )
    index = (
        LookupTable(shard_offsets, "file")
        .join(frames)
        .withColumn("start", F.expr("earlier + start"))
        .drop("earlier")
    )
    index.sortWithinPartitions("file", "offset").write.parquet(f"{path}/index")
    manifest = {
        "dictionary": F.lit(dictionary),
        "dictionary_sha256": F.lit(sha256(dictionary).hexdigest()),
        "tokenizer_sha256": F.lit(sha256(tokenizer_json.encode()).hexdigest()),
        "id_bytes": F.lit(id_bytes),
        "end_id": F.lit(end_id).cast("bigint"),
    }
    spark.range(0, 1, 1, 1).select().withColumns(manifest).write.parquet(
        f"{path}/manifest"
    )


def read_token_store(
    spark: SparkSession, path: str, where: Column | str = "true", packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the index rows matching ``where``, reading only their frames.

    ``ids`` is an array, or a byte string of little-endian unsigned 32-bit integers if ``packed`` is set. Reading fails
    on a corrupt frame or a shard that was written with a different dictionary.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").first()
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index").filter(where)
    read_fn = partial(
        _read_documents,
        folder=_resolve_shard_dir(spark, path),
        dictionary=bytes(manifest.dictionary),
        id_bytes=manifest.id_bytes,
        packed=packed,
    )
    frames = index.select("file", "offset", "length", "doc_id", "start")
    return frames.mapInArrow(
        read_fn,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def _sample_texts(
    docs: DataFrame, n_docs: int, n_samples: int, n_characters: int
) -> pa.Array:
    sample_key = F.xxhash64(*row_key()) / 2.0**64 + 0.5
    start = 1 + F.pmod(
        F.xxhash64(text_or_empty()),
        F.greatest(F.length("text") - n_characters + 1, F.lit(1)),
    )
    snippets = docs.select(
        sample_key.alias("lot"),
        F.substring(text_or_empty(), start, n_characters).cast("binary"),
    )
    sampled = (
        snippets.filter(F.col("lot") <= 1.2 * n_samples / max(n_docs, 1))
        .orderBy("lot")
        .limit(n_samples)
    )
    return pa.array([bytes(snippet) for _, snippet in sampled.collect()], pa.binary())


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstd dictionary, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES]


def _resolve_shard_dir(spark: SparkSession, path: str) -> str:
    """Return the shard directory as a URI that Arrow file systems accept."""
    return re.sub("^s3[an]:", "s3:", qualified_uri(spark, f"{path}/shards"))


def _build_header(dictionary: bytes) -> bytes:
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, 32) + sha256(dictionary).digest()


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, settings: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizer_json, dictionary, eos_bytes = settings.value
    encoder = WordEncoder(tokenizer_json, len(eos_bytes))
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_system, folder = FileSystem.from_uri(folder)
    file_system.create_dir(folder)
    file_name = f"{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.zst"
    with file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None
    ) as shard:
        offset, start = shard.write(_build_header(dictionary)), 0
        for chunk in iter_text_chunks(batches):
            encoded_docs = [
                ids + eos_bytes for ids in encoder.encode(chunk["text"]).to_pylist()
            ]
            frames = list(map(compressor.compress, encoded_docs))
            shard.write(b"".join(frames))
            offsets = np.cumsum([offset, *map(len, frames)])
            starts = np.cumsum(
                [start, *(len(ids) // len(eos_bytes) for ids in encoded_docs)]
            )
            offset, start = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, chunk.num_rows),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": np.diff(starts),
                    "start": starts[:-1],
                }
            )


def _read_documents(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    id_bytes: int,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    file_system, folder = FileSystem.from_uri(folder)
    header = _build_header(dictionary)
    for file_name, rows in groupby(batches_to_rows(batches), lambda row: row[0]):
        with file_system.open_input_file(f"{folder}/{file_name}") as shard:
            if shard.read_at(len(header), 0) != header:
                raise ValueError(
                    f"the shard {file_name} was not made with this store's dictionary"
                )
            for group in _group_adjacent_frames(rows):
                _, offsets, lengths, doc_ids, starts = zip(*group)
                buffer = memoryview(shard.read_at(sum(lengths), offsets[0]))
                frames = (
                    buffer[offset - offsets[0] :][:length]
                    for offset, length in zip(offsets, lengths)
                )
                data, bounds = flatten_bytes(
                    pa.array(
                        list(map(decompressor.decompress, frames)), pa.large_binary()
                    )
                )
                ids = _build_id_column(
                    np.frombuffer(data, f"<u{id_bytes}").astype("<i4"),
                    bounds // id_bytes,
                    packed,
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": pa.array(starts),
                        "ids": ids,
                    }
                )


def _group_adjacent_frames(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group index rows whose frames are contiguous and can be fetched in a single read of bounded size."""
    group, end = [], None
    for row in rows:
        _, offset, length, *_ = row
        if group and (offset != end or offset - group[0][1] >= CHUNK_BYTES // 4):
            yield group
            group = []
        group.append(row)
        end = offset + length
    yield group


def _build_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if packed:
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(offsets, ids)
