"""Remove passages that already occur in an earlier document by scanning texts with suffix automata.

Scanning every document against every other would be quadratic, so ``find_window_links`` first identifies the word
ranges that are repeated later (the *sources*) and their candidate duplicates. The sources are partitioned into shards
of bounded size, each with its own suffix automaton. Matching statistics then give the maximal duplicate spans by exact
word comparison, so hash collisions cause no false positives. They cause no false negatives either: a candidate window
that the automaton does not confirm goes through a second pass, keyed by its words, along with all its occurrences.

The shard of the most frequently referenced sources, typically boilerplate, is broadcast so that its candidates can be
scanned without a shuffle. The number of other shards grows with the corpus, so each is built in the task that its few
candidates are shuffled to.
"""

import math
import struct
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.llm.expressions import row_key, text_bytes
from zvirka.llm.rows import ROW_KEY, short_lived_shuffles, get_shuffle_partitions
from zvirka.llm.shared_windows import (
    BLOCK_WORDS,
    FAN_OUT,
    find_window_links,
    find_candidate_windows,
)
from zvirka.llm.suffix_automaton import Automaton, build_automaton, find_matching_spans
from zvirka.operators.row_streams import map_partition_rows
from zvirka.operators.skew import lookup_join
from zvirka.scratch import materialize
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 13
SHARD_BYTES = 2**19
# Limits for the broadcast shard: the number of source blocks and the size of each block.
BROADCAST_BLOCKS = 128
BROADCAST_BLOCK_BYTES = 8_192

_SOURCE_KEY = ["source_id", "source_block"]
_PASSAGE_COLUMNS = ["doc_id", "text_hash", "start", "claims", "text"]
_PASSAGES_SCHEMA = (
    "source_id bigint, source_block bigint, is_source boolean, "
    "doc_id bigint, text_hash bigint, start bigint, claims array<bigint>, text binary"
)
_SPANS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, doubt binary"
)
_RESULT_SCHEMA = "doc_id bigint, text binary, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    broadcast_blocks: int = BROADCAST_BLOCKS,
    fan_out: int = FAN_OUT,
    hash_bits: int = 64,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Returns
    one row per input row: ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed``, and the removed ``spans`` as zero-based, end-exclusive ranges of word offsets.

    Null text is treated as empty, and long texts are never truncated. Duplicates within one id are kept, whether in a
    single text or across rows. Rows with a null id are neither deduplicated nor used as sources. Empty input gives
    empty output. Other columns are ignored, regardless of name. The last three arguments only affect performance.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(*row_key(), text_bytes())
    with short_lived_shuffles(docs.sparkSession):
        links = materialize(find_window_links(docs, min_words, fan_out, hash_bits))
        passages = materialize(_extract_linked_passages(texts, links))
        matched = materialize(_match_passages(passages, min_words, broadcast_blocks))
        spans, unconfirmed = (
            matched.filter("doubt IS NULL").drop("doubt"),
            matched.selectExpr("doubt AS text").dropna(),
        )
        if not unconfirmed.isEmpty():
            spans = spans.union(
                _find_duplicates_by_words(
                    docs, materialize(unconfirmed.distinct()), min_words, hash_bits
                )
            )
        spans = materialize(
            spans.groupBy(*ROW_KEY).agg(
                F.collect_set(F.array("start", "end")).alias("spans")
            )
        )
    deduplicated = map_partition_rows(
        texts.join(spans, list(ROW_KEY), "left").select("doc_id", "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_duplicates_by_words(
    docs: DataFrame, unconfirmed: DataFrame, min_words: int, hash_bits: int
) -> DataFrame:
    candidates = materialize(
        find_candidate_windows(docs, unconfirmed, min_words, hash_bits)
    )
    first_doc_ids = materialize(
        candidates.groupBy("words").agg(F.min("doc_id").alias("first_id"))
    )
    duplicates = lookup_join(candidates, first_doc_ids, "words").filter(
        "doc_id > first_id"
    )
    return duplicates.select(*ROW_KEY, "start", F.col("start") + min_words)


def _extract_linked_passages(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Extract the candidate and source passages of the links. A source block shared by many links is extracted once."""
    sources = links.groupBy(_SOURCE_KEY).agg(
        F.min("source_start").alias("start"), F.max("source_end").alias("end")
    )
    range_columns = [*_SOURCE_KEY, "start", "end"]
    ranges = links.select(
        "doc_id", F.lit(False).alias("is_source"), *range_columns, "claims"
    ).union(sources.select("source_id", F.lit(True), *range_columns, F.lit(None)))
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct(ranges.columns[1:])).alias("wanted")
    )
    texts_with_ranges = texts.join(materialize(ranges_by_doc), "doc_id")
    return map_partition_rows(
        texts_with_ranges, _slice_passages, _PASSAGES_SCHEMA
    ).withColumn("n_bytes", F.length("text"))


def _match_passages(
    passages: DataFrame, min_words: int, broadcast_blocks: int
) -> DataFrame:
    spark = passages.sparkSession
    block_stats = materialize(
        passages.groupBy(_SOURCE_KEY).agg(
            F.expr("sum(if(is_source, n_bytes, 0)) AS supply"),
            F.expr("count_if(NOT is_source) AS demand"),
        )
    )
    small_blocks = block_stats.filter(F.col("supply") <= BROADCAST_BLOCK_BYTES)
    hot_blocks = (
        small_blocks.orderBy(F.desc("demand"), *_SOURCE_KEY)
        .limit(broadcast_blocks)
        .select(_SOURCE_KEY)
    )
    hot_blocks = F.broadcast(materialize(hot_blocks))

    hot_passages = passages.join(hot_blocks, _SOURCE_KEY, "semi")
    hot_sources = hot_passages.filter("is_source").select("doc_id", "text").collect()
    automaton = spark.sparkContext.broadcast(
        build_automaton(sorted((doc_id, bytes(text)) for doc_id, text in hot_sources))
    )
    scan_fn = partial(_scan_with_broadcast, automaton=automaton, min_words=min_words)
    broadcast_matches = map_partition_rows(
        hot_passages.filter("NOT is_source").select(_PASSAGE_COLUMNS),
        scan_fn,
        _SPANS_SCHEMA,
    )

    n_partitions = get_shuffle_partitions(spark)
    n_shards = max(
        16 * n_partitions,
        math.ceil((block_stats.agg(F.sum("supply")).first()[0] or 0) / SHARD_BYTES),
    )
    sharded = (
        passages.join(hot_blocks, _SOURCE_KEY, "anti")
        .select(
            F.pmod(F.xxhash64(*_SOURCE_KEY), F.lit(n_shards)).alias("shard"),
            "is_source",
            *_PASSAGE_COLUMNS,
        )
        .repartition(n_partitions, "shard")
        .sortWithinPartitions("shard", F.desc("is_source"), "doc_id")
    )
    return broadcast_matches.union(
        map_partition_rows(
            sharded, partial(_scan_with_shards, min_words=min_words), _SPANS_SCHEMA
        )
    )


def _slice_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text_hash, text, ranges in rows:
        words = text.split()
        for is_source, source_id, source_block, start, end, candidate_mask in map(
            dict.values, ranges
        ):
            yield source_id, source_block, is_source, doc_id, text_hash, start, candidate_mask, b" ".join(
                words[start:end]
            )


def _scan_passages(
    automaton: Automaton, passages: Iterator[tuple], min_words: int
) -> Iterator[tuple]:
    """Yield the matching spans, plus the words of each unconfirmed candidate window in the ``doubt`` column."""
    for *_, doc_id, text_hash, offset, candidate_mask, text in passages:
        unconfirmed = (
            int.from_bytes(
                struct.pack(f"<{len(candidate_mask)}q", *candidate_mask), "little"
            )
            >> offset % BLOCK_WORDS
        )
        for start, end in find_matching_spans(automaton, text, doc_id, min_words):
            unconfirmed &= ~((2 << end - min_words) - (1 << start))
            yield doc_id, text_hash, offset + start, offset + end, None
        words = text.split() if unconfirmed else []
        for start in range(len(words) - min_words + 1):
            if unconfirmed >> start & 1:
                yield doc_id, text_hash, None, None, b" ".join(
                    words[start : start + min_words]
                )


def _scan_with_broadcast(
    rows: Iterator[tuple], automaton: Broadcast, min_words: int
) -> Iterator[tuple]:
    return _scan_passages(automaton.value, rows, min_words)


def _scan_with_shards(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    for _, shard in groupby(rows, lambda row: row[0]):
        automaton = build_automaton([])
        for is_source, passages in groupby(shard, lambda row: row[1]):
            if is_source:
                automaton = build_automaton((row[2], row[-1]) for row in passages)
            else:
                yield from _scan_passages(automaton, passages, min_words)


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, spans in rows:
        data = np.frombuffer(b" " + text, np.uint8)
        is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
        merged = _merge_spans(spans or [])
        bounds = [
            0,
            *(offsets[word_index] for span in merged for word_index in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, remaining_text, len(offsets) - 1, sum(
            end - start for start, end in merged
        ), merged


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
