"""Encode texts as multiple distinct SentencePiece segmentations, sampled without replacement, and decode them.

Perturbing each segmentation's log probability with Gumbel noise and taking the top k gives a sample without
replacement (Kool, van Hoof and Welling, 2019). A* sampling (Maddison, Tarlow and Minka, 2014) finds the top k without
enumerating the rest. Its priority queue holds disjoint sets of segmentations, each keyed by its maximum perturbed
value, which can be sampled directly because the lattice gives the set's exact probability. The best segmentation with
a given prefix is simply a random completion of it. Completions are sampled for a whole batch at once, and only the
search for the point where samples diverge runs per text.

The value remaining at the head of the queue is the threshold that every sample exceeded. It determines each sample's
inclusion probability. Divide by that probability to get unbiased estimates over all segmentations.
"""

import heapq
import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.llm.chunks import split_into_units, concat_pieces, iter_text_chunks
from zvirka.llm.expressions import row_key, text_bytes
from zvirka.llm.lattice import (
    Lattice,
    Vocabulary,
    build_lattice,
    sample_remaining_path,
    load_vocabulary,
    sample_paths,
    splitmix64_step,
)
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_SAMPLES = 2
ALPHA = 0.5
# Bytes of text per lattice. Processing takes about 60 times this much memory.
LATTICE_TEXT_BYTES = 2**20

_RESULT_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    *,
    samples: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
    key: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Draw ``samples`` distinct encodings per text, or all if fewer exist. A lower ``alpha`` increases diversity.

    Returns one row per encoding with ``doc_id``, ``sample`` (zero-based draw order), ``ids``, ``log_prob``,
    ``log_inclusion`` (log inclusion probability) and ``round_trip`` (whether the ids decode to the original text).
    Texts are not normalised and unknown characters use byte fallback, so ``round_trip`` should always be true.

    Sampling depends only on ``seed``, the text and ``key`` (the id by default). Rows with the same text and equal or
    null keys get identical samples. A null or empty text has a single encoding with no ids. Texts are never truncated
    and are encoded from their full segmentation lattice. A run in which pieces can span every position, such as a line
    of equals signs, needs on the order of a hundred bytes of memory per character. Empty input produces an empty
    result. ``carry`` columns are passed through after the id. Other columns not used by ``key`` are ignored
    regardless of their names.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")
    vocabulary = _broadcast_vocabulary(docs.sparkSession, model_file, alpha)
    doc_id = row_key()[0]
    passthrough_cols = [doc_id, *map(column, carry)]
    row_seed = F.xxhash64(F.lit(seed), doc_id if key is None else key)
    seeded_df = docs.select(
        F.struct(passthrough_cols).alias("kept"), row_seed.alias("seed"), text_bytes()
    )
    encode = partial(_encode_batches, vocabulary=vocabulary, samples=samples)
    return seeded_df.mapInArrow(
        encode,
        f"{docs.select(passthrough_cols).schema.toNullable().toDDL()}, {_RESULT_SCHEMA}",
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing any existing ``text`` column.

    Control ids produce no output, null input stays null, and invalid UTF-8 is replaced with U+FFFD. An id outside
    the model's vocabulary fails the job.
    """
    vocabulary = _broadcast_vocabulary(encoded_df.sparkSession, model_file)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(Vocabulary(*vocabulary.value), ids).cast(pa.binary())

    text = F.make_valid_utf8(decode_ids("ids").cast("string"))
    return encoded_df.withColumn("text", F.when(F.col("ids").isNotNull(), text))


def _broadcast_vocabulary(
    spark: SparkSession, model_file: str, alpha: float = 1.0
) -> Broadcast:
    return spark.sparkContext.broadcast(tuple(load_vocabulary(model_file, alpha)))


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy()))
    texts = concat_pieces(
        pa.array(vocabulary.surfaces, pa.large_binary()), ids.flatten(), offsets
    )
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Broadcast, samples: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, LATTICE_TEXT_BYTES):
        yield _encode(chunk, Vocabulary(*vocabulary.value), samples)


def _encode(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, samples: int
) -> pa.RecordBatch:
    texts = chunk["text"].cast(pa.large_binary())
    prefixed = pc.if_else(
        pc.equal(texts, b""),
        texts,
        pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix),
    )
    units, unit_offsets = split_into_units(prefixed, vocabulary.cuts)
    lattice, entry_nodes = build_lattice(vocabulary, units.dictionary)
    entry_nodes = entry_nodes[units.indices.to_numpy()]

    seeds = chunk["seed"].to_numpy().view(np.uint64)
    unit_rows = np.repeat(np.arange(chunk.num_rows), np.diff(unit_offsets))
    unit_seeds = seeds[unit_rows] + (
        np.arange(len(units)) - unit_offsets[unit_rows]
    ).view(np.uint64)
    stream_seeds = splitmix64_step(np.arange(samples, dtype=np.uint64))
    completions = [
        sample_paths(lattice, entry_nodes, unit_seeds + stream_seed)
        for stream_seed in stream_seeds
    ]

    def get_completion(row: int, sample: int, start_unit: int) -> np.ndarray:
        paths, path_offsets = completions[sample]
        return paths[
            path_offsets[unit_offsets[row] + start_unit] : path_offsets[
                unit_offsets[row + 1]
            ]
        ]

    samplers = (
        _AStarSampler(lattice, seed, partial(get_completion, row))
        for row, seed in enumerate(seeds.tolist())
    )
    results = [
        (row, sample, lattice.piece[path], log_prob, log_inclusion)
        for row, sampler in enumerate(samplers)
        for sample, (path, log_prob, log_inclusion) in enumerate(sampler.top(samples))
    ]
    rows, sample_indices, pieces, log_probs, log_inclusions = map(list, zip(*results))
    ids = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, pieces)]), np.concatenate(pieces)
    )
    return pa.record_batch(
        {
            **dict(zip(chunk["kept"].type.names, chunk["kept"].take(rows).flatten())),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(_decode(vocabulary, ids), texts.take(rows)),
        }
    )


class _AStarSampler:
    """A* sampling over the segmentations of one text.

    Each queued set is defined by an earlier sample, a position and an edge: the segmentations that match the sample
    up to that position and then take the edge. Without an edge, it holds those that diverge at or after that position.
    ``get_completion(sample, start_unit)`` returns random edges for the remaining units, independent across samples.
    """

    def __init__(
        self,
        lattice: Lattice,
        seed: int,
        get_completion: Callable[[int, int], np.ndarray],
    ):
        self.lattice = lattice
        self.random = random.Random(seed)
        self.complete = get_completion
        self.paths: list[np.ndarray] = []
        # For each sample, the log probability of the path suffix starting at each position.
        self.remaining: list[np.ndarray] = []
        self.queue, self.arrivals = [], count()

    def top(self, k: int) -> list[tuple[np.ndarray, float, float]]:
        """Return (path, log probability, log inclusion probability) for the top ``k`` perturbed segmentations."""
        self._accept(self.complete(0, 0), 0, self._gumbel(0.0))
        while len(self.paths) < k and self.queue:
            neg_score, _, sample, position, edge = heapq.heappop(self.queue)
            if edge is None:
                self._split(sample, position, -neg_score)
            else:
                self._accept(
                    self._branch(self.paths[sample][:position], edge),
                    position + 1,
                    -neg_score,
                )
        threshold = -self.queue[0][0] if self.queue else -math.inf
        log_probs = [float(suffix_log_probs[0]) for suffix_log_probs in self.remaining]
        log_inclusions = (
            _gumbel_log_survival(log_prob - threshold) for log_prob in log_probs
        )
        return list(zip(self.paths, log_probs, log_inclusions))

    def _accept(self, path: np.ndarray, prefix_length: int, score: float) -> None:
        self.paths.append(path)
        self.remaining.append(suffix_log_probs := np.zeros(len(path) + 1))
        np.cumsum(self.lattice.log_prob[path[::-1]], out=suffix_log_probs[::-1][1:])
        for log_mass, *subset in self._leaving(len(self.paths) - 1, prefix_length):
            self._push(self._gumbel(log_mass, below=score), *subset)

    def _split(self, sample: int, position: int, score: float) -> None:
        """Split the set into alternative edges at ``position`` and later divergences. One subset inherits ``score``."""
        lattice = self.lattice
        sampled_edge = self.paths[sample][position]
        suffix_log_probs = self.remaining[sample]
        node = lattice.first_edge.searchsorted(sampled_edge, "right") - 1
        other_edges = (
            edge
            for edge in range(lattice.first_edge[node], lattice.first_edge[node + 1])
            if edge != sampled_edge
        )
        prefix_log_prob = suffix_log_probs[0] - suffix_log_probs[position]
        subsets = [
            (prefix_log_prob + lattice.log_prob[edge], sample, position, edge)
            for edge in other_edges
        ]
        subsets += self._leaving(sample, position + 1)
        best_subset = max(
            subsets, key=lambda subset: self._gumbel(subset[0]), default=None
        )
        for subset in subsets:
            self._push(
                (
                    score
                    if subset is best_subset
                    else self._gumbel(subset[0], below=score)
                ),
                *subset[1:],
            )

    def _leaving(self, sample: int, position: int) -> list[tuple]:
        """Return the set diverging from ``sample`` at or after ``position``, log probability first, if nonempty."""
        path_log_prob = self.remaining[sample][0]
        suffix_log_prob = self.remaining[sample][position]
        return (
            [
                (
                    path_log_prob
                    - suffix_log_prob
                    + math.log(-math.expm1(suffix_log_prob)),
                    sample,
                    position,
                    None,
                )
            ]
            if suffix_log_prob < 0
            else []
        )

    def _branch(self, prefix: np.ndarray, edge: int) -> np.ndarray:
        """Sample a path that starts with ``prefix`` followed by ``edge``."""
        lattice = self.lattice
        edges = [
            edge,
            *sample_remaining_path(lattice, lattice.target.item(edge), self.random),
        ]
        next_unit = np.count_nonzero(lattice.target[prefix] == 0) + 1
        return np.concatenate(
            [prefix, edges, self.complete(len(self.paths), next_unit)]
        )

    def _push(self, score: float, sample: int, position: int, edge: int | None) -> None:
        heapq.heappush(
            self.queue, (-score, next(self.arrivals), sample, position, edge)
        )

    def _gumbel(self, location: float, below: float = math.inf) -> float:
        """Sample from a Gumbel distribution truncated at the upper bound ``below``."""
        untruncated = location - math.log(self.random.expovariate(1.0) or math.ulp(0.0))
        return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that a Gumbel variable exceeds a threshold ``margin`` below its location."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
