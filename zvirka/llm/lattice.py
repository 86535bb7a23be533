"""Build and sample lattices of all SentencePiece segmentations of texts, with a probability on each edge.

A segmentation's probability is proportional to the product of its piece weights. Texts are split into *units* wherever
no piece can span two adjacent bytes, and the units are segmented independently. Within a unit, the next piece depends
only on the remaining bytes. A lattice therefore has one node per distinct unit suffix, shared across a batch of
texts, and node 0 is the end of a unit.

Processing is vectorised across all units, one byte or piece at a time. The rare unit longer than
``MAX_VECTORISED_BYTES``, such as one letter repeated thousands of times, falls back to a Python loop past that limit.
"""

import math
import random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from zvirka.llm.chunks import flatten_bytes
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_MARKER = "\u2581"
# Flattens the head of the Zipf distribution used for BPE vocabularies, which have no piece probabilities.
ZIPF_OFFSET = 10
MAX_VECTORISED_BYTES = 256


class Vocabulary(NamedTuple):
    """The bytes and log weight of each piece id, the byte fallback ids, and the prefix added to each text.

    The pieces form a trie. The transition ``steps[i]``, encoded as ``state * 256 + byte``, leads to state i + 1 and
    completes the piece ``completed[i]`` (-1 if none). ``cuts[a, b]`` is true if no piece has byte a followed by byte b.
    """

    surfaces: list[bytes]
    log_weights: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes
    steps: np.ndarray
    completed: np.ndarray
    cuts: np.ndarray


class Lattice(NamedTuple):
    """A lattice in CSR layout. Node n has the edges ``first_edge[n]:first_edge[n + 1]``, longest piece first.

    Each edge has a ``piece``, a ``target`` node and a ``log_prob`` conditional on its source node. ``cumulative`` holds
    the cumulative edge probabilities within each node.
    """

    first_edge: np.ndarray
    piece: np.ndarray
    target: np.ndarray
    log_prob: np.ndarray
    cumulative: np.ndarray


def load_vocabulary(model_file: str, alpha: float = 1.0) -> Vocabulary:
    """Load a model with byte fallback, weighting each piece by its probability to the power ``alpha``.

    Unigram models store these probabilities. BPE models, detected by their integer scores, only rank their pieces,
    so their probabilities are taken from a Zipf distribution.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(len(model))
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text"
        )
    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
    surfaces = [b""] * len(ids)
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])

    scores = np.array([model.get_score(i) for i in normal_ids])
    if (scores == np.round(scores)).all():
        zipf = 1 / (np.arange(len(normal_ids)) + ZIPF_OFFSET)
        scores = np.log(zipf / zipf.sum())
    log_weights = np.full(len(ids), alpha * (scores.min() - 10))
    log_weights[normal_ids] = alpha * scores

    transitions, terminal_pieces, can_split = {}, {}, np.ones((256, 256), bool)
    for i in normal_ids:
        surfaces[i] = surface = model.id_to_piece(i).replace(SPACE_MARKER, " ").encode()
        state = 0
        for byte in surface:
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        terminal_pieces[state] = i
    can_split[
        tuple(
            zip(*{pair for surface in surfaces for pair in zip(surface, surface[1:])})
        )
    ] = False
    prefix = b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
    terminal_pieces = np.array(
        [terminal_pieces.get(state, -1) for state in transitions.values()], np.int32
    )
    return Vocabulary(
        surfaces,
        log_weights,
        byte_ids,
        prefix,
        np.array(list(transitions)),
        terminal_pieces,
        can_split,
    )


def build_lattice(
    vocabulary: Vocabulary, units: pa.Array
) -> tuple[Lattice, np.ndarray]:
    """Build the lattice for the distinct, non-empty ``units`` and return it with each unit's start node."""
    nodes, level_offsets, start_nodes = _index_suffixes(units)
    source, target, piece = _build_edges(
        vocabulary, first_byte=nodes & 255, rest=nodes >> 8
    )
    degree = np.bincount(source, minlength=len(nodes))
    first_edge = np.append(0, np.cumsum(degree))

    log_weights = vocabulary.log_weights[piece]
    log_totals = np.zeros(len(nodes))
    for start, end in zip(level_offsets, level_offsets[1:]):
        edges = slice(first_edge[start], first_edge[end])
        log_weights[edges] += log_totals[target[edges]]
        log_totals[start:end] = np.logaddexp.reduceat(
            log_weights[edges], first_edge[start:end] - edges.start
        )
    _accumulate_weights_sequentially(
        level_offsets[-1],
        *map(memoryview, (first_edge, target, log_weights, log_totals)),
    )
    log_prob = log_weights - log_totals[source]

    cumulative = np.exp(log_prob)
    active_nodes = np.arange(len(nodes))
    for offset in range(1, degree.max()):
        active_nodes = active_nodes[degree[active_nodes] > offset]
        cumulative[first_edge[active_nodes] + offset] += cumulative[
            first_edge[active_nodes] + offset - 1
        ]
    cumulative[first_edge[2:] - 1] = np.inf
    return Lattice(first_edge, piece, target, log_prob, cumulative), start_nodes


def sample_paths(
    lattice: Lattice, start_nodes: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one path from each of ``start_nodes``, using only that path's seed.

    Returns the concatenated edges of all paths, and each path's start offset followed by the total edge count.
    """
    path_ids, nodes, steps = np.arange(len(start_nodes)), start_nodes, []
    lengths = np.zeros(len(start_nodes) + 1, np.int64)
    while len(path_ids) and len(steps) < MAX_VECTORISED_BYTES:
        seeds = splitmix64_step(seeds)
        draws = (seeds >> 11).view(np.int64) * 2.0**-53
        edges = lattice.first_edge[nodes]
        pending = np.flatnonzero(draws >= lattice.cumulative[edges])
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending[draws[pending] >= lattice.cumulative[next_edges]]
        steps.append((path_ids, edges))
        lengths[1:][path_ids] = len(steps)
        nodes = lattice.target[edges]
        active = np.flatnonzero(nodes > 0)
        path_ids, nodes, seeds = path_ids[active], nodes[active], seeds[active]
    tails = [
        sample_remaining_path(lattice, node, random.Random(seed))
        for node, seed in zip(nodes.tolist(), seeds.tolist())
    ]
    lengths[1:][path_ids] += np.array([len(tail) for tail in tails], np.int64)
    offsets = np.cumsum(lengths)
    paths = np.empty(offsets[-1], np.int64)
    for path_id, tail in zip(path_ids, tails):
        paths[offsets[path_id] + MAX_VECTORISED_BYTES : offsets[path_id + 1]] = tail
    for step, (path_ids, edges) in enumerate(steps):
        paths[step:][offsets[path_ids]] = edges
    return paths, offsets


def sample_remaining_path(lattice: Lattice, node: int, rng: random.Random) -> list[int]:
    """Sample a path from ``node`` to the end of its unit and return its edges."""
    edges = []
    while node:
        edge = lattice.first_edge.item(node)
        draw = rng.random()
        while draw >= lattice.cumulative.item(edge):
            edge += 1
        edges.append(edge)
        node = lattice.target.item(edge)
    return edges


def splitmix64_step(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator to each of the unsigned ``values``."""
    values = values + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ values >> 31


def _accumulate_weights_sequentially(
    start: int,
    first_edge: memoryview,
    target: memoryview,
    log_weights: memoryview,
    log_totals: memoryview,
):
    """From node ``start`` on, add each target's log total to its edge weight and store the log-sum-exp per node."""
    for node in range(start, len(log_totals)):
        first, end = first_edge[node], first_edge[node + 1]
        for edge in range(first, end):
            log_weights[edge] += log_totals[target[edge]]
        max_weight = max(log_weights[first:end])
        log_totals[node] = max_weight + math.log(
            sum(math.exp(value - max_weight) for value in log_weights[first:end])
        )


def _index_suffixes(units: pa.Array) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Assign node ids to distinct suffixes in length order, encoding each as ``tail_node * 256 + first_byte``.

    Suffixes longer than ``MAX_VECTORISED_BYTES`` come last, grouped by unit. Also returns the first node id for each
    length up to that limit, followed by that of the first longer suffix, and the start node of each unit.
    """
    data, offsets = flatten_bytes(units)
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    ends = offsets[1:][longest_first]
    current_nodes = np.zeros(len(units), np.int64)
    nodes = [np.zeros(1, np.int64)]
    level_offsets = [1]
    for length, n in enumerate(
        len(units) - np.cumsum(np.bincount(lengths))[:-1][:MAX_VECTORISED_BYTES], 1
    ):
        codes, unique_suffixes = pd.factorize(
            current_nodes[:n] << 8 | data[ends[:n] - length]
        )
        current_nodes[:n] = level_offsets[-1] + codes
        nodes.append(unique_suffixes)
        level_offsets.append(level_offsets[-1] + len(unique_suffixes))
    n_nodes = level_offsets[-1]
    for i, unit in enumerate(
        longest_first[: np.count_nonzero(lengths > MAX_VECTORISED_BYTES)]
    ):
        head = data[offsets[unit] : ends[i] - MAX_VECTORISED_BYTES][::-1]
        nodes.append(
            np.append(current_nodes[i], n_nodes + np.arange(len(head) - 1)) << 8 | head
        )
        n_nodes += len(head)
        current_nodes[i] = n_nodes - 1
    start_nodes = np.empty_like(current_nodes)
    start_nodes[longest_first] = current_nodes
    return np.concatenate(nodes), level_offsets, start_nodes


def _build_edges(
    vocabulary: Vocabulary, first_byte: np.ndarray, rest: np.ndarray
) -> list[np.ndarray]:
    """Return the source, target and piece of every edge by traversing the trie from all nodes at once."""
    transitions = pd.Index(vocabulary.steps)
    edge_batches = []
    source = target = np.arange(1, len(rest))
    state = np.zeros_like(source)
    needs_fallback = np.arange(len(rest)) > 0
    while len(source):
        transition = transitions.get_indexer(state << 8 | first_byte[target])
        matched = np.flatnonzero(transition >= 0)
        source = source[matched]
        target = rest[target[matched]]
        transition = transition[matched]
        terminal = np.flatnonzero(vocabulary.completed[transition] >= 0)
        edge_batches.append(
            (
                source[terminal],
                target[terminal],
                vocabulary.completed[transition[terminal]],
            )
        )
        needs_fallback[source[terminal]] = False
        active = np.flatnonzero(target > 0)
        source = source[active]
        target = target[active]
        state = transition[active] + 1
    fallback_nodes = np.flatnonzero(needs_fallback)
    edge_batches.append(
        (
            fallback_nodes,
            rest[fallback_nodes],
            vocabulary.byte_ids[first_byte[fallback_nodes]],
        )
    )
    columns = [np.concatenate(values) for values in zip(*reversed(edge_batches))]
    sort_order = np.argsort(columns[0], kind="stable")
    return [values[sort_order] for values in columns]
