"""Split a shard's posting lists into blocks of similar documents and search them using safe score upper bounds.

The layout follows Seismic (Bruch, Nardini, Rulli and Venturini, 2024), but without index pruning. Each long list is
clustered using some of its own documents as centroids. Each block stores a summary: the maximum impact of each term
across its documents, rounded up. The summary's score is an upper bound for every document in the block.

Each term has a position in the shard (``place``), in descending order of document frequency, and a summary is
truncated after its own list's term. This keeps the summaries of long lists short and is still safe: in the list of a
document's rarest query term, its block's summary covers all its other query terms. A document is therefore skipped
only if its full score is known to be below the threshold. Lists too short to split share one shard-level summary.

Impacts depend on the average document length, which changes as documents are added. Summaries do not need rebuilding:
no impact grows by a larger factor than that of a term with frequency 1, so the bounds are scaled by that factor.
"""

import heapq
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zvirka.llm.terms import NORMALIZATION_TABLE
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

POSTING_LISTS_SCHEMA = (
    "shard bigint, term binary, place int, n_docs int, top_impact int, members array<smallint>, tfs array<int>, "
    "block_sizes array<int>, summaries binary, doc_ids array<bigint>"
)
# Position of a shard's directory row, which has an empty term, the ``doc_ids``, and the document lengths in ``tfs``.
DIRECTORY_POSITION = -1
# Maximum number of lists per shard to split into blocks, which bounds the size of its summaries.
CUT_LISTS = 2_048
# Dimension of the random projections used to compare documents by cosine similarity.
SKETCH_SIZE = 128

# Quantization step that lets summaries store an impact (at most one million) in a single byte.
_UNIT = 3_922
_MAX_BUFFERED_LOOKUPS = 2**20
# Scaled bounds are floats, so this factor compensates for rounding error.
_SAFETY_MARGIN = 1 + 1e-9


class BM25Scorer(NamedTuple):
    """Integer BM25 for ``n_docs`` documents with ``n_terms`` total terms. ``k1`` is in tenths, ``b`` in percent."""

    n_docs: int
    n_terms: int
    k1: int
    b: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return, per document, the term frequency at which the impact is half its maximum, in thousandths."""
        relative_lengths = [
            self.b * length * self.n_docs // self.n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1 * (100 - self.b + np.array(relative_lengths, np.int64))


def _compute_impacts(tfs: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 10**9 * tfs // np.maximum(1_000 * tfs + damping, 1)


def index_shard(
    shard_id: int,
    docs: list[tuple[int | None, bytes]],
    scoring: BM25Scorer,
    block_docs: int,
) -> list[dict]:
    """Build ``POSTING_LISTS_SCHEMA`` columns for a shard's directory and posting lists. Empty if there are no terms."""
    tokens = pc.ascii_split_whitespace(
        pa.array([text.translate(NORMALIZATION_TABLE) for _, text in docs]).view(
            pa.string()
        )
    )
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    doc_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    if not len(doc_indices):
        return []
    terms = tokens.flatten().view(pa.binary()).filter(is_term).dictionary_encode()
    postings, tfs = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(docs) + doc_indices,
        return_counts=True,
    )
    term_ids, members = np.divmod(postings, len(docs))
    doc_lengths = np.bincount(doc_indices, minlength=len(docs))
    doc_freqs = np.bincount(term_ids)
    offsets = np.append(0, doc_freqs.cumsum())
    impacts = _compute_impacts(tfs, scoring.damping(doc_lengths)[members])

    terms_by_freq = np.argsort(-doc_freqs, kind="stable")
    positions = np.argsort(terms_by_freq)
    long_lists = terms_by_freq[
        : min(CUT_LISTS, np.count_nonzero(doc_freqs > block_docs))
    ]
    vectors = np.zeros((len(docs), len(long_lists)), np.uint8)
    in_long_list = positions[term_ids] < len(long_lists)
    vectors[members[in_long_list], positions[term_ids[in_long_list]]] = -(
        -impacts[in_long_list] // _UNIT
    )
    sketches = _compute_sketches(
        vectors, np.log((len(docs) + 1) / doc_freqs[long_lists])
    )
    block_sizes = [None] * len(doc_freqs)
    summaries = [None] * len(doc_freqs)
    for position, term_id in enumerate(long_lists):
        list_slice = slice(*offsets[term_id : term_id + 2])
        order, block_sizes[term_id] = _cluster_documents(
            sketches[members[list_slice]], block_docs
        )
        members[list_slice], tfs[list_slice] = (
            members[list_slice][order],
            tfs[list_slice][order],
        )
        blocks = np.split(members[list_slice], block_sizes[term_id].cumsum()[:-1])
        summaries[term_id] = b"".join(
            vectors[block, : position + 1].max(axis=0).tobytes() for block in blocks
        )

    directory = {
        "shard": [shard_id],
        "term": [b""],
        "place": [DIRECTORY_POSITION],
        "tfs": [doc_lengths],
    }
    return [
        directory | {"doc_ids": [[doc_id for doc_id, _ in docs]]},
        {
            "shard": np.full(len(doc_freqs), shard_id),
            "term": terms.dictionary,
            "place": positions,
            "n_docs": doc_freqs,
            "top_impact": np.maximum.reduceat(impacts, offsets[:-1]),
            "members": pa.ListArray.from_arrays(offsets, members),
            "tfs": pa.ListArray.from_arrays(offsets, tfs),
            "block_sizes": block_sizes,
            "summaries": summaries,
        },
    ]


def _compute_sketches(vectors: np.ndarray, idfs: np.ndarray) -> np.ndarray:
    projection = (
        np.random.default_rng(0).standard_normal((len(idfs), SKETCH_SIZE))
        * idfs[:, None]
    )
    sketches = vectors @ projection.astype(np.float32)
    return sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)


def _cluster_documents(
    sketches: np.ndarray, block_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each document to its most similar centroid. Return the new document order and the block sizes."""
    cluster_ids = (sketches @ sketches[::block_docs].T).argmax(axis=1)
    sizes = np.bincount(cluster_ids)
    return np.argsort(cluster_ids, kind="stable"), sizes[sizes > 0]


class TopKCollector:
    """Track the top ``k`` documents for a query and the number of documents scored."""

    def __init__(self, k: int):
        self.k, self.best, self.n_scored = k, [], 0

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top ``k``. Ties go to the smaller id."""
        return self.best[-1][0] if len(self.best) == self.k else 1

    def offer(self, hits: Iterable[tuple[int, int | None]]) -> None:
        """Merge ``(score, doc_id)`` pairs into the top ``k``."""
        self.best = heapq.nsmallest(
            self.k,
            [*self.best, *hits],
            lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )


class Shard:
    """A shard's directory and a subset of its posting lists, ordered by term position and indexed from 0.

    The directory's ``built_for`` is the ``BM25Scorer`` used to build the summaries. Searches can use any other scorer.
    """

    def __init__(self, batch: pa.RecordBatch, scoring: BM25Scorer):
        posting_lists = batch.slice(1)
        self.terms = posting_lists["term"]
        self.doc_ids = np.array(batch["doc_ids"][0].as_py(), object)
        doc_lengths = batch["tfs"][0].values.to_numpy()
        index_scorer = BM25Scorer(*batch["built_for"][0].as_py())
        self.damping = scoring.damping(doc_lengths)
        self.growth = np.max(
            (1_000 + index_scorer.damping(doc_lengths)) / (1_000 + self.damping)
        )
        self.places, self.top_impacts, doc_freqs = (
            posting_lists[name].to_numpy() for name in ("place", "top_impact", "n_docs")
        )
        self.members = posting_lists["members"].flatten().to_numpy().astype(np.int64)

        raw_summaries = posting_lists["summaries"].drop_null().to_pylist()
        self.summaries = [
            np.frombuffer(data, np.uint8).reshape(-1, position + 1)
            for data, position in zip(raw_summaries, self.places)
        ]
        n_blocks = [
            *map(len, self.summaries),
            *[1] * (len(doc_freqs) - len(raw_summaries)),
        ]
        self.first_blocks = np.cumsum([0, *n_blocks])
        self.block_starts = np.cumsum(
            [
                0,
                *posting_lists["block_sizes"].flatten().to_pylist(),
                *doc_freqs[len(raw_summaries) :].tolist(),
            ]
        )

        keys = (
            np.repeat(np.arange(len(doc_freqs)), doc_freqs) * len(self.doc_ids)
            + self.members
        )
        key_order = np.argsort(keys)
        self.keys = keys[key_order]
        self.tfs = posting_lists["tfs"].flatten().to_numpy().astype(np.int64)[key_order]

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Score blocks by descending upper bound until none reaches the threshold. ``list_ids`` must be ascending."""
        blocks, bounds = self._bounds(list_ids, weights, collector.threshold)
        pending = np.argsort(-bounds)
        batch_size = 4
        is_scored = np.zeros(len(self.doc_ids), bool)
        while len(pending := pending[bounds[pending] >= collector.threshold]):
            block_batch, pending, batch_size = (
                blocks[pending[:batch_size]],
                pending[batch_size:],
                2 * batch_size,
            )
            docs = np.unique(
                np.concatenate(
                    [
                        self.members[slice(*self.block_starts[block : block + 2])]
                        for block in block_batch
                    ]
                )
            )
            docs = docs[~is_scored[docs]]
            is_scored[docs] = True
            collector.n_scored += len(docs)
            for chunk in np.array_split(
                docs, 1 + len(docs) * len(list_ids) // _MAX_BUFFERED_LOOKUPS
            ):
                scores = self._scores(chunk, list_ids, weights)
                meets_threshold = scores >= collector.threshold
                collector.offer(
                    zip(
                        scores[meets_threshold].tolist(),
                        self.doc_ids[chunk[meets_threshold]],
                    )
                )

    def _bounds(
        self, list_ids: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks not pruned by the shard-level summary, and their score upper bounds."""
        shard_bounds = np.cumsum(weights * self.top_impacts[list_ids])
        blocks = []
        bounds = []
        for i in np.flatnonzero(self._widened(shard_bounds, weights) >= threshold):
            list_id, covered_terms = list_ids[i], slice(i + 1)
            blocks += range(*self.first_blocks[list_id : list_id + 2])
            if list_id < len(self.summaries):
                bounds.extend(
                    self.summaries[list_id][:, self.places[list_ids[covered_terms]]]
                    @ weights[covered_terms]
                    * _UNIT
                )
            else:
                bounds.append(shard_bounds[i])
        return np.array(blocks, np.int64), self._widened(
            np.array(bounds, np.int64), weights
        )

    def _widened(self, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scale stored bounds to remain valid for the current scorer. Stored impacts were rounded down by up to 1."""
        return (
            bounds
            if self.growth <= 1
            else (bounds + weights.sum()) * (self.growth * _SAFETY_MARGIN)
        )

    def _scores(
        self, docs: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        lookup_keys = list_ids[:, None] * len(self.doc_ids) + docs
        indices = np.minimum(self.keys.searchsorted(lookup_keys), len(self.keys) - 1)
        return weights @ _compute_impacts(
            np.where(self.keys[indices] == lookup_keys, self.tfs[indices], 0),
            self.damping[docs],
        )
