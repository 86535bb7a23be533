"""Connected components of a graph given as a table of edges.

Each iteration finds the local components of bounded chunks of edges, then contracts every node into the root with the
lowest random priority across its chunks. Randomized contraction removes a constant fraction of the nodes per iteration,
even on a long chain (Bögeholz, Brand and Todor, 2020), so the number of iterations is logarithmic. A high-degree node
produces only one output row per chunk, so no task ever receives all of its edges.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.operators.skew import lookup_join
from zvirka.scratch import materialize
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of edges that a task holds in memory at a time.
CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return one row per ``node`` in ``edges`` with its ``component``, identified by a representative node.

    ``edges`` must have two columns of the same type. Edges with a null endpoint are ignored.
    """
    edges = edges.toDF("a", "b").dropna().distinct()
    node_type = edges.schema["a"].dataType.simpleString()
    levels = []
    for seed in itertools.count():
        prioritized = edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_lot", f"xxhash64({seed}, b) AS b_lot"
        )
        merge_fn = partial(_merge_chunks, chunk_edges=chunk_edges)
        roots = materialize(
            prioritized.mapInArrow(
                merge_fn, f"node {node_type}, root {node_type}, lot bigint"
            )
        )
        parents = materialize(
            roots.groupBy("node").agg(
                F.expr("min_by(root, lot) AS parent"),
                F.expr("min(root) != max(root) AS torn"),
            )
        )
        levels.append(parents.select("node", "parent"))
        if parents.filter("torn").isEmpty():
            break
        edges = materialize(_contract_edges(roots, levels[-1]))

    labels = levels.pop().toDF("node", "component")
    for parents in reversed(levels):
        propagated = lookup_join(parents, labels, {"parent": "node"}, "left")
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "parent").alias("component")
            )
        )
    return labels


def _contract_edges(roots: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the edges of the contracted graph, linking each node's parent to the parents of its roots."""
    parent_to_root = (
        roots.join(parents, "node")
        .select(F.col("parent").alias("a"), "root")
        .distinct()
    )
    parent_edges = lookup_join(parent_to_root, parents.toDF("root", "b"), "root")
    return (
        parent_edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_chunks(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_edges):
            batch_slice = batch.slice(offset, chunk_edges)
            if n_edges + batch_slice.num_rows > chunk_edges:
                yield _find_local_roots(pa.Table.from_batches(chunk))
                chunk, n_edges = [], 0
            chunk.append(batch_slice)
            n_edges += batch_slice.num_rows
    if chunk:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the node in its component with the lowest random priority (``lot``)."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate([edges["a_lot"], edges["b_lot"]])
    priority_order = np.argsort(priorities)
    a, b = np.split(np.argsort(priority_order)[codes], 2)
    root = np.arange(len(priorities))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(root),
            "lot": priorities[priority_order][root],
        }
    )
