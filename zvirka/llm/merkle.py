"""Build a Merkle manifest of a corpus: a root digest covering all rows, and a short inclusion proof for each row.

The rows of each group, such as a language, form the leaves of a tree, ordered by id. The roots of these trees, the
*subroots*, are the leaves of a top-level tree. Until one node remains, every ``fanout`` consecutive nodes (possibly
fewer at the end of a level) are hashed into a parent: the SHA-256 of their concatenated hex digests.

The leaves are split into aligned partitions, each of which hashes its own subtree. The upper levels are computed by a
butterfly exchange. In each round, partitions whose indices differ in one base-``fanout`` digit exchange their current
roots, and each computes the parent hash independently. The roots a partition receives form the upper part of its
proofs, so no top-down pass is needed and no task handles more than ``fanout`` roots at a time. The rounds run first
within each tree and then across trees.

A manifest stores one digest per row. Proofs are about as large as the texts, so they are generated only where they are
used. Neither proofs nor texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.llm.expressions import row_key
from zvirka.operators.lookup import LookupTable
from zvirka.operators.ordering import rank_within, with_preceding_sum
from zvirka.operators.skew import lookup_join
from zvirka.scratch import materialize, materialize_all
from zvirka.sources.files import replace_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
PARTITION_LEAVES = 4_096

_PARTITION = ["tree", "part"]


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as the string ``<byte length>:<value>``, or ``-`` if null."""
    values = (column(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from ``leaf``. Each ``proof`` step has the concatenated siblings ``before`` and ``after`` a node."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """Stores each row's digest and position in ``leaves``, and the roots and upper proof steps in ``partitions``."""

    leaves: DataFrame
    partitions: DataFrame
    fields: Sequence[str]
    fanout: int

    def root(self) -> str | None:
        """Return the root digest, or None if the corpus is empty."""
        return next((row.root for row in self.partitions.select("root").head(1)), None)

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for ``compute_root_from_proof``."""
        return self._prove(self.leaves, "doc_id", "leaf")

    def proofs_of(self, docs: DataFrame) -> DataFrame:
        """Return the ``proofs`` of rows whose ``doc_id`` is in ``docs``, hashing only the partitions that contain them.

        Requested ids are deduplicated, a null id matches rows with a null id, and unknown ids return no rows.
        """
        id_lookup = LookupTable(docs.select(row_key()[0]).distinct(), "doc_id")
        partition_lookup = LookupTable(
            id_lookup.join(self.leaves, "semi").select(_PARTITION).distinct(),
            _PARTITION,
        )
        return id_lookup.join(
            self._prove(partition_lookup.join(self.leaves, "semi"), "doc_id", "leaf"),
            "semi",
        )

    def verify(self, docs: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Return ``proofs`` with ``found`` (the row's actual digest in ``docs``), ``folded_root`` and ``verified``.

        A row is verified if its recomputed root equals ``trusted_root``, which defaults to the manifest's root. A row
        missing from ``docs`` has a null ``found``, a row missing from the manifest has only ``found`` and its id, and
        both fail verification. Rows with duplicate or null ids are paired in digest order, so changing one may cause
        the others to fail too.
        """
        actual = materialize(
            docs.select(
                row_key()[0], leaf_digest(self.fields).alias("found"), _tie_breaker()
            )
        )
        actual = rank_within(actual, ["doc_id"], ["found", "tie"]).selectExpr(
            "struct(doc_id, rank) AS key", "found"
        )
        expected = rank_within(self.leaves, ["doc_id"], ["leaf", "tree", "position"])
        joined = expected.withColumn("key", F.struct("doc_id", "rank")).join(
            actual, "key", "full"
        )
        joined = materialize(
            joined.select("key.doc_id", *_PARTITION, "position", "leaf", "found")
        )

        with_proofs = self._prove(
            joined.filter("leaf IS NOT NULL"), "doc_id", "leaf", "found"
        )
        not_in_manifest = joined.filter("leaf IS NULL").select("doc_id", "found")
        root = F.col("root") if trusted_root is None else F.lit(trusted_root)
        return (
            with_proofs.withColumn(
                "folded_root", compute_root_from_proof(F.col("found"), F.col("proof"))
            )
            .unionByName(not_in_manifest, allowMissingColumns=True)
            .withColumn("verified", (F.col("folded_root") == root).eqNullSafe(True))
        )

    def save(self, path: str) -> None:
        """Write the manifest as Parquet tables under ``path``, to be read by ``load_manifest``."""
        spark = self.leaves.sparkSession
        settings = (
            spark.range(0, 1, 1, 1)
            .select(F.lit(list(self.fields)), F.lit(self.fanout))
            .toDF("fields", "fanout")
        )

        def write_tables(folder: str) -> None:
            for name, table in (
                ("leaves", self.leaves),
                ("partitions", self.partitions),
                ("settings", settings),
            ):
                table.write.parquet(f"{folder}/{name}")

        replace_folder(spark, path, write_tables)

    def _prove(self, leaves: DataFrame, *carried: str) -> DataFrame:
        node_idx = "int(place DIV level.span)"
        child_idx = f"{node_idx} % {self.fanout}"
        offsets = range(1, self.fanout)
        left_siblings = ", ".join(
            f"if({child_idx} >= {offset}, level.nodes[{node_idx} - {offset}], NULL)"
            for offset in reversed(offsets)
        )
        right_siblings = ", ".join(
            f"if({child_idx} < {self.fanout - offset}, get(level.nodes, {node_idx} + {offset}), NULL)"
            for offset in offsets
        )
        step_expr = f"named_struct('before', concat_ws('', {left_siblings}), 'after', concat_ws('', {right_siblings}))"
        proof_expr = f"named_struct('member', member, 'proof', transform(lower, level -> {step_expr}) || upper)"
        level_expr = (
            f"named_struct('nodes', nodes, 'span', int(pow({self.fanout}, depth)))"
        )
        return (
            _subtrees(leaves, carried, self.partitions, self.fanout)
            .withColumn(
                "lower",
                F.expr(
                    f"transform(slice(levels, 1, height), (nodes, depth) -> {level_expr})"
                ),
            )
            .selectExpr(
                "subroot",
                "root",
                f"inline(transform(members, (member, place) -> {proof_expr}))",
            )
            .select(*(f"member.{name}" for name in carried), "subroot", "root", "proof")
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = "lang",
    *,
    fanout: int = FANOUT,
    partition_leaves: int = PARTITION_LEAVES,
) -> Manifest:
    """Hash each row's ``fields`` into one Merkle tree per ``group_col`` value, and combine them in bytewise group order.

    The partition size is the largest power of ``fanout`` not above ``partition_leaves``. It does not affect any digest.

    Null and empty strings hash differently, and texts are never truncated. Null groups and ids sort first. Rows with
    equal ids are ordered by digest, and duplicate rows are separate leaves. A single leaf is its own subroot, and a
    single subroot is the root. Empty input produces a manifest with no leaves or root. Other columns are ignored,
    regardless of name.
    """
    if not 2 <= fanout <= partition_leaves:
        raise ValueError("fanout must be at least 2 and at most partition_leaves")
    *spans, partition_size = _level_spans(partition_leaves + 1, fanout)
    group_key = column(group_col).cast("string").alias("group")
    hashed = materialize(
        docs.select(
            row_key()[0], group_key, leaf_digest(fields).alias("leaf"), _tie_breaker()
        )
    )

    trees = with_preceding_sum(
        materialize(hashed.groupBy("group").count()), [], ["group"], "1", "tree"
    )
    height = " + ".join(f"int(count > {span})" for span in spans)
    n_parts = f"(count - 1) DIV {partition_size} + 1"
    trees = materialize(
        trees.selectExpr(
            "group", "tree", f"{n_parts} AS n_parts", f"{height} AS height"
        )
    )
    n_trees, max_parts = trees.selectExpr(
        "count(*)", "coalesce(max(n_parts), 0)"
    ).first()
    with_positions = with_preceding_sum(
        lookup_join(hashed, trees, "group"),
        ["tree"],
        ["doc_id", "leaf", "tie"],
        "1",
        "position",
    )
    leaves, layout = materialize_all(
        with_positions.selectExpr(
            "doc_id",
            "tree",
            f"position DIV {partition_size} AS part",
            "position",
            "leaf",
        ),
        trees.selectExpr(
            "*", f"{n_trees}L AS n_trees", "explode(sequence(0L, n_parts - 1)) AS part"
        ),
    )

    empty_proof = (
        "cast(array() AS array<struct<before: string, after: string>>) AS upper"
    )
    subtrees = _subtrees(leaves, ["leaf"], layout, fanout)
    roots = materialize(
        subtrees.selectExpr(*layout.columns, "levels[height][0] AS root", empty_proof)
    )
    for span in _level_spans(max_parts, fanout):
        partners = _find_exchange_partners(roots, "part", span, fanout).withColumn(
            "from_tree", F.col("tree")
        )
        roots = _exchange_roots(roots, partners)
    roots = roots.withColumn("subroot", F.col("root"))
    partition_counts = trees.selectExpr("tree AS from_tree", "n_parts AS width")
    for span in _level_spans(n_trees, fanout):
        partners = lookup_join(
            _find_exchange_partners(roots, "tree", span, fanout),
            partition_counts,
            "from_tree",
        )
        roots = _exchange_roots(
            roots, partners.withColumn("from_part", F.expr("part % width"))
        )
    return Manifest(leaves, roots.drop("n_parts", "n_trees"), fields, fanout)


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by ``Manifest.save``."""
    *tables, settings = (
        spark.read.parquet(f"{path}/{name}")
        for name in ("leaves", "partitions", "settings")
    )
    return Manifest(*tables, *settings.first())


def _tie_breaker() -> Column:
    """Return an id that distinguishes duplicate rows once materialized. Assignment order does not affect results."""
    return F.monotonically_increasing_id().alias("tie")


def _level_spans(count: int, fanout: int) -> Iterator[int]:
    """Yield the powers of ``fanout`` less than ``count``: the number of items per node at each level below the root."""
    span = 1
    while span < count:
        yield span
        span *= fanout


def _subtrees(
    leaves: DataFrame, carried: Sequence[str], partitions: DataFrame, fanout: int
) -> DataFrame:
    """Add each partition's sorted ``members`` and its ``levels`` of digests, from the leaves up to its ``height``."""
    sorted_members = F.sort_array(F.collect_list(F.struct("position", *carried)))
    members = leaves.groupBy(_PARTITION).agg(sorted_members.alias("members"))
    children = ", ".join(
        f"get(element_at(levels, -1), first + {child_idx})"
        for child_idx in range(fanout)
    )
    start_indices = f"sequence(0, size(element_at(levels, -1)) - 1, {fanout})"
    append_level_expr = f"array_append(levels, transform({start_indices}, first -> sha2(concat_ws('', {children}), 256)))"
    initial_levels = "cast(array(members.leaf) AS array<array<string>>)"
    levels = F.expr(
        f"aggregate(array_repeat(0, height), {initial_levels}, (levels, unused) -> {append_level_expr})"
    )
    return members.join(partitions, _PARTITION).withColumn("levels", levels)


def _find_exchange_partners(
    roots: DataFrame, axis: str, span: int, fanout: int
) -> DataFrame:
    """Return a row per partition and sibling ``node`` (including its ``own``), with the partner in ``from_<axis>``.

    The partner is the partition at the same offset under the sibling node. The last node of a level may cover fewer
    than ``span`` items, in which case the offset wraps around and partners are assigned round-robin.
    """
    first_sibling = f"own - own % {fanout}"
    count_col = f"n_{axis}s"
    return (
        roots.selectExpr(
            "*", f"{axis} DIV {span} AS own", f"{count_col} > {span} AS climbs"
        )
        .selectExpr(
            "*",
            f"explode(sequence({first_sibling}, least({first_sibling} + {fanout - 1}, ({count_col} - 1) DIV {span}))) AS node",
        )
        .selectExpr(
            "*",
            f"node * {span} + {axis} % {span} % least({span}, {count_col} - node * {span}) AS from_{axis}",
        )
    )


def _exchange_roots(roots: DataFrame, partners: DataFrame) -> DataFrame:
    """Run one exchange round: each partition appends its partners' roots to its proof and computes the parent hash."""
    partner_roots = roots.selectExpr(
        "tree AS from_tree", "part AS from_part", "root AS heard"
    )

    def concat_siblings(comparison: str) -> str:
        return f"array_join(sort_array(collect_list(struct(node, heard)) FILTER (WHERE node {comparison} own)).heard, '')"

    steps = (
        lookup_join(partners, partner_roots, ["from_tree", "from_part"])
        .groupBy(*roots.columns, "climbs")
        .agg(
            F.expr(
                f"named_struct('before', {concat_siblings('<')}, 'after', {concat_siblings('>')}) AS step"
            )
        )
        .withColumn("steps", F.expr("array_repeat(step, int(climbs))"))
    )
    updated_cols = {
        "root": compute_root_from_proof(F.col("root"), F.col("steps")),
        "upper": F.concat("upper", "steps"),
    }
    return materialize(steps.withColumns(updated_cols).select(roots.columns))
