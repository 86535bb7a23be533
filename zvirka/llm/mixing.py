"""Sample a corpus to target weights by allocating a token budget over a hierarchy, such as domain, language and source.

Each node splits its budget among its children in proportion to their weights. A child that cannot fill its share is
capped at its capacity, and the shortfall is redistributed to its siblings by weight. Only the shortfall that the
siblings cannot cover moves to the parent's siblings, and so on up the tree.

Each leaf then orders its documents with a different seeded permutation per epoch and keeps the longest prefix of that
sequence that fits its budget. Only the last epoch is partial, so sampling reduces to one threshold per leaf. This
avoids fully sorting any leaf or shuffling any text. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zvirka.llm.expressions import row_key
from zvirka.operators.joins import equi_join
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: an expression for each document's ``node`` name, and weights relative to siblings.

    Weights are keyed by node name or by a full path such as ``("web", "en")``, which takes precedence. Unlisted nodes,
    including one with a null name, get ``default``. A weight of zero excludes a node and all its descendants.
    """

    name: str
    node: Column
    weights: Mapping[str | tuple[str | None, ...] | None, float] = field(
        default_factory=dict
    )
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.name} must not be negative")


@dataclass(frozen=True)
class Mixture:
    """The result of ``build_mixture``.

    ``draws`` has one row each time a document is sampled: a ``row`` struct of all its columns, and the zero-based
    ``epoch``. ``budgets`` has one row per leaf: its path, ``n_docs``, ``n_tokens`` and ``budget``.
    """

    draws: DataFrame
    budgets: DataFrame

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it was sampled."""
        return self.draws.select("row.*")


def build_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    token_count: Column,
    *,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    key: Column | None = None,
) -> Mixture:
    """Sample ``budget`` tokens, by default ``budget_share`` of the total, with at most ``max_epochs`` epochs per leaf.

    ``token_count`` gives each document's size. Order within an epoch is determined by ``seed`` and ``key``, which
    defaults to the id and text, so the result is independent of partitioning. Each leaf falls short of its budget by
    less than one document.

    A null node name is treated like any other. Null or negative sizes count as zero, and a leaf with no tokens yields
    no rows. Rows with equal keys, such as duplicates, are sampled or skipped together. A leaf's prefix ends at the
    first document that exceeds the remaining budget. Empty input produces an empty mixture. All columns are preserved
    in ``row``, regardless of name.
    """
    if not levels or max_epochs <= 0 or min(budget or 0, budget_share) < 0:
        raise ValueError(
            "mixing needs a level, a positive max_epochs and a budget that is not negative"
        )
    path_cols = [f"node_{depth}" for depth in range(len(levels))]
    sampling_cols = [
        level.node.cast("string").alias(name) for level, name in zip(levels, path_cols)
    ]
    sampling_cols.append(
        F.xxhash64(*(row_key() if key is None else [key])).alias("key")
    )
    sizes = materialize(
        docs.select(
            *sampling_cols,
            F.greatest(token_count.cast("bigint"), F.lit(0)).alias("size"),
        )
    )
    leaves = materialize(
        sizes.groupBy(path_cols).agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("n_tokens")
        )
    )
    if budget is None:
        budget = int(budget_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0))

    budgets = _allocate_leaf_budgets(leaves, levels, path_cols, budget, max_epochs)
    epoch_tokens = "greatest(n_tokens, 1)"
    epoch_cols = {
        "last_epoch": F.expr(f"budget DIV {epoch_tokens}"),
        "rest": F.expr(f"budget % {epoch_tokens}"),
    }
    budget_lookup = LookupTable(budgets.withColumns(epoch_cols), path_cols)
    sample_hash = F.xxhash64(F.lit(seed), "last_epoch", "key")
    cutoffs = _find_sampling_cutoffs(
        budget_lookup.join(sizes).filter("rest > 0").withColumn("lot", sample_hash),
        path_cols,
    )
    cutoff_lookup = LookupTable(
        equi_join(
            budget_lookup.table.select(*path_cols, "last_epoch"),
            cutoffs,
            path_cols,
            "left",
        ),
        path_cols,
    )

    n_draws = F.col("last_epoch") + F.coalesce(
        sample_hash < F.col("cut"), F.lit(False)
    ).cast("int")
    sampled = cutoff_lookup.join(
        docs.select(*sampling_cols, F.struct("*").alias("row"))
    ).filter(n_draws > 0)
    draws = sampled.select(
        "row", F.explode(F.sequence(F.lit(0), n_draws - 1)).alias("epoch")
    )
    level_cols = [
        F.col(name).alias(level.name) for level, name in zip(levels, path_cols)
    ]
    return Mixture(
        draws, budget_lookup.table.select(*level_cols, "n_docs", "n_tokens", "budget")
    )


def _allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    path_cols: list[str],
    total_budget: int,
    max_epochs: float,
) -> DataFrame:
    """Allocate ``total_budget`` top-down and return the leaves with a ``budget`` column."""
    weights = [
        _weight(level, path_cols[: depth + 1]) for depth, level in enumerate(levels)
    ]
    is_included = F.least(*weights, F.lit(1.0)) > 0
    capacities = leaves.withColumn(
        "capacity",
        F.when(is_included, F.floor(F.col("n_tokens") * max_epochs)).otherwise(0),
    )
    parents = None
    for depth, weight in enumerate(weights):
        totals = (
            F.sum(name).alias(name) for name in ("n_docs", "n_tokens", "capacity")
        )
        nodes = (
            capacities.groupBy(path_cols[: depth + 1])
            .agg(*totals)
            .withColumn("weight", weight)
        )
        if parents is None:
            nodes = nodes.withColumn("inherited", F.lit(float(total_budget)))
        else:
            nodes = equi_join(
                nodes,
                parents.select(*path_cols[:depth], F.col("budget").alias("inherited")),
                path_cols[:depth],
            )
        parents = _allocate_sibling_budgets(nodes, path_cols[:depth])
    return parents.select(
        *path_cols, "n_docs", "n_tokens", F.floor(F.round("budget", 3)).alias("budget")
    )


def _allocate_sibling_budgets(nodes: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each node, at the rate that exhausts the ``inherited`` budget.

    This is weighted water-filling: siblings saturate in order of capacity / weight. Each node's candidate rate assumes
    that exactly the preceding siblings are saturated, and the highest candidate is the correct rate.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    ordered_window = sibling_window.orderBy(
        F.try_divide("capacity", "weight"), "weight"
    )
    preceding_capacity = F.sum("capacity").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("capacity")
    preceding_weight = F.sum("weight").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
    remaining_weight = F.sum("weight").over(sibling_window) - preceding_weight
    with_rates = nodes.withColumn(
        "rate", F.try_divide(F.col("inherited") - preceding_capacity, remaining_weight)
    )
    rate = F.coalesce(F.max("rate").over(sibling_window), F.lit(0.0))
    return with_rates.withColumn("budget", F.least("capacity", rate * F.col("weight")))


def _weight(level: MixtureLevel, path_cols: list[str]) -> Column:
    weight = F.lit(float(level.default))
    for node_key, value in sorted(
        level.weights.items(), key=lambda item: isinstance(item[0], tuple)
    ):
        if isinstance(node_key, tuple) and len(node_key) != len(path_cols):
            raise ValueError(f"{node_key} is no path to a node of {level.name}")
        names = node_key if isinstance(node_key, tuple) else (node_key,)
        path_suffix = F.array(*(F.lit(name).cast("string") for name in names))
        weight = F.when(
            F.array(*path_cols[-len(names) :]) == path_suffix, float(value)
        ).otherwise(weight)
    return weight


def _find_sampling_cutoffs(candidates: DataFrame, path_cols: list[str]) -> DataFrame:
    """Return each leaf's ``cut``: the lowest hash (``lot``) at which the running total of ``size`` exceeds ``rest``.

    A leaf's n rows are aggregated into about sqrt(n) hash range buckets, and only the bucket that exhausts the budget
    is searched.
    """
    bucketed = candidates.withColumn(
        "band", F.expr("shiftright(lot, 63 - int(log2(n_docs) / 2))")
    )

    def find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy(*path_cols, "rest", order_col).agg(
            F.sum("size").alias("size")
        )
        preceding_tokens = F.sum("size").over(
            Window.partitionBy(path_cols).orderBy(order_col)
        ) - F.col("size")
        return (
            totals.withColumn("rest", F.col("rest") - preceding_tokens)
            .filter("rest >= 0 AND rest < size")
            .drop("size")
        )

    boundary_buckets = LookupTable(
        find_budget_boundary(bucketed, "band"), [*path_cols, "band"]
    )
    return find_budget_boundary(
        boundary_buckets.join(bucketed.drop("rest"), "inner"), "lot"
    ).selectExpr(*path_cols, "lot AS cut")
