"""Greedy one-to-one matching of two tables by edit distance between names.

The result is equivalent to sorting all candidate pairs by distance, left id and right id, and accepting each pair
whose rows are both still unmatched. Row-level candidate pairs are never enumerated, though. Rows with the same name
are interchangeable and are consumed in id order, so matching operates on names, each with a queue of rows:

* Exact matches are paired by rank.
* The remaining names form connected components. A component within the size limit is solved in a single task.
* A larger component is reduced by joins that accept the pairs no competing name can displace. With one hot name on
  each side, this takes a few iterations regardless of their row counts.
* When the ids of several hot names interleave, these joins make little progress. The left rows are then partitioned
  into id ranges that run speculatively in parallel, each using an estimate of how many rows of each right name the
  preceding ranges will consume. The actual counts become the next estimate. All ranges before the first incorrect
  estimate are final, so each iteration finalizes at least one.
"""

import heapq
import itertools
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zvirka.operators.components import connected_components
from zvirka.operators.near_pairs import find_fuzzy_pairs
from zvirka.operators.ordering import rank_within, with_preceding_sum
from zvirka.operators.skew import lookup_join
from zvirka.scratch import materialize, materialize_all, new_scratch_path
from zvirka.sources.batches import BatchTable
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum size (rows plus edges) of a connected component that is solved in a single task.
GROUP_LIMIT = 200_000
# Small components are batched, with roughly this many rows and edges per Python UDF call.
CALL_SIZE = 20_000

_PAIRS = "left_id bigint, right_id bigint, distance int, right_name string"


def assign_one_to_one(
    left: DataFrame,
    right: DataFrame,
    max_distance: int = 2,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return the matched pairs as ``left_id``, ``right_id`` and ``distance``.

    Each input must have two columns: a unique integer id and a name. Null names never match.
    """
    tagged_dfs = [
        df.toDF("id", "name").selectExpr(
            "bigint(id) AS id", "name", f"{is_left} AS is_left"
        )
        for df, is_left in ((left, True), (right, False))
    ]
    rows = materialize(tagged_dfs[0].union(tagged_dfs[1])).filter("name IS NOT NULL")
    ranked = rank_within(rows, ["name", "is_left"], ["id"])
    aligned = materialize(
        ranked.groupBy("name", "rank").agg(
            F.expr("max(if(is_left, id, NULL)) AS left_id"),
            F.expr("max(if(is_left, NULL, id)) AS right_id"),
        )
    )
    is_matched = F.col("left_id").isNotNull() & F.col("right_id").isNotNull()
    matches = [
        aligned.filter(is_matched).selectExpr("left_id", "right_id", "0 AS distance")
    ]

    # After exact matching, each name has unmatched rows on at most one side.
    unmatched = aligned.filter(~is_matched).selectExpr(
        "coalesce(left_id, right_id) AS id", "name", "right_id IS NULL AS is_left"
    )
    names = materialize(unmatched.select("name", "is_left").distinct())
    left_names = names.filter("is_left").selectExpr("name AS left_name")
    right_names = names.filter("NOT is_left").selectExpr("name AS right_name")
    edges = materialize(
        find_fuzzy_pairs(
            left_names, right_names, "left_name", "right_name", max_distance
        )
    )
    use_joins = True
    while not edges.isEmpty():
        items = materialize(_group_by_component(unmatched, edges))
        matches.append(_assign_in_tasks(items.filter(F.col("size") <= group_limit)))
        oversized = items.filter(F.col("size") > group_limit)
        if oversized.isEmpty():
            break
        if not use_joins:
            matches.append(_assign_by_ranges(oversized, max_distance, group_limit))
            break
        unmatched = oversized.filter("id IS NOT NULL").select(unmatched.columns)
        edges = oversized.filter("id IS NULL").select(edges.columns)
        for proposer_side in ("left", "right"):
            matches.append(
                materialize(_unrivalled_pairs(unmatched, edges, proposer_side))
            )
            unmatched, edges = _remove_matched(unmatched, edges, matches[-1])
        use_joins = matches[-2].count() + matches[-1].count() >= group_limit
    return reduce(
        DataFrame.unionByName, (pairs.drop("right_name") for pairs in matches)
    )


def _group_by_component(unmatched: DataFrame, edges: DataFrame) -> DataFrame:
    """Union the edges with the unmatched rows that have candidates, adding their ``component`` and its ``size``."""
    components = connected_components(
        edges.select("left_name", "right_name")
    ).withColumnRenamed("node", "name")
    items = unmatched.unionByName(
        edges.withColumn("name", F.col("left_name")), allowMissingColumns=True
    )
    name_counts = items.groupBy("name").count()
    sizes = (
        name_counts.join(components, "name")
        .groupBy("component")
        .agg(F.sum("count").alias("size"))
    )
    return lookup_join(items, lookup_join(components, sizes, "component"), "name")


def _assign_in_tasks(items: DataFrame) -> DataFrame:
    n_batches = max(
        items.count() // CALL_SIZE, items.sparkSession.sparkContext.defaultParallelism
    )
    batches = items.selectExpr(
        f"pmod(xxhash64(component), {n_batches}) AS call",
        "id",
        "name",
        "right_name",
        "distance",
    )
    return batches.groupBy("call").applyInArrow(_assign_greedily, _PAIRS)


def _assign_by_ranges(
    items: DataFrame, max_distance: int, range_size: int
) -> DataFrame:
    """Match the left rows of each ``component`` in ascending id ranges, one distance at a time.

    Each left row adds one item to its task, plus at most one edge and one right row per candidate name. Ranges are
    sized to total about ``range_size`` items.
    """
    spark = items.sparkSession
    matches = BatchTable(spark, new_scratch_path(spark, "pairs"), _PAIRS)
    batch_ids = itertools.count()
    unmatched = items.filter("id IS NOT NULL").select(
        "component", "name", "id", "is_left"
    )
    edges = items.filter("id IS NULL").select(
        "component", "name", "left_name", "right_name", "distance"
    )
    for distance in range(1, max_distance + 1):
        if distance > 1:
            unmatched, edges = _remove_matched(unmatched, edges, matches.read())
        merged_edges, right_rows = _merge_equivalent_names(
            edges.filter(F.col("distance") == distance), unmatched.filter("NOT is_left")
        )
        costs = merged_edges.groupBy("name").agg(F.expr("1 + 2 * count(*) AS cost"))
        left_rows = with_preceding_sum(
            lookup_join(unmatched.filter("is_left"), costs, "name"),
            ["component"],
            ["id"],
            "cost",
            "spent",
        )
        left_rows = materialize(
            left_rows.selectExpr(
                "component", "name", "id", f"spent DIV {range_size} AS turn"
            )
        )
        for pairs in _iter_finalized_pairs(left_rows, merged_edges, right_rows):
            matches.write(next(batch_ids), pairs)
    return matches.read()


def _merge_equivalent_names(
    edges: DataFrame, right_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge right names that have the same neighbors into one representative, and ``rank`` their rows together.

    These rows are consumed in id order regardless of name, and their combined count per range is easy to estimate.
    """
    neighbors = edges.groupBy("right_name").agg(
        F.sort_array(F.collect_list("name")).alias("partners")
    )
    name_mapping = materialize(
        neighbors.selectExpr(
            "right_name", "min(right_name) OVER (PARTITION BY partners) AS pool"
        )
    )
    rows = lookup_join(right_rows, name_mapping, {"name": "right_name"}).selectExpr(
        "pool AS right_name", "id"
    )
    ranked = rank_within(rows, ["right_name"], ["id"]).sortWithinPartitions("rank")
    return materialize_all(
        edges.join(name_mapping.filter("right_name = pool"), "right_name", "semi"),
        ranked,
    )


def _iter_finalized_pairs(
    left_rows: DataFrame, edges: DataFrame, right_rows: DataFrame
) -> Iterator[DataFrame]:
    """Yield the pairs finalized by each iteration, which runs enough ranges (``turn``) to saturate the cluster."""
    parallelism = 4 * int(
        left_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_edges = materialize(
        left_rows.groupBy("turn", "name").count().join(edges, "name")
    )
    demand = range_edges.groupBy("component", "turn", "right_name").agg(
        F.sum("count").alias("n_wanted")
    )
    cursors = right_rows.groupBy("right_name").agg(
        F.expr("0L AS n_used"), F.count("*").alias("n_rows")
    )
    demand, cursors = materialize_all(demand, cursors)
    consumed = demand.selectExpr("turn", "right_name", "0L AS n_taken").limit(0)
    next_range = 0
    preceding_window = (
        Window.partitionBy("right_name")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_offset = F.least(
        F.col("n_used") + F.coalesce(F.sum("n_taken").over(preceding_window), F.lit(0)),
        "n_rows",
    )
    while True:
        pending = demand.filter(F.col("turn") >= next_range).join(
            cursors.filter("n_used < n_rows"), "right_name"
        )
        next_range = pending.agg(F.min("turn")).first()[0]
        if next_range is None:
            return
        is_active = F.col("turn").between(next_range, next_range + parallelism - 1)
        estimates = (
            pending.filter(is_active)
            .join(consumed, ["turn", "right_name"], "left")
            .withColumn("start", start_offset)
        )
        estimates = materialize(estimates.drop("n_taken"))
        pairs = materialize(
            _serve_ranges(
                left_rows.filter(is_active),
                range_edges.filter(is_active),
                estimates,
                right_rows,
            )
        )
        consumed = pairs.groupBy("turn", "right_name").agg(
            F.count("*").alias("n_taken")
        )
        actuals = estimates.join(consumed, ["turn", "right_name"], "left").withColumn(
            "true_start", start_offset
        )
        first_mismatch = (
            actuals.filter("start != true_start").agg(F.min("turn")).first()[0]
        )
        next_range = (
            next_range + parallelism if first_mismatch is None else first_mismatch
        )
        finalized = pairs.filter(F.col("turn") < next_range)
        yield finalized
        cursor_updates = cursors.join(
            finalized.groupBy("right_name").count(), "right_name", "left"
        )
        cursors = materialize(
            cursor_updates.selectExpr(
                "right_name", "n_used + coalesce(count, 0) AS n_used", "n_rows"
            )
        )


def _serve_ranges(
    left_rows: DataFrame, edges: DataFrame, estimates: DataFrame, right_rows: DataFrame
) -> DataFrame:
    """Match each range against as many rows per right name as it could consume, from the estimated ``start``."""
    rank_bounds = estimates.filter("start < n_rows").withColumn(
        "last", F.expr("least(start + n_wanted, n_rows) - 1")
    )
    pruned_rows = right_rows.filter(
        F.col("rank").between(*rank_bounds.agg(F.min("start"), F.max("last")).first())
    )
    candidates = (
        rank_bounds.selectExpr(
            "component", "turn", "right_name", "explode(sequence(start, last)) AS rank"
        )
        .join(pruned_rows.hint("merge"), ["right_name", "rank"])
        .selectExpr("component", "turn", "id", "right_name AS name")
    )
    rows = left_rows.select(candidates.columns).union(candidates)
    items = rows.unionByName(edges.drop("left_name", "count"), allowMissingColumns=True)
    return items.groupBy("component", "turn").applyInArrow(
        _assign_range, f"{_PAIRS}, turn bigint"
    )


def _assign_range(items: pa.Table) -> pa.Table:
    pairs = _assign_greedily(items)
    return pairs.append_column("turn", pa.repeat(items["turn"][0], pairs.num_rows))


def _assign_greedily(items: pa.Table) -> pa.Table:
    """For each distance, ascending, pair unmatched left rows in id order with their lowest available right id."""
    queues = defaultdict(deque)
    neighbors_by_distance = defaultdict(lambda: defaultdict(list))
    columns = (
        items.sort_by("id").select(["id", "name", "right_name", "distance"]).to_pydict()
    )
    for row_id, name, right_name, distance in zip(*columns.values(), strict=True):
        if row_id is None:
            neighbors_by_distance[distance][name].append(right_name)
        else:
            queues[name].append(row_id)
    pairs = []
    for distance, neighbors in sorted(neighbors_by_distance.items()):
        heap = sorted((queues[name][0], name) for name in neighbors if queues[name])
        while heap:
            _, name = heapq.heappop(heap)
            best = min(
                filter(queues.get, neighbors[name]),
                key=lambda neighbor: queues[neighbor][0],
                default=None,
            )
            if best is not None:
                pairs.append(
                    (queues[name].popleft(), queues[best].popleft(), distance, best)
                )
                if queues[name]:
                    heapq.heappush(heap, (queues[name][0], name))
    pair_type = pa.struct(
        {
            "left_id": "int64",
            "right_id": "int64",
            "distance": "int32",
            "right_name": "string",
        }
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))


def _unrivalled_pairs(
    unmatched: DataFrame, edges: DataFrame, proposer_side: str
) -> DataFrame:
    """Return pairs that the greedy matching is guaranteed to accept.

    Each name on ``proposer_side`` pairs its rows with its candidates, best first. These proposals are accepted until
    the first candidate for which a competing name has higher priority. The best remaining pair is always accepted.
    """
    other_side = "right" if proposer_side == "left" else "left"
    edges = edges.selectExpr(
        f"{proposer_side}_name AS chooser", f"{other_side}_name AS name", "distance"
    )
    proposers = unmatched.filter(
        F.col("is_left") == (proposer_side == "left")
    ).selectExpr("name AS chooser", "id AS own_id")
    min_ids = proposers.groupBy("chooser").agg(F.min("own_id").alias("own_id"))
    priorities = edges.join(min_ids, "chooser").selectExpr(
        "chooser", "name", "distance", "struct(distance, own_id) AS claim"
    )
    # Each window partition is bounded by the number of spellings within a few edits of the name.
    window_sql = "OVER (PARTITION BY name ORDER BY claim ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    best = f"min(claim) {window_sql}"
    second_best = f"nth_value(claim, 2) {window_sql}"
    competitors = priorities.selectExpr(
        "chooser",
        "name",
        "distance",
        f"if(claim = {best}, {second_best}, {best}) AS rival",
    )
    candidates = rank_within(
        materialize(lookup_join(unmatched, competitors, "name")),
        ["chooser"],
        ["distance", "id"],
    )
    proposals = materialize(
        candidates.join(
            rank_within(proposers, ["chooser"], ["own_id"]), ["chooser", "rank"]
        )
    )
    cutoffs = (
        proposals.filter("rival < struct(distance, own_id)")
        .groupBy("chooser")
        .agg(F.min("rank").alias("first_lost"))
    )
    accepted = lookup_join(proposals, cutoffs, "chooser", "left").filter(
        "first_lost IS NULL OR rank < first_lost"
    )
    return accepted.selectExpr(
        f"own_id AS {proposer_side}_id", f"id AS {other_side}_id", "distance"
    )


def _remove_matched(
    unmatched: DataFrame, edges: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows not matched in ``pairs``, and the edges whose names both still have unmatched rows."""
    matched_ids = pairs.selectExpr(
        "stack(2, left_id, true, right_id, false) AS (id, is_left)"
    )
    unmatched = materialize(unmatched.join(matched_ids, ["id", "is_left"], "anti"))
    names = unmatched.select("name").distinct()
    for name_col in ("left_name", "right_name"):
        edges = edges.join(names.toDF(name_col), name_col, "semi")
    return unmatched, materialize(edges)
