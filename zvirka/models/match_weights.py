"""Unsupervised estimation of match weights for probabilistic name linkage.

Implements the Fellegi-Sunter model (1969). Each comparison of a pair has a level, which occurs with probability ``m``
among true matches and ``u`` among non-matches, giving a weight of ``log2(m / u)`` bits. ``u`` is estimated from random
pairs, and ``m`` is fitted by expectation maximisation (EM). A right name has at most one true match, so its
candidates are mutually exclusive. This constraint lets the model learn that a branch with a different number is a
different institution, even though nearly everything else agrees.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.distance import osa_distance
from zvirka.functions.logic import literal
from zvirka.functions.text import fold_lookalikes, folded_words, standalone_numbers
from zvirka.functions.trigrams import trigram_similarity
from zvirka.functions.word_values import lookup_word_values
from zvirka.operators.columns import union_tables
from zvirka.operators.near_pairs import find_fuzzy_pairs
from zvirka.operators.similar_sets import find_overlapping_pairs
from zvirka.operators.skew import to_key_sizes, lookup_joins, skew_join
from zvirka.scratch import materialize

# Two names are compared if their shared words make up this fraction of each name's weight. Rare words weigh most.
MIN_SHARED_WEIGHT = 0.5
TYPO_EDITS = 3
# Number of most frequent words whose weights are broadcast.
BROADCAST_WORDS = 10_000

# The parts of a name that are compared. Each is a sorted set.
PARTS = ("rare_words", "common_words", "numbers", "initials")
# The comparison levels of a part, and their initial ``m`` probabilities.
START = {"all": 0.5, "typo": 0.15, "much": 0.1, "little": 0.05, "absent": 0.2}

# EM has converged once every probability changes by less than this in an iteration.
TOLERANCE = 0.005

LevelProbabilities = Mapping[tuple[str, str], float]
_CELLS = list(itertools.product(PARTS, START))


@dataclass(frozen=True)
class MatchWeights:
    """``m`` and ``u`` per part and level. ``matched`` is the share of right names with a match among ``n_left`` names.

    ``n_steps`` is the number of EM iterations, and ``last_change`` is the largest probability change in the last one.
    """

    m: LevelProbabilities
    u: LevelProbabilities
    matched: float
    n_left: int
    n_steps: int = 0
    last_change: float = math.inf

    def score(self, candidate_groups: DataFrame) -> DataFrame:
        """Return a row per pattern, with its ``match_weight`` in bits and a pair's ``probability`` within its group.

        ``candidate_groups`` has the comparison ``patterns`` of each right name. A pattern represents the ``n_pairs``
        with identical levels, so a name has few patterns regardless of its number of candidates.
        """

        def build_weight_sql(prefix: str, part: str) -> str:
            map_entries = (
                f"{literal(level)}, {math.log2(self.m[part, level] / self.u[part, level])}D"
                for level in START
            )
            return f"map({', '.join(map_entries)})[{prefix}{part}]"

        pair_weight, candidate_weight = (
            " + ".join(build_weight_sql(prefix, part) for part in PARTS)
            for prefix in ("", "rival.")
        )
        no_match_odds = self.n_left * (1 - self.matched) / self.matched
        total_odds = f"aggregate(patterns, {no_match_odds}D, (odds, rival) -> odds + rival.n_pairs * pow(2, {candidate_weight}))"
        exploded = candidate_groups.withColumn("odds", F.expr(total_odds)).select(
            "*", F.inline("patterns")
        )
        scored = exploded.selectExpr(
            "*",
            f"{pair_weight} AS match_weight",
            "pow(2, match_weight) / odds AS probability",
        )
        return scored.drop("patterns", "odds")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``part`` and ``level``, with ``m``, ``u`` and the ``weight``."""
        rows = (
            f"({', '.join(map(literal, cell))}, {self.m[cell]}D, {self.u[cell]}D)"
            for cell in _CELLS
        )
        return spark.sql(
            f"SELECT *, log2(m / u) AS weight FROM VALUES {', '.join(rows)} AS weights(part, level, m, u)"
        )


def fit_and_score(names: DataFrame) -> tuple[MatchWeights, DataFrame]:
    """Return the fitted weights, and the candidate pairs of ``left_name`` and ``right_name`` with levels and scores.

    ``names`` has one row per cleaned ``name``, with a raw ``spelling`` and the row counts ``n_left`` and ``n_right``.
    A candidate pair has ``MIN_SHARED_WEIGHT`` in common or is within ``TYPO_EDITS`` edits. Both searches are exact.
    """
    parts = materialize(_parts(names))
    n_left = parts.filter("n_left > 0").count()
    left_names, right_names = (
        _select_side(parts, side, f"name AS {side}_name") for side in ("left", "right")
    )
    fuzzy_pairs = find_fuzzy_pairs(
        left_names, right_names, "left_name", "right_name", TYPO_EDITS
    ).select("left_id", "right_id")
    overlap_pairs = find_overlapping_pairs(
        *(_select_side(parts, side, "weighed") for side in ("left", "right")),
        MIN_SHARED_WEIGHT,
    )
    # Pair each right name with about one random left name.
    random_pairs = _join_on_blocking_key(
        parts, *(f"pmod(xxhash64({seed}, name), {max(n_left, 1)})" for seed in (1, 2))
    )
    pairs = union_tables(
        {
            "plausible": overlap_pairs.union(fuzzy_pairs).distinct(),
            "random": random_pairs,
        },
        "origin",
    )
    comparisons = materialize(_compare_pairs(pairs, parts))
    patterns = materialize(
        comparisons.groupBy("origin", "right_name", *PARTS).agg(
            F.count("*").alias("n_pairs")
        )
    )
    candidate_patterns, random_patterns = (
        patterns.filter(F.col("origin") == origin) for origin in ("plausible", "random")
    )
    patterns_agg = F.sort_array(F.collect_list(F.struct(*PARTS, "n_pairs"))).alias(
        "patterns"
    )
    candidate_groups = materialize(
        candidate_patterns.groupBy("origin", "right_name").agg(patterns_agg)
    )
    n_right = candidate_groups.count()

    u, _ = _estimate_level_probabilities(
        random_patterns.withColumn("probability", F.lit(1.0))
    )
    weights = MatchWeights(
        {cell: START[cell[1]] for cell in _CELLS}, u, matched=0.5, n_left=n_left
    )
    while weights.last_change >= TOLERANCE:
        m, n_matched = _estimate_level_probabilities(weights.score(candidate_groups))
        match_rate = (n_matched + 1) / (n_right + 2)
        max_change = max(
            abs(match_rate - weights.matched),
            *(abs(m[cell] - weights.m[cell]) for cell in _CELLS),
        )
        weights = replace(
            weights,
            m=m,
            matched=match_rate,
            n_steps=weights.n_steps + 1,
            last_change=max_change,
        )
    join_keys = ["origin", "right_name", *PARTS]
    scored = skew_join(
        comparisons,
        weights.score(candidate_groups),
        join_keys,
        sizes=to_key_sizes(candidate_patterns, join_keys, "n_pairs"),
    )
    return weights, scored.drop("origin", "n_pairs")


def _select_side(parts: DataFrame, side: str, *columns: str) -> DataFrame:
    return parts.filter(f"n_{side} > 0").selectExpr(f"id AS {side}_id", *columns)


def _join_on_blocking_key(parts: DataFrame, left_key: str, right_key: str) -> DataFrame:
    left_df = _select_side(parts, "left", f"{left_key} AS key")
    right_df = _select_side(parts, "right", f"{right_key} AS key")
    return left_df.join(right_df, "key").drop("key")


def _parts(names: DataFrame) -> DataFrame:
    """Return each name with its ``PARTS``, its word weights in ``weighed``, and a compact ``id`` used as the join key.

    The parts come from the raw spelling, since cleaning turns 0 and 1 into letters. A word's weight is the square of
    its IDF in bits, as in TF-IDF cosine similarity, so one distinctive word outweighs a lot of boilerplate. A word is
    rare if its IDF is at least half the maximum possible.
    """
    spelling = F.col("spelling")
    words = F.array_distinct(folded_words(spelling))
    derived_cols = {
        "id": F.unhex(F.md5("name")),
        "words": words,
        "numbers": standalone_numbers(spelling),
    }
    tokenized = materialize(names.withColumns(derived_cols).drop("spelling"))
    occurrences = tokenized.selectExpr("id", "explode(words) AS word")
    counts = materialize(occurrences.groupBy("word").count())
    n_names = tokenized.count()

    def build_weight_sql(count: str) -> str:
        return f"ceil(1000 * pow(log2({n_names + 1}D / {count}), 2))"

    weights = counts.selectExpr("word", f"{build_weight_sql('count')} AS weight")
    frequent_words = materialize(
        weights.orderBy("weight", "word").limit(BROADCAST_WORDS)
    )
    # Only the remaining words need a join to get their weights, and none is frequent enough to be a hot key.
    infrequent_words = occurrences.join(
        F.broadcast(frequent_words), "word", "anti"
    ).join(weights, "word")
    infrequent_weights = infrequent_words.groupBy("id").agg(
        F.expr("collect_list(struct(weight, word)) AS weighed")
    )
    tokenized = tokenized.withColumn(
        "weight", lookup_word_values(F.col("words"), frequent_words.toArrow())
    )
    frequent_weights_sql = "zip_with(weight, words, (own, word) -> named_struct('weight', own, 'word', word))"
    all_weights_sql = f"filter({frequent_weights_sql}, entry -> entry.weight IS NOT NULL) || coalesce(weighed, array())"
    rare_words_sql = (
        f"filter(weighed, entry -> 4 * entry.weight >= {build_weight_sql('1')}).word"
    )
    non_numeric_words = F.sort_array(
        F.array_except(
            "words", F.transform("numbers", lambda number: fold_lookalikes(number))
        )
    )
    return (
        tokenized.join(infrequent_weights, "id", "left")
        .withColumns(
            {"weighed": F.expr(all_weights_sql), "lettered": non_numeric_words}
        )
        .selectExpr(
            "id",
            "name",
            "n_left",
            "n_right",
            "weighed",
            f"array_intersect(lettered, {rare_words_sql}) AS rare_words",
            "array_except(lettered, rare_words) AS common_words",
            "numbers",
            "sort_array(array_distinct(transform(words, word -> left(word, 1)))) AS initials",
        )
    )


def _compare_pairs(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the pairs with their comparison level for each part.

    A single typo can affect several parts at once, so names within a few edits whose numbers agree get a separate
    level. Rare words are compared by trigram similarity, since any misspelling is itself a rare word.
    """
    # Pack each part into one string for the join, which is far smaller than an array of short words.
    pack_exprs = {
        side: [f"array_join({part}, ' ') AS {side}_{part}" for part in PARTS]
        for side in ("left", "right")
    }
    lookups = {
        f"{side}_id": _select_side(parts, side, f"name AS {side}_name", *exprs)
        for side, exprs in pack_exprs.items()
    }
    columns = [f"{side}_{part}" for side in pack_exprs for part in PARTS]
    unpack_exprs = {name: F.array_remove(F.split(name, " "), "") for name in columns}
    pairs = lookup_joins(materialize(pairs), lookups).withColumns(unpack_exprs)
    similarity = trigram_similarity(
        F.array_join("left_rare_words", " "), F.array_join("right_rare_words", " ")
    )
    edit_distance = osa_distance(F.col("left_name"), F.col("right_name"), TYPO_EDITS)

    def build_level_sql(part: str) -> str:
        a, b = f"left_{part}", f"right_{part}"
        is_half_shared = (
            f"2 * size(array_intersect({a}, {b})) >= greatest(size({a}), size({b}))"
        )
        is_similar = (
            "rare_similarity >= 0.3" if part == "rare_words" else is_half_shared
        )
        return f"""
            CASE WHEN size({a}) + size({b}) = 0 THEN 'absent' WHEN {a} = {b} THEN 'all'
                 WHEN edits IS NOT NULL AND left_numbers = right_numbers THEN 'typo'
                 WHEN {is_similar} THEN 'much' ELSE 'little' END AS {part}"""

    with_metrics = pairs.withColumns(
        {"rare_similarity": similarity, "edits": edit_distance}
    )
    return with_metrics.selectExpr(
        "origin", "left_name", "right_name", *map(build_level_sql, PARTS)
    )


def _estimate_level_probabilities(
    patterns: DataFrame,
) -> tuple[LevelProbabilities, float]:
    """Return each level's relative frequency, weighting pairs by ``probability``, and the total weight.

    Applies Laplace (add-one) smoothing so that no level has zero probability.
    """
    sum_exprs = [
        f"coalesce(sum(if({part} = {literal(level)}, n_pairs * probability, 0)), 0)"
        for part, level in _CELLS
    ]
    total, *counts = patterns.selectExpr(
        "coalesce(sum(n_pairs * probability), 0)", *sum_exprs
    ).first()
    return {
        cell: (count + 1) / (total + len(START))
        for cell, count in zip(_CELLS, counts, strict=True)
    }, total
