"""Find the best match by trigram similarity, for names whose edit distance is too large for a fuzzy join.

This is a nearest-neighbour search in an LSH forest (Bawa, Condie and Ganesan, 2005). In each tree, a name's label
is a contiguous slice of its MinHash signature. More similar names tend to share longer label prefixes, so a name's
best candidate in a tree is adjacent to it in label order. Boilerplate only lengthens the shared prefixes; it cannot
cause bucket skew, because there are no buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.functions.text import words
from zvirka.functions.trigrams import (
    NUM_MINHASHES,
    minhash_signature,
    trigram_similarity,
)
from zvirka.operators.ordering import with_nearest_values
from zvirka.operators.skew import lookup_join
from zvirka.scratch import materialize

NUM_TREES = 8
LABEL_LENGTH = 24


def find_most_similar(
    left: DataFrame, right: DataFrame, min_similarity: float, n_trees: int = NUM_TREES
) -> DataFrame:
    """Return the most similar right name found for each left name, if ``similarity`` is at least ``min_similarity``.

    Each input must be a single column of distinct names. The similarity is the exact Jaccard index of the trigram
    sets, but the search is approximate and may return a slightly worse match. Each name is indexed in ``n_trees``
    shared trees, plus one tree for each of its words that holds only the names containing that word.
    """
    sides = left.toDF("name").withColumn("is_left", F.lit(True)), right.toDF(
        "name"
    ).withColumn("is_left", F.lit(False))
    name = F.col("name")
    names = sides[0].union(sides[1]).filter("length(name) >= 3")
    # The forest stores this compact ID instead of the name. On a hash collision, both names become candidates.
    names = materialize(
        names.withColumns(
            {"id": F.xxhash64(name, "is_left"), "hashes": minhash_signature(name)}
        )
    )
    shared_trees = F.lit([index * NUM_MINHASHES // n_trees for index in range(n_trees)])
    word_trees = F.transform(words(name), lambda word: F.xxhash64(word))
    forest = names.withColumn(
        "tree", F.explode(F.array_union(word_trees, shared_trees))
    )
    labelled = forest.selectExpr(
        "tree",
        f"substr(hashes || hashes, 1 + pmod(tree, {NUM_MINHASHES}), {LABEL_LENGTH}) AS label",
        "id",
        "if(is_left, NULL, struct(tree, id)) AS offer",
    )
    candidates = (
        with_nearest_values(labelled, ["tree", "label", "id"], "offer")
        .filter("offer IS NULL")
        .selectExpr(
            "tree", "id", "inline(array(before, after)) AS (partner_tree, partner_id)"
        )
        .filter("tree = partner_tree")
        .select("id", "partner_id")
        .distinct()
    )
    right_names = names.filter("NOT is_left").selectExpr(
        "id AS partner_id", "name AS partner"
    )
    pairs = lookup_join(materialize(candidates), right_names, "partner_id").join(
        names.filter("is_left"), "id"
    )
    match = F.struct(
        trigram_similarity(name, F.col("partner")).alias("similarity"), "partner"
    )
    best_matches = (
        pairs.select(name, match.alias("match"))
        .groupBy(name)
        .agg(F.max("match").alias("match"))
    )
    accepted_matches = best_matches.select(
        name, "match.partner", "match.similarity"
    ).filter(F.col("similarity") >= min_similarity)
    return accepted_matches.toDF(*left.columns, *right.columns, "similarity")
