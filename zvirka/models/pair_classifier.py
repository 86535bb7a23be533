"""Classify whether two names refer to the same entity, using a model trained on hand-labelled pairs.

Edit distance alone is not enough: a typo and a different surname may both be one edit away. What matters is *where*
and *how* the names differ, so the features describe what remains after removing the words that both names share.
All features are small integers. The training pairs therefore aggregate to counts per combination, and the decision
tree trained on those counts does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.functions.distance import osa_distance
from zvirka.functions.logic import column
from zvirka.functions.text import folded_words, standalone_numbers
from zvirka.functions.trigrams import trigram_similarity
from zvirka.scratch import materialize

LEVELS = 6
# SQL for each feature; values are capped at the highest level. `only_a` and `only_b` are the words unique to each
# name, and `rest_a` and `rest_b` are those words concatenated.
FEATURES = {
    "edits": "coalesce(rest_distance, 5)",
    "length_gap": "abs(length(rest_a) - length(rest_b))",
    "fewer_words": "least(size(only_a), size(only_b))",
    "more_words": "greatest(size(only_a), size(only_b))",
    "shared_words": "size(array_intersect(words_a, words_b))",
    "shorter_rest": "least(length(rest_a), length(rest_b)) DIV 3",
    "length_ratio": "(1 + greatest(length(rest_a), length(rest_b))) DIV (1 + least(length(rest_a), length(rest_b)))",
    "trigram_overlap": "ceil(5 * rest_similarity)",
    "same_first_letter": "left(rest_a, 1) = left(rest_b, 1)",
    "same_opening": "left(rest_a, 3) = left(rest_b, 3)",
    "same_ending": "right(rest_a, 2) = right(rest_b, 2)",
    "is_abbreviation": "rest_a = initials_b OR rest_b = initials_a",
    "same_numbers": "numbers_a = numbers_b",
    "is_person": "kind <=> 'person'",
}

MAX_DEPTH = 8
# Minimum share of the training pairs per leaf, which prevents overfitting to the few mislabelled pairs.
MIN_LEAF_SHARE = 0.004


def with_features(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add the ``FEATURES`` of the names in ``left_col`` and ``right_col``. ``pairs`` must have a ``kind`` column."""
    df = pairs
    for side, name in (("a", left_col), ("b", right_col)):
        text = F.coalesce(column(name), F.lit(""))
        df = df.withColumns(
            {
                f"words_{side}": folded_words(text),
                f"numbers_{side}": standalone_numbers(text),
            }
        )
    for side, other_side in ("ab", "ba"):
        df = df.selectExpr(
            "*", f"array_except(words_{side}, words_{other_side}) AS only_{side}"
        ).selectExpr(
            "*",
            f"array_join(only_{side}, '') AS rest_{side}",
            f"array_join(transform(only_{side}, word -> left(word, 1)), '') AS initials_{side}",
        )
    a, b = F.col("rest_a"), F.col("rest_b")
    df = df.withColumns(
        {
            "rest_distance": osa_distance(a, b, 4),
            "rest_similarity": trigram_similarity(a, b),
        }
    )
    features = [
        F.expr(f"least(int({sql}), {LEVELS - 1}) AS {name}")
        for name, sql in FEATURES.items()
    ]
    return df.select(*map(column, pairs.columns), *features)


def fit(labelled: DataFrame) -> DecisionTreeClassificationModel:
    """Train on pairs with features and the label ``same_entity``."""
    counts = labelled.groupBy(*FEATURES, "same_entity").agg(
        F.count("*").cast("double").alias("weight")
    )
    # Add a tiny pseudo-count for each label, so that training succeeds on single-class or empty input.
    prior = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
        *("0" for _ in FEATURES), "int(id)", "1D / 1024"
    )
    tree = DecisionTreeClassifier(
        labelCol="same_entity",
        weightCol="weight",
        maxDepth=MAX_DEPTH,
        minWeightFractionPerNode=MIN_LEAF_SHARE,
        seed=0,
    )
    return tree.fit(_assemble_features(materialize(counts.union(prior))))


def predict(model: DecisionTreeClassificationModel, pairs: DataFrame) -> DataFrame:
    """Replace the features of ``pairs`` with the ``probability`` that both names refer to the same entity."""
    scored = model.transform(_assemble_features(pairs))
    passthrough_cols = [column(name) for name in pairs.columns if name not in FEATURES]
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )


def score_pairs(
    model_path: str,
    pairs: DataFrame,
    left_col: str = "left_name",
    right_col: str = "right_name",
) -> DataFrame:
    """Add the match ``probability`` predicted by a saved model."""
    return predict(
        DecisionTreeClassificationModel.load(model_path),
        with_features(pairs, left_col, right_col),
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    # Mark the features as categorical, so that the trainer does not derive split thresholds from a sample.
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": LEVELS}}
    passthrough_cols = (column(name) for name in df.columns if name not in FEATURES)
    with_metadata = df.select(
        *passthrough_cols,
        *(F.col(name).alias(name, metadata=nominal_metadata) for name in FEATURES),
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        with_metadata
    )
