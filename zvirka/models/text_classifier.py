"""Predict a category from free text with naive Bayes, storing the model as a vocabulary-sized table.

Training counts every word per category. The counts are smoothed towards an uninformative word distribution, so a word
seen once has little influence, a frequent one has more, and no vocabulary pruning is needed. Counts and scores are
integers, so the predictions do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.functions.logic import column
from zvirka.functions.text import folded_words
from zvirka.operators.joins import equi_join
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize

# Pseudo-count added to each word, distributed over the categories in proportion to their size.
SMOOTHING = 20.0
# Broadcast the scores of words that occur in at least this many texts, most frequent first, up to the row limit.
COMMON_WORD_MIN_COUNT = 20
MAX_BROADCAST_ROWS = 50_000
# Sentinel token appended to every text. Its rows in the model are the class priors.
_PRIOR_TOKEN = ""
_SCORE_SCALE = 1_000_000
# Number of category scores pivoted into one row, to avoid one row per word occurrence and category.
_PANEL_SIZE = 12
_SCORE_COLUMNS = [f"score_{slot}" for slot in range(_PANEL_SIZE)]


def with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``words``, the distinct words of ``text_col`` with case and homoglyphs normalised."""
    return df.withColumn(
        "words", F.array_distinct(folded_words(F.coalesce(column(text_col), F.lit(""))))
    )


def fit(labelled: DataFrame, label_col: str) -> DataFrame:
    """Train on rows with ``words`` and a category in ``label_col``. Returns a ``score`` per ``word`` and ``category``."""
    occurrences = labelled.select(column(label_col).alias("category"), _explode_words())
    counts = materialize(occurrences.groupBy("category", "word").count())
    category_sizes = LookupTable(
        counts.groupBy("category").agg(F.sum("count").alias("size")), "category"
    )
    share = F.col("size") / (category_sizes.table.agg(F.sum("size")).first()[0] or 1)
    score = F.when(F.col("word") == _PRIOR_TOKEN, F.log("count")).otherwise(
        F.log1p(F.col("count") / (SMOOTHING * share))
    )
    return category_sizes.join(counts).select(
        "word", "category", F.round(score * _SCORE_SCALE).cast("bigint").alias("score")
    )


def predict(model: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
    """Replace the ``words`` column with the predicted category in ``output_col``, or null if the model is empty."""
    keyed = df.withColumn("_words_id", F.unhex(F.md5(F.array_join("words", " "))))
    category_slots = materialize(
        model.select("category")
        .distinct()
        .withColumn("place", F.monotonically_increasing_id())
    )
    category_slots = category_slots.selectExpr(
        "category",
        f"place DIV {_PANEL_SIZE} AS panel",
        f"int(place % {_PANEL_SIZE}) AS slot",
    )
    distinct_texts = materialize(keyed.select("_words_id", "words").distinct())
    scored = _with_scores(
        distinct_texts.select("_words_id", _explode_words()),
        _pivot_scores(model, category_slots),
    )
    totals = scored.groupBy("_words_id", "panel").agg(
        F.array(*map(F.sum, _SCORE_COLUMNS)).alias("totals")
    )
    panel_categories = category_slots.groupBy("panel").agg(
        F.collect_list(F.struct("slot", "category")).alias("members")
    )
    candidates_sql = "filter(members, member -> totals[member.slot] IS NOT NULL)"
    top_candidate_sql = f"array_min(transform({candidates_sql}, member -> struct(-totals[member.slot] AS loss, member.category AS name)))"
    predictions = (
        totals.join(panel_categories, "panel")
        .groupBy("_words_id")
        .agg(F.expr(f"min({top_candidate_sql}).name").alias("_category"))
    )
    classified = LookupTable(predictions, "_words_id").join(keyed.drop("words"))
    return classified.withColumn(output_col, F.col("_category")).drop(
        "_words_id", "_category"
    )


def classify_texts(
    model_path: str, df: DataFrame, text_col: str, output_col: str
) -> DataFrame:
    """Classify ``text_col`` with a saved model and add the predicted category as ``output_col``."""
    return predict(
        df.sparkSession.read.parquet(model_path), with_words(df, text_col), output_col
    )


def _pivot_scores(model: DataFrame, category_slots: DataFrame) -> DataFrame:
    """Pivot the model to one row per ``word`` and ``panel``, with one score column per category slot."""
    score_exprs = (
        F.expr(f"sum(if(slot = {slot}, score, NULL)) AS {name}")
        for slot, name in enumerate(_SCORE_COLUMNS)
    )
    return materialize(
        equi_join(model, category_slots, "category")
        .groupBy("word", "panel")
        .agg(*score_exprs)
    )


def _with_scores(occurrences: DataFrame, pivoted_scores: DataFrame) -> DataFrame:
    """Join each occurrence to its word's scores. Common words use a broadcast join, so only rare ones are shuffled."""
    frequent_counts = (
        occurrences.groupBy("word")
        .count()
        .filter(F.col("count") >= COMMON_WORD_MIN_COUNT)
    )
    max_words = MAX_BROADCAST_ROWS // max(
        pivoted_scores.select("panel").distinct().count(), 1
    )
    common_words = F.broadcast(
        materialize(
            frequent_counts.orderBy(F.desc("count"), "word")
            .limit(max_words)
            .select("word")
        )
    )
    common_scores = occurrences.join(
        F.broadcast(pivoted_scores.join(common_words, "word", "semi")), "word"
    )
    # Force a sort-merge join: sparse columns are tiny on disk, so the optimizer would broadcast millions of words.
    return common_scores.union(
        occurrences.join(common_words, "word", "anti").join(
            pivoted_scores.hint("merge"), "word"
        )
    )


def _explode_words() -> Column:
    return F.explode(F.array_append("words", _PRIOR_TOKEN)).alias("word")
