"""Validate the models against held-out labels and independent fits."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import assert_rows_equal, create_df, load, to_tuples
from zvirka.models import text_classifier
from zvirka.models.cross_fit import cross_fit, assign_fold
from zvirka.operators import lookup
from zvirka.sources.tables import read_table

LETTERS = "бвгджзклпртуеия"


def test_cross_fit_has_no_group_leakage(spark):
    fold = assign_fold(F.col("id") < 50, 0, F.col("group"))
    df = spark.range(60).selectExpr("id", "id DIV 2 AS group").select("*", fold)
    result = cross_fit(
        df,
        fit=lambda train_df: [row.group for row in train_df.collect()],
        predict=lambda train_groups, held_out_df: held_out_df.select(
            "id", F.col("group").isin(train_groups).alias("was_seen")
        ),
    )
    assert len(result.model) == 50
    assert_rows_equal(result.predictions, [(row_id, False) for row_id in range(60)])


def test_rare_word_can_determine_prediction(spark):
    # The permit texts are synthetic. The distinguishing word appears in under 0.1% of them.
    texts = (
        3_100 * [("будівництво", "житло")]
        + 2_900 * [("будівництво", "склад")]
        + 5 * [("будівництво ангара", "склад")]
    )
    labelled_df = text_classifier.with_words(
        create_df(spark, "text string, kind string", texts), "text"
    )
    unlabelled_df = text_classifier.with_words(
        create_df(spark, "text string", ["будівництво маяка", "будівництво ангара"]),
        "text",
    )
    predictions = text_classifier.predict(
        text_classifier.fit(labelled_df, "kind"), unlabelled_df, "kind"
    )
    assert_rows_equal(
        predictions, [("будівництво маяка", "житло"), ("будівництво ангара", "склад")]
    )


def test_predict_does_not_shuffle_text_category_cross_product(
    spark, meter, monkeypatch
):
    # The permit texts are synthetic. Each has common words, one word that identifies its category, and one unique word.
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    texts = [
        (f"дозвіл на роботи вид{n % 30} вулиця{n}", f"тип {n % 30}")
        for n in range(3_000)
    ]
    df = text_classifier.with_words(
        create_df(spark, "text string, kind string", texts), "text"
    )
    model = text_classifier.fit(df, "kind")
    predictions, metrics = meter.measure(
        lambda: text_classifier.predict(model, df.drop("kind"), "kind").toArrow()
    )
    assert_rows_equal(predictions, texts)
    assert metrics.shuffled < 20 * len(texts)
