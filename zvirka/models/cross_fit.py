"""Out-of-fold prediction: score each labelled row with a model trained on the other folds to avoid label leakage."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zvirka.concurrency import run_concurrently

NUM_FOLDS = 3

# A Spark ML model, a model stored as a DataFrame, or None if there was no training data.
FittedModel = Model | DataFrame | None


@dataclass(frozen=True)
class CrossFitResult:
    """The ``model`` trained on all labelled rows, and ``predictions`` for all rows."""

    model: FittedModel
    predictions: DataFrame


def assign_fold(is_labelled: Column, seed: int, *group_cols: Column) -> Column:
    """Assign a ``fold`` by hashing ``group_cols``, so rows in a group share a fold. Unlabelled rows get null."""
    return F.when(
        is_labelled, F.pmod(F.xxhash64(F.lit(seed), *group_cols), F.lit(NUM_FOLDS))
    ).alias("fold")


def cross_fit(
    df: DataFrame,
    fit: Callable[[DataFrame], FittedModel],
    predict: Callable[[FittedModel, DataFrame], DataFrame],
) -> CrossFitResult:
    """Train one model per ``fold`` on the other folds, and one on all folds for the rows without a fold.

    ``df`` is read several times, so it should be materialized.
    """
    holdout_filters = {
        fold: F.col("fold").eqNullSafe(fold) for fold in (None, *range(NUM_FOLDS))
    }
    labelled = df.filter("fold IS NOT NULL")
    fit_tasks = {
        fold: partial(fit, labelled.filter(~is_held_out))
        for fold, is_held_out in holdout_filters.items()
    }
    models = run_concurrently(df.sparkSession, fit_tasks)
    predict_tasks = {
        fold: partial(predict, models[fold], df.filter(is_held_out))
        for fold, is_held_out in holdout_filters.items()
    }
    predictions = run_concurrently(df.sparkSession, predict_tasks).values()
    return CrossFitResult(models[None], reduce(DataFrame.unionByName, predictions))
