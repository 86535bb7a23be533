"""Join results computed on narrow tables back to the documents while shuffling as little text as possible."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.llm.expressions import row_key
from zvirka.operators.lookup import LookupTable
from zvirka.operators.ordering import rank_within
from zvirka.scratch import materialize

ROW_KEY = ("doc_id", "text_hash")
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of values saved by active ``short_lived_shuffles`` blocks. The last to exit restores the original.
_found = defaultdict(list)
_switching = threading.Lock()


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` marked ``kept`` in ``verdicts``, which must have one row per input row.

    Rows with the same id and text are indistinguishable. If one of them is kept, the first in JSON order is returned.
    """
    verdicts_by_key = verdicts.groupBy(*ROW_KEY).agg(
        F.bool_or("kept").alias("any_kept"), F.bool_and("kept").alias("all_kept")
    )
    rejected_keys = LookupTable(
        verdicts_by_key.filter("NOT all_kept").drop("all_kept"), ROW_KEY
    )
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))
    retained_docs = rejected_keys.join(keyed_docs, "anti")
    duplicate_keys = rejected_keys.table.filter("any_kept")
    if not duplicate_keys.isEmpty():
        duplicates = LookupTable(duplicate_keys, ROW_KEY).join(keyed_docs, "semi")
        retained_docs = retained_docs.union(
            duplicates.groupBy(*ROW_KEY).agg(F.min_by("row", F.to_json("row")))
        )
    return retained_docs.select("row.*")


def assign_epochs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``epoch``, a zero-based row number per id, ordered by text hash.

    A mixture samples a document in its first epochs, so this recovers each row's epoch. Only duplicate ids are shuffled.
    """
    texts = docs.select(*row_key(), "text")
    duplicate_ids = LookupTable(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "doc_id"
    )
    duplicates = materialize(
        duplicate_ids.join(texts, "semi").withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    ranked = rank_within(duplicates, ["doc_id"], ["text_hash", "tie"], "epoch").drop(
        "tie"
    )
    return ranked.union(
        duplicate_ids.join(texts, "anti").withColumn("epoch", F.lit(0))
    ).drop("text_hash")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write so that later steps can reuse the disk space."""
    with _switching:
        _found[spark].append(spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _switching:
            spark.conf.set(SHUFFLE_CLEANUP, _found[spark].pop())
