"""Five-stage pipeline from raw documents to training encodings. Each stage consumes the previous stage's full output.

A stage takes the Spark session, the documents and the input table directory. Every stage except the last returns
input rows unchanged, including extra columns. Any column may be null, duplicate rows are allowed, and empty input
produces empty output. Every stage processes the full text regardless of length, and none truncates it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.llm import recipe
from zvirka.llm.exact_dedup import find_exact_duplicates
from zvirka.llm.expressions import text_or_empty, word_count
from zvirka.llm.language_id import SAMPLE_BYTES, fit_language_identifier
from zvirka.llm.near_dedup import find_near_duplicates
from zvirka.llm.rows import filter_by_verdicts, assign_epochs
from zvirka.llm.segmentation import sample_segmentations
from zvirka.llm.tables import read_documents, get_tokenizer_path
from zvirka.scratch import materialize_step


def drop_unidentified(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no language or have no letters.

    Each language is trained on ``sample_bytes`` of its texts. Unlabelled documents are classified like any other, and
    ties between languages are broken alphabetically. Null and empty texts are dropped. Duplicate rows are either all
    kept or all dropped.
    """
    predictions = fit_language_identifier(docs, sample_bytes=sample_bytes).identify(
        docs
    )
    return filter_by_verdicts(docs, predictions.withColumn("kept", ~F.col("rejected")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest id. Null is treated as empty."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, bytes.lower))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of similar fingerprints. Texts without words form one cluster."""
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the training mixture. A document appears once per epoch that samples it; null forms its own leaf.

    Null and empty texts consume no budget. Rows with the same id and text tie, so they are sampled or skipped together.
    Sampling for a leaf stops at the first text that exceeds its remaining budget.
    """
    return recipe.build_training_mixture(docs, word_count(text_or_empty())).documents()


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample distinct encodings of each row and validate them by decoding. Null text is encoded as an empty string.

    Each occurrence of a document has its own ``epoch`` and seed, so (``doc_id``, ``epoch``, ``sample``) is unique.
    """
    model_path = get_tokenizer_path(recipe.PIECE_MODEL)
    seed_key = F.struct("doc_id", "epoch")
    return sample_segmentations(
        assign_epochs(docs), model_path, key=seed_key, carry=["epoch"]
    )


STAGES = [
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, materializing results between stages as Parquet in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so copies
    of the corpus do not accumulate.
    """
    return _apply_stages(spark, data_dir, [stage for _, stage in STAGES])


def _apply_stages(
    spark: SparkSession, data_dir: str, stages: list[Callable[..., DataFrame]]
) -> DataFrame:
    *upstream_stages, last_stage = stages
    if not upstream_stages:
        return last_stage(spark, read_documents(spark, data_dir), data_dir)
    return last_stage(
        spark,
        materialize_step(
            spark, partial(_apply_stages, spark, data_dir, upstream_stages)
        ),
        data_dir,
    )
