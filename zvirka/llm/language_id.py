"""Identify the language of a text by selecting the character model with the lowest cross-entropy."""

import math
import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zvirka.llm.chunks import unflatten_bytes, flatten_bytes, iter_text_chunks
from zvirka.llm.expressions import row_key, text_bytes
from zvirka.llm.kneser_ney import (
    CharacterModel,
    NgramBatch,
    split_with_context,
    fit_character_model,
    extract_ngrams_from_parts,
    compute_surprisals,
)
from zvirka.llm.rows import ROW_KEY
from zvirka.operators.lookup import LookupTable
from zvirka.scratch import materialize
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 16 * 2**20
# Per-row overhead added to each text's size when sampling, so the byte budget also bounds the row count.
ROW_BYTES = 256
# Maximum number of distinct n-grams to collect and broadcast, across all languages.
MAX_GRAMS = 10_000_000
# Fraction of the sample held out from training for calibration.
CALIBRATION_SHARE = 0.25
# Approximate text length, in symbols, above which cross-entropy varies with topic rather than sampling noise.
STEADY_SYMBOLS = 200
# Texts within this many bits per symbol of their language's median cross-entropy are never rejected.
TOLERATED_BITS = 0.5

_HELD_CHARACTERS = 2**20
# Fixed-point scale. Surprisals are summed as integers so a text's total does not depend on the rest of its batch.
_BIT = 2**16


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with calibration parameters fitted on held-out texts.

    ``usual_bits`` is each language's median cross-entropy, ``max_excess`` the rejection threshold on the
    length-normalised excess over that median, and ``sharpness`` the inverse softmax temperature used for scores.
    """

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual_bits: list[float]
    max_excess: float
    sharpness: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for each row.

        Predictions use only the text, without truncation. ``lang_pred`` is the language with the lowest cross-entropy,
        with ties broken alphabetically, and ``score`` is its probability among the trained languages.
        A text is ``rejected`` if its cross-entropy is unusually high even for that language.

        Texts that are null or have no letters are labelled ``und``, scored 0 and rejected. With no trained languages,
        all texts are ``und``, but only those that are null or have no letters are rejected. Null and duplicate ids pass
        through, and empty input gives empty output. Other columns are ignored regardless of their names.
        """
        entropies = _compute_cross_entropy(
            docs.select(*row_key(), text_bytes()), self.models, self.order
        )
        min_bits = F.array_min("bits")
        best_index = F.array_position("bits", min_bits).cast("int") - 1
        weights = F.transform(
            "bits",
            lambda bits: F.exp(
                (min_bits - bits) * F.sqrt("n_symbols") * self.sharpness
            ),
        )
        score = F.try_divide(
            F.lit(1.0), F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
        )
        language = F.get(F.lit(self.languages).cast("array<string>"), best_index)
        excess = _normalised_excess_entropy(
            min_bits - F.get(F.lit(self.usual_bits).cast("array<double>"), best_index),
            F.col("n_symbols"),
        )
        has_letter = F.col("n_symbols") > 0
        return entropies.select(
            *ROW_KEY,
            F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.coalesce(score, F.lit(0.0)).alias("score"),
            min_bits.alias("cross_entropy"),
            F.when(~has_letter, True)
            .when(excess > self.max_excess, True)
            .otherwise(False)
            .alias("rejected"),
        )


def fit_language_identifier(
    labelled: DataFrame,
    *,
    order: int = ORDER,
    sample_bytes: int = SAMPLE_BYTES,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train on the rows of ``labelled`` with a non-null ``lang`` and at least one letter in ``text``.

    Samples about ``sample_bytes`` of whole, distinct texts per language, and always at least one text. Sampling is by
    text hash, so it is independent of partitioning and duplicates cannot leak from the training set to the held-out
    set. The rejection threshold is calibrated to reject about ``false_rejection_rate`` of in-distribution texts.
    If the models would exceed ``MAX_GRAMS`` n-grams, warns and shrinks the sample until they fit. Raises
    ``ValueError`` only if one text per language still exceeds the limit.

    Duplicate rows count once and other columns are ignored. With no usable rows, the identifier has no languages.
    """
    count_ngrams = partial(_count_ngrams, order=order)
    while True:
        sample = _sample_training_texts(labelled, sample_bytes)
        partial_counts = sample.filter("NOT held_out").mapInArrow(
            count_ngrams, "lang string, gram binary, n bigint"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        if counts.count() <= MAX_GRAMS:
            break
        if not sample_bytes:
            raise ValueError(
                f"the smallest models would exceed {MAX_GRAMS:,} n-grams: lower the order"
            )
        sample_bytes //= 4
        warnings.warn(
            f"the models are too large; sampling {sample_bytes:,} bytes of each language",
            stacklevel=2,
        )
    counts = counts.toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = np.frombuffer(
            flatten_bytes(language_counts["gram"].combine_chunks())[0], np.uint32
        ).reshape(-1, order)
        models.append(fit_character_model(ngrams, language_counts["n"].to_numpy()))

    held_out = (
        _compute_cross_entropy(
            sample.filter("held_out").select("lang", "text"), models, order
        )
        .filter("n_symbols > 0")
        .toArrow()
    )
    labels = pc.index_in(held_out["lang"], pa.array(languages, pa.string())).to_numpy()
    bits = np.array(held_out["bits"].to_pylist()).reshape(len(labels), len(languages))
    sizes = held_out["n_symbols"].to_numpy()
    median_bits, max_excess = _calibrate_rejection(
        bits, sizes, labels, false_rejection_rate
    )
    return LanguageIdentifier(
        languages,
        models,
        order,
        median_bits,
        max_excess,
        _calibrate_scores(bits, sizes, labels),
    )


def _sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = valid_docs.select(
        "lang", text_bytes(), (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot")
    )
    fraction = F.least(
        sample_bytes / F.sum(F.length("text").cast("bigint") + ROW_BYTES), F.lit(1.0)
    )
    thresholds = LookupTable(
        texts.groupBy("lang").agg(
            fraction.alias("share"), F.min("lot").alias("lowest")
        ),
        "lang",
    )
    sample = thresholds.join(texts, "inner").filter("lot <= greatest(share, lowest)")
    held_out = F.col("lot") > F.greatest(
        F.col("share") * (1 - CALIBRATION_SHARE), "lowest"
    )
    return materialize(
        sample.select("lang", "text", held_out.alias("held_out")).distinct()
    )


def _normalised_excess_entropy(excess_bits, n_symbols):
    """Normalise excess bits per symbol by the expected variation for texts of this length."""
    return (
        excess_bits * (n_symbols * STEADY_SYMBOLS / (n_symbols + STEADY_SYMBOLS)) ** 0.5
    )


def _calibrate_rejection(
    bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray, false_rejection_rate: float
) -> tuple[list[float], float]:
    """Return each language's median cross-entropy (infinite with no held-out texts) and the conformal threshold."""
    bits_by_language = [
        bits[labels == language, language] for language in range(bits.shape[1])
    ]
    median_bits = np.array(
        [np.median(values) if len(values) else np.inf for values in bits_by_language]
    )
    threshold = TOLERATED_BITS * math.sqrt(STEADY_SYMBOLS)
    if len(labels):
        excesses = np.sort(
            _normalised_excess_entropy(
                bits.min(axis=1) - median_bits[bits.argmin(axis=1)], sizes
            )
        )
        rank = math.ceil((len(labels) + 1) * (1 - false_rejection_rate))
        # With too few texts to estimate this quantile, add a margin to the largest observed excess.
        threshold = max(
            threshold,
            excesses[rank - 1] + 1e-9 if rank <= len(labels) else 1.5 * excesses[-1],
        )
    return median_bits.tolist(), float(threshold)


def _calibrate_scores(bits: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> float:
    """Find the sharpness that minimises log loss. A prior keeps it finite, and each text's loss is capped at log n."""
    if not len(labels):
        return 1.0
    gaps = (bits - bits.min(axis=1, keepdims=True)) * np.sqrt(sizes)[:, None]

    def loss(sharpness: float) -> float:
        weights = np.exp(-sharpness * gaps)
        true_label_probs = weights[np.arange(len(labels)), labels] / weights.sum(axis=1)
        return (
            math.log(sharpness) ** 2 / 2
            - np.log(true_label_probs + 1 / len(labels)).sum()
        )

    return float(min(np.geomspace(0.01, 100, 41), key=loss))


def _compute_cross_entropy(
    texts: DataFrame, models: Sequence[CharacterModel], order: int
) -> DataFrame:
    """Replace ``text`` with ``n_symbols`` and per-model cross-entropy ``bits`` (0 and null if it has no letters)."""
    model_arrays = [
        [[tuple(table) for table in level] for level in model] for model in models
    ]
    score_batches = partial(
        _compute_cross_entropy_batches,
        models=texts.sparkSession.sparkContext.broadcast(model_arrays),
        order=order,
    )
    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    return texts.mapInArrow(
        score_batches, f"{passthrough_schema}, n_symbols bigint, bits array<double>"
    )


def _iter_ngram_batches(
    texts: Sequence[str], order: int
) -> Iterator[tuple[list[int], NgramBatch]]:
    """Yield all n-grams of ``texts`` in size-bounded batches, with the index of each part's source text."""
    text_indices, parts, batch_size = [], [], 0
    for text_index, text in enumerate(texts):
        for part in split_with_context(text, order, _HELD_CHARACTERS):
            text_indices.append(text_index)
            parts.append(part)
            batch_size += len(part)
            if batch_size >= _HELD_CHARACTERS:
                yield text_indices, extract_ngrams_from_parts(parts, order)
                text_indices, parts, batch_size = [], [], 0
    if parts:
        yield text_indices, extract_ngrams_from_parts(parts, order)


def _blank_non_alphabetic_texts(chunk: pa.RecordBatch) -> list[str]:
    texts = (text.decode(errors="replace") for text in chunk["text"].to_pylist())
    return [text if any(map(str.isalpha, text)) else "" for text in texts]


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for _, ngram_batch in _iter_ngram_batches(
                _blank_non_alphabetic_texts(
                    batch.filter(pc.equal(batch["lang"], language))
                ),
                order,
            ):
                n = len(ngram_batch.grams)
                ngrams = unflatten_bytes(
                    np.frombuffer(ngram_batch.grams.tobytes(), np.uint8),
                    4 * order * np.arange(n + 1),
                )
                counts = np.bincount(ngram_batch.sequence, minlength=n)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, n),
                        "gram": ngrams.cast(pa.binary()),
                        "n": counts,
                    }
                )


def _compute_cross_entropy_batches(
    batches: Iterable[pa.RecordBatch], models: Broadcast, order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _HELD_CHARACTERS):
        sizes = np.zeros(chunk.num_rows, np.int64)
        totals = np.zeros((len(models.value), chunk.num_rows), np.int64)
        for text_indices, (ngrams, sequence, bounds) in _iter_ngram_batches(
            _blank_non_alphabetic_texts(chunk), order
        ):
            non_empty = np.flatnonzero(np.diff(bounds))
            text_indices = np.take(text_indices, non_empty)
            np.add.at(sizes, text_indices, np.diff(bounds)[non_empty])
            for total, surprisals in zip(
                totals,
                np.rint(compute_surprisals(models.value, ngrams) * _BIT).astype(
                    np.int64
                ),
            ):
                np.add.at(
                    total,
                    text_indices,
                    np.add.reduceat(surprisals.take(sequence), bounds[non_empty]),
                )
        bits = (totals / _BIT / np.maximum(sizes, 1)).T
        bits_array = pa.array(bits.tolist(), pa.list_(pa.float64()), mask=sizes == 0)
        yield chunk.drop_columns("text").append_column(
            "n_symbols", pa.array(sizes)
        ).append_column("bits", bits_array)
