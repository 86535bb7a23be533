import math
import zlib
from collections import Counter
from functools import cache
from statistics import mean, median

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_rows_equal, load, to_tuples
from zvirka.llm import jobs, language_id
from zvirka.llm.kneser_ney import (
    ALPHABET_SIZE,
    split_with_context,
    fit_character_model,
    extract_ngrams,
    extract_ngrams_from_parts,
    compute_surprisals,
)
from zvirka.llm.language_id import fit_language_identifier


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (i, generate_text(i, 5 + i % 90, lang), lang)
        for lang in SYLLABLES
        for i in range(200)
    ]
    rows += [
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, "unlabelled", None),
        (None, generate_text(1, 6), "aa"),
    ]
    return fit_language_identifier(documents(spark, rows), sample_bytes=80_000)


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    smoothed_count = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return (
        smoothed_count / sum(successor_counts) if successor_counts else lower_order_prob
    )


def decode_ngrams(ngrams):
    return ["".join(map(chr, ngram)) for ngram in ngrams]


def test_extract_ngrams_normalises_text_to_lowercase_words():
    ngrams, sequence, bounds = extract_ngrams(["Ab, 1É", "12", "c"], 3)
    assert decode_ngrams(ngrams[sequence]) == [
        "  a",
        " ab",
        "ab ",
        "b é",
        " é ",
        "  c",
        " c ",
    ]
    assert bounds.tolist() == [0, 5, 5, 7]


def test_character_model_matches_reference_kneser_ney():
    ngrams, sequence, _ = extract_ngrams(
        [generate_text(1, 60), generate_text(2, 9, "bb")], 3
    )
    model = fit_character_model(ngrams, np.bincount(sequence))
    queries = extract_ngrams(
        [generate_text(3, 20), generate_text(4, 20, "bb"), "зовсім інше"], 3
    ).grams
    counts = Counter(decode_ngrams(ngrams[sequence]))
    expected = [
        -math.log2(reference_probability(counts, ngram))
        for ngram in decode_ngrams(queries)
    ]
    assert compute_surprisals([model], queries)[0] == pytest.approx(expected)


def test_unseen_texts_are_identified_and_not_rejected(spark, identifier):
    rows = [
        (1_000 * n + i, generate_text(500 + i, 4 + i, lang), lang)
        for n, lang in enumerate(SYLLABLES)
        for i in range(60)
    ]
    mislabelled_df = documents(
        spark, [(doc_id, text, "wrong") for doc_id, text, _ in rows]
    )
    result = identifier.identify(mislabelled_df).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert identifier.languages == sorted(SYLLABLES)
    assert_rows_equal(result, [(doc_id, lang, False) for doc_id, _, lang in rows])


def test_unknown_languages_get_known_label_but_are_rejected(spark, identifier):
    rows = [
        (1, "Зовсім інша мова, якої модель ніколи не бачила"),
        (2, "the quick brown fox jumps over the lazy dog " * 5),
    ]
    for language, rejected in to_tuples(
        identifier.identify(documents(spark, rows)).select("lang_pred", "rejected")
    ):
        assert language in SYLLABLES and rejected


def test_handles_edge_case_rows(spark, identifier):
    huge_text = f"{generate_text(1, 1_000, 'bb')} " * 500
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 \u0301 ½ !"),
        (2, generate_text(5, 300) + " " + huge_text),
    ]
    result = identifier.identify(documents(spark, rows)).toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row["score"] <= 1 for row in result)
    undetermined = [
        (row["doc_id"], row["score"], row["rejected"])
        for row in result
        if row["lang_pred"] == "und"
    ]
    assert set(undetermined) == {
        (doc_id, 0.0, True) for doc_id in (1, 900, 901, 902, None)
    }
    predictions = {(row["doc_id"], row["lang_pred"], row["rejected"]) for row in result}
    assert predictions >= {(904, "aa", False), (2, "bb", False)}


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    assert_rows_equal(
        fit_language_identifier(docs_df).identify(docs_df).select("lang_pred", "score"),
        [("xx", 0.5)] * 2,
    )


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    untrained = fit_language_identifier(documents(spark, []))
    result = untrained.identify(documents(spark, [(1, "words"), (2, "")]))
    assert_rows_equal(
        result.select("doc_id", "lang_pred", "score", "rejected"),
        [(1, "und", 0.0, False), (2, "und", 0.0, True)],
    )
    assert untrained.identify(documents(spark, [])).isEmpty()


def test_job_held_out_accuracy(spark, medium_data):
    true_labels = dict(
        to_tuples(load(medium_data, "documents").select(["doc_id", "lang"]))
    )
    result = jobs.language_predictions(spark, medium_data).toArrow().to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in result
    )
    held_out = [row for row in result if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out]
    )
    assert accuracy > 0.97
    assert abs(np.mean([row["score"] for row in held_out]) - accuracy) < 0.03
    assert np.mean([row["rejected"] for row in held_out]) < 0.01


@given(st.text("aAbé .1", max_size=40), st.integers(1, 4), st.integers(1, 9))
def test_chunked_text_yields_same_ngrams(text, order, chunk_size):
    unchunked = extract_ngrams([text], order)
    chunked = extract_ngrams_from_parts(
        list(split_with_context(text, order, chunk_size)), order
    )
    assert decode_ngrams(chunked.grams[chunked.sequence]) == decode_ngrams(
        unchunked.grams[unchunked.sequence]
    )


def test_oversized_models_are_fitted_on_smaller_sample(spark, monkeypatch):
    docs_df = documents(
        spark,
        [(i, generate_text(i, 8, lang), lang) for lang in SYLLABLES for i in range(50)],
    )
    monkeypatch.setattr(language_id, "MAX_GRAMS", 1_000)
    with pytest.warns(UserWarning, match="too large"):
        identifier = fit_language_identifier(docs_df, sample_bytes=16_000)
    assert identifier.languages == sorted(SYLLABLES)
    assert sum(len(model[-1][0].keys) for model in identifier.models) <= 1_000


def test_language_score_and_rejection_match_reference_implementation(spark):
    def trigrams(text):
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    labelled = [
        (generate_text(i, 6 + i, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    held_out = [
        row
        for row in labelled
        if (xxh64_intdigest(row[0].encode(), 42) / 2**64 + 0.5) % 1 > 0.75
    ]
    counts = {lang: Counter() for lang in SYLLABLES}
    for text, lang in set(labelled) - set(held_out):
        counts[lang].update(trigrams(text))
    surprisal = cache(
        lambda lang, ngram: -math.log2(reference_probability(counts[lang], ngram))
    )
    cross_entropy = cache(
        lambda text: {
            lang: mean(surprisal(lang, ngram) for ngram in trigrams(text))
            for lang in SYLLABLES
        }
    )
    median_entropy = {
        lang: median(
            cross_entropy(text)[lang] for text, label in held_out if label == lang
        )
        for lang in SYLLABLES
    }

    def predict(text):
        return min(SYLLABLES, key=cross_entropy(text).get)

    def outlier_score(text):
        return (
            cross_entropy(text)[predict(text)] - median_entropy[predict(text)]
        ) / math.sqrt(1 / len(trigrams(text)) + 1 / 200)

    def predict_probability(text, lang, inverse_temperature):
        scale = inverse_temperature * math.sqrt(len(trigrams(text)))
        weights = {
            other: math.exp(scale * (cross_entropy(text)[predict(text)] - value))
            for other, value in cross_entropy(text).items()
        }
        return weights[lang] / sum(weights.values())

    def calibration_loss(inverse_temperature):
        log_likelihoods = (
            math.log(predict_probability(*row, inverse_temperature) + 1 / len(held_out))
            for row in held_out
        )
        return math.log(inverse_temperature) ** 2 / 2 - sum(log_likelihoods)

    inverse_temperature = min(np.geomspace(0.01, 100, 41), key=calibration_loss)
    rejection_threshold = max(
        0.5 * math.sqrt(200), 1.5 * max(outlier_score(text) for text, _ in held_out)
    )
    texts = [
        generate_text(50, 9, "bb"),
        "a",
        "ka ein",
        f"{generate_text(1, 9)} {generate_text(2, 6, 'cc')}",
        "зовсім інша мова",
    ]
    expected = [
        (
            i,
            predict(text),
            predict_probability(text, predict(text), inverse_temperature),
            cross_entropy(text)[predict(text)],
            outlier_score(text) > rejection_threshold,
        )
        for i, text in enumerate(texts)
    ]
    identifier = fit_language_identifier(
        documents(spark, [(0, *row) for row in labelled]), order=3
    )
    result = sorted(
        to_tuples(
            identifier.identify(documents(spark, enumerate(texts))).drop("text_hash")
        )
    )
    assert result == [
        (*row[:2], *(pytest.approx(x, rel=1e-3) for x in row[2:4]), row[4])
        for row in expected
    ]
    assert {row[-1] for row in expected} == {False, True}
