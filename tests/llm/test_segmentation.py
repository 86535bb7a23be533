import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, create_df, load, to_tuples
from zvirka.llm import jobs, recipe
from zvirka.llm.lattice import load_vocabulary
from zvirka.llm.segmentation import decode, sample_segmentations
from zvirka.llm.tables import get_tokenizer_path

ALPHA = 0.1


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(recipe.PIECE_MODEL)


@pytest.fixture(scope="module")
def probabilities(model):
    """Gives all segmentations of a text that needs no byte fallback, each with its probability."""
    vocabulary = load_vocabulary(model, ALPHA)
    ids = {surface: i for i, surface in enumerate(vocabulary.surfaces)}

    def list_segmentations(suffix):
        heads = (
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in ids
        )
        return (
            [
                (ids[head], *tail)
                for head in heads
                for tail in list_segmentations(suffix[len(head) :])
            ]
            if suffix
            else [()]
        )

    def compute_probabilities(text):
        weights = {
            path: math.exp(vocabulary.log_weights[list(path)].sum())
            for path in list_segmentations(f" {text}".encode())
        }
        return {
            path: weight / sum(weights.values()) for path, weight in weights.items()
        }

    return compute_probabilities


def test_large_sample_returns_every_segmentation_once(spark, model, probabilities):
    result = sample_segmentations(
        documents(spark, [(1, "the 7 cat")]), model, samples=1_000, alpha=ALPHA
    )
    expected = [
        (list(path), math.log(p), 0.0) for path, p in probabilities("the 7 cat").items()
    ]
    assert_rows_equal(result.select("ids", "log_prob", "log_inclusion"), expected)


def test_frequencies_match_sampling_without_replacement(spark, model, probabilities):
    n, p = 20_000, probabilities("at in")
    result = sample_segmentations(
        documents(spark, [(i, "at in") for i in range(n)]),
        model,
        samples=3,
        alpha=ALPHA,
    )
    observed = [Counter(), Counter(), Counter()]
    estimate = defaultdict(float)
    for sample, ids, log_prob, log_inclusion in to_tuples(
        result.select("sample", "ids", "log_prob", "log_inclusion")
    ):
        observed[sample][tuple(ids)] += 1 / n
        estimate[tuple(ids)] += math.exp(log_prob - log_inclusion) / n
    for c in p:
        p_second = sum(p[a] * p[c] / (1 - p[a]) for a in p if a != c)
        p_third = sum(
            p[a] * p[b] / (1 - p[a]) * p[c] / (1 - p[a] - p[b])
            for a in p
            for b in p
            if len({a, b, c}) == 3
        )
        for frequencies, expected_prob in zip(observed, (p[c], p_second, p_third)):
            assert abs(frequencies[c] - expected_prob) < 4.5 * math.sqrt(
                expected_prob / n
            )
        assert estimate[c] == pytest.approx(p[c], abs=0.01)


def test_samples_depend_on_seed_and_key_but_not_on_partitioning(spark, model):
    rows = [(i, generate_text(i // 2, 80)) for i in range(40)]

    def collect_samples(rows, partitions, seed=0):
        result = sample_segmentations(
            documents(spark, rows, partitions), model, samples=3, seed=seed
        )
        return {
            (doc_id, sample): (tuple(ids), *scores)
            for doc_id, sample, ids, *scores in to_tuples(result)
        }

    baseline = collect_samples(rows, 1)
    assert collect_samples(rows[::3], 5).items() <= baseline.items()
    assert len(
        {
            ids
            for ids, *_ in [
                *baseline.values(),
                *collect_samples(rows, 1, seed=1).values(),
            ]
        }
    ) == 2 * 3 * len(rows)


def test_edge_case_rows_round_trip(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "  two  spaces "), (2, "<s> 漢字 🜁 </s>"), (3, "7")]
    encoded_df = sample_segmentations(documents(spark, rows), model, samples=3)
    assert_rows_equal(
        decode(encoded_df.filter("sample = 0"), model).select("doc_id", "text"),
        [(i, text or "") for i, text in rows],
    )
    result = encoded_df.toArrow()
    assert all(result["round_trip"].to_pylist())
    counts = Counter(result["doc_id"].to_pylist())
    assert [counts[doc_id] for doc_id in (900, 901, 3, 904, 905, 906)] == [
        1,
        1,
        1,
        3,
        3,
        9,
    ]


def test_handles_null_text_and_empty_input(spark, model):
    assert_rows_equal(
        sample_segmentations(documents(spark, [(1, None)]), model),
        [(1, 0, [], 0.0, 0.0, True)],
    )
    assert sample_segmentations(documents(spark, []), model).isEmpty()


def test_decodes_sentencepiece_output(spark, model):
    texts = ["Hello,  wörld\n🜁", " x", ""]
    encoded = [
        [1, *ids, 2] for ids in SentencePieceProcessor(model_file=model).encode(texts)
    ]
    decoded_df = decode(create_df(spark, "ids array<int>", [*encoded, None]), model)
    assert_rows_equal(decoded_df.select("text"), [(text,) for text in [*texts, None]])


def test_sentencepiece_decodes_job_output(spark, model, small_data):
    texts = dict(to_tuples(load(small_data, "documents").select(["doc_id", "text"])))
    result = jobs.sampled_encodings(spark, small_data).toArrow().to_pydict()
    assert set(result["doc_id"]) == set(texts)
    assert SentencePieceProcessor(model_file=model).decode(result["ids"]) == [
        texts[i] for i in result["doc_id"]
    ]
    assert np.all(
        np.isfinite(result["log_inclusion"]) & (np.array(result["log_inclusion"]) <= 0)
    )


@pytest.mark.parametrize("repeats", [60, 3_000])
def test_long_unbroken_text_is_sampled_from_full_lattice(spark, model, repeats):
    vocabulary = load_vocabulary(model, ALPHA)
    text = f" {'на' * repeats}".encode()
    weights = {
        surface: weight
        for surface, weight in zip(vocabulary.surfaces, vocabulary.log_weights)
    }
    chars, log_forward = text.decode(), [0.0]
    for end in range(1, len(chars) + 1):
        pieces = (
            (start, chars[start:end].encode()) for start in range(max(end - 16, 0), end)
        )
        log_forward.append(
            np.logaddexp.reduce(
                [
                    log_forward[pos] + weights[piece]
                    for pos, piece in pieces
                    if piece in weights
                ]
            )
        )

    docs = documents(spark, [(i, chars[1:]) for i in range(100)])
    boundary_counts = Counter()
    for ids, log_prob in to_tuples(
        sample_segmentations(docs, model, alpha=ALPHA).select("ids", "log_prob")
    ):
        assert b"".join(vocabulary.surfaces[i] for i in ids) == text and not set(
            ids
        ) & set(vocabulary.byte_ids)
        assert log_prob == pytest.approx(
            vocabulary.log_weights[ids].sum() - log_forward[-1]
        )
        boundary_counts.update(
            np.cumsum([len(vocabulary.surfaces[i]) for i in ids[:-1]]).tolist()
        )
    assert max(boundary_counts.values()) < 200
