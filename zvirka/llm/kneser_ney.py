"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored as sorted arrays of hashes.

Text is normalised to lower-case letters and marks, with each run of other characters collapsed to one space. An n-gram
is a row of code points, the last of which is predicted from the others.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of Unicode letters. The lowest order is interpolated with a uniform distribution over them.
ALPHABET_SIZE = 2**17
_SPACE = ord(" ")


class SortedHashMap(NamedTuple):
    """A map from sorted 64-bit keys to numeric values, looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


# One pair per order, lowest first: the discounted probability of each n-gram and the backoff weight of each context.
CharacterModel = list[tuple[SortedHashMap, SortedHashMap]]


class NgramBatch(NamedTuple):
    """Texts encoded as a ``sequence`` of indices into distinct ``grams``. Text i has offsets ``bounds[i:i + 2]``."""

    grams: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray


def extract_ngrams(texts: Sequence[str], order: int) -> NgramBatch:
    """Extract the n-gram ending at each symbol, padding texts with ``order`` leading spaces and one trailing space."""
    return extract_ngrams_from_parts([f"{' ' * order}{text} " for text in texts], order)


def split_with_context(text: str, order: int, part_size: int) -> Iterator[str]:
    """Yield parts of ``part_size`` characters, each prefixed with its context so splitting preserves the n-grams."""
    context, padded_text = " " * order, f"{text} "
    for start in range(0, len(padded_text), part_size):
        part = context + padded_text[start : start + part_size]
        yield part
        if start + part_size < len(padded_text):
            runs = groupby(map(_to_symbol, reversed(part)))
            symbols = (
                chr(symbol)
                for symbol, run in runs
                for _ in ([run] if symbol == _SPACE else run)
            )
            context = "".join(islice(symbols, order))[::-1].rjust(order)


def extract_ngrams_from_parts(parts: Sequence[str], order: int) -> NgramBatch:
    """Extract n-grams from text parts, using the first ``order`` characters of each part as context only."""
    code_points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
    symbol_lookup = np.zeros(code_points.max() + 1, np.uint32)
    symbol_lookup[code_points] = 1
    symbol_lookup[symbol_lookup > 0] = [
        _to_symbol(chr(code)) for code in np.flatnonzero(symbol_lookup)
    ]
    symbols = symbol_lookup.take(code_points)

    is_predicted = symbols != _SPACE
    is_predicted[1:] |= is_predicted[:-1].copy()
    part_offsets = np.cumsum([0, *map(len, parts[:-1])])
    keep_mask = is_predicted.copy()
    context_indices = part_offsets[:, None] + np.arange(order)
    keep_mask[context_indices], is_predicted[context_indices] = True, False
    windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], order)
    window_indices = np.flatnonzero(is_predicted[keep_mask][order - 1 :])

    sequence, unique_hashes = pd.factorize(_hash(windows)[window_indices])
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[sequence] = window_indices
    sizes = np.add.reduceat(is_predicted, part_offsets, dtype=np.int64)
    return NgramBatch(windows[unique_indices], sequence, np.append(0, sizes.cumsum()))


def fit_character_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit a model to distinct ``ngrams`` and their ``counts``. Lower orders use continuation counts."""
    model = []
    while ngrams.shape[1]:
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
        )
        contexts, context_ids, n_successors = np.unique(
            _hash(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts)
        hashes = _hash(ngrams)
        sort_order = np.argsort(hashes)
        discounted_probs = SortedHashMap(
            hashes[sort_order], ((counts - discount) / totals[context_ids])[sort_order]
        )
        model.append(
            (
                discounted_probs,
                SortedHashMap(contexts, discount * n_successors / totals),
            )
        )
        _, first_indices, counts = np.unique(
            _hash(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return model[::-1]


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last symbol given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order in range(1, ngrams.shape[1] + 1):
        hashes, first_indices, inverse = np.unique(
            _hash(ngrams[:, -order:]), return_index=True, return_inverse=True
        )
        contexts = _hash(ngrams[first_indices, -order:-1])
        for model_probs, model in zip(probs, models):
            discounted_probs, backoffs = (
                SortedHashMap(*arrays) for arrays in model[order - 1]
            )
            model_probs *= backoffs.get(contexts, 1.0)[inverse]
            model_probs += discounted_probs.get(hashes, 0.0)[inverse]
    return -np.log2(probs)


def _to_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for position, symbols in enumerate(ngrams.T):
        hashes += symbols * np.uint64(xxh3_64_intdigest(b"", position) | 1)
    return hashes
