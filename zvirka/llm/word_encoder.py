"""Encode texts with the ``tokenizers`` library, tokenizing each distinct word only once."""

import re
import string
import struct
from itertools import product
from unicodedata import category

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from zvirka.llm.chunks import split_into_units, concat_pieces
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 48

_TRAILING_PUNCTUATION = ".,;:!?"
_SPACES = [character for character in map(chr, range(0x3001)) if character.isspace()]
# The cased letters of the Latin, Greek, Cyrillic and Armenian scripts.
_LETTERS = [
    character
    for character in map(chr, range(0x590))
    if category(character) in ("Ll", "Lu")
]
_PROBE_PARTS = [
    "It's",
    "word",
    " camelCase",
    " ΟΔΟΣ",
    "É",
    "e\u0301",
    "語",
    "12",
    "...",
    "!",
    " ",
    "  ",
    "\n",
    "\u00a0",
]


class WordEncoder:
    """Encodes texts as token ids, packed as little-endian integers of ``id_bytes`` bytes, without special tokens.

    In most tokenizers, a token never spans a word and the whitespace or punctuation after it. A text can then be split
    at those boundaries and its ids assembled from a per-word cache, which is many times faster. An uncached word of
    plain letters goes directly to the tokenizer's model, using a character mapping that reproduces the normaliser and
    pre-tokenizer. These optimisations are validated on probe texts; if any id differs, texts are encoded unsplit.
    """

    def __init__(self, tokenizer_json: str, id_bytes: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_format = {2: "H", 4: "I"}[id_bytes]
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered: dict[bytes, bytes] = {}

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        drops_spaces = not _pre_tokenize(self._tokenizer, string.whitespace)
        self._cuts = _build_word_boundary_table(added_tokens, drops_spaces)
        self._prefix, self._spelling = _infer_char_mapping(
            self._tokenizer, added_tokens
        )
        space_pattern = f"[{string.whitespace}]" if drops_spaces else " "
        letters = "".join(map(chr, self._spelling))
        self._is_plain = re.compile(
            f"{space_pattern}[{letters}]+" if letters else "(?!)"
        ).fullmatch
        probes = [
            "".join(parts)
            for parts in product(
                _PROBE_PARTS, [*_PROBE_PARTS, *added_tokens[:8]], _PROBE_PARTS
            )
        ]
        expected = [
            self._serialise(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in probes
        ]
        self.by_word = self.encode(pa.array(probes)).to_pylist() == expected
        if not self.by_word:
            self._cuts[:], self._is_plain, self._remembered = (
                False,
                lambda text: False,
                {},
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialised token ids for each of the UTF-8 ``texts``."""
        units, unit_offsets = split_into_units(texts, self._cuts)
        words = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._remembered.get, words))
        for index in [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]:
            word = words[index]
            ids[index] = self._serialise(self._ids(word.decode(errors="replace")))
            if (
                len(self._remembered) < MAX_CACHED_WORDS
                and len(word) <= MAX_CACHED_WORD_BYTES
            ):
                self._remembered[word] = ids[index]
        return concat_pieces(
            pa.array(ids, pa.large_binary()), units.indices, unit_offsets
        )

    def _ids(self, text: str) -> list[int]:
        if self._is_plain(text):
            return [
                token.id
                for token in self._model.tokenize(
                    self._prefix + text[1:].translate(self._spelling)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _serialise(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_format}", *ids)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return (
        [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )


def _infer_char_mapping(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> tuple[str, dict[int, str]]:
    """Infer the pre-tokenized form of a word's leading space, and of each letter that never splits a word."""
    prefix = "".join(_pre_tokenize(tokenizer, " a")).removesuffix("a")
    if any(token.strip().isalpha() for token in added_tokens):
        return prefix, {}
    probe_results = (
        (letter, _pre_tokenize(tokenizer, f" a{letter}a")) for letter in _LETTERS
    )
    return prefix, {
        ord(letter): parts[0][len(prefix) + 1 : -1]
        for letter, parts in probe_results
        if len(parts) == 1
    }


def _build_word_boundary_table(
    added_tokens: list[str], drops_spaces: bool
) -> np.ndarray:
    """Mark the byte pairs to split between: before whitespace, and between an ASCII letter and trailing punctuation.

    If the tokenizer encodes whitespace, consecutive whitespace is not split.
    """
    boundaries = np.zeros((256, 256), bool)
    boundaries[:, list(string.whitespace.encode())] = True
    boundaries[[space.encode()[-1] for space in _SPACES]] &= drops_spaces
    boundaries[
        np.ix_(
            list(string.ascii_letters.encode()), list(_TRAILING_PUNCTUATION.encode())
        )
    ] = True
    for token in map(str.encode, added_tokens):
        boundaries[list(token[:-1]), list(token[1:])] = False
    return boundaries
