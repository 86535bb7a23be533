"""Detect short license notices with fuzzy matching that tolerates typos, OCR errors and comment markers.

Texts and notices are normalised to terms joined by single spaces, so case, punctuation and line breaks do not count as
edits. A notice that allows k edits is split into k + 1 seeds. An edit affects only one seed, so every match contains
an exact seed within k characters of its expected offset (Wu and Manber, 1992). One Aho-Corasick pass finds the seeds
of all notices, and only the few candidate spans around them are verified by the fuzzy matcher in ``regex``.

Each document is scanned in its input partition as a single string, without building a word list. There is no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from zvirka.llm.expressions import row_key, text_bytes
from zvirka.llm.terms import NORMALIZATION_TABLE, TERM_PATTERN
from zvirka.operators.row_streams import map_partition_rows
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)


class Notice(NamedTuple):
    """A ``phrase`` that identifies the license ``label`` when matched within an edit distance of ``max_edits``.

    Set ``name`` when a single short word distinguishes the license from others. An edit could turn it into another
    license, such as BSD into BSL, so that word may differ only by spacing or homoglyphs.
    """

    label: str
    phrase: str
    max_edits: int = 0
    name: str = ""


# Common short notices for well-known licenses. Abbreviations that differ by one letter require an exact match.
NOTICES = (
    Notice("agpl", "under the AGPL license", 2, "AGPL"),
    Notice("agpl", "GNU Affero General Public License", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache-2", "Apache License, Version 2", 2),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0", 2),
    Notice("bsd", "under the BSD license", 2, "BSD"),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by", "Creative Commons Attribution 4.0", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 4),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", 4),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    Notice("cc0", "CC0 1.0"),
    Notice("gpl", "under the GPL license", 2, "GPL"),
    Notice("gpl", "terms of the GNU General Public License", 3),
    Notice("gpl-2", "GNU General Public License, version 2", 3),
    Notice("gpl-3", "GNU General Public License, version 3", 3),
    Notice("isc", "under the ISC license", 2, "ISC"),
    Notice("lgpl", "under the LGPL license", 2, "LGPL"),
    Notice("lgpl", "GNU Lesser General Public License", 3),
    Notice("mit", "under the MIT license", 2, "MIT"),
    Notice("mit", "SPDX-License-Identifier: MIT", 1),
    Notice("mpl", "under the MPL license", 2, "MPL"),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("public-domain", "released into the public domain", 3),
)

# Characters that OCR commonly confuses, after lowercasing.
_HOMOGLYPHS = str.maketrans(
    {"0": "o", "1": "i", "l": "i", "5": "s", "6": "g", "8": "b"}
)
_MATCH_FIELDS = (
    "label: string, phrase: string, edits: int, similarity: double, "
    "word: bigint, n_words: bigint, start: bigint, end: bigint"
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each input row, with matches ordered by start position.

    A match is a span of whole words within a notice's edit limit. It must contain the notice's name and numbers, since
    a different version is a different license. Its fields are the notice's ``label`` and ``phrase``, ``edits`` (edit
    distance), ``similarity`` (1 - edits / phrase length), ``word`` (zero-based index of the first word), ``n_words``,
    and the code point offsets ``start`` and ``end`` (exclusive). All exact matches are reported. Fuzzy matches are
    selected by descending similarity, then position, then order in ``notices``, skipping any that overlap a match
    already selected.

    Texts are never truncated, and a null or empty text has no words or matches. Null and duplicate ids pass through,
    and empty input produces an empty result. Other columns are ignored, regardless of name.
    """
    if not notices or not all(
        0 <= notice.max_edits < len(_normalise_phrase(notice.phrase))
        for notice in notices
    ):
        raise ValueError(
            "there must be a notice, and each must be longer than the edits that it allows"
        )
    if any(
        notice.name
        and _normalise_phrase(notice.name)
        not in _normalise_phrase(notice.phrase).split(" ")
        for notice in notices
    ):
        raise ValueError("the name of a notice must be a word of its phrase")
    scan_partition = partial(_scan_rows, notices=tuple(notices))
    schema = f"doc_id bigint, n_words bigint, matches array<struct<{_MATCH_FIELDS}>>"
    return map_partition_rows(
        docs.select(row_key()[0], text_bytes()), scan_partition, schema
    )


def _normalise_text(text: bytes) -> str:
    return (
        re.sub(b"  +", b" ", text.translate(NORMALIZATION_TABLE))
        .strip()
        .decode(errors="replace")
    )


def _normalise_phrase(phrase: str) -> str:
    return _normalise_text(phrase.encode())


def _scan_rows(rows: Iterator[tuple], notices: Sequence[Notice]) -> Iterator[tuple]:
    matcher = _NoticeMatcher(notices)
    for doc_id, text in rows:
        normalised = _normalise_text(text)
        hits = _resolve_overlaps(matcher.find(f" {normalised} "))
        spans = (
            _word_spans(
                text,
                {
                    word_idx
                    for _, start, stop, *_ in hits
                    for word_idx in (start, stop - 1)
                },
            )
            if hits
            else {}
        )
        matches = [
            (
                *notices[notice_idx][:2],
                edits,
                1 - edit_ratio,
                start,
                stop - start,
                spans[start][0],
                spans[stop - 1][1],
            )
            for edit_ratio, start, stop, notice_idx, edits in hits
        ]
        yield doc_id, normalised.count(" ") + bool(normalised), matches


def _word_spans(text: bytes, word_indices: set[int]) -> dict[int, tuple[int, int]]:
    words = islice(
        re.finditer(TERM_PATTERN, text.decode(errors="replace")), max(word_indices) + 1
    )
    return {
        word_idx: word.span()
        for word_idx, word in enumerate(words)
        if word_idx in word_indices
    }


class _NoticeVerifier:
    """Verifies candidate spans against a single notice."""

    def __init__(self, notice: Notice):
        self.phrase = _normalise_phrase(notice.phrase)
        self.max_edits = notice.max_edits
        escaped = regex.escape(self.phrase)
        self.patterns = [
            regex.compile(f"(?:{escaped}){{e<={edits}}}")
            for edits in range(self.max_edits + 1)
        ]
        self.numbers = re.findall("[0-9]+", self.phrase)
        name_pattern = " ?".join(
            map(re.escape, _normalise_phrase(notice.name).translate(_HOMOGLYPHS))
        )
        self.name = re.compile(f" {name_pattern} " if name_pattern else "")

    def fewest_edits(self, candidate: str) -> int | None:
        """Return the edit distance, or None if it exceeds the limit or the candidate lacks the name or a number."""
        numbers = iter(re.findall("[0-9]+", candidate))
        if not all(
            expected in numbers for expected in self.numbers
        ) or not self._is_named(candidate):
            return None
        return next(
            (
                edits
                for edits, pattern in enumerate(self.patterns)
                if pattern.fullmatch(candidate)
            ),
            None,
        )

    def _is_named(self, candidate: str) -> bool:
        only_spaces_differ = candidate.replace(" ", "") == self.phrase.replace(" ", "")
        return only_spaces_differ or bool(
            self.name.search(f" {candidate.translate(_HOMOGLYPHS)} ")
        )


class _NoticeMatcher:
    """Matches notices using one Aho-Corasick automaton for all seeds and one verifier per notice."""

    def __init__(self, notices: Sequence[Notice]):
        self.verifiers = [_NoticeVerifier(notice) for notice in notices]
        locations_by_seed = defaultdict(list)
        for notice_idx, verifier in enumerate(self.verifiers):
            phrase, n_seeds = verifier.phrase, verifier.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                locations_by_seed[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self.seeds.add_word(seed, locations)
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[float, int, int, int, int]]:
        """Return all matches as (edit ratio, start word index, exclusive end word index, notice index, edits).

        ``text`` must have single spaces between words, plus one leading and one trailing space.
        """
        matches = set(self._runs(text))
        boundaries = sorted(
            {
                offset
                for _, left_space, right_space, *_ in matches
                for offset in (left_space, right_space)
            }
        )
        next_word_idx = dict(
            zip(
                boundaries,
                accumulate(
                    text.count(" ", *span) for span in pairwise([0, *boundaries])
                ),
            )
        )
        return [
            (edit_ratio, next_word_idx[left_space], next_word_idx[right_space], *rest)
            for edit_ratio, left_space, right_space, *rest in matches
        ]

    def _runs(self, text: str) -> Iterator[tuple[float, int, int, int, int]]:
        """Yield each match once per seed it contains, with the offsets of its enclosing spaces, not word indices."""
        for last_char_idx, locations in self.seeds.iter(text):
            for notice_idx, seed_end in locations:
                verifier = self.verifiers[notice_idx]
                length = len(verifier.phrase)
                for left_space in _find_nearby_spaces(
                    text, last_char_idx - seed_end, verifier.max_edits
                ):
                    for right_space in _find_nearby_spaces(
                        text, left_space + length + 1, verifier.max_edits
                    ):
                        edits = verifier.fewest_edits(
                            text[left_space + 1 : right_space]
                        )
                        if edits is not None:
                            yield edits / length, left_space, right_space, notice_idx, edits


def _find_nearby_spaces(text: str, offset: int, max_distance: int) -> list[int]:
    return [
        i
        for i in range(
            max(offset - max_distance, 0), min(offset + max_distance + 1, len(text))
        )
        if text[i] == " "
    ]


def _resolve_overlaps(matches: Iterable[tuple]) -> list[tuple]:
    selected, covered_words = [], set()
    for match in sorted(matches):
        edit_ratio, start, stop, *_ = match
        if not edit_ratio or covered_words.isdisjoint(range(start, stop)):
            selected.append(match)
            covered_words.update(range(start, stop))
    return sorted(selected, key=lambda match: match[1:])
