"""Detect leaked credentials, including those whose parts are too generic to be recognised in isolation.

A credential has up to three parts: an *identifier* (the account), a *secret* (its password or token) and an *endpoint*
(the host). Strong patterns are always reported. A weak candidate, such as ``user=anna`` or ``pwd=x7``, is reported
only if an interval join finds a nearby complementary part in the same scope. Scopes end at blank lines, section
headings and document separators. They never span documents, so the join needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zvirka.llm.chunks import iter_text_chunks
from zvirka.llm.expressions import row_key, text_bytes
from zvirka.workers import register_pickle_by_value

register_pickle_by_value(__name__)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET],
    SECRET: [IDENTIFIER, ENDPOINT],
    ENDPOINT: [SECRET],
}
# Maximum distance between two parts of a credential, in code points.
MAX_PAIR_DISTANCE = 200
SCOPE_END = r"\n[ \t\r]*(?:\[[^\[\]\n]*\][ \t\r]*|---[ \t\r]*)?(?=\n)"
MIN_ENTROPY_BITS = 4.0

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_IDENTIFIER_NAME = r"user(?:_?name|[_ ]?id)?|uid|login|account|(?:client|app|key)_?id"
_ASSIGNMENT = rf"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_SCHEME = r"\b[A-Za-z][A-Za-z0-9+]{1,19}://"
# These stop at a slash, so match attempts after different schemes never overlap and the scan stays linear.
_URL_USER = r"[^\s:/@]+"
_URL_PASSWORD = r"[^\s/@]+"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::\d+)?"


def _build_setting_pattern(name_regex: str, value_regex: str) -> str:
    """Build a regex for a setting whose full name, or suffix after an underscore, matches ``name_regex``."""
    return rf"(?:\b|_)(?P<part>(?i:{name_regex}){_ASSIGNMENT_OPERATOR}{value_regex})"


def _is_high_entropy(match: re.Match) -> bool:
    token = match[0]
    entropy = -sum(
        n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()
    )
    return entropy >= MIN_ENTROPY_BITS and all(
        re.search(char_class, token) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


class SecretPattern(NamedTuple):
    """A detection rule with leftmost, non-overlapping matching. ``regex`` must be valid in both Python and RE2.

    Matches that fail ``accept`` are dropped. The span is the ``part`` group if present, otherwise the whole match.
    """

    kind: str
    role: str
    strong: bool
    regex: str
    accept: Callable[[re.Match], bool] = bool


PATTERNS = (
    SecretPattern(
        "assign", SECRET, True, _ASSIGNMENT, lambda match: len(match[1]) >= 6
    ),
    SecretPattern("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", SECRET, True, r"[0-9a-f]{24,}"),
    SecretPattern(
        "short_secret", SECRET, False, _ASSIGNMENT, lambda match: len(match[1]) < 6
    ),
    SecretPattern(
        "loose_secret",
        SECRET,
        False,
        _build_setting_pattern("pwd|pw|pass|passphrase|pin|auth|key", r"[^\s\"',;]+"),
    ),
    SecretPattern(
        "random", SECRET, False, r"[A-Za-z0-9+/_-]{32,}={0,2}", _is_high_entropy
    ),
    SecretPattern(
        "url_password",
        SECRET,
        False,
        rf"{_SCHEME}(?:{_URL_USER})?:(?P<part>{_URL_PASSWORD})@",
    ),
    SecretPattern(
        "user",
        IDENTIFIER,
        False,
        _build_setting_pattern(_IDENTIFIER_NAME, r"[\w.@+-]+"),
    ),
    SecretPattern(
        "url_user",
        IDENTIFIER,
        False,
        rf"{_SCHEME}(?P<part>{_URL_USER})(?::{_URL_PASSWORD})?@",
    ),
    SecretPattern(
        "url_host", ENDPOINT, False, rf"{_SCHEME}(?:{_URL_PASSWORD}@)?(?P<part>{_HOST})"
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        False,
        _build_setting_pattern("host|hostname|server|endpoint", _HOST),
    ),
    SecretPattern("address", ENDPOINT, False, r"\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b"),
)

_FINDING_TYPE = "struct<kind: string, role: string, strong: boolean, start: bigint, end: bigint, partner: bigint>"


def scan_secrets(
    docs: DataFrame,
    patterns: tuple[SecretPattern, ...] = PATTERNS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then by pattern order.

    Each finding has ``kind``, ``role``, ``strong`` and the code point offsets ``start`` and ``end`` (exclusive).
    ``partner`` is the start of the nearest complementary part within ``reach`` (the earlier one on a tie), or null.
    Secret values are not included in the result.

    Texts and parts are never truncated. Null or empty texts have no findings. Null and duplicate ids are preserved,
    and empty input produces an empty result. Other columns are ignored regardless of their names.
    """
    scan = partial(_scan_batches, patterns=patterns, reach=reach)
    return docs.select(row_key()[0], text_bytes()).mapInArrow(
        scan, f"doc_id bigint, findings array<{_FINDING_TYPE}>"
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch], patterns: tuple[SecretPattern, ...], reach: int
) -> Iterator[pa.RecordBatch]:
    kinds, roles, is_strong = (np.array(values) for values in list(zip(*patterns))[:3])
    for chunk in iter_text_chunks(batches):
        candidates = np.array(
            sorted(_find_candidates(chunk["text"], patterns)), np.int64
        ).reshape(-1, 5)
        row, start, pattern_idx, end, scope = candidates.T
        # Offset the chunk's scopes along one axis, more than ``reach`` apart, so parts never pair across scopes.
        scope_id = np.cumsum(np.diff(row, prepend=-1) | np.diff(scope, prepend=-1) != 0)
        scope_offset = scope_id * (end.max(initial=0) + reach + 1)
        partner = _find_nearest_complements(
            start + scope_offset, end + scope_offset, roles[pattern_idx], reach
        )

        is_reported = is_strong[pattern_idx] | (partner >= 0)
        fields = (
            kinds[pattern_idx],
            roles[pattern_idx],
            is_strong[pattern_idx],
            start,
            end,
            pa.array(start[partner], mask=partner < 0),
        )
        findings = pa.StructArray.from_arrays(
            fields, ["kind", "role", "strong", "start", "end", "partner"]
        )
        row_offsets = np.searchsorted(row[is_reported], np.arange(chunk.num_rows + 1))
        findings_per_row = pa.ListArray.from_arrays(
            row_offsets, findings.filter(is_reported)
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "findings": findings_per_row})


def _find_candidates(
    texts: pa.Array, patterns: tuple[SecretPattern, ...]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (row, start, pattern index, end, scope) per candidate. Few texts match, so RE2 prefilters them."""
    combined_regex = "|".join(
        f"(?:{pattern.regex.replace('?P<part>', '?:')})" for pattern in patterns
    )
    matched_rows = pc.indices_nonzero(pc.match_substring_regex(texts, combined_regex))
    matched_texts = texts.take(matched_rows)
    hits = np.array(
        [pc.match_substring_regex(matched_texts, pattern.regex) for pattern in patterns]
    ).T
    for row, text, row_hits in zip(
        matched_rows.to_pylist(), matched_texts.to_pylist(), hits
    ):
        text = text.decode(errors="replace")
        scope_ends = np.array([match.start() for match in re.finditer(SCOPE_END, text)])
        for pattern_idx in np.flatnonzero(row_hits):
            for match in filter(
                patterns[pattern_idx].accept,
                re.finditer(patterns[pattern_idx].regex, text, re.ASCII),
            ):
                start, end = match.span("part" if "part" in match.re.groupindex else 0)
                yield row, start, pattern_idx, end, scope_ends.searchsorted(start)


def _find_nearest_complements(
    start: np.ndarray, end: np.ndarray, role: np.ndarray, reach: int
) -> np.ndarray:
    """Return the index of each interval's nearest complement within ``reach``, or -1. Input must be sorted by start."""
    partner = np.full(len(start), -1)
    for source_role, complement_roles in COMPLEMENTARY_ROLES.items():
        sources = np.flatnonzero(role == source_role)
        complements = np.flatnonzero(np.isin(role, complement_roles))
        if not len(complements):
            continue
        n_before = np.searchsorted(start[complements], start[sources], "right")
        running_max_end = np.maximum.accumulate(end[complements])
        prev_idx = complements[
            np.searchsorted(
                running_max_end,
                np.minimum(running_max_end[n_before - 1], start[sources]),
            )
        ]
        next_idx = complements[np.minimum(n_before, len(complements) - 1)]
        gap_before = np.where(
            n_before > 0, np.maximum(start[sources] - end[prev_idx], 0), np.inf
        )
        gap_after = np.where(
            n_before < len(complements),
            np.maximum(start[next_idx] - end[sources], 0),
            np.inf,
        )
        nearest = np.where(gap_before <= gap_after, prev_idx, next_idx)
        partner[sources] = np.where(
            np.minimum(gap_before, gap_after) <= reach, nearest, -1
        )
    return partner
