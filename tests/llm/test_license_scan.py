import random
import re
import tracemalloc
from itertools import combinations

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, load, get_physical_plan, to_tuples
from zvirka.llm import license_scan
from zvirka.llm.jobs import license_report
from zvirka.llm.license_scan import NOTICES, Notice, scan_licenses

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
PERIODIC_NOTICES = (
    Notice("a", "ab ab ab", 2),
    Notice("b", "ba é 1", 1),
    Notice("c", "a a"),
    Notice("d", "abbab ba", 3),
)


def tokenize(text):
    return [word.encode().lower().decode() for word in WORD.findall(text or "")]


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def contains_license_name(words, notice):
    """Return whether consecutive words match the notice's license name, allowing for homoglyphs.

    Also true if the notice has no name, or if the words equal its phrase when spaces are ignored.
    """

    def normalise_homoglyphs(text):
        return [
            next(
                (group for group in ("o0", "i1l", "s5", "g6", "b8") if char in group),
                char,
            )
            for char in text
        ]

    candidates = (
        "".join(words[first:stop])
        for first, stop in combinations(range(len(words) + 1), 2)
    )
    matches_phrase = "".join(words) == "".join(tokenize(notice.phrase))
    return (
        not notice.name
        or matches_phrase
        or normalise_homoglyphs(notice.name.lower())
        in map(normalise_homoglyphs, candidates)
    )


def brute_force_matches(text, notices):
    """Find matches by comparing every window of consecutive words with every notice by edit distance."""
    words = tokenize(text)
    spans = [match.span() for match in WORD.finditer(text)]
    candidates = []
    for notice_index, notice in enumerate(notices):
        phrase = " ".join(tokenize(notice.phrase))
        numbers_pattern = ".*".join(
            f"(?<![0-9]){digits}(?![0-9])" for digits in re.findall("[0-9]+", phrase)
        )
        for first in range(len(words)):
            for stop in range(first + 1, len(words) + 1):
                window = " ".join(words[first:stop])
                if abs(len(window) - len(phrase)) <= notice.max_edits and re.search(
                    numbers_pattern, window
                ):
                    if (
                        edits := levenshtein(window, phrase)
                    ) <= notice.max_edits and contains_license_name(
                        words[first:stop], notice
                    ):
                        candidates.append(
                            (edits / len(phrase), first, stop, notice_index, edits)
                        )
    selected = []
    for edit_ratio, first, stop, notice_index, edits in sorted(candidates):
        if not edits or all(
            stop <= other[0] or other[1] <= first for other in selected
        ):
            selected.append((first, stop, notice_index, edits, 1 - edit_ratio))
    return [
        (
            *notices[notice_index][:2],
            edits,
            similarity,
            first,
            stop - first,
            spans[first][0],
            spans[stop - 1][1],
        )
        for first, stop, notice_index, edits, similarity in sorted(selected)
    ]


def garbled(rng, phrase, alphabet, max_edits):
    """Return the phrase with up to ``max_edits`` random synthetic typos."""
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randint(0, len(phrase))
        phrase = (
            phrase[:pos]
            + rng.choice(["", *alphabet])
            + phrase[pos + rng.randint(0, 1) :]
        )
    return phrase


def run_scan(spark, texts, notices=NOTICES):
    rows = to_tuples(scan_licenses(documents(spark, enumerate(texts)), notices))
    return [
        [tuple(match.values()) for match in matches]
        for _, _, matches in sorted(rows, key=lambda row: row[0])
    ]


@pytest.mark.parametrize(
    ("notices", "alphabet"),
    [(NOTICES, "aeil2 -\né😀"), (PERIODIC_NOTICES, "ab é1")],
    ids=["real", "odd"],
)
def test_seed_filtering_matches_brute_force(spark, notices, alphabet):
    rng = random.Random(5)

    def generate_noisy_text():
        sampled_notices = rng.choices(notices, k=4)
        return " ".join(
            garbled(rng, notice.phrase, alphabet, notice.max_edits + 1)
            for notice in sampled_notices
        )

    texts = [generate_noisy_text() for _ in range(60)]
    expected = [brute_force_matches(text, notices) for text in texts]
    assert run_scan(spark, texts, notices) == expected
    assert {match[2] for matches in expected for match in matches} >= {0, 1, 2, 3}


def test_reports_spans_and_labels_and_ignores_near_misses(spark):
    # The misspellings are synthetic.
    cases = {
        "😀 Released under\n * the MIT Lisence.": [
            ("mit", 2, "under\n * the MIT Lisence")
        ],
        "under the MPL license": [("mpl", 0, "under the MPL license")],
        "GNU Genral Public Licence (version 3)": [
            ("gpl-3", 2, "GNU Genral Public Licence (version 3")
        ],
        "Apache License, Version 1.1": [],
        "CC BY-ND, cc by nc": [
            ("cc-by-nd", 0, "CC BY-ND"),
            ("cc-by-nc", 0, "cc by nc"),
        ],
        "acc by ncr under the new driving license": [],
    }
    for (text, expected), matches in zip(
        cases.items(), run_scan(spark, cases), strict=True
    ):
        assert [
            (label, edits, text[start:end])
            for label, _, edits, *_, start, end in matches
        ] == expected


def test_fuzzy_matching_does_not_confuse_similar_license_names(spark):
    # The OCR errors are synthetic.
    label_by_name = {
        "AGPL": "agpl",
        "M1T": "mit",
        "M.I.T.": "mit",
        "B5D": "bsd",
        "L-GPL": "lgpl",
        "6PL": "gpl",
    }
    unknown_names = "BSL", "EPL", "EUPL", "OFL", "SSPL", "ISO", "site", "limit", "bad"
    cases = {
        f"under the {name} license": [label] for name, label in label_by_name.items()
    }
    cases |= {f"under the {name} license": [] for name in unknown_names}
    cases |= {
        "under theMIT license": ["mit"],
        "undr the BSD licence": ["bsd"],
        "under the BSL licence": [],
    }
    assert {
        text: [match[0] for match in matches]
        for text, matches in zip(cases, run_scan(spark, cases))
    } == cases
    with pytest.raises(ValueError, match="a word of its phrase"):
        scan_licenses(
            documents(spark, []), [Notice("gpl", "under the LGPL license", 2, "GPL")]
        )


def test_peak_memory_is_small_multiple_of_text_size():
    text = ("a bc däf ghij " * 50_000 + "under the MIT license").encode()
    tracemalloc.start()
    try:
        [(_, n_words, [match])] = license_scan._scan_rows([(1, text)], NOTICES)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (n_words, *match[4:]) == (200_004, 200_000, 4, 700_000, 700_021)
    assert peak_bytes < 10 * len(text)


def test_edge_cases_and_long_texts_are_fully_scanned_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} All rigths reserved"),
        (2, "CC BY-NC " * 20_000),
    ]
    result = scan_licenses(documents(spark, rows))
    expected = [
        (doc_id, len(tokenize(text)), {1: 1, 2: 20_000}.get(doc_id, 0))
        for doc_id, text in rows
    ]
    assert_rows_equal(result.selectExpr("doc_id", "n_words", "size(matches)"), expected)
    assert "hashpartitioning" not in get_physical_plan(result)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_notice_too_short_for_its_max_edits(spark):
    with pytest.raises(ValueError, match="longer than"):
        scan_licenses(documents(spark, []), [Notice("short", "(c)", 1)])


def test_report_counts_exact_match_positions(spark, medium_data):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    expected = []
    for doc_id, text in to_tuples(
        load(medium_data, "documents").select(["doc_id", "text"])
    ):
        normalised = f" {' '.join(tokenize(text))} "
        hits = [
            (hit.start(), label_by_phrase[phrase])
            for phrase in label_by_phrase
            for hit in re.finditer(f" {phrase}(?= )", normalised)
        ]
        positions = [normalised.count(" ", 0, offset) for offset, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        position_range = min(positions, default=None), max(positions, default=None)
        expected.append(
            (doc_id, len(tokenize(text)), len(positions), *position_range, labels)
        )
    report = license_report(spark, medium_data).toArrow()
    assert_rows_equal(report.select(range(6)), expected)
    rows = report.to_pylist()
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in rows
    )
    assert all((row["score"] > 0.8) == bool(row["labels"]) for row in rows)
    assert {*label_by_phrase.values(), "gpl-3", "all-rights-reserved"} <= {
        row["labels"] for row in rows
    }
