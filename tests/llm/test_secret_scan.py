"""Tests for secret scanning. All credentials, usernames and hosts in this module are fake."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, load, to_tuples
from zvirka.llm import jobs
from zvirka.llm.secret_scan import (
    COMPLEMENTARY_ROLES,
    ENDPOINT,
    IDENTIFIER,
    SECRET,
    SecretPattern,
    scan_secrets,
)

ACCESS_KEY = "AKIA" + "MADEUP01" * 2
RANDOM_KEY = "made/UP+key0123456789abcdefGHIJKLmnopqrs"


def found(spark, texts):
    findings_by_id = dict(to_tuples(scan_secrets(documents(spark, enumerate(texts)))))
    return {
        text: [(f["kind"], text[f["start"] : f["end"]]) for f in findings_by_id[i]]
        for i, text in enumerate(texts)
    }


def find_strong_spans(text):
    assignments = re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.I | re.A,
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        "user=anna": [],
        "pwd=x7": [],
        RANDOM_KEY: [],
        "user=anna host=db.example.org": [],
        "pwd=x7 pin=12": [],
        "😀 db_user=anna\npwd=x7": [("user", "user=anna"), ("loose_secret", "pwd=x7")],
        "192.0.2.1:5432 password: abc": [
            ("address", "192.0.2.1:5432"),
            ("short_secret", "password: abc"),
        ],
        f"{ACCESS_KEY} {RANDOM_KEY}": [("access", ACCESS_KEY), ("random", RANDOM_KEY)],
        f"{ACCESS_KEY} {'Word1' * 8}": [("access", ACCESS_KEY)],
        "postgres://anna:x7@db.example.org:5432/shop": [
            ("url_user", "anna"),
            ("url_password", "x7"),
            ("url_host", "db.example.org:5432"),
        ],
        "see https://example.org/ and ssh://anna@example.org": [],
        "user=anna\n \npwd=x7": [],
        "user=anna\r\n[other]\r\npwd=x7": [],
        f"user=anna{' ' * 200}pwd=x7": [
            ("user", "user=anna"),
            ("loose_secret", "pwd=x7"),
        ],
        f"user=anna{' ' * 201}pwd=x7": [],
        f"{LONG_TEXT} login: anna token=abcdef": [
            ("user", "login: anna"),
            ("assign", "token=abcdef"),
        ],
    }
    assert found(spark, list(expected)) == expected


def test_interval_join_matches_brute_force(spark):
    roles = {"i+": IDENTIFIER, "s[si]*": SECRET, "e[ s]*e": ENDPOINT}
    patterns = tuple(
        SecretPattern(role, role, False, regex) for regex, role in roles.items()
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["i", "s", "e", " ", "....", "\n\n"], k=25))
        for _ in range(300)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (*m.span(), role, text.count("\n\n", 0, m.start()))
            for regex, role in roles.items()
            for m in re.finditer(regex, text)
        ]
        for start, end, role, scope in matches:
            gaps = [
                (max(a - end, start - b, 0), a)
                for a, b, r, s in matches
                if s == scope and r in COMPLEMENTARY_ROLES[role]
            ]
            expected += (
                [(doc_id, role, start, min(gaps)[1])]
                if gaps and min(gaps)[0] <= 3
                else []
            )
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), patterns, reach=3)
    findings_df = scanned_df.selectExpr("doc_id", "inline(findings)")
    assert_rows_equal(
        findings_df.select("doc_id", "role", "start", "partner"), expected
    )


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    assert_rows_equal(
        scan_secrets(documents(spark, EDGE_CASE_ROWS)),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_job_matches_reference_for_strong_patterns(spark, medium_data, tmp_path):
    rng = random.Random(1)
    fragments = 'token|Secret|ſecret|API_KEY|apikey|=|: |"| |😀|abc|0123456789ab|AKIA|MADEUP01'.split(
        "|"
    )
    texts = load(medium_data, "documents")["text"].to_pylist()
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(2_000)]
    unused_columns = dict.fromkeys(
        ["lang", "source", "n_chars"], pa.nulls(len(texts), pa.string())
    )
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts, **unused_columns}),
        tmp_path / "documents.parquet",
    )
    for doc_id, *counts, digest, reported_spans, _ in to_tuples(
        jobs.secret_report(spark, str(tmp_path))
    ):
        spans = find_strong_spans(texts[doc_id])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in expected_spans
        ] == expected_spans


def test_detects_url_credentials_of_any_length(spark):
    cases = [
        (("url_user", "u" * n), ("url_password", "x" * n), ("url_host", "example.org"))
        for n in (256, 257, 10**5)
    ]
    expected = {
        "https://{}:{}@{}".format(*(text for _, text in url_parts)): list(url_parts)
        for url_parts in cases
    }
    near_misses = "ftp://" + "_:" * 300_000 + " " + "ftp://_:_" * 50_000 + " user=anna"
    assert found(spark, [*expected, near_misses]) == expected | {near_misses: []}
