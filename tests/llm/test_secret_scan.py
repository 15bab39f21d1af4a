"""Tests for secret scanning. All credentials and addresses in this file are fake."""

import hashlib
import random
import re
from collections import Counter

import regex

from crewledger.llm.queries import secret_spans
from crewledger.llm.secret_scan import DETECTORS, SECRET, scan_secrets
from tests.llm.support import documents, make_edge_case_rows, get_physical_plan
from tests.support import values

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 2 + "42"
FAKE_SECRET = "MadeUpForTheTest0123456789/xyzXYZ"
FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_SECRET,
        "0a" * 12,
        "0a" * 11 + "f",
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        " : ",
        '"',
    ),
    *(
        "short",
        "longer",
        "user=nobody",
        " pwd=none1",
        " https://db.example/x",
        "host: db.example",
        " ",
        " ",
        "😀",
    ),
    *("\n", "\n \n", "\n[other]", "~" * 17, " db://nobody:", "@db.example"),
]


def find_core_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    return sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )


def brute_force_findings(text, max_distance):
    scope_boundaries = [
        match.start()
        for match in re.finditer(r"\n(?:[ \t\r]*\n|\[[^\]\n]{1,80}\])", text)
    ]
    candidates = [
        (
            detector,
            *match.span(),
            sum(boundary <= match.start() for boundary in scope_boundaries),
        )
        for detector in DETECTORS
        for match in regex.finditer(detector.pattern, text, regex.A)
        if re.search(detector.valid, match[0])
    ]
    for detector, start, end, scope in sorted(
        candidates, key=lambda candidate: candidate[1]
    ):
        is_linked = any(
            (other.role == SECRET) != (detector.role == SECRET) and other_scope == scope
            for other, other_start, other_end, other_scope in candidates
            if 0 <= other_start - end <= max_distance
            or 0 <= start - other_end <= max_distance
        )
        if is_linked or detector.is_strong:
            yield detector.kind, detector.role, start, end, is_linked


def test_edge_case_findings_match_brute_force(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(150)]
    rows = make_edge_case_rows(
        *texts, "token=token = abcdefg", f"{FAKE_ACCESS_KEY} {'0a' * 12} " * 1500
    )
    results = scan_secrets(documents(spark, rows), reach=12).collect()
    assert Counter(
        (row.doc_id, *map(tuple, row.findings)) for row in results
    ) == Counter(
        (doc_id, *brute_force_findings(text or "", 12)) for doc_id, text in rows
    )
    core_kinds = ("assign", "access", "hex")
    assert Counter(
        tuple(
            (finding.kind, finding.start, finding.end)
            for finding in row.findings
            if finding.kind in core_kinds
        )
        for row in results
    ) == Counter(tuple(find_core_spans(text or "")) for _, text in rows)


def test_weak_match_requires_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        "user=nobody at https://db.example": [],
        f"{FAKE_SECRET} pwd=none1": [],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET}": ["access"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": ["access"],
        "[a]\nuser=nobody\npwd=none1\n[b]\nhost=db.example": [
            "account",
            "short_secret",
        ],
        "https://db.example password=madeup": ["url", "assign"],
    }
    results = values(
        scan_secrets(documents(spark, enumerate(cases))), "doc_id", "findings.kind"
    )
    assert [kinds for _, kinds in results] == list(cases.values())


def test_ignores_plain_urls_and_matches_full_credential_spans(spark):
    url = "https://example.org/wiki/List_of_Presidents_since_1990"
    pem_header = "-----BEGIN RSA PRIVATE KEY-----"
    login_spans = [("url_user", 11, 16), ("url_password", 17, 27), ("url_host", 28, 43)]
    cases = {
        url: [],
        f"{url} and {url}": [],
        "postgres://admin:Madeup99pw@db.example:5432/app": login_spans,
        f"{pem_header}\nProc-Type: 4\n\nMADEUP\n{pem_header.replace('BEGIN', 'END')} and so on": [
            ("private_key", 0, 82)
        ],
        f"{pem_header}\n{'MADEUP' * 3}\nand so on": [("private_key", 0, 50)],
    }
    results = values(scan_secrets(documents(spark, enumerate(cases))))
    assert [
        [(finding.kind, finding.start, finding.end) for finding in findings]
        for _, findings in results
    ] == list(cases.values())


def test_corpus_spans_match_brute_force(spark, folder, corpus):
    spans_df = secret_spans(spark, folder)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(spans_df)
    )
    rows = spans_df.collect()
    assert (
        len(rows) == len(corpus)
        and any(row.n_assign for row in rows)
        and any(row.n_hex for row in rows)
    )
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in find_core_spans(corpus[row.doc_id])
        ]
        counts = Counter(span.partition(":")[0] for span in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
