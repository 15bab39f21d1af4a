import random
import re
from collections import Counter

import pytest

from crewledger.llm.license_expressions import LICENSE_CATEGORIES, evaluate_expression
from crewledger.llm.license_scan import CORE_PHRASES, PHRASES, scan_licenses
from crewledger.llm.queries import license_labels
from tests.llm.support import documents, make_edge_case_rows
from tests.support import values


def brute_force_phrase_matches(text, phrases):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (position, phrase, phrases[phrase])
        for phrase, phrase_words in zip(phrases, map(str.split, phrases))
        for position, word in enumerate(words)
        if word == phrase_words[0]
        and words[position : position + len(phrase_words)] == phrase_words
    ]
    return len(words), sorted(matches)


def tokens(expression):
    return re.findall(r"[()]|[^ ()]+", expression)


@pytest.mark.parametrize(
    ("expression", "bracketed", "terms"),
    [
        ("((mit))", "mit", "permissive"),
        (
            "mit or gpl-3.0 and lgpl-2.1+",
            "(mit OR (gpl-3.0 AND lgpl-2.1+))",
            "permissive",
        ),
        (
            "(mit or gpl-3.0) and mpl-2.0",
            "((mit OR gpl-3.0) AND mpl-2.0)",
            "weak-copyleft",
        ),
        ("isc and mit and own-1", "((isc AND mit) AND own-1)", "unknown"),
        (
            "mit and gpl-2.0 with gcc-exception-2.0",
            "(mit AND (gpl-2.0 WITH gcc-exception-2.0))",
            "weak-copyleft",
        ),
        ("gpl-2.0 with own-exception", "(gpl-2.0 WITH own-exception)", "copyleft"),
        ("cc-by-nc-sa-4.0 see below)", "cc-by-nc-sa-4.0", "restricted"),
    ],
)
def test_parses_and_categorizes_expressions(expression, bracketed, terms):
    result = evaluate_expression(tokens(expression))
    assert (result.expression, LICENSE_CATEGORIES[result.terms]) == (bracketed, terms)


@pytest.mark.parametrize(
    "expression",
    ["", "()", "mit or", "and mit", "(mit", "(mit isc)", "(mit or isc) with x"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(tokens(expression))


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(9)
    phrases = [
        "GNU General",
        "public",
        "LICENSE",
        "cc",
        "by",
        "by nc",
        "mit",
        "Apache",
        "x",
        "SPDX-License-Identifier",
    ]
    separators = [" ", " ", "-", "_\n ", "", "\xa0", "é"]
    rows = make_edge_case_rows(
        *(
            "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(150))
            for _ in range(80)
        )
    )
    scanned = scan_licenses(documents(spark, rows)).collect()
    expected = [
        (doc_id, *brute_force_phrase_matches(text, PHRASES)) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, row.n_words, *map(tuple, row.notices)) for row in scanned
    ) == Counter((doc_id, n_words, *matches) for doc_id, n_words, matches in expected)
    assert all(0 <= row.score <= 1 and row.report == "mine" for row in scanned)
    assert {(row.terms, row.score) for row in scanned if not row.text} == {(None, 0)}


def test_spdx_tags_are_evaluated_and_take_precedence_over_notices(spark):
    texts = [
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) */ See the GNU General Public License.",
        "SPDX-License-Identifier: MIT AND\nApache-2.0",
        "Licensed under CC BY-NC 4.0.",
    ]
    scanned = scan_licenses(documents(spark, enumerate(texts)))
    assert values(scanned, "doc_id", "tags", "labels", "terms") == [
        (
            0,
            [(1, "(mit OR gpl-2.0+)", "permissive")],
            ["gpl", "gpl-2.0+", "mit"],
            "permissive",
        ),
        (1, [(0, None, None)], [], "unknown"),
        (2, [], ["cc-by", "cc-by-nc"], "restricted"),
    ]


def test_prose_around_spdx_tags_is_not_parsed_as_a_license(spark):
    cases = {
        "Each file needs an SPDX license identifier at the top": ([], None),
        "GNU General Public License. Keep the SPDX-License-Identifier in it.": (
            ["gpl"],
            "copyleft",
        ),
        "SPDX-License-Identifier: MIT and see the notes": (["mit"], "permissive"),
        "SPDX-License-Identifier: mit and LicenseRef-Own AND Other": (
            ["licenseref-own", "mit"],
            "unknown",
        ),
    }
    scanned = values(
        scan_licenses(documents(spark, enumerate(cases))),
        "doc_id",
        "labels",
        "terms",
        "score",
    )
    assert [row[1:3] for row in scanned] == list(cases.values()) and scanned[0][3] == 0


def test_evaluates_very_long_expression():
    result = evaluate_expression(["mit", *["and", "gpl"] * 100_000])
    assert (result.expression.count("("), LICENSE_CATEGORIES[result.terms]) == (
        100_000,
        "copyleft",
    )


def test_custom_phrases_are_normalized(spark):
    scanned = scan_licenses(
        documents(spark, [(1, "Tous droits réservés.")]),
        {"Droits, réservés": "reserved"},
    )
    assert scanned.first().notices == [(1, "droits réservés", "reserved")]


def test_corpus_matches_brute_force(spark, folder, corpus):
    rows = license_labels(spark, folder).collect()
    assert len(rows) == len(corpus) and any(row.n_base for row in rows)
    for row in rows:
        n_words, matches = brute_force_phrase_matches(corpus[row.doc_id], CORE_PHRASES)
        starts = [position for position, _, _ in matches] or [None]
        labels = sorted({label for _, _, label in matches})
        assert row[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
