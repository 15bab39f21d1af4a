import math
import random
import re
from collections import Counter

import pytest

from crewledger.llm.languages import LANGUAGE_REFERENCES
from crewledger.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    fit_reference,
)
from crewledger.llm.queries import quality_verdicts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def distance(left, right):
    divergence = sum(
        p * math.log2(2 * p / (p + q))
        for p, q in [*zip(left, right), *zip(right, left)]
        if p
    )
    return math.sqrt(divergence / 2)


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            rng.choices(["a", "b", "ab", "A", "#", " ", " ", "\n", "\r", "😀"], k=n * 4)
        )
        for n in range(1, 70)
    ]
    half_repeated = " ".join(
        [*map(str, range(50)), *map(str, range(100, 125)), *map(str, range(100, 125))]
    )
    rows = make_edge_case_rows(
        *texts,
        "a a a",
        "a a a a",
        half_repeated,
        half_repeated[2:],
        generate_text(1, 49),
        generate_text(1, 50)
    )
    result_df = apply_quality_rules(documents(spark, rows))
    expected = Counter(
        (doc_id, "mine", *brute_force_counts(text)) for doc_id, text in rows
    )
    assert Counter(values(result_df, "doc_id", "words", *COUNT_COLUMNS)) == expected


def test_corpus_verdicts_match_brute_force_and_labels(spark, folder, corpus, quality):
    verdicts_df = quality_verdicts(spark, folder)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    rows = verdicts_df.collect()
    assert {row.doc_id: tuple(row[name] for name in COUNT_COLUMNS) for row in rows} == {
        doc_id: brute_force_counts(text) for doc_id, text in corpus.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    confusion = Counter(
        (quality.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_distances_match_jensen_shannon_definition(spark):
    text, english = generate_text(4, 200) + " 42 #", LANGUAGE_REFERENCES[0]
    class_shares = [
        len(re.findall(pattern, text)) / len(text)
        for pattern in ("[a-z]", " ", "[A-Z]", "[0-9]", r"\.", "#")
    ]
    word_counts = Counter(re.findall("[a-z]+", text.lower()))
    shares = [word_counts[word] / 202 for word in english.word_shares]
    ref_shares = list(english.word_shares.values())
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert (row.kept, row.nearest_language) == (True, "en")
    assert row.class_distance == pytest.approx(
        distance(class_shares, english.class_shares)
    )
    assert row.word_distance == pytest.approx(
        distance([*shares, 1 - sum(shares)], [*ref_shares, 1 - sum(ref_shares)])
    )


def test_each_histogram_rejects_independently_given_enough_text(spark):
    # Synthetic texts, deliberately degraded.
    uppercase_text = generate_text(5, 300).upper()
    keywords = " ".join(word for word in generate_text(6, 400).split() if len(word) > 5)
    docs_df = documents(
        spark,
        enumerate([generate_text(5, 300), uppercase_text, keywords, "WHY?! ###", None]),
    )
    result_df = apply_quality_rules(docs_df, limits=QualityThresholds(min_words=1))
    assert [kept for _, kept in values(result_df, "doc_id", "kept")] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_rejects_short_gibberish_and_keeps_short_prose(spark):
    # Synthetic words made of random consonants.
    rng, sizes = random.Random(8), (50, 55, 60, 80)
    gibberish = [
        " ".join("".join(rng.choices("bcdfghklmnprstz", k=6)) for _ in range(size))
        for size in sizes
    ]
    result_df = apply_quality_rules(
        documents(
            spark,
            enumerate([*gibberish, *(generate_text(size, size) for size in sizes)]),
        )
    )
    assert [kept for _, kept in values(result_df, "doc_id", "kept")] == [False] * 4 + [
        True
    ] * 4


def test_fitted_reference_accepts_new_language(spark):
    reversed_rows = [
        (n, " ".join(word[::-1] + "q" for word in generate_text(n, 400).split()))
        for n in range(12)
    ]
    reference = fit_reference(documents(spark, reversed_rows[1:]), "mirror")
    holdout_df = documents(spark, reversed_rows[:1])
    assert values(apply_quality_rules(holdout_df), "kept") == [False]
    assert values(
        apply_quality_rules(holdout_df, [*LANGUAGE_REFERENCES, reference]),
        "kept",
        "nearest_language",
    ) == [(True, "mirror")]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
