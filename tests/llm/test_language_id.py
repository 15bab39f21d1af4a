import math
import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm import character_grams
from crewledger.llm.character_grams import ALPHABET_SIZE, compute_cross_entropies
from crewledger.llm.language_id import (
    LanguageSettings,
    fit_language_identifier,
    identify_languages,
)
from crewledger.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import values

LABELLED_SCHEMA = "lang string, text string"


def get_char_ngrams(text, order):
    lowercase_chars = [char.lower()[0] for char in text or ""]
    words = "".join(
        char if unicodedata.category(char)[0] in "LM" else " "
        for char in lowercase_chars
    ).split()
    padded_text = " " * (order - 1) + "".join(
        f"{word} " for word in words if any(map(str.isalpha, lowercase_chars))
    )
    return [padded_text[i : i + order] for i in range(len(padded_text) - order + 1)]


def fit_kneser_ney(texts, order):
    """Fit a reference Kneser-Ney model and return a function that computes a text's cross-entropy."""
    counts = {
        order: Counter(
            ngram for text in texts for ngram in get_char_ngrams(text, order)
        )
    }
    counts_by_context = defaultdict(list)
    discounts = {}
    for length in range(order, 0, -1):
        counts[length - 1] = Counter(ngram[1:] for ngram in counts[length])
        count_of_counts = Counter(counts[length].values())
        discounts[length] = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        for ngram, count in counts[length].items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        context_counts = counts_by_context.get(ngram[:-1])
        discount = discounts[len(ngram)]
        backoff_prob = probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    def cross_entropy(text):
        ngram_counts = Counter(get_char_ngrams(text, order))
        return (
            sum(
                -count * math.log(probability(ngram))
                for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )

    return cross_entropy


@pytest.fixture(scope="module")
def training():
    """Training rows for two synthetic languages, where the second is the first reversed."""
    return [("ahead", generate_text(n, 5 + n % 60)) for n in range(400)] + [
        ("back", generate_text(n, 30)[::-1]) for n in range(400)
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    edge_case_rows = [
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        (None, "without a label"),
        ("digits", "1 2 3"),
    ]
    return fit_language_identifier(
        documents(spark, [*training, training[0], *edge_case_rows], LABELLED_SCHEMA)
    )


def test_cross_entropies_match_reference_on_edge_cases(spark, training, identifier):
    texts_by_lang = {
        lang: [text for label, text in [*training, training[0]] if label == lang]
        for lang in ("ahead", "back")
    }
    models = {
        lang: fit_kneser_ney(texts, 5)
        for lang, texts in {**texts_by_lang, "odd": EDGE_CASE_TEXTS}.items()
    }
    docs = documents(
        spark,
        make_edge_case_rows(
            generate_text(900, 40),
            generate_text(901, 3)[::-1],
            "12 + 34 😀",
            "́",
            "a",
            "日本語 é",
        ),
    )
    result_df = identify_languages(docs, identifier)
    assert (
        result_df.columns[: len(docs.columns)] == docs.columns
        and len(rows := result_df.collect()) == docs.count()
    )
    for row in rows:
        if get_char_ngrams(row.text, 5):
            expected_entropy, expected_lang = min(
                (model(row.text), lang) for lang, model in models.items()
            )
            assert (row.nearest_language, row.cross_entropy) == (
                expected_lang,
                pytest.approx(expected_entropy),
            )
            assert 1 / 3 <= row.confidence <= 1
        else:
            assert (
                row.language,
                row.nearest_language,
                row.cross_entropy,
                row.confidence,
            ) == ("und", "und", None, 0)


def test_cross_entropies_are_independent_of_window_boundaries(identifier, monkeypatch):
    texts = pa.array(
        [generate_text(1, 80), "", "?", generate_text(2, 2), generate_text(3, 400), "x"]
    )
    expected = compute_cross_entropies(texts, list(identifier.models.values()), 5)
    monkeypatch.setattr(character_grams, "slices", lambda texts, _: [texts])
    monkeypatch.setattr(character_grams, "_WINDOW", 7)
    counts, entropies = compute_cross_entropies(
        texts, list(identifier.models.values()), 5
    )
    assert list(counts) == list(expected[0]) and entropies == pytest.approx(expected[1])


def test_rejects_unknown_languages_with_few_false_rejections(spark, identifier):
    def generate_shuffled_text(seed):
        return "".join(random.Random(seed).sample(generate_text(seed, 30), 120))

    rows = [("ahead", generate_text(n, 5 + n % 90)) for n in range(1000, 1500)]
    rows += [
        *(("unknown", generate_shuffled_text(n)) for n in range(50)),
        ("unknown", "Это предложение на другом языке"),
    ]
    confusion_matrix = Counter(
        values(
            identify_languages(documents(spark, rows, LABELLED_SCHEMA), identifier),
            "lang",
            "language",
        )
    )
    assert (
        confusion_matrix["unknown", "und"] == 51
        and confusion_matrix["ahead", "ahead"] >= 470
    )


def test_pruned_model_probabilities_sum_to_one(spark, training):
    pruned_identifier = fit_language_identifier(
        documents(spark, training, LABELLED_SCHEMA),
        LanguageSettings(order=3, max_grams=600),
    )
    assert (
        300
        < sum(len(model.shares.keys) for model in pruned_identifier.models.values())
        <= 600
    )
    ngrams = np.column_stack(
        [
            np.tile([ord("t"), ord("h")], (ALPHABET_SIZE, 1)),
            np.arange(1, ALPHABET_SIZE + 1),
        ]
    ).astype("<u4")
    for probabilities in character_grams._iter_ngram_probabilities(
        ngrams, list(pruned_identifier.models.values())
    ):
        assert probabilities.sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    languages = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    rows = predicted_languages(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy >= 0.97 and np.mean(
        [row.score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.03)


def test_empty_input_and_empty_training_set(spark, identifier):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, identifier).collect() == []
    result_df = identify_languages(
        documents(spark, [(1, "some words")]), fit_language_identifier(empty_df)
    )
    assert values(result_df, "language", "confidence") == [("und", 0)]
