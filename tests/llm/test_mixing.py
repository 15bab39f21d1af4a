import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from crewledger.llm.mixing import assign_cyclic_weights, materialize_mix, mix_sources
from crewledger.llm.queries import source_mix
from tests.llm.support import documents, make_edge_case_rows, generate_text, split_words
from tests.support import values

SCHEMA = "doc_id bigint, text string, source string"


def brute_force_targets(sizes, weights, total_factor, max_epochs):
    capped = {}
    while True:
        remaining_budget = total_factor * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_valid_cycled_mix(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force_targets(
        sizes,
        {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
    assert all(abs(sampled_sizes[source] - targets[source]) <= 1 for source in sizes)
    truncated_counts = Counter(
        source
        for source, _ in {
            (row.source, row.doc_id) for row in rows if row.taken % max(row.size, 1)
        }
    )
    assert set(truncated_counts.values()) == {1}


def test_corpus_mix_meets_targets(spark, folder, corpus):
    rows = source_mix(spark, folder).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in corpus.items()
    }
    assert_valid_cycled_mix(rows)


def test_edge_case_rows_meet_targets_regardless_of_input_order(spark):
    rng = random.Random(2)
    sources = ["", "B", "a", "\uffff", "😀", None]
    rows = [
        (*row, sources[len(row[1] or "") % 6])
        for row in make_edge_case_rows(
            *(generate_text(n, 30 * n + 9) for n in range(90))
        )
    ]
    rows.append((500, None, "wordless"))

    def mix_shuffled_rows():
        docs = documents(spark, rng.sample(rows, len(rows)), SCHEMA)
        return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2)

    first = mix_shuffled_rows()
    second = mix_shuffled_rows()
    assert_valid_cycled_mix(first.collect())
    assert Counter(first.collect()) == Counter(
        second.collect()
    ) and first.count() == len(rows)
    assert set(values(first, "key", "group")) == {("mine", "mine")}


def test_materialized_texts_match_sampled_word_counts(spark):
    rows = [
        (n, f"\t{generate_text(n, 7)}\n\n{generate_text(-n, 3)} ", "ab"[n % 2])
        for n in range(1, 21)
    ] + [(21, "left out", "c")]
    mixed = mix_sources(
        documents(spark, rows, SCHEMA),
        {"a": 2.57, "b": 0.46},
        total_factor=1.5,
        max_epochs=3,
    )
    materialized = materialize_mix(mixed).collect()
    texts = {doc_id: text for doc_id, text, _ in rows}
    word_counts = Counter()
    for row in materialized:
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.source, row.epoch] += len(split_words(row.text))
    assert word_counts == {("a", 0): 100, ("a", 1): 100, ("a", 2): 57, ("b", 0): 46}


def test_duplicate_rows_are_truncated_equally(spark):
    docs = documents(
        spark,
        [(1, 10, "a")] * 3 + [(2, None, "a")],
        "doc_id bigint, tokens int, source string",
    )
    assert values(mix_sources(docs, {"a": 1}, 0.5, size=col("tokens")), "taken") == [
        0,
        5,
        5,
        5,
    ]


def test_empty_input(spark):
    docs = documents(spark, [], SCHEMA)
    assert (
        materialize_mix(mix_sources(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
