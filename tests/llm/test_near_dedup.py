import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm import parity_screen
from crewledger.llm.batches import WeightedSets, hash_words, count_shingles
from crewledger.llm.dart_minhash import compute_signatures
from crewledger.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from crewledger.llm.queries import near_duplicates
from crewledger.llm.similar_sets import SimilarityClusters, connected_components
from crewledger.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import values


def shingles(text):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_clusters(multisets):
    inverted_index, cluster_ids = defaultdict(list), {key: key for key in multisets}
    for key in sorted(multisets):
        for element in multisets[key]:
            inverted_index[element].append(key)
    for a, b in {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }:
        if cluster_ids[a] != cluster_ids[b] and 9 * (
            multisets[a] & multisets[b]
        ).total() >= 4 * (multisets[a].total() + multisets[b].total()):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                key: min_id if label == max_id else label
                for key, label in cluster_ids.items()
            }
    return cluster_ids


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def filled_in(choices):
    """Render a 300-word template in which every fifteenth word is a slot filled from `choices`."""
    words = [f"word{position}" for position in range(300)]
    words[7::15] = [f"slot{slot}value{choice}" for slot, choice in enumerate(choices)]
    return " ".join(words)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct pairs compared exactly in each `SimilarityClusters.link` call."""
    counts = []
    original_link = SimilarityClusters.link

    def counting_link(clusters, pairs):
        counts.append(pairs.distinct().count())
        original_link(clusters, pairs)

    monkeypatch.setattr(SimilarityClusters, "link", counting_link)
    return counts


def signed(weights, signature_size):
    row, element = np.nonzero(weights)
    return compute_signatures(
        WeightedSets(row, element.astype(np.uint64), weights[row, element]),
        signature_size,
    )


@pytest.mark.parametrize("scale", [0.003, 1, 700])
@pytest.mark.parametrize("n_elements", [2, 40, 9000])
def test_signature_match_rate_estimates_weighted_jaccard(n_elements, scale):
    rng = np.random.default_rng(n_elements)
    weights = rng.exponential(scale, n_elements) * rng.choice(
        [0.5, 1, 1, 3], (2, n_elements)
    )
    weights[0, 0] = 0
    first, second = signed(weights, 2048)
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.04
    )
    assert np.array_equal(signed(weights[1:], 2048)[0], second)


def test_hashed_shingle_counts_match_word_tuple_counts():
    rng = random.Random(1)
    vocabulary = ["a", "a\0", "abcdefgh", "abcdefghi", "abcdefghabcdefgh", "é"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [" ".join(rng.choices(vocabulary[: n % 5 + 2], k=n)) for n in range(60)]
    sets = count_shingles(hash_words(pa.array([text.lower() for text in texts])), 5)
    assert len(set(sets.element)) == len(
        {shingle for text in texts for shingle in shingles(text)}
    )
    for row, text in enumerate(texts):
        assert sorted(sets.weight[sets.row == row]) == sorted(shingles(text).values())


def test_corpus_matches_brute_force(spark, folder, corpus):
    expected = brute_force_clusters(
        {doc_id: shingles(text) for doc_id, text in corpus.items()}
    )
    actual = values(near_duplicates(spark, folder))
    cluster_sizes = Counter(expected.values())
    assert [row[:3] for row in actual] == sorted(
        (key, min_id, key == min_id) for key, min_id in expected.items()
    )
    for doc_id, cluster_id, _, partner_id, similarity in actual:
        assert (partner_id is None) == (
            cluster_sizes[cluster_id] == 1
        ) and partner_id != doc_id
        if partner_id is not None:
            doc_shingles = shingles(corpus[doc_id])
            partner_shingles = shingles(corpus[partner_id])
            assert (
                0.8 - 1e-9
                <= similarity
                == pytest.approx(
                    (doc_shingles & partner_shingles).total()
                    / (doc_shingles | partner_shingles).total()
                )
            )
    assert len(set(expected.values())) < len(set(corpus.values()))


def test_hot_buckets_chains_and_shared_passages_match_brute_force_without_comparing_all_pairs(
    spark, compared
):
    rng = random.Random(10)
    texts = [generate_text(1, 120)] * 50 + [
        apply_random_edits(generate_text(2, 150), rng, rng.choice([1, 1, 2, 4]))
        for _ in range(250)
    ]
    texts += [
        f"{generate_text(3, 160)} {generate_text(100 + n, 30)}" for n in range(250)
    ] + [generate_text(2, 150), generate_text(4, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 3))
    texts += [
        generate_text(5, 104),
        generate_text(5, 84),
        generate_text(6, 104),
        generate_text(6, 83),
        generate_text(7, 60),
        generate_text(7, 60).upper(),
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{generate_text(8, 2000)} {generate_text(n, 8000)}" for n in (9, 10)]
    rng.shuffle(texts)
    actual = dict(
        values(
            find_near_duplicate_clusters(documents(spark, enumerate(texts))),
            "doc_id",
            "class_id",
        )
    )
    assert actual == brute_force_clusters(dict(enumerate(map(shingles, texts))))
    assert (
        actual[texts.index(generate_text(5, 104))]
        == actual[texts.index(generate_text(5, 84))]
    )
    assert sum(compared) < 15 * len(texts)


def test_comparisons_scale_roughly_linearly_for_templated_texts(spark, compared):
    comparison_counts = []
    for count in (500, 1000):
        choices = np.random.default_rng(13).integers(4, size=(count, 20))
        actual = find_near_duplicate_clusters(
            documents(spark, enumerate(map(filled_in, choices)))
        )
        # Each slot appears in five of the 296 shingles, so two texts are linked if they differ in at most six slots.
        cluster_ids = np.arange(count)
        for a, b in zip(*np.nonzero((choices[:, None] != choices).sum(axis=2) <= 6)):
            cluster_ids[np.isin(cluster_ids, cluster_ids[[a, b]])] = cluster_ids[
                [a, b]
            ].min()
        assert (
            values(actual, "doc_id", "class_id") == list(enumerate(cluster_ids))
            and len(set(cluster_ids)) < count
        )
        comparison_counts.append(sum(compared) - sum(comparison_counts))
    assert comparison_counts[1] < 2.5 * comparison_counts[0] and compared[-1] < 1000


def test_hot_bucket_screening_handles_mixed_bitmap_widths_and_duplicate_ids(spark):
    rng = random.Random(14)
    sets = {
        (node // 2, node): [
            *range(100, 116),
            *rng.sample(range(30), rng.randint(12, 20)),
        ]
        for node in range(200)
    }
    rows = [
        ({"doc_id": doc_id, "key": key}, elements)
        for (doc_id, key), elements in sets.items()
    ]
    rows = create_small_df(
        spark, "node struct<doc_id: bigint, key: bigint>, units array<bigint>", rows
    )
    members = rows.selectExpr(
        "0L as meeting", "node", "node as class_id", "size(units) as size"
    )
    hot_buckets = parity_screen.find_hot_buckets(members, members)
    candidate_pairs = set(
        values(
            parity_screen.find_candidate_pairs(
                members, members, hot_buckets, rows, 0.799
            )
        )
    )
    similar_pairs = {
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] + sets[b]) >= 9 * len({*sets[a], *sets[b]})
    }
    assert set(map(len, parity_screen.bitmaps(pa.array(sets.values())))) == {1, 2}
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 200 * 199 / 5
    )


@pytest.mark.parametrize("block_sets", [16, 2048])
def test_exact_similarity_join_alone_matches_brute_force(
    spark, monkeypatch, block_sets
):
    monkeypatch.setattr(parity_screen, "_BLOCK_SETS", block_sets)
    rng = random.Random(11)
    sets = {
        node: rng.sample(range(node % 4 * 9, node % 4 * 9 + 15), rng.randint(7, 13))
        for node in range(240)
    }
    rows = create_small_df(spark, "node bigint, units array<bigint>", sets.items())
    clusters = SimilarityClusters(rows, 0.8)
    clusters.link_all_among(rows.selectExpr("node", "node as class_id"))
    expected = brute_force_clusters(
        {node: Counter(elements) for node, elements in sets.items()}
    )
    assert dict(values(clusters.label(rows), "node", "class_id")) == expected
    assert 20 < len(set(expected.values())) < 230


def test_connected_components_handles_long_chains_hubs_and_duplicate_edges(spark):
    chain = random.Random(12).sample(range(150), 150)
    hub_edges = [(900, leaf) for leaf in range(500, 560)]
    edges = [
        *pairwise(chain),
        *hub_edges,
        *hub_edges,
        (1000, 1001),
        (1001, 1000),
        (2000, 2000),
    ]
    expected = (
        [(node, 0) for node in range(1, 150)]
        + [(node, 500) for node in (*range(501, 560), 900)]
        + [(1001, 1000)]
    )
    assert (
        values(
            connected_components(
                create_small_df(spark, "a bigint, b bigint", edges)
            ).rows
        )
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, None),
        (4, " "),
        (5, "two words"),
        (6, "two other words"),
    ]
    docs = documents(
        spark, [*rows, (7, "either"), (7, "or"), (None, text), (None, text)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [None, None, 1, 3, 5, 6, 7, 7]
    assignments = values(
        find_near_duplicate_clusters(docs).filter("doc_id in (1, 2, 4, 7)"),
        "doc_id",
        "class_id",
        "partner_id",
    )
    assert assignments == [(1, 1, 2), (2, 1, 1), (4, 3, 3), (7, 7, None), (7, 7, None)]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
