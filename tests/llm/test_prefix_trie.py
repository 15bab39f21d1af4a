"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import size, split

from crewledger.llm.prefix_trie import build_trie, join_turns
from crewledger.llm.queries import summarize_trie
from crewledger.operators import ordering
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_trie(conversations):
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    for prefix, ids in conv_ids_by_prefix.items():
        subtree = [
            other for other in conv_ids_by_prefix if other[: len(prefix)] == prefix
        ]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        yield (
            *(
                ids[0],
                len(prefix),
                conv_ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids),
            ),
            sum(len(other) == len(prefix) + 1 for other in subtree),
            len(set(subtree) - {other[:-1] for other in subtree if other}),
            sum(
                (len(conv_ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


@pytest.mark.parametrize(
    "block_bits", [ordering.BLOCK_BITS, 4], ids=["plain", "in blocks"]
)
def test_trie_matches_brute_force(spark, monkeypatch, block_bits):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)
    rng = random.Random(1)
    messages = [
        ("user", "hi 😀"),
        ("assistant", "hi 😀"),
        ("a:", "b"),
        ("a", ":b"),
        (None, ""),
        ("", None),
    ]
    turn_lists = [rng.choices(messages, k=rng.randrange(6)) for _ in range(200)] + [
        messages[:2]
    ] * 100
    turn_lists += [
        messages * 40,
        messages * 39,
        [("user", text) for text in EDGE_CASE_TEXTS],
        [("user", text) for text in EDGE_CASE_TEXTS[:7]],
    ]
    conversations = dict(zip(rng.sample(range(-50, 2000), len(turn_lists)), turn_lists))
    rows = [
        (c, 7 * n - 20 if n else None, *turn)
        for c in conversations
        for n, turn in enumerate(conversations[c])
    ]
    rows += [(3000, 1, "user", "twice")] * 2 + [(None, 0, "user", "of no conversation")]
    conversations[3000] = [("user", "twice")] * 2
    rng.shuffle(rows)
    ids = documents(
        spark, [(None,), *((conv_id,) for conv_id in conversations)], "conv_id bigint"
    )
    assert values(summarize_trie(documents(spark, rows, TURN_SCHEMA), ids)) == sorted(
        brute_force_trie(conversations)
    )


def test_reconstructs_conversations_from_terminal_nodes_and_breaks_ties_deterministically(
    spark,
):
    rows = [
        (1, 0, "user", "a b"),
        (1, 1, "tool", "x"),
        (1, 1, "tool", "y"),
        (3, 0, "user", "a b"),
        (3, 1, None, None),
    ]
    turns = documents(
        spark, [*rows, *((2, *row[1:]) for row in reversed(rows[:3]))], TURN_SCHEMA
    )
    trie = build_trie(turns, size=size(split("text", " ")))
    nodes = {row.node: row for row in join_turns(trie.nodes, turns).collect()}

    def get_path_texts(node):
        return (
            [*get_path_texts(nodes[node].parent), nodes[node].text]
            if node.depth
            else []
        )

    reconstructed = {
        tuple(row.conv_ids): sorted(get_path_texts(row.node))
        for row in trie.ends.collect()
    }
    assert reconstructed == {(1, 2): ["a b", "x", "y"], (3,): ["", "a b"]}
    assert max(row.saved_tokens for row in nodes.values()) == 2 * 2 + 1 + 1


def test_empty_input(spark):
    assert summarize_trie(documents(spark, [], TURN_SCHEMA)).collect() == []
