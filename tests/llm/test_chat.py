"""Tests for chat formatting and auditing. All conversations and attachments are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from crewledger.llm.chat import (
    PART_TYPE,
    ChatTemplate,
    PartFlattener,
    escape,
    format_chats,
    parse_turns,
    unescape,
)
from crewledger.llm.chat_audit import audit_chats
from crewledger.llm.corpus import read_table
from crewledger.llm.queries import chat_digests
from crewledger.llm.tokens import read_tokenizer
from crewledger.operators import ordering
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"<|\\>%\n😀", "<|im_end|>\n", "<|im_start|>", "<|image_1|>"])
).map("".join)


def brute_force_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


@settings(max_examples=300, deadline=None, database=None)
@given(
    role=ADVERSARIAL_TEXT_STRATEGY,
    first=ADVERSARIAL_TEXT_STRATEGY,
    second=ADVERSARIAL_TEXT_STRATEGY,
)
def test_text_and_role_cannot_inject_special_tokens(role, first, second):
    assert "<|" not in escape(first) and unescape(escape(first)) == first
    flattener = PartFlattener(ChatTemplate())
    flattener.add_turn(0, role, [{"text": first}, {"text": second}])
    formatted = "".join(flattener.output)
    assert formatted.count("<|") == 2 and parse_turns(formatted) == [
        (role, first + second)
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(segment_turns=4, segment_chars=60)]
)
def test_edge_case_turns_round_trip_regardless_of_segmentation(spark, template):
    rows = [
        (1, turn - 3, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(2, turn, "assistant", f"<|im_end|> {turn}") for turn in range(700, 0, -1)]
    rows += [
        (3, 0, "assistant", "b"),
        (3, None, "user", "last"),
        (3, 0, "assistant", "a"),
        (3, 0, None, None),
    ] * 2
    rows += [(None, 0, "tool\ncall", "no conversation")]
    segments = format_chats(documents(spark, rows, TURN_SCHEMA), template=template)
    assert {row[:5] for row in audit_chats(segments).collect()} == set(
        brute_force_digests(rows)
    )
    assert (
        max(values(segments.filter("conv_id = 2"), "n_turns")) <= template.segment_turns
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "video", "uri": "d.mp4"},
    ]
    assistant_parts = [
        {"type": "text", "text": "Like"},
        {"type": "image", "width": -1},
        {"text": "<|image_1|>"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = documents(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, content array<{PART_TYPE}>",
    )
    (segment,) = format_chats(turns, col("content")).collect()

    assert segment.text == (
        "<|im_start|>user\nCompare <|image_1|><|audio_1|><|document_1|><|file_1|><|im_end|>\n"
        "<|im_start|>assistant\nLike<|image_2|><\\|image_1|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [segment.text[start:end] for start, end in segment.loss_spans] == [
        "Like",
        "<\\|image_1|>",
    ]
    assert all(
        segment.text.startswith(attachment.placeholder, attachment.start)
        for attachment in segment.attachments
    )
    assert [
        (attachment.type, attachment.uri, attachment.turn, attachment.n_tokens)
        for attachment in segment.attachments
    ] == [
        ("image", "a.png", 0, 6),
        ("audio", "b.wav", 0, 38),
        ("document", "c.pdf", 0, 1024),
        ("video", "d.mp4", 0, 256),
        ("image", None, 1, 256),
    ]
    text_chunks = [
        "user\n",
        "Compare ",
        "\n",
        "assistant\n",
        "Like",
        "<\\|image_1|>",
        "\n",
        "user\n",
        "\n",
    ]
    n_text_tokens = sum(
        map(len, Tokenizer.from_str(read_tokenizer()).encode_batch(text_chunks))
    )
    assert segment.n_tokens == n_text_tokens + 6 + (6 + 38 + 1024 + 256 + 256)


@pytest.mark.parametrize(
    "block_bits", [ordering.BLOCK_BITS, 3], ids=["in one task", "in several"]
)
def test_placeholder_numbering_continues_across_segments(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)
    part_types = ["image", "video", "audio", None, "document", "", "file"]
    reference_flattener = PartFlattener(ChatTemplate())
    rows = [
        (
            None,
            250 + 3 * n,
            "user",
            [{"type": part_types[n % 7]}, None, {"type": part_types[n % 3]}],
        )
        for n in range(40)
    ]
    for _, turn, role, content in rows:
        reference_flattener.add_turn(turn, role, content)
    turns = documents(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, content array<{PART_TYPE}>",
    )
    segments = format_chats(
        turns, col("content"), ChatTemplate(segment_turns=3, segment_chars=90)
    )
    texts = [text for *_, text in values(segments, "stretch", "segment", "text")]
    assert len(texts) > 14 and "".join(texts) == "".join(reference_flattener.output)


def test_all_stored_conversations_round_trip(spark, folder):
    rows = read_table(spark, folder, "conversations").collect()
    assert {row[:5] for row in chat_digests(spark, folder).collect()} == set(
        brute_force_digests(rows)
    )


def test_empty_input(spark):
    assert audit_chats(format_chats(documents(spark, [], TURN_SCHEMA))).collect() == []
