import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from os import environ
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crewledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from crewledger.llm.packing_plan import (
    enumerate_exact_fits,
    plan_sequences,
    solve_repeats,
)
from crewledger.llm.queries import packed_pieces
from crewledger.llm.tokens import CachingEncoder, read_tokenizer
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'sZ7é😀\xa0\u2003\x85\u3000한",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_tokenizer())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces, window):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= window
        )
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert ids.tolist() == [token for text in texts for token in ids_of(text)]
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        str(Path(environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    ids, counts = CachingEncoder(tokenizer_json).encode(pa.array(["Two Words.", ""]))
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two Words.", add_special_tokens=False)
        .ids
    )
    assert (ids.tolist(), counts.tolist()) == (expected, [len(expected), 0])


@settings(max_examples=100, deadline=None, database=None)
@given(
    counts=st.lists(st.integers(0, 6) | st.integers(0, 10**9), min_size=1, max_size=40)
)
def test_plan_is_least_squares_optimal_and_assigns_every_piece(counts):
    histogram = np.array([0, *counts])
    combinations = enumerate_exact_fits(len(counts))
    repeats = solve_repeats(combinations, histogram)
    residual = histogram - np.bincount(
        combinations.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residual[0] = 0
    gains = residual[combinations].sum(axis=1)
    assert (
        repeats.min() >= 0
        and gains.max() < 0.01
        and np.all(np.abs(gains[repeats > 0]) < 0.01)
    )

    assigned_counts = np.zeros_like(histogram)
    for lengths, n_repeats in plan_sequences(histogram):
        assert 0 < sum(lengths) <= len(counts) and n_repeats > 0
        np.add.at(assigned_counts, list(lengths), n_repeats)
    assert assigned_counts.tolist() == histogram.tolist()


def test_plan_finds_perfect_packing_missed_by_greedy_algorithm():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert plan_sequences(histogram) == [((4, 3, 3), 1000)]


def test_corpus_is_packed_losslessly_with_little_padding(spark, folder, corpus, ids_of):
    pieces = packed_pieces(spark, folder).collect()
    expected = []
    for doc_id, text in corpus.items():
        ids = np.array([*ids_of(text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert np.mean(get_sequence_lengths(pieces, 1024)) > 0.98 * 1024


@pytest.mark.parametrize(("window", "max_classes"), [(64, 256), (101, 16)])
def test_edge_case_rows_round_trip_through_packing(spark, ids_of, window, max_classes):
    rows = make_edge_case_rows(
        *(generate_text(n, n) for n in range(1, 60)), " a" * (window - 1), " a" * window
    )
    assigned_pieces = assign_pieces_to_sequences(
        add_conflicting_columns(tokenize_and_split(documents(spark, rows), window)),
        window,
        max_classes,
    )
    get_sequence_lengths(assigned_pieces.collect(), window)
    actual = Counter()
    for sequence in assemble_sequences(assigned_pieces, window, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else window
        )
        assert set(ids[sequence.n_tokens :]) <= {7}
        actual.update(
            (doc_id, start, *ids[offset : offset + length])
            for offset, doc_id, start, length in sequence.pieces
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + window])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), window)
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            assign_pieces_to_sequences(tokenize_and_split(documents(spark, [])))
        ).collect()
        == []
    )
