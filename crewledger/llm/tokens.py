"""Tokenize batches of texts, producing the same token ids as encoding each full text separately."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from crewledger.llm.batches import to_list_array, get_bytes_and_offsets, slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHE_BYTES = 1 << 24


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON definition, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no byte-level token can span, regardless of context.

    Boundaries occur where a space or newline follows a known non-whitespace character, where a full
    stop or comma follows a lowercase letter, and between texts.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_start[1:-1] = is_non_space[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_start[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or re.search(r"[\s.,]|[^ -~]", token.content)
            for token in added
        )
    )


class CachingEncoder:
    """A per-task tokenizer wrapper with a word-level cache.

    Most words in a corpus repeat, so with a plain byte-level tokenizer each distinct word is encoded
    once and stored in a bounded cache. Any other tokenizer falls back to encoding full texts.
    """

    def __init__(self, definition: str):
        # A task has one core, and each extra tokenizer thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_plain_byte_level(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts, adding no special tokens. Texts must not be null."""
        if not self.by_word:
            encoded = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate([np.empty(0, np.uint32), *encoded]), np.array(
                list(map(len, encoded)), np.int64
            )
        data, offsets = get_bytes_and_offsets(texts)
        starts = _find_word_boundaries(data, offsets)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        counts = np.diff(ids.offsets.to_numpy()[np.searchsorted(starts, offsets)])
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), counts.astype(np.int64)

    def _ids(self, text: str | list[str]) -> list[int]:
        is_split = isinstance(text, list)
        return self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_split, add_special_tokens=False
        )[0].ids

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.ListArray:
        # Looking up cached words in the batch needs a much smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self.known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_new = cache_indices < 0
        new_words = distinct_words.filter(is_new)
        encoded_chunks = (self._ids(chunk.to_pylist()) for chunk in slices(new_words))
        ids = np.fromiter(itertools.chain.from_iterable(encoded_chunks), np.uint32)
        # Each character of a byte-level token is one input byte, so cumulative lengths locate each word's last id.
        ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            get_bytes_and_offsets(new_words)[1],
            "right",
        )
        all_ids = pa.concat_arrays([self.known_ids, to_list_array(ids, np.diff(ends))])
        cache_indices[is_new] = np.arange(len(self.known_ids), len(all_ids))
        if self.known_words.nbytes < _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)
