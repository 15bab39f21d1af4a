"""Detect licence notices and SPDX tags with a single Aho-Corasick pass over each text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crewledger.llm.corpus import carried, null_to_empty, unpack_with_results
from crewledger.llm.license_expressions import (
    LICENSE_CATEGORIES,
    UNKNOWN,
    ParsedLicense,
    evaluate_expression,
    is_license_identifier,
    classify_license,
)

# Maps each normalized (lowercase, space-separated) notice phrase to its licence label.
CORE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = CORE_PHRASES | {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license version 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_SPDX_TAG = "spdx license identifier"
_SPDX_TAG_PATTERN = re.compile(rb"spdx-license-identifier[\"']?[ \t]*[:=][ \t]*[\"']?")
_EXPRESSION_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
# Treat every non-alphanumeric ASCII character as a word separator.
_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Probability that a valid tag, or one distinct phrase, does not refer to the document's own licence.
_TAG_DOUBT, _PHRASE_DOUBT = 0.02, 0.3

_REPORT_SCHEMA = """n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>,
    tags array<struct<word: bigint, expression: string, terms: string>>, labels array<string>, terms string,
    score double"""


def _parse_spdx_tag(text: bytes, lowered: bytes, position: int) -> ParsedLicense | None:
    def is_prose(operator: re.Match) -> bool:
        """Treat `and` or `or` as prose unless it is uppercase or followed by a licence identifier or `(`."""
        next_token = _EXPRESSION_TOKEN.match(lowered, operator.end())
        has_operand = next_token and (
            next_token[1] == b"(" or is_license_identifier(next_token[1].decode())
        )
        return not has_operand and not text[slice(*operator.span(1))].isupper()

    def iter_tokens(position: int) -> Iterator[str]:
        while match := _EXPRESSION_TOKEN.match(lowered, position):
            if match[1] in (b"and", b"or") and is_prose(match):
                return
            position = match.end()
            yield match[1].decode()

    try:
        return evaluate_expression(iter_tokens(position))
    except ValueError:
        return None


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, str]]:
    """Yield the index of the first word and the phrase for each match."""
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    position = n_spaces = 0
    for end, phrase in automaton.iter(padded_text):
        n_spaces = n_spaces + padded_text.count(" ", position, end)
        position = end
        yield n_spaces - phrase.count(" ") - 1, phrase


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, phrases: Mapping[str, str]
) -> tuple:
    lowered = text.lower()
    normalized = lowered.translate(_SEPARATORS_TO_SPACES)
    words = normalized.split()
    matches = sorted(_find_phrase_matches(automaton, words))
    notices = [
        (word_idx, phrase, phrases[phrase])
        for word_idx, phrase in matches
        if phrase in phrases
    ]
    labels = {label for _, _, label in notices}
    categories = [classify_license(label) for label in labels]
    false_positive_prob = _PHRASE_DOUBT ** len({phrase for _, phrase, _ in notices})

    tags = []
    if tag_indices := [word_idx for word_idx, phrase in matches if phrase == _SPDX_TAG]:
        word_starts = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != 0x20, prepend=False)
        )[::2]
        expression_offsets = {
            word_idx: match.end()
            for word_idx in tag_indices
            if (match := _SPDX_TAG_PATTERN.match(lowered, word_starts[word_idx]))
        }
        parsed_tags = [
            _parse_spdx_tag(text, lowered, position)
            for position in expression_offsets.values()
        ]
        tags = [
            (
                word_idx,
                parsed and parsed.expression,
                parsed and LICENSE_CATEGORIES[parsed.terms],
            )
            for word_idx, parsed in zip(expression_offsets, parsed_tags)
        ]
        false_positive_prob *= _PHRASE_DOUBT if expression_offsets else 1
        if any(parsed_tags):
            categories = []
            false_positive_prob = false_positive_prob * _TAG_DOUBT
        categories += [parsed.terms if parsed else UNKNOWN for parsed in parsed_tags]
        labels.update(
            name for parsed in filter(None, parsed_tags) for name in parsed.licenses
        )
    return (
        len(words),
        notices,
        tags,
        sorted(labels),
        LICENSE_CATEGORIES[max(categories)] if categories else None,
        1.0 - false_positive_prob,
    )


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Scan the full `text` of each document for licence notices and SPDX tags.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Phrase
    matching ignores the separators between words. All input rows and columns are returned, plus:

    - `n_words`: the word count;
    - `notices`: each matched `phrase`, its `label` and the zero-based index of its first `word`;
    - `tags`: each `SPDX-License-Identifier:` tag, with its `expression` and `terms` (null if malformed);
    - `labels`: the sorted, distinct labels of the notices and of the known licences in the tags;
    - `terms`: the most restrictive category of the tags, also considering the notices if no tag is valid;
    - `score`: the confidence, from 0 to 1, that the document declares a licence.

    A null or empty text has no words, null terms and score 0. Rows are scanned independently, so ids
    and duplicate rows do not affect the result.
    """
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    report_type = to_arrow_type(schema)
    phrases = {
        b" ".join(
            phrase.encode().lower().translate(_SEPARATORS_TO_SPACES).split()
        ).decode(): label
        for phrase, label in phrases.items()
    }

    @arrow_udf(schema)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in (*phrases, _SPDX_TAG):
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [_scan_text(text.as_py(), automaton, phrases) for text in texts],
                report_type,
            )

    scanned = docs.select(
        carried(), scan_batches(null_to_empty("text").cast("binary")).alias("report")
    )
    return unpack_with_results(
        scanned, {name: col("report")[name] for name in schema.names}
    )
