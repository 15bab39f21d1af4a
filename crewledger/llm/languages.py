"""Per-language reference frequencies of character classes and common words in typical prose."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

CHARACTER_CLASSES = ("letter", "space", "capital", "digit", "punctuation", "symbol")


class LanguageReference(NamedTuple):
    """Relative frequencies of character classes (in `CHARACTER_CLASSES` order) and of lowercase words."""

    language: str
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


def build_zipf_reference(
    language: str,
    top_words: str,
    coverage: float,
    space_share: float = 0.16,
    capital_share: float = 0.025,
) -> LanguageReference:
    """Build a reference from a language's most frequent words, in rank order, and the fraction of prose they cover.

    Word frequencies decrease with rank according to the Zipf-Mandelbrot law.
    """
    weights = {word: 1 / (rank + 2) for rank, word in enumerate(top_words.split())}
    scale = coverage / sum(weights.values())
    other_shares = [space_share, capital_share, 0.005, 0.025, 0.001]
    return LanguageReference(
        language,
        [1 - sum(other_shares), *other_shares],
        {word: scale * weights[word] for word in weights},
    )


# The 20 most frequent function words of each language, in descending order of frequency.
LANGUAGE_REFERENCES = (
    build_zipf_reference(
        "en",
        "the of and to a in is that it for was on with as be by at this are from",
        0.30,
    ),
    build_zipf_reference(
        "es", "de la que el en y a los se del las un por con no una su para es al", 0.33
    ),
    build_zipf_reference(
        "fr",
        "de la le et les des en un du une que est pour qui dans à par pas au sur",
        0.31,
    ),
    build_zipf_reference(
        "it", "di e il la che in a per un del è non della le i si una con da al", 0.28
    ),
    build_zipf_reference(
        "nl",
        "de van het een en in is dat op te voor met zijn die niet aan er om ook als",
        0.31,
    ),
    build_zipf_reference(
        "pt", "de a o que e do da em um para é com não uma os no se na por mais", 0.31
    ),
    build_zipf_reference(
        "de",
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
        0.27,
        0.14,
        0.04,
    ),
)
