"""Column expressions for cleaning and normalizing manually entered text."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    initcap,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    split,
    substring,
    transform,
    translate,
    when,
)

ColumnOrName = Column | str

# All Unicode whitespace characters. Spark's built-in `trim` only strips the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that the source system sends for missing values.
NULL_PLACEHOLDERS = ("", "-")


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = to_column(text)
    # Trimming a character set is slow, so skip it in the common case where both ends are visible ASCII.
    return when(text.rlike(r"^[!-~].*[!-~]\z"), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def null_if_in(text: ColumnOrName, *values: str) -> Column:
    """Replace the text with null if it is one of `values`."""
    text = to_column(text)
    return when(~text.isin(*values), text)


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    text = to_column(text)
    return text.isNotNull() & text.rlike(r"\P{IsWhite_Space}")


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_in(trimmed(text), "")


def clean_text(text: ColumnOrName, limit: int | None = None) -> Column:
    """Trim the text, replace placeholders with null and truncate to `limit` characters if given."""
    cleaned = null_if_in(trimmed(text), *NULL_PLACEHOLDERS)
    return cleaned if limit is None else substring(cleaned, 1, limit)


def fold_label(text: ColumnOrName) -> Column:
    """Normalize a label for comparison: trim, lowercase and replace null with an empty string."""
    return coalesce(lower(trimmed(text)), lit(""))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring case."""
    lowered = lower(text)
    return functools.reduce(
        operator.or_,
        (lowered.contains(keyword.lower()) for keyword in keywords),
        lit(False),
    )


def first_non_empty(*texts: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty. Whitespace-only strings count as non-empty."""
    return coalesce(*(null_if_in(text, "") for text in texts))


def first_word(text: ColumnOrName) -> Column:
    """Return the first whitespace-delimited word, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def single_spaced(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return regexp_replace(trimmed(text), r"(?U)\s+", " ")


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each alphanumeric word, including after a hyphen or an apostrophe."""
    words = split(text, r"(?<=[^\p{L}\p{M}\p{N}])")
    return array_join(transform(words, lambda word: initcap(word)), "")


def national_id_key(rut: ColumnOrName) -> Column:
    """Normalize a national id (RUT) into a join key by lowercasing it and removing dots and spaces."""
    return null_if_in(translate(lower(trimmed(rut)), ". ", ""), *NULL_PLACEHOLDERS)
