"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

from crewledger.session import create_small_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "carried",
        "row_key",
        "key",
        "group",
        "size",
        "words",
        "lines",
        "lost",
        "rank",
        "score",
        "report",
        "node",
    ),
    *(
        "class_id",
        "original",
        "vector",
        "stretch",
        "n_words",
        "found",
        "col",
        "pos",
        "odd name.with `marks`",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\ntwo words\n",
    "Ünï 😀\xa0çödé\u2028İstanbul \x00 ſ K\x1f\x85 end",
    "x" * 70_000,
    "la " * 30_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    stop_words = (
        "the of and to a in is that it for was on with as be by at this".split()
    )
    words = []
    weights = [1 / (rank + 2) for rank in range(len(stop_words))]
    for i in range(n_words):
        pseudo_word = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = (
            rng.choices(stop_words, weights)[0] if rng.random() < 0.3 else pseudo_word
        )
        words.append(
            word.capitalize() if i % 11 == 0 else word + "." if i % 11 == 10 else word
        )
    return " ".join(words)


def add_conflicting_columns(df):
    """Add columns whose names could collide with an operator's own columns."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    return add_conflicting_columns(create_small_df(spark, schema, rows))


def make_edge_case_rows(*texts):
    """Return (id, text) rows for `texts` and the edge cases, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (0, "another text under the first id"), (None, rows[0][1])]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
