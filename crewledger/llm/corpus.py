"""Shared helpers for corpus operators: word tokenization and pass-through of input columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_CHAR_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{SPACE_CHAR_CLASS}]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return size(words(text)).cast("bigint")


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def carried() -> Column:
    """Pack all input columns into a `carried` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("carried")


def unpack_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the `carried` struct and add the result columns, overwriting input columns of the same name."""
    columns = {
        name.lower(): col("carried")[name].alias(name)
        for name in df.schema["carried"].dataType.names
    }
    columns.update({name: result.alias(name) for name, result in results.items()})
    return df.select(*columns.values())
