"""Detect schema drift in the feeds. Loads silently drop unknown keys and set missing ones to null."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    inline_outer,
    lead,
    regexp_replace,
    row_number,
    when,
)

from crewledger.functions.json_text import JSON_NUMBER, JSON_STRING
from crewledger.functions.totals import total
from crewledger.operators.keyed import lookup, union_all
from crewledger.schemas import API_PAGES
from crewledger.session import materialize
from crewledger.sources.pages import get_complete_pages, register_extracts
from crewledger.sources.warehouse import Source, open_transaction

_BATCH_KEY = ["feed", "batch_date"]
_FIELD_KEY = ["path", "json_type"]

# Matches the next string or number value, skipping keys. Captures the preceding text and a string's opening quote.
_NEXT_VALUE_PATTERN = (
    rf'\G((?:[^"\d-]++|{JSON_STRING}(?=\s*:))*+)(?:(?=(")){JSON_STRING}|{JSON_NUMBER})'
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def _mask_json_values(record: Column | str) -> Column:
    """Replace every number with 0 and every string value with " 0", so most records of a feed become identical."""
    return regexp_replace(record, _NEXT_VALUE_PATTERN, "$1$2 0$2")


def _extract_field_types(json_column: str) -> Column:
    """Return the `count` of each `path` and `json_type` at any depth. Duplicate keys use the last value."""

    def count_field_types(text: str) -> list[tuple[bytes, str, int]]:
        counts = Counter()
        stack = list(json.loads(text).items())
        while stack:
            path, value = stack.pop()
            counts[path.encode(errors="replace"), _JSON_TYPES[type(value)]] += 1
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", item) for item in value]
        return [(*field, count) for field, count in counts.items()]

    @arrow_udf("array<struct<path: string, json_type: string, count: bigint>>")
    def field_types_udf(json_strings: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            {"path": pa.string(), "json_type": pa.string(), "count": pa.int64()}
        )
        return pa.array(
            list(map(count_field_types, json_strings.to_pylist())),
            pa.list_(struct_type),
        )

    return field_types_udf(json_column)


def feed_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the fields and JSON types in each feed's complete extracts with those of its previous batch.

    `path` identifies a field, e.g. `lines_settlement[].amount`. `occurrences` counts its values of that type,
    and `records` counts the records with at least one. `drift` is `first` for a feed's first batch, and
    `new`, `same` or `gone` for later ones. Records that are not JSON objects are ignored.
    """
    with open_transaction(spark, source) as store:
        pages = get_complete_pages(register_extracts(store, store.read(API_PAGES)))
    records = pages.select(*_BATCH_KEY, explode_outer("data").alias("raw")).filter(
        col("raw").startswith("{")
    )
    masked_records = records.groupBy(
        *_BATCH_KEY, _mask_json_values("raw").alias("value")
    ).agg(F.count("*").alias("copies"))
    masked_records = materialize(masked_records).rows
    fields = (
        masked_records.select(
            *_BATCH_KEY, "copies", inline_outer(_extract_field_types("value"))
        )
        .dropna()
        .groupBy(*_BATCH_KEY, *_FIELD_KEY)
    )
    fields = fields.agg(
        F.sum(col("count") * col("copies")).alias("occurrences"),
        F.sum("copies").alias("records"),
    )

    feed_window = Window.partitionBy("feed").orderBy("batch_date")
    window_columns = {
        "is_first": row_number().over(feed_window) == 1,
        "next_night": lead("batch_date").over(feed_window),
    }
    fields = lookup(
        fields,
        masked_records.select(*_BATCH_KEY).distinct().withColumns(window_columns),
        _BATCH_KEY,
    )
    previous_fields = fields.selectExpr(
        "feed", "next_night as batch_date", *_FIELD_KEY, "true as was_there"
    ).dropna()
    drift = when(F.max("is_first"), "first").when(F.count("was_there") == 0, "new")
    drift = drift.when(F.count("records") == 0, "gone").otherwise("same")
    counts = [total(name).alias(name) for name in ("occurrences", "records")]
    return (
        union_all([fields, previous_fields])
        .groupBy(*_BATCH_KEY, *_FIELD_KEY)
        .agg(*counts, drift.alias("drift"))
    )
