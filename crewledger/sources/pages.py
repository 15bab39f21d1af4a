"""Read saved responses from the paginated API, excluding incomplete snapshots.

An *extract* is one scan of a feed. A response is *valid* if it has status 200 and its body is a JSON
object with a `data` array; a *page* is the latest valid response for a page number. The *last page* is
the first one that indicates no next page, and an extract is *complete* if it has every page up to it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    forall,
    from_json,
    inline_outer,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from crewledger.functions.json_text import (
    parse_json_object,
    extract_array_elements,
    is_valid_json,
    quote_numbers,
)
from crewledger.functions.parsing import as_whole
from crewledger.functions.totals import total
from crewledger.operators.keyed import lookup
from crewledger.operators.ordering import add_running_aggregates, running_sum
from crewledger.schemas import API_PAGES, EXTRACT_FIELDS
from crewledger.session import materialize
from crewledger.sources.client import PAGE_NUMBERED_FEEDS, PAGE_SIZE
from crewledger.sources.warehouse import Source, Warehouse, read_table, open_transaction
from crewledger.table import Field, Table, fields, name_date_partition_expr

log = logging.getLogger(__name__)

EXTRACT_COLUMNS = [field.name for field in EXTRACT_FIELDS]

# Sort order for applying records. `pos` is the index within the page, and `seq` is the page's response id.
PAGE_ORDER_FIELDS = [
    Field("batch_date", "date"),
    Field("extract_id", "bigint"),
    *fields("int", "page", "pos"),
    Field("seq", "bigint"),
]
PAGE_ORDER = [field.name for field in PAGE_ORDER_FIELDS]

EXTRACTS = Table(
    "extracts",
    [
        *EXTRACT_FIELDS,
        *fields("int", "last_page", "first_missing_page"),
        Field("complete", "boolean"),
        Field("has_records", "boolean"),
    ],
    filed_by=name_date_partition_expr("feed", "batch_date"),
)

_PAGES_PER_BLOCK = 256


class ExtractAudit(NamedTuple):
    """Raw responses, their summary from `summarize_responses`, and the completeness status of each extract."""

    responses: DataFrame
    outline: DataFrame
    extracts: DataFrame


def _failure_cause() -> Column:
    status = col("http_status")
    return (
        when(status.isNull(), "timeout")
        .when(status.isin(401, 403), "denied")
        .when(status == 429, "throttled")
        .when(status.between(500, 599), "server_error")
        .when(status != 200, "other_status")
        .when(~is_valid_json("body"), "malformed_body")
        .otherwise("no_data")
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Summarize each response and drop its body. Valid responses get `good_id` and `records`; failed ones get a `cause`."""
    envelope = parse_json_object("body", "data array<string>, pagination string")
    parsed_df = responses.withColumn(
        "envelope", when(col("http_status") == 200, envelope)
    )
    record_count = array_size("envelope.data")
    next_link = from_json("envelope.pagination", "next string")["next"]
    is_last = (
        when(record_count.isNull(), False)
        .when(col("feed").isin(*PAGE_NUMBERED_FEEDS), record_count < PAGE_SIZE)
        .otherwise(coalesce(next_link, lit("")) == "")
    )
    return parsed_df.withColumns(
        {
            "good_id": when(record_count.isNotNull(), col("response_id")),
            "records": record_count,
            "is_last": is_last,
            "cause": when(record_count.isNull(), _failure_cause()),
        }
    ).drop("body", "envelope")


def check_extract_completeness(summary_df: DataFrame) -> DataFrame:
    """Find each extract's last page and first missing page, using aggregation to scale to any page count.

    Each valid response also marks the next page number as expected. The first missing page is the
    lowest expected number with no valid response.
    """
    page = col("page")
    is_valid_page = col("good_id").isNotNull() & (page >= 1)
    valid_response_id = when(page == col("number"), col("good_id"))
    expected_pages_df = (
        summary_df.withColumn(
            "number",
            explode(when(is_valid_page, array(page, page + 1)).otherwise(lit([1]))),
        )
        .groupBy(*EXTRACT_COLUMNS, "number")
        .agg(
            max_by("records", valid_response_id).alias("records"),
            max_by("is_last", valid_response_id).alias("ends"),
        )
    )

    def min_page_where(condition: Column) -> Column:
        return F.min(when(condition, col("number")))

    last_page = min_page_where(col("ends"))
    first_missing_page = when(F.min("number") > 1, 1).otherwise(
        min_page_where(col("records").isNull())
    )
    is_complete = coalesce(last_page < first_missing_page, lit(False))
    return expected_pages_df.groupBy(*EXTRACT_COLUMNS).agg(
        last_page.alias("last_page"),
        when(~is_complete, first_missing_page).alias("first_missing_page"),
        is_complete.alias("complete"),
        coalesce(min_page_where(col("records") > 0) <= last_page, lit(False)).alias(
            "has_records"
        ),
    )


def register_extracts(warehouse: Warehouse, responses: DataFrame) -> ExtractAudit:
    """Check extract completeness, write the results to `EXTRACTS` and warn about incomplete extracts."""
    summary_df = materialize(
        summarize_responses(responses).select(
            *EXTRACT_COLUMNS, "page", "good_id", "records", "is_last"
        )
    ).rows
    extracts, counts = warehouse.replace_parts(
        EXTRACTS,
        check_extract_completeness(summary_df),
        incomplete=count_if(~col("complete")),
    )
    if counts["incomplete"]:
        log.warning(
            "Leaving out %(incomplete)d of %(rows)d extracts as incomplete; see table extracts.",
            counts,
        )
    return ExtractAudit(responses, summary_df, extracts)


def _get_page_record_counts(audit: ExtractAudit) -> DataFrame:
    """Return the `response_id` and `records` count for each page of the complete extracts, without reading bodies."""
    last_pages_df = audit.extracts.filter("complete").select(
        *EXTRACT_COLUMNS, "last_page"
    )
    in_range_df = lookup(
        audit.outline, last_pages_df, EXTRACT_COLUMNS, "inner", nulls_match=True
    ).filter("page between 1 and last_page")
    return in_range_df.groupBy(*EXTRACT_COLUMNS, "page").agg(
        F.max("good_id").alias("response_id"),
        max_by("records", "good_id").alias("records"),
    )


def _join_page_data(pages: DataFrame, responses: DataFrame) -> DataFrame:
    return parse_page_bodies(
        responses.select("response_id", "body").join(pages, "response_id")
    )


def parse_page_bodies(pages: DataFrame) -> DataFrame:
    """Replace the `body` of valid responses with `data`, an array of their records as JSON strings."""
    return (
        pages.withColumn("data", extract_array_elements("body", "data"))
        .withColumn("data", _requote_string_elements())
        .drop("body")
    )


def get_complete_pages(audit: ExtractAudit) -> DataFrame:
    """Return the pages of the complete extracts, each with its `response_id` and `data`."""
    return _join_page_data(_get_page_record_counts(audit), audit.responses)


def _requote_string_elements() -> Column:
    """Restore the quotes that JSON string elements lose when `data` is parsed as an array of strings.

    Records are nearly always objects, so only pages that may contain other types are parsed again.
    """

    def requote(text: Column, value: Column) -> Column:
        return when(schema_of_variant(value) == "STRING", to_json(value)).otherwise(
            text
        )

    has_only_objects = forall("data", lambda item: item.startswith("{")) & ~col(
        "body"
    ).contains('"{')
    requoted = zip_with(
        "data", from_json("body", "data array<variant>")["data"], requote
    )
    return when(col("data").isNull() | has_only_objects, col("data")).otherwise(
        coalesce(requoted, "data")
    )


def parse_raw_fields(records: DataFrame, schema: str) -> DataFrame:
    """Parse each record's `raw` JSON into columns; values that do not match the schema become null.

    Declare every leaf of `schema` as a string, since the source sends numbers and booleans quoted or unquoted.
    """
    # A generator keeps Spark from duplicating the JSON parse in every downstream filter on a parsed field.
    parsed_df = records.select(
        "*", inline_outer(array(from_json(quote_numbers("raw"), schema)))
    )
    array_fields = [
        field
        for field in StructType.fromDDL(schema)
        if isinstance(field.dataType, ArrayType)
    ]
    return parsed_df.withColumns(
        {
            field.name: coalesce(field.name, _parse_array_elements(field))
            for field in array_fields
        }
    )


def _parse_array_elements(field: StructField) -> Column:
    """Parse an array element by element, since Spark nulls the whole array if one element is not an object."""
    elements = from_json(quote_numbers("raw"), f"`{field.name}` array<string>")[
        field.name
    ]
    return transform(
        elements,
        lambda text: when(
            text.startswith("{"), from_json(text, field.dataType.elementType)
        ),
    )


def explode_raw_records(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode `data` into one row per record, with the given page columns, its `pos` and its `raw` JSON."""
    # With a non-outer explode, Spark infers a filter on `data` and duplicates the body parse in it several times.
    return pages.select(*columns, posexplode_outer("data").alias("pos", "raw")).filter(
        "pos is not null"
    )


def parse_records(pages: DataFrame, schema: str) -> DataFrame:
    """Return one row per record with the `PAGE_ORDER` columns, `load_period`, `raw` JSON and parsed fields."""
    page_columns = [
        "batch_date",
        "extract_id",
        "load_period",
        "page",
        col("response_id").alias("seq"),
    ]
    return parse_raw_fields(explode_raw_records(pages, *page_columns), schema)


def build_string_schema(names: Iterable[str]) -> str:
    """Build a flat DDL schema in which every field is a string."""
    return ", ".join(f"`{name}` string" for name in names)


def read_feed_pages(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read the parsed pages of a feed's complete extracts. Incomplete extracts are reported and skipped."""
    return get_complete_pages(
        register_extracts(
            warehouse, warehouse.read(API_PAGES).filter(col("feed") == feed)
        )
    )


def read_feed(warehouse: Warehouse, feed: str, schema: str) -> DataFrame:
    """Parse the records in the pages returned by `read_feed_pages`."""
    return parse_records(read_feed_pages(warehouse, feed), schema)


def _add_record_offsets(pages: DataFrame) -> DataFrame:
    """Add `before`, the sum of `records` over the preceding pages of the same extract."""
    page_bucket = floor(col("page") / _PAGES_PER_BLOCK)
    keyed_df = pages.withColumn("extract", struct(*EXTRACT_COLUMNS))
    offsets_df = add_running_aggregates(
        keyed_df,
        ["extract"],
        ["page"],
        [page_bucket],
        before=running_sum(col("records")),
    )
    return offsets_df.fillna(0, ["before"]).drop("extract")


def _read_numbered_records(
    spark: SparkSession, source: Source, feed_filter: Column
) -> DataFrame:
    with open_transaction(spark, source) as warehouse:
        audit = register_extracts(
            warehouse, warehouse.read(API_PAGES).filter(feed_filter)
        )
    pages = _join_page_data(
        _add_record_offsets(_get_page_record_counts(audit)), audit.responses
    )
    records = parse_raw_fields(explode_raw_records(pages, "*"), "id string")
    return records.select(
        "response_id",
        "pos",
        *EXTRACT_COLUMNS,
        "page",
        (col("before") + col("pos") + 1).alias("record_no"),
        as_whole("id").alias("record_id"),
        coalesce("raw", lit("null")).alias("record"),
    )


def scan_linked_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return one numbered row per record in the complete extracts of feeds with link-based pagination."""
    return _read_numbered_records(
        spark, source, ~col("feed").isin(*PAGE_NUMBERED_FEEDS)
    ).drop("load_period")


def scan_period_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Return one numbered row per payslip in the complete extracts of feeds with page-number pagination."""
    return _read_numbered_records(
        spark, source, col("feed").isin(*PAGE_NUMBERED_FEEDS)
    ).drop("record_id")


def audit_extract_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report each extract's completeness, first missing page and number of failed requests."""
    per_page_df = (
        summarize_responses(read_table(spark, source, API_PAGES))
        .groupBy(*EXTRACT_COLUMNS, "page")
        .agg(
            count("*").alias("responses"),
            count_if(col("good_id").isNull()).alias("failed_responses"),
            *(
                max_by(name, "good_id").alias(name)
                for name in ("good_id", "records", "is_last")
            ),
        )
    )
    page_stats_df = materialize(per_page_df).rows
    status_columns = ["last_page", "complete", "first_missing_page"]
    is_valid_page = col("records").isNotNull() & col("page").between(
        1, coalesce("last_page", "page")
    )
    totals = {
        "responses": total("responses"),
        "failed_responses": total("failed_responses"),
        "pages": count_if(is_valid_page),
        "records": total("records", is_valid_page),
    }
    return (
        lookup(
            page_stats_df,
            check_extract_completeness(page_stats_df),
            EXTRACT_COLUMNS,
            nulls_match=True,
        )
        .groupBy(*EXTRACT_COLUMNS, *status_columns)
        .agg(*(value.alias(name) for name, value in totals.items()))
        .select(*EXTRACT_COLUMNS, *totals, *status_columns)
    )
