"""Containment queries over each employee's date ranges, without pairwise comparison.

A range contains another if it starts no later and ends no earlier; reversed ranges follow the same
rule. All inputs must have non-null `employee_id`, `start_date` and `end_date` columns.

The data can be heavily skewed: one employee may account for a third of all rows. All operators therefore
work on *distinct* ranges or days, and employees who still have many of those are bucketed by day.

Ranges are ranked by descending start date, and the ranks are recursively bisected into cells (a dyadic
decomposition). For two ranges of different rank, exactly one cell has the later start in its lower half
and the earlier start in its upper half; ranges of equal rank share a leaf cell. The lower half supplies
candidates (`offers`) and the upper half queries them (`asks`). This turns the inequality "starts no
earlier" into an equi-join on the cell, at about log(n) rows per range. The same applies to end dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    struct,
    unix_date,
    when,
)

from crewledger.operators.bloom import BloomFilter
from crewledger.operators.keyed import lookup
from crewledger.operators.ordering import (
    apply_by_group_size,
    build_id_buckets,
    add_running_aggregates,
    running_max,
    running_min,
)
from crewledger.session import MaterializedResult, materialize

RANGE_COLUMNS = ["employee_id", "start_date", "end_date"]
MIN_SEQ = -(2**63)

_CELL_COLUMNS = ["employee_id", "start_cell", "end_cell"]
_AXIS_SIGNS = {"start": -1, "end": 1}

# Days are bucketed hierarchically with a fan-out of 64. Fewer than 1,000 top-level buckets reach the year 9999.
_DAY_BITS, _DAY_LEVELS = 6, 3

# Incoming ranges are indexed by periods of 8, 64 and 512 days, and by whether they fall before or since 1970.
_PERIOD_BITS = (3, 6, 9, 31)
_MAX_INDEXED_DAYS = 512


def _day_bucket_expr(date_expr: str, level: int) -> str:
    return f"shiftright(unix_date({date_expr}), {_DAY_BITS * level})"


def _start_block_expr(level: int) -> str:
    """Return SQL for the id of the parent block of the start date's bucket at `level`, unique across levels."""
    return f"{_day_bucket_expr('start_date', level + 1) if level + 1 < _DAY_LEVELS else 0} * {_DAY_LEVELS} + {level}"


def prefilter_containing_ranges(
    ranges: DataFrame, incoming: DataFrame, n_incoming: int
) -> DataFrame:
    """Return the rows of `ranges` that contain an incoming range, plus a few false positives, without shuffling them.

    Each incoming range adds a Bloom filter key for its employee and start period, at every period width.
    Each row of `ranges` spans at most two periods of the width that fits its length, and probes those.
    A reversed incoming range is contained in every range that it overlaps, so it adds keys for all of its
    days or, if it is very long, a single key for the whole employee.
    """
    employee_hash = "xxhash64(bigint(employee_id))"

    def period_expr(date_expr: str, bits: str) -> str:
        return f"shiftright(unix_date({date_expr}), {bits})"

    periods = f"sequence({period_expr('least(start_date, end_date)', 'bits')}, {period_expr('start_date', 'bits')})"
    keys_by_width = f"transform(array{_PERIOD_BITS}, bits -> transform({periods}, at -> xxhash64({employee_hash}, bits, at)))"
    index_keys = f"if(datediff(start_date, end_date) > {_MAX_INDEXED_DAYS}, array({employee_hash}), flatten({keys_by_width}))"
    bloom_filter = BloomFilter.of(
        incoming.selectExpr(f"explode({index_keys}) as mark"),
        "mark",
        n_incoming * len(_PERIOD_BITS),
    )

    *narrow_bits, widest_bits = _PERIOD_BITS
    when_clauses = " ".join(
        f"when datediff(end_date, start_date) <= {1 << bits} then {bits}"
        for bits in narrow_bits
    )
    bits_expr = f"case {when_clauses} else {widest_bits} end"
    probe_keys = [
        f"xxhash64({employee_hash}, {bits_expr}, {period_expr(date_col, bits_expr)})"
        for date_col in ("start_date", "end_date")
    ]
    return bloom_filter.hits(ranges, *map(expr, (*probe_keys, employee_hash)))


def find_containing_ranges(
    ranges: DataFrame, incoming: DataFrame, n_incoming: int | None = None
) -> DataFrame:
    """Return the rows of `ranges` that contain at least one incoming range.

    Incoming ranges are aggregated to the minimum end date per start-date bucket, at each level. `ranges`
    is filtered from the coarsest level to the finest, as with three semi-joins. A row is dropped at the
    first level where no incoming range that starts in or after its bucket ends by its end date.

    If `n_incoming` is given and small, the summary is broadcast and `ranges` is not shuffled. If it is
    large, only the rows that pass `prefilter_containing_ranges` are shuffled.
    """
    stack_args = ", ".join(
        f"{_start_block_expr(level)}, {_day_bucket_expr('start_date', level)}"
        for level in range(_DAY_LEVELS)
    )
    summary = (
        incoming.selectExpr(
            "employee_id",
            "end_date",
            f"stack({_DAY_LEVELS}, {stack_args}) as (_block, slot)",
        )
        .groupBy("employee_id", "_block", "slot")
        .agg(F.min("end_date").alias("first_end"))
        .groupBy("employee_id", "_block")
        .agg(collect_list(struct("slot", "first_end")).alias("_slots"))
    )
    if n_incoming is not None:
        sized_summary = MaterializedResult(summary, {"rows": n_incoming * _DAY_LEVELS})
        summary = sized_summary.broadcast_if_few()
        if not sized_summary.is_few:
            ranges = prefilter_containing_ranges(ranges, incoming, n_incoming)

    last_matching_bucket = (
        "array_max(filter(_slots, arrived -> arrived.first_end <= end_date).slot)"
    )
    candidates = ranges.selectExpr("*", "false as _is_sure")
    original_cols = [f"`{name}`" for name in ranges.columns]
    for level in reversed(range(_DAY_LEVELS)):
        joined = lookup(
            candidates.selectExpr("*", f"{_start_block_expr(level)} as _block"),
            summary,
            ["employee_id", "_block"],
        )
        bucket_offset = (
            f"{last_matching_bucket} - {_day_bucket_expr('start_date', level)}"
        )
        candidates = joined.filter(f"_is_sure or {bucket_offset} >= 0").selectExpr(
            *original_cols, f"_is_sure or {bucket_offset} > 0 as _is_sure"
        )
    return candidates.drop("_is_sure")


def _end_blocks() -> list[Column]:
    return [expr(_day_bucket_expr("end_date", level)) for level in (1, 0)]


def find_last_contained_seq(
    incoming: DataFrame, n_incoming: int | None = None
) -> DataFrame:
    """Return each distinct range with `inside_seq`, the maximum `seq` of the incoming ranges that it contains."""
    return max_over_contained_ranges(incoming, n_incoming, inside_seq=col("seq"))


def max_over_contained_ranges(
    rows: DataFrame, max_rows: int | None, /, **values: Column
) -> DataFrame:
    """Return each distinct range with the maximum of each of `values` over the ranges it contains, including itself."""
    candidate_values = {
        name: when(col("offers"), col(f"_own_{name}")) for name in values
    }

    def compute_contained_max(
        ranges: DataFrame, buckets: Sequence[Column]
    ) -> DataFrame:
        cells = _explode_to_cells(
            _add_axis_ranks(ranges, bool(buckets), "start"), "start"
        )
        order_by = ["end_date", desc("offers")]
        running_aggs = {
            name: running_max(value) for name, value in candidate_values.items()
        }
        with_running_max = add_running_aggregates(
            cells, ["employee_id", "start_cell"], order_by, buckets, **running_aggs
        )
        max_aggs = [
            F.max(greatest(name, value)).alias(name)
            for name, value in candidate_values.items()
        ]
        return with_running_max.filter("asks").groupBy(*RANGE_COLUMNS).agg(*max_aggs)

    distinct_ranges = rows.groupBy(*RANGE_COLUMNS).agg(
        *(F.max(value).alias(f"_own_{name}") for name, value in values.items())
    )
    return apply_by_group_size(
        distinct_ranges, ["employee_id"], _end_blocks(), compute_contained_max, max_rows
    )


def find_next_contained_seq(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """For each incoming range and each distinct stored range, find the next incoming range that it contains.

    Returns the range, its `seq` (`MIN_SEQ` for stored ranges) and `inside_seq`. Ranges with no match are omitted.
    """
    stored_matches = (
        find_containing_ranges(stored, incoming)
        .select(*RANGE_COLUMNS, lit(MIN_SEQ).alias("seq"))
        .distinct()
    )
    query_ranges = materialize(
        stored_matches.unionByName(incoming.select(*RANGE_COLUMNS, "seq"))
    ).rows
    cells = materialize(assign_join_cells(query_ranges)).rows
    seq = col("seq")
    candidate_seq = when(col("offers") & (seq != MIN_SEQ), seq)

    def find_next_seq_per_cell(rows: DataFrame, buckets: Sequence[Column]) -> DataFrame:
        exploded = lookup(rows, cells, RANGE_COLUMNS).select(
            *RANGE_COLUMNS, "seq", inline("cells")
        )
        exploded = exploded.filter(col("asks") | candidate_seq.isNotNull())
        with_next_seq = add_running_aggregates(
            exploded,
            _CELL_COLUMNS,
            [seq.desc()],
            buckets,
            inside_seq=running_min(candidate_seq),
        )
        return with_next_seq.filter(col("asks") & col("inside_seq").isNotNull())

    matches = apply_by_group_size(
        query_ranges,
        ["employee_id"],
        build_id_buckets(seq, falling=True),
        find_next_seq_per_cell,
    )
    return matches.groupBy(*RANGE_COLUMNS, "seq").agg(
        F.min("inside_seq").alias("inside_seq")
    )


def assign_join_cells(ranges: DataFrame) -> DataFrame:
    """Return each distinct range with the `cells` that join it to the ranges it contains or is contained in.

    Most ranges are short and contained in few others, so most cells have only `offers` rows or only
    `asks` rows. Pruning those cells here prevents a row explosion downstream.
    """

    def find_matched_cells(
        distinct_ranges: DataFrame, buckets: Sequence[Column]
    ) -> DataFrame:
        cells = _explode_to_cells(
            _add_axis_ranks(distinct_ranges, bool(buckets), "start", "end"),
            "start",
            "end",
        )
        if buckets:
            match_flags = cells.groupBy(*_CELL_COLUMNS).agg(
                (bool_or("offers") & bool_or("asks")).alias("met")
            )
            return lookup(cells, match_flags.filter("met"), _CELL_COLUMNS, "inner")
        cell_window = Window.partitionBy(*_CELL_COLUMNS)
        return cells.withColumn(
            "met",
            bool_or("offers").over(cell_window) & bool_or("asks").over(cell_window),
        ).filter("met")

    matched_cells = apply_by_group_size(
        ranges.select(*RANGE_COLUMNS).distinct(),
        ["employee_id"],
        _end_blocks(),
        find_matched_cells,
    )
    return matched_cells.groupBy(*RANGE_COLUMNS).agg(
        collect_list(struct("start_cell", "end_cell", "offers", "asks")).alias("cells")
    )


def _add_axis_ranks(ranges: DataFrame, is_skewed: bool, *axes: str) -> DataFrame:
    """Add, per axis, the range's zero-based rank and the bisection depth that its employee's ranks require.

    A skewed employee has ranges on most days, so the day offset is used as the rank to avoid a sort.
    """
    employee_window = Window.partitionBy("employee_id")
    signed_days = {axis: unix_date(f"{axis}_date") * _AXIS_SIGNS[axis] for axis in axes}
    if is_skewed:
        span_aggs = [
            array(F.min(day), F.max(day)).alias(f"{axis}_span")
            for axis, day in signed_days.items()
        ]
        ranges = lookup(
            ranges, ranges.groupBy("employee_id").agg(*span_aggs), "employee_id"
        )
    for axis, day in signed_days.items():
        span = col(f"{axis}_span")
        rank = (
            day - span[0]
            if is_skewed
            else dense_rank().over(employee_window.orderBy(day)) - 1
        )
        max_rank = (
            span[1] - span[0]
            if is_skewed
            else F.max(f"{axis}_rank").over(employee_window)
        )
        depth = ceil(log2(max_rank + 1)).cast("int")
        ranges = (
            ranges.withColumn(f"{axis}_rank", rank)
            .withColumn(f"{axis}_halvings", depth)
            .drop(f"{axis}_span")
        )
    return ranges


def _explode_to_cells(ranked: DataFrame, *axes: str) -> DataFrame:
    """Return one row per range and cell where `offers` or `asks` holds on all axes. Both hold in a leaf cell."""
    cells = ranked.withColumns({"offers": lit(True), "asks": lit(True)})
    for axis in axes:
        role_bits = {"offers": 0, "asks": 1}
        role_flags = {
            role: expr(
                f"{role} and if(level = 0, true, getbit({axis}_rank, level - 1) = {bit})"
            )
            for role, bit in role_bits.items()
        }
        # Number cells like the nodes of a binary heap, so that ids are unique across levels.
        cell_id = expr(
            f"shiftright(shiftleft(1, {axis}_halvings) + {axis}_rank, level)"
        )
        exploded = cells.withColumn(
            "level", explode(sequence(lit(0), f"{axis}_halvings"))
        )
        cells = exploded.withColumns({f"{axis}_cell": cell_id, **role_flags}).filter(
            "offers or asks"
        )
    return cells
