"""Test the distributed operators against sequential reference implementations on random inputs."""

import functools
import random
import statistics
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lit

from crewledger.operators import (
    containment,
    coverage,
    graph,
    ordering,
    quantiles,
    similarity,
)
from crewledger.operators.keyed import earliest, get_latest_records, lookup, upsert
from crewledger.operators.similarity import generate_candidate_pairs, find_similar_pairs
from crewledger.operators.validation import explode_rule_violations, cast_and_validate
from crewledger.session import materialize, create_small_df
from crewledger.table import Field, Table
from tests.support import values

RANGE_SCHEMA = "employee_id bigint, start_date date, end_date date, seq bigint"


@pytest.fixture(params=["plain", "in blocks"])
def any_group_size(request, monkeypatch):
    """Run once with the defaults, and once with buckets so small that the larger groups are treated as skewed."""
    if request.param == "in blocks":
        monkeypatch.setattr(ordering, "BLOCK_BITS", 3)


def make_random_ranges(rng, count):
    """Generate random date ranges. About a third belong to one employee, and some end before they start."""
    ranges = []
    for seq in rng.sample(range(-count, 3 * count), count):
        start = date(2024, 1, 1) + timedelta(days=rng.randrange(45))
        employee_id = 0 if rng.random() < 1 / 3 else rng.randrange(1, 60)
        ranges.append(
            (employee_id, start, start + timedelta(days=rng.randrange(-2, 25)), seq)
        )
    return ranges


def find_contained_ranges(outer, ranges):
    return [
        seq
        for emp_id, start, end, seq in ranges
        if emp_id == outer[0] and outer[1] <= start and end <= outer[2]
    ]


def test_range_containment(spark, any_group_size):
    rng = random.Random(1)
    stored = make_random_ranges(rng, 300)
    incoming = make_random_ranges(rng, 400)
    stored_df = create_small_df(spark, RANGE_SCHEMA, stored)
    incoming_df = create_small_df(spark, RANGE_SCHEMA, incoming)
    containing_df = containment.find_containing_ranges(stored_df, incoming_df)
    assert values(containing_df) == sorted(
        row for row in stored if find_contained_ranges(row, incoming)
    )
    assert values(containment.find_last_contained_seq(incoming_df)) == sorted(
        {(*row[:3], max(find_contained_ranges(row, incoming))) for row in incoming}
    )


def test_range_containment_across_date_buckets(spark):
    rng = random.Random(6)
    boundaries = [
        date(1970, 1, 1) + timedelta(days)
        for days in (-8192, -64, 0, 4096, 20_480, 20_544)
    ]
    dates = [
        date.min,
        date.max,
        *(
            bound + timedelta(offset)
            for bound in boundaries
            for offset in (-65, -1, 0, 1, 63)
        ),
    ]
    stored, incoming = (
        [(n % 150, *rng.choices(dates, k=2), n) for n in range(count)]
        for count in (3000, 400)
    )
    result_df = containment.find_containing_ranges(
        create_small_df(spark, RANGE_SCHEMA, stored),
        create_small_df(spark, RANGE_SCHEMA, incoming),
        400,
    )
    assert values(result_df, "seq") == [
        row[3] for row in stored if find_contained_ranges(row, incoming)
    ]


def test_find_next_contained_seq(spark, any_group_size):
    rng = random.Random(2)
    stored = make_random_ranges(rng, 300)
    incoming = make_random_ranges(rng, 400)
    outer_ranges = {*incoming, *((*row[:3], containment.MIN_SEQ) for row in stored)}
    later_seqs = {
        row: [seq for seq in find_contained_ranges(row, incoming) if seq > row[3]]
        for row in outer_ranges
    }
    result_df = containment.find_next_contained_seq(
        create_small_df(spark, RANGE_SCHEMA, stored),
        create_small_df(spark, RANGE_SCHEMA, incoming),
    )
    assert values(result_df) == sorted(
        (*row, min(seqs)) for row, seqs in later_seqs.items() if seqs
    )


def test_join_fanout_is_bounded_for_short_ranges_on_a_hot_key(spark):
    rng, row_counts = random.Random(9), []
    for count in (2000, 4000):
        starts = [
            date(2023, 1, 1) + timedelta(days=rng.randrange(300)) for _ in range(count)
        ]
        ranges = [
            (0, start, start + timedelta(rng.choice([0, 0, 0, 1, 6])), n)
            for n, start in enumerate(starts)
        ]
        df = create_small_df(spark, RANGE_SCHEMA, ranges)
        row_counts.append(
            df.join(containment.assign_join_cells(df), containment.RANGE_COLUMNS)
            .select(explode("cells"))
            .count()
        )
    assert row_counts[1] < 2.3 * row_counts[0] and row_counts[1] < 10 * 4000


def test_row_index_is_contiguous_and_preserves_order(spark):
    df = (
        spark.range(0, 900, 3, numPartitions=7)
        .selectExpr("id", "id % 2 as side")
        .sortWithinPartitions("side", "id")
    )
    actual = values(ordering.add_row_index(df, "place", ["side"]), "id", "place")
    assert actual == [(n, n // 6) for n in range(0, 900, 3)]


def test_bucket_fanout_is_bounded_for_sparse_ids(spark):
    buckets_df = spark.range(200_000).select(
        array(*ordering.build_id_buckets(col("id") * 1_000_003)).alias("path")
    )
    for level in range(3):
        fanout_df = buckets_df.groupBy(F.slice("path", 1, level)).agg(
            count_distinct(col("path")[level]).alias("count")
        )
        assert max(values(fanout_df, "count")) <= 1 << ordering.BLOCK_BITS


def test_merged_ranges_cover_the_same_days_and_are_not_adjacent(spark):
    def get_covered_days(ranges):
        return {
            (emp_id, start + timedelta(n))
            for emp_id, start, end, _ in ranges
            for n in range((end - start).days + 1)
        }

    ranges = make_random_ranges(random.Random(3), 200)
    merged = values(
        coverage.merge_overlapping_ranges(
            coverage.clip_ranges(create_small_df(spark, RANGE_SCHEMA, ranges))
        )
    )
    assert get_covered_days(merged) == get_covered_days(ranges)
    assert sum(row[3] for row in merged) == sum(
        start <= end for _, start, end, _ in ranges
    )
    assert all(
        prev[0] != curr[0] or (curr[1] - prev[2]).days > 1
        for prev, curr in pairwise(merged)
    )


def test_running_aggregates(spark, any_group_size):
    ranges = make_random_ranges(random.Random(4), 300)

    def add_aggregates(df, buckets):
        aggregates = {
            "count": ordering.running_sum(lit(1)),
            "low": ordering.running_min(col("end_date")),
            "high": ordering.running_max(col("end_date")),
        }
        return ordering.add_running_aggregates(
            df, ["employee_id"], ["start_date", "seq"], buckets, **aggregates
        )

    expected = []
    for emp_id, start, end, seq in ranges:
        ends = [
            row[2]
            for row in ranges
            if row[0] == emp_id and (row[1], row[3]) < (start, seq)
        ]
        expected.append(
            (
                emp_id,
                start,
                end,
                seq,
                len(ends) or None,
                min(ends, default=None),
                max(ends, default=None),
            )
        )
    buckets = [col("start_date"), *ordering.build_id_buckets("seq")]
    result_df = ordering.apply_by_group_size(
        create_small_df(spark, RANGE_SCHEMA, ranges),
        ["employee_id"],
        buckets,
        add_aggregates,
    )
    assert values(
        result_df,
        "employee_id",
        "start_date",
        "end_date",
        "seq",
        "count",
        "low",
        "high",
    ) == sorted(expected)


def test_quantiles_from_a_histogram(spark):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(12) for _ in range(size)) for size in range(1, 45)
    }
    df = create_small_df(
        spark,
        "size int, value int",
        [(size, value) for size in groups for value in groups[size]],
    )
    histogram_df = (
        df.groupBy("size", "value")
        .count()
        .withColumn(
            "span", quantiles.cumulative_rank_and_total(["size"], "value", "count")
        )
    )
    result_df = histogram_df.groupBy("size").agg(
        quantiles.median("value", "span").alias("median"),
        quantiles.percentile("value", "span", 95).alias("p95"),
    )
    assert values(result_df) == [
        (n, statistics.median(group), group[-(-n * 95 // 100) - 1])
        for n, group in groups.items()
    ]


@pytest.fixture(scope="module")
def links():
    """Map nodes to parents: random edges, a 300-node chain, a 70-node cycle with a tail, and cycles of 1, 2 and 16."""
    rng = random.Random(6)
    parents = {node: rng.randrange(220) for node in range(200)}
    parents.update(pairwise(rng.sample(range(1000, 1300), 300)))
    for first_id, size in ((2000, 70), (3000, 1), (4000, 2), (5000, 16)):
        cycle = rng.sample(range(first_id, first_id + size), size)
        parents.update(pairwise([*cycle, cycle[0]]))
    parents.update(pairwise([*range(500, 540), 2000]))
    return parents


def follow_links(links, node):
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


def make_links_df(spark, links):
    return create_small_df(spark, "node bigint, ahead bigint", links.items())


def test_build_paths(spark, links):
    assert dict(graph.build_paths(make_links_df(spark, links)).collect()) == {
        node: follow_links(links, node) for node in links
    }


def test_find_roots(spark, links):
    acyclic_paths = [
        path
        for path in (follow_links(links, node) for node in links)
        if path[-1] not in links
    ]
    assert values(graph.find_roots(make_links_df(spark, links))) == sorted(
        (p[0], p[-1], len(p) - 1) for p in acyclic_paths
    )


def test_find_cycle_members(spark, links):
    cycles = [
        path
        for path in (follow_links(links, node) for node in links)
        if links.get(path[-1]) == path[0]
    ]
    assert values(graph.find_cycle_members(make_links_df(spark, links))) == sorted(
        (cycle[0], min(cycle)) for cycle in cycles
    )


def test_aggregate_descendants(spark, links):
    expected = {}
    for node in links:
        for distance, ancestor in enumerate(follow_links(links, node)[1:], 1):
            weight, depth = expected.get(ancestor, (0, 0))
            expected[ancestor] = weight + node + 1, max(depth, distance)
    result_df = graph.aggregate_descendants(
        make_links_df(spark, links).withColumn("weight", col("node") + 1), ["weight"]
    )
    assert values(result_df) == sorted(
        (node, *aggregates) for node, aggregates in expected.items()
    )


def test_aggregating_a_chain_materializes_one_row_per_node_per_iteration(
    spark, monkeypatch
):
    def materialize_and_count(df, **metrics):
        materialized = materialize(df, **metrics)
        row_counts[-1] += materialized.measures["rows"]
        return materialized

    row_counts = []
    monkeypatch.setattr(graph, "materialize", materialize_and_count)
    for length in (100, 200):
        row_counts.append(0)
        chain_df = spark.range(length).selectExpr(
            "id as node", "id + 1 as ahead", "1 as weight"
        )
        assert values(graph.aggregate_descendants(chain_df, ["weight"]))[-1] == (
            length,
            length,
            length,
        )
    assert row_counts[1] < 2.5 * row_counts[0]


def test_connected_components(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += [
        *pairwise(rng.sample(range(1000, 1100), 100)),
        *((2100, leaf) for leaf in range(2000, 2100)),
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = graph.connected_components(
        create_small_df(spark, "a bigint, b bigint", edges)
    )
    assert values(result_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


@functools.cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize(
    ("pieces", "pairs_per_row"), [(3, 16), (4, 16), (5, 16), (4, 2)]
)
def test_finds_all_pairs_within_max_edit_distance(
    spark, monkeypatch, pieces, pairs_per_row
):
    monkeypatch.setattr(similarity, "_PAIRS_PER_ROW", pairs_per_row)
    rng = random.Random(8)

    def add_typo(word):
        pos = rng.randrange(len(word) + 1)
        return word[:pos] + rng.choice(["", *"abñ😀"]) + word[pos + rng.randrange(2) :]

    rows = set()
    for block in range(60):
        word = "".join(rng.choices("abcñ", k=block % 20))
        rows |= {
            (block, variant)
            for _ in range(4)
            for variant in (word, add_typo(word), add_typo(add_typo(word)))
        }
    distances = {
        frozenset((a, b)): edits(a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    }
    actual = find_similar_pairs(
        create_small_df(spark, "block int, word string", rows),
        ["block"],
        "word",
        pieces,
    ).collect()
    assert {frozenset((a, b)): n for a, b, n in actual} == {
        pair: n for pair, n in distances.items() if n <= 2
    }
    assert len(actual) == sum(n <= 2 for n in distances.values())


def test_shared_given_names_do_not_cause_quadratic_candidate_growth(spark):
    rng = random.Random(10)
    names = [
        "maria fernanda " + "".join(rng.choices("abcdefghijklmnop", k=12))
        for _ in range(800)
    ]
    near_duplicates = [
        names[0][:-1],
        "x" + names[1] + "y",
        names[2][:16] + "z" + names[2][17:24] + "z" + names[2][24:],
    ]
    half_df = create_small_df(
        spark, "day int, name string", [(1, name) for name in names[:400]]
    )
    full_df = create_small_df(
        spark, "day int, name string", [(1, name) for name in names + near_duplicates]
    )
    assert (
        generate_candidate_pairs(full_df, ["day"], "name").count()
        < 2.5 * generate_candidate_pairs(half_df, ["day"], "name").count()
    )
    actual = {
        frozenset((a.name, b.name))
        for a, b, _ in find_similar_pairs(full_df, ["day"], "name").collect()
    }
    assert actual == set(map(frozenset, zip(names, near_duplicates)))


KEYED_ROWS_STRATEGY = st.dictionaries(
    st.integers(0, 5), st.tuples(*[st.none() | st.integers(0, 9)] * 2)
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(stored=KEYED_ROWS_STRATEGY, batch=KEYED_ROWS_STRATEGY)
def test_upsert_overwrites_all_but_preserved_columns(spark, stored, batch):
    dfs = [
        create_small_df(
            spark,
            "key int, value int, born int",
            [(key, *row) for key, row in rows.items()],
        )
        for rows in (stored, batch)
    ]
    expected = {key: (*row, "kept") for key, row in stored.items()}
    for key, (value, created_at) in batch.items():
        expected[key] = (
            (value, stored[key][1], "updated")
            if key in stored
            else (value, created_at, "inserted")
        )
    assert values(upsert(*dfs, ["key"], ["born"])) == [
        (key, *expected[key]) for key in sorted(expected)
    ]


def test_deduplication_keeps_one_whole_record_per_key(spark):
    df = create_small_df(
        spark,
        "key int, seq int, value int",
        [(1, 2, None), (1, 1, 5), (None, 3, 7), (None, 4, 8)],
    )
    assert values(get_latest_records(df, ["key"], ["seq"])) == [
        (None, 4, 8),
        (1, 2, None),
    ]
    assert values(earliest(df, ["key"], ["seq"])) == [(None, 3, 7), (1, 1, 5)]


def test_null_safe_lookup_is_opt_in(spark):
    df = create_small_df(spark, "key int", [(None,), (0,)])
    lookup_df = create_small_df(
        spark, "key int, value string", [(None, "none"), (0, "zero")]
    )
    assert values(lookup(df, lookup_df, "key")) == [(None, None), (0, "zero")]
    assert values(lookup(df, lookup_df, "key", nulls_match=True)) == [
        (None, "none"),
        (0, "zero"),
    ]


def test_cast_and_validate_casts_records_and_reports_all_violations(spark):
    table = Table(
        "things",
        [
            Field("id", "int", required=True),
            Field("name", limit=2),
            Field("on", "date"),
        ],
    )
    raw_rows = [
        (1, "1", "ñ😀", "2024-1-5"),
        (2, None, "abc", "soon"),
        (3, "3000000000", None, None),
    ]
    validated_df = cast_and_validate(
        create_small_df(spark, "seq int, id string, name string, on string", raw_rows),
        table,
    )
    assert values(validated_df.filter("seq = 1")) == [
        (1, 1, "ñ😀", date(2024, 1, 5), None, None)
    ]
    assert values(validated_df.filter("seq = 2"), "payload") == [
        '{"id":null,"name":"abc","on":"soon"}'
    ]
    assert values(
        explode_rule_violations(validated_df), "seq", "column_name", "rule"
    ) == [
        (2, "id", "required"),
        (2, "name", "length"),
        (2, "on", "type"),
        (3, "id", "type"),
    ]
