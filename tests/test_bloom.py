"""Tests for Bloom filters and their use in pruning stored date ranges before a shuffle."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from crewledger import session
from crewledger.operators import bloom
from crewledger.operators.bloom import BloomFilter
from crewledger.operators.containment import (
    find_containing_ranges,
    prefilter_containing_ranges,
)
from crewledger.session import create_small_df
from tests.support import values, work_done

RANGE_SCHEMA = "id bigint, employee_id bigint, start_date date, end_date date"


def test_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(
        spark.range(0, 40_000, 10).selectExpr("int(id) as id"), "id", 4000
    )
    df = spark.range(40_000)
    hits = values(bloom_filter.hits(df, "id"), "id")
    misses = values(bloom_filter.misses(df, "id"), "id")
    assert set(range(0, 40_000, 10)) <= set(hits) and len(hits) < 4000 + 0.01 * 36_000
    assert sorted(hits + misses) == list(range(40_000))


def test_handles_nulls_extreme_values_duplicates_and_empty_input(spark):
    df = create_small_df(
        spark, "id bigint", [(None,), (-(2**63),), (2**63 - 1,), (7,), (7,)]
    )
    assert BloomFilter.of(df, "id", 0).hits(df, lit(1), "id").count() == 5
    assert BloomFilter.of(df.limit(0), "id", 0).misses(df, "id").count() == 5


@pytest.mark.parametrize(
    ("n_keys", "n_words"), [(100, 8), (200, 0)], ids=["crowded", "too many"]
)
def test_filter_size_never_exceeds_max_words(spark, monkeypatch, n_keys, n_words):
    monkeypatch.setattr(bloom, "MAX_WORDS", 8)
    df = spark.range(n_keys)
    bloom_filter = BloomFilter.of(df, "id", n_keys)
    assert (bloom_filter.n_words, bloom_filter.hits(df, "id").count()) == (
        n_words,
        n_keys,
    )


def test_prefilter_keeps_all_containing_ranges(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    lengths = [0, 1, 7, 8, 9, 63, 64, 65, 512, 513, 40_000, -1, -9, -70, -512, -513]

    def make_random_range(range_id, employee_id, base_date, max_offset_days):
        start = base_date + timedelta(rng.randint(-max_offset_days, max_offset_days))
        return range_id, employee_id, start, start + timedelta(rng.choice(lengths))

    incoming = [
        make_random_range(n, n, rng.choice([date(1970, 1, 1), date(2024, 2, 1)]), 300)
        for n in range(400)
    ]
    stored = [
        make_random_range(n, n % 400, incoming[n % 400][2], rng.choice([9, 70, 600]))
        for n in range(20_000)
    ]
    expected_ids = [
        n
        for n, employee_id, start, end in stored
        if start <= incoming[employee_id][2] and incoming[employee_id][3] <= end
    ]
    args = (
        create_small_df(spark, RANGE_SCHEMA, stored),
        create_small_df(spark, RANGE_SCHEMA, incoming),
        len(incoming),
    )
    candidate_ids = values(prefilter_containing_ranges(*args), "id")
    assert set(expected_ids) <= set(candidate_ids) and len(candidate_ids) < len(stored)
    assert values(find_containing_ranges(*args), "id") == expected_ids


def test_large_batch_does_not_shuffle_old_history(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(session, "BROADCAST_ROWS", 0)

    def make_leaves_df(size, first_day, days, end_expr):
        # Skew the data: a third of all rows belong to one employee.
        start_expr = f"date_add('{first_day}', int(id % {days})) as start_date"
        return spark.range(1, size).selectExpr(
            "id", "if(id % 3 = 0, 1, id % 500) as employee_id", start_expr, end_expr
        )

    open_ended_expr = (
        "if(id < 4, date'2099-12-31', date_add(start_date, int(id % 29))) as end_date"
    )
    history_df = make_leaves_df(200_000, "2015-01-01", 3000, open_ended_expr)
    incoming_df = make_leaves_df(
        200, "2024-02-20", 7, "date_add(start_date, int(id % 5) - 1) as end_date"
    )
    with work_done(spark) as metrics:
        assert values(find_containing_ranges(history_df, incoming_df, 199), "id") == [
            1,
            2,
            3,
        ]
    assert metrics["shuffled"] < 200_000 / 50
