"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql.functions import col, rand, when

from crewledger import Warehouse, session
from crewledger.operators.keyed import lookup
from crewledger.plans.catalog import get_standard_views
from crewledger.plans.jobs import discover_jobs
from crewledger.schemas import EMPLOYEES, INCIDENTS
from tests.support import TODAY, employee, make_df, incident, jan, values

JOBS = discover_jobs()

# Maximum shuffle count for each job that builds a single lazy plan, assuming small tables are broadcast.
EXPECTED_SHUFFLES = {
    "scan_recent_leave": 0,
    "explode_settlement_items": 0,
    "flatten_settlements": 0,
    "postnatal_returns": 0,
    "employee_bosses": 1,
    "hire_cohort_retention": 1,
    "absence_spells": 2,
    "payslip_reconciliation": 2,
    "year_to_date_earnings": 2,
    "top_overtime_earners": 2,
    "late_incident_arrivals": 2,
    "gender_pay_gap": 2,
    "headcount_turnover": 2,
    "absence_cost": 3,
    "payroll_cost_rollup": 3,
    "institution_remittances": 3,
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda job: get_physical_plan(JOBS[job](spark, data_dir / "sf0.001"))


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_plans_avoid_expensive_operators_and_stay_within_shuffle_limit(plan, job):
    plan_text = plan(job)
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan_text)
    assert plan_text.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLES[job]


def test_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("top_overtime_earners")
    assert "EqualTo(item_code,horas_extra)" in plan_text
    assert "struct<employee_id:bigint,amount:double,item_code:string>" in plan_text
    assert "GreaterThanOrEqual(end_date,2024-02-23)" in plan("scan_recent_leave")


def test_page_json_parsing_is_not_duplicated_in_a_filter(plan):
    plan_text = plan("scan_linked_pages")
    assert "from_json" in plan_text
    assert not re.search(r"Filter .*from_json", plan_text)


@pytest.mark.parametrize("job", ["top_overtime_earners", "latest_dead_letters"])
def test_rank_limits_apply_before_the_shuffle(plan, job):
    assert re.search(r"WindowGroupLimit .*Partial", plan(job))


def test_lookup_against_an_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, rand(1).alias("weight")
    )
    joined_df = lookup(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_duplicate_person_detection_does_not_broadcast_names(spark, warehouse):
    names = ["Ana Soto", "Ana Sotto", "Rui Prat"]
    store = warehouse(
        employees=[
            employee(n, full_name=name, birthday=jan(1)) for n, name in enumerate(names)
        ]
    )
    pairs_df = JOBS["likely_duplicate_persons"](spark, store)
    assert not re.search("BroadcastHashJoin .*Inner", get_physical_plan(pairs_df))
    assert values(pairs_df, "id_a", "id_b", "distance") == [(0, 1, 1)]


def test_name_lookups_from_large_employee_files_are_not_broadcast(
    spark, tmp_path, monkeypatch
):
    store = Warehouse(spark, output=tmp_path / "100% staff")
    store.replace(
        EMPLOYEES, make_df(spark, EMPLOYEES, [employee(1, rut_boss="2-0"), employee(2)])
    )
    store.replace(
        INCIDENTS,
        make_df(
            spark,
            INCIDENTS,
            [incident(1, 1, jan(1), TODAY, type_permission="parental")],
        ),
    )
    views = (
        "employee_bosses",
        "current_parental_leaves",
        "incident_listing",
        "boss_span",
    )
    expected = {view: values(JOBS[view](spark, store)) for view in views}
    monkeypatch.setattr(session, "BROADCAST_FILE_BYTES", 1000)
    for view in views:
        df = get_standard_views(TODAY)[view].report(spark, store)
        assert not re.search("BroadcastHashJoin .*_lookup_", get_physical_plan(df))
        assert values(df) == expected[view] != []


def test_data_above_row_threshold_is_not_broadcast_regardless_of_compressed_size(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    materialized = session.materialize(spark.range(11))
    assert "Broadcast" not in get_physical_plan(
        spark.range(100).join(materialized.broadcast_if_few(), "id", "left_anti")
    )
