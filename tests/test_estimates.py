"""Validate sketch estimates against exact results and models against held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, coalesce, col, lit, when, xxhash64

from crewledger import Warehouse
from crewledger.functions.values_sql import normalize_text_sql
from crewledger.models.absence_patterns import (
    absence_forecast,
    absence_profile_clusters,
)
from crewledger.models.attrition import attrition_risk
from crewledger.models.payslips import payslip_anomaly_scores
from crewledger.models.wages import expected_wage
from crewledger.operators.staff_sql import STAFF_CTE
from crewledger.reports.leave import (
    ABSENT_PEOPLE_SKETCHES,
    absent_people_by_period,
    approx_absent_people,
)
from crewledger.reports.pay import approx_pay_percentiles
from crewledger.reports.provisions import severance_provision
from crewledger.schemas import EMPLOYEES, INCIDENTS, SETTLEMENT_ITEMS, SETTLEMENTS
from tests.support import JANUARY, connect_duckdb, employee, incident, values

MODELS = {
    attrition_risk: "risk between 0 and 1",
    expected_wage: "expected_wage > 0",
    absence_forecast: "forecast >= 0",
    absence_profile_clusters: "segment between 0 and 4",
    payslip_anomaly_scores: "score >= 0",
}


@pytest.fixture
def store(spark, data_dir, tmp_path):
    return Warehouse(spark, data_dir / "sf0.1", tmp_path)


def test_approx_distinct_counts_are_within_tolerance_and_use_stored_sketches(
    spark, store
):
    estimates = values(approx_absent_people(spark, store))
    exact = connect_duckdb(store.inputs).sql(
        f"""SELECT period, {normalize_text_sql("type_permission")}, count(*), count(DISTINCT employee_id)
            FROM (SELECT *, unnest([strftime(start_date, '%Y-%m'), year(start_date)::TEXT, 'all']) AS period
                  FROM incidents WHERE employee_id IS NOT NULL AND start_date IS NOT NULL)
            GROUP BY 1, 2"""
    )
    for actual, expected in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=2
        )
    assert absent_people_by_period(store.read(ABSENT_PEOPLE_SKETCHES)).count() == len(
        estimates
    )


def test_pay_percentiles_are_within_rank_error(spark, store):
    groups = connect_duckdb(store.inputs).sql(
        f"""WITH {STAFF_CTE} SELECT pay_period, empresa, list(ingreso_bruto)
            FROM settlements LEFT JOIN staff ON staff.id = employee_id
            WHERE pay_period IS NOT NULL AND ingreso_bruto IS NOT NULL GROUP BY ALL"""
    )
    pay_by_group = {
        (month, company): np.array(gross_pay)
        for month, company, gross_pay in groups.fetchall()
    }
    for month, company, payslip_count, *percentiles in approx_pay_percentiles(
        spark, store
    ).collect():
        gross_pay = pay_by_group.pop((month, company))
        assert payslip_count == len(gross_pay)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), percentiles):
            assert (gross_pay < estimate).sum() <= (
                quantile + 0.005
            ) * payslip_count + 1
            assert (gross_pay <= estimate).sum() >= (
                quantile - 0.005
            ) * payslip_count - 1
    assert not pay_by_group


def test_sketches_are_exact_on_small_edge_case_input(spark, warehouse):
    leaves = [(1, " Duelo"), (1, "duelo"), (2, "DUELO"), (2, None), (None, "duelo")]
    payments = [(JANUARY, -5), (JANUARY, 7), (JANUARY, 7), (JANUARY, None), (None, 9)]
    store = warehouse(
        incidents=[
            incident(n, emp_id, JANUARY, None, type_permission=kind)
            for n, (emp_id, kind) in enumerate(leaves)
        ],
        settlements=[
            {"id": n, "employee_id": 9, "pay_period": month, "ingreso_bruto": gross}
            for n, (month, gross) in enumerate(payments)
        ],
    )
    assert values(approx_absent_people(spark, store)) == [
        (period, *metrics)
        for period in ("2024", "2024-01", "all")
        for metrics in (("", 1, 1), ("duelo", 3, 2))
    ]
    assert values(approx_pay_percentiles(spark, store)) == [
        (JANUARY, None, 3, -5, 7, 7, 7)
    ]


def test_attrition_risk_meets_auc_threshold(spark, store):
    held_out = attrition_risk(spark, store).where("held_out").toPandas()
    positives, negatives = (
        held_out.risk[held_out.left_within_year == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert store.note("attrition_risk")["held_out_auc"] == pytest.approx(auc, abs=0.01)


def test_expected_wage_outperforms_median_baseline(spark, store):
    wages = expected_wage(spark, store).where("base_wage > 0").toPandas()
    held_out = wages[wages.held_out]
    median = wages[~wages.held_out].base_wage.median()
    mae = (held_out.base_wage - held_out.expected_wage).abs().mean()
    assert mae <= 0.5 * (held_out.base_wage - median).abs().mean()
    assert store.note("expected_wage")["held_out_error"] == pytest.approx(mae)


def test_forecast_outperforms_baseline_without_data_leakage(spark, store):
    sort_keys = ["area_id", "forecast_month"]
    full = absence_forecast(spark, store).orderBy(sort_keys).toPandas()
    assert (full.forecast - full.actual).abs().sum() <= 0.8 * (
        full.baseline - full.actual
    ).abs().sum()

    cutoff = date(2023, 11, 1)
    masked_dates = {
        name: when(col(name) < cutoff, col(name))
        for name in ("active_since", "active_until")
    }
    past_tables = {
        "incidents": store.read(INCIDENTS).where(col("start_date") < cutoff),
        "employees": store.read(EMPLOYEES).withColumns(masked_dates),
    }
    assert np.allclose(
        absence_forecast(spark, past_tables).orderBy(sort_keys).toPandas().forecast,
        full.forecast,
    )


def test_models_handle_high_cardinality_roles(spark, warehouse):
    def make_employee(employee_id):
        role = employee_id % 1001
        termination = {"active_until": JANUARY} if role % 2 else {}
        wage = 400_000 + role * 7919 % 1001 * 3000
        return employee(
            employee_id,
            name_role=f"role {role}",
            base_wage=wage,
            active_since=date(2020, 1, 1),
            **termination,
        )

    store = warehouse(employees=list(map(make_employee, range(12_000))))
    expected_wage(spark, store)
    metrics = store.note("expected_wage")
    assert metrics["held_out_error"] <= 0.05 * metrics["error_of_median"]
    attrition_risk(spark, store)
    assert store.note("attrition_risk")["held_out_auc"] >= 0.99


def test_forecast_seasonality_includes_fourth_year_of_history(spark, warehouse):
    days = (
        [date(2023, month, 5) for month in range(1, 11)]
        + [date(2022, 11, 5)]
        + [date(2019, 11, 5)] * 9
    )
    store = warehouse(
        employees=[employee(1, area_id=1, active_since=date(2019, 1, 1))],
        incidents=[incident(n, 1, day, day) for n, day in enumerate(days)],
    )
    (_, november), _, (_, january) = values(
        absence_forecast(spark, store), "forecast_month", "forecast"
    )
    assert november == pytest.approx(5 * january)


def test_segments_have_low_within_cluster_variance(spark, store):
    profiles = absence_profile_clusters(spark, store).toPandas()
    points = np.log1p(profiles[["incidents", "single_days", "days"]].to_numpy())
    assert sorted(set(profiles.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[profiles.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == profiles.segment).mean() >= 0.95
    assert ((points - centroids[profiles.segment]) ** 2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_payslips_inflated_tenfold_are_flagged(spark, store):
    # Inject synthetic anomalies: inflate 1% of payslips, in both the header and the line items.
    is_injected = coalesce(xxhash64("liquidacion_id") % 100 == 0, lit(False))

    def inflate(df, *columns):
        return df.withColumns(
            {name: when(is_injected, 10).otherwise(1) * col(name) for name in columns}
        )

    tables = {
        "employees": store.read(EMPLOYEES),
        "settlement_items": inflate(store.read(SETTLEMENT_ITEMS), "amount"),
        "settlements": inflate(
            store.read(SETTLEMENTS),
            "ingreso_bruto",
            "total_descuentos_legales",
            "total_otros_descuentos",
        ),
    }
    scored_df = payslip_anomaly_scores(spark, tables)
    flag_rates = dict(
        scored_df.groupBy(is_injected)
        .agg(avg(col("needs_review").cast("int")))
        .collect()
    )
    assert flag_rates[True] >= 0.9 and flag_rates[False] <= 0.07


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_small_edge_case_input(spark, warehouse, model):
    hire_date = date(2020, 1, 1)
    store = warehouse(
        employees=[
            employee(
                1,
                active_since=hire_date,
                active_until=JANUARY,
                base_wage=5,
                area_id=1,
                birthday=date(1900, 1, 1),
            ),
            employee(2, active_since=date(1, 1, 1), base_wage=2**31 - 1, name_role="a"),
            employee(15, active_since=hire_date, base_wage=-1, name_role="never seen"),
            employee(4, area_id=2),
        ],
        incidents=[
            incident(1, 1, date(2023, 1, 1), date(9999, 12, 31)),
            incident(2, None, None, None),
        ],
        settlements=[
            {"id": 1, "employee_id": 9},
            {"id": 2, "employee_id": 1, "ingreso_bruto": 0, "dias_trabajados": 0},
        ],
    )
    assert set(
        values(
            model(spark, store).selectExpr(f"{MODELS[model]} as is_sound"), "is_sound"
        )
    ) == {True}


@pytest.mark.parametrize(
    "job",
    [*MODELS, approx_absent_people, approx_pay_percentiles, severance_provision],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_empty_output(spark, warehouse, job):
    assert job(spark, warehouse()).collect() == []
